import itertools
import random

import pytest

from barframe.llm.line_dedup import remove_repeated_runs
from tests.llm.corpora import (
    as_multiset,
    sort_by_id,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)


def brute_force_dedup(rows, min_run, min_words=50):
    seen = set()
    for doc_id, text, _ in sort_by_id(rows):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        for start, size in itertools.product(
            range(len(nonblank_indices)), range(1, min_run + 1)
        ):
            run_indices = nonblank_indices[start : start + size]
            run = tuple(lines[i].strip(" \t\x0b\x0c\r") for i in run_indices)
            is_eligible = (
                size in (min_run, len(nonblank_indices))
                or len(words_of(" ".join(run))) >= min_words
            )
            if len(run) < size or not is_eligible:
                continue
            if run in seen:
                removed.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, text and remaining_text, sorted(removed)


@pytest.mark.parametrize("min_run", [1, 3, 5])
def test_removes_all_duplicate_runs(spark, min_run):
    rng = random.Random(min_run)
    line_pool = [
        "alpha",
        "beta",
        " beta\t",
        "gamma",
        "delta one",
        "delta  one",
        "",
        " ",
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(60)]
    rows = edge_case_rows() + [(100 + i, text, "z") for i, text in enumerate(texts)]
    result = remove_repeated_runs(table(spark, rows), min_run)
    assert collect_as_multiset(
        result, "doc_id", "text", "removed_lines"
    ) == as_multiset(brute_force_dedup(rows, min_run))


def test_match_extends_in_both_directions_and_records_source_document(spark):
    rows = make_document_rows(
        ["c\nx\nd", "a\nb\nc\nd\ne\nf", "own\na\nb\n\nc\nd\ne\nend", "b\nc\nown"]
    )
    assert collect_as_multiset(
        remove_repeated_runs(table(spark, rows)), "doc_id", "text", "copied_from"
    ) == as_multiset(
        [
            (1, rows[0][1], []),
            (8, rows[1][1], []),
            (15, "own\nend", [8]),
            (22, rows[3][1], []),
        ]
    )


@pytest.mark.parametrize("min_run", [2, 3, 5])
def test_removes_short_duplicate_runs_that_reach_min_words(spark, min_run):
    rng = random.Random(min_run)
    line_pool = [
        generate_text(i, size, line_words=99)
        for i, size in enumerate((0, 1, 2, 12, 13, 24, 25, 25, 26, 49, 50))
    ]
    rows = make_document_rows(
        ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(150)]
    )
    result = remove_repeated_runs(table(spark, rows), min_run)
    assert collect_as_multiset(
        result, "doc_id", "text", "removed_lines"
    ) == as_multiset(brute_force_dedup(rows, min_run))


def test_empties_duplicate_documents_of_one_or_two_lines(spark):
    paragraph = generate_text("paragraph", 432, line_words=432)
    rows = make_document_rows(
        [paragraph, paragraph, "brief\nnote", "brief\nnote", "note", "note"]
    )
    assert collect_as_multiset(
        remove_repeated_runs(table(spark, rows)), "doc_id", "text", "copied_from"
    ) == as_multiset(
        [
            (1, paragraph, []),
            (8, "", [1]),
            (15, "brief\nnote", []),
            (22, "", [15]),
            (29, "note", []),
            (36, "", [29]),
        ]
    )


def test_removes_duplicate_paragraph_only_if_it_reaches_min_words(spark):
    long_line = generate_text(1, 50, line_words=50)
    short_line = generate_text(2, 49, line_words=49)
    two_lines = generate_text(3, 50, line_words=25)
    rows = make_document_rows(
        [
            f"a\n{long_line}\nb\n{short_line}\nc\n{two_lines}",
            f"d\n{two_lines}\ne\n{short_line}\nf\n{long_line}\ng",
        ]
    )
    assert collect_as_multiset(
        remove_repeated_runs(table(spark, rows)), "doc_id", "text", "copied_from"
    ) == as_multiset([(1, rows[0][1], []), (8, f"d\ne\n{short_line}\nf\ng", [1])])
