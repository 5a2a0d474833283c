import numpy as np
import pytest

from barframe.llm import census, substrings
from barframe.llm.kernels import spans
from barframe.llm.kernels.words import Words, window_hashes
from barframe.llm.substrings import remove_repeated_substrings
from tests.llm.corpora import (
    as_multiset,
    make_near_duplicate,
    sort_by_id,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)


def brute_force_dedup(rows, k):
    seen = set()
    for doc_id, text, _ in sort_by_id(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - k + 1):
            if (window := tuple(words[start : start + k])) in seen:
                removed.update(range(start, start + k))
            seen.add(window)
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def collect_results(df):
    rows = collect_as_multiset(df, "doc_id", "n_words", "n_removed", "text")
    return as_multiset((*fields, words_of(text)) for *fields, text in rows)


@pytest.mark.parametrize("k", [1, 6, 20])
def test_removed_words_match_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(census, "BATCH_BYTES", 3000)
    original = generate_text("original", 400)
    texts = [
        original,
        *(make_near_duplicate(original, seed, seed % 9) for seed in range(20)),
    ]
    texts += [
        f"{generate_text(seed, 30)} {generate_text('passage', 17 + seed)}\t{generate_text(-seed, 5)}"
        for seed in range(1, 9)
    ]
    texts += [generate_text(seed, 150, vocabulary=3) for seed in range(12)]
    rows = edge_case_rows() + [(100 + i, text, "z") for i, text in enumerate(texts)]
    assert collect_results(
        remove_repeated_substrings(table(spark, rows), k)
    ) == as_multiset(brute_force_dedup(rows, k))


def test_merges_consecutive_matches_into_one_span_and_preserves_other_whitespace(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "STRETCH_EDGES", 4)
    passage = generate_text("passage", 60)
    rows = make_document_rows(
        [
            f"p q r {passage} s",
            f" u\n\nv  {passage}\nw\t{passage} ",
            None,
            "tick tock " * 500,
        ]
    )
    result = remove_repeated_substrings(table(spark, rows), 20)
    results_by_id = {
        row.doc_id: (row.text, list(map(tuple, row.spans))) for row in result.collect()
    }
    assert results_by_id == {
        1: (rows[0][1], []),
        8: (" u\n\nv  w\t", [(2, 60, 1, 3), (63, 60, 8, 2)]),
        15: (None, []),
        22: ("tick tock ", [(2, 998, 22, 0)]),
    }


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    def weak_hashes(texts, k):
        hashes, sizes = window_hashes(Words(texts), k)
        return hashes % np.uint64(16), sizes

    monkeypatch.setattr(spans, "edge_hashes", weak_hashes)
    rows = make_document_rows([generate_text(seed, 100) for seed in range(5)])
    assert collect_as_multiset(
        remove_repeated_substrings(table(spark, rows), 20), "doc_id", "text", "source"
    ) == as_multiset(rows)
