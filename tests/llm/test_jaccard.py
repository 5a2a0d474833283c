import string

import pytest

from barframe.llm import census, jaccard
from barframe.llm.jaccard import jaccard_join
from tests.llm.corpora import (
    as_multiset,
    find_component_roots,
    make_near_duplicate,
    sort_by_id,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)


def shingles(text, width):
    words = words_of(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        if words
        else set()
    )


def brute_force_dedup(rows, width, threshold_pct):
    rows = sort_by_id(rows)
    shingle_sets = [shingles(text, width) for _, text, _ in rows]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    roots = find_component_roots(len(rows), is_linked)
    return as_multiset(
        (row[0], len(shingle_sets[i]), rows[roots[i]][0], roots[i] == i)
        for i, row in enumerate(rows)
    )


def collect_results(result):
    return collect_as_multiset(
        result.documents, "doc_id", "n_shingles", "component_id", "kept"
    )


@pytest.mark.parametrize(
    ("width", "percent", "fragment_bits"), [(4, 85, 1), (2, 50, 4)]
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, fragment_bits
):
    monkeypatch.setattr(census, "BATCH_BYTES", 5000)
    original = generate_text("original", 200)
    held_out = generate_text("unseen", 200)
    words = words_of(generate_text("tape", 400))
    texts = [
        original,
        original.upper(),
        *(make_near_duplicate(original, seed, seed % 8) for seed in range(24)),
    ]
    texts += [
        make_near_duplicate(held_out, seed, 1 + seed % 3) for seed in range(30, 50)
    ]
    texts += [
        " ".join(words[start : start + 100])
        for start in [*range(0, 120, 7), *range(150, 300, 8)]
    ]
    texts += [
        generate_text(seed, 10 + 3 * seed, vocabulary=2 + seed % 3)
        for seed in range(40)
    ]
    rows = edge_case_rows() + [(1000 - i, text, "z") for i, text in enumerate(texts)]
    result = jaccard_join(table(spark, rows), width, percent / 100, fragment_bits)
    assert collect_results(result) == brute_force_dedup(rows, width, percent)


def test_similarity_threshold_is_inclusive(spark):
    first = words_of(generate_text("first", 23))
    second = words_of(generate_text("second", 24))
    rows = make_document_rows(map(" ".join, [first, first[:20], second, second[:20]]))
    result = jaccard_join(table(spark, rows), 4, 0.85)
    assert collect_results(result) == as_multiset(
        [(1, 20, 1, True), (8, 17, 1, False), (15, 21, 15, True), (22, 17, 22, True)]
    )
    assert collect_as_multiset(result.links, "doc_id_a", "doc_id_b", "jaccard") == [
        (8, 1, 0.85)
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_compare = jaccard._linked

    def count_and_compare(pairs, *args):
        pair_counts.append(pairs.count())
        return original_compare(pairs, *args)

    monkeypatch.setattr(jaccard, "_linked", count_and_compare)
    original = generate_text("original", 150)
    suffix = generate_text("appendix", 150)
    texts = [make_near_duplicate(original, seed, 1) for seed in range(600)] + [
        f"{original} {suffix}"
    ] * 700
    result = jaccard_join(table(spark, make_document_rows(texts)))
    assert collect_as_multiset(
        result.documents.groupBy("component_id").count(), "count"
    ) == [(600,), (700,)]
    assert sum(pair_counts) < 10 * 600
