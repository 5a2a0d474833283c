from collections import Counter

import pytest

from barframe.llm.mixing import mix_sources
from tests.llm.corpora import (
    as_multiset,
    collect_as_multiset,
    make_document_rows,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)


def compute_expected_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        caps = {source: max_epochs * sizes[source] for source in uncapped}
        newly_capped = {
            source: cap for source, cap in caps.items() if scale * weights[source] > cap
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def corpus():
    sources = ["big"] * 9 + ["Z", "～", "～", "😀", "😀", "😀", None, None]
    return make_document_rows(
        [generate_text(seed, 5 + seed % 16) for seed in range(850)], sources
    )


def test_sampled_word_counts_approximate_redistributed_targets(spark, configure):
    rows = corpus()
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(
        sizes, {"Z": 3, "big": 1, "～": 2, "😀": 3, None: 1}, 1.5, 2
    )
    documents = mix_sources(table(spark, rows), (3, 1, 2), 1.5, 2).documents
    for row in documents.collect():
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and row.copies <= 2
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=40)
    assert 0 <= 1.5 * sizes.total() - sampled_words.total() < 20

    configure("spark.sql.shuffle.partitions", 7)
    rerun_df = mix_sources(table(spark, rows[::-1]), (3, 1, 2), 1.5, 2).documents
    assert collect_as_multiset(rerun_df, "doc_id", "taken") == collect_as_multiset(
        documents, "doc_id", "taken"
    )


def test_every_stream_prefix_respects_source_weights(spark):
    stream = mix_sources(
        table(spark, corpus()), {"big": 3, None: 1, "Z": 0}, budget=0.4
    ).stream.collect()
    emitted_words = Counter()
    for row in stream:
        assert row.position == emitted_words.total()
        emitted_words[row.source] += len(words_of(row.text))
        assert abs(emitted_words["big"] / 3 - emitted_words[None]) <= 20
    assert set(emitted_words) == {"big", None}
    ids = [row.doc_id for row in stream]
    assert len(set(ids)) == len(ids) and ids != sorted(ids)


def test_oversized_budget_samples_every_edge_case_row_with_words(spark):
    documents = mix_sources(
        table(spark, edge_case_rows()), [1], budget=5, max_epochs=2
    ).documents
    expected = [(*row, 2 * len(words_of(row[1])), True) for row in edge_case_rows()]
    is_capped = documents.target == 2 * documents.source_size
    assert collect_as_multiset(
        documents, "doc_id", "text", "source", "taken", is_capped
    ) == as_multiset(expected)
