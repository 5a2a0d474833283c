"""Tests for the built-in queries on a realistic corpus."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from barframe.llm import queries
from barframe.llm.scoring import score_documents, train_window_model
from barframe.queries import get_reference_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import as_multiset, collect_as_multiset, words_of
from tests.llm.test_line_dedup import brute_force_dedup as lines_by_brute_force
from tests.llm.test_mixing import compute_expected_targets
from tests.markets import read_pandas


@pytest.fixture(scope="module")
def documents(sample):
    return read_pandas(sample, "documents").set_index("doc_id").sort_index()


def to_pandas_by_id(df):
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


@pytest.mark.parametrize(
    "name",
    ["embedding_duplicates", "jaccard_components", "substring_dedup", "quality_rules"],
)
def test_query_matches_reference_sql(spark, sample, name):
    query = getattr(queries, name)
    assert_same_rows(query(spark, sample), run_sql(get_reference_sql(query), sample))


def test_source_mix(spark, sample, documents):
    mix = to_pandas_by_id(queries.source_mix(spark, sample))
    sizes = documents.text.map(words_of).map(len)
    totals = sizes.groupby(documents.source).sum().to_dict()
    targets = compute_expected_targets(
        totals,
        {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(totals))},
        1.5,
        2,
    )
    assert mix["size"].equals(sizes) and (mix.taken <= 2 * sizes).all()
    assert mix.groupby("source").target.max().to_dict() == pytest.approx(targets)
    assert mix.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=int(sizes.max())
    )


def test_token_files(spark, sample, documents, word_tokenizer):
    encodings = Tokenizer.from_file(word_tokenizer).encode_batch(
        list(documents.text), add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    expected = zip(np.cumsum([0, *map(len, ids)]), map(len, ids), map(zlib.crc32, ids))
    assert to_pandas_by_id(
        queries.token_files(spark, sample)
    ).to_numpy().tolist() == list(map(list, expected))


def test_shards(spark, sample, documents):
    shards = to_pandas_by_id(queries.shards(spark, sample))
    contents = documents.text.map(str.encode)
    assert shards["size"].equals(contents.map(len) + 8) and shards.text_crc32.equals(
        contents.map(zlib.crc32)
    )
    assert sorted(shards.slot * 24 + shards.shard) == list(range(len(documents)))


def test_piece_segmentations(spark, sample, documents):
    encoded = to_pandas_by_id(queries.piece_segmentations(spark, sample))
    assert encoded.index.equals(documents.index) and encoded.round_trip.all()


def test_line_dedup(spark, sample, documents):
    expected = lines_by_brute_force(list(documents[["text", "source"]].itertuples()), 3)
    assert collect_as_multiset(
        queries.line_dedup(spark, sample), "doc_id", "text", "removed_lines"
    ) == as_multiset(expected)


def test_pseudo_likelihood_scores_every_word(spark, sample, documents):
    scored = to_pandas_by_id(queries.pseudo_likelihood(spark, sample))
    assert (
        scored.n_words.equals(documents.text.map(words_of).map(len))
        and (scored.pseudo_perplexity > 1).all()
    )


def test_model_trained_on_high_quality_documents_ranks_held_out_documents_by_quality(
    spark, sample
):
    docs = queries.read_documents(spark, sample)
    quality = read_pandas(sample, "labels").set_index("doc_id").quality
    train_ids = quality.index[quality == 1][::2].tolist()
    model = train_window_model(docs.where(docs.doc_id.isin(train_ids)))
    perplexity = to_pandas_by_id(score_documents(docs, model)).pseudo_perplexity
    held_out = quality.drop(train_ids)
    high_quality, low_quality = (
        perplexity[held_out.index[held_out == label]].to_numpy() for label in (1, 0)
    )
    assert np.less.outer(high_quality, low_quality).mean() > 0.7
