"""Test every operator on empty input and on input with extra columns whose names conflict with its own."""

import pytest
from pyspark.sql.functions import array, create_map, length, lit

from barframe.llm.embedding_dedup import find_near_duplicates
from barframe.llm.jaccard import jaccard_join
from barframe.llm.line_dedup import remove_repeated_runs
from barframe.llm.mixing import mix_sources
from barframe.llm.quality import apply_quality_rules
from barframe.llm.queries import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from barframe.llm.scoring import score_documents, train_window_model
from barframe.llm.segmentation import decode_pieces, encode_pieces
from barframe.llm.sharding import write_shards
from barframe.llm.substrings import remove_repeated_substrings
from barframe.llm.token_files import read_token_files, write_token_files
from barframe.sinks.scratch import new_scratch_path
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    as_multiset,
    make_document_rows,
    generate_text,
    table,
)


def through_token_files(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, path, get_tokenizer_path(WORD_TOKENIZER), 1)
    return read_token_files(docs.sparkSession, path)


def through_shards(docs):
    return write_shards(
        docs.coalesce(1).sortWithinPartitions("doc_id"),
        new_scratch_path(docs.sparkSession, "shards"),
        2,
    )


OPERATORS = {
    "mixing": lambda docs: mix_sources(docs, [1, 2], 1.5, 2).documents,
    "embedding dedup": lambda docs: find_near_duplicates(docs, id_column="doc_id"),
    "jaccard join": lambda docs: jaccard_join(docs).documents,
    "substring dedup": lambda docs: remove_repeated_substrings(docs, 20),
    "token files": through_token_files,
    "sharding": through_shards,
    "quality rules": apply_quality_rules,
    "pieces": lambda docs: decode_pieces(
        encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)),
        get_tokenizer_path(PIECE_MODEL),
    ),
    "line dedup": remove_repeated_runs,
    "scoring": lambda docs: score_documents(
        docs, train_window_model(docs.limit(0), n_syncs=1)
    ),
}


def get_column_types(df):
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_conflicting_column_names(spark, name):
    operator = OPERATORS[name]
    docs = table(
        spark,
        make_document_rows(
            [generate_text(1, 60), generate_text(1, 60), generate_text(2, 70)], "ab"
        ),
    )
    docs = docs.withColumn("embedding", array(lit(1.0), length("text") % 5 - 2.0))
    baseline_df = operator(docs)
    added_columns = [
        column for column in baseline_df.columns if column not in docs.columns
    ]

    empty_df = operator(docs.filter("doc_id < 0"))
    assert empty_df.isEmpty() and get_column_types(empty_df) == get_column_types(
        baseline_df
    )

    extra_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column.lower() not in added_columns
    ]
    conflicting_columns = {*extra_columns, *map(str.upper, added_columns)}
    conflicting_df = docs.select(
        "*",
        *(
            create_map(lit(1), lit(column)).alias(column)
            for column in conflicting_columns
        )
    )
    rows = operator(conflicting_df).collect()
    assert as_multiset(
        [row[column] for column in baseline_df.columns] for row in rows
    ) == as_multiset(baseline_df.collect())
    if name != "token files":
        assert sorted(rows[0].asDict()) == sorted(
            [*baseline_df.columns, *extra_columns]
        )
        assert all(
            row[column] == {1: column} for row in rows for column in extra_columns
        )
