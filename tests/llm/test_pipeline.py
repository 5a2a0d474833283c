from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from barframe.llm.segmentation import decode_pieces
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    as_multiset,
    make_near_duplicate,
    collect_as_multiset,
    edge_case_rows,
    generate_text,
    table,
    words_of,
)

STAGES = dict(corpus_pipeline.STAGES)

# Edge-case document IDs that each stage retains. Documents 10 to 19 have no text, few words or only repeated words.
LEAST, GREATEST = -(1 << 63), (1 << 63) - 1
EXPECTED_IDS_BY_STAGE = {
    "quality_rules": [LEAST, 3, 3, 5, 5, 20, GREATEST, None],
    "line_dedup": [LEAST, 3, 5, 5, *range(10, 21), None],
    "jaccard_near_duplicates": [LEAST, 3, 5, 5, 10, 11, 12, 13, *range(15, 21), None],
    "sentencepiece": [row[0] for row in edge_case_rows()],
}


def test_pipeline_applies_every_stage(spark, tmp_path, piece_model):
    clean_texts = {
        doc_id: generate_text(doc_id, 120, line_words=120 if doc_id == 1 else 12)
        for doc_id in range(40)
    }
    texts = {
        doc_id: f"Subscribe to issue {doc_id}\n{text}"
        for doc_id, text in clean_texts.items()
    }
    texts |= {
        40: "too short",
        41: clean_texts[0],
        42: make_near_duplicate(clean_texts[1], 1, 1),
        43: f"{clean_texts[2]}\n{generate_text('own', 60)}",
    }
    docs = table(
        spark, [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in texts.items()]
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), piece_model
    ).collect()
    expected = clean_texts | {43: generate_text("own", 60)}
    assert all(
        row.decoded == row.text == expected[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )
    # Source a has weight 3, so it gets two epochs; b fills the rest of the 150% word budget with just over one epoch.
    copy_counts = Counter(row.doc_id for row in rows)
    assert set(copy_counts) == set(expected) and all(
        copy_counts[doc_id] == 2 for doc_id in range(0, 40, 2)
    )
    assert sum(copy_counts[doc_id] for doc_id in expected if doc_id % 2) in (21, 22)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(spark, name):
    extra_columns = (
        lit(7).alias(column)
        for column in (*CONFLICTING_COLUMN_NAMES, "n_words", "epoch")
    )
    docs = table(spark, edge_case_rows()).select("*", *extra_columns)
    result = STAGES[name](spark, docs, "")
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert result.columns == docs.columns or name == "sentencepiece"
    rows = result.collect()
    assert {value for row in rows for value in row[3 : len(docs.columns)]} == {7}
    if name == "source_mix":
        max_counts = Counter(2 * [row for row in edge_case_rows() if words_of(row[1])])
        assert rows and Counter(row[:3] for row in rows) <= max_counts
    else:
        assert collect_as_multiset(result, "doc_id") == as_multiset(
            zip(EXPECTED_IDS_BY_STAGE[name])
        )
    assert STAGES[name](spark, docs.filter("doc_id = 1"), "").isEmpty()
