"""Build a cleaned, deduplicated, mixed and encoded training corpus from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is written as
Parquet under ``spark.checkpoint.dir`` and read back as the next stage's ``docs``. All stages but the last return their
input columns. Edge-case rows are handled by the underlying operators; see :mod:`barframe.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from barframe.llm.corpus import Corpus
from barframe.llm.expressions import has_word
from barframe.llm.jaccard import jaccard_join
from barframe.llm.line_dedup import remove_repeated_runs
from barframe.llm.mixing import mix_sources
from barframe.llm.plans import settle
from barframe.llm.quality import apply_quality_rules
from barframe.llm.queries import (
    MIX_SETTINGS,
    PIECE_MODEL,
    read_documents,
    get_tokenizer_path,
)
from barframe.llm.segmentation import encode_pieces


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip each source's boilerplate, and drop documents that are null, short, repetitive or lose too much text."""
    corpus = Corpus(docs, doc_id="doc_id", text="text", source="source")
    return _recompute_char_counts(
        corpus.restore(apply_quality_rules(corpus.rows).filter("kept"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that lose all their words."""
    corpus = Corpus(docs, doc_id="doc_id", text="text")
    should_keep = (size("removed_lines") == 0) | has_word(col("text"))
    return _recompute_char_counts(
        corpus.restore(remove_repeated_runs(corpus.rows).filter(should_keep))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per cluster (five-word shingles, Jaccard >= 0.8) and all documents without words."""
    corpus = Corpus(docs, doc_id="doc_id", text="text")
    return corpus.restore(
        jaccard_join(corpus.rows, shingle_words=5, threshold=0.8).documents.filter(
            "kept"
        )
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled once or twice; documents without words are dropped."""
    corpus = Corpus(docs, doc_id="doc_id", text="text", source="source")
    return corpus.restore(mix_sources(corpus.rows, **MIX_SETTINGS).stream)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``ids``, ``score`` and ``alternatives`` of each row's best segmentations; a null text gets no ids."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_near_duplicates", drop_near_duplicates),
    ("source_mix", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
