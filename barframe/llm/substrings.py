"""Substring deduplication on the de Bruijn graph of a corpus.

Each word k-gram is an edge from the node for its first k - 1 words to the node for its last k - 1. A document is
a walk through this graph, and a duplicate passage is a path that a later walk shares with an earlier one.
An edge is identified by its *source position*: the document and word offset of its first occurrence in the corpus.
A match continues for as long as the source positions of its edges are consecutive.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    isnotnull,
    lead,
    sort_array,
    struct,
    when,
)

from barframe.llm.census import map_repeated_ngrams
from barframe.llm.corpus import Corpus
from barframe.llm.kernels import spans
from barframe.llm.plans import settle
from barframe.plans.salting import salted_join
from barframe.settings import require_positive

# Runs of duplicate edges are split at source offsets that are multiples of this value. Copies of a passage then look
# up the same few spans, and the number of distinct spans per source is bounded by a multiple of its length.
STRETCH_EDGES = 64


def remove_repeated_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts earlier in the corpus.

    The earlier occurrence can be in a previous document or the same one. Words are compared without normalisation,
    and duplicates are detected in the original input, not the remaining text. Edges are matched by hash, and each
    match is verified against the words at its source position before removal.

    Returns every input row, with the duplicate words and their trailing whitespace removed from ``text``, plus:

    - ``n_words`` and ``n_removed``: the input and removed word counts;
    - ``spans``: the ``start`` and ``n_words`` of each removed span. ``source_id`` and ``source_start`` point to its
      previous occurrence in the same document, or otherwise to its first occurrence in the corpus.

    A null text stays null and has no words. A text shorter than ``min_words`` is unchanged, even in a duplicate row;
    a longer duplicate has all its words removed.
    """
    require_positive("min_words", min_words)
    corpus = Corpus(docs, id="doc_id", text="text")
    hasher = partial(spans.edge_hashes, k=min_words)
    matcher = partial(spans.copied_stretches, max_edges=STRETCH_EDGES)
    candidates = settle(
        map_repeated_ngrams(corpus.keyed, hasher, matcher, spans.STRETCH_SCHEMA),
        "stretches",
    )
    merged_spans = _merge_spans(
        settle(
            _verify_matches(candidates, corpus.keyed, min_words), "verified-stretches"
        )
    )

    span = struct(
        "start",
        (col("n_edges") + min_words - 1).alias("n_words"),
        "source_id",
        "source_start",
    )
    spans_by_doc = merged_spans.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    remove_spans = arrow_udf(spans.without_spans, spans.REMAINDER_SCHEMA)
    deduplicated = (
        corpus.keyed.join(spans_by_doc, "key", "left")
        .withColumn("remainder", remove_spans("text", "spans"))
        .withColumns(
            {
                "text": when(isnotnull("text"), col("remainder.text")),
                "n_words": col("remainder.n_words"),
                "n_removed": col("remainder.n_removed"),
                "spans": coalesce("spans", array()),
            }
        )
    )
    return corpus.restore(deduplicated, "n_words", "n_removed", "spans")


def _verify_matches(candidates: DataFrame, keyed_docs: DataFrame, k: int) -> DataFrame:
    """Keep candidates whose digest matches their source's, and add ``source_id``. Each distinct span is hashed once."""
    copy_columns = ["key", "start", "n_edges"]
    source_columns = ["source_key", "source_start", "n_edges"]
    span = struct("start", (col("n_edges") + k - 1).alias("n_words"), "n_edges")
    distinct_spans = (
        candidates.select(copy_columns)
        .union(candidates.select(source_columns))
        .distinct()
    )
    spans_by_doc = distinct_spans.groupBy("key").agg(collect_list(span).alias("place"))
    docs_with_spans = keyed_docs.select("key", "id", "text").join(spans_by_doc, "key")
    digests = settle(
        docs_with_spans.withColumn(
            "digest", arrow_udf(spans.span_digests, "array<binary>")("text", "place")
        )
        .select("key", "id", inline(arrays_zip("place", "digest")))
        .select("key", "place.start", "place.n_edges", "digest", "id"),
        "spelled",
    )
    hashed_candidates = candidates.join(digests.drop("id"), copy_columns)
    source_digests = digests.toDF(*source_columns, "source_digest", "source_id")
    joined = salted_join(
        hashed_candidates,
        source_digests,
        source_columns,
        demand=candidates.select(source_columns),
    )
    return joined.filter("digest = source_digest").drop("digest", "source_digest")


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge adjacent matches into maximal spans ``(key, start, n_edges, source_id, source_start)``.

    The matches' start nodes are full-outer-joined to their end nodes. A node on both sides is interior to a
    span; the unmatched nodes are span boundaries, which alternate between start and end along the walk.
    """
    alignment_keys = ["key", "source_key", "shift"]
    with_shift = matches.withColumn("shift", expr("source_start - start"))
    start_nodes = with_shift.selectExpr(
        *alignment_keys, "start AS node", "true AS is_left", "source_id"
    )
    end_nodes = with_shift.selectExpr(
        *alignment_keys, "start + n_edges AS node", "true AS is_entered"
    )
    nodes = start_nodes.join(end_nodes, [*alignment_keys, "node"], "full")
    boundaries = nodes.filter("is_left IS NULL OR is_entered IS NULL")
    next_node = lead("node").over(
        Window.partitionBy("key").orderBy("source_key", "shift", "node")
    )
    return (
        boundaries.withColumn("n_edges", next_node - col("node"))
        .filter("is_left")
        .selectExpr(
            "key",
            "node AS start",
            "n_edges",
            "source_id",
            "node + shift AS source_start",
        )
    )
