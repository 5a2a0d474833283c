"""An exact n-gram Jaccard self-join by vertical partitioning (Rong et al., "Fast and scalable distributed set
similarity joins for big data analytics", 2017).

Shingles are globally ordered, rarest first, and the ordering is partitioned into fragments. This splits each document
into one segment per fragment. The overlap of a pair is counted per fragment and then summed.

Prefix filtering limits candidates to documents that share a shingle early in the ordering (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008), and pairs already in the same component are skipped.
Together, these filters keep large near-duplicate clusters to a few comparisons per document.
"""

import itertools
import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    max_by,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from barframe.llm.census import map_repeated_ngrams
from barframe.llm.components import find_connected_components, with_component_ids
from barframe.llm.corpus import Corpus
from barframe.llm.expressions import let, index_range
from barframe.llm.kernels.shingles import (
    RANK_HASH_BITS,
    SETS_SCHEMA,
    distinct_shingles,
    ranked_sets,
)
from barframe.llm.plans import settle, with_group_totals
from barframe.plans.salting import lookup_join, salted_join
from barframe.settings import require_positive

# At or below this many unresolved pairs per posting, comparing them all is cheaper than another pivot iteration.
_PAIRS_PER_POSTING = 8

# Set sizes that differ by this factor fall into different size buckets.
_SIZE_STEP = 1.01


class SimilarityJoinResult(NamedTuple):
    """``documents`` contains every input row with ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the id of the earliest document in the connected component, and ``kept`` flags that document.
    ``links`` contains ``doc_id_a``, ``doc_id_b`` and ``jaccard`` for enough matching pairs to span every component.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragment_bits: int = 1,
) -> SimilarityJoinResult:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, identified by a 64-bit hash. A shorter text
    forms a single shingle. The ordering is split wherever the frequency doubles, and each range is subdivided into
    ``2 ** fragment_bits`` fragments; this does not affect the result.

    A text that is null or has no words has no shingles and is never linked, even to a duplicate of its own row.
    Other duplicate rows are linked, and only one is kept.
    """
    require_positive("shingle_words", shingle_words)
    if not 0 < threshold <= 1 or not 0 <= fragment_bits <= RANK_HASH_BITS:
        raise ValueError(
            f"threshold must lie in (0, 1] and fragment_bits in [0, {RANK_HASH_BITS}]"
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    corpus = Corpus(docs, id="doc_id", text="text")
    shingle_fn = partial(distinct_shingles, width=shingle_words)
    rank_fn = partial(ranked_sets, threshold=least)
    sets = settle(
        map_repeated_ngrams(corpus.keyed, shingle_fn, rank_fn, SETS_SCHEMA),
        "shingle-sets",
    )
    edges, components = _find_edges_and_components(sets, least, fragment_bits)

    with_sizes = corpus.keyed.join(sets.select("key", "n_shingles"), "key")
    labeled = with_component_ids(with_sizes, components)
    for side in ("a", "b"):
        edges = lookup_join(
            edges,
            corpus.keyed.selectExpr(f"key AS {side}", f"id AS doc_id_{side}"),
            [side],
        )
    return SimilarityJoinResult(
        documents=corpus.restore(labeled, "n_shingles", "component_id", "kept"),
        links=edges.select("doc_id_a", "doc_id_b", "jaccard"),
    )


def _find_edges_and_components(
    sets: DataFrame, least: Fraction, fragment_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges ``(a, b, jaccard)`` that meet the similarity threshold ``least``, and their connected components.

    Identical sets are linked up front and deduplicated. Each iteration then compares the documents that share a
    prefix shingle with one pivot among them. Once an iteration fails to halve the unresolved pairs, all remaining
    pairs are compared, so no edge between components is missed.
    """
    edges = sets.filter("key <> twin").selectExpr(
        "key AS a", "twin AS b", "1D AS jaccard"
    )
    candidate_sets = sets.filter(isnotnull("shared"))
    postings = _build_prefix_postings(candidate_sets, least)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return settle(
            _linked(settle(pairs, "pairs"), candidate_sets, least, fragment_bits),
            "links",
        )

    prev_n_pairs = None
    for iteration in itertools.count():
        # The first pivot has the smallest share of its set before the shingle, as the original of edited copies does.
        pivot_order = (
            xxhash64(lit(iteration), "key")
            if iteration
            else -col("n_left") / col("n_shingles")
        )
        edges = edges.unionByName(
            verify_pairs(_pair_with_pivots(postings, pivot_order, least))
        )
        components = find_connected_components(edges)
        postings = _get_unresolved_postings(postings, components)
        probes = _build_probes(postings, least)
        n_postings = postings.count()
        n_pairs = probes.agg(F.sum("n_holders")).first()[0]
        if not n_pairs:
            return edges, components
        if n_pairs <= _PAIRS_PER_POSTING * n_postings or (
            prev_n_pairs and 2 * n_pairs > prev_n_pairs
        ):
            break
        prev_n_pairs = n_pairs

    remaining_edges = verify_pairs(_get_cross_component_pairs(postings, probes, least))
    if remaining_edges.isEmpty():
        return edges, components
    edges = edges.unionByName(remaining_edges)
    return edges, find_connected_components(edges)


def _build_prefix_postings(sets: DataFrame, least: Fraction) -> DataFrame:
    """Index each set's prefix shingles, one of which any match must share. ``n_left`` counts from that shingle on."""
    min_overlap = f"int((n_shingles * {least.numerator} + {least.denominator - 1}) DIV {least.denominator})"
    prefix = f"slice(shared, 1, size(shared) - {min_overlap} + 1)"
    return (
        sets.selectExpr(
            "key", "n_shingles", "size(shared) AS n_shared", f"{prefix} AS prefix"
        )
        .selectExpr("*", "posexplode(prefix) AS (at, shingle)")
        .selectExpr(
            "shingle",
            "key",
            "key AS group",
            "n_shingles",
            "n_shared - at AS n_left",
            "false AS in_largest",
        )
    )


def _pair_with_pivots(
    postings: DataFrame, pivot_order: Column, least: Fraction
) -> DataFrame:
    """Pair each shingle's documents with a pivot: the first by ``pivot_order`` outside its largest component."""
    candidate = struct(
        "in_largest", pivot_order.alias("turn"), "key", "group", "n_shingles", "n_left"
    )
    with_pivots = with_group_totals(postings, ["shingle"], other=(F.min, candidate))
    return _apply_positional_filter(with_pivots, least)


def _get_unresolved_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return postings of shingles that span multiple components. ``in_largest`` flags each one's largest component."""
    labeled = postings.select("shingle", "key", "n_shingles", "n_left").join(
        components, "key", "left"
    )
    labeled = labeled.withColumns(
        {"group": coalesce("group", "key"), "size_class": _size_bucket("n_shingles")}
    )
    unresolved_shingles = (
        labeled.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(count("*").alias("n_groups"), max_by("group", "count").alias("largest"))
        .filter("n_groups > 1")
    )
    joined = lookup_join(
        labeled, settle(unresolved_shingles.drop("n_groups"), "contested"), ["shingle"]
    )
    return settle(
        joined.withColumn("in_largest", expr("group = largest")).drop("largest"),
        "postings",
    )


def _build_probes(postings: DataFrame, least: Fraction) -> DataFrame:
    """Emit each posting outside the largest component as ``other`` per compatible size bucket, with ``n_holders``.

    The later a shingle appears in a set, the smaller a matching set must be. A copy edited too heavily to match
    its original is therefore never compared with the other copies.
    """
    max_size = col("n_left") * float(1 + 1 / least) - col("n_shingles")
    min_bucket = _size_bucket(col("n_shingles") * float(least) - 1e-6)
    max_bucket = _size_bucket(max_size + 1e-6)
    probes = postings.filter("NOT in_largest").select(
        "shingle",
        explode(sequence(min_bucket, max_bucket)).alias("size_class"),
        struct("key", "group", "n_shingles", "n_left").alias("other"),
    )
    bucket_counts = postings.groupBy("shingle", "size_class").agg(
        count("*").alias("n_holders")
    )
    return settle(
        lookup_join(probes, bucket_counts, ["shingle", "size_class"]), "probes"
    )


def _get_cross_component_pairs(
    postings: DataFrame, probes: DataFrame, least: Fraction
) -> DataFrame:
    """Return all candidate pairs that share a shingle across components. At least one side is outside the largest."""
    joined = salted_join(postings, probes.drop("n_holders"), ["shingle", "size_class"])
    return _apply_positional_filter(
        joined.filter("in_largest OR key < other.key"), least
    )


def _size_bucket(size: Column | str) -> Column:
    return floor(log(size) / math.log(_SIZE_STEP))


def _apply_positional_filter(candidates: DataFrame, least: Fraction) -> DataFrame:
    """Return distinct pairs ``(a, b)`` that could match if the shingle they joined on were the first they share."""
    max_overlap = F.least("n_left", "other.n_left")
    can_match = _meets_threshold(
        max_overlap, col("n_shingles") + col("other.n_shingles"), least
    )
    return (
        candidates.filter((col("group") != col("other.group")) & can_match)
        .select(
            greatest("key", "other.key").alias("a"),
            F.least("key", "other.key").alias("b"),
        )
        .distinct()
    )


def _linked(
    pairs: DataFrame, sets: DataFrame, least: Fraction, fragment_bits: int
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and return the pairs that meet the threshold."""

    def get_segments(side: str) -> DataFrame:
        side_sets = sets.join(
            pairs.select(col(side).alias("key")).distinct(), "key", "left_semi"
        )
        segments = side_sets.select(
            "key",
            "n_shingles",
            inline(_split_into_segments(col("shared"), fragment_bits)),
        )
        return segments.toDF(side, f"size_{side}", "fragment", f"segment_{side}")

    with_a = salted_join(pairs, get_segments("a"), ["a"])
    with_both = salted_join(
        with_a, get_segments("b"), ["b", "fragment"], demand=pairs.select("b")
    )
    partial_overlap = F.size(array_intersect("segment_a", "segment_b"))
    total_size = expr("size_a + size_b AS sizes")
    overlaps = with_both.groupBy("a", "b", total_size).agg(
        F.sum(partial_overlap).alias("overlap")
    )
    matches = overlaps.filter(_meets_threshold(col("overlap"), col("sizes"), least))
    return matches.selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")


def _split_into_segments(ranks: Column, fragment_bits: int) -> Column:
    """Split ascending ranks into one ``segment`` per non-empty ``fragment`` of the global ordering."""

    def get_fragment(index: Column) -> Column:
        return shiftright(get(ranks, index), RANK_HASH_BITS - fragment_bits)

    def split(starts: Column) -> Column:
        def build_segment(pos: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), F.size(ranks))
            return struct(
                get_fragment(pos).alias("fragment"),
                F.slice(ranks, pos + 1, end - pos).alias("segment"),
            )

        return transform(starts, build_segment)

    return let(
        F.filter(
            index_range(F.size(ranks)),
            lambda i: ~get_fragment(i).eqNullSafe(get_fragment(i - 1)),
        ),
        split,
    )


def _meets_threshold(overlap: Column, total_size: Column, least: Fraction) -> Column:
    return overlap * least.denominator >= (total_size - overlap) * least.numerator
