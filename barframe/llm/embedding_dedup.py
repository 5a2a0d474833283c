"""Near-duplicate detection for embeddings, using the binary codes of :mod:`barframe.llm.kernels.binary_codes`.

Codes that match on an LSH band share a bucket. Cosine similarities are estimated within each bucket, and pairs whose
upper confidence bound is below the threshold are pruned. Full vectors are fetched only for the remaining candidates.
"""

import math
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from barframe.llm.components import find_connected_components, with_component_ids
from barframe.llm.corpus import Corpus
from barframe.llm.kernels.binary_codes import (
    VERIFIED_SCHEMA,
    CANDIDATE_SCHEMA,
    QuantiserCache,
    find_candidates,
    verify_candidates,
)
from barframe.llm.plans import settle, broadcast_model, with_group_totals
from barframe.plans.partitions import spread

# Target bucket size for uniformly distributed vectors. Determines the number of bits per band.
BUCKET_VECTORS = 256

# Larger buckets are split into blocks of about this size, and each pair of blocks forms a separate tile.
BLOCK_VECTORS = 1024

_MIN_BAND_BITS = 4


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_chance: float = 1e-4,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability at most ``miss_chance``,
    regardless of table size, and more similar pairs are missed far less often. Returns every input row with:

    - ``n_links``: the number of other rows linked directly;
    - ``component_id``: the id of the earliest row in the connected component, and ``kept``, which flags that row.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked and always kept.
    Vectors of different dimensions are never linked. Other duplicate rows are linked, and only one is kept.
    """
    if not 0 < threshold <= 1 or not 0 < miss_chance < 1:
        raise ValueError("threshold must lie in (0, 1] and miss_chance in (0, 1)")
    corpus = Corpus(embeddings, id=id_column, vector=vector_column)
    is_valid = forall("vector", lambda x: F.abs(x) < math.inf) & exists(
        "vector", lambda x: x != 0
    )
    vectors = corpus.keyed.filter(is_valid).select("key", "vector")

    digests = vectors.select(
        "key",
        xxhash64("vector").alias("digest"),
        F.hash("vector").alias("second_digest"),
    )
    aggs = {"twin": (F.min, col("key")), "copies": (F.sum, lit(1))}
    dedup_map = settle(
        with_group_totals(digests, ["digest", "second_digest"], **aggs).select(
            "key", *aggs
        ),
        "twins",
    )
    canonical = dedup_map.filter("key = twin").select("key", "copies")
    matches = settle(
        _linked(vectors, canonical, threshold, miss_chance, seed), "linked-vectors"
    )

    edges = (
        matches.selectExpr("key AS a", "root AS b")
        .union(dedup_map.select("key", "twin"))
        .filter("a <> b")
        .distinct()
    )
    degrees = matches.groupBy("key").agg(F.sum("n_links").alias("degree"))
    counts = with_group_totals(
        dedup_map.join(degrees, "key", "left"),
        ["twin"],
        shared_degree=(F.max, col("degree")),
    )
    link_counts = counts.selectExpr(
        "key", "coalesce(shared_degree, 0) + copies - 1 AS n_links"
    )
    with_counts = corpus.keyed.join(link_counts, "key", "left")
    labeled = with_component_ids(
        with_counts.fillna(0, ["n_links"]), find_connected_components(edges)
    )
    return corpus.restore(labeled, "n_links", "component_id", "kept")


def _linked(
    vectors: DataFrame,
    canonical: DataFrame,
    threshold: float,
    miss_chance: float,
    seed: int,
) -> DataFrame:
    """Return the ``key``, link count and local component ``root`` of each linked canonical vector, per tile."""
    band_bits = max(_MIN_BAND_BITS, (canonical.count() // BUCKET_VECTORS).bit_length())
    settings = {
        "band_bits": band_bits,
        "threshold": threshold,
        "miss_chance": miss_chance / 2,
        "seed": seed,
    }
    quantisers = broadcast_model(vectors.sparkSession, QuantiserCache(**settings))
    z_score = NormalDist().inv_cdf(1 - miss_chance / 2)

    @arrow_udf("code binary, bands array<long>")
    def encode(column: pa.Array) -> pa.Array:
        return quantisers.value.encode(column)

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        return find_candidates(
            tile, quantisers.value[tile["dimension"][0].as_py()], threshold, z_score
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return verify_candidates(tile, threshold)

    coded = vectors.join(canonical, "key").withColumns(
        {"dimension": size("vector"), "coded": encode("vector")}
    )
    tiles = _assign_tiles(
        settle(coded.select("key", "copies", "dimension", "coded.*"), "codes")
    )
    candidates = (
        spread(tiles, "tile")
        .groupBy("tile")
        .applyInArrow(find_tile_candidates, CANDIDATE_SCHEMA)
    )
    return (
        spread(candidates.join(vectors, "key"), "tile")
        .groupBy("tile")
        .applyInArrow(verify_tile, VERIFIED_SCHEMA)
    )


def _assign_tiles(coded: DataFrame) -> DataFrame:
    """Explode each code into one row per ``tile``, with its ``band`` and its ``block`` within the bucket."""
    bucket_cols = ["dimension", "band", "band_key"]
    banded = coded.select(
        "key",
        "copies",
        "dimension",
        "code",
        posexplode("bands").alias("band", "band_key"),
    )
    with_sizes = with_group_totals(
        banded, bucket_cols, col("size") > BLOCK_VECTORS, "left", size=(F.sum, lit(1))
    )
    n_blocks = coalesce(ceil(col("size") / BLOCK_VECTORS), lit(1))
    return (
        with_sizes.withColumn("block", pmod(xxhash64("band", "key"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn(
            "tile",
            xxhash64(*bucket_cols, least("block", "other"), greatest("block", "other")),
        )
        .select("tile", "key", "copies", "dimension", "band", "block", "other", "code")
    )
