"""Uniform random shuffling into exact-size shards (Gustedt, "Efficient sampling of random permutations", 2008).

Under a uniform permutation, the row counts sent from each input partition to each shard form a matrix with fixed
margins and a hypergeometric distribution. Sampling that matrix first lets each partition assign its rows to shards
independently, so rows cross the network once and no global sort is needed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from barframe.llm.corpus import Corpus
from barframe.llm.expressions import let
from barframe.llm.plans import settle
from barframe.plans.partitions import spread
from barframe.session import get_shuffle_partitions
from barframe.settings import require_positive

# The matrix is broadcast, so input partitions are coalesced (without a shuffle) as needed to stay within this limit.
MAX_MATRIX_CELLS = 1 << 24

_SPLIT_LEVELS_PER_STAGE = 6


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, is_stored: bool = False
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Every permutation of the rows is equally likely. Shard sizes differ by at most one row, with larger shards first.
    Column values are ignored, so nulls, empty texts and duplicate rows get no special treatment. The result is
    deterministic for the same partitions and ``seed``.

    The input is counted and then read again, and must have the same partitioning and order both times. It is
    therefore materialised first, unless ``is_stored`` indicates that ``docs`` is a plain file scan.
    """
    require_positive("n_shards", n_shards)
    corpus = Corpus(docs)
    stored = corpus.rows if is_stored else settle(corpus.rows, "unsharded")
    blocks = stored.coalesce(max(1, MAX_MATRIX_CELLS // n_shards)).withColumn(
        "block", spark_partition_id()
    )
    matrix = sample_communication_matrix(
        settle(blocks.groupBy("block").count(), "blocks"), n_shards, seed
    )

    # The lower 33 bits of this id hold the row number within the partition.
    row_number = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    permuted = (
        blocks.withColumn(
            "local_draw", xxhash64(lit(seed), lit("local"), "block", row_number)
        )
        .sortWithinPartitions("local_draw")
        .withColumn("rank", row_number)
    )
    n_parts = math.ceil(4 * get_shuffle_partitions(docs.sparkSession) / n_shards)
    sharded = _assign_shards(
        permuted.join(broadcast(matrix), "block", "left"), n_shards, n_parts, seed
    )
    part_window = Window.partitionBy("shard", "part").orderBy("draw", "block", "rank")
    rows = sharded.join(
        broadcast(_compute_part_offsets(matrix, n_shards, n_parts, seed)),
        ["shard", "part"],
        "left",
    )
    slot = col("first_slot") + F.row_number().over(part_window) - 1
    return corpus.restore(rows.withColumn("slot", slot), "shard", "slot")


def write_shards(
    docs: DataFrame, path: str, n_shards: int, seed: int = 0, is_stored: bool = False
) -> DataFrame:
    """Write :func:`shuffle_into_shards` output to a new Parquet table partitioned by shard, and read it back."""
    sharded = shuffle_into_shards(docs, n_shards, seed, is_stored)
    sharded.write.partitionBy("shard").parquet(path)
    return (
        docs.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .to(sharded.schema.toNullable())
    )


def sample_communication_matrix(
    blocks: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Sample how many of each ``block``'s ``count`` rows go to each shard, as cumulative counts in ``ends``.

    Together, the blocks must fill the shards exactly. The first half of the blocks samples shard slots without
    replacement, and the second half gets the remainder. Each half is then split recursively down to single blocks.
    """
    n_blocks = blocks.count()
    members, ends = col("members"), col("ends")
    shard_ends = f"transform(sequence(1, {n_shards}), s -> s * (total DIV {n_shards}) + least(s, total % {n_shards}))"
    all_blocks = sort_array(collect_list(struct("block", "count"))).alias("members")
    groups = blocks.agg(all_blocks, F.sum("count").alias("total")).select(
        members, expr(shard_ends).alias("ends")
    )
    for level in range(max(n_blocks - 1, 0).bit_length()):
        if level and level % _SPLIT_LEVELS_PER_STAGE == 0:
            groups = spread(groups, members[0]["block"])
        midpoint = ceil(size(members) / 2).cast("int")
        first_half = F.slice(members, 1, midpoint)
        second_half = F.slice(members, midpoint + 1, midpoint)
        n_rows = aggregate(
            first_half,
            lit(0).cast("long"),
            lambda total, member: total + member["count"],
        )
        split_seed = xxhash64(lit(seed), lit(level), members[0]["block"])
        remaining_ends = zip_with(
            ends, "drawn", lambda available, drawn: available - drawn
        )
        halves = array(
            struct(first_half.alias("members"), col("drawn").alias("ends")),
            struct(second_half.alias("members"), remaining_ends.alias("ends")),
        )
        groups = (
            groups.withColumn(
                "drawn", _sample_multivariate_hypergeometric(ends, n_rows, split_seed)
            )
            .select(inline(halves))
            .filter(size(members) > 0)
        )
    return settle(
        groups.select(explode(members["block"]).alias("block"), ends), "matrix"
    )


def sample_hypergeometric(
    n_good: Column, n_bad: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n_draws`` draws without replacement, deterministically from ``seed``.

    Uses weighted reservoir sampling: each outcome replaces the current choice with its share of the cumulative
    probability. The tails are skipped; by Hoeffding's inequality, their total probability is below 1e-21.
    """
    mean = try_divide(n_draws.cast("double") * n_good, n_good + n_bad)
    max_deviation = 5 * sqrt(least(n_draws, n_good))
    lower_bound = greatest(lit(0), n_draws - n_bad, floor(mean - max_deviation))
    upper_bound = least(n_draws, n_good, ceil(mean + max_deviation))

    def update_sample(state: Column, outcome: Column) -> Column:
        k = outcome.cast("double")
        previous_pmf_ratio = (
            k * (n_bad - n_draws + k) / ((n_good - k + 1) * (n_draws - k + 1))
        )
        mass = 1 + state["mass"] * previous_pmf_ratio
        uniform = shiftrightunsigned(xxhash64(seed, outcome), 11) / float(1 << 53)
        choice = when(uniform * mass < 1, outcome).otherwise(state["choice"])
        return struct(mass.alias("mass"), choice.alias("choice"))

    initial_state = struct(lit(0.0).alias("mass"), lower_bound.alias("choice"))
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_sample,
        lambda state: state["choice"],
    )


def _sample_multivariate_hypergeometric(
    ends: Column, n_draws: Column, seed: Column
) -> Column:
    """Draw a multivariate hypergeometric sample one shard at a time. ``ends`` and the result are cumulative counts."""

    def sample_all_shards(sample_size: Column) -> Column:
        def sample_next_shard(drawn: Column, end: Column) -> Column:
            shard = size(drawn)
            start, n_drawn = (
                coalesce(get(totals, shard - 1), lit(0)) for totals in (ends, drawn)
            )
            later_slots = element_at(ends, -1) - end
            count = sample_hypergeometric(
                end - start, later_slots, sample_size - n_drawn, xxhash64(seed, shard)
            )
            return concat(drawn, array(n_drawn + count))

        return aggregate(ends, array().cast("array<long>"), sample_next_shard)

    return let(n_draws, sample_all_shards)


def _assign_shards(
    ranked: DataFrame, n_shards: int, n_parts: int, seed: int
) -> DataFrame:
    """Add the ``shard`` for each row's ``rank``, a random ``part`` of that shard and a random sort key ``draw``.

    Each part is permuted separately, so a whole shard never has to fit in one task.
    """
    steps = [1 << bit for bit in reversed(range(n_shards.bit_length()))]
    shard_index = aggregate(
        lit(steps),
        lit(0),
        lambda index, step: when(
            get("ends", index + step - 1) <= col("rank"), index + step
        ).otherwise(index),
    )
    partition_error = raise_error(
        "the input's partitions changed between two reads; pass is_stored=False"
    )
    return ranked.withColumns(
        {
            "shard": when(col("rank") < element_at("ends", -1), shard_index).otherwise(
                partition_error
            ),
            "part": pmod(
                xxhash64(lit(seed), lit("part"), "block", "rank"), lit(n_parts)
            ),
            "draw": xxhash64(lit(seed), lit("draw"), "block", "rank"),
        }
    ).drop("ends")


def _compute_part_offsets(
    matrix: DataFrame, n_shards: int, n_parts: int, seed: int
) -> DataFrame:
    """Compute ``first_slot`` for the ``n_shards * n_parts`` parts from the matrix, without scanning the input."""
    stride = 1 << 16
    last_rank = element_at("ends", -1) - 1
    ranks = (
        spread(matrix, "block")
        .withColumn(
            "start", explode(sequence(lit(0).cast("long"), last_rank, lit(stride)))
        )
        .withColumn(
            "rank",
            explode(sequence("start", least(col("start") + stride - 1, last_rank))),
        )
    )
    part_sizes = (
        _assign_shards(ranks, n_shards, n_parts, seed).groupBy("shard", "part").count()
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    return part_sizes.select(
        "shard", "part", (cumulative_count - col("count")).alias("first_slot")
    )
