"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, pmod, xxhash64

from barframe.plans.partitions import fits_broadcast, spread
from barframe.session import get_shuffle_partitions

SALT_COLUMN = "_salt"

# Only this many of the most frequent keys are salted, which bounds the broadcast below. Any other
# key holds less than 1/4096 of the rows, and is joined in full without salting.
MAX_SALTED_KEYS = 4096

REQUESTS_PER_SALT = 16

# More salts than this would replicate the right side without further reducing skew on the left.
_SALTS_PER_PARTITION = 4


def salted_join(
    askers: DataFrame,
    answers: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keep_salt: bool = False,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``askers`` (left side) to ``answers`` (right side), salting hot keys.

    A typical case is joining requests to their symbol's bars. A million requests for one symbol are
    small in bytes, so Spark's skew join optimization leaves them in one task, which must then emit
    billions of rows. Spark also does not split a join whose other side was just grouped by the same
    key. Here the left rows of a hot key are hashed into salt buckets averaging at least
    :data:`REQUESTS_PER_SALT` rows, and the matching right rows are replicated to each bucket.

    The result is partitioned by ``on`` and :data:`SALT_COLUMN`. With ``keep_salt``, an aggregation or
    window whose keys include these reuses that partitioning, so the large join output is never
    shuffled. An inner join also avoids shuffling ``askers`` if it fits the broadcast threshold.
    ``answers`` is always shuffled, so filter out unneeded rows first.

    Key frequencies come from ``askers``, or from ``demand``: a cheaper table with a subset of the join keys.
    """
    demand = askers.select(*on) if demand is None else demand
    hot_keys = broadcast(
        demand.groupBy(demand.columns)
        .agg(expr(f"count(*) DIV {REQUESTS_PER_SALT} AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *demand.columns)
        .limit(MAX_SALTED_KEYS)
    )

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(hot_keys, demand.columns, "left")
            .withColumn(SALT_COLUMN, salt)
            .drop("_salts")
        )

    num_salts_sql = f"least(coalesce(_salts, 1), {_SALTS_PER_PARTITION * get_shuffle_partitions(askers.sparkSession)})"
    salted_left = add_salt(askers, pmod(xxhash64(*askers.columns), expr(num_salts_sql)))
    replicated_right = spread(
        add_salt(answers, expr(f"explode(sequence(0, {num_salts_sql} - 1))")),
        *on,
        SALT_COLUMN,
    )
    if how == "inner" and fits_broadcast(askers):
        joined = broadcast(salted_left).join(replicated_right, [*on, SALT_COLUMN])
    else:
        # Force a sort-merge join: Spark's size estimate ignores replication, so it might broadcast the right side.
        joined = spread(salted_left, *on, SALT_COLUMN).join(
            replicated_right.hint("merge"), [*on, SALT_COLUMN], how
        )
    return joined if keep_salt else joined.drop(SALT_COLUMN)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with at most one row per key, avoiding skew from hot keys.

    Uses a broadcast join if the table fits Spark's broadcast threshold, and a salted join otherwise.
    """
    return (
        rows.join(broadcast(table), list(on), how)
        if fits_broadcast(table)
        else salted_join(rows, table, on, how)
    )
