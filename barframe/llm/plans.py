"""Building blocks for jobs with skewed data, where one group may hold a large share of all rows."""

import pickle
from collections.abc import Callable, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from barframe.functions.windows import cumulative_frame
from barframe.session import get_shuffle_partitions
from barframe.sinks.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` to a table in the shared directory, with shuffle file cleanup enabled.

    Otherwise shuffle files remain until the next garbage collection, and disk usage grows with each step of a job.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its kernel code.

    Each Python worker unpickles the model once and reuses it, including any cached state, across tasks.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as ``content``. Uses cloudpickle, as task closures do, so that kernels are pickled by value."""

    def __init__(self, content: object) -> None:
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    having: Column | None = None,
    how: str = "inner",
    **aggs: AggregateSpec
) -> DataFrame:
    """Compute ``aggs`` grouped by ``keys``, which must not be null, and join the results back to each row.

    Groups are salted by the ``key`` column to handle skew. The final aggregation sees only one partial result per
    salt, and the join uses the same salt. ``having`` filters the groups, and ``how`` is the join type.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64("key"), lit(get_shuffle_partitions(rows.sparkSession)))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = partials.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted.join(
        totals if having is None else totals.filter(having), [*keys, "_salt"], how
    ).drop("_salt")


def running_total(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the inclusive cumulative sum of ``value`` per group. ``order_by`` must have no ties.

    Rows are range-partitioned to spread large groups over many tasks. Each partition computes a local cumulative sum,
    offset by the totals of the preceding partitions. Only a partition's first group can have an offset, so at most one
    row per partition is broadcast. ``rows`` is evaluated twice, and the ``group_by`` columns must not be null.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *group_by, *order_by
    )
    materialized = settle(
        partitioned.withColumns({"_range": spark_partition_id(), "_value": value}),
        "ranges",
    )
    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy(*group_by, "_range")
        .agg(F.sum("_value").alias("_value"))
        .select(
            *group_by,
            "_range",
            F.sum("_value").over(preceding_partitions).alias("_carry")
        )
        .filter(isnotnull("_carry"))
    )
    local_sum = F.sum("_value").over(
        cumulative_frame(Window.partitionBy(*group_by, "_range").orderBy(*order_by))
    )
    return (
        materialized.join(broadcast(offsets), [*group_by, "_range"], "left")
        .withColumn(name, local_sum + coalesce("_carry", lit(0)))
        .drop("_range", "_value", "_carry")
    )
