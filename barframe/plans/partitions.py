"""Partitioning helpers for stages that are expensive relative to their input size."""

from pyspark.sql import Column, DataFrame

from barframe.session import get_shuffle_partitions


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all of the session's shuffle partitions.

    Adaptive query execution (AQE) coalesces partitions by size in bytes, which limits parallelism for
    downstream steps with a high fan-out or per-row cost. An explicit partition count prevents this.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_if_needed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan with :func:`spread` only if it has too few partitions to keep the cluster busy."""
    is_underpartitioned = (
        2 * rows.rdd.getNumPartitions()
        <= rows.sparkSession.sparkContext.defaultParallelism
    )
    return spread(rows, *keys) if is_underpartitioned else rows


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )
