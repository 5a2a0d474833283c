"""Helpers for inspecting the caller's Spark session."""

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode if it is not configured."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONFIG_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONFIG_KEY))
