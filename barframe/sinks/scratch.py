"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Results are read lazily from here, so the library leaves the files in place. They lie under one
folder per application, which can be removed once that application has ended.
"""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from barframe.session import is_local

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_scratch_dir(spark).rstrip('/')}/barframe-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics for deciding whether to broadcast the table.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return checkpoint_dir or _get_local_scratch_dir()


@cache
def _get_local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="barframe-")
