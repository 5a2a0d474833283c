"""Streaming sources backed by directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from barframe.settings import require_positive
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import TABLE_SCHEMAS, read_table, table_path

_MIN_ROWS_PER_TASK = 50_000


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, oldest first, with an explicit schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``batches`` micro-batches, to backfill a live table.

    A table with enough files is read in place. Otherwise it is first copied to scratch storage as smaller files.
    """
    require_positive("batches", batches)
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if len(df.inputFiles()) < max(batches, 2):
        path = new_scratch_path(spark, f"replay-{name}")
        batch_rows = math.ceil(df.count() / batches)
        batch_files = min(
            math.ceil((batch_rows + 1) / _MIN_ROWS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(batch_rows / batch_files)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_folder_stream(
        spark, path, TABLE_SCHEMAS[name], max(1, round(len(df.inputFiles()) / batches))
    )
