"""Run streaming queries that can be stopped at any time and resumed from their checkpoints."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barframe.session import SHUFFLE_PARTITIONS_CONFIG_KEY, get_shuffle_partitions
from barframe.sinks.keyed_table import KeyedTable

# Defaults that the session config can override. State can outgrow the heap, so it is kept on disk.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup so that no query starts while another's temporary config is being unset.
_QUERY_START_LOCK = Lock()


class LiveJob:
    """A group of streaming queries that store their tables and checkpoints under one directory.

    Use it as a context manager, which waits for the queries on exit. Without a trigger ``interval``
    they process the available data and stop. With one, such as ``"1 minute"``, they keep running.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def wait(self) -> None:
        """Block until all queries terminate, or raise as soon as one fails."""
        running = self.queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def table(
        self, name: str, schema: str, keys: Sequence[str], **options: object
    ) -> KeyedTable:
        return KeyedTable(
            self._spark, f"{self._folder}/{name}", schema, keys, **options
        )

    def append(self, name: str, rows: DataFrame) -> None:
        """Append each row exactly once to the Parquet directory ``name``."""
        self._start(
            name,
            rows.writeStream.format("parquet").option("path", f"{self._folder}/{name}"),
        )

    def upsert(
        self, name: str, rows: DataFrame, keys: Sequence[str], **options: object
    ) -> KeyedTable:
        """Upsert a streaming aggregate into the table ``name``, writing only the groups that change."""
        table = self.table(name, rows.schema.toDDL(), keys, **options)
        self.on_each_batch(
            name, rows, lambda batch, batch_id: commit_batch(table, batch, batch_id)
        )
        return table

    def on_each_batch(
        self, name: str, rows: DataFrame, handler: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``handler(batch, batch_id)`` for each micro-batch. The last batch may be replayed after a restart."""
        self._start(name, rows.writeStream.outputMode("update").foreachBatch(handler))

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}/checkpoints/{name}"
        ).trigger(**self._trigger)
        shuffle_config = {
            SHUFFLE_PARTITIONS_CONFIG_KEY: str(get_shuffle_partitions(self._spark))
        }
        with _QUERY_START_LOCK, _temporary_config_defaults(
            self._spark, _STATE_STORE_CONFIG | shuffle_config
        ):
            self.queries.append(writer.start())


def commit_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Commit the output of a stateful query under its batch id."""
    if batch_id in table.commits():
        # Spark commits its state store only when a batch is evaluated, so force evaluation of a replayed batch.
        batch.write.format("noop").mode("append").save()
    table.upsert(batch, batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse within a batch, and unpersist it on exit."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def _temporary_config_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set missing config keys. A query copies the session config at startup, so they need not persist."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
