"""Batch job outputs: a directory of plain Parquet tables, each written exactly once."""

import hashlib
import json
import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from barframe.sinks.folder import Folder

# A DataFrame, or a callable that builds one. Use a callable for operators that eagerly trigger Spark jobs,
# since it is skipped if the table has already been written.
Table = DataFrame | Callable[[], DataFrame]

_RUN_MANIFEST_FILE = "_run.json"


class JobOutputs:
    """Writes a job's tables, skipping those completed by a previous attempt.

    A run manifest records the job, its settings and a fingerprint of the input files' paths, sizes and modification
    times. A run with a different manifest is rejected, since it would return or mix in another run's tables.
    """

    def __init__(
        self, path: str, job: str, inputs: Sequence[DataFrame], **settings: object
    ) -> None:
        self._spark = inputs[0].sparkSession
        self._folder = Folder(self._spark, path)
        self._folder.claim(
            _RUN_MANIFEST_FILE,
            {
                "job": job,
                "settings": settings,
                "input_files": _fingerprint_files(inputs),
            },
        )

    def write(self, name: str, table: Table) -> DataFrame:
        """Write the table if it does not exist, then read it back from storage."""
        if self._folder.holds(name):
            return self._spark.read.parquet(self._folder.child(name))
        df = table() if callable(table) else table
        self._folder.add_table(name, df)
        return self._spark.read.schema(df.schema).parquet(self._folder.child(name))

    def write_all(self, **tables: Table) -> dict[str, DataFrame]:
        """Write independent tables concurrently using :meth:`write`."""
        writes = [partial(self.write, name, table) for name, table in tables.items()]
        return dict(zip(tables, run_concurrent_writes(self._spark, writes)))

    def write_json(self, name: str, content: object) -> None:
        """Write a small JSON file if it does not exist."""
        if not self._folder.holds(name):
            self._folder.add_note(name, json.dumps(content, indent=2))


def run_concurrent_writes(
    spark: SparkSession, writes: Sequence[Callable[[], object]]
) -> list:
    """Run independent writes concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    return [future.result() for future in futures]


def _fingerprint_files(inputs: Sequence[DataFrame]) -> str:
    """Hash the paths, sizes and modification times of the input files.

    Each directory is listed once, which is far cheaper on remote storage than one request per file.
    """
    input_paths = {
        posixpath.split(unquote(uri)) for df in inputs for uri in df.inputFiles()
    }
    files = [
        file
        for folder in {folder for folder, _ in input_paths}
        for file in Folder(inputs[0].sparkSession, folder).files()
        if (folder, posixpath.basename(file.path)) in input_paths
    ]
    return hashlib.sha256(json.dumps(sorted(files)).encode()).hexdigest()
