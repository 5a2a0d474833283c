"""Directory operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    length: int
    modified: int


class Folder:
    """Lists a directory and atomically writes tables and small metadata files to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, including the file system scheme."""
        return (
            self._files.makeQualified(self._hadoop_path(self.child(name)))
            .toUri()
            .toASCIIString()
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        path = self._hadoop_path(self.path)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def files(self, recursive: bool = False) -> Iterator[FileInfo]:
        """Yield non-hidden files, including the empty ones that Spark's readers skip."""
        pending_dirs = [self._hadoop_path(self.path)]
        while pending_dirs:
            for status in self._files.listStatus(pending_dirs.pop()):
                path = status.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if status.isFile():
                    yield FileInfo(
                        path.toString(), status.getLen(), status.getModificationTime()
                    )
                elif recursive:
                    pending_dirs.append(path)

    def claim(self, name: str, metadata: dict) -> None:
        """Write ``metadata`` to a new or empty directory, or validate that it matches the stored metadata."""
        metadata_json = json.dumps(metadata, default=str, sort_keys=True)
        if self.holds(name):
            if (stored_json := self.read_note(name)) != metadata_json:
                raise ValueError(
                    f"{self.path} is in use for something else, {stored_json}; choose a new folder"
                )
        elif self.names():
            raise ValueError(f"{self.path} is not empty; choose a new folder")
        else:
            self.add_note(name, metadata_json)

    def add_table(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        **options: object,
    ) -> None:
        """Write ``rows`` as Parquet to a staging directory, then atomically rename it to ``name``."""
        staging_name = self._draft_name(name)
        rows.write.options(**options).parquet(
            self.child(staging_name), partitionBy=partition_by
        )
        self._publish(staging_name, name)

    def add_note(self, name: str, text: str) -> None:
        staging_name = self._draft_name(name)
        stream = self._files.create(self._hadoop_path(self.child(staging_name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._publish(staging_name, name)

    def read_note(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @staticmethod
    def _draft_name(name: str) -> str:
        return f"_draft-{name}-{uuid.uuid4().hex}"

    def _publish(self, staging_name: str, name: str) -> None:
        if self.holds(name):
            raise FileExistsError(f"{self.child(name)} already exists")
        if not self._files.rename(
            self._hadoop_path(self.child(staging_name)),
            self._hadoop_path(self.child(name)),
        ):
            raise OSError(
                f"could not rename {self.child(staging_name)} to {self.child(name)}"
            )
