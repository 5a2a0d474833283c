"""A merge-on-read Parquet table whose upsert and lookup costs scale with the affected data."""

import json
from collections.abc import Collection, Sequence
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from barframe.plans.top import first_per_key
from barframe.sinks.folder import Folder

# Compact pending upserts into their partitions after this many, to keep reads cheap.
COMPACT_AFTER = 64

# Config key and default for a new table's bucket count.
BUCKETS_SETTING = "spark.barframe.table.buckets"
DEFAULT_BUCKETS = 16

_DEFINITION = "_table.json"
_FULL = "full"
_CHANGES = "changes"
_MERGED = "merged"

# Parquet stores min/max statistics per page, so a lookup in sorted changes skips all but a few small pages.
_SMALL_PAGES = {"parquet.page.row.count.limit": 1024}


class KeyedTable:
    """A table with one row per key, stored as numbered commits that are merged on read.

    Each commit is an immutable directory published atomically, so an interrupted write loses no data.
    Streams number their commits by batch ID, which makes replays idempotent. Only one writer at a time is supported.

    Rows are partitioned by a hash bucket of the first key column and by ``era``, an integer SQL expression over
    the keys such as ``year(bar_date)``. An upsert writes only its own rows, sorted by bucket. Periodic compaction
    merges these changes into new versions of the affected partitions and leaves the others unchanged.

    By default the latest commit takes precedence for each key. If ``rank_by`` names ordering columns, the row
    with the lowest values is kept instead (the highest if ``descending``), regardless of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        rank_by: Sequence[str] = (),
        descending: bool = False,
        era: str = "0",
    ) -> None:
        """Create the table, or open an existing one with the same definition."""
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema).toNullable()
        self._keys = list(keys)
        self._ranking = [desc(name) if descending else asc(name) for name in rank_by]
        self._era = expr(era)
        if self._folder.holds(_DEFINITION):
            self._buckets = json.loads(self._folder.read_note(_DEFINITION))["buckets"]
        else:
            self._buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        definition = {
            "schema": schema,
            "keys": keys,
            "rank_by": rank_by,
            "descending": descending,
            "era": era,
        }
        self._folder.claim(_DEFINITION, {"table": definition, "buckets": self._buckets})
        self._partitions_in = cache(
            lambda name: Folder(spark, self._folder.child(name)).names()
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, for example to read it while another application writes to it."""
        return cls(
            spark,
            path,
            **json.loads(Folder(spark, path).read_note(_DEFINITION))["table"],
        )

    def commits(self) -> list[int]:
        """Return the commit IDs in ascending order."""
        return sorted({commit_id for commit_id, _ in self._listing()})

    def replace(self, rows: DataFrame) -> None:
        """Commit ``rows`` as a full snapshot that replaces the table's contents."""
        self._add_partitions(
            _format_commit_name(self._next_commit(), _FULL),
            rows.select(self._schema.names),
        )

    def upsert(
        self, rows: DataFrame, commit: int | None = None, deleted: Column | None = None
    ) -> None:
        """Upsert ``rows``, which must have unique keys. The write is skipped if ``commit`` already exists.

        Rows matching the ``deleted`` predicate are written as tombstones that delete their keys.
        """
        commit = self._next_commit() if commit is None else commit
        if not self._folder.holds(_format_commit_name(commit, _CHANGES)):
            metadata = expr(f"{commit}L AS _commit"), (
                lit(False) if deleted is None else deleted
            ).alias("_deleted")
            changes_df = rows.select(
                *self._schema.names, *metadata, self._bucket().alias("_bucket")
            )
            sorted_df = changes_df.sortWithinPartitions("_bucket", *self._keys[1:])
            self._folder.add_table(
                _format_commit_name(commit, _CHANGES), sorted_df, **_SMALL_PAGES
            )
        if len(self._needed()[1]) >= COMPACT_AFTER:
            self.compact()

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        where: Column | None = None,
        by_first_key: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding commit ``before``.

        ``matching`` contains the first key column's values to look up; other buckets are pruned. ``where`` is pushed
        down to the scan, so it must match a row's current version if it matches any version, as a key predicate does.

        ``by_first_key`` repartitions the changes by the first key column, so a downstream grouping on it can reuse
        the shuffle. Use it when the number of rows per value of that column is bounded.
        """

        def apply_filters(df: DataFrame) -> DataFrame:
            df = df if where is None else df.filter(where)
            return (
                df
                if matching is None
                else df.join(matching, self._keys[0], "left_semi")
            )

        partitions, change_dirs = self._needed(before)
        changes_df = self._scan(change_dirs)
        if matching is not None and (partitions or change_dirs):
            buckets = {
                bucket
                for (bucket,) in matching.select(self._bucket()).distinct().collect()
            }
            partitions = {
                part_id: name
                for part_id, name in partitions.items()
                if part_id % self._buckets in buckets
            }
            changes_df = changes_df.filter(col("_bucket").isin(buckets))
        base_df = apply_filters(self._scan(partitions.values()))
        changes_df = apply_filters(changes_df)
        if not change_dirs:
            return self._live(base_df)
        if partitions:
            return self._live(self._combine(base_df, changes_df))
        return self._live(
            self._winners(
                changes_df.repartition(self._keys[0]) if by_first_key else changes_df
            )
        )

    def may_hold(self, where: Column, before: int | None = None) -> bool:
        """Return whether any row version matches ``where``. Stops at the first match and needs no shuffle."""
        partitions, change_dirs = self._needed(before)
        return (
            not self._scan([*partitions.values(), *change_dirs]).filter(where).isEmpty()
        )

    def read_commit(self, commit: int) -> DataFrame:
        """Read the rows inserted or updated by a single upsert."""
        return self._live(self._scan([_format_commit_name(commit, _CHANGES)]))

    def compact(self) -> None:
        """Merge pending changes into the affected partitions."""
        partitions, change_dirs = self._needed()
        if change_dirs:
            changes_df = self._scan(change_dirs)
            affected_partitions = {
                part_id
                for (part_id,) in changes_df.select(self._partition())
                .distinct()
                .collect()
            }
            base_df = self._scan(
                [
                    name
                    for part_id, name in partitions.items()
                    if part_id in affected_partitions
                ]
            )
            # Retain new tombstones for one version, so that a fully deleted partition still gets a new version.
            merged_df = self._combine(
                base_df.filter("_deleted IS NOT TRUE"), changes_df
            )
            self._add_partitions(
                _format_commit_name(self.commits()[-1], _MERGED),
                merged_df.select(*self._schema.names, "_deleted"),
            )

    def superseded(self) -> list[str]:
        """List directories the caller can delete because no new read or replay of the last commit needs them."""
        last_commit = self._next_commit() - 1
        required_dirs = {_format_commit_name(last_commit, _CHANGES)}
        for partitions, change_dirs in (
            self._needed(),
            self._needed(before=last_commit),
        ):
            required_dirs.update(partitions.values(), change_dirs)
        all_dirs = []
        for name in self._folder.names():
            all_dirs += (
                [name]
                if name.endswith(_CHANGES)
                else [f"{name}/{part}" for part in self._partitions_in(name)]
            )
        return [
            self._folder.child(name) for name in all_dirs if name not in required_dirs
        ]

    def _bucket(self) -> Column:
        return pmod(xxhash64(self._keys[0]), lit(self._buckets))

    def _partition(self) -> Column:
        return self._era.cast("long") * self._buckets + self._bucket()

    def _add_partitions(self, name: str, rows: DataFrame) -> None:
        rebalanced_df = rows.withColumn("partition", self._partition()).hint(
            "rebalance", "partition"
        )
        self._folder.add_table(
            name,
            rebalanced_df.sortWithinPartitions("partition", *self._keys[1:]),
            "partition",
        )

    def _combine(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti")
        if self._ranking:
            changes_df = changes_df.unionByName(
                base_df.join(changes_df, self._keys, "left_semi")
            )
        return unchanged_df.unionByName(self._winners(changes_df))

    def _winners(self, changes_df: DataFrame) -> DataFrame:
        return first_per_key(changes_df, self._keys, [*self._ranking, desc("_commit")])

    def _live(self, rows: DataFrame) -> DataFrame:
        return rows.filter("_deleted IS NOT TRUE").select(self._schema.names)

    def _scan(self, names: Collection[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_commit", "long")
            .add("_deleted", "boolean")
            .add("_bucket", "long")
        )
        if not names:
            return self._spark.range(0).limit(0).to(schema)
        return self._spark.read.schema(schema).parquet(
            *map(self._folder.child, names), recursiveFileLookup=True
        )

    def _needed(self, before: int | None = None) -> tuple[dict[int, str], list[str]]:
        """Return the directory of each partition's latest version, and the directories of uncompacted changes."""
        partitions, change_dirs = {}, []
        for commit_id, kind in self._listing():
            name = _format_commit_name(commit_id, kind)
            if before is not None and commit_id >= before:
                break
            if kind == _CHANGES:
                change_dirs.append(name)
            else:
                new_partitions = {
                    int(part.split("=")[1]): f"{name}/{part}"
                    for part in self._partitions_in(name)
                }
                partitions = (
                    new_partitions if kind == _FULL else partitions | new_partitions
                )
                change_dirs = []
        return partitions, change_dirs

    def _listing(self) -> list[tuple[int, str]]:
        return [
            (int(commit_id), kind)
            for commit_id, kind in (name.split("-") for name in self._folder.names())
        ]

    def _next_commit(self) -> int:
        return max(self.commits(), default=-1) + 1


def _format_commit_name(commit: int, kind: str) -> str:
    return f"{commit:012d}-{kind}"
