"""Test sink failure recovery, idempotent writes and overwrite protection."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from barframe.sinks import keyed_table
from barframe.sinks.keyed_table import KeyedTable
from barframe.sinks.outputs import JobOutputs
from barframe.sinks.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    new_scratch_path,
)
from tests.comparison import assert_same_rows

SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), SCHEMA
    ).coalesce(1)


def content(table, **options):
    rows = table.read(**options).collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def with_injected_failure(df):
    return df.filter("assert_true(value < 0) IS NULL")


def test_upserts_update_insert_and_delete_rows(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    assert content(table) == {}
    table.replace(pairs(a=1, b=1, c=1))
    table.upsert(pairs(b=2, d=2))
    changes_df = pairs(b=None, c=3)
    table.upsert(changes_df, deleted=changes_df.key == "c")
    assert content(KeyedTable.open(spark, tmp_path)) == {"a": 1, "b": None, "d": 2}
    assert content(table, before=2) == {"a": 1, "b": 2, "c": 1, "d": 2}
    assert content(table, matching=pairs(a=0, d=0).select("key")) == {"a": 1, "d": 2}


def test_keeps_top_ranked_row_regardless_of_commit_order(spark, tmp_path, pairs):
    table = KeyedTable(
        spark, tmp_path, SCHEMA, ["key"], rank_by=["value"], descending=True
    )
    table.upsert(pairs(a=5, b=5))
    table.compact()
    table.upsert(pairs(a=9, b=1))
    table.upsert(pairs(a=7))
    assert content(KeyedTable.open(spark, tmp_path)) == {"a": 9, "b": 5}


def test_failed_and_replayed_commits_leave_table_unchanged(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(pairs(a=1), commit=0)
    with pytest.raises(PySparkException):
        table.upsert(with_injected_failure(pairs(a=2)))
    table.upsert(pairs(a=3), commit=0)
    assert (table.commits(), content(table)) == ([0], {"a": 1})


def test_compaction_supersedes_older_commits(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.upsert(pairs(a=1, b=1))
    table.upsert(pairs(a=2))
    assert table.superseded() == []
    table.upsert(pairs(c=3))
    active_dirs = {
        Path(path).parent.name
        for path in table.read().inputFiles() + table.read(before=2).inputFiles()
    }
    assert len(table.superseded()) == 2 and active_dirs.isdisjoint(
        Path(path).name for path in table.superseded()
    )
    assert content(table) == {"a": 2, "b": 1, "c": 3}


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path, configure):
    df = spark.range(3000).selectExpr(
        "string(id % 100) AS key", "int(id DIV 100) - 10 AS value"
    )
    configure(keyed_table.BUCKETS_SETTING, 4)
    KeyedTable(
        spark, tmp_path, SCHEMA, ["key", "value"], era="floor(value / 10)"
    ).replace(df)
    configure(keyed_table.BUCKETS_SETTING, 5)
    table = KeyedTable.open(spark, tmp_path)
    files = set(table.read().inputFiles())
    assert (
        len(files) == 12
        and len(table.read(matching=df.filter("key = '7'").select("key")).inputFiles())
        == 3
    )

    table.upsert(df.filter("key = '7' AND value = -3"), deleted=lit(True))
    table.compact()
    assert len(files - set(table.read().inputFiles())) == 1
    assert_same_rows(table.read(), df.filter("key <> '7' OR value <> -3"))
    table.upsert(df.filter("value < 0"), deleted=lit(True))
    table.compact()
    assert_same_rows(KeyedTable.open(spark, tmp_path).read(), df.filter("value >= 0"))


def test_rerun_writes_only_missing_outputs(tmp_path, pairs):
    with pytest.raises(PySparkException):
        JobOutputs(tmp_path, "job", [pairs()]).write_all(
            done=pairs(a=1), stopped=with_injected_failure(pairs(a=1))
        )
    outputs = JobOutputs(tmp_path, "job", [pairs()]).write_all(
        done=with_injected_failure(pairs(a=2)), stopped=pairs(a=2)
    )
    assert {name: dict(df.collect()) for name, df in outputs.items()} == {
        "done": {"a": 1},
        "stopped": {"a": 2},
    }


def test_different_runs_cannot_share_output_dir(spark, tmp_path, pairs):
    input_df = materialize(pairs(a=1), "input")
    JobOutputs(tmp_path / "run", "job", [input_df], size=1)
    with pytest.raises(ValueError, match="in use"):
        JobOutputs(tmp_path / "run", "job", [input_df], size=2)
    with pytest.raises(ValueError, match="in use"):
        JobOutputs(tmp_path / "run", "job", [materialize(input_df, "input")], size=1)
    with pytest.raises(ValueError, match="not empty"):
        KeyedTable(spark, tmp_path, SCHEMA, ["key"])


def test_scratch_tables_use_configured_checkpoint_dir(spark, pairs):
    (path,) = materialize(pairs(a=1), "test").inputFiles()
    assert path.startswith(f"file://{spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY)}/")


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        new_scratch_path(cluster_spark, "test")


def test_local_mode_does_not_require_or_set_checkpoint_dir():
    local_spark = Mock()
    local_spark.conf.get.return_value = (
        local_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    local_spark.sparkContext.master = "local[2]"
    assert (
        Path(new_scratch_path(local_spark, "one")).parent
        == Path(new_scratch_path(local_spark, "two")).parent
    )
    local_spark.sparkContext.setCheckpointDir.assert_not_called()
