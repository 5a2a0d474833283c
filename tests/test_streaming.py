"""Test that streaming tables match batch results across restarts, replays and out-of-order input."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barframe.queries import streams
from barframe.queries.loading import LOAD_EXTRACTS_SQL
from barframe.sinks.keyed_table import KeyedTable
from barframe.sources.downloads import undated_rows
from barframe.sources.tables import TABLE_SCHEMAS, read_table, read_tables
from barframe.streaming import daily, feed, ingest
from barframe.streaming.job import LiveJob
from barframe.streaming.sources import replay_table, read_folder_stream
from tests.comparison import assert_same_rows, run_sql
from tests.markets import (
    make_arrow_table,
    make_edge_case_market,
    make_bars_from_closes,
    write_market,
)
from tests.metrics import work_done

LIVE_TABLES = {
    ingest.load_extracts: (streams.STREAM_LOAD_EXTRACTS_SQL, "extract_files"),
    ingest.upsert_downloads: (streams.STREAM_UPSERT_DOWNLOADS_SQL, "download_rows"),
    daily.bar_indicators: (streams.STREAM_BAR_INDICATORS_SQL, "daily_bars"),
    daily.top_returns: (streams.STREAM_TOP_RETURNS_SQL, "daily_bars"),
    daily.best_symbols: (streams.STREAM_BEST_SYMBOL_SQL, "daily_bars", "watchlists"),
    feed.candles: (streams.STREAM_CANDLES_SQL, "intraday_bars"),
    feed.moving_average: (streams.STREAM_MOVING_AVERAGE_SQL, "intraday_bars"),
    feed.running_profile: (streams.STREAM_RUNNING_PROFILE_SQL, "intraday_bars"),
    feed.activity_sessions: (streams.STREAM_FEED_SESSIONS_SQL, "intraday_bars"),
    feed.price_alerts: (streams.STREAM_PRICE_ALERTS_SQL, "intraday_bars", "daily_bars"),
}


class LandingZone:
    """Test harness that writes files to a landing directory and restarts a streaming job to process them."""

    def __init__(self, spark, folder, table, start, *args, **kwargs):
        self.output = folder / "output"
        self._folder = folder / "landing"
        self._table = table
        self._spark = spark
        self._start = lambda job, stream: start(job, stream, *args, **kwargs)
        self._folder.mkdir()

    def land(self, rows):
        pq.write_table(
            make_arrow_table(self._table, rows),
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
        )
        return self

    def catch_up(self):
        with LiveJob(self._spark, str(self.output)) as job:
            return self._start(
                job,
                read_folder_stream(
                    self._spark, str(self._folder), TABLE_SCHEMAS[self._table], 1
                ),
            )


def make_feed_message(feed_id, time, close=10.0):
    return (
        feed_id,
        "AAA",
        f"2024-03-18 {time}",
        f"2024-03-18 {time}",
        close,
        close,
        close,
        close,
        1,
    )


@pytest.mark.parametrize("start", LIVE_TABLES, ids=lambda start: start.__name__)
def test_crash_after_commit_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, monkeypatch, start
):
    reference_sql, source_table, *static_tables = LIVE_TABLES[start]
    rows = make_edge_case_market()[source_table]
    random.Random(5).shuffle(rows)
    landing = LandingZone(
        spark,
        tmp_path,
        source_table,
        start,
        *read_tables(spark, awkward, *static_tables),
    )
    landing.land(rows[0::3]).catch_up().compact()

    def upsert_and_crash(*args, upsert=KeyedTable.upsert, **kwargs):
        upsert(*args, **kwargs)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_crash)
        landing.land(rows[1::3]).catch_up()

    table = landing.land(rows[2::3]).catch_up()
    expected = run_sql(reference_sql, awkward)
    assert_same_rows(table.read().select(expected.column_names), expected)
    assert_side_tables(spark, awkward, landing.output, start)


def assert_side_tables(spark, market, output_dir, start):
    if start is ingest.load_extracts:
        bars = spark.read.parquet(str(output_dir / "extract_bars")).drop("other_fields")
        assert_same_rows(bars, run_sql(LOAD_EXTRACTS_SQL, market))
    if start is ingest.upsert_downloads:
        invalid_date_df = spark.read.parquet(str(output_dir / "undated_rows"))
        assert_same_rows(
            invalid_date_df, undated_rows(read_table(spark, market, "download_rows"))
        )
    if start is feed.candles:
        reference_sql = """
            SELECT DISTINCT *, if(bar_ts IS NULL, 'no time', 'late') AS reason FROM intraday_bars
            WHERE bar_ts IS NULL OR received_at > bar_ts + INTERVAL 10 MINUTES
        """
        assert_same_rows(
            KeyedTable.open(spark, output_dir / "set_aside").read(),
            run_sql(reference_sql, market),
        )


def test_backfilled_bar_rewrites_only_affected_rows(spark, tmp_path):
    bars = make_bars_from_closes("AAA", [float(day * day % 17) for day in range(300)])
    landing = LandingZone(spark, tmp_path, "daily_bars", daily.bar_indicators)
    # The missing bar falls on the first day of a 31-day month.
    landing.land(bars[:60] + bars[61:]).catch_up()
    table = landing.land([bars[60]]).catch_up()
    assert table.read_commit(1).count() == 31
    market = write_market(tmp_path / "market", {"daily_bars": bars})
    assert_same_rows(
        table.read().drop("close_price"),
        run_sql(streams.STREAM_BAR_INDICATORS_SQL, market),
    )


def test_late_bar_merges_two_sessions(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "intraday_bars", feed.activity_sessions)
    landing.land(
        [
            make_feed_message(1, "10:00"),
            make_feed_message(2, "11:00"),
            make_feed_message(3, "11:30:01"),
        ]
    )
    assert landing.catch_up().read().count() == 3
    sessions = (
        landing.land([make_feed_message(4, "10:30"), make_feed_message(1, "10:00")])
        .catch_up()
        .read()
        .orderBy("first_ts")
    )
    assert [row[1:] for row in sessions.collect()] == [
        (datetime(2024, 3, 18, 10), datetime(2024, 3, 18, 11), 3, 1800.0),
        (datetime(2024, 3, 18, 11, 30, 1), datetime(2024, 3, 18, 11, 30, 1), 1, None),
    ]


def long_histories():
    return [
        bar
        for i in range(100)
        for bar in make_bars_from_closes(f"S{i}", [10.0] * 2000, date(2018, 1, 1))
    ]


@pytest.mark.parametrize("is_compacted", [False, True])
def test_single_new_bar_avoids_full_indicator_scan(spark, tmp_path, is_compacted):
    landing = LandingZone(spark, tmp_path, "daily_bars", daily.bar_indicators)
    table = landing.land(long_histories()).catch_up()
    if is_compacted:
        table.compact()
    with work_done(spark) as metrics:
        table = landing.land(
            make_bars_from_closes("S7", [31.0], date(2023, 6, 24))
        ).catch_up()
    assert 0 < metrics["rows_read"] < 0.2 * 200_000
    assert [row[2:] for row in table.read_commit(1).collect()] == [(31, 21, 21, 11)]


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_large_backfill_scans_stored_indicators_once(
    spark, configure, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    bars = [
        bar
        for symbol in ("AAA", "BBB")
        for bar in make_bars_from_closes(
            symbol, [day * day % 17 for day in range(1000)]
        )
    ]
    landing = LandingZone(spark, tmp_path, "daily_bars", daily.bar_indicators)
    landing.land(bars[0::2]).catch_up()
    with work_done(spark) as metrics:
        table = landing.land(bars[1::2]).catch_up()
    # The 1,000 new bars are read twice: once for their date ranges and once for their close prices.
    assert 0 < metrics["rows_read"] < 3100
    market = write_market(tmp_path / "market", {"daily_bars": bars})
    assert_same_rows(
        table.read().drop("close_price"),
        run_sql(streams.STREAM_BAR_INDICATORS_SQL, market),
    )


def test_indicators_handle_long_gaps_nulls_duplicates_and_empty_batches(
    spark, tmp_path
):
    bars = make_bars_from_closes("AAA", [1, 2, 6, None, 11], date(2015, 1, 1), step=400)
    duplicate_bars = make_bars_from_closes("BBB", [5]) * 2
    null_symbol_bars = make_bars_from_closes(None, [7])
    null_date_bars = [("CCC", None, 10, 12, 8, 9, 100)]
    landing = LandingZone(spark, tmp_path, "daily_bars", daily.bar_indicators)
    table = (
        landing.land(bars[:2] + bars[3:] + null_date_bars)
        .land([])
        .land([bars[2], *duplicate_bars, *null_symbol_bars])
        .catch_up()
    )
    assert [
        (row.symbol, *row[2:])
        for row in table.read().orderBy("symbol", "bar_date").collect()
    ] == [
        (None, 7, None, 0, 7),
        ("AAA", 1, None, 0, 1),
        ("AAA", 2, 1, 0, 1.5),
        ("AAA", 6, 4, 0, 3),
        ("AAA", None, None, None, 3),
        ("AAA", 11, None, 0, 5),
        ("BBB", 5, None, 0, 5),
        ("CCC", 9, None, 0, 9),
    ]


def test_alerts_scan_daily_bars_once_across_batches(spark, tmp_path):
    bars = read_table(
        spark,
        write_market(tmp_path / "market", {"daily_bars": long_histories()}),
        "daily_bars",
    )
    landing = LandingZone(spark, tmp_path, "intraday_bars", feed.price_alerts, bars)
    for feed_id in range(3):
        landing.land(
            [
                (
                    feed_id,
                    "S7",
                    *make_feed_message(feed_id, f"1{2 - feed_id}:00", 11.0)[2:],
                )
            ]
        )
    with work_done(spark) as metrics:
        table = landing.catch_up()
    assert 200_000 <= metrics["rows_read"] < 202_000
    assert [(row.feed_id, row.prev_close) for row in table.read().collect()] == [
        (2, 10.0)
    ]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_runs_multiple_batches_and_leaves_spark_session_unchanged(
    spark, awkward, tmp_path, files
):
    read_table(spark, awkward, "daily_bars").repartition(files).write.parquet(
        str(tmp_path / "daily_bars.parquet")
    )
    original_conf = spark.conf.getAll
    with LiveJob(spark, str(tmp_path / "output")) as job:
        table = daily.top_returns(job, replay_table(spark, tmp_path, "daily_bars"))
    assert table.commits() == [0, 1, 2]
    assert spark.conf.getAll == original_conf and not spark.streams.active
