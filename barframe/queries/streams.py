"""Streaming queries. Each replays a stored table as a stream and returns the sink table once all input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barframe.queries import sql_parts as sql
from barframe.queries.rankings import TOP_DAILY_RETURNS_SQL
from barframe.sinks.keyed_table import KeyedTable
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import read_tables
from barframe.streaming import daily, feed, ingest
from barframe.streaming.job import LiveJob
from barframe.streaming.sources import replay_table


def _run_stream_replay(
    spark: SparkSession, data_dir: str, start: Callable[..., KeyedTable], *tables: str
) -> DataFrame:
    """Replay the first of ``tables`` through a streaming query and read its sink; any others are static inputs."""
    with LiveJob(spark, new_scratch_path(spark, start.__name__)) as job:
        sink_table = start(
            job,
            replay_table(spark, data_dir, tables[0]),
            *read_tables(spark, data_dir, *tables[1:]),
        )
    return sink_table.read()


def stream_load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV extracts as they arrive and return the ingestion log, with one row per extract."""
    return _run_stream_replay(
        spark, data_dir, ingest.load_extracts, "extract_files"
    ).drop("reason")


STREAM_LOAD_EXTRACTS_SQL = f"""
SELECT extract_id, symbol, if(usable, 'loaded', 'rejected') AS status, count(line_no) AS n_rows,
    count(line_no) - count(day) AS n_undated, min(day) AS first_date, max(day) AS last_date
FROM {sql.EXTRACT_HEADERS}
LEFT JOIN (
    SELECT extract_id, line_no, {sql.parse_date_sql(sql.csv_field_sql("date"))} AS day FROM {sql.EXTRACT_LINES}
) USING (extract_id)
GROUP BY extract_id, symbol, usable
"""


def stream_upsert_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of downloads into a bar table. Late-arriving older downloads never overwrite newer data."""
    return _run_stream_replay(
        spark, data_dir, ingest.upsert_downloads, "download_rows"
    ).drop("line_no")


STREAM_UPSERT_DOWNLOADS_SQL = f"""
SELECT symbol, bar_date, {sql.MEASURE_LIST}, fetched_at, download_id FROM {sql.DOWNLOADED_BARS}
"""


def stream_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update price changes and the moving average as daily bars arrive or are backfilled."""
    return _run_stream_replay(spark, data_dir, daily.bar_indicators, "daily_bars").drop(
        "close_price"
    )


STREAM_BAR_INDICATORS_SQL = f"""
SELECT symbol, bar_date, {sql.DAILY_CHANGE} AS daily_change, close_price - {sql.MONTH_FIRST_CLOSE} AS month_change,
    {sql.MOVING_AVG} AS moving_avg
FROM daily_bars
"""


def stream_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five daily returns per symbol as bars arrive."""
    return _run_stream_replay(spark, data_dir, daily.top_returns, "daily_bars")


STREAM_TOP_RETURNS_SQL = (
    f"SELECT symbol, rank_no, bar_date, return_pct FROM ({TOP_DAILY_RETURNS_SQL})"
)


def stream_best_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the symbol with the highest mean monthly return in each watchlist as bars arrive."""
    return _run_stream_replay(
        spark, data_dir, daily.best_symbols, "daily_bars", "watchlists"
    )


STREAM_BEST_SYMBOL_SQL = f"""
WITH months AS (
    SELECT symbol, {sql.RANGE_RETURN} AS return_pct FROM daily_bars WHERE volume >= 0 GROUP BY symbol, {sql.MONTH}
), tied AS (
    SELECT * FROM watchlists
    JOIN (SELECT symbol, avg(return_pct) AS mean_return_pct FROM months GROUP BY symbol) USING (symbol)
    QUALIFY mean_return_pct >= max(mean_return_pct) OVER (PARTITION BY watchlist_id) - 1e-9
), best AS (
    SELECT * FROM tied QUALIFY ordinal = min(ordinal) OVER (PARTITION BY watchlist_id)
)
SELECT watchlist_id, display_name, symbol, mean_return_pct
FROM (SELECT DISTINCT watchlist_id FROM watchlists) LEFT JOIN best USING (watchlist_id)
"""


def stream_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the intraday feed and aggregate it into five-minute candles, quarantining late bars."""
    return _run_stream_replay(spark, data_dir, feed.candles, "intraday_bars")


STREAM_CANDLES_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, bar_ts) AS window_start, {sql.FEED_CANDLE}, count(*) AS n_bars
FROM {sql.DEDUPLICATED_FEED} WHERE received_at <= bar_ts + INTERVAL 10 MINUTES GROUP BY symbol, window_start
"""


def stream_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean close price over a 20-minute window that slides every five minutes."""
    return _run_stream_replay(spark, data_dir, feed.moving_average, "intraday_bars")


STREAM_MOVING_AVERAGE_SQL = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTES, bar_ts) - to_minutes(earlier) AS window_start, count(*) AS n_bars,
    avg(close_price) AS avg_close
FROM (SELECT *, unnest([0, 5, 10, 15]) AS earlier FROM {sql.DEDUPLICATED_FEED} WHERE close_price IS NOT NULL)
GROUP BY symbol, window_start
"""


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running descriptive statistics and null counts per symbol over the intraday feed."""
    return _run_stream_replay(spark, data_dir, feed.running_profile, "intraday_bars")


STREAM_RUNNING_PROFILE_SQL = sql.summary_stats_sql(
    "(SELECT DISTINCT * FROM intraday_bars)"
)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's intraday feed and compute the mean gap between bars per session."""
    return _run_stream_replay(spark, data_dir, feed.activity_sessions, "intraday_bars")


STREAM_FEED_SESSIONS_SQL = f"""
WITH flagged AS (
    SELECT *, bar_ts > lag(bar_ts) OVER (PARTITION BY symbol ORDER BY bar_ts) + INTERVAL 30 MINUTES AS opens
    FROM {sql.DEDUPLICATED_FEED}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY bar_ts) AS session_no FROM flagged
)
SELECT symbol, min(bar_ts) AS first_ts, max(bar_ts) AS last_ts, count(*) AS n_bars,
    epoch(last_ts - first_ts) / nullif(n_bars - 1, 0) AS mean_gap_seconds
FROM numbered GROUP BY symbol, session_no
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on the first bar per symbol, day and direction that moves at least 3% from the previous stored close."""
    return _run_stream_replay(
        spark, data_dir, feed.price_alerts, "intraday_bars", "daily_bars"
    )


STREAM_PRICE_ALERTS_SQL = f"""
WITH moves AS (
    SELECT f.symbol, f.day, feed_id, bar_ts, b.close_price AS prev_close,
        (f.close_price - prev_close) / prev_close * 100 AS change_pct
    FROM (SELECT *, bar_ts::DATE AS day FROM {sql.DEDUPLICATED_FEED}) f
    ASOF JOIN (FROM daily_bars WHERE close_price > 0) b ON f.symbol = b.symbol AND f.day > b.bar_date
)
SELECT symbol, day AS bar_date, if(change_pct > 0, 'up', 'down') AS direction, feed_id, bar_ts, prev_close, change_pct
FROM moves WHERE abs(change_pct) >= 3
QUALIFY row_number() OVER (PARTITION BY symbol, day, change_pct > 0 ORDER BY bar_ts, feed_id) = 1
"""
