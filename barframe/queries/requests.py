"""Queries that evaluate each analysis request using its own parameters."""

from pyspark.sql import DataFrame, SparkSession

from barframe.functions.prices import mean_price_aggregates
from barframe.jobs import maintenance
from barframe.jobs import requests as jobs
from barframe.operators import requests
from barframe.operators.intraday import live_quotes
from barframe.queries import sql_parts as sql
from barframe.schemas import MEASURES
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import read_bars, read_table, read_tables

_REQUESTED_BARS = """(
    FROM analysis_requests JOIN daily_bars USING (symbol) WHERE bar_date >= start_date AND bar_date < end_date
)"""


def _load_valid_requests(spark: SparkSession, data_dir: str, *checks: str) -> DataFrame:
    """Load requests that have a valid date range and pass any additional ``checks``, quarantining the rest."""
    requests_df = read_table(spark, data_dir, "analysis_requests")
    return jobs.set_aside(
        requests_df, new_scratch_path(spark, "requests"), "bad_range", *checks
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and return its acceptance status and any rejection reasons."""
    tables = read_tables(spark, data_dir, "analysis_requests", "watchlists")
    return jobs.screen_requests(*tables, new_scratch_path(spark, "requests"))


VALIDATE_REQUESTS_SQL = f"""
WITH lists AS (
    SELECT watchlist_id, list(symbol) AS symbols FROM watchlists GROUP BY watchlist_id
), checked AS (
    SELECT *, concat_ws(',',
        if(start_date >= end_date, 'bad_range', NULL),
        if(min_volume < 0, 'bad_min_volume', NULL),
        if(timeframe IN ('daily', 'weekly', 'monthly'), NULL, 'bad_timeframe'),
        if({sql.IS_VALID_PERIOD}, NULL, 'bad_period'),
        if(window_size BETWEEN 5 AND 50, NULL, 'bad_window'),
        if(list_has_all(symbols, [symbol, pair_symbol_a, pair_symbol_b]), NULL, 'unknown_symbol')
    ) AS problems
    FROM analysis_requests LEFT JOIN lists USING (watchlist_id)
)
SELECT request_id, problems = '' AS accepted, problems, pair_symbol_a = pair_symbol_b AS same_pair FROM checked
"""


def request_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bar count, null counts and periodicity for each request's symbol and date range."""
    return requests.request_overview(
        _load_valid_requests(spark, data_dir), read_bars(spark, data_dir)
    )


REQUEST_OVERVIEW_SQL = f"""
SELECT request_id, count(bar_date) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    {sql.MEASURE_NULL_COUNTS}, {sql.MEAN_GAP} AS mean_gap_days, {sql.PERIODICITY_LABEL} AS periodicity
FROM (FROM analysis_requests WHERE start_date < end_date) LEFT JOIN {_REQUESTED_BARS} USING (request_id)
GROUP BY request_id
"""


def request_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of the OHLCV columns for each request's symbol and date range."""
    return requests.request_statistics(
        _load_valid_requests(spark, data_dir), read_bars(spark, data_dir)
    )


REQUEST_STATISTICS_SQL = f"""
SELECT * REPLACE (coalesce(n_values, 0) AS n_values, coalesce(n_nulls, 0) AS n_nulls)
FROM (SELECT request_id, unnest({list(MEASURES)}) AS measure FROM analysis_requests WHERE start_date < end_date)
LEFT JOIN ({sql.summary_stats_sql(_REQUESTED_BARS, "request_id")}) USING (request_id, measure)
"""


def request_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five daily returns for each request's symbol and date range."""
    return requests.request_top_returns(
        _load_valid_requests(spark, data_dir), read_bars(spark, data_dir)
    )


REQUEST_TOP_RETURNS_SQL = f"""
SELECT request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY return_pct DESC NULLS LAST, bar_date)::INTEGER AS rank_no,
    bar_date, open_price, close_price, return_pct, {sql.RETURN_LABEL} AS return_label
FROM (SELECT *, {sql.BAR_RETURN} AS return_pct FROM {_REQUESTED_BARS}) QUALIFY rank_no <= 5
"""


def request_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price change, return, high-low range and volume series for each request's symbol and date range."""
    return requests.request_chart_series(
        _load_valid_requests(spark, data_dir), read_bars(spark, data_dir)
    )


REQUEST_CHART_SERIES_SQL = f"""
SELECT request_id, bar_date, close_price, volume,
    close_price - lag(close_price) OVER (PARTITION BY request_id ORDER BY bar_date) AS daily_change,
    close_price - first(close_price) OVER (PARTITION BY request_id, {sql.MONTH} ORDER BY bar_date) AS month_change,
    {sql.BAR_RETURN} AS return_pct, high_price - low_price AS price_range
FROM {_REQUESTED_BARS}
"""


def request_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candlestick series for each request's symbol, date range and timeframe."""
    return requests.request_candles(
        _load_valid_requests(spark, data_dir, "bad_timeframe"),
        read_bars(spark, data_dir),
    )


REQUEST_CANDLES_SQL = f"""
SELECT request_id, min(bar_date) AS candle_date, {sql.candle_agg_sql()}
FROM {_REQUESTED_BARS} WHERE timeframe IN ('daily', 'weekly', 'monthly')
GROUP BY request_id, year(bar_date),
    CASE timeframe WHEN 'daily' THEN dayofyear(bar_date) WHEN 'weekly' THEN week(bar_date) ELSE month(bar_date) END
"""


def request_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average for each request's symbol, date range and window size."""
    return requests.request_moving_average(
        _load_valid_requests(spark, data_dir, "bad_window"), read_bars(spark, data_dir)
    )


REQUEST_MOVING_AVERAGE_SQL = f"""
SELECT request_id, bar_date, close_price,
    avg(close_price) OVER (PARTITION BY request_id ORDER BY bar_date ROWS window_size PRECEDING) AS moving_avg
FROM {_REQUESTED_BARS} WHERE window_size BETWEEN 5 AND 50
"""


def request_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period returns and mean prices for each request's symbol, date range and period."""
    return requests.compute_request_period_returns(
        _load_valid_requests(spark, data_dir, "bad_period"), read_bars(spark, data_dir)
    )


REQUEST_PERIOD_RETURNS_SQL = f"""
SELECT request_id, {sql.REQUESTED_PERIOD} AS period_key, {sql.RANGE_RETURN} AS return_pct,
    avg(open_price) AS avg_open, avg(close_price) AS avg_close
FROM {_REQUESTED_BARS} WHERE {sql.IS_VALID_PERIOD} GROUP BY request_id, period_key
"""


def request_period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and yearly mean open and close prices for each request's symbol and date range."""
    return requests.request_periods(
        _load_valid_requests(spark, data_dir),
        read_bars(spark, data_dir),
        mean_price_aggregates(),
    )


REQUEST_PERIOD_AVERAGES_SQL = " UNION ALL ".join(
    f"""
    SELECT request_id, '{period_kind}' AS period_kind, {key_expr} AS period_key,
        avg(open_price) AS avg_open, avg(close_price) AS avg_close
    FROM {_REQUESTED_BARS} GROUP BY request_id, period_key
    """
    for period_kind, key_expr in (
        ("weekly", sql.MONTH),
        ("monthly", sql.MONTH),
        ("yearly", sql.YEAR),
    )
)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests and write their report pages in a restartable job, returning a summary per accepted request."""
    tables = read_tables(
        spark, data_dir, "analysis_requests", "watchlists", "daily_bars"
    )
    return jobs.answer_requests(*tables, new_scratch_path(spark, "pages"))


ANSWER_REQUESTS_SQL = f"""
SELECT request_id, n_bars, coalesce(n, 0) AS n_candles, top_return_pct, last_month_change, last_moving_avg,
    top_period_return
FROM (SELECT request_id FROM ({VALIDATE_REQUESTS_SQL}) WHERE accepted)
JOIN ({REQUEST_OVERVIEW_SQL}) USING (request_id)
LEFT JOIN (SELECT request_id, count(*) AS n FROM ({REQUEST_CANDLES_SQL}) GROUP BY ALL) USING (request_id)
LEFT JOIN (
    SELECT request_id, max(return_pct) AS top_return_pct, last(month_change ORDER BY bar_date) AS last_month_change
    FROM ({REQUEST_CHART_SERIES_SQL}) GROUP BY ALL
) USING (request_id)
LEFT JOIN (
    SELECT request_id, last(moving_avg ORDER BY bar_date) AS last_moving_avg
    FROM ({REQUEST_MOVING_AVERAGE_SQL}) GROUP BY ALL
) USING (request_id)
LEFT JOIN (
    SELECT request_id, max(return_pct) AS top_period_return FROM ({REQUEST_PERIOD_RETURNS_SQL}) GROUP BY ALL
) USING (request_id)
"""


def find_stale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests whose report pages are invalidated by new downloads, so only those need to be recomputed."""
    tables = read_tables(
        spark,
        data_dir,
        "daily_bars",
        "download_rows",
        "analysis_requests",
        "watchlists",
    )
    return maintenance.find_stale_requests(
        *tables, new_scratch_path(spark, "stale-requests")
    )


FIND_STALE_REQUESTS_SQL = f"""
WITH changed AS (
    SELECT symbol, bar_date, {sql.MEASURE_LIST} FROM {sql.DOWNLOADED_BARS}
    EXCEPT SELECT symbol, bar_date, {sql.MEASURE_LIST} FROM daily_bars
), reads AS (
    SELECT request_id, unnest([symbol, pair_symbol_a, pair_symbol_b]) AS symbol_read FROM analysis_requests
    UNION SELECT request_id, w.symbol FROM analysis_requests JOIN watchlists w USING (watchlist_id)
)
SELECT request_id, count(*) AS n_changed, count(DISTINCT symbol_read) AS n_symbols,
    count(*) FILTER (symbol_read = r.symbol) AS n_selected,
    min(bar_date) AS first_changed, max(bar_date) AS last_changed
FROM analysis_requests r JOIN reads USING (request_id)
JOIN changed c ON c.symbol = symbol_read AND bar_date >= start_date AND bar_date < end_date
GROUP BY request_id
"""


def request_live_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest intraday close received for each request's symbol as of the request time."""
    return live_quotes(
        *read_tables(spark, data_dir, "analysis_requests", "intraday_bars")
    )


REQUEST_LIVE_QUOTE_SQL = f"""
SELECT request_id, feed_id, bar_ts, close_price
FROM analysis_requests r
LEFT JOIN (FROM {sql.DEDUPLICATED_FEED} WHERE close_price IS NOT NULL) f ON f.symbol = r.symbol AND received_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY bar_ts DESC, feed_id DESC) = 1
"""
