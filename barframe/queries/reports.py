"""End-to-end report queries. Each writes several tables and returns the main one."""

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs import reports, requests
from barframe.queries import sql_parts as sql
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import read_table, read_tables

_LOADED_BARS = f"(SELECT * FROM {sql.DOWNLOADED_BARS} WHERE {sql.IN_DEFAULT_RANGE})"


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog symbol's bar count, null counts and periodicity from raw downloads."""
    downloads, catalog = read_tables(spark, data_dir, "download_rows", "symbol_catalog")
    return reports.overview_report(
        downloads, catalog, new_scratch_path(spark, "overview")
    )


OVERVIEW_REPORT_SQL = f"""
SELECT symbol, display_name, count(bar_date) AS n_bars, min(bar_date) AS first_date, max(bar_date) AS last_date,
    {sql.MEASURE_NULL_COUNTS}, {sql.MEAN_GAP} AS mean_gap_days, {sql.PERIODICITY_LABEL} AS periodicity
FROM symbol_catalog LEFT JOIN {_LOADED_BARS} USING (symbol)
GROUP BY symbol, display_name
"""


def time_series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's price changes, return, high-low range and moving average from raw downloads."""
    return reports.time_series_report(
        read_table(spark, data_dir, "download_rows"),
        new_scratch_path(spark, "time-series"),
    )


TIME_SERIES_REPORT_SQL = f"""
SELECT symbol, bar_date, close_price, volume, {sql.DAILY_CHANGE} AS daily_change,
    close_price - {sql.MONTH_FIRST_CLOSE} AS month_change, {sql.BAR_RETURN} AS return_pct,
    high_price - low_price AS price_range, {sql.MOVING_AVG} AS moving_avg
FROM {_LOADED_BARS}
"""


def correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's top-performing watchlist symbol and the close price correlation of its symbol pair."""
    tables = read_tables(
        spark, data_dir, "analysis_requests", "watchlists", "daily_bars"
    )
    return requests.correlation_report(*tables, new_scratch_path(spark, "comparisons"))


CORRELATION_REPORT_SQL = f"""
WITH asked AS (
    SELECT * EXCLUDE (symbol) FROM analysis_requests WHERE start_date < end_date
), periods AS (
    SELECT request_id, ordinal, display_name, symbol, {sql.RANGE_RETURN} AS return_pct
    FROM asked JOIN watchlists USING (watchlist_id) JOIN daily_bars USING (symbol)
    WHERE bar_date >= start_date AND bar_date < end_date AND volume >= min_volume AND {sql.IS_VALID_PERIOD}
    GROUP BY request_id, ordinal, display_name, symbol, {sql.REQUESTED_PERIOD}
), tied AS (
    SELECT request_id, ordinal, display_name AS best_name, symbol AS best_symbol, avg(return_pct) AS best_return
    FROM periods GROUP BY request_id, ordinal, display_name, symbol
    QUALIFY best_return >= max(best_return) OVER (PARTITION BY request_id) - 1e-9
), best AS (
    SELECT * FROM tied QUALIFY ordinal = min(ordinal) OVER (PARTITION BY request_id)
), pairs AS (
    SELECT request_id, count(b.symbol) AS shared_dates, {sql.pearson_corr_sql("a.close_price", "b.close_price")} AS pair_corr
    FROM asked
    LEFT JOIN daily_bars a ON a.symbol = pair_symbol_a AND a.bar_date >= start_date AND a.bar_date < end_date
    LEFT JOIN daily_bars b ON b.symbol = pair_symbol_b AND b.bar_date = a.bar_date
    WHERE pair_symbol_a <> pair_symbol_b GROUP BY request_id
)
SELECT request_id, best_name, best_symbol, best_return, shared_dates, pair_corr
FROM asked LEFT JOIN best USING (request_id) LEFT JOIN pairs USING (request_id)
"""


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full, restartable analysis pipeline on raw downloads and return a summary per catalog symbol."""
    downloads, catalog = read_tables(spark, data_dir, "download_rows", "symbol_catalog")
    return reports.full_analysis(
        downloads, catalog, new_scratch_path(spark, "analysis")
    )


FULL_ANALYSIS_RUN_SQL = f"""
WITH bars AS (
    SELECT *, {sql.MOVING_AVG} AS moving_avg FROM {_LOADED_BARS} SEMI JOIN symbol_catalog USING (symbol)
), months AS (
    SELECT symbol, {sql.RANGE_RETURN} AS return_pct FROM bars WHERE volume >= 0 GROUP BY symbol, {sql.MONTH}
)
SELECT symbol, count(*) AS n_bars, avg(close_price) AS mean_close,
    count(DISTINCT (year(bar_date), week(bar_date))) AS n_weekly_candles, max({sql.BAR_RETURN}) AS top_return_pct,
    last(moving_avg ORDER BY bar_date) AS last_moving_avg,
    (SELECT avg(return_pct) FROM months WHERE months.symbol = bars.symbol) AS mean_month_return,
    {sql.pearson_corr_sql("close_price", "volume")} AS close_volume_corr
FROM bars GROUP BY symbol
"""
