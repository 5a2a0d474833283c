"""Queries for selecting stored bars and profiling bars and raw downloads."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import (
    profiling,
    quality,
    selection,
    sessions,
    sketches,
    watchlists,
)
from barframe.queries import sql_parts as sql
from barframe.sources.tables import read_bars, read_table, read_tables


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bars to the default date range (end date exclusive)."""
    return selection.filter_by_date_range(read_bars(spark, data_dir))


DATE_RANGE_SQL = f"SELECT * FROM daily_bars WHERE {sql.IN_DEFAULT_RANGE}"


def volume_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with non-negative volume, the default filter for rankings."""
    return selection.filter_by_min_volume(read_bars(spark, data_dir))


VOLUME_FILTER_SQL = "SELECT * FROM daily_bars WHERE volume >= 0"


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used by the close price and volume charts."""
    return selection.select_series(read_bars(spark, data_dir), "close_price", "volume")


SELECT_SERIES_SQL = "SELECT symbol, bar_date, close_price, volume FROM daily_bars"


def row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit each symbol to its earliest 2,000 bars."""
    return selection.limit_bars_per_symbol(read_bars(spark, data_dir))


ROW_CAP_SQL = f"SELECT * FROM daily_bars QUALIFY row_number() OVER ({sql.SYMBOL_DATE_WINDOW}) <= 2000"


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 40 bars per symbol."""
    return selection.get_earliest_bars(read_bars(spark, data_dir))


FIRST_ROWS_SQL = f"SELECT *, row_number() OVER ({sql.SYMBOL_DATE_WINDOW})::INTEGER AS row_no FROM daily_bars QUALIFY row_no <= 40"


def last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 40 bars per symbol, numbered in descending date order."""
    return selection.get_latest_bars(read_bars(spark, data_dir))


LAST_ROWS_SQL = f"""
SELECT *, row_number() OVER ({sql.SYMBOL_DATE_WINDOW} DESC)::INTEGER AS row_no FROM daily_bars QUALIFY row_no <= 40
"""


def first_last_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the earliest 40 and latest 40 bars per symbol."""
    return selection.first_last_rows(read_bars(spark, data_dir))


FIRST_LAST_ROWS_SQL = f"""
SELECT symbol, 'first' AS side, row_no, bar_date, {sql.MEASURE_LIST} FROM ({FIRST_ROWS_SQL})
UNION ALL
SELECT symbol, 'last', row_no, bar_date, {sql.MEASURE_LIST} FROM ({LAST_ROWS_SQL})
"""


def resolve_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each watchlist entry with its catalog name, bar count, and latest date and close."""
    return watchlists.resolve_symbols(
        *read_tables(spark, data_dir, "watchlists", "symbol_catalog", "daily_bars")
    )


RESOLVE_SYMBOLS_SQL = """
SELECT w.watchlist_id, w.ordinal, w.display_name, w.symbol, c.display_name AS catalog_name, count(bar_date) AS n_bars,
    max(bar_date) AS last_date, last(close_price ORDER BY bar_date) AS last_close
FROM watchlists w LEFT JOIN symbol_catalog c USING (symbol) LEFT JOIN daily_bars USING (symbol)
GROUP BY ALL
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars per symbol."""
    return profiling.row_count(read_bars(spark, data_dir))


ROW_COUNT_SQL = "SELECT symbol, count(*) AS n_bars FROM daily_bars GROUP BY symbol"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column per symbol."""
    return profiling.null_counts(read_bars(spark, data_dir))


NULL_COUNTS_SQL = f"""
SELECT symbol, count(*) - count(symbol) AS null_symbol, count(*) - count(bar_date) AS null_bar_date, {sql.MEASURE_NULL_COUNTS}
FROM daily_bars GROUP BY symbol
"""


def describe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics and null counts of the OHLCV columns per symbol."""
    return profiling.describe_bars(read_bars(spark, data_dir))


DESCRIBE_BARS_SQL = sql.summary_stats_sql("daily_bars")


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous bar date and the gap in calendar days for each bar."""
    return selection.select_series(
        profiling.date_gaps(read_bars(spark, data_dir)), "prev_date", "gap_days"
    )


DATE_GAPS_SQL = f"""
SELECT symbol, bar_date, lag(bar_date) OVER ({sql.SYMBOL_DATE_WINDOW}) AS prev_date, (bar_date - prev_date)::INTEGER AS gap_days
FROM daily_bars
"""


def periodicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's periodicity (daily, weekly, monthly or non-standard) from the mean gap between bars."""
    return profiling.periodicity(read_bars(spark, data_dir))


PERIODICITY_SQL = f"""
SELECT symbol, avg(gap_days) AS mean_gap_days, {sql.PERIODICITY_LABEL} AS periodicity
FROM ({DATE_GAPS_SQL}) GROUP BY symbol
"""


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or invalid stored bars, returning one row per data quality rule violation."""
    return quality.audit_bar_quality(read_bars(spark, data_dir))


BAR_QUALITY_AUDIT_SQL = """
WITH verdicts AS (
    SELECT symbol, bar_date,
        open_price + high_price + low_price + close_price + volume IS NULL AS missing_value,
        least(open_price, high_price, low_price, close_price) <= 0 AS non_positive_price,
        volume < 0 AS negative_volume,
        high_price < low_price AS high_below_low,
        open_price > high_price OR open_price < low_price AS open_outside_range,
        close_price > high_price OR close_price < low_price AS close_outside_range
    FROM daily_bars
)
SELECT symbol, bar_date, rule_name
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (symbol, bar_date)) INTO NAME rule_name VALUE broken)
WHERE broken
"""


def download_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, missing and malformed values in the raw downloads per symbol and field."""
    return quality.profile_downloads(read_table(spark, data_dir, "download_rows"))


DOWNLOAD_PROFILE_SQL = f"""
SELECT symbol, field_name, count(DISTINCT download_id) AS n_downloads, count(*) AS n_rows,
    if(field_name = 'date_text', count({sql.parse_date_sql("text")}), count({sql.parse_number_sql("text")})) AS n_valid,
    count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS n_missing, n_rows - n_valid - n_missing AS n_malformed
FROM (SELECT DISTINCT * FROM download_rows)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (date_text, open_text, high_text, low_text, close_text, volume_text))
GROUP BY symbol, field_name
"""


def approx_download_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of downloaded bars to detect redundant downloads."""
    return sketches.approx_download_coverage(
        read_table(spark, data_dir, "download_rows")
    )


_EXPECTED_SESSIONS = """(
    SELECT symbol, session_date
    FROM symbol_catalog
    JOIN (SELECT symbol, min(bar_date) AS oldest, max(bar_date) AS newest FROM daily_bars GROUP BY ALL) USING (symbol)
    JOIN (SELECT DISTINCT * FROM trading_days) USING (exchange_code)
    WHERE session_date BETWEEN oldest AND newest
)"""


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's missing trading sessions as date ranges to backfill, ignoring weekends and holidays."""
    return sessions.missing_sessions(
        *read_tables(spark, data_dir, "daily_bars", "symbol_catalog", "trading_days")
    )


MISSING_SESSIONS_SQL = f"""
WITH checked AS (
    SELECT e.symbol, session_date, bar_date, count(bar_date) OVER (PARTITION BY e.symbol ORDER BY session_date) AS run
    FROM {_EXPECTED_SESSIONS} e LEFT JOIN daily_bars b ON b.symbol = e.symbol AND bar_date = session_date
)
SELECT symbol, min(session_date) AS first_missing, max(session_date) AS last_missing, count(*) AS n_sessions
FROM checked WHERE bar_date IS NULL GROUP BY symbol, run
"""


def fill_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each symbol's close prices to its exchange's trading calendar and forward-fill gaps."""
    return sessions.fill_missing_sessions(
        *read_tables(spark, data_dir, "daily_bars", "symbol_catalog", "trading_days")
    )


FILL_MISSING_SESSIONS_SQL = f"""
SELECT e.symbol, session_date, close_price, bar_date AS source_date,
    coalesce(bar_date < session_date, false) AS is_filled
FROM {_EXPECTED_SESSIONS} e
ASOF LEFT JOIN (FROM daily_bars WHERE close_price IS NOT NULL) b ON b.symbol = e.symbol AND session_date >= bar_date
"""
