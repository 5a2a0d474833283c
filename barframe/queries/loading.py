"""Ingestion of vendor data into typed tables, and incremental updates to those tables."""

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs import ingest, maintenance
from barframe.queries import sql_parts as sql
from barframe.schemas import VENDOR_NAMES
from barframe.settings import DEFAULT_END, DEFAULT_START
from barframe.sinks.scratch import new_scratch_path
from barframe.sources import bars as bar_sources
from barframe.sources.extracts import parse_extract_lines
from barframe.sources.tables import read_bars, read_table, read_tables

_EXTRACT_NUMBERS = VENDOR_NAMES | {"adj_close": "adj close"}


def tag_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all single-symbol extracts into one flat schema of string fields, tagging each row with its symbol."""
    return parse_extract_lines(read_table(spark, data_dir, "extract_files")).drop(
        "other_fields"
    )


TAG_SYMBOL_SQL = f"""
SELECT extract_id, line_no, symbol, {sql.csv_field_sql("date")} AS bar_date,
    {", ".join(sql.csv_field_sql(header) + " AS " + name for name, header in _EXTRACT_NUMBERS.items())}
FROM {sql.EXTRACT_LINES}
"""


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date and measures of each downloaded row, setting unparseable values to null."""
    raw_rows = read_table(spark, data_dir, "download_rows")
    return bar_sources.normalize_bars(
        raw_rows.toDF(*(name.removesuffix("_text") for name in raw_rows.columns))
    )


NORMALIZE_BARS_SQL = f"SELECT * FROM {sql.PARSED_LINES}"


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor's CSV extracts, with flat or two-level headers, into one typed table of bars."""
    bars = ingest.load_extracts(
        read_table(spark, data_dir, "extract_files"),
        new_scratch_path(spark, "extracts"),
    )
    return bars.drop("other_fields")


LOAD_EXTRACTS_SQL = f"""
SELECT extract_id, line_no, symbol, {sql.parse_date_sql("bar_date")} AS bar_date,
    {", ".join(sql.parse_number_sql(name) + " AS " + name for name in _EXTRACT_NUMBERS)}
FROM ({TAG_SYMBOL_SQL})
"""


def load_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load overlapping raw downloads into a typed table, deduplicated to the latest bar per symbol and date."""
    return ingest.load_downloads(
        read_table(spark, data_dir, "download_rows"),
        new_scratch_path(spark, "downloads"),
    )


LOAD_DOWNLOADS_SQL = f"SELECT symbol, bar_date, {sql.MEASURE_LIST}, download_id, n_downloads FROM {sql.DOWNLOADED_BARS}"


def scan_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bars to a new directory, then scan it for watchlist symbols in the default date range."""
    store_path = new_scratch_path(spark, "bar-store")
    bar_sources.store_bars(read_bars(spark, data_dir), store_path)
    watchlists = read_table(spark, data_dir, "watchlists")
    return bar_sources.scan_bars(
        spark, store_path, symbols=watchlists, start=DEFAULT_START, end=DEFAULT_END
    )


SCAN_BARS_SQL = f"SELECT * FROM daily_bars WHERE {sql.IN_DEFAULT_RANGE} AND symbol IN (SELECT symbol FROM watchlists)"


def upsert_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloads into a stored copy of the bars, marking each bar as inserted, updated or unchanged."""
    bars, downloads = read_tables(spark, data_dir, "daily_bars", "download_rows")
    return maintenance.upsert_downloads(
        bars, downloads, new_scratch_path(spark, "merged-bars")
    )


UPSERT_DOWNLOADS_SQL = f"""
SELECT symbol, bar_date, {", ".join("d." + name for name in VENDOR_NAMES)},
    CASE
        WHEN s.symbol IS NULL THEN 'inserted'
        WHEN {" OR ".join("d.{0} IS DISTINCT FROM s.{0}".format(name) for name in VENDOR_NAMES)} THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM {sql.DOWNLOADED_BARS} d LEFT JOIN daily_bars s USING (symbol, bar_date)
UNION ALL
SELECT *, 'unchanged' FROM daily_bars ANTI JOIN {sql.DOWNLOADED_BARS} USING (symbol, bar_date)
"""


def refresh_monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a stored table of monthly candles, recomputing the months affected by the downloads."""
    bars, downloads = read_tables(spark, data_dir, "daily_bars", "download_rows")
    return maintenance.refresh_monthly_candles(
        bars, downloads, new_scratch_path(spark, "monthly-candles")
    )


REFRESH_MONTHLY_CANDLES_SQL = f"""
WITH combined AS (
    SELECT symbol, bar_date, {sql.MEASURE_LIST}, true AS downloaded FROM {sql.DOWNLOADED_BARS}
    UNION ALL
    SELECT *, false FROM daily_bars ANTI JOIN {sql.DOWNLOADED_BARS} USING (symbol, bar_date)
)
SELECT symbol, {sql.MONTH} AS month_key, min(bar_date) AS candle_date, {sql.candle_agg_sql()},
    bool_or(downloaded) AS refreshed
FROM combined GROUP BY symbol, month_key
"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each downloaded bar, with validity intervals for reproducing earlier analyses."""
    return ingest.load_revisions(
        read_table(spark, data_dir, "download_rows"),
        new_scratch_path(spark, "revisions"),
    )


BAR_REVISION_HISTORY_SQL = f"""
WITH lines AS (
    SELECT DISTINCT *, [{sql.MEASURE_LIST}] AS measures FROM {sql.PARSED_LINES} WHERE bar_date IS NOT NULL
), flagged AS (
    SELECT *, row_number() OVER arrival AS place, measures IS DISTINCT FROM lag(measures) OVER arrival AS starts
    FROM lines WINDOW arrival AS (PARTITION BY symbol, bar_date ORDER BY fetched_at, download_id, line_no)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY symbol, bar_date ORDER BY place)::INTEGER AS version_no
    FROM flagged
)
SELECT symbol, bar_date, version_no, {sql.MEASURE_LIST}, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY symbol, bar_date ORDER BY version_no) AS valid_to, count(*) AS n_rows
FROM numbered GROUP BY symbol, bar_date, version_no, {sql.MEASURE_LIST}
"""
