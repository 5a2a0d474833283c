"""Batch analyses of the stored intraday feed."""

from pyspark.sql import DataFrame, SparkSession

from barframe.jobs.ingest import roll_up_feed
from barframe.operators import intraday, sketches
from barframe.operators.requests import get_requested_pairs
from barframe.queries import sql_parts as sql
from barframe.schemas import VENDOR_NAMES
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import read_table, read_tables


def intraday_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the feed into daily bars with total volume and volume-weighted average close (VWAP)."""
    return roll_up_feed(
        read_table(spark, data_dir, "intraday_bars"),
        new_scratch_path(spark, "feed-days"),
    )


INTRADAY_TO_DAILY_SQL = f"""
SELECT symbol, bar_ts::DATE AS bar_date, {sql.FEED_CANDLE}, count(*) AS n_bars,
    sum(close_price * traded) / sum(traded) AS vwap
FROM (SELECT *, if(close_price IS NOT NULL AND volume > 0, volume, NULL) AS traded FROM {sql.DEDUPLICATED_FEED})
GROUP BY symbol, bar_date
"""


def reconcile_intraday_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's daily rollups with the stored daily bars and report which measures differ."""
    return intraday.reconcile_with_daily(
        *read_tables(spark, data_dir, "intraday_bars", "daily_bars")
    )


_DIFFERENCES = ", ".join(
    f"if(coalesce(abs(f.{name} - s.{name}) > 0.005, f.{name} IS DISTINCT FROM s.{name}), '{vendor_name}', NULL)"
    for name, vendor_name in VENDOR_NAMES.items()
)

RECONCILE_INTRADAY_DAILY_SQL = f"""
WITH compared AS (
    SELECT symbol, bar_date, if(s.symbol IS NULL, NULL, concat_ws(',', {_DIFFERENCES})) AS found
    FROM ({INTRADAY_TO_DAILY_SQL}) f LEFT JOIN daily_bars s USING (symbol, bar_date)
)
SELECT symbol, bar_date,
    CASE WHEN found IS NULL THEN 'not_stored' WHEN found = '' THEN 'matches' ELSE 'differs' END AS status,
    coalesce(found, '') AS differing
FROM compared
"""


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each intraday bar's price change, change since the day's first bar and moving average."""
    return intraday.intraday_indicators(read_table(spark, data_dir, "intraday_bars"))


INTRADAY_INDICATORS_SQL = f"""
SELECT feed_id, symbol, bar_ts, close_price - lag(close_price) OVER series AS price_change,
    close_price - first_value(close_price) OVER one_day AS day_change,
    avg(close_price) OVER (series ROWS 20 PRECEDING) AS moving_avg
FROM {sql.DEDUPLICATED_FEED}
WINDOW series AS (PARTITION BY symbol ORDER BY bar_ts, feed_id),
    one_day AS (PARTITION BY symbol, bar_ts::DATE ORDER BY bar_ts, feed_id)
"""


def intraday_pair_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested pair's correlation of intraday closes, resampled to five-minute intervals."""
    feed, requests = read_tables(spark, data_dir, "intraday_bars", "analysis_requests")
    return intraday.intraday_pair_corr(feed, get_requested_pairs(requests))


INTRADAY_PAIR_CORR_SQL = f"""
WITH slots AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTES, bar_ts) AS slot, last(close_price ORDER BY bar_ts, feed_id) AS price
    FROM {sql.DEDUPLICATED_FEED} WHERE close_price IS NOT NULL GROUP BY symbol, slot
)
SELECT symbol_a, symbol_b, count(b.slot) AS n_slots, {sql.pearson_corr_sql("a.price", "b.price")} AS correlation
FROM {sql.REQUESTED_PAIRS}
LEFT JOIN slots a ON a.symbol = symbol_a LEFT JOIN slots b ON b.symbol = symbol_b AND b.slot = a.slot
GROUP BY symbol_a, symbol_b
"""


def downsample_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each intraday close series to at most 2,000 chart points, preserving endpoints, peaks and troughs."""
    return intraday.downsample_chart_series(
        read_table(spark, data_dir, "intraday_bars")
    )


DOWNSAMPLE_CHART_SERIES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts, feed_id) - 1 AS place,
        (place * 500 // count(*) OVER (PARTITION BY symbol))::INTEGER AS bucket_no
    FROM {sql.DEDUPLICATED_FEED} WHERE close_price IS NOT NULL
)
SELECT feed_id, symbol, bucket_no, bar_ts, close_price FROM numbered
WINDOW bucket AS (PARTITION BY symbol, bucket_no)
QUALIFY place IN (
    min(place) OVER bucket, first_value(place) OVER (bucket ORDER BY close_price, place),
    max(place) OVER bucket, first_value(place) OVER (bucket ORDER BY close_price DESC, place)
)
"""


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each symbol's intraday measures."""
    return sketches.approx_measure_quantiles(
        read_table(spark, data_dir, "intraday_bars")
    )
