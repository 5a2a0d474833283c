"""Queries for candles, returns and mean prices aggregated by calendar period."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import periods
from barframe.queries import sql_parts as sql
from barframe.sources.tables import read_bars

_MEAN_PRICES = "avg(open_price) AS avg_open, avg(close_price) AS avg_close"


def _per_period_sql(values: str, weekly_key: str = sql.MONTH) -> str:
    return " UNION ALL ".join(
        f"SELECT symbol, '{period_kind}' AS period_kind, {key_expr} AS period_key, {values} FROM daily_bars GROUP BY symbol, {key_expr}"
        for period_kind, key_expr in (
            ("weekly", weekly_key),
            ("monthly", sql.MONTH),
            ("yearly", sql.YEAR),
        )
    )


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars as daily candles."""
    return periods.resample(read_bars(spark, data_dir), "daily")


RESAMPLE_DAILY_SQL = (
    f"SELECT symbol, bar_date AS candle_date, {sql.MEASURE_LIST} FROM daily_bars"
)


def resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly candles, keyed by calendar year and ISO week number."""
    return periods.resample(read_bars(spark, data_dir), "weekly")


RESAMPLE_WEEKLY_SQL = f"""
SELECT symbol, year(bar_date)::INTEGER AS year_no, week(bar_date)::INTEGER AS week_no, min(bar_date) AS candle_date,
    {sql.candle_agg_sql()}
FROM daily_bars GROUP BY symbol, year_no, week_no
"""


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly candles."""
    return periods.resample(read_bars(spark, data_dir), "monthly")


RESAMPLE_MONTHLY_SQL = f"""
SELECT symbol, year(bar_date)::INTEGER AS year_no, month(bar_date)::INTEGER AS month_no, min(bar_date) AS candle_date,
    {sql.candle_agg_sql()}
FROM daily_bars GROUP BY symbol, year_no, month_no
"""


def iso_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bars by ISO year and week into candles with total volume, mean prices and range returns."""
    return periods.iso_weekly_summary(read_bars(spark, data_dir))


ISO_WEEKLY_SUMMARY_SQL = f"""
SELECT symbol, {sql.ISO_WEEK} AS week_key, min(bar_date) AS candle_date, {sql.candle_agg_sql(volume="sum(volume)")},
    {_MEAN_PRICES}, {sql.RANGE_RETURN} AS range_return_pct
FROM daily_bars GROUP BY symbol, week_key
"""


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range returns (lowest open to highest close) for the weekly, monthly and yearly views."""
    return periods.period_returns(read_bars(spark, data_dir))


PERIOD_RETURNS_SQL = _per_period_sql(f"{sql.RANGE_RETURN} AS return_pct")


def returns_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range returns for the weekly view. Note that this view groups by calendar month."""
    return periods.period_returns(read_bars(spark, data_dir), "weekly")


RETURNS_WEEKLY_SQL = (
    f"SELECT * FROM ({PERIOD_RETURNS_SQL}) WHERE period_kind = 'weekly'"
)


def returns_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range returns per calendar month."""
    return periods.period_returns(read_bars(spark, data_dir), "monthly")


RETURNS_MONTHLY_SQL = (
    f"SELECT * FROM ({PERIOD_RETURNS_SQL}) WHERE period_kind = 'monthly'"
)


def returns_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute range returns per calendar year."""
    return periods.period_returns(read_bars(spark, data_dir), "yearly")


RETURNS_YEARLY_SQL = (
    f"SELECT * FROM ({PERIOD_RETURNS_SQL}) WHERE period_kind = 'yearly'"
)


def open_close_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conventional returns (first open to last close) per ISO week, month and year."""
    return periods.period_returns(
        read_bars(spark, data_dir), method="open_close", iso_weeks=True
    )


OPEN_CLOSE_PERIOD_RETURNS_SQL = _per_period_sql(
    """first(open_price ORDER BY bar_date) AS first_open, last(close_price ORDER BY bar_date) AS last_close,
    (last_close - first_open) / nullif(first_open, 0) * 100 AS return_pct""",
    weekly_key=sql.ISO_WEEK,
)


def period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean open and close prices for the weekly, monthly and yearly views."""
    return periods.period_averages(read_bars(spark, data_dir))


PERIOD_AVERAGES_SQL = _per_period_sql(_MEAN_PRICES)


def averages_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean open and close prices for the weekly view. Note that this view groups by calendar month."""
    return periods.period_averages(read_bars(spark, data_dir), "weekly")


AVERAGES_WEEKLY_SQL = (
    f"SELECT * FROM ({PERIOD_AVERAGES_SQL}) WHERE period_kind = 'weekly'"
)


def averages_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean open and close prices per calendar month."""
    return periods.period_averages(read_bars(spark, data_dir), "monthly")


AVERAGES_MONTHLY_SQL = (
    f"SELECT * FROM ({PERIOD_AVERAGES_SQL}) WHERE period_kind = 'monthly'"
)


def averages_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean open and close prices per calendar year."""
    return periods.period_averages(read_bars(spark, data_dir), "yearly")


AVERAGES_YEARLY_SQL = (
    f"SELECT * FROM ({PERIOD_AVERAGES_SQL}) WHERE period_kind = 'yearly'"
)
