"""Weekly, monthly and yearly candles, returns and mean prices. Each requires one scan and one shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    extract,
    lit,
    max_by,
    min_by,
    month,
    trunc,
    weekofyear,
    when,
)

from barframe.functions.dates import period_label, get_period_units
from barframe.functions.prices import (
    candle_aggregates,
    mean_price_aggregates,
    percent_change,
    range_return,
)
from barframe.schemas import MEASURES
from barframe.settings import PERIODS, TIMEFRAMES, require_choice

RETURN_METHODS = ("range", "open_close")


def resample(
    bars: DataFrame, timeframe: str, volume: str = "last", iso_weeks: bool = False
) -> DataFrame:
    """Resample to daily, weekly or monthly candles, each dated by its earliest bar. Daily bars are not aggregated.

    A candle uses its last bar's volume unless ``volume`` is ``sum``. Weeks are keyed by calendar
    year and ISO week number, so a week spanning New Year is split, and the last days of December can
    be grouped with week 1 of the same year. Set ``iso_weeks`` to key by ISO year and avoid both.
    """
    require_choice("timeframe", timeframe, TIMEFRAMES)
    if timeframe == "daily":
        return bars.selectExpr("symbol", "bar_date AS candle_date", *MEASURES)
    if timeframe == "monthly":
        keys = [
            F.year("bar_date").alias("year_no"),
            month("bar_date").alias("month_no"),
        ]
    else:
        year = (
            extract(lit("YEAROFWEEK"), "bar_date") if iso_weeks else F.year("bar_date")
        )
        keys = [year.alias("year_no"), weekofyear("bar_date").alias("week_no")]
    return bars.groupBy("symbol", *keys).agg(
        F.min("bar_date").alias("candle_date"), *candle_aggregates("bar_date", volume)
    )


def with_period_starts(bars: DataFrame, units: dict[str, str]) -> DataFrame:
    """Explode each bar into one row per distinct ``unit`` from :func:`get_period_units`, with its ``period_start``."""
    start_exprs = (
        f"struct('{unit}' AS unit, trunc(bar_date, '{unit}') AS period_start)"
        for unit in {*units.values()}
    )
    return bars.selectExpr("*", f"inline(array({', '.join(sorted(start_exprs))}))")


def with_period_kinds(df: DataFrame, units: dict[str, str]) -> DataFrame:
    """Replicate each row per ``period_kind`` mapped to its ``unit``, so kinds that share a unit are computed once."""
    kinds_sql = ", ".join(
        f"IF(unit = '{unit}', '{kind}', NULL)" for kind, unit in units.items()
    )
    return df.selectExpr("*", f"explode(array({kinds_sql})) AS period_kind").filter(
        "period_kind IS NOT NULL"
    )


def aggregate_periods(
    bars: DataFrame,
    periods: str | Sequence[str],
    aggregates: Sequence[Column],
    iso_weeks: bool = False,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute ``aggregates`` grouped by ``keys``, ``period_kind`` and ``period_key`` for one or more period kinds."""
    units = get_period_units(periods, iso_weeks)
    aggregated = (
        with_period_starts(bars, units)
        .groupBy(*keys, "unit", "period_start")
        .agg(*aggregates)
    )
    labels = (
        when(expr(f"unit = '{unit}'"), period_label("period_start", unit))
        for unit in units.values()
    )
    period_key = coalesce(*labels).alias("period_key")
    return with_period_kinds(aggregated, units).select(
        *keys, "period_kind", period_key, *aggregated.columns[-len(aggregates) :]
    )


def period_returns(
    bars: DataFrame,
    periods: str | Sequence[str] = PERIODS,
    method: str = "range",
    iso_weeks: bool = False,
) -> DataFrame:
    """Compute each symbol's percent return per period.

    The ``range`` method measures from the period's lowest open to its highest close, regardless of
    their order, so even a declining month can show a gain. ``open_close`` is the conventional return
    from the first open to the last close, and also outputs both prices. ``weekly`` groups by calendar
    month unless ``iso_weeks`` is set.
    """
    require_choice("method", method, RETURN_METHODS)
    if method == "range":
        return aggregate_periods(
            bars, periods, [range_return().alias("return_pct")], iso_weeks
        )
    first_open = min_by("open_price", "bar_date").alias("first_open")
    last_close = max_by("close_price", "bar_date").alias("last_close")
    period_prices = aggregate_periods(
        bars, periods, [first_open, last_close], iso_weeks
    )
    return period_prices.withColumn(
        "return_pct", percent_change("first_open", "last_close")
    )


def period_averages(
    bars: DataFrame, periods: str | Sequence[str] = PERIODS, iso_weeks: bool = False
) -> DataFrame:
    """Compute each symbol's mean open and close per period. ``weekly`` groups by month unless ``iso_weeks`` is set."""
    return aggregate_periods(bars, periods, mean_price_aggregates(), iso_weeks)


def monthly_candles(bars: DataFrame) -> DataFrame:
    """Return monthly candles keyed by ``month_key``, such as ``2020-01``."""
    month_key = period_label("candle_date", "month").alias("month_key")
    return resample(bars, "monthly").select(
        "symbol", month_key, "candle_date", *MEASURES
    )


def iso_weekly_summary(bars: DataFrame) -> DataFrame:
    """Compute the candle, total volume, mean prices and range return per symbol and ISO week."""
    weekly_summary = bars.groupBy(
        "symbol", trunc("bar_date", "week").alias("week_key")
    ).agg(
        F.min("bar_date").alias("candle_date"),
        *candle_aggregates("bar_date", volume="sum"),
        *mean_price_aggregates(),
        range_return().alias("range_return_pct"),
    )
    return weekly_summary.withColumn("week_key", period_label("week_key", "week"))
