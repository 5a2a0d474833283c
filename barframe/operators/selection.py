"""Filtering bars by date, volume, symbol or position."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, expr, lit

from barframe.plans.partitions import fits_broadcast
from barframe.plans.salting import MAX_SALTED_KEYS
from barframe.plans.top import top_n_per_key
from barframe.schemas import BAR_KEY, MEASURES
from barframe.settings import (
    DEFAULT_END,
    DEFAULT_START,
    require_date_range,
    require_non_negative,
)

PREVIEW_ROWS = 40


def filter_by_date_range(
    bars: DataFrame, start: date = DEFAULT_START, end: date = DEFAULT_END
) -> DataFrame:
    """Return bars from ``start`` (inclusive) to ``end`` (exclusive)."""
    require_date_range(start, end)
    return bars.filter(
        f"bar_date >= DATE '{start.isoformat()}' AND bar_date < DATE '{end.isoformat()}'"
    )


def filter_by_min_volume(bars: DataFrame, min_volume: float = 0) -> DataFrame:
    """Return bars with a volume of at least ``min_volume``. Null volumes are dropped even if the minimum is 0."""
    require_non_negative("min_volume", min_volume)
    return bars.filter(col("volume") >= min_volume)


def filter_by_symbols(bars: DataFrame, symbols: DataFrame | Iterable[str]) -> DataFrame:
    """Filter bars to ``symbols``, given as strings or as a DataFrame of any size with a ``symbol`` column."""
    if isinstance(symbols, DataFrame):
        return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return bars.filter(
        col("symbol").isin([symbols] if isinstance(symbols, str) else list(symbols))
    )


def filter_by_symbol_ranges(
    bars: DataFrame, ranges: DataFrame, exact: bool = True
) -> DataFrame:
    """Return bars for each symbol in ``ranges``, from its min ``start_date`` to its max ``end_date`` (exclusive).

    The global bounds are collected eagerly so they can be pushed down to the scan as literals. With few symbols,
    non-matching bars are dropped before any shuffle.

    With many symbols, the filter itself shuffles the bars. Callers that later join the bars to the ranges can avoid
    this with ``exact=False``, which filters only the most requested symbols, whose bars a salted join replicates.
    """
    bounds = F.min("start_date").alias("first_day"), F.max("end_date").alias("end_day")
    first_day, end_day = (
        lit(day and day.isoformat()).cast("date") for day in ranges.agg(*bounds).first()
    )
    by_symbol = ranges.groupBy(col("symbol").alias("wanted"))
    symbol_bounds = by_symbol.agg(*bounds)
    is_in_range = expr(
        "symbol = wanted AND bar_date >= first_day AND bar_date < end_day"
    )
    prefiltered_bars = bars.filter(
        (col("bar_date") >= first_day) & (col("bar_date") < end_day)
    )
    if exact or fits_broadcast(symbol_bounds):
        return prefiltered_bars.join(symbol_bounds, is_in_range, "left_semi")
    ranked_symbols = by_symbol.agg(*bounds, F.count("*").alias("n_ranges")).orderBy(
        desc("n_ranges"), "wanted"
    )
    is_out_of_range = expr(
        "symbol = wanted AND (bar_date < first_day OR bar_date >= end_day)"
    )
    return prefiltered_bars.join(
        broadcast(ranked_symbols.limit(MAX_SALTED_KEYS)), is_out_of_range, "left_anti"
    )


def select_series(bars: DataFrame, *columns: str) -> DataFrame:
    """Select the symbol, date and given columns for charting."""
    return bars.select(*BAR_KEY, *columns)


def get_earliest_bars(bars: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return each symbol's earliest ``count`` bars, with ``row_no`` 1 for the oldest."""
    return top_n_per_key(bars, ["symbol"], ["bar_date"], count, "row_no")


def get_latest_bars(bars: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return each symbol's latest ``count`` bars, with ``row_no`` 1 for the newest."""
    return top_n_per_key(bars, ["symbol"], [desc("bar_date")], count, "row_no")


def first_last_rows(
    bars: DataFrame, count: int = PREVIEW_ROWS, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return the first and last ``count`` bars per ``keys`` group. In a short series, a bar may appear in both."""
    first_rows, last_rows = (
        top_n_per_key(bars, keys, [order], count, "row_no").withColumn(
            "side", lit(side)
        )
        for side, order in (("first", asc("bar_date")), ("last", desc("bar_date")))
    )
    return first_rows.unionByName(last_rows).select(
        *keys, "side", "row_no", "bar_date", *MEASURES
    )


def limit_bars_per_symbol(bars: DataFrame, max_rows: int = 2000) -> DataFrame:
    """Return each symbol's earliest ``max_rows`` bars, for consumers with a row limit.

    The newest bars of longer series are dropped. No other operator applies this limit.
    """
    return get_earliest_bars(bars, max_rows).drop("row_no")
