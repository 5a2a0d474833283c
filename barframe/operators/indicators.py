"""Per-bar indicators computed from each bar and the preceding bars of the same symbol.

Chained indicators share a single shuffle by symbol. Where supported, ``within`` lists additional
partition columns that distinguish multiple series of the same symbol.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    first,
    lag,
    row_number,
    stddev_samp,
    trunc,
    try_divide,
)

from barframe.functions.prices import bar_return, price_range
from barframe.functions.windows import (
    symbol_date_window,
    previous,
    cumulative_frame,
    trailing_window,
)
from barframe.kernels.recursions import smooth_closes
from barframe.plans.partitions import spread
from barframe.schemas import BAR_KEY
from barframe.settings import DEFAULT_WINDOW, MAX_WINDOW, require_positive

# Moving averages within this tolerance, relative to the slow average, are treated as equal.
_CROSSOVER_TOLERANCE = 1e-9


def daily_return(bars: DataFrame) -> DataFrame:
    """Add ``return_pct``, the percent change from open to close, or null when the open is 0."""
    return bars.withColumn("return_pct", bar_return())


def get_non_null_returns(bars: DataFrame) -> DataFrame:
    """Select ``symbol``, ``bar_date`` and ``return_pct`` for bars with a non-null return."""
    return (
        daily_return(bars)
        .select(*BAR_KEY, "return_pct")
        .where("return_pct IS NOT NULL")
    )


def high_low_range(bars: DataFrame) -> DataFrame:
    """Add ``price_range``, the bar's high minus its low."""
    return bars.withColumn("price_range", price_range())


def daily_change(bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the previous close and the change from it, in price units. Null closes are not skipped."""
    lagged = bars.withColumn(
        "prev_close", lag("close_price").over(symbol_date_window(*within))
    )
    return lagged.withColumn("daily_change", expr("close_price - prev_close"))


def month_to_date_change(bars: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add the first close of the calendar month and the change from it. Null closes are not skipped."""
    first_close = first("close_price").over(
        cumulative_frame(symbol_date_window(*within, trunc("bar_date", "month")))
    )
    with_first_close = bars.withColumn("month_first_close", first_close)
    return with_first_close.withColumn(
        "month_change", expr("close_price - month_first_close")
    )


def moving_average(
    bars: DataFrame,
    column: str = "close_price",
    window_size: int = DEFAULT_WINDOW,
    exact_window: bool = False,
    name: str = "moving_avg",
) -> DataFrame:
    """Add the mean of ``column`` over a trailing frame of ``window_size + 1`` bars, including the current bar.

    With ``exact_window``, the frame has the conventional ``window_size`` bars in total. Frames are
    shorter at the start of a series. Nulls count toward the frame size but are excluded from the mean.
    """
    require_positive("window_size", window_size)
    return bars.withColumn(
        name,
        avg(column).over(
            trailing_window(window_size - 1 if exact_window else window_size)
        ),
    )


def close_indicators(bars: DataFrame, window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """Add the indicators based only on close price: ``daily_change``, ``month_change`` and ``moving_avg``."""
    indicators = month_to_date_change(
        daily_change(moving_average(bars, window_size=window_size))
    )
    return indicators.select(
        *bars.columns, "daily_change", "month_change", "moving_avg"
    )


def chart_series(bars: DataFrame, window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute all per-bar values used by the line and volume charts."""
    return high_low_range(daily_return(close_indicators(bars, window_size))).select(
        *BAR_KEY,
        "close_price",
        "volume",
        "daily_change",
        "month_change",
        "return_pct",
        "price_range",
        "moving_avg",
    )


def moving_average_crossovers(
    bars: DataFrame, fast: int = DEFAULT_WINDOW, slow: int = MAX_WINDOW
) -> DataFrame:
    """Return the bars where the fast moving average of the close crosses the slow one.

    The direction is defined once the slow frame is full and the averages differ. A symbol's initial
    direction does not count as a crossover. Its output rows alternate between ``up`` and ``down``.
    """
    return (
        bars.withColumn("bar_no", row_number().over(symbol_date_window()))
        .transform(moving_average, window_size=fast, name="fast_avg")
        .transform(moving_average, window_size=slow, name="slow_avg")
        .where(
            f"bar_no > {slow} AND abs(fast_avg - slow_avg) > {_CROSSOVER_TOLERANCE} * abs(slow_avg)"
        )
        .withColumn("direction", expr("IF(fast_avg > slow_avg, 'up', 'down')"))
        .withColumn("earlier", lag("direction").over(symbol_date_window()))
        .where("direction <> earlier")
        .select(*BAR_KEY, "direction", "fast_avg", "slow_avg")
    )


def rolling_volatility(bars: DataFrame, window_size: int = DEFAULT_WINDOW) -> DataFrame:
    """Compute the mean high-low range and return standard deviation over each bar and ``window_size`` preceding bars."""
    require_positive("window_size", window_size)
    window = trailing_window(window_size)
    return high_low_range(daily_return(bars)).select(
        *BAR_KEY,
        avg("price_range").over(window).alias("mean_range"),
        count("return_pct").over(window).alias("n_returns"),
        stddev_samp("return_pct").over(window).alias("return_stddev"),
    )


def volume_spikes(
    bars: DataFrame, window_size: int = DEFAULT_WINDOW, min_ratio: float = 3.0
) -> DataFrame:
    """Return bars whose volume exceeds ``min_ratio`` times the mean of the preceding ``window_size`` bars."""
    require_positive("window_size", window_size)
    window_columns = {
        "baseline": avg("volume").over(previous(window_size)),
        "bar_no": row_number().over(symbol_date_window()),
    }
    return (
        daily_return(bars)
        .withColumns(window_columns)
        .withColumn("volume_ratio", try_divide("volume", "baseline"))
        .where(
            f"bar_no > {window_size} AND baseline > 0 AND volume_ratio > {min_ratio}"
        )
        .select(*BAR_KEY, "volume", "baseline", "volume_ratio", "return_pct")
    )


def exponential_moving_average(
    bars: DataFrame,
    span: int = DEFAULT_WINDOW,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
) -> DataFrame:
    """Compute the EMA and MACD of the close over the full history, skipping bars with a null close.

    An EMA of span N is seeded with the first value and uses a smoothing factor of 2/(N+1).
    ``macd`` is the ``fast`` EMA minus the ``slow`` EMA, and ``macd_signal`` is the EMA of ``macd``.
    Sorted rows are processed in batches, so a full series never has to fit in memory.
    """
    spans = (span, fast, slow, signal)
    require_positive("each span", min(spans))
    closes = bars.where("close_price IS NOT NULL").selectExpr(
        "symbol", "unix_date(bar_date) AS day", "close_price"
    )
    output_schema = (
        "symbol string, day int, ema double, macd double, macd_signal double"
    )
    return (
        spread(closes, "symbol")
        .sortWithinPartitions("symbol", "day")
        .mapInPandas(partial(smooth_closes, spans=spans), output_schema)
        .selectExpr(
            "symbol",
            "date_from_unix_date(day) AS bar_date",
            f"ema AS ema_{span}",
            "macd",
            "macd_signal",
        )
    )
