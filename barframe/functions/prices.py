"""Column expressions for OHLCV bars. A null operand or division by zero yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, format_string, max_by, min_by, when

from barframe.settings import require_choice


def percent_change(start: str, end: str) -> Column:
    """Return the percent change from ``start`` to ``end``, given as column names or SQL expressions."""
    return expr(f"try_divide(({end}) - ({start}), {start}) * 100")


def bar_return() -> Column:
    """Compute a bar's open-to-close (not close-to-close) return, in percent."""
    return percent_change("open_price", "close_price")


def price_range() -> Column:
    """Return a bar's high-low range, a measure of volatility in price units."""
    return expr("high_price - low_price")


def range_return() -> Column:
    """Compute the return from a group's minimum open to its maximum close, regardless of their order."""
    return percent_change("min(open_price)", "max(close_price)")


def candle_aggregates(order_by: Column | str, volume: str = "last") -> list[Column]:
    """Return aggregates that roll up a group of bars, ordered by ``order_by``, into one candle.

    Open and close come from the first and last bar, even when null; high and low ignore nulls.
    Set ``volume`` to ``last`` for the last bar's volume or ``sum`` for the total.
    """
    require_choice("volume", volume, ("last", "sum"))
    return [
        min_by("open_price", order_by).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", order_by).alias("close_price"),
        (max_by("volume", order_by) if volume == "last" else F.sum("volume")).alias(
            "volume"
        ),
    ]


def mean_price_aggregates() -> list[Column]:
    """Return aggregates for the unweighted mean open and close prices."""
    return [avg("open_price").alias("avg_open"), avg("close_price").alias("avg_close")]


def format_percent(column: str) -> Column:
    """Format a percentage with two decimals, e.g. ``-0.50%``, rounding half away from zero."""
    value = col(column)
    # Adding zero normalizes -0.0 to 0.0, so only negative values get a minus sign.
    return when(value.isNotNull(), format_string("%.2f%%", value + 0.0))
