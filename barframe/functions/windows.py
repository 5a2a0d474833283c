"""Window specifications over daily bars."""

from pyspark.sql import Column, Window, WindowSpec


def symbol_date_window(*partition_cols: Column | str) -> WindowSpec:
    """Return a window partitioned by symbol and any extra ``partition_cols``, ordered by ascending date.

    Daily bars are unique per symbol and date, so partition size is bounded by the number of dates.
    For series without such a bound, use :class:`barframe.plans.segments.SegmentedSeries`.
    """
    return Window.partitionBy("symbol", *partition_cols).orderBy("bar_date")


def trailing_window(preceding: int) -> WindowSpec:
    """Return a window over the current bar and up to ``preceding`` prior bars, regardless of date gaps."""
    return symbol_date_window().rowsBetween(-preceding, Window.currentRow)


def previous(lookback: int | None = None) -> WindowSpec:
    """Return a window over up to ``lookback`` prior bars (all if ``None``), excluding the current bar."""
    return symbol_date_window().rowsBetween(
        Window.unboundedPreceding if lookback is None else -lookback, -1
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a frame over the entire partition. It shares a sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
