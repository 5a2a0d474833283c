"""As-of lookups: the most recent value at a given date or time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, last

from barframe.functions.windows import cumulative_frame


def get_previous_close(days: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the latest close strictly before each distinct ``(symbol, bar_date)`` in ``days``.

    The result has ``symbol``, ``bar_date`` and ``prev_close``, which skips null closes and is null
    if there is no earlier close. Lookup keys and closes are unioned and sorted to avoid a range join,
    so a symbol has at most two rows per calendar day regardless of how often it is looked up.
    """
    lookup_keys = days.select("symbol", "bar_date").distinct()
    closes = bars.select("symbol", "bar_date", "close_price").filter(
        "close_price IS NOT NULL"
    )
    timeline = closes.unionByName(lookup_keys, allowMissingColumns=True)
    # Lookup rows have a null close and sort first, which excludes the same day's bar from their window frame.
    window = Window.partitionBy("symbol").orderBy(
        "bar_date", asc_nulls_first("close_price")
    )
    return (
        timeline.withColumn(
            "prev_close",
            last("close_price", ignorenulls=True).over(cumulative_frame(window)),
        )
        .filter("close_price IS NULL")
        .drop("close_price")
    )
