"""Data profiling for each series: row counts, descriptive statistics, null counts and periodicity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    format_string,
    inline,
    isnull,
    lag,
    struct,
    when,
)

from barframe.functions.stats import sample_stddev
from barframe.functions.windows import symbol_date_window
from barframe.schemas import MEASURES, VENDOR_NAMES

# Inclusive bounds on the mean gap between bars, in calendar days, for each periodicity label.
PERIODICITY_BANDS = {"daily": (0.9, 1.1), "weekly": (6, 8), "monthly": (28, 31)}


def row_count(bars: DataFrame) -> DataFrame:
    """Count the bars for each symbol."""
    return bars.groupBy("symbol").agg(count("*").alias("n_bars"))


def null_counts(bars: DataFrame) -> DataFrame:
    """Count the nulls in every column per symbol, as ``null_open``, ``null_bar_date`` and so on."""
    return bars.groupBy("symbol").agg(*_null_count_aggregates(bars.columns))


def describe_bars(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max, with one row per ``keys`` group and measure.

    All measures are aggregated in one pass and then unpivoted. Streaming DataFrames are also supported.
    """

    def summarize(measure: str) -> Column:
        return struct(
            expr(f"'{measure}' AS measure"),
            expr(f"count({measure}) AS n_values"),
            expr(f"count(*) - count({measure}) AS n_nulls"),
            expr(f"avg({measure}) AS mean_value"),
            sample_stddev(measure).alias("stddev_value"),
            expr(f"min({measure}) AS min_value"),
            expr(f"max({measure}) AS max_value"),
        )

    summaries = bars.groupBy(*keys).agg(
        array(*map(summarize, MEASURES)).alias("summaries")
    )
    return summaries.select(*keys, inline("summaries"))


def date_gaps(bars: DataFrame) -> DataFrame:
    """Add the previous bar's date and the gap in calendar days. Both are null for a symbol's first bar."""
    lagged = bars.withColumn("prev_date", lag("bar_date").over(symbol_date_window()))
    return lagged.withColumn("gap_days", datediff("bar_date", "prev_date"))


def periodicity(bars: DataFrame) -> DataFrame:
    """Compute each symbol's mean gap between bars and classify it using :data:`PERIODICITY_BANDS`.

    Gaps are in calendar days, so Monday-to-Friday data is labeled ``1.4 days (non standard)``. A single
    bar is labeled ``N/A``. The gaps sum to the date range of the series, so no sort is needed.
    """
    return _with_periodicity(
        bars.groupBy("symbol").agg(*_date_range_aggregates())
    ).select("symbol", "mean_gap_days", "periodicity")


def overview(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the date range, null counts and periodicity of every catalog symbol, including those without bars."""
    return overview_by_group(
        bars.groupBy("symbol"), catalog.select("symbol", "display_name"), ["symbol"]
    )


def overview_by_group(
    grouped_bars: GroupedData, requested_groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``requested_groups`` to the :func:`overview` statistics of each group of bars on ``keys``."""
    profiles = grouped_bars.agg(
        *_date_range_aggregates(), *_null_count_aggregates(MEASURES)
    )
    return _with_periodicity(
        requested_groups.join(profiles, list(keys), "left").fillna(0)
    )


def _date_range_aggregates() -> list[Column]:
    return [
        count("*").alias("n_bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
    ]


def _null_count_aggregates(columns: Sequence[str]) -> list[Column]:
    return [
        count_if(isnull(f"`{name}`")).alias(f"null_{VENDOR_NAMES.get(name, name)}")
        for name in columns
    ]


def _with_periodicity(date_ranges: DataFrame) -> DataFrame:
    gap = col("mean_gap_days")
    label = when(gap.isNull(), "N/A")
    for name, (min_gap, max_gap) in PERIODICITY_BANDS.items():
        label = label.when(gap.between(min_gap, max_gap), name)
    gaps = date_ranges.withColumn(
        "mean_gap_days", expr("try_divide(datediff(last_date, first_date), n_bars - 1)")
    )
    return gaps.withColumn(
        "periodicity", label.otherwise(format_string("%.1f days (non standard)", gap))
    )
