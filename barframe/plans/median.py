"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, percentile_approx

from barframe.plans.segments import SegmentedSeries
from barframe.sinks.scratch import materialize

# Margin on either side of the median, as a multiple of the quantile sketch's error bound.
_SAFETY_FACTOR = 4


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, name: str, accuracy: int = 2000
) -> DataFrame:
    """Compute the exact median of ``value_col`` for each group that has non-null values.

    For an even count, the median is the mean of the two middle values.

    Spark's ``median`` holds all of a group's values in one task's memory. Here a first pass bounds
    the median with a quantile sketch. A second pass counts each value within the bounds, and keeps
    only total counts below and above them, so under 1% of a large group is ever sorted.
    ``accuracy`` trades sketch size against the width of the bounds and never changes the result.
    """
    keys = list(keys)
    values = df.select(*keys, col(value_col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    margin = min(_SAFETY_FACTOR / accuracy, 0.5)
    bounds_expr = percentile_approx(
        "_value", [0.5 - margin, 0.5 + margin], accuracy
    ).alias("_bracket")
    bounds = materialize(values.groupBy(*keys).agg(bounds_expr), "median-brackets")
    binned_value = expr(
        "CASE WHEN _value < _bracket[0] THEN double('-inf') WHEN _value > _bracket[1] THEN double('inf') "
        "ELSE _value END AS _value"
    )
    value_counts = materialize(
        values.join(bounds, keys).groupBy(*keys, binned_value).count(), "median-tallies"
    )
    ranked = (
        SegmentedSeries.of(value_counts, keys, ["_value"])
        .with_running_sum(col("count"), "_up_to", "_total")
        .rows()
    )
    middle_values = ranked.filter(
        "2 * _up_to >= _total AND 2 * (_up_to - count) <= _total"
    )
    return middle_values.groupBy(*keys).agg(avg("_value").alias(name))
