"""Statistical aggregates that handle constant series exactly.

Spark's ``corr`` raises on a constant column in ANSI mode, and merging partial aggregates can give
a constant series a variance of 1e-28 instead of 0. Comparing min and max detects constants exactly.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import covar_pop, expr, stddev_pop, try_divide, when


def has_multiple_values(column: str) -> Column:
    """Return whether a group has more than one distinct value, or null if it has no non-null values."""
    return expr(f"min(`{column}`) < max(`{column}`)")


def sample_stddev(column: str) -> Column:
    """Compute a group's sample standard deviation: null for fewer than two values, exactly 0 if constant."""
    value = f"`{column}`"
    return expr(
        f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"
    )


def pearson_corr(column_a: str, column_b: str) -> Column:
    """Compute a group's Pearson correlation over the rows where both columns are non-null.

    Returns null if there are fewer than two such rows or either column is constant across them.
    """
    a = f"IF(`{column_b}` IS NULL, NULL, `{column_a}`)"
    b = f"IF(`{column_a}` IS NULL, NULL, `{column_b}`)"
    corr_expr = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
    return clamp(
        expr(f"IF(min({a}) < max({a}) AND min({b}) < max({b}), {corr_expr}, NULL)"),
        -1.0,
        1.0,
    )


def pearson_corr_over_window(
    column_a: str, column_b: str, window: WindowSpec
) -> Column:
    """Compute the Pearson correlation of two non-null columns over a window frame.

    Window frames do not use partial aggregation, so a constant column has a standard deviation of exactly 0.
    """
    stddev_product = stddev_pop(column_a).over(window) * stddev_pop(column_b).over(
        window
    )
    return try_divide(covar_pop(column_a, column_b).over(window), stddev_product)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
