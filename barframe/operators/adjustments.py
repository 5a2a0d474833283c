"""Price adjustments for splits and dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, desc_nulls_last, expr, product

from barframe.functions.windows import cumulative_frame
from barframe.plans.asof import get_previous_close
from barframe.schemas import BAR_COLUMNS, BAR_KEY, PRICES


def compute_adjustment_factors(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the factors to apply to earlier prices, per symbol and ex-date (returned as ``bar_date``).

    A split's factor is 1/amount. A dividend's is 1 - amount/close, using the previous close; it is
    ignored unless that close exceeds the amount. Actions are deduplicated, and those without a
    positive amount are dropped. ``split_factor`` excludes dividends.
    """
    valid_actions = (
        actions.filter("amount > 0 AND action_kind IN ('split', 'dividend')")
        .selectExpr(
            "symbol",
            "ex_date AS bar_date",
            "action_kind = 'split' AS is_split",
            "amount",
        )
        .distinct()
    )
    factor_sql = "CASE WHEN is_split THEN 1 / amount WHEN prev_close > amount THEN 1 - amount / prev_close ELSE 1 END"
    return (
        valid_actions.join(
            get_previous_close(valid_actions.filter("NOT is_split"), bars),
            list(BAR_KEY),
            "left",
        )
        .groupBy(*BAR_KEY)
        .agg(
            product(expr(factor_sql)).alias("price_factor"),
            product(expr("IF(is_split, 1 / amount, 1)")).alias("split_factor"),
        )
    )


def adjust_prices(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each bar's prices for all later corporate actions, and its volume for later splits.

    Bars and factors are unioned, and a cumulative product is taken from newest to oldest. This
    avoids joining each bar to all of its later actions.
    """
    bar_rows = bars.selectExpr(
        *BAR_COLUMNS, "true AS is_bar", "1D AS price_factor", "1D AS split_factor"
    )
    timeline = bar_rows.unionByName(
        compute_adjustment_factors(bars, actions), allowMissingColumns=True
    )
    # A bar on the ex-date already reflects the action, so it sorts before that date's factors.
    descending_window = cumulative_frame(
        Window.partitionBy("symbol").orderBy(
            desc("bar_date"), desc_nulls_last("is_bar")
        )
    )
    return (
        timeline.withColumns(
            {
                name: product(name).over(descending_window)
                for name in ("price_factor", "split_factor")
            }
        )
        .filter("is_bar")
        .selectExpr(
            *BAR_KEY,
            "price_factor",
            *(f"{price} * price_factor AS {price}" for price in PRICES),
            "try_divide(volume, split_factor) AS volume",
        )
    )
