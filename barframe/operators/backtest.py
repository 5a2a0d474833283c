"""Backtesting of the watchlist ranking strategy."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lead,
    lit,
    min_by,
    product,
    sort_array,
    struct,
    trunc,
    when,
)

from barframe.functions.dates import period_label
from barframe.functions.prices import percent_change
from barframe.functions.windows import cumulative_frame
from barframe.operators.selection import filter_by_symbols
from barframe.plans.salting import salted_join
from barframe.plans.top import SCORE_TOLERANCE
from barframe.settings import require_non_negative


def backtest_best_symbol(
    bars: DataFrame, watchlists: DataFrame, actions: DataFrame, min_volume: int = 0
) -> DataFrame:
    """Backtest holding each watchlist's top symbol against an equal-weight benchmark, rebalancing monthly.

    Candidates are the watchlist's symbols with a range return in the previous month. The pick has the highest mean
    range return over all earlier months, which avoids look-ahead bias; ties go to the earlier entry.
    ``pick_factor`` is its gross return for the month, and ``list_factor`` is the mean across candidates.
    ``pick_growth`` and ``list_growth`` are their cumulative products.
    """
    require_non_negative("min_volume", min_volume)
    last_month = bars.agg(trunc(F.max("bar_date"), "month")).scalar()
    candidates = _get_candidate_months(
        filter_by_symbols(bars, watchlists), actions, min_volume
    )
    entries = watchlists.groupBy("watchlist_id", "symbol").agg(
        F.min("ordinal").alias("ordinal")
    )
    is_best = (
        col("record")
        >= F.max("record").over(Window.partitionBy("watchlist_id", "month"))
        - SCORE_TOLERANCE
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("watchlist_id").orderBy("month")
    )
    return (
        salted_join(entries, candidates.filter(col("month") <= last_month), ["symbol"])
        .withColumn("claim", when(is_best, col("ordinal")))
        .groupBy("watchlist_id", "month")
        .agg(
            min_by("symbol", "claim").alias("symbol"),
            min_by("factor", "claim").alias("pick_factor"),
            avg("factor").alias("list_factor"),
        )
        .select(
            "watchlist_id",
            period_label("month", "month").alias("month_key"),
            "symbol",
            "pick_factor",
            "list_factor",
            *(
                product(f"{strategy}_factor")
                .over(cumulative_window)
                .alias(f"{strategy}_growth")
                for strategy in ("pick", "list")
            ),
        )
    )


def _get_candidate_months(
    bars: DataFrame, actions: DataFrame, min_volume: int
) -> DataFrame:
    """Return each ``month`` following one with a return, with the symbol's prior mean (``record``) and ``factor``.

    The factor is the split-adjusted gross return from the first open to the last close of the month's bars with
    positive prices. It defaults to 1 if there are no such bars.
    """
    volume_filter = f"FILTER (WHERE volume >= {min_volume})"
    price_filter = "FILTER (WHERE open_price > 0 AND close_price > 0)"
    monthly_returns = (
        bars.repartition("symbol")
        .groupBy("symbol", trunc("bar_date", "month").alias("month"))
        .agg(
            percent_change(
                f"min(open_price) {volume_filter}", f"max(close_price) {volume_filter}"
            ).alias("score"),
            expr(
                f"max_by(close_price, bar_date) {price_filter} / min_by(open_price, bar_date) {price_filter} AS price_factor"
            ),
            expr(f"min(bar_date) {price_filter} AS bought"),
            expr(f"max(bar_date) {price_filter} AS sold"),
        )
    )
    # Aggregate to one ratio per day, so each month's array stays small regardless of the number of input rows.
    splits = (
        actions.filter("action_kind = 'split' AND amount > 0")
        .select("symbol", "ex_date", "amount")
        .distinct()
        .groupBy("symbol", "ex_date")
        .agg(product("amount").alias("ratio"))
        .groupBy("symbol", trunc("ex_date", "month").alias("month"))
        .agg(sort_array(collect_list(struct("ex_date", "ratio"))).alias("splits"))
    )
    holding_period_splits = (
        "filter(splits, split -> split.ex_date > bought AND split.ex_date <= sold)"
    )
    factor = expr(
        f"coalesce(aggregate({holding_period_splits}, price_factor, (f, split) -> f * split.ratio), price_factor)"
    )
    month_window = Window.partitionBy("symbol").orderBy("month")
    next_month = add_months("month", 1)
    next_factor = when(
        lead("month").over(month_window) == next_month, lead(factor).over(month_window)
    )
    return (
        monthly_returns.join(splits, ["symbol", "month"], "left")
        .withColumns(
            {
                "record": avg("score").over(cumulative_frame(month_window)),
                "factor": coalesce(next_factor, lit(1.0)),
            }
        )
        .filter("score IS NOT NULL")
        .select("symbol", next_month.alias("month"), "record", "factor")
    )
