"""Sector classification from a symbol's returns.

Labeled symbols are used to build a daily index of each sector's excess return over the market. A
symbol is then assigned to the sector whose index is most similar to its own excess returns.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    expr,
    try_divide,
    zeroifnull,
)

from barframe.functions.stats import clamp
from barframe.operators.indicators import get_non_null_returns
from barframe.plans.top import first_per_key
from barframe.sinks.scratch import materialize

# Catalog entries whose ordinal is a multiple of this are held out for evaluation.
HOLDOUT_INTERVAL = 5

# A move is a return divided by the symbol's mean absolute return. Clipping both limits the effect of bad prints.
_MAX_RETURN = 10.0
_MAX_MOVE = 4.0

# Small sectors are noisy, so shrink each index as if it had this many extra members with zero excess return.
_SHRINKAGE_PSEUDOCOUNT = 3


def infer_sectors(
    bars: DataFrame, catalog: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return a ``predicted_sector`` for each unlabeled or held-out catalog symbol with enough returns.

    A symbol with no dates in common with the training set falls back to the most common sector.
    """
    labels = catalog.selectExpr(
        "symbol",
        "sector",
        f"sector IS NOT NULL AND ordinal % {HOLDOUT_INTERVAL} <> 0 AS teaches",
    )
    scaled_returns = materialize(
        _moves(bars, min_returns).join(labels, "symbol"), "moves"
    )
    training_returns = scaled_returns.filter("teaches")
    inference_returns = scaled_returns.filter("NOT teaches")
    similarities = (
        inference_returns.select("symbol", "bar_date", "move")
        .join(_build_sector_indexes(training_returns), "bar_date")
        .groupBy("symbol", "candidate")
        .agg(
            expr(
                "round(try_divide(sum((move - market) * excess), sqrt(sum(excess * excess))), 9) AS fit"
            )
        )
    )
    best_matches = first_per_key(
        similarities, ["symbol"], [desc_nulls_last("fit"), "candidate"]
    )
    sector_sizes = training_returns.groupBy("sector").agg(
        count_distinct("symbol").alias("members")
    )
    most_common_sector = sector_sizes.selectExpr(
        "min_by(sector, struct(-members, sector))"
    ).scalar()
    return (
        inference_returns.select("symbol", "sector")
        .distinct()
        .join(best_matches, "symbol", "left")
        .select(
            "symbol",
            "sector",
            coalesce("candidate", most_common_sector).alias("predicted_sector"),
        )
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute classification accuracy on the held-out symbols."""
    return predictions.filter("sector IS NOT NULL").selectExpr(
        "count(*) AS n_held_out", "avg(double(sector <=> predicted_sector)) AS accuracy"
    )


def _moves(bars: DataFrame, min_returns: int) -> DataFrame:
    symbol_window = Window.partitionBy("symbol")
    mean_abs_return = avg(expr(f"least(abs(return_pct), {_MAX_RETURN})")).over(
        symbol_window
    )
    return (
        get_non_null_returns(bars)
        .withColumns(
            {
                "move": zeroifnull(try_divide("return_pct", mean_abs_return)),
                "n": count("*").over(symbol_window),
            }
        )
        .filter(f"n >= {min_returns}")
        .select(
            "symbol",
            "bar_date",
            clamp(col("move"), -_MAX_MOVE, _MAX_MOVE).alias("move"),
        )
    )


def _build_sector_indexes(training_returns: DataFrame) -> DataFrame:
    """Compute the market's mean scaled return and each ``candidate`` sector's ``excess`` over it, per date."""
    date_window = Window.partitionBy("bar_date")
    indexes = (
        training_returns.groupBy("bar_date", expr("sector AS candidate"))
        .agg(F.sum("move").alias("total"), count("*").alias("members"))
        .withColumn(
            "market",
            F.sum("total").over(date_window) / F.sum("members").over(date_window),
        )
        .withColumn(
            "excess",
            expr(
                f"(total / members - market) * members / (members + {_SHRINKAGE_PSEUDOCOUNT})"
            ),
        )
    )
    return materialize(indexes.drop("total", "members"), "sector-indexes")
