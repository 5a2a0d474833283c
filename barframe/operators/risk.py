"""Per-symbol summaries of the full history: maximum drawdown, return statistics and long-term trend."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    lag,
    pandas_udf,
    regr_slope,
    when,
)

from barframe.functions.stats import pearson_corr, has_multiple_values
from barframe.functions.windows import symbol_date_window, cumulative_frame
from barframe.kernels.recursions import CLIPPING_SCHEMA, clip_outliers
from barframe.operators.indicators import get_non_null_returns
from barframe.plans.top import first_per_key

DAYS_PER_YEAR = 365.25


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown in percent, using only positive closes.

    ``peak_date`` is when the peak was first reached, ``trough_date`` is the earliest date of the
    maximum drawdown, and ``recovery_date`` is the next date at or above the peak. All three are
    null for a series with no drawdown.
    """
    reverse_window = cumulative_frame(
        Window.partitionBy("symbol").orderBy(desc("bar_date"))
    )
    drawdowns = (
        bars.where("close_price > 0")
        .withColumn(
            "peak", F.max("close_price").over(cumulative_frame(symbol_date_window()))
        )
        .withColumn("earlier_peak", lag("peak", default=0.0).over(symbol_date_window()))
        .withColumn(
            "peak_date",
            F.max(expr("IF(peak > earlier_peak, bar_date, NULL)")).over(
                cumulative_frame(symbol_date_window())
            ),
        )
        .withColumn(
            "recovery_date",
            F.min(expr("IF(close_price = peak, bar_date, NULL)")).over(reverse_window),
        )
        .selectExpr(
            "*", "(peak - close_price) / peak * 100 AS fall", "bar_date AS trough_date"
        )
    )
    max_drawdowns = first_per_key(drawdowns, ["symbol"], [desc("fall"), "trough_date"])
    date_columns = (
        f"IF(fall > 0, {name}, NULL) AS {name}"
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    return max_drawdowns.selectExpr("symbol", "fall AS max_drawdown_pct", *date_columns)


def compute_clipped_return_stats(bars: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Compute the mean and dispersion of each symbol's returns after sigma clipping extreme days and bad prices.

    Returns more than ``deviations`` sample standard deviations from the mean are removed iteratively
    until no outliers remain. A symbol has at most one return per day, so the loop runs on a single
    collected array, and the table is scanned once regardless of the number of iterations.
    """
    if deviations < 1:
        raise ValueError(f"deviations must be at least 1; got {deviations}")

    @pandas_udf(CLIPPING_SCHEMA)
    def compute_clipped_stats(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clip_outliers(returns, deviations) for returns in series])

    returns_by_symbol = (
        get_non_null_returns(bars)
        .groupBy("symbol")
        .agg(collect_list("return_pct").alias("returns"))
    )
    return returns_by_symbol.withColumn(
        "stats", compute_clipped_stats("returns")
    ).select("symbol", "stats.*")


def price_trend_fit(bars: DataFrame) -> DataFrame:
    """Regress log close on years since the first bar (OLS), for symbols with at least two positive closes.

    ``slope`` is the annual growth rate, and ``last_residual`` is the latest log close minus its fitted
    value. The fit uses absolute time and is shifted afterwards, so it needs only one aggregation.
    """
    fits = (
        bars.where("close_price > 0")
        .selectExpr("symbol", "unix_date(bar_date) AS day", "ln(close_price) AS level")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            when(has_multiple_values("level"), regr_slope("level", "day"))
            .otherwise(0.0)
            .alias("daily"),
            expr("avg(level) AS mean_level"),
            expr("min(day) - avg(day) AS first_offset"),
            expr("max(day) - avg(day) AS last_offset"),
            expr("max_by(level, day) AS last_level"),
            pearson_corr("level", "day").alias("correlation"),
        )
    )
    return fits.where("n_bars >= 2").selectExpr(
        "symbol",
        "n_bars",
        f"daily * {DAYS_PER_YEAR} AS slope",
        "mean_level + daily * first_offset AS intercept",
        "correlation * correlation AS r_squared",
        "last_level - mean_level - daily * last_offset AS last_residual",
    )
