"""Approximate aggregations using bounded-size, mergeable sketches, for groups too large to sort or count exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    to_date,
    trunc,
    xxhash64,
)

from barframe.functions.dates import period_label
from barframe.functions.windows import cumulative_frame
from barframe.operators.indicators import get_non_null_returns
from barframe.schemas import MEASURES
from barframe.sources.downloads import get_valid_date_rows

MEASURE_PERCENTILES = (5, 25, 50, 75, 95)
TAIL_PERCENTILES = (1, 5, 95, 99)


def approx_measure_quantiles(feed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles of each symbol's measures after deduplicating feed messages.

    Each estimate is an observed value, with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = ", ".join(
        str(percentile / 100) for percentile in MEASURE_PERCENTILES
    )
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n_values, "
        f"percentile_approx({name}, array({probabilities}), {accuracy}) AS estimates)"
        for name in MEASURES
    )
    return (
        feed.select("feed_id", "symbol", *MEASURES)
        .distinct()
        .groupBy("symbol")
        .agg(expr(f"array({summaries_sql}) AS summaries"))
        .selectExpr("symbol", "inline(summaries)")
        .selectExpr(
            "symbol", "measure", "n_values", *_estimate_columns(MEASURE_PERCENTILES)
        )
    )


def approx_return_tails(bars: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate tail percentiles of returns across symbols per month, per year and over ``all`` dates.

    Each return is added only to its month's KLL sketch; these are merged for the yearly and overall
    results. At the default size, the rank error is below 0.04% with 99% confidence.
    """
    probabilities = lit([percentile / 100 for percentile in TAIL_PERCENTILES])
    periods = array(
        period_label("month", "month"), period_label("month", "year"), lit("all")
    )
    return (
        get_non_null_returns(bars)
        .groupBy(trunc("bar_date", "month").alias("month"))
        .agg(
            count("*").alias("n_returns"),
            kll_sketch_agg_double("return_pct", sketch_size).alias("sketch"),
        )
        .withColumn("period_key", explode(periods))
        .groupBy("period_key")
        .agg(
            F.sum("n_returns").alias("n_returns"),
            kll_merge_agg_double("sketch", sketch_size).alias("sketch"),
        )
        .withColumn(
            "estimates", kll_sketch_get_quantile_double("sketch", probabilities)
        )
        .selectExpr("period_key", "n_returns", *_estimate_columns(TAIL_PERCENTILES))
    )


def approx_download_coverage(downloads: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count rows with a valid date and estimate their distinct symbols and bars, per fetch date.

    ``approx_bars_to_date`` is the cumulative distinct bar count, so a small increase means that the
    day mostly refetched existing bars. The standard error is 0.6% at the default size.
    """
    daily_sketches = (
        get_valid_date_rows(downloads)
        .groupBy(to_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("symbol"), sketch_bits).alias("symbols"),
            hll_sketch_agg(xxhash64("symbol", "bar_date"), sketch_bits).alias("bars"),
        )
    )
    # An unpartitioned window is safe here: it processes one small sketch per day, regardless of input size.
    cumulative_window = cumulative_frame(Window.orderBy("fetch_date"))
    return daily_sketches.withColumn(
        "bars_to_date", hll_union_agg("bars").over(cumulative_window)
    ).selectExpr(
        "fetch_date",
        "n_rows",
        *(
            f"hll_sketch_estimate({name}) AS approx_{name}"
            for name in ("symbols", "bars", "bars_to_date")
        ),
    )


def _estimate_columns(percentiles: tuple[int, ...]) -> list[str]:
    return [
        f"estimates[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]
