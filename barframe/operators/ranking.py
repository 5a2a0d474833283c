"""Rank bars and symbols by return."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    trunc,
)

from barframe.functions.dates import period_label, get_period_units
from barframe.functions.prices import bar_return, format_percent, range_return
from barframe.functions.windows import cumulative_frame
from barframe.operators.indicators import daily_return, get_non_null_returns
from barframe.operators.periods import (
    RETURN_METHODS,
    with_period_kinds,
    with_period_starts,
)
from barframe.operators.selection import filter_by_min_volume
from barframe.plans.partitions import spread
from barframe.plans.top import top_score_per_key, top_n_per_key
from barframe.session import get_shuffle_partitions
from barframe.settings import PERIODS, require_choice
from barframe.sinks.scratch import materialize

TOP_COUNT = 5

_CATALOG_ORDER = ("ordinal", "symbol")

# Aggregates that select a period's open and close for each return method.
# They can be reapplied to their own output, which allows multi-stage aggregation.
_PERIOD_PRICE_AGGREGATES = {
    "range": ("min(open_price) AS open_price", "max(close_price) AS close_price"),
    "open_close": (
        "min_by(open_price, bar_date) AS open_price",
        "max_by(close_price, last_date) AS close_price",
        "min(bar_date) AS bar_date",
        "max(last_date) AS last_date",
    ),
}


def top_daily_returns(
    bars: DataFrame, count: int = TOP_COUNT, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Select the top ``count`` bars by return per ``keys`` group. Nulls sort last, and ties go to the earlier date."""
    label = format_percent("return_pct").alias("return_label")
    top_returns = rank_top_returns(daily_return(bars), count, keys)
    return top_returns.select(
        *keys, "rank_no", "bar_date", "open_price", "close_price", "return_pct", label
    )


def rank_top_returns(
    returns: DataFrame, count: int = TOP_COUNT, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Apply the :func:`top_daily_returns` ranking to rows that already have ``return_pct``."""
    return top_n_per_key(
        returns, keys, [desc_nulls_last("return_pct"), "bar_date"], count
    )


def daily_top_movers(bars: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Select each date's highest (``top``) and lowest (``bottom``) returns, breaking ties by ascending symbol."""
    returns = get_non_null_returns(bars)
    top, bottom = (
        top_n_per_key(returns, ["bar_date"], [order, "symbol"], count).withColumn(
            "side", lit(side)
        )
        for side, order in (("top", desc("return_pct")), ("bottom", asc("return_pct")))
    )
    return top.unionByName(bottom).select(
        "bar_date", "side", "rank_no", "symbol", "return_pct"
    )


def mean_period_return(
    bars: DataFrame,
    periods: str | Sequence[str],
    min_volumes: Sequence[int] = (0,),
    method: str = "range",
    iso_weeks: bool = False,
) -> DataFrame:
    """Compute each symbol's unweighted mean period return for every period kind and volume threshold.

    Bars below the threshold are filtered out before computing period returns. One scan serves all
    thresholds: bars are pre-aggregated by period and number of thresholds met, and only the
    aggregated rows are replicated for each threshold.
    """
    require_choice("method", method, RETURN_METHODS)
    aggregates = [
        expr(aggregate)
        for aggregate in (*_PERIOD_PRICE_AGGREGATES[method], "sum(n_bars) AS n_bars")
    ]
    units = get_period_units(periods, iso_weeks)
    thresholds = sorted(set(min_volumes))
    when_clauses = (
        f"WHEN volume >= {threshold} THEN {count}"
        for count, threshold in reversed(list(enumerate(thresholds, 1)))
    )
    bucketed_bars = filter_by_min_volume(bars, thresholds[0]).withColumns(
        {
            "reached": expr(f"CASE {' '.join(when_clauses)} END"),
            "last_date": col("bar_date"),
            "n_bars": lit(1),
        }
    )
    scores = (
        with_period_starts(bucketed_bars, units)
        .groupBy("symbol", "unit", "period_start", "reached")
        .agg(*aggregates)
        .transform(spread, "symbol")
        .withColumn(
            "min_volume",
            explode(F.slice(lit(thresholds).cast("array<bigint>"), 1, "reached")),
        )
        .groupBy("symbol", "unit", "period_start", "min_volume")
        .agg(*aggregates)
        .groupBy("symbol", "unit", "min_volume")
        .agg(
            F.sum("n_bars").alias("n_bars"),
            F.count(bar_return()).alias("n_periods"),
            avg(bar_return()).alias("mean_return_pct"),
        )
    )
    return with_period_kinds(scores, units).select(
        "symbol", "period_kind", "min_volume", "n_bars", "n_periods", "mean_return_pct"
    )


def select_top_scoring_symbol(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select the top symbol from the :func:`mean_period_return` scores of one period kind and volume threshold.

    Ties go to the earlier catalog entry. Always returns one row, with a null symbol if there are no candidates.
    """
    return _winners(scores, catalog).selectExpr(
        "coalesce(max(n_candidates), 0) AS n_candidates",
        *(
            f"max({name}) AS {name}"
            for name in ("symbol", "display_name", "mean_return_pct")
        ),
    )


def best_symbol(
    bars: DataFrame,
    catalog: DataFrame,
    period: str,
    min_volume: int = 0,
    method: str = "range",
    iso_weeks: bool = False,
) -> DataFrame:
    """Return one row for the catalog symbol with the highest mean period return; see :func:`select_top_scoring_symbol`."""
    return select_top_scoring_symbol(
        mean_period_return(bars, period, [min_volume], method, iso_weeks), catalog
    )


def best_symbol_per_setting(
    bars: DataFrame, catalog: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute :func:`best_symbol` for each distinct valid ``return_period`` and ``min_volume`` in ``requests``.

    The bars are scanned once, regardless of the number of volume thresholds. A period's return is a step
    function of the threshold, and each of its few steps is range-joined to the thresholds in its interval.
    """
    setting_keys = ["return_period", "min_volume"]
    units = get_period_units(PERIODS)
    settings = (
        requests.filter(f"return_period IN {PERIODS} AND min_volume >= 0")
        .select(setting_keys)
        .distinct()
    )
    # Magnitude has low cardinality, so salt by symbol to avoid skew if the thresholds are too many to broadcast.
    num_salts = get_shuffle_partitions(bars.sparkSession)
    thresholds = (
        settings.selectExpr("return_period AS unit", "min_volume")
        .replace(units, subset=["unit"])
        .distinct()
        .withColumn("magnitude", _volume_bucket("min_volume"))
        .withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
    )
    scores = (
        _compute_returns_by_min_volume(bars, units)
        .withColumn(
            "magnitude",
            explode(sequence(_volume_bucket("above"), _volume_bucket("up_to"))),
        )
        .withColumn("lane", pmod(F.hash("symbol"), lit(num_salts)))
        .join(thresholds, ["unit", "magnitude", "lane"])
        .filter("min_volume > above AND min_volume <= up_to")
        .groupBy("symbol", "unit", "min_volume")
        .agg(avg("return_pct").alias("mean_return_pct"))
    )
    top_symbols = _winners(with_period_kinds(scores, units), catalog).withColumnRenamed(
        "period_kind", "return_period"
    )
    return settings.join(top_symbols, setting_keys, "left").selectExpr(
        *setting_keys,
        "coalesce(n_candidates, 0) AS n_candidates",
        "symbol",
        "display_name",
        "mean_return_pct",
    )


def monthly_leaders(
    bars: DataFrame, catalog: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Select each month's top catalog symbols by range return, with their rank in the previous month.

    To avoid a full sort of each month, a leader's previous rank is computed by counting the symbols
    that ranked at or above it, using a broadcast join and map-side aggregation.
    """
    scores = materialize(
        bars.groupBy("symbol", trunc("bar_date", "month").alias("month"))
        .agg(range_return().alias("return_pct"))
        .filter("return_pct IS NOT NULL")
        .join(catalog.select(*_CATALOG_ORDER), "symbol"),
        "monthly-scores",
    )
    leaders = top_n_per_key(
        scores, ["month"], [desc("return_pct"), *_CATALOG_ORDER], count
    )
    prev_scores = scores.selectExpr(
        "add_months(month, 1) AS month",
        "symbol",
        "struct(-return_pct, ordinal, symbol) AS place",
    )
    # Both broadcast DataFrames have at most ``count`` rows per calendar month.
    leader_prev_scores = prev_scores.join(
        broadcast(leaders), ["month", "symbol"], "left_semi"
    )
    prev_ranks = (
        prev_scores.selectExpr("month", "place AS rival")
        .join(broadcast(leader_prev_scores), "month")
        .groupBy("month", "symbol")
        .agg(expr("int(count_if(rival <= place)) AS prev_rank_no"))
    )
    return (
        leaders.join(prev_ranks, ["month", "symbol"], "left")
        .join(catalog.select("symbol", "display_name"), "symbol")
        .withColumn("month_key", period_label("month", "month"))
        .select(
            "month_key",
            "rank_no",
            "symbol",
            "display_name",
            "return_pct",
            "prev_rank_no",
        )
    )


def _winners(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    catalog_scores = scores.join(
        catalog.select("symbol", "display_name", "ordinal"), "symbol"
    )
    return top_score_per_key(
        catalog_scores, ["period_kind", "min_volume"], "mean_return_pct", _CATALOG_ORDER
    )


def _compute_returns_by_min_volume(bars: DataFrame, units: dict[str, str]) -> DataFrame:
    """Compute each period's range return per interval of volume thresholds, ``(above, up_to]``.

    Lowering the threshold adds bars in descending volume order; only a new min open or max close changes the return.
    """
    volume_window = Window.partitionBy("symbol", "unit", "period_start").orderBy(
        desc("volume"), "bar_date"
    )
    lowest_open = (
        F.min("open_price").over(cumulative_frame(volume_window)).alias("open_price")
    )
    highest_close = (
        F.max("close_price").over(cumulative_frame(volume_window)).alias("close_price")
    )
    return (
        with_period_starts(spread(filter_by_min_volume(bars), "symbol"), units)
        .withColumn("extremes", struct(lowest_open, highest_close))
        .withColumn(
            "is_step", ~col("extremes").eqNullSafe(lag("extremes").over(volume_window))
        )
        .filter("is_step")
        .withColumn("above", lead("volume", default=-1.0).over(volume_window))
        .selectExpr("symbol", "unit", "above", "volume AS up_to", "extremes.*")
        .transform(daily_return)
        .filter("above < up_to AND return_pct IS NOT NULL")
    )


def _volume_bucket(volume_column: str) -> Column:
    return expr(f"int(log2(least(greatest(double({volume_column}), 1), 1e19)))")
