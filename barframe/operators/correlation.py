"""Correlations between the measures of one series, and between selected pairs of symbols."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    isnull,
    row_number,
    unix_date,
)

from barframe.functions.stats import clamp, pearson_corr, pearson_corr_over_window
from barframe.operators.selection import filter_by_symbols
from barframe.plans.chunks import CHUNK_SLOTS, to_chunks, value_at, explode_slots
from barframe.plans.partitions import spread
from barframe.plans.salting import salted_join
from barframe.schemas import MEASURES
from barframe.settings import DEFAULT_WINDOW, require_positive

PAIR_COLUMNS = ("symbol_a", "symbol_b")

# Pearson correlation pooled from per-group moments. An offset is the group mean minus the overall mean.
_POOLED_CORRELATION_SQL = """IF(
    min(a.low) < max(a.high) AND min(b.low) < max(b.high),
    try_divide(
        sum(n * (covariance + offset_a * offset_b)),
        sqrt(sum(n * (a.variance + offset_a * offset_a))) * sqrt(sum(n * (b.variance + offset_b * offset_b)))
    ),
    NULL
)"""


def column_corr(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Compute the 5x5 correlation matrix of the measures, as 25 rows per group of ``keys``.

    Nulls are dropped pairwise, and ``n_pairs`` counts the remaining bars. Any correlation with a
    constant measure is null, including on the diagonal.

    Bars with the same null pattern contribute to the same pairs, so moments are computed once per
    pattern. This is several times cheaper than computing them per pair. Each pair then pools the
    few groups in which both of its measures are non-null.
    """
    cell_keys = [*keys, "measure_a", "measure_b"]
    cell_window = Window.partitionBy(*cell_keys)
    offsets = {
        f"offset_{side}": col(f"{side}.mean")
        - F.sum(expr(f"n * {side}.mean")).over(cell_window)
        / F.sum("n").over(cell_window)
        for side in "ab"
    }
    correlation = clamp(expr(_POOLED_CORRELATION_SQL), -1.0, 1.0).alias("correlation")
    moments = _compute_moments_by_null_pattern(bars, keys).withColumns(offsets)
    return moments.groupBy(cell_keys).agg(
        expr("coalesce(sum(n), 0) AS n_pairs"), correlation
    )


def align_pair(bars: DataFrame, symbol_a: str, symbol_b: str) -> DataFrame:
    """Inner-join two symbols' close prices on date."""
    if symbol_a == symbol_b:
        raise ValueError(f"a pair needs two different symbols; got {symbol_a!r} twice")
    closes_a = bars.filter(col("symbol") == symbol_a).selectExpr(
        "bar_date", "close_price AS close_a"
    )
    closes_b = bars.filter(col("symbol") == symbol_b).selectExpr(
        "bar_date", "close_price AS close_b"
    )
    return closes_a.join(closes_b, "bar_date")


def pair_corr(bars: DataFrame, symbol_a: str, symbol_b: str) -> DataFrame:
    """Return one row with two symbols' shared date count and the correlation of their close prices."""
    aligned = align_pair(bars, symbol_a, symbol_b)
    return aligned.agg(
        count("*").alias("shared_dates"),
        pearson_corr("close_a", "close_b").alias("correlation"),
    )


def align_pairs(
    bars: DataFrame, pairs: DataFrame, bounds: Sequence[str] = ()
) -> DataFrame:
    """Join ``pairs`` to their close prices, ``value_a`` and ``value_b``, on each date where both symbols have a bar.

    ``bounds`` names two columns of ``pairs``: the start date (inclusive) and the end date (exclusive).
    """
    aligned = align_slots(
        bars,
        pairs,
        unix_date("bar_date"),
        "close_price",
        [unix_date(bound) for bound in bounds],
    )
    return aligned.selectExpr(
        *pairs.columns, "date_from_unix_date(slot) AS bar_date", "value_a", "value_b"
    )


def align_slots(
    series: DataFrame,
    pairs: DataFrame,
    slot: Column,
    value_column: str,
    bounds: Sequence[Column] = (),
) -> DataFrame:
    """Join ``pairs`` to ``value_a`` and ``value_b`` at each integer ``slot`` present for both symbols.

    Only symbols that appear in a pair are packed into chunks. Either symbol may be a hot key, so both joins
    are salted. Without ``bounds`` the result is partitioned by pair.

    ``bounds`` are each row's start slot (inclusive) and end slot (exclusive). Chunks outside that range are pruned.
    A pair may have any number of ranges, so these rows are not repartitioned by pair after the join.
    """
    chunks = to_chunks(
        filter_by_symbols(
            series, pairs.select(explode(array(*PAIR_COLUMNS)).alias("symbol"))
        ),
        slot,
        value_column,
    )
    chunks_a, chunks_b = (
        chunks.toDF(f"symbol_{side}", "chunk", f"present_{side}", f"values_{side}")
        for side in "ab"
    )
    pairs_with_a = salted_join(pairs, chunks_a, ["symbol_a"])
    joined = salted_join(
        pairs_with_a, chunks_b, ["symbol_b", "chunk"], demand=pairs.select("symbol_b")
    )
    if bounds:
        start, end = bounds
        overlapping = joined.filter(
            (col("chunk") + CHUNK_SLOTS > start) & (col("chunk") < end)
        )
        shared_slots = explode_slots(overlapping, "present_a & present_b").filter(
            col("slot").between(start, end - 1)
        )
    else:
        shared_slots = explode_slots(
            spread(joined, *PAIR_COLUMNS), "present_a & present_b"
        )
    value_exprs = (
        value_at(f"present_{side}", f"values_{side}") + f" AS value_{side}"
        for side in "ab"
    )
    return shared_slots.selectExpr(*pairs.columns, "slot", *value_exprs)


def correlate_aligned(
    aligned: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Group ``aligned`` by ``keys`` and compute the row count and the correlation of the two value columns."""
    correlation = pearson_corr("value_a", "value_b").alias("correlation")
    return aligned.groupBy(*keys).agg(count("*").alias(count_column), correlation)


def pair_correlations(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute :func:`pair_corr` for a table of distinct (``symbol_a``, ``symbol_b``) pairs."""
    correlations = correlate_aligned(
        align_pairs(bars, pairs), PAIR_COLUMNS, "shared_dates"
    )
    return pairs.join(correlations, list(PAIR_COLUMNS), "left").fillna(
        {"shared_dates": 0}
    )


def rolling_pair_corr(
    bars: DataFrame, pairs: DataFrame, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Correlate each pair's closes over the current and ``window_size`` preceding dates where both are non-null.

    Dates with an incomplete window are dropped. The correlation is null where either side is constant.
    """
    require_positive("window_size", window_size)
    pair_window = Window.partitionBy(*PAIR_COLUMNS).orderBy("bar_date")
    correlation = pearson_corr_over_window(
        "value_a", "value_b", pair_window.rowsBetween(-window_size, Window.currentRow)
    )
    return (
        align_pairs(bars.filter("close_price IS NOT NULL"), pairs)
        .withColumns(
            {"date_no": row_number().over(pair_window), "correlation": correlation}
        )
        .filter(f"date_no > {window_size}")
        .select(*PAIR_COLUMNS, "bar_date", "correlation")
    )


def _compute_moments_by_null_pattern(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute moments per null pattern and measure pair; they are null if either measure is missing."""
    summary_exprs = [
        f"struct(avg({name}) AS mean, var_pop({name}) AS variance, min({name}) AS low, max({name}) AS high) AS {name}"
        for name in MEASURES
    ]
    measure_pairs = list(product(MEASURES, repeat=2))
    covariances = [
        f"var_pop({a})" if a == b else f"covar_pop({min(a, b)}, {max(a, b)})"
        for a, b in measure_pairs
    ]
    cells = [
        f"'{a}', '{b}', {a}, {b}, covariances[{index}]"
        for index, (a, b) in enumerate(measure_pairs)
    ]
    return (
        bars.groupBy(*keys, *map(isnull, MEASURES))
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    *summary_exprs,
                    f"array({', '.join(covariances)}) AS covariances",
                ],
            )
        )
        .selectExpr(
            *keys,
            "n",
            f"stack({len(cells)}, {', '.join(cells)}) AS (measure_a, measure_b, a, b, covariance)",
        )
        .withColumns(
            {
                name: expr(f"IF(covariance IS NULL, NULL, {name})")
                for name in ("n", "a", "b")
            }
        )
    )
