"""Test recursive per-symbol calculations against plain Python reference implementations."""

import statistics

import pyarrow as pa

from barframe.operators.indicators import exponential_moving_average
from barframe.operators.risk import compute_clipped_return_stats
from barframe.sources.tables import read_bars
from tests.comparison import assert_same_rows
from tests.markets import read_pandas, return_matrix


def to_arrow_table(rows, template):
    return pa.Table.from_pylist(
        [dict(zip(template.column_names, row)) for row in rows], template.schema
    )


def reference_ema(values, span):
    averages = [values[0]]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return averages


def test_ema_state_carries_across_arrow_batches(spark, configure, market):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    expected = []
    for symbol, bars in (
        read_pandas(market)
        .dropna(subset="close_price")
        .sort_values("bar_date")
        .groupby("symbol")
    ):
        closes = list(bars.close_price)
        macd = [
            fast - slow
            for fast, slow in zip(reference_ema(closes, 12), reference_ema(closes, 26))
        ]
        expected += zip(
            bars.symbol,
            bars.bar_date,
            reference_ema(closes, 20),
            macd,
            reference_ema(macd, 9),
        )
    actual = exponential_moving_average(read_bars(spark, market)).toArrow()
    assert_same_rows(actual, to_arrow_table(expected, actual))


def test_sigma_clipping_iterates_until_convergence(spark, market):
    expected = []
    for symbol, series in (
        return_matrix(read_pandas(market)).dropna(axis=1, how="all").items()
    ):
        retained, iterations = list(series.dropna()), 0
        while True:
            mean, stddev = statistics.mean(retained), (
                statistics.stdev(retained) if len(retained) > 1 else None
            )
            inliers = [
                value for value in retained if abs(value - mean) <= 3 * (stddev or 0)
            ]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                symbol,
                iterations,
                len(retained),
                series.count() - len(retained),
                mean,
                stddev,
            )
        )
    actual = compute_clipped_return_stats(read_bars(spark, market)).toArrow()
    assert_same_rows(actual, to_arrow_table(expected, actual))
    assert max(row[1] for row in expected) >= 3
