"""Tests for operator invariants that hold for any input bars."""

from functools import partial

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from barframe.operators import (
    correlation,
    indicators,
    periods,
    profiling,
    ranking,
    risk,
    selection,
)
from barframe.sources.tables import read_bars
from tests.comparison import assert_same_rows

PER_SYMBOL_OPERATORS = {
    "previews": selection.first_last_rows,
    "statistics": profiling.describe_bars,
    "series": indicators.chart_series,
    "candles": partial(periods.resample, timeframe="weekly"),
    "returns": partial(periods.period_returns, method="open_close"),
    "top_returns": ranking.top_daily_returns,
    "correlations": correlation.column_corr,
    "trend": risk.price_trend_fit,
}


@pytest.fixture(scope="module")
def bars(spark, awkward):
    return read_bars(spark, awkward)


@pytest.mark.parametrize("name", PER_SYMBOL_OPERATORS)
def test_result_is_independent_of_partitioning_row_order_and_other_symbols(bars, name):
    operator = PER_SYMBOL_OPERATORS[name]
    other_symbol_bars = bars.withColumns(
        {"symbol": expr("'OTHER ' || symbol"), "close_price": expr("close_price + 1")}
    )
    repartitioned = (
        bars.union(other_symbol_bars)
        .repartition(13, "bar_date")
        .sortWithinPartitions(F.hash("bar_date"))
    )
    # Filter in Arrow: Spark would push the predicate down and drop the other symbols before the operator runs.
    result = (
        operator(repartitioned)
        .toArrow()
        .filter(~pc.starts_with(pc.field("symbol"), "OTHER "))
    )
    assert_same_rows(result, operator(bars))


def test_constant_series_has_zero_stddev_after_repartitioning(bars):
    statistics = profiling.describe_bars(bars.filter("symbol = 'FLAT'").repartition(13))
    assert [row.stddev_value for row in statistics.collect()] == [0.0] * 5


def test_range_return_is_at_least_open_close_return(bars):
    positive_price_bars = bars.filter("open_price > 0 AND close_price > 0")
    join_keys = ["symbol", "period_kind", "period_key"]
    open_close_returns = periods.period_returns(
        positive_price_bars, method="open_close"
    ).withColumnRenamed("return_pct", "conventional")
    joined = periods.period_returns(positive_price_bars).join(
        open_close_returns, join_keys
    )
    assert joined.count() == joined.filter("return_pct >= conventional").count() > 0


def test_date_gaps_sum_to_date_span(bars):
    span_difference = expr(
        "coalesce(sum(gap_days), 0) - datediff(max(bar_date), min(bar_date))"
    )
    assert {
        value
        for _, value in profiling.date_gaps(bars)
        .groupBy("symbol")
        .agg(span_difference)
        .collect()
    } == {0}
