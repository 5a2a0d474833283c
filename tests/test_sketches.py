"""Test that sketch estimates match exact results within their documented error bounds."""

import math

import numpy as np
import pytest

from barframe.operators import sketches
from barframe.queries.sql_parts import PARSED_LINES, RETURNS
from barframe.sources.tables import read_bars, read_table
from tests.comparison import run_sql
from tests.markets import read_pandas


@pytest.fixture(params=["large_sample", "awkward"])
def market(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(row, values, percentiles, rank_error):
    values = np.sort(values)
    estimates = [row[f"p{percentile:02d}"] for percentile in percentiles]
    assert estimates == sorted(estimates)
    for estimate, percentile in zip(estimates, percentiles):
        min_rank = max(math.floor((percentile / 100 - rank_error) * len(values)), 1)
        assert (
            estimate
            in values[
                min_rank - 1 : math.ceil((percentile / 100 + rank_error) * len(values))
            ]
        )


def test_measure_quantiles(spark, market):
    bars_by_symbol = dict(
        list(
            read_pandas(market, "intraday_bars")
            .drop_duplicates("feed_id")
            .groupby("symbol")
        )
    )
    rows = sketches.approx_measure_quantiles(
        read_table(spark, market, "intraday_bars")
    ).collect()
    assert len(rows) == 5 * len(bars_by_symbol)
    for row in rows:
        values = bars_by_symbol[row.symbol][row.measure].dropna()
        assert row.n_values == len(values)
        if len(values):
            assert_percentiles(row, values, sketches.MEASURE_PERCENTILES, 0.005)
        else:
            assert set(row[3:]) == {None}


def test_return_tails(spark, market):
    periods_sql = (
        "unnest([strftime(bar_date, '%Y-%m'), strftime(bar_date, '%Y'), 'all'])"
    )
    returns = run_sql(
        f"SELECT {periods_sql} AS period_key, return_pct FROM {RETURNS}", market
    ).to_pandas()
    returns_by_period = dict(list(returns.groupby("period_key").return_pct))
    rows = sketches.approx_return_tails(
        read_bars(spark, market).repartition(5)
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, len(group)) for key, group in returns_by_period.items()
    ]
    for row in rows:
        assert_percentiles(
            row, returns_by_period[row.period_key], sketches.TAIL_PERCENTILES, 0.002
        )


def test_download_coverage(spark, market):
    reference_sql = f"""
        WITH lines AS (
            SELECT *, fetched_at::DATE AS day, min(day) OVER (PARTITION BY symbol, bar_date) AS first_day
            FROM {PARSED_LINES} WHERE bar_date IS NOT NULL
        )
        SELECT day, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, bar_date)),
            sum(count(DISTINCT (symbol, bar_date)) FILTER (day = first_day)) OVER (ORDER BY day)::BIGINT
        FROM lines GROUP BY day ORDER BY day
    """
    rows = sorted(
        sketches.approx_download_coverage(
            read_table(spark, market, "download_rows")
        ).collect()
    )
    for row, expected in zip(
        rows,
        run_sql(reference_sql, market).to_pandas().itertuples(index=False),
        strict=True,
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
