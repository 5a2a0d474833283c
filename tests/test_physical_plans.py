"""Check physical plans for minimal shuffles, predicate pushdown, and no cross joins or row-at-a-time Python UDFs."""

import re
from datetime import date, timedelta

import pytest

from barframe.operators.correlation import column_corr
from barframe.operators.indicators import chart_series
from barframe.operators.periods import period_returns
from barframe.operators.requests import (
    request_best_entries,
    request_candles,
    request_moving_average,
    request_overview,
    request_pair_correlations,
    compute_request_close_matrices,
    compute_request_measure_matrices,
)
from barframe.operators.selection import filter_by_symbols
from barframe.queries import get_all_queries
from barframe.sources.bars import scan_bars, store_bars, store_bucketed
from barframe.sources.downloads import deduplicate_bars
from barframe.sources.tables import read_bars, read_table, read_tables
from tests.comparison import assert_same_rows
from tests.markets import make_bars_from_closes, make_request, write_market
from tests.metrics import work_done

SINGLE_SHUFFLE_QUERIES = """
    row_cap describe_bars periodicity date_gaps moving_averages_exact moving_average_crossovers rolling_volatility
    volume_spikes exponential_moving_average max_drawdown clipped_return_stats price_trend_fit resample_weekly
    iso_weekly_summary period_returns open_close_period_returns period_averages top_daily_returns
    intraday_indicators downsample_chart_series request_live_quote
""".split()

JOIN_QUERIES = """
    resolve_symbols best_symbol align_pair rolling_pair_corr align_closes symbol_corr symbol_corr_by_date
    watchlist_diversification top_correlated_peers request_candles request_moving_average request_period_returns
    intraday_pair_corr missing_sessions fill_missing_sessions adjust_prices market_breadth sector_return_totals
    request_chart_series request_period_averages backtest_best_symbol
""".split()


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan as text."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_query_uses_single_shuffle(spark, sample, plan_of, name):
    plan = plan_of(get_all_queries()[name](spark, sample))
    assert plan.count("Exchange") == 1 and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    "answer", ["candles", "moving_average", "period_returns", "chart_series"]
)
def test_no_shuffle_after_joining_bars_to_requests(spark, sample, plan_of, answer):
    post_join_plan, _ = plan_of(
        get_all_queries()[f"request_{answer}"](spark, sample)
    ).split("SortMergeJoin", 1)
    assert "Exchange" not in post_join_plan


@pytest.mark.parametrize(
    ("answer", "reduction"),
    [("statistics", "partial_count"), ("top_returns", "GroupLimit")],
)
def test_range_join_output_is_reduced_before_shuffle(
    spark, sample, plan_of, answer, reduction
):
    plan = plan_of(get_all_queries()[f"request_{answer}"](spark, sample))
    post_join_plan = re.split(r"SortMergeJoin.*Inner.*bar_date", plan)[0]
    assert reduction in post_join_plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "answer",
    [
        request_candles,
        request_moving_average,
        request_overview,
        request_pair_correlations,
    ],
)
def test_single_request_shuffles_only_matching_bars(spark, tmp_path, answer):
    symbols = ["AAA", "BBB", *map(str, range(50))]
    bars = [
        bar
        for symbol in symbols
        for bar in make_bars_from_closes(symbol, range(900), date(2021, 1, 1))
    ]
    request_rows = [make_request(1, start_date="2022-01-01", end_date="2022-04-11")]
    market = write_market(
        tmp_path, {"daily_bars": bars, "analysis_requests": request_rows}
    )
    with work_done(spark) as metrics:
        assert answer(
            *read_tables(spark, market, "analysis_requests", "daily_bars")
        ).collect()
    assert 0 < metrics["rows_shuffled"] < 2.5 * 100


def test_bars_are_shuffled_once_with_auto_broadcast_disabled(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = {
        "analysis_requests": [make_request(1)],
        "watchlists": [(1, 1, "A", "AAA")],
        "daily_bars": make_bars_from_closes("AAA", [11] * 1000, date(2021, 1, 1)),
    }
    analysis_requests, watchlists, bars = read_tables(
        spark, write_market(tmp_path, tables), *tables
    )
    with work_done(spark) as metrics:
        assert request_best_entries(analysis_requests, watchlists, bars).collect() == [
            (1, "A", "AAA", pytest.approx(10))
        ]
        assert {
            row.n_pairs
            for row in compute_request_measure_matrices(
                analysis_requests, bars
            ).collect()
        } == {1000}
    assert metrics["rows_shuffled"] < 2 * 1100


def test_pair_correlations_replicate_only_bars_within_each_date_range(spark, tmp_path):
    start = date(2010, 1, 1)
    days = [start + timedelta(100 * index) for index in range(41)]
    tables = {
        "analysis_requests": [
            make_request(index, start_date=days[index], end_date=days[index + 1])
            for index in range(40)
        ],
        "daily_bars": make_bars_from_closes("AAA", range(4000), start)
        + make_bars_from_closes("BBB", range(4000, 0, -1), start),
    }
    with work_done(spark) as metrics:
        actual = request_pair_correlations(
            *read_tables(spark, write_market(tmp_path, tables), *tables)
        ).collect()
    assert sorted(actual) == [(index, 100, pytest.approx(-1)) for index in range(40)]
    assert metrics["rows_shuffled"] < 1000


def test_close_matrices_shuffle_fewer_rows_than_output_cells(
    spark, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = {
        "analysis_requests": [make_request(1)],
        "watchlists": [
            (1, index, f"Name {index}", f"S{index}") for index in range(100)
        ],
        "daily_bars": make_bars_from_closes("S1", range(10), date(2021, 1, 1)),
    }
    with work_done(spark) as metrics:
        cells = compute_request_close_matrices(
            *read_tables(spark, write_market(tmp_path, tables), *tables)
        ).collect()
    assert metrics["rows_shuffled"] < len(cells) == 100 * 100


def test_request_date_bounds_are_pushed_down(spark, sample, plan_of):
    plan = plan_of(
        request_moving_average(
            *read_tables(spark, sample, "analysis_requests", "daily_bars")
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(bar_date,.*LessThan\(bar_date,", plan
    )


def test_superseded_download_rows_are_dropped_before_shuffle(spark, sample, plan_of):
    _, pre_shuffle_plan = plan_of(
        deduplicate_bars(read_table(spark, sample, "download_rows"))
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_symbol_filter_and_column_projection_are_pushed_down(spark, sample, plan_of):
    plan = plan_of(
        filter_by_symbols(chart_series(read_bars(spark, sample)), "ABC").select(
            "bar_date", "moving_avg"
        )
    )
    assert "EqualTo(symbol,ABC)" in plan
    assert "ReadSchema: struct<symbol:string,bar_date:date,close_price:double>" in plan


def test_scan_prunes_year_partitions_and_pushes_down_filters(
    spark, sample, plan_of, tmp_path
):
    store_bars(read_bars(spark, sample), str(tmp_path / "bars"))
    plan = plan_of(
        scan_bars(
            spark,
            str(tmp_path / "bars"),
            "parquet",
            ["A", "B"],
            date(2021, 3, 1),
            date(2022, 3, 1),
        )
    )
    assert re.search(r"PartitionFilters: .*>= 2021.*<= 2022", plan)
    assert "LessThan(bar_date,2022-03-01)" in plan and "In(symbol, [A,B])" in plan


def test_bucketed_table_avoids_shuffle(spark, sample, plan_of, tmp_path):
    bars = read_bars(spark, sample)
    bucketed = store_bucketed(bars, "bucketed_bars", 4, str(tmp_path / "bars"))
    for operator in (chart_series, period_returns, column_corr):
        assert "Exchange" not in plan_of(operator(bucketed))
        assert_same_rows(operator(bucketed), operator(bars))
