"""Test core operators on small datasets whose results can be checked by hand."""

from datetime import date

import pytest

from barframe.operators import (
    correlation,
    indicators,
    periods,
    profiling,
    ranking,
    selection,
    watchlists,
)
from barframe.settings import AnalysisSettings
from tests.markets import make_bars_from_closes, make_dataframe, weekdays

# Two symbols spanning a year boundary. BBB starts a day later and has no bar on 2025-01-03.
BARS = [
    ("AAA", "2024-12-26", 100, 104, 99, 102, 1000),
    ("AAA", "2024-12-27", 102, 106, 101, 105, 1500),
    ("AAA", "2024-12-30", 105, 107, 96, 98, 3000),
    ("AAA", "2024-12-31", 98, 101, 95, 100, 500),
    ("AAA", "2025-01-02", 100, 111, 100, 110, 2500),
    ("AAA", "2025-01-03", 110, 112, 104, 106, 1200),
    ("AAA", "2025-01-06", 106, 109, 103, 108, 800),
    ("BBB", "2024-12-27", 50, 52, 49, 51, 4000),
    ("BBB", "2024-12-30", 51, 51, 46, 47, 6000),
    ("BBB", "2024-12-31", 47, 49, 46, 48, 2000),
    ("BBB", "2025-01-02", 48, 54, 48, 53, 5000),
    ("BBB", "2025-01-06", 53, 54, 51, 52, 3000),
]


@pytest.fixture(scope="module")
def bars(spark):
    return make_dataframe(spark, "daily_bars", reversed(BARS))


@pytest.fixture(scope="module")
def aaa(bars):
    return selection.filter_by_symbols(bars, ["AAA"])


@pytest.fixture(scope="module")
def catalog(spark):
    return make_dataframe(
        spark,
        "symbol_catalog",
        [("AAA", "Alpha", 0, None, None), ("BBB", "Beta", 1, None, None)],
    )


def rows(df, *columns):
    """Sort by all columns and collect the given columns as tuples, rounding doubles to six decimals."""
    collected = df.orderBy(*df.columns).select(*columns).collect()
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in collected
    ]


def collect_column(df, name):
    return [value for (value,) in rows(df, name)]


def test_date_range_excludes_end_date(aaa):
    filtered_df = selection.filter_by_date_range(
        aaa, date(2024, 12, 27), date(2024, 12, 31)
    )
    assert collect_column(filtered_df, "bar_date") == [
        date(2024, 12, 27),
        date(2024, 12, 30),
    ]


def test_row_limit_drops_latest_bars_only_from_long_series(spark):
    limited_df = selection.limit_bars_per_symbol(
        make_dataframe(
            spark,
            "daily_bars",
            make_bars_from_closes("LONG", range(2001))
            + make_bars_from_closes("SHORT", [1, None]),
        )
    )
    assert rows(limited_df.groupBy("symbol").agg({"close_price": "max"}), "*") == [
        ("LONG", 1999),
        ("SHORT", 1),
    ]
    assert rows(profiling.row_count(limited_df), "*") == [("LONG", 2000), ("SHORT", 2)]


def test_per_bar_indicators(aaa):
    series = indicators.chart_series(aaa, window_size=5)
    assert collect_column(series, "return_pct") == [
        2.0,
        2.941176,
        -6.666667,
        2.040816,
        10.0,
        -3.636364,
        1.886792,
    ]
    assert collect_column(series, "price_range") == [5, 5, 11, 6, 11, 8, 6]
    assert collect_column(series, "daily_change") == [None, 3, -7, 2, 10, -4, 2]
    assert collect_column(series, "month_change") == [0, 3, -4, -2, 0, -4, -2]
    assert collect_column(series, "moving_avg") == [
        102,
        103.5,
        101.666667,
        101.25,
        103,
        103.5,
        104.5,
    ]


def test_exact_window_moving_average_uses_one_fewer_bar(aaa):
    averages = indicators.moving_average(aaa, window_size=5, exact_window=True)
    assert collect_column(averages, "moving_avg") == [
        102,
        103.5,
        101.666667,
        101.25,
        103,
        103.8,
        104.4,
    ]


def test_month_change_is_null_when_first_close_is_null(spark):
    changes = indicators.month_to_date_change(
        make_dataframe(
            spark, "daily_bars", make_bars_from_closes("A", [None, 2, 3, 5, 9], step=14)
        )
    )
    assert collect_column(changes, "month_change") == [None, None, None, 0, 4]


def test_weekly_candles_split_at_year_boundary(aaa):
    assert rows(periods.resample(aaa, "weekly").drop("symbol", "candle_date"), "*") == [
        (2024, 1, 105, 107, 95, 100, 500),
        (2024, 52, 100, 106, 99, 105, 1500),
        (2025, 1, 100, 112, 100, 106, 1200),
        (2025, 2, 106, 109, 103, 108, 800),
    ]


def test_iso_weekly_candles_with_total_volume(aaa):
    candles = periods.resample(aaa, "weekly", volume="sum", iso_weeks=True)
    assert rows(candles.drop("symbol"), "*")[1] == (
        2025,
        1,
        date(2024, 12, 30),
        105,
        112,
        95,
        106,
        7200,
    )


def test_late_december_is_grouped_into_week_one_of_same_calendar_year(spark):
    df = make_dataframe(
        spark,
        "daily_bars",
        [("C", "2024-01-02", 10, 12, 9, 11, 1), ("C", "2024-12-30", 20, 22, 19, 21, 2)],
    )
    assert rows(periods.resample(df, "weekly"), "*") == [
        ("C", 2024, 1, date(2024, 1, 2), 10, 22, 9, 21, 2)
    ]
    assert periods.resample(df, "weekly", iso_weeks=True).count() == 2


def test_monthly_resampling_is_idempotent(bars):
    candles = periods.resample(bars, "monthly")
    assert rows(candles, "*")[0] == (
        "AAA",
        2024,
        12,
        date(2024, 12, 26),
        100,
        107,
        95,
        100,
        500,
    )
    assert rows(
        periods.resample(
            candles.withColumnRenamed("candle_date", "bar_date"), "monthly"
        ),
        "*",
    ) == rows(candles, "*")


@pytest.mark.parametrize("period", ["weekly", "monthly", "yearly"])
def test_period_returns_and_averages(bars, period):
    assert collect_column(periods.period_returns(bars, period), "return_pct") == [
        7.142857,
        10,
        8.510638,
        10.416667,
    ]
    assert collect_column(
        periods.period_returns(bars, period, "open_close"), "return_pct"
    ) == [0, 8, -4, 8.333333]
    assert collect_column(periods.period_averages(bars, period), "avg_close") == [
        101.25,
        108,
        48.666667,
        52.5,
    ]


def test_iso_week_returns_and_averages(aaa):
    returns = periods.period_returns(aaa, "weekly", iso_weeks=True)
    assert collect_column(returns, "period_key") == ["2024-W52", "2025-W01", "2025-W02"]
    assert collect_column(returns, "return_pct") == [5, 12.244898, 1.886792]
    assert collect_column(
        periods.period_averages(aaa, "weekly", iso_weeks=True), "avg_open"
    ) == [101, 103.25, 106]


def test_volume_filter_is_applied_before_period_returns(bars):
    scores = ranking.mean_period_return(bars, "monthly", [3000, 0, 2500])
    assert rows(scores, "symbol", "min_volume", "n_periods", "mean_return_pct") == [
        ("AAA", 0, 2, 8.571429),
        ("AAA", 2500, 2, 1.666667),
        ("AAA", 3000, 1, -6.666667),
        ("BBB", 0, 2, 9.463652),
        ("BBB", 2500, 2, 6.208333),
        ("BBB", 3000, 2, 6.208333),
    ]


def test_best_symbol(bars, catalog):
    def collect_best_symbol(**options):
        return rows(ranking.best_symbol(bars, catalog, "monthly", **options), "*")

    assert collect_best_symbol() == [(2, "BBB", "Beta", 9.463652)]
    assert collect_best_symbol(method="open_close") == [(2, "AAA", "Alpha", 4.0)]
    assert collect_best_symbol(min_volume=10**6) == [(0, None, None, None)]


def test_top_returns_and_labels(spark, aaa):
    assert collect_column(ranking.top_daily_returns(aaa), "return_label") == [
        "10.00%",
        "2.94%",
        "2.04%",
        "2.00%",
        "1.89%",
    ]
    prices = [(800, 801), (1e6, 1e6 - 1), (-5, -5), (0, 1), (1, 12346)]
    edge_case_df = make_dataframe(
        spark,
        "daily_bars",
        [
            ("A", day, open_price, 1, 1, close_price, 1)
            for day, (open_price, close_price) in zip(weekdays(5), prices)
        ],
    )
    assert collect_column(ranking.top_daily_returns(edge_case_df), "return_label") == [
        "1234500.00%",
        "0.13%",
        "0.00%",
        "-0.00%",
        None,
    ]


def test_summary_statistics(aaa):
    close_stats = profiling.describe_bars(aaa).filter("measure = 'close_price'")
    assert rows(close_stats, "*") == [
        ("AAA", "close_price", 7, 0, 104.142857, 4.336995, 98, 110)
    ]


def test_periodicity_bounds_are_inclusive(spark):
    series = [
        bar
        for step in (1, 5, 6, 8, 9, 28, 31, 32)
        for bar in make_bars_from_closes(f"{step:02d}", [1, 1, 1], step=step)
    ]
    series += (
        make_bars_from_closes("1.1", [1] * 10)
        + make_bars_from_closes("1.1", [1], date(2024, 1, 12))
        + make_bars_from_closes("single", [1])
    )
    series += [("weekdays", day, 1, 1, 1, 1, 1) for day in weekdays(260)]
    assert dict(
        rows(
            profiling.periodicity(make_dataframe(spark, "daily_bars", series)),
            "symbol",
            "periodicity",
        )
    ) == {
        "01": "daily",
        "1.1": "daily",
        "05": "5.0 days (non standard)",
        "06": "weekly",
        "08": "weekly",
        "09": "9.0 days (non standard)",
        "28": "monthly",
        "31": "monthly",
        "32": "32.0 days (non standard)",
        "single": "N/A",
        "weekdays": "1.4 days (non standard)",
    }


def test_measure_correlations(aaa):
    corr_matrix = {
        (a, b): value for _, a, b, _, value in rows(correlation.column_corr(aaa), "*")
    }
    assert corr_matrix["open_price", "close_price"] == 0.192
    assert corr_matrix["high_price", "low_price"] == 0.744664
    assert (
        corr_matrix["close_price", "volume"]
        == corr_matrix["volume", "close_price"]
        == -0.05847
    )


def test_pair_correlation(bars):
    assert rows(correlation.pair_corr(bars, "AAA", "BBB"), "*") == [(5, 0.99629)]
    assert rows(correlation.pair_corr(bars, "AAA", "UNKNOWN"), "*") == [(0, None)]


def test_alignment_by_position_and_by_date_differ(spark, bars):
    watchlists_df = make_dataframe(
        spark, "watchlists", [(1, 0, "Beta", "BBB"), (1, 7, "Alpha", "AAA")]
    )
    assert collect_column(
        watchlists.symbol_corr(bars, watchlists_df), "correlation"
    ) == [1, 0.164733, 0.164733, 1]
    assert collect_column(
        watchlists.symbol_corr(bars, watchlists_df, "date"), "correlation"
    ) == [1, 0.99629, 0.99629, 1]
    assert collect_column(watchlists.align_closes(bars, watchlists_df), "closes")[
        4:
    ] == [[52, 110], [None, 106], [None, 108]]
    assert collect_column(
        watchlists.align_closes(bars, watchlists_df, "date"), "closes"
    )[4:] == [[53, 110], [None, 106], [52, 108]]


@pytest.mark.parametrize(
    "misuse",
    [
        lambda bars: selection.filter_by_date_range(
            bars, date(2024, 1, 1), date(2024, 1, 1)
        ),
        lambda bars: selection.filter_by_min_volume(bars, -1),
        lambda bars: selection.get_earliest_bars(bars, 0),
        lambda bars: indicators.moving_average(bars, window_size=0),
        lambda bars: periods.resample(bars, "yearly"),
        lambda bars: periods.resample(bars, "weekly", volume="mean"),
        lambda bars: periods.period_returns(bars, "daily"),
        lambda bars: ranking.mean_period_return(bars, "monthly", method="close_close"),
        lambda bars: correlation.pair_corr(bars, "AAA", "AAA"),
        lambda bars: watchlists.symbol_corr(bars, bars, "name"),
        lambda bars: AnalysisSettings(start=date(2024, 1, 1)),
        lambda bars: AnalysisSettings(min_volume=-1),
        lambda bars: AnalysisSettings(timeframe="Weekly"),
        lambda bars: AnalysisSettings(return_period="daily"),
        lambda bars: AnalysisSettings(window_size=4),
        lambda bars: AnalysisSettings(window_size=51),
    ],
)
def test_rejects_invalid_arguments(bars, misuse):
    with pytest.raises(ValueError):
        misuse(bars)
