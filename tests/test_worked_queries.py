"""Test queries end to end on small edge-case datasets with hand-computed results."""

from datetime import date

import pytest

from barframe.queries import get_all_queries
from tests.markets import make_bars_from_closes, make_request, write_market


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a query runner returning sorted rows, with dates and timestamps as strings and doubles rounded to six decimals."""

    def normalize_value(value):
        return (
            str(value)
            if isinstance(value, date)
            else round(value, 6) if isinstance(value, float) else value
        )

    def run_query(query_name, **tables):
        result_df = get_all_queries()[query_name](spark, write_market(tmp_path, tables))
        return [
            tuple(map(normalize_value, row))
            for row in result_df.orderBy(*result_df.columns).collect()
        ]

    return run_query


def make_bar(symbol, bar_date, open_price, close_price, volume=100):
    return symbol, bar_date, open_price, 30, 5, close_price, volume


def make_catalog_rows(*symbols, exchange=None):
    return [
        (symbol, symbol.lower(), ordinal, exchange, None)
        for ordinal, symbol in enumerate(symbols)
    ]


def test_prices_are_adjusted_for_later_splits_and_dividends(answer):
    actions = [
        ("A", "2024-01-02", "split", 2),
        ("A", "2024-01-02", "split", 2),
        # The previous close is null, so the factor uses the last non-null close: 1 - 2 / 20.
        ("A", "2024-01-03", "dividend", 2),
        # Two dividends after the last bar: the first equals the close and is ignored; the second has factor 1 - 5 / 10.
        ("A", "2024-02-03", "dividend", 10),
        ("A", "2024-02-03", "dividend", 5),
        ("A", "2024-01-03", "Split", 3),
        ("A", "2024-01-03", "split", 0),
    ]
    assert answer(
        "adjust_prices",
        daily_bars=make_bars_from_closes("A", [20, None, 10]),
        corporate_actions=actions,
    ) == [
        ("A", "2024-01-01", 0.225, 2.25, 2.7, 1.8, 4.5, 200),
        ("A", "2024-01-02", 0.45, 4.5, 5.4, 3.6, None, 100),
        ("A", "2024-01-03", 0.5, 5, 6, 4, 5, 100),
    ]


def test_max_drawdown_breaks_ties_by_earliest_date(answer):
    bars = (
        make_bars_from_closes("TWICE", [10, 10, 0, 5, None, 10, 20, 10])
        + make_bars_from_closes("UP", [1, 1, -3, 2])
        + make_bars_from_closes("DOWN", [8, 6, 7])
    )
    assert answer(
        "max_drawdown", daily_bars=bars + make_bars_from_closes("NONE", [None, 0])
    ) == [
        ("DOWN", 25, "2024-01-01", "2024-01-02", None),
        ("TWICE", 50, "2024-01-01", "2024-01-04", "2024-01-06"),
        ("UP", 0, None, None, None),
    ]


def test_crossovers_ignore_equal_averages_and_initial_divergence(answer):
    # Relative to a baseline of 100, the last five bars have cumulative deviations of 21, 0, -51, -51 and 1071.
    bars = make_bars_from_closes(
        "A", [100] * 51 + [121, 79, 49, 100, 1222]
    ) + make_bars_from_closes("SHORT", [100] * 45 + [200, 1, 1, 1, 900])
    assert answer("moving_average_crossovers", daily_bars=bars) == [
        ("A", "2024-02-23", "down", 97.571429, 99),
        ("A", "2024-02-25", "up", 151, 121),
    ]


def market_with_missing_sessions():
    """Build a market where A has two null closes and lacks the Friday and Monday around a Saturday bar, plus a Wednesday."""
    closes_by_day = {"03": None, "04": 4, "06": 6, "09": None, "11": 11}
    return {
        "daily_bars": [
            make_bar(symbol, f"2024-01-{day}", 1, close)
            for day, close in closes_by_day.items()
            for symbol in "AB"
        ],
        "symbol_catalog": make_catalog_rows("A", "NO BARS", exchange="X")
        + make_catalog_rows("B"),
        "trading_days": [
            ("X", date(2024, 1, day)) for day in (2, 3, 4, 5, 5, 8, 9, 10, 11, 12)
        ],
    }


def test_missing_session_gaps_span_non_trading_days(answer):
    expected = [
        ("A", "2024-01-05", "2024-01-08", 2),
        ("A", "2024-01-10", "2024-01-10", 1),
    ]
    assert answer("missing_sessions", **market_with_missing_sessions()) == expected


def test_missing_sessions_are_only_forward_filled(answer):
    assert answer("fill_missing_sessions", **market_with_missing_sessions()) == [
        ("A", "2024-01-03", None, None, False),
        ("A", "2024-01-04", 4, "2024-01-04", False),
        ("A", "2024-01-05", 4, "2024-01-04", True),
        ("A", "2024-01-08", 6, "2024-01-06", True),
        ("A", "2024-01-09", 6, "2024-01-06", True),
        ("A", "2024-01-10", 6, "2024-01-06", True),
        ("A", "2024-01-11", 11, "2024-01-11", False),
    ]


def test_leader_previous_rank_uses_all_symbols_from_previous_calendar_month(answer):
    bars = [
        make_bar(symbol, "2023-12-29", 10, close)
        for symbol, close in zip("ABCDEFX", (20, 20, 18, 16, 15, 12, 99))
    ]
    bars += [
        make_bar("F", "2024-01-02", 10, 15),
        make_bar("A", "2024-01-02", 0, 15),
        make_bar("F", "2024-03-01", 10, 5),
    ]
    assert answer(
        "monthly_leaders", daily_bars=bars, symbol_catalog=make_catalog_rows(*"BACDEF")
    ) == [
        ("2023-12", 1, "B", "b", 100, None),
        ("2023-12", 2, "A", "a", 100, None),
        ("2023-12", 3, "C", "c", 80, None),
        ("2023-12", 4, "D", "d", 60, None),
        ("2023-12", 5, "E", "e", 50, None),
        ("2024-01", 1, "F", "f", 50, 6),
        ("2024-03", 1, "F", "f", -50, None),
    ]


def test_beta_uses_median_return_as_benchmark(answer):
    # The daily median returns are 1 (of 0, 0, 2, 50), 2 and 3.
    returns = {"FLAT": (0, 0, 0), "HIGH": (2, 5, 8), "MID": (0, 2, 3), "ONCE": (50,)}
    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    bars = [
        make_bar(symbol, day, 100, 100 + return_pct)
        for symbol in returns
        for day, return_pct in zip(days, returns[symbol])
    ]
    assert answer(
        "market_beta", daily_bars=[*bars, make_bar("NEVER", "2024-01-02", 0, 5)]
    ) == [
        ("FLAT", 3, 0, 0, None),
        ("HIGH", 3, 3, -1, 1),
        ("MID", 3, 1.5, -1.333333, 0.981981),
        ("ONCE", 1, None, None, None),
    ]


def test_live_quote_is_latest_bar_available_at_request_time(answer):
    def make_message(feed_id, bar_time, received_time, close):
        return (
            feed_id,
            "AAA",
            bar_time and f"2024-03-18 {bar_time}",
            f"2024-03-18 {received_time}",
            1,
            1,
            1,
            close,
            1,
        )

    messages = [
        make_message(1, "10:00", "10:00", 1),
        make_message(2, "10:00", "10:05", 2),
        make_message(3, "09:00", "10:10", 3),
    ] * 2
    messages += [
        make_message(4, "10:11", "10:11", None),
        make_message(5, None, "10:12", 5),
    ]
    request_times = ["09:59", "10:04", "10:05", "23:00"]
    requests = [
        make_request(request_id, requested_at=f"2024-03-18 {time}", window_size=0)
        for request_id, time in enumerate(request_times)
    ]
    assert answer(
        "request_live_quote", intraday_bars=messages, analysis_requests=requests
    ) == [
        (0, None, None, None),
        (1, 1, "2024-03-18 10:00:00", 1),
        (2, 2, "2024-03-18 10:00:00", 2),
        (3, 2, "2024-03-18 10:00:00", 2),
    ]


def test_request_moving_average_ignores_bars_before_start_date(answer):
    bars = make_bars_from_closes("AAA", [1000, None, 2, 4, None, 6, 8, 10, 12, 1000])
    date_range = {"start_date": "2024-01-02", "end_date": "2024-01-10"}
    requests = [
        make_request(request_id, window_size=size, **date_range)
        for request_id, size in enumerate([5, 5, 4, 51])
    ]
    rows = answer("request_moving_average", daily_bars=bars, analysis_requests=requests)
    assert [(row[0], row[3]) for row in rows] == [
        (request_id, mean)
        for request_id in (0, 1)
        for mean in (None, 2, 3, 3, 4, 5, 6, 8)
    ]


def market_with_mid_month_request():
    """Build a market where request 1 starts after January's first bar, 2 has no bars and 3 has a reversed range."""
    prices = {"01-10": (1, 1), "01-15": (10, 12), "01-31": (0, 15)}
    prices |= {"02-01": (20, None), "02-02": (10, 9), "02-05": (1, 1)}
    return {
        "daily_bars": [
            make_bar("AAA", f"2023-{day}", *open_close)
            for day, open_close in prices.items()
        ]
        + make_bars_from_closes("BBB", [5, 24, 30, 7, 18], date(2023, 1, 11)),
        "watchlists": [
            (1, 4, "Second", "AAA"),
            (1, 2, "First", "BBB"),
            (1, 9, "Again", "BBB"),
        ],
        "analysis_requests": [
            make_request(
                1,
                start_date="2023-01-12",
                end_date="2023-02-05",
                min_volume=1000,
                timeframe="weekly",
            ),
            make_request(2, start_date="2021-01-01", end_date="2022-01-01"),
            make_request(3, start_date="2023-02-05", end_date="2023-01-12"),
        ],
    }


def test_request_price_changes_ignore_bars_before_start_date(answer):
    assert answer("request_chart_series", **market_with_mid_month_request()) == [
        (1, "2023-01-15", 12, 100, None, 0, 20, 25),
        (1, "2023-01-31", 15, 100, 3, 3, None, 25),
        (1, "2023-02-01", None, 100, None, None, None, 25),
        (1, "2023-02-02", 9, 100, None, None, -10, 25),
    ]


def test_request_yearly_average_is_computed_from_daily_bars(answer):
    monthly_averages = [("2023-01", 5, 13.5), ("2023-02", 15, 9)]
    expected = [
        (1, period, *row)
        for period in ("monthly", "weekly")
        for row in monthly_averages
    ]
    expected.append((1, "yearly", "2023", 10, 12))
    assert (
        answer("request_period_averages", **market_with_mid_month_request()) == expected
    )


def test_request_statistics_report_zero_counts_without_bars(answer):
    assert [
        row
        for row in answer("request_statistics", **market_with_mid_month_request())
        if row[1] == "close_price"
    ] == [
        (1, "close_price", 3, 1, 12, 3, 9, 15),
        (2, "close_price", 0, 0, None, None, None, None),
    ]


def test_request_summary(answer):
    expected = [(1, 4, 2, 20, None, 12, -10), (2, 0, 0, None, None, None, None)]
    assert answer("answer_requests", **market_with_mid_month_request()) == expected


def test_only_requests_that_read_a_changed_bar_are_stale(answer):
    def make_download_row(index, symbol, day, close):
        return index, 1, symbol, "2024-03-01", day, "10", "30", "5", close, "1e2"

    # The latest row for the first date matches the stored bar. No request reads the last two rows.
    updates = [
        ("AAA", "2023-01-15", "99"),
        ("AAA", "2023-01-15", " 12.0"),
        ("AAA", "2023-02-02", "n/a"),
    ]
    updates += [
        ("BBB", "2023-01-20", "1"),
        ("BBB", "2023-02-05", "1"),
        ("CCC", "2021-06-01", "1"),
    ]
    download_rows = 2 * [
        make_download_row(index, *fields) for index, fields in enumerate(updates)
    ]
    stale_requests = answer(
        "find_stale_requests",
        download_rows=download_rows,
        **market_with_mid_month_request(),
    )
    assert stale_requests == [(1, 2, 2, 1, "2023-01-20", "2023-02-02")]


def test_backtest_selects_on_past_returns_and_adjusts_for_splits(answer):
    # Monthly scores are 50 and -40 for A (none in March), and 10, 100 and -50 for B.
    bars = [
        make_bar("A", "2024-01-05", 10, 15),
        make_bar("A", "2024-02-05", 20, 18, None),
        make_bar("A", "2024-02-20", 20, 12),
    ]
    bars += [
        make_bar("B", "2024-01-05", 10, 11),
        make_bar("B", "2024-02-05", 10, 20),
        make_bar("B", "2024-03-05", 20, 10),
    ]
    splits = [
        ("A", "2024-02-05", "split", 7),
        ("A", "2024-02-20", "split", 2),
        ("A", "2024-02-20", "split", 2),
    ]
    watchlists = [
        (1, 0, "b", "B"),
        (1, 1, "a", "A"),
        (1, 2, "again", "A"),
        (2, 0, "typo", "a"),
    ]
    assert answer(
        "backtest_best_symbol",
        daily_bars=bars,
        corporate_actions=splits,
        watchlists=watchlists,
    ) == [
        (1, "2024-02", "A", 1.2, 1.6, 1.2, 1.6),
        (1, "2024-03", "B", 0.5, 0.75, 0.6, 1.2),
    ]
