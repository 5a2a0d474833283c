"""Compare multi-symbol operators with brute-force results, for single-tile and multi-tile groups."""

import re
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from barframe.kernels.simplex import minimize_variance
from barframe.operators import portfolio, watchlists
from barframe.queries import rankings
from barframe.settings import PERIODS
from barframe.sources.tables import read_tables
from tests.brute_force import find_correlated_pairs, kruskal
from tests.comparison import assert_same_rows, run_sql
from tests.markets import (
    bars_with_returns,
    make_bars_from_closes,
    make_dataframe,
    read_pandas,
    make_request,
    return_matrix,
    weekdays,
    write_market,
)
from tests.metrics import work_done

SERIES = st.dictionaries(
    st.integers(-3, 8), st.sampled_from([0.0, 0.1, 0.3, -2.0, 1e6, 1e6 + 0.01])
)


def bars_and_lists(spark, market):
    return read_tables(spark, market, "daily_bars", "watchlists")


def test_close_matrix_labels_match_watchlist_with_blocks_duplicates_and_nulls(
    spark, monkeypatch
):
    monkeypatch.setattr(watchlists, "BLOCK_SIZE", 2)
    base_entries = [
        (1, position, name, symbol)
        for position, (name, symbol) in enumerate(
            zip(["a", None, "c", "", "e"], "ABCDE")
        )
    ]
    reversed_entries = [
        (2, 9 - position, symbol, symbol) for _, position, _, symbol in base_entries
    ]
    watchlist_rows = (
        base_entries
        + reversed_entries
        + [
            base_entries[0],
            (1, 7, "again", "C"),
            (3, 0, "no symbol", None),
            (None, 0, "no list", "A"),
        ]
    )
    request_rows = [
        make_request(watchlist_id, watchlist_id=watchlist_id)
        for watchlist_id in (1, 2, 2, 3, 4, None)
    ] + [make_request(5, end_date=None)]
    cells = watchlists.compute_close_matrices_in_ranges(
        make_dataframe(spark, "analysis_requests", request_rows).select(
            "watchlist_id", *watchlists.RANGE
        ),
        make_dataframe(spark, "watchlists", watchlist_rows),
        make_dataframe(
            spark,
            "daily_bars",
            [
                bar
                for symbol in "AD"
                for bar in make_bars_from_closes(symbol, [1, None, 3], date(2021, 1, 1))
            ],
        ),
    )
    expected = Counter(
        (
            a[0],
            a[3],
            *a[1:3],
            b[3],
            *b[1:3],
            *((2, 1.0) if {a[3], b[3]} <= {"A", "D"} else (0, None)),
        )
        for entries in (base_entries, reversed_entries, reversed_entries)
        for a, b in product(entries, repeat=2)
    )
    assert Counter(map(tuple, cells.drop(*watchlists.RANGE).collect())) == expected


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_best_symbol_scans_bars_once_for_many_volume_thresholds(
    spark, configure, capsys, tmp_path, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(0)
    bars = [
        (
            symbol,
            day,
            rng.uniform(8, 12),
            13,
            7,
            rng.uniform(8, 12),
            rng.integers(2000) / 2,
        )
        for symbol in ("A", "B", "C")
        for day in weekdays(300)
    ]
    # This symbol outperforms A by less than the tolerance, so A wins the tie-break.
    bars += [
        ("NEARLY", day, *prices, close + 2e-11, volume)
        for _, day, *prices, close, volume in bars[:300]
    ]
    catalog = [
        (symbol, symbol, ordinal, None, None)
        for ordinal, symbol in enumerate(["A", "B", "C", "NEARLY"])
    ]
    request_rows = [
        make_request(volume, min_volume=volume, return_period=PERIODS[volume % 3])
        for volume in range(1001)
    ]
    market = write_market(
        tmp_path,
        {
            "daily_bars": bars,
            "symbol_catalog": catalog,
            "analysis_requests": request_rows,
        },
    )
    with work_done(spark) as metrics:
        best_symbols = rankings.best_symbol(spark, market)
    best_symbols.explain()
    assert (
        not metrics
        and len(
            re.findall(
                r"FileScan parquet \[symbol#\d+,bar_date", capsys.readouterr().out
            )
        )
        == 1
    )
    assert_same_rows(best_symbols, run_sql(rankings.BEST_SYMBOL_SQL, market))
    assert {row.symbol for row in best_symbols.collect()} == {"A", "B", "C", None}


def test_equivalent_watchlists_share_price_histories(spark, tmp_path):
    rng = np.random.default_rng(0)
    symbols = ["A", "B", "C", "D"]
    bars = [
        bar
        for symbol in [*symbols, "UNLISTED"]
        for bar in make_bars_from_closes(symbol, rng.uniform(8, 12, 2000))
    ]
    watchlist_rows = [
        (watchlist_id, position, "Name", symbols[(watchlist_id + position) % 4])
        for watchlist_id in range(10_000)
        for position in range(4)
    ]
    market = write_market(tmp_path, {"daily_bars": bars, "watchlists": watchlist_rows})
    rows_per_watchlist = {
        watchlists.symbol_corr: 16,
        watchlists.diversification: 1,
        watchlists.spanning_tree: 3,
    }
    for operator, n_rows in rows_per_watchlist.items():
        with work_done(spark) as metrics:
            result = operator(*bars_and_lists(spark, market)).toPandas()
        assert (
            len(result)
            == 10_000 * len(result.drop(columns="watchlist_id").drop_duplicates())
            == 10_000 * n_rows
        )
        # Replicating the price histories for every watchlist would shuffle 640 MB.
        assert metrics["bytes_shuffled"] < 3_000_000


@pytest.mark.parametrize("block_size", [watchlists.BLOCK_SIZE, 5])
def test_spanning_tree_matches_kruskal(spark, market, block_size):
    pairs = find_correlated_pairs(return_matrix(read_pandas(market)))
    expected = {}
    for watchlist_id, entries in read_pandas(market, "watchlists").groupby(
        "watchlist_id"
    ):
        edges = [pair for pair in pairs if set(pair) <= set(entries.symbol)]
        edges.sort(key=lambda pair: (-round(pairs[pair][1], 9), pair))
        expected |= {
            (watchlist_id, *edges[index]): pairs[edges[index]][1]
            for index in kruskal(edges)[0]
        }
    rows = watchlists.spanning_tree(
        *bars_and_lists(spark, market), block_size=block_size
    ).collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row.correlation for row in rows} == pytest.approx(expected)


def make_misaligned_series(scenario, offset, rng):
    """Generate two synthetic series with a correlation near 0.82 and dates misaligned according to ``scenario``."""
    days = pd.date_range(
        "2016-01-04",
        periods={"holes": 190, "two weekdays": 1000, "monthly": 2100}.get(
            scenario, 500
        ),
    )
    common_factor = rng.normal(size=len(days))
    weekday = days.weekday
    first, second = (
        pd.Series(common_factor + 0.47 * rng.normal(size=len(days)), days)
        for _ in range(2)
    )
    first = first[weekday < 5]
    second_sun_to_thu = second[~weekday.isin([4, 5])]
    return {
        "brief overlap": (first[: 160 + offset], second[weekday < 5][100 + offset :]),
        "other weekend": (first, second_sun_to_thu),
        "holes": (
            first.sample(frac=0.8, random_state=rng),
            second_sun_to_thu.sample(frac=0.8, random_state=rng),
        ),
        "two weekdays": (first, second[weekday >= 3]),
        "every day": (first, second),
        "weekly": (first, second[weekday == offset % 5]),
        "irregular": (first, second[weekday < 5].sample(65, random_state=rng)),
        "monthly": (first, second[weekday < 5][::22]),
    }[scenario]


def make_correlated_returns(n_symbols, n_days):
    """Generate synthetic returns in which adjacent symbols form strongly correlated pairs."""
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(n_days, n_symbols // 2)).repeat(
        2, axis=1
    ) + 0.3 * rng.normal(size=(n_days, n_symbols))
    return pd.DataFrame(
        returns, weekdays(n_days), [f"S{index:03d}" for index in range(n_symbols)]
    )


def measure_shuffle_growth(spark, operator):
    """Return the factor by which an operator's shuffle bytes grow when the symbol count quadruples."""
    shuffle_bytes = []
    for n_symbols in (64, 256):
        bars = make_dataframe(
            spark,
            "daily_bars",
            bars_with_returns(make_correlated_returns(n_symbols, 200)),
        )
        with work_done(spark) as metrics:
            assert (
                len({row.symbol for row in operator(bars, block_size=4).collect()})
                == n_symbols
            )
        shuffle_bytes.append(metrics["bytes_shuffled"])
    return shuffle_bytes[1] / shuffle_bytes[0]


def assert_minimum_variance(covariance, weights, variance):
    """Assert that the weights minimize variance. By convexity, the tangent plane at them is a lower bound."""
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
    assert variance == pytest.approx(
        weights @ covariance @ weights, rel=1e-12, abs=1e-12
    )
    assert 2 * (variance - (covariance @ weights).min()) <= 1e-4 * variance + 1e-9


@pytest.mark.parametrize(("members", "days"), [(1, 30), (6, 30), (60, 10), (300, 250)])
def test_minimize_variance_handles_duplicate_negated_and_mixed_scale_series(
    members, days
):
    rng = np.random.default_rng(members)
    returns = (
        rng.normal(size=(members, days)) + rng.normal(size=days)
    ) * 10.0 ** rng.integers(-1, 3, (members, 1))
    for series in (
        returns,
        np.vstack([returns, returns[:3]]),
        np.vstack([returns, -returns[:1]]),
    ):
        covariance = np.atleast_2d(np.cov(series))
        weights = np.bincount(*minimize_variance(covariance), len(series))
        assert_minimum_variance(covariance, weights, weights @ covariance @ weights)


@pytest.mark.parametrize("block_size", [512, 4])
def test_minimum_variance_weights(spark, market, block_size):
    returns = return_matrix(read_pandas(market))
    returns = returns[returns.index > returns.index.max() - pd.Timedelta(days=365)]
    eligible_symbols = returns.columns[
        (returns.count() >= 120) & (returns.nunique() > 1)
    ]
    entries = read_pandas(market, "watchlists")
    allocations = portfolio.minimum_variance_weights(
        *bars_and_lists(spark, market), block_size=block_size
    ).toPandas()
    expected_members = {
        pair
        for pair in zip(entries.watchlist_id, entries.symbol)
        if pair[1] in eligible_symbols
    }
    assert sorted(zip(allocations.watchlist_id, allocations.symbol)) == sorted(
        expected_members
    )
    for _, allocation in allocations.groupby("watchlist_id"):
        member_returns = returns[allocation.symbol].dropna(how="all").fillna(0)
        assert (
            set(allocation.n_dates) == {len(member_returns)}
            and allocation.mix_variance.nunique() == 1
        )
        assert_minimum_variance(
            member_returns.cov().to_numpy(),
            allocation.weight.to_numpy(),
            allocation.mix_variance.iloc[0],
        )
