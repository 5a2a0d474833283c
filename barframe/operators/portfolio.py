"""Minimum-variance portfolio optimization for watchlists, based on daily returns."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, var_samp

from barframe.functions.stats import has_multiple_values
from barframe.kernels.simplex import solve_min_variance_portfolio
from barframe.operators.indicators import get_non_null_returns
from barframe.operators.watchlists import get_distinct_members
from barframe.plans.partitions import spread
from barframe.plans.salting import salted_join
from barframe.plans.tiles import packed
from barframe.plans.top import top_n_per_key
from barframe.sinks.scratch import materialize

LOOKBACK_DAYS = 365

_WATCHLIST_KEYS = ["watchlist_id"]
_MEMBER_KEYS = ["watchlist_id", "symbol"]
_PORTFOLIO_SCHEMA = (
    "watchlist_id bigint, n_members bigint, n_dates bigint, symbols array<string>, weights array<double>, "
    "mix_variance double, deviations array<double>"
)

# If no member satisfies this condition, the portfolio variance is within twice the tolerance of the optimum.
_REDUCES_VARIANCE = "covariance < mix_variance * (1 - 1e-5) - 1e-10"


def minimum_variance_weights(
    bars: DataFrame,
    watchlists: DataFrame,
    min_returns: int = 120,
    block_size: int = 512,
) -> DataFrame:
    """Compute the long-only weights that minimize return variance over the latest year of ``bars``.

    A watchlist's members are its distinct symbols with at least ``min_returns`` returns in that year and
    nonzero variance. Its dates are those on which any member has a return; missing returns are treated as 0.

    Each task optimizes at most ``block_size`` new members of a watchlist plus the current holdings,
    which never exceed the number of dates. For larger watchlists, Spark then scores all members against
    that portfolio and adds those that would improve it most to the next iteration, until convergence.
    """
    series = materialize(_get_lookback_returns(bars, min_returns), "year-of-returns")
    entries = get_distinct_members(watchlists)
    members = entries.join(series.select("symbol", "variance"), "symbol")
    watchlist_stats = (
        salted_join(entries, series.select("symbol", "days"), ["symbol"])
        .groupBy(_WATCHLIST_KEYS)
        .agg(
            expr("count(*) AS n_members"),
            expr("bitmap_count(bitmap_or_agg(days)) AS n_dates"),
        )
    )
    returns = series.select("symbol", "slots", "values")
    candidates = top_n_per_key(
        members, _WATCHLIST_KEYS, ["variance", "symbol"], block_size
    ).select(_MEMBER_KEYS)
    converged = []
    while True:
        portfolios = materialize(
            _optimize(
                salted_join(
                    candidates.join(watchlist_stats, _WATCHLIST_KEYS),
                    returns,
                    ["symbol"],
                )
            ),
            "mixes",
        )
        unverified = portfolios.filter(f"n_members > {block_size}")
        if unverified.isEmpty():
            break
        entering_members = materialize(
            _select_entering_members(entries, returns, unverified, block_size),
            "entrants",
        )
        converged.append(
            portfolios.join(entering_members, _WATCHLIST_KEYS, "left_anti")
        )
        unconverged = portfolios.join(entering_members, _WATCHLIST_KEYS, "left_semi")
        watchlist_stats = unconverged.select(watchlist_stats.columns)
        candidates = (
            _explode_holdings(unconverged)
            .select(_MEMBER_KEYS)
            .unionByName(entering_members)
        )
    portfolios = reduce(DataFrame.unionByName, converged, portfolios)
    return (
        members.join(
            portfolios.select("watchlist_id", "n_dates", "mix_variance"),
            _WATCHLIST_KEYS,
        )
        .join(_explode_holdings(portfolios), _MEMBER_KEYS, "left")
        .selectExpr(
            *_MEMBER_KEYS, "coalesce(weight, 0D) AS weight", "n_dates", "mix_variance"
        )
    )


def _get_lookback_returns(bars: DataFrame, min_returns: int) -> DataFrame:
    """Collect each eligible symbol's returns and a bitmap of their dates, both indexed by age in days."""
    age = datediff(bars.agg(F.max("bar_date")).scalar(), "bar_date")
    return (
        get_non_null_returns(bars)
        .withColumn("age", age)
        .filter(f"age < {LOOKBACK_DAYS}")
        .groupBy("symbol")
        .agg(
            *packed("age", "return_pct"),
            expr("bitmap_construct_agg(bigint(age)) AS days"),
            var_samp("return_pct").alias("variance"),
            has_multiple_values("return_pct").alias("varies"),
        )
        .filter(f"varies AND size(values) >= {min_returns}")
    )


def _optimize(candidates: DataFrame) -> DataFrame:
    def solve(members: pa.Table) -> pa.Table:
        return solve_min_variance_portfolio(members, LOOKBACK_DAYS)

    return (
        spread(candidates, *_WATCHLIST_KEYS)
        .groupBy(_WATCHLIST_KEYS)
        .applyInArrow(solve, _PORTFOLIO_SCHEMA)
    )


def _select_entering_members(
    entries: DataFrame, returns: DataFrame, portfolios: DataFrame, count: int
) -> DataFrame:
    """Select up to ``count`` members outside each portfolio that would reduce its variance the most."""
    products_sql = "zip_with(slots, values, (slot, value) -> value * deviations[slot])"
    covariance_sql = f"aggregate({products_sql}, 0D, (total, product) -> total + product) / (n_dates - 1)"
    candidates = entries.join(portfolios, _WATCHLIST_KEYS, "left_semi").join(
        _explode_holdings(portfolios), _MEMBER_KEYS, "left_anti"
    )
    with_portfolio = salted_join(
        candidates,
        portfolios.select("watchlist_id", "n_dates", "mix_variance", "deviations"),
        _WATCHLIST_KEYS,
    )
    scored = salted_join(with_portfolio, returns, ["symbol"]).withColumn(
        "covariance", expr(covariance_sql)
    )
    return top_n_per_key(
        scored.filter(_REDUCES_VARIANCE),
        _WATCHLIST_KEYS,
        ["covariance", "symbol"],
        count,
    ).select(_MEMBER_KEYS)


def _explode_holdings(portfolios: DataFrame) -> DataFrame:
    return portfolios.selectExpr(
        "watchlist_id", "inline(arrays_zip(symbols, weights)) AS (symbol, weight)"
    )
