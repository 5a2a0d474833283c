"""Market-wide analytics: beta, breadth and sector aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    regr_intercept,
    regr_slope,
    when,
    year,
)

from barframe.functions.stats import pearson_corr, has_multiple_values
from barframe.functions.windows import cumulative_frame
from barframe.operators.indicators import (
    daily_change,
    daily_return,
    get_non_null_returns,
)
from barframe.plans.median import exact_median

_GROUP_KEYS = ["level_name", "sector", "year_key"]

# Expand each row into the four grouping sets of sector and year.
_GROUPING_LEVELS_SQL = """stack(4,
    'sector_year', own_sector, own_year,
    'sector', own_sector, 'all',
    'year', 'all', own_year,
    'total', 'all', 'all'
) AS (level_name, sector, year_key)"""


def market_returns(bars: DataFrame) -> DataFrame:
    """Compute each date's ``market_return`` as the exact median return across symbols, which is robust to outliers."""
    return exact_median(
        get_non_null_returns(bars), ["bar_date"], "return_pct", "market_return"
    )


def market_beta(bars: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on market returns and compute their correlation.

    ``beta`` is the slope and ``alpha`` is the intercept. Both are null if the market return is
    constant across the symbol's dates.
    """
    market_varies = has_multiple_values("market_return")
    # Safe to broadcast: one row per date, regardless of the number of symbols.
    market = broadcast(market_returns(bars))
    return (
        get_non_null_returns(bars)
        .join(market, "bar_date")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_dates"),
            when(market_varies, regr_slope("return_pct", "market_return")).alias(
                "beta"
            ),
            when(market_varies, regr_intercept("return_pct", "market_return")).alias(
                "alpha"
            ),
            pearson_corr("return_pct", "market_return").alias("correlation"),
        )
    )


def market_breadth(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged symbols per exchange and date, and add the advance-decline line."""
    listings = catalog.select("symbol", "exchange_code").filter(
        "exchange_code IS NOT NULL"
    )
    daily_counts = (
        daily_change(bars)
        .join(listings, "symbol")
        .groupBy("exchange_code", "bar_date")
        .agg(
            expr("count(*) AS n_bars"),
            expr("count_if(daily_change > 0) AS n_up"),
            expr("count_if(daily_change < 0) AS n_down"),
            expr("count_if(daily_change = 0) AS n_flat"),
        )
    )
    cumulative_window = cumulative_frame(
        Window.partitionBy("exchange_code").orderBy("bar_date")
    )
    return daily_counts.withColumn(
        "advance_decline", F.sum(expr("n_up - n_down")).over(cumulative_window)
    )


def sector_return_totals(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate returns and volume by sector and year, with subtotals, a grand total and exact medians.

    Symbols without a sector are grouped under ``unknown``. Sums are pre-aggregated by symbol and
    year, so only the aggregated rows are replicated across the four grouping levels.
    """
    sectors = catalog.selectExpr("symbol", "sector AS listed_sector")
    returns = daily_return(bars).withColumn("year", year("bar_date"))

    def expand_grouping_levels(df: DataFrame) -> DataFrame:
        key_exprs = (
            "coalesce(listed_sector, 'unknown') AS own_sector",
            "lpad(string(year), 4, '0') AS own_year",
        )
        return (
            df.join(sectors, "symbol", "left")
            .selectExpr("*", *key_exprs)
            .selectExpr("*", _GROUPING_LEVELS_SQL)
        )

    symbol_year_totals = returns.groupBy("symbol", "year").agg(
        expr("count(*) AS n_bars"),
        expr("count(return_pct) AS n_returns"),
        expr("sum(return_pct) AS return_sum"),
        expr("sum(volume) AS volume"),
    )
    totals = (
        expand_grouping_levels(symbol_year_totals)
        .groupBy(_GROUP_KEYS)
        .agg(
            expr("count(DISTINCT symbol) AS n_symbols"),
            expr("sum(n_bars) AS n_bars"),
            expr("try_divide(sum(return_sum), sum(n_returns)) AS mean_return_pct"),
            expr("sum(volume) AS total_volume"),
        )
    )
    medians = exact_median(
        expand_grouping_levels(returns), _GROUP_KEYS, "return_pct", "median_return_pct"
    )
    return totals.join(medians, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        "n_symbols",
        "n_bars",
        "mean_return_pct",
        "median_return_pct",
        "total_volume"
    )
