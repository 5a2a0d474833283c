"""Market-wide statistics."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import market, sketches
from barframe.queries import sql_parts as sql
from barframe.sources.tables import read_bars, read_tables


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the market's median daily return."""
    return market.market_beta(read_bars(spark, data_dir))


MARKET_BETA_SQL = f"""
SELECT symbol, count(*) AS n_dates,
    if(min(market) < max(market), regr_slope(return_pct, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(return_pct, market), NULL) AS alpha,
    {sql.pearson_corr_sql("return_pct", "market")} AS correlation
FROM (SELECT *, median(return_pct) OVER (PARTITION BY bar_date) AS market FROM {sql.RETURNS})
GROUP BY symbol
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per exchange and day, with the cumulative advance-decline line."""
    return market.market_breadth(
        *read_tables(spark, data_dir, "daily_bars", "symbol_catalog")
    )


MARKET_BREADTH_SQL = f"""
SELECT exchange_code, bar_date, count(*) AS n_bars, count(*) FILTER (change > 0) AS n_up,
    count(*) FILTER (change < 0) AS n_down, count(*) FILTER (change = 0) AS n_flat,
    sum(n_up - n_down) OVER (PARTITION BY exchange_code ORDER BY bar_date)::BIGINT AS advance_decline
FROM (SELECT *, {sql.DAILY_CHANGE} AS change FROM daily_bars) JOIN symbol_catalog USING (symbol)
WHERE exchange_code IS NOT NULL GROUP BY exchange_code, bar_date
"""


def sector_return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily returns and volume by sector and year, with subtotals and a grand total."""
    return market.sector_return_totals(
        *read_tables(spark, data_dir, "daily_bars", "symbol_catalog")
    )


SECTOR_RETURN_TOTALS_SQL = f"""
WITH bars AS (
    SELECT symbol, volume, {sql.BAR_RETURN} AS return_pct, coalesce(sector, 'unknown') AS s, {sql.YEAR} AS y
    FROM daily_bars LEFT JOIN symbol_catalog USING (symbol)
)
SELECT ['sector_year', 'sector', 'year', 'total'][grouping(s, y) + 1] AS level_name, coalesce(s, 'all') AS sector,
    coalesce(y, 'all') AS year_key, count(DISTINCT symbol) AS n_symbols, count(*) AS n_bars,
    avg(return_pct) AS mean_return_pct, median(return_pct) AS median_return_pct, sum(volume) AS total_volume
FROM bars GROUP BY CUBE (s, y) HAVING n_bars > 0
"""


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower and upper tails of the market's daily returns per month, per year and overall."""
    return sketches.approx_return_tails(read_bars(spark, data_dir))
