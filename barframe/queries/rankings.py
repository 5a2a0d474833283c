"""Queries that rank trading days and symbols by return."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import backtest, ranking
from barframe.queries import sql_parts as sql
from barframe.sources.tables import read_bars, read_tables


def top_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's top five bars by open-to-close return, with a percentage label."""
    return ranking.top_daily_returns(read_bars(spark, data_dir))


TOP_DAILY_RETURNS_SQL = f"""
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY return_pct DESC NULLS LAST, bar_date)::INTEGER AS rank_no,
    bar_date, open_price, close_price, return_pct, {sql.RETURN_LABEL} AS return_label
FROM (SELECT *, {sql.BAR_RETURN} AS return_pct FROM daily_bars) QUALIFY rank_no <= 5
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five highest and five lowest returns per day across all symbols."""
    return ranking.daily_top_movers(read_bars(spark, data_dir))


DAILY_TOP_MOVERS_SQL = " UNION ALL ".join(f"""
    SELECT bar_date, '{side}' AS side,
        row_number() OVER (PARTITION BY bar_date ORDER BY return_pct {direction}, symbol)::INTEGER AS rank_no,
        symbol, return_pct
    FROM {sql.RETURNS} QUALIFY rank_no <= 5
    """ for side, direction in (("top", "DESC"), ("bottom", "ASC")))


def mean_period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly and yearly returns per symbol at minimum volume thresholds of 0 and 100,000."""
    return ranking.mean_period_return(
        read_bars(spark, data_dir), ["monthly", "yearly"], [0, 100_000]
    )


MEAN_PERIOD_RETURN_SQL = " UNION ALL ".join(
    f"""
    SELECT symbol, '{period_kind}' AS period_kind, {min_volume}::BIGINT AS min_volume, sum(n)::BIGINT AS n_bars,
        count(return_pct) AS n_periods, avg(return_pct) AS mean_return_pct
    FROM (
        SELECT symbol, count(*) AS n, {sql.RANGE_RETURN} AS return_pct
        FROM daily_bars WHERE volume >= {min_volume} GROUP BY symbol, {key_expr}
    )
    GROUP BY symbol
    """
    for period_kind, key_expr in (("monthly", sql.MONTH), ("yearly", sql.YEAR))
    for min_volume in (0, 100_000)
)


def best_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog symbol with the highest mean period return for each requested period and minimum volume."""
    tables = read_tables(
        spark, data_dir, "daily_bars", "symbol_catalog", "analysis_requests"
    )
    return ranking.best_symbol_per_setting(*tables)


BEST_SYMBOL_SQL = f"""
WITH settings AS (
    SELECT DISTINCT return_period, min_volume FROM analysis_requests WHERE min_volume >= 0 AND {sql.IS_VALID_PERIOD}
), periods AS (
    SELECT return_period, min_volume, symbol, {sql.RANGE_RETURN} AS return_pct
    FROM settings JOIN daily_bars ON volume >= min_volume
    GROUP BY return_period, min_volume, symbol, {sql.REQUESTED_PERIOD}
), scores AS (
    SELECT return_period, min_volume, symbol, display_name, ordinal, avg(return_pct) AS mean_return_pct
    FROM periods JOIN symbol_catalog USING (symbol) WHERE return_pct IS NOT NULL GROUP BY ALL
), tied AS (
    SELECT *, count(*) OVER setting AS n_candidates FROM scores
    WINDOW setting AS (PARTITION BY return_period, min_volume)
    QUALIFY mean_return_pct >= max(mean_return_pct) OVER setting - 1e-9
), best AS (
    SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY return_period, min_volume ORDER BY ordinal, symbol) = 1
)
SELECT return_period, min_volume, coalesce(n_candidates, 0) AS n_candidates, symbol, display_name, mean_return_pct
FROM settings LEFT JOIN best USING (return_period, min_volume)
"""


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's top five catalog symbols by range return, with their rank in the previous month."""
    return ranking.monthly_leaders(
        *read_tables(spark, data_dir, "daily_bars", "symbol_catalog")
    )


MONTHLY_LEADERS_SQL = f"""
WITH scores AS (
    SELECT date_trunc('month', bar_date) AS month, symbol, display_name, ordinal, {sql.RANGE_RETURN} AS return_pct
    FROM daily_bars JOIN symbol_catalog USING (symbol) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY return_pct DESC, ordinal, symbol)::INTEGER AS rank_no
    FROM scores WHERE return_pct IS NOT NULL
)
SELECT strftime(r.month, '%Y-%m') AS month_key, r.rank_no, r.symbol, r.display_name, r.return_pct,
    earlier.rank_no AS prev_rank_no
FROM ranked r LEFT JOIN ranked earlier ON earlier.symbol = r.symbol AND earlier.month = r.month - INTERVAL 1 MONTH
WHERE r.rank_no <= 5
"""


def backtest_best_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a monthly backtest of holding each watchlist's top performer to date against its equal-weight portfolio."""
    return backtest.backtest_best_symbol(
        *read_tables(spark, data_dir, "daily_bars", "watchlists", "corporate_actions")
    )


BACKTEST_BEST_SYMBOL_SQL = f"""
WITH bars AS (
    SELECT *, date_trunc('month', bar_date) AS month FROM daily_bars
), scores AS (
    SELECT symbol, month, {sql.RANGE_RETURN} AS score FROM bars WHERE volume >= 0 GROUP BY ALL
), records AS (
    SELECT symbol, s.month + INTERVAL 1 MONTH AS month, avg(score) OVER (PARTITION BY symbol ORDER BY s.month) AS record
    FROM scores s WHERE score IS NOT NULL
), holdings AS (
    SELECT symbol, month, min(bar_date) AS bought, max(bar_date) AS sold,
        last(close_price ORDER BY bar_date) / first(open_price ORDER BY bar_date) AS price_factor
    FROM bars WHERE open_price > 0 AND close_price > 0 GROUP BY ALL
), factors AS (
    SELECT h.symbol, month, price_factor * coalesce(product(amount), 1) AS factor
    FROM holdings h LEFT JOIN (SELECT DISTINCT * FROM corporate_actions WHERE action_kind = 'split' AND amount > 0) a
        ON a.symbol = h.symbol AND ex_date > bought AND ex_date <= sold
    GROUP BY h.symbol, month, price_factor
), candidates AS (
    SELECT watchlist_id, month, symbol, ordinal, coalesce(factor, 1) AS earned,
        record >= max(record) OVER (PARTITION BY watchlist_id, month) - 1e-9 AS is_best
    FROM (SELECT watchlist_id, symbol, min(ordinal) AS ordinal FROM watchlists GROUP BY ALL)
    JOIN records USING (symbol) LEFT JOIN factors USING (symbol, month)
    WHERE month <= (SELECT max(month) FROM bars)
), months AS (
    SELECT watchlist_id, strftime(month, '%Y-%m') AS month_key, first(symbol ORDER BY is_best DESC, ordinal) AS symbol,
        first(earned ORDER BY is_best DESC, ordinal) AS pick_factor, avg(earned) AS list_factor
    FROM candidates GROUP BY watchlist_id, month
)
SELECT *, product(pick_factor) OVER so_far AS pick_growth, product(list_factor) OVER so_far AS list_growth
FROM months WINDOW so_far AS (PARTITION BY watchlist_id ORDER BY month_key)
"""
