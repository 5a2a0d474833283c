"""Per-bar technical indicators and per-symbol historical statistics."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import adjustments, indicators, risk
from barframe.operators.selection import select_series
from barframe.queries import sql_parts as sql
from barframe.schemas import MEASURES
from barframe.settings import DEFAULT_WINDOW, MAX_WINDOW, MIN_WINDOW
from barframe.sources.tables import read_bars, read_tables


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's open-to-close return, in percent."""
    return select_series(
        indicators.daily_return(read_bars(spark, data_dir)), "return_pct"
    )


DAILY_RETURN_SQL = (
    f"SELECT symbol, bar_date, {sql.BAR_RETURN} AS return_pct FROM daily_bars"
)


def high_low_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range as a measure of volatility."""
    return select_series(
        indicators.high_low_range(read_bars(spark, data_dir)), "price_range"
    )


HIGH_LOW_RANGE_SQL = (
    "SELECT symbol, bar_date, high_price - low_price AS price_range FROM daily_bars"
)


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's change in close price from the previous bar."""
    return select_series(
        indicators.daily_change(read_bars(spark, data_dir)),
        "prev_close",
        "daily_change",
    )


DAILY_CHANGE_SQL = f"""
SELECT symbol, bar_date, lag(close_price) OVER ({sql.SYMBOL_DATE_WINDOW}) AS prev_close, close_price - prev_close AS daily_change
FROM daily_bars
"""


def month_to_date_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's change in close price since the first bar of its calendar month."""
    changes = indicators.month_to_date_change(read_bars(spark, data_dir))
    return select_series(changes, "month_first_close", "month_change")


MONTH_TO_DATE_CHANGE_SQL = f"""
SELECT symbol, bar_date, {sql.MONTH_FIRST_CLOSE} AS month_first_close, close_price - month_first_close AS month_change
FROM daily_bars
"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average close over the current bar and the 20 preceding bars."""
    return select_series(
        indicators.moving_average(read_bars(spark, data_dir)), "moving_avg"
    )


MOVING_AVERAGE_SQL = (
    f"SELECT symbol, bar_date, {sql.MOVING_AVG} AS moving_avg FROM daily_bars"
)


def moving_averages_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conventional moving averages of close over exactly 5, 20 and 50 bars, and of volume over 20."""
    bars = read_bars(spark, data_dir)
    for window_size in (MIN_WINDOW, DEFAULT_WINDOW, MAX_WINDOW):
        bars = indicators.moving_average(
            bars,
            "close_price",
            window_size,
            exact_window=True,
            name=f"close_avg_{window_size}",
        )
    bars = indicators.moving_average(
        bars, "volume", exact_window=True, name=f"volume_avg_{DEFAULT_WINDOW}"
    )
    return bars.drop(*MEASURES)


MOVING_AVERAGES_EXACT_SQL = f"""
SELECT symbol, bar_date,
    avg(close_price) OVER ({sql.SYMBOL_DATE_WINDOW} ROWS 4 PRECEDING) AS close_avg_5,
    avg(close_price) OVER ({sql.SYMBOL_DATE_WINDOW} ROWS 19 PRECEDING) AS close_avg_20,
    avg(close_price) OVER ({sql.SYMBOL_DATE_WINDOW} ROWS 49 PRECEDING) AS close_avg_50,
    avg(volume) OVER ({sql.SYMBOL_DATE_WINDOW} ROWS 19 PRECEDING) AS volume_avg_20
FROM daily_bars
"""


def exponential_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span-20 exponential moving average (EMA) of close, with the MACD and signal lines."""
    return indicators.exponential_moving_average(read_bars(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars where a symbol's medium-term moving average crosses its long-term one."""
    return indicators.moving_average_crossovers(read_bars(spark, data_dir))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH averages AS (
    SELECT symbol, bar_date, {sql.MOVING_AVG} AS fast_avg,
        avg(close_price) OVER ({sql.SYMBOL_DATE_WINDOW} ROWS 50 PRECEDING) AS slow_avg
    FROM daily_bars QUALIFY row_number() OVER ({sql.SYMBOL_DATE_WINDOW}) > 50
), states AS (
    SELECT symbol, bar_date, if(fast_avg > slow_avg, 'up', 'down') AS direction, fast_avg, slow_avg
    FROM averages WHERE abs(fast_avg - slow_avg) > 1e-9 * abs(slow_avg)
)
SELECT * FROM states QUALIFY direction <> lag(direction) OVER ({sql.SYMBOL_DATE_WINDOW})
"""


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing volatility as the mean high-low range and the standard deviation of returns."""
    return indicators.rolling_volatility(read_bars(spark, data_dir))


ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, bar_date, avg(high_price - low_price) OVER frame AS mean_range,
    count({sql.BAR_RETURN}) OVER frame AS n_returns, stddev_samp({sql.BAR_RETURN}) OVER frame AS return_stddev
FROM daily_bars WINDOW frame AS ({sql.SYMBOL_DATE_WINDOW} ROWS 20 PRECEDING)
"""


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days with over three times the trailing average volume, along with each day's return."""
    return indicators.volume_spikes(read_bars(spark, data_dir))


VOLUME_SPIKES_SQL = f"""
SELECT symbol, bar_date, volume, avg(volume) OVER earlier AS baseline, volume / baseline AS volume_ratio,
    {sql.BAR_RETURN} AS return_pct
FROM daily_bars WINDOW earlier AS ({sql.SYMBOL_DATE_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND baseline > 0 AND volume_ratio > 3
"""


def adjust_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars back-adjusted for splits and dividends."""
    return adjustments.adjust_prices(
        *read_tables(spark, data_dir, "daily_bars", "corporate_actions")
    )


ADJUST_PRICES_SQL = """
WITH factors AS (
    SELECT a.symbol, ex_date, action_kind, if(action_kind = 'split', 1 / amount, 1 - amount / close_price) AS factor
    FROM (SELECT DISTINCT * FROM corporate_actions WHERE amount > 0) a
    ASOF LEFT JOIN (FROM daily_bars WHERE close_price IS NOT NULL) b ON a.symbol = b.symbol AND ex_date > bar_date
    WHERE action_kind = 'split' OR action_kind = 'dividend' AND close_price > amount
), products AS (
    SELECT b.*, coalesce(product(factor), 1) AS price_factor,
        coalesce(product(factor) FILTER (action_kind = 'split'), 1) AS split_factor
    FROM daily_bars b LEFT JOIN factors f ON f.symbol = b.symbol AND ex_date > bar_date GROUP BY ALL
)
SELECT symbol, bar_date, price_factor, open_price * price_factor AS open_price, high_price * price_factor AS high_price,
    low_price * price_factor AS low_price, close_price * price_factor AS close_price, volume / split_factor AS volume
FROM products
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown in close price and its recovery date."""
    return risk.max_drawdown(read_bars(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH falls AS (
    SELECT symbol, bar_date, close_price, max(close_price) OVER ({sql.SYMBOL_DATE_WINDOW}) AS peak,
        (peak - close_price) / peak * 100 AS fall
    FROM daily_bars WHERE close_price > 0
), worst AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, bar_date) = 1
)
SELECT symbol, w.fall AS max_drawdown_pct,
    min(b.bar_date) FILTER (w.fall > 0 AND b.close_price = w.peak) AS peak_date,
    min(w.bar_date) FILTER (w.fall > 0) AS trough_date,
    min(b.bar_date) FILTER (w.fall > 0 AND b.close_price >= w.peak AND b.bar_date > w.bar_date) AS recovery_date
FROM worst w JOIN falls b USING (symbol) GROUP BY symbol, w.fall
"""


def clipped_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's typical daily return and dispersion after iteratively removing outliers and bad prints."""
    return risk.compute_clipped_return_stats(read_bars(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear price trend per symbol and report the residual of its last close."""
    return risk.price_trend_fit(read_bars(spark, data_dir))


PRICE_TREND_FIT_SQL = f"""
WITH points AS (
    SELECT symbol, (bar_date - min(bar_date) OVER (PARTITION BY symbol)) / 365.25::DOUBLE AS x, ln(close_price) AS y
    FROM daily_bars WHERE close_price > 0
)
SELECT symbol, count(*) AS n_bars, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    pow({sql.pearson_corr_sql("x", "y")}, 2) AS r_squared, arg_max(y, x) - intercept - slope * max(x) AS last_residual
FROM points GROUP BY symbol HAVING n_bars >= 2
"""
