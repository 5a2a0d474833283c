"""Gap detection and forward filling against exchange trading calendars.

Each bar is exploded into the days up to the next bar, then joined to the calendar on exchange
and date. Joining on exchange alone would be skewed, putting much of the data in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, last, lead, row_number

from barframe.functions.windows import symbol_date_window, cumulative_frame

_SESSION_KEY = ["exchange_code", "session_date"]


def missing_sessions(
    bars: DataFrame, catalog: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Find runs of consecutive missing sessions between each catalog symbol's first and last bar.

    Non-trading days do not break a run, even if they have bars. Symbols without a known exchange
    are excluded.
    """
    session_no = row_number().over(
        Window.partitionBy("exchange_code").orderBy("session_date")
    )
    calendar = (
        trading_days.select(_SESSION_KEY)
        .distinct()
        .withColumn("session_no", session_no)
    )
    missing_sessions = (
        _with_next_date(bars, catalog)
        .filter("datediff(next_date, bar_date) > 1")
        .withColumn(
            "days_later",
            expr("explode(sequence(1, datediff(next_date, bar_date) - 1))"),
        )
        .withColumn("session_date", date_add("bar_date", "days_later"))
        .join(calendar, _SESSION_KEY)
    )
    # Gaps and islands: the session number minus the row number is constant within a run.
    run_id = col("session_no") - row_number().over(
        Window.partitionBy("symbol").orderBy("session_no")
    )
    return (
        missing_sessions.withColumn("run", run_id)
        .groupBy("symbol", "run")
        .agg(
            F.min("session_date").alias("first_missing"),
            F.max("session_date").alias("last_missing"),
            count("*").alias("n_sessions"),
        )
        .drop("run")
    )


def fill_missing_sessions(
    bars: DataFrame, catalog: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Forward-fill the close for every session from each catalog symbol's first bar to its last.

    ``source_date`` is the date of the latest non-null close, which may be a non-trading day.
    """
    cumulative_window = cumulative_frame(symbol_date_window())
    fill_columns = {
        "source_date": F.max(expr("IF(close_price IS NULL, NULL, bar_date)")).over(
            cumulative_window
        ),
        "close_price": last("close_price", ignorenulls=True).over(cumulative_window),
    }
    return (
        _with_next_date(bars, catalog)
        .withColumns(fill_columns)
        .withColumn(
            "days_later",
            expr(
                "explode(sequence(0, coalesce(datediff(next_date, bar_date) - 1, 0)))"
            ),
        )
        .withColumn("session_date", date_add("bar_date", "days_later"))
        .join(trading_days, _SESSION_KEY, "left_semi")
        .withColumn("is_filled", expr("(source_date < session_date) IS TRUE"))
        .select("symbol", "session_date", "close_price", "source_date", "is_filled")
    )


def _with_next_date(bars: DataFrame, catalog: DataFrame) -> DataFrame:
    bars_with_exchange = bars.join(
        catalog.select("symbol", "exchange_code").filter("exchange_code IS NOT NULL"),
        "symbol",
    )
    return bars_with_exchange.withColumn(
        "next_date", lead("bar_date").over(symbol_date_window())
    )
