"""Indicators and rankings over a stream of daily bars, which arrive exactly once but may be out of order."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, rank, sign, trunc

from barframe.functions.prices import range_return
from barframe.operators.indicators import close_indicators, daily_return
from barframe.operators.ranking import TOP_COUNT, rank_top_returns
from barframe.operators.selection import filter_by_min_volume, filter_by_symbols
from barframe.operators.watchlists import select_best_entries
from barframe.schemas import BAR_PARTITION_EXPR, BAR_KEY
from barframe.settings import DEFAULT_WINDOW, require_positive
from barframe.sinks.keyed_table import KeyedTable
from barframe.streaming.job import LiveJob, cached, commit_batch

# Maximum number of other bars in the same calendar month as a given bar.
_OTHER_BARS_IN_MONTH = 30

# Calendar days to scan per neighbouring bar in the initial lookup, which is enough for weekly series.
_SCAN_DAYS_PER_BAR = 8


def bar_indicators(
    job: LiveJob, bars: DataFrame, window_size: int = DEFAULT_WINDOW
) -> KeyedTable:
    """Maintain each bar's price changes and moving average, recomputing later bars after a backfill.

    A bar affects only a fixed number of subsequent bars. Each micro-batch therefore processes only the date range
    of a symbol's new bars plus that many stored bars on either side, rather than its full history.
    """
    require_positive("window_size", window_size)
    values_ddl = ", ".join(
        f"{name} double"
        for name in ("close_price", "daily_change", "month_change", "moving_avg")
    )
    table = job.table(
        "indicators",
        f"symbol string, bar_date date, {values_ddl}",
        BAR_KEY,
        era=BAR_PARTITION_EXPR,
    )
    lookback = max(window_size, _OTHER_BARS_IN_MONTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_bars = batch_df.selectExpr(*BAR_KEY, "close_price", "0 AS days_outside")
        with _read_neighbouring_bars(table, batch_id, new_bars, lookback) as neighbours:
            indicators = close_indicators(
                neighbours.select(new_bars.columns).unionByName(new_bars), window_size
            )
            table.upsert(indicators.filter("days_outside >= 0"), batch_id)

    job.on_each_batch("indicators", bars.select(*BAR_KEY, "close_price"), process_batch)
    return table


def top_returns(job: LiveJob, bars: DataFrame, count: int = TOP_COUNT) -> KeyedTable:
    """Maintain the top ``count`` daily returns per symbol, ranking each batch against only its symbols' stored rows."""
    require_positive("count", count)
    schema = "symbol string, rank_no int, bar_date date, return_pct double"
    table = job.table("top_returns", schema, ["symbol", "rank_no"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_returns = table.read(
            before=batch_id, matching=batch_df.select("symbol").distinct()
        ).drop("rank_no")
        new_returns = daily_return(batch_df).select(stored_returns.columns)
        table.upsert(
            rank_top_returns(stored_returns.unionByName(new_returns), count), batch_id
        )

    job.on_each_batch("top_returns", bars, process_batch)
    return table


def best_symbols(
    job: LiveJob, bars: DataFrame, watchlists: DataFrame, min_volume: int = 0
) -> KeyedTable:
    """Maintain each watchlist's entry with the highest mean monthly return, or nulls until an entry has a return.

    The state store holds two prices per symbol and month. Updated months are upserted into ``monthly_returns``.
    ``scores`` is recomputed only for their symbols, and only watchlists containing those symbols are re-ranked.
    """
    monthly_returns = (
        filter_by_min_volume(bars, min_volume)
        .groupBy("symbol", trunc("bar_date", "month").alias("month"))
        .agg(range_return().alias("return_pct"))
    )
    monthly_table = job.table(
        "monthly_returns", monthly_returns.schema.toDDL(), ["symbol", "month"]
    )
    scores_table = job.table(
        "scores", "symbol string, mean_return_pct double", ["symbol"]
    )
    schema = "watchlist_id bigint, display_name string, symbol string, mean_return_pct double"
    result_table = job.table("best_symbols", schema, ["watchlist_id"])
    if not result_table.commits():
        null_cols = (
            "string(NULL) AS display_name",
            "string(NULL) AS symbol",
            "double(NULL) AS mean_return_pct",
        )
        result_table.replace(
            watchlists.selectExpr("watchlist_id", *null_cols).distinct()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(monthly_table, batch_df, batch_id)
        updated_symbols = monthly_table.read_commit(batch_id).select("symbol")
        mean_returns = (
            monthly_table.read(matching=updated_symbols)
            .groupBy("symbol")
            .agg(avg("return_pct").alias("mean_return_pct"))
        )
        scores_table.upsert(mean_returns, batch_id)
        affected_entries = filter_by_symbols(
            watchlists, scores_table.read_commit(batch_id)
        )
        with cached(
            watchlists.join(affected_entries, "watchlist_id", "left_semi")
        ) as entries:
            # Commit 0 initializes the watchlists with nulls, so each batch commits as its ID plus one.
            result_table.upsert(
                select_best_entries(
                    entries, scores_table.read(matching=entries.select("symbol"))
                ),
                batch_id + 1,
            )

    job.on_each_batch("best_symbols", monthly_returns, process_batch)
    return result_table


@contextmanager
def _read_neighbouring_bars(
    table: KeyedTable, batch_id: int, arrived: DataFrame, reach: int
) -> Iterator[DataFrame]:
    """Yield the stored bars within each symbol's date range in ``arrived``, plus ``reach`` bars on either side.

    ``days_outside`` is each bar's signed distance in days from that range. The initial scan covers only dates near
    the batch and is extended only for symbols with too few bars there. The aggregates that drive these lookups have
    one row per symbol in the batch and stay cached until the context exits.
    """
    date_bounds = F.min("bar_date").alias("oldest"), F.max("bar_date").alias("newest")
    with ExitStack() as stack:
        date_ranges = stack.enter_context(
            cached(arrived.groupBy("symbol").agg(*date_bounds))
        )
        min_date, max_date = (
            lit(bound).cast("date")
            for bound in date_ranges.agg(F.min("oldest"), F.max("newest")).first()
        )
        bar_date = col("bar_date")
        margin_days = reach * _SCAN_DAYS_PER_BAR
        is_before_range = bar_date < min_date - margin_days
        is_after_range = bar_date > max_date + margin_days
        nearby_bars = candidates = table.read(
            batch_id,
            date_ranges,
            bar_date.between(min_date - margin_days, max_date + margin_days),
            by_first_key=True,
        )
        if table.may_hold(is_before_range | is_after_range, batch_id):
            count_exprs = expr("count_if(bar_date < oldest) AS n_earlier"), expr(
                "count_if(bar_date > newest) AS n_later"
            )
            counts = stack.enter_context(
                cached(
                    nearby_bars.join(date_ranges, "symbol")
                    .groupBy("symbol")
                    .agg(*count_exprs)
                )
            )
            for count_col, date_filter in (
                ("n_earlier", is_before_range),
                ("n_later", is_after_range),
            ):
                covered_symbols = counts.filter(col(count_col) >= reach)
                candidates = candidates.unionByName(
                    table.read(
                        batch_id,
                        date_ranges.join(covered_symbols, "symbol", "left_anti"),
                        date_filter,
                    )
                )
        # All bars within a symbol's date range have distance 0 and tie for rank 1, so they are all kept.
        distance_window = Window.partitionBy("symbol", sign("days_outside")).orderBy(
            F.abs("days_outside")
        )
        yield (
            candidates.join(date_ranges, "symbol")
            .withColumn(
                "days_outside",
                expr("datediff(bar_date, least(greatest(bar_date, oldest), newest))"),
            )
            .withColumn("nearness", rank().over(distance_window))
            .filter(f"nearness <= {reach}")
        )
