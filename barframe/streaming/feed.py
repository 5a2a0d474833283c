"""Candles, moving averages, profiles, activity sessions and alerts over the live intraday feed.

Messages are deduplicated by id. Exact deduplication, however late a duplicate arrives, requires
one small state entry per message.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    lead,
    lit,
    struct,
    to_date,
    try_divide,
    window,
    year,
)

from barframe.functions.dates import (
    epoch_seconds,
    seconds_between,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from barframe.functions.prices import candle_aggregates, percent_change
from barframe.functions.windows import (
    symbol_date_window,
    unbounded_frame,
    cumulative_frame,
)
from barframe.operators.intraday import FEED_ORDER
from barframe.operators.profiling import describe_bars
from barframe.plans.salting import salted_join
from barframe.plans.top import first_per_key
from barframe.schemas import BAR_PARTITION_EXPR, BAR_KEY, MEASURES
from barframe.settings import require_positive
from barframe.sinks.keyed_table import KeyedTable
from barframe.sinks.scratch import materialize
from barframe.streaming.job import LiveJob, cached

_WINDOW_KEY = ["symbol", "window_start"]
_WINDOW_PARTITION_EXPR = "unix_date(date(window_start))"


def candles(
    job: LiveJob, feed: DataFrame, minutes: int = 5, max_delay_minutes: int = 10
) -> KeyedTable:
    """Maintain a table of candles with total volume, including the latest incomplete window.

    A row is quarantined in the ``set_aside`` table if it has no timestamp, or if it was first received
    more than ``max_delay_minutes`` after it. This depends only on the row, not on processing time.
    """
    is_on_time = expr(
        f"(received_at <= bar_ts + INTERVAL {max_delay_minutes} MINUTES) IS TRUE"
    )
    windows = (
        _deduplicate_feed(feed.filter(is_on_time))
        .groupBy("symbol", window("instant", f"{minutes} minutes"))
        .agg(
            *candle_aggregates(struct(*FEED_ORDER), volume="sum"),
            count("*").alias("n_bars"),
        )
        .select(
            "symbol",
            timestamp_to_ntz("window.start").alias("window_start"),
            *MEASURES,
            "n_bars",
        )
    )
    rejected_df = feed.filter(~is_on_time).withColumn(
        "reason", expr("IF(bar_ts IS NULL, 'no time', 'late')")
    )
    quarantine = job.table(
        "set_aside",
        rejected_df.schema.toDDL(),
        ["feed_id"],
        era="unix_date(date(received_at))",
    )
    job.on_each_batch(
        "set_aside",
        rejected_df,
        lambda batch, batch_id: quarantine.upsert(batch.distinct(), batch_id),
    )
    return job.upsert("candles", windows, _WINDOW_KEY, era=_WINDOW_PARTITION_EXPR)


def moving_average(
    job: LiveJob, feed: DataFrame, minutes: int = 20, every_minutes: int = 5
) -> KeyedTable:
    """Maintain the mean close over windows of ``minutes`` sliding by ``every_minutes``, including incomplete ones."""
    windows = (
        _deduplicate_feed(feed.filter("bar_ts IS NOT NULL AND close_price IS NOT NULL"))
        .groupBy(
            "symbol",
            window("instant", f"{minutes} minutes", f"{every_minutes} minutes"),
        )
        .agg(count("*").alias("n_bars"), avg("close_price").alias("avg_close"))
        .select(
            "symbol",
            timestamp_to_ntz("window.start").alias("window_start"),
            "n_bars",
            "avg_close",
        )
    )
    return job.upsert(
        "moving_averages", windows, _WINDOW_KEY, era=_WINDOW_PARTITION_EXPR
    )


def running_profile(job: LiveJob, feed: DataFrame) -> KeyedTable:
    """Maintain each symbol's descriptive statistics and missing-value counts over all of its messages."""
    return job.upsert(
        "profile", describe_bars(_deduplicate_feed(feed)), ["symbol", "measure"]
    )


def activity_sessions(
    job: LiveJob, feed: DataFrame, gap_minutes: int = 30
) -> KeyedTable:
    """Sessionize each symbol's bars, ending a session after more than ``gap_minutes`` of inactivity.

    Spark's session windows cannot update a stored session, so each batch is merged with the stored
    sessions of its symbols here. A late bar that bridges two sessions deletes the later session's row.
    """
    require_positive("gap_minutes", gap_minutes)
    schema = "symbol string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_bars bigint, mean_gap_seconds double"
    table = job.table(
        "sessions",
        schema,
        ["symbol", "first_ts"],
        era="12 * year(first_ts) + month(first_ts)",
    )

    def upsert_sessions(batch: DataFrame, batch_id: int) -> None:
        # Bars in the same gap-sized time bucket always share a session. Pre-aggregating them bounds
        # the row count by the time range, even for the most active symbol.
        buckets = batch.groupBy(
            "symbol", floor(epoch_seconds("bar_ts") / (60 * gap_minutes)).alias("slot")
        ).agg(
            F.min("bar_ts").alias("first_ts"),
            F.max("bar_ts").alias("last_ts"),
            count("*").alias("n_bars"),
        )
        with cached(buckets) as new_spans:
            # Sessions only grow, so if one ends before the cutoff, all of its earlier versions do too.
            cutoff_ts = new_spans.selectExpr(
                f"min(first_ts) - INTERVAL {gap_minutes} MINUTES"
            ).scalar()
            stored = table.read(
                batch_id, new_spans.select("symbol"), col("last_ts") >= cutoff_ts
            )
            spans = stored.unionByName(
                new_spans.withColumn("is_new", lit(True)), allowMissingColumns=True
            )
            table.upsert(
                _compute_session_changes(spans, gap_minutes),
                batch_id,
                deleted=col("is_superseded"),
            )

    messages = _deduplicate_feed(
        feed.filter("bar_ts IS NOT NULL").select("symbol", *FEED_ORDER)
    )
    job.on_each_batch("sessions", messages, upsert_sessions)
    return table


def price_alerts(
    job: LiveJob, feed: DataFrame, bars: DataFrame, min_change_pct: float = 3.0
) -> KeyedTable:
    """Record the first bar per symbol, day and direction that is at least ``min_change_pct`` from the previous close.

    That close is the symbol's latest positive one before the day, taken from ``bars``, which is read once at startup.
    The table ranks a day's alerts by event time, so an earlier bar that arrives late replaces the stored alert.
    """
    require_positive("min_change_pct", min_change_pct)
    key = [*BAR_KEY, "direction"]
    schema = (
        "symbol string, bar_date date, direction string, feed_id bigint, bar_ts timestamp_ntz, "
        "prev_close double, change_pct double"
    )
    table = job.table("alerts", schema, key, rank_by=FEED_ORDER, era=BAR_PARTITION_EXPR)
    close_intervals = _build_prev_close_intervals(bars)

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        min_date = lit(batch.agg(F.min("bar_date")).first()[0]).cast("date")
        intervals = close_intervals.filter(
            (col("until") >= min_date) & (col("until_year") >= year(min_date))
        )
        days = (
            batch.select(*BAR_KEY)
            .distinct()
            .join(intervals, "symbol")
            .filter("bar_date BETWEEN since + 1 AND until")
        )
        price_moves = (
            salted_join(
                batch.distinct(),
                days.select(*BAR_KEY, "prev_close"),
                BAR_KEY,
                demand=batch.select(*BAR_KEY),
            )
            .withColumn("change_pct", percent_change("prev_close", "close_price"))
            .filter(f"abs(change_pct) >= {min_change_pct}")
            .withColumn("direction", expr("IF(change_pct > 0, 'up', 'down')"))
        )
        table.upsert(first_per_key(price_moves, key, FEED_ORDER), batch_id)

    closes = feed.filter("bar_ts IS NOT NULL AND close_price IS NOT NULL").withColumn(
        "bar_date", to_date("bar_ts")
    )
    job.on_each_batch(
        "alerts", closes.select(*BAR_KEY, *FEED_ORDER, "close_price"), upsert_alerts
    )
    return table


def _deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by id and add ``instant``, the time-zone-aware timestamp used for windowing."""
    return feed.dropDuplicates(["feed_id"]).withColumn(
        "instant", ntz_to_timestamp("bar_ts")
    )


def _build_prev_close_intervals(bars: DataFrame) -> DataFrame:
    """Return each positive close as a ``prev_close`` valid from ``since`` (exclusive) to ``until`` (inclusive).

    The result is partitioned by the year of ``until``, so a batch of recent messages can prune most older closes.
    """
    valid_until = coalesce(lead("bar_date").over(symbol_date_window()), lit(date.max))
    intervals = bars.filter("close_price > 0").withColumn("until", valid_until)
    columns = (
        "symbol",
        "bar_date AS since",
        "until",
        "close_price AS prev_close",
        "year(until) AS until_year",
    )
    return materialize(
        intervals.selectExpr(*columns), "closes-in-force", ["until_year"]
    )


def _compute_session_changes(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Return the merged sessions that contain a new span, and the stored sessions that they supersede."""
    symbol_window = Window.partitionBy("symbol").orderBy("first_ts", "is_new")
    max_prev_end = F.max("last_ts").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = unbounded_frame(
        Window.partitionBy("symbol", "session_start").orderBy("first_ts")
    )
    aggregates = {
        "last_ts": F.max("last_ts"),
        "n_bars": F.sum("n_bars"),
        "has_changed": F.max("is_new"),
    }
    return (
        spans.withColumn("reached", max_prev_end)
        .withColumn(
            "opens",
            expr(f"(first_ts <= reached + INTERVAL {gap_minutes} MINUTES) IS NOT TRUE"),
        )
        .withColumn(
            "session_start",
            F.max(expr("IF(opens, first_ts, NULL)")).over(
                cumulative_frame(symbol_window)
            ),
        )
        .withColumns(
            {
                name: aggregate.over(session_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn(
            "is_superseded", expr("is_new IS NULL AND first_ts > session_start")
        )
        .filter("has_changed AND (opens OR is_superseded)")
        .withColumn(
            "mean_gap_seconds",
            try_divide(seconds_between("first_ts", "last_ts"), expr("n_bars - 1")),
        )
    )
