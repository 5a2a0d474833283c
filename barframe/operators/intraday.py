"""Analytics for the intraday feed.

The feed has duplicate messages, missing timestamps and heavy skew: one symbol may account for a
third of the rows. To avoid processing such a symbol in a single task, these operators use partial
aggregation or split long series into segments.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    first,
    floor,
    lag,
    lit,
    struct,
    to_date,
)

from barframe.functions.dates import epoch_seconds
from barframe.functions.prices import candle_aggregates
from barframe.functions.windows import cumulative_frame
from barframe.operators.correlation import PAIR_COLUMNS, align_slots, correlate_aligned
from barframe.plans.segments import SegmentedSeries
from barframe.plans.top import first_per_key
from barframe.schemas import BAR_KEY, MEASURES, VENDOR_NAMES
from barframe.settings import DEFAULT_WINDOW, require_positive

# Bars can share a timestamp, so the message ID breaks ties.
FEED_ORDER = ("bar_ts", "feed_id")

# Downsampling keeps the first, last, minimum and maximum point of each bucket.
_POINTS_PER_BUCKET = 4


def get_rows_missing_timestamp(feed: DataFrame) -> DataFrame:
    """Return messages with a null timestamp, which cannot be ordered within a series."""
    return feed.filter("bar_ts IS NULL")


def intraday_to_daily(feed: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and UTC date, with total volume and the volume-weighted mean close, ``vwap``."""
    vwap_filter = "FILTER (WHERE close_price IS NOT NULL AND volume > 0)"
    return (
        feed.filter("bar_ts IS NOT NULL")
        .select("symbol", *FEED_ORDER, *MEASURES)
        .distinct()
        .groupBy("symbol", to_date("bar_ts").alias("bar_date"))
        .agg(
            *candle_aggregates(struct(*FEED_ORDER), volume="sum"),
            count("*").alias("n_bars"),
            expr(
                f"sum(close_price * volume) {vwap_filter} / sum(volume) {vwap_filter} AS vwap"
            ),
        )
    )


def reconcile_with_daily(
    feed: DataFrame, bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare daily feed aggregates with stored bars, labeling each ``matches``, ``differs`` or ``not_stored``.

    A measure differs if it is null on only one side or the absolute difference exceeds ``tolerance``.
    """
    stored = bars.select(*BAR_KEY, struct(*MEASURES).alias("stored"))
    mismatches_sql = ", ".join(
        f"IF(isnull({name}) <> isnull(stored.{name}) OR abs({name} - stored.{name}) > {tolerance}, '{label}', NULL)"
        for name, label in VENDOR_NAMES.items()
    )
    status_sql = "CASE WHEN stored IS NULL THEN 'not_stored' WHEN differing = '' THEN 'matches' ELSE 'differs' END"
    return (
        intraday_to_daily(feed)
        .join(stored, list(BAR_KEY), "left")
        .withColumn(
            "differing",
            expr(f"IF(stored IS NULL, '', concat_ws(',', {mismatches_sql}))"),
        )
        .selectExpr(*BAR_KEY, f"{status_sql} AS status", "differing")
    )


def intraday_indicators(
    feed: DataFrame, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute each bar's moving average and its change from the previous close and the day's first close.

    The series does not reset between days. The average covers the current bar and ``window_size`` preceding bars.
    """
    require_positive("window_size", window_size)

    def build_indicators(window: Callable[..., WindowSpec]) -> dict[str, Column]:
        close = col("close_price")
        return {
            "price_change": close - lag(close).over(window()),
            "moving_avg": avg(close).over(
                window().rowsBetween(-window_size, Window.currentRow)
            ),
            "day_change": close - first(close).over(cumulative_frame(window("day"))),
        }

    closes = _get_timestamped_closes(feed).withColumn("day", to_date("bar_ts"))
    # Sorting by day first preserves the row order and lets both windows share one sort.
    return (
        SegmentedSeries.of(closes, ["symbol"], ["day", *FEED_ORDER])
        .with_lookback(window_size, build_indicators, period="day")
        .rows()
        .select(
            "feed_id", "symbol", "bar_ts", "price_change", "day_change", "moving_avg"
        )
    )


def intraday_pair_corr(
    feed: DataFrame, pairs: DataFrame, slot_minutes: int = 5
) -> DataFrame:
    """Correlate each pair's last close per time slot, using only slots where both symbols have a close."""
    require_positive("slot_minutes", slot_minutes)
    closes = feed.filter("bar_ts IS NOT NULL AND close_price IS NOT NULL").withColumn(
        "slot", floor(epoch_seconds("bar_ts") / (60 * slot_minutes))
    )
    slot_closes = first_per_key(
        closes, ["symbol", "slot"], [desc(name) for name in FEED_ORDER]
    )
    correlations = correlate_aligned(
        align_slots(slot_closes, pairs, col("slot"), "close_price"),
        PAIR_COLUMNS,
        "n_slots",
    )
    return pairs.join(correlations, list(PAIR_COLUMNS), "left").fillna({"n_slots": 0})


def downsample_chart_series(feed: DataFrame, max_points: int = 2000) -> DataFrame:
    """Downsample each symbol to at most ``max_points`` closes while preserving the shape of the chart.

    The series is split into buckets with equal numbers of bars. Each bucket keeps its first and last
    bar and its minimum and maximum close. Ties go to the earlier bar.
    """
    num_buckets = max_points // _POINTS_PER_BUCKET
    if num_buckets < 1:
        raise ValueError(
            f"max_points must be at least {_POINTS_PER_BUCKET}; got {max_points}"
        )
    closes = _get_timestamped_closes(feed).filter("close_price IS NOT NULL")
    numbered = (
        SegmentedSeries.of(closes, ["symbol"], FEED_ORDER)
        .with_running_sum(lit(1), "bar_no", total="n_bars")
        .rows()
    )
    point = "struct(bar_ts, feed_id, close_price)"
    lowest, highest = (
        f"min_by({point}, struct({sign}close_price, bar_ts, feed_id))"
        for sign in ("", "-")
    )
    return (
        numbered.groupBy(
            "symbol", expr(f"int((bar_no - 1) * {num_buckets} DIV n_bars) AS bucket_no")
        )
        .agg(
            expr(
                f"array_distinct(array(min({point}), max({point}), {lowest}, {highest})) AS points"
            )
        )
        .selectExpr("symbol", "bucket_no", "inline(points)")
        .select("feed_id", "symbol", "bucket_no", "bar_ts", "close_price")
    )


def live_quotes(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """As-of join each request to its symbol's latest bar with a non-null close received by the request time.

    The latest bar is chosen by event time, so a late-arriving older bar never replaces a newer one.
    Arrivals and requests are unioned into one timeline per symbol to avoid joining every request to every bar.
    """
    closes = feed.filter("bar_ts IS NOT NULL AND close_price IS NOT NULL")
    arrival_events = closes.selectExpr(
        "symbol", "received_at AS happened_at", *FEED_ORDER, "close_price"
    )
    request_events = requests.selectExpr(
        "symbol", "requested_at AS happened_at", "request_id"
    )
    timeline = arrival_events.unionByName(request_events, allowMissingColumns=True)
    quote = expr("IF(feed_id IS NULL, NULL, struct(bar_ts, feed_id, close_price))")
    # Arrivals have a null request_id, so they sort before requests with the same timestamp.
    return (
        SegmentedSeries.of(
            timeline, ["symbol"], ["happened_at", "request_id", "feed_id"]
        )
        .with_running_max(quote, "quote")
        .rows()
        .filter("request_id IS NOT NULL")
        .select("request_id", "quote.feed_id", "quote.bar_ts", "quote.close_price")
    )


def _get_timestamped_closes(feed: DataFrame) -> DataFrame:
    return feed.filter("bar_ts IS NOT NULL").select(
        "symbol", *FEED_ORDER, "close_price"
    )
