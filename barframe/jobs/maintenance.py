"""Jobs that incrementally update stored tables from new downloads.

Each run shuffles only the stored bars for the downloaded dates, and writes only the rows it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trunc

from barframe.operators.periods import monthly_candles
from barframe.operators.requests import stale_requests
from barframe.operators.revisions import detect_changed_bars, filter_to_matching_dates
from barframe.plans.top import first_per_key
from barframe.schemas import (
    BAR_PARTITION_EXPR,
    BAR_KEY,
    DAILY_BARS,
    DOWNLOAD_ROWS,
    MEASURE_FIELDS,
)
from barframe.sinks.keyed_table import KeyedTable
from barframe.sinks.outputs import JobOutputs, run_concurrent_writes
from barframe.sources.downloads import (
    LINE_KEY,
    get_valid_date_rows,
    deduplicate_bars,
    arrival_order_desc,
    parse_download_rows,
    undated_rows,
)

_BAR_SCHEMA = f"{DAILY_BARS}, change_kind string"
_CANDLE_SCHEMA = f"symbol string, month_key string, candle_date date, {MEASURE_FIELDS}, refreshed boolean"


def upsert_downloads(bars: DataFrame, downloads: DataFrame, output: str) -> DataFrame:
    """Upsert downloads into the keyed table ``bars``, initializing it from the input bars on the first run.

    A downloaded bar overwrites all five OHLCV values, even with nulls. Rows are never deleted.
    ``change_kind`` records each bar's latest change. Rows with invalid dates are quarantined in ``undated_rows``.
    """
    table = KeyedTable(
        bars.sparkSession,
        f"{output}/bars",
        _BAR_SCHEMA,
        BAR_KEY,
        era=BAR_PARTITION_EXPR,
    )
    quarantine_table = KeyedTable(
        bars.sparkSession, f"{output}/undated_rows", DOWNLOAD_ROWS, LINE_KEY
    )

    def upsert_bars() -> None:
        if not table.commits():
            table.replace(bars.withColumn("change_kind", lit("unchanged")))
        existing_bars = filter_to_matching_dates(
            table.read(), get_valid_date_rows(downloads), "bar_date"
        )
        table.upsert(detect_changed_bars(deduplicate_bars(downloads), existing_bars))

    run_concurrent_writes(
        bars.sparkSession,
        [
            upsert_bars,
            lambda: quarantine_table.upsert(undated_rows(downloads).distinct()),
        ],
    )
    return table.read()


def refresh_monthly_candles(
    bars: DataFrame, downloads: DataFrame, output: str
) -> DataFrame:
    """Refresh the keyed table ``monthly_candles``, recomputing only the months affected by the downloads.

    ``bars`` holds the existing bars, including any earlier downloads. If the table does not exist,
    it is first initialized from ``bars`` alone. Downloaded bars take precedence over existing ones.
    """
    table = KeyedTable(
        bars.sparkSession,
        f"{output}/monthly_candles",
        _CANDLE_SCHEMA,
        ["symbol", "month_key"],
    )
    if not table.commits():
        table.replace(monthly_candles(bars).withColumn("refreshed", lit(False)))
    existing_bars, incoming_bars = (
        df.withColumn("month", trunc("bar_date", "month"))
        for df in (bars, parse_download_rows(downloads))
    )
    affected_months = incoming_bars.select("symbol", "month").distinct()
    affected_bars = filter_to_matching_dates(
        existing_bars, incoming_bars, "month"
    ).join(affected_months, affected_months.columns, "left_semi")
    # Existing bars have no fetch time, so they sort after all downloaded rows for the same date.
    latest_bars = first_per_key(
        incoming_bars.unionByName(affected_bars, allowMissingColumns=True),
        BAR_KEY,
        arrival_order_desc(),
    )
    table.upsert(monthly_candles(latest_bars).withColumn("refreshed", lit(True)))
    return table.read()


def find_stale_requests(
    bars: DataFrame,
    downloads: DataFrame,
    requests: DataFrame,
    watchlists: DataFrame,
    output: str,
) -> DataFrame:
    """Write and return ``stale_requests``, the requests whose results are invalidated by the downloads.

    Also writes ``changed_bars``, the downloaded bars that are new or differ from the stored values. Run this
    before merging the downloads into ``bars``.
    """
    outputs = JobOutputs(
        output, "find_stale_requests", [bars, downloads, requests, watchlists]
    )
    existing_bars = filter_to_matching_dates(
        bars, get_valid_date_rows(downloads), "bar_date"
    )
    changed_bars = outputs.write(
        "changed_bars", detect_changed_bars(deduplicate_bars(downloads), existing_bars)
    )
    return outputs.write(
        "stale_requests",
        lambda: stale_requests(requests, watchlists, changed_bars.select(*BAR_KEY)),
    )
