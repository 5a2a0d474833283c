"""Change detection and revision history for downloaded bars."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import broadcast, col, expr, lag, struct

from barframe.plans.segments import SegmentedSeries
from barframe.schemas import BAR_COLUMNS, BAR_KEY, MEASURES
from barframe.sources.downloads import ARRIVAL_ORDER, parse_download_rows


def detect_changed_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming bars that are new (``inserted``) or differ from the stored bars (``updated``)."""
    current = stored.select(*BAR_KEY, struct(*MEASURES).alias("stored"))
    return (
        incoming.join(current, list(BAR_KEY), "left")
        .filter(~struct(*MEASURES).eqNullSafe(col("stored")))
        .selectExpr(
            *BAR_COLUMNS, "IF(stored IS NULL, 'inserted', 'updated') AS change_kind"
        )
    )


def filter_to_matching_dates(
    stored: DataFrame, incoming: DataFrame, date_column: str
) -> DataFrame:
    """Filter stored rows to the dates in ``incoming``. Distinct calendar dates are few enough to broadcast."""
    return stored.join(
        broadcast(incoming.select(date_column).distinct()), date_column, "left_semi"
    )


def build_revision_history(downloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each downloaded bar and its validity interval.

    A version starts whenever a row's measures differ from the previous row's in arrival order, so
    reverting to older values creates a new version. ``valid_to`` is null for the current version.
    A bar can be fetched any number of times, so its rows are processed as a segmented series.
    """

    def flag_version_start(window: Callable[[], WindowSpec]) -> dict[str, Column]:
        measures = struct(*MEASURES)
        return {"starts": ~measures.eqNullSafe(lag(measures).over(window()))}

    # Duplicate the first row of each new version so that it also closes the previous version.
    ends_version = expr(
        "explode(IF(starts AND version_no > 1, array(false, true), array(false)))"
    )
    return (
        SegmentedSeries.of(parse_download_rows(downloads), BAR_KEY, ARRIVAL_ORDER)
        .with_lookback(1, flag_version_start)
        .with_running_sum(expr("int(starts)"), "version_no", total="n_versions")
        .rows()
        .withColumn("ends", ends_version)
        .groupBy(*BAR_KEY, expr("int(version_no - int(ends)) AS version_no"))
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE starts AND NOT ends) AS {name}")
                for name in MEASURES
            ),
            expr("min(fetched_at) AS valid_from"),
            expr("max(fetched_at) FILTER (WHERE ends) AS valid_to"),
            expr("count_if(NOT ends) AS n_rows"),
        )
    )
