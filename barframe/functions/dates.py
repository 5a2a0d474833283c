"""Calendar period helpers and timestamp arithmetic independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    extract,
    format_string,
    lit,
    timestamp_seconds,
    weekofyear,
)

from barframe.settings import require_choice

_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def get_period_units(
    periods: str | Sequence[str], iso_weeks: bool = False
) -> dict[str, str]:
    """Map each period to its calendar unit: ``week``, ``month`` or ``year``.

    By default, ``weekly`` returns and averages are grouped by calendar month, so they match the
    monthly results. Set ``iso_weeks`` to use Monday-to-Sunday ISO weeks.
    """
    units = {
        "weekly": "week" if iso_weeks else "month",
        "monthly": "month",
        "yearly": "year",
    }
    periods = [periods] if isinstance(periods, str) else periods
    for period in periods:
        require_choice("period", period, units)
    return {period: units[period] for period in periods}


def period_label(date_col: Column | str, unit: str) -> Column:
    """Format a date as a week, month or year label: ``2020-W01``, ``2020-01`` or ``2020``."""
    if unit == "week":
        return format_string(
            "%04d-W%02d", extract(lit("YEAROFWEEK"), date_col), weekofyear(date_col)
        )
    return date_format(date_col, "yyyy-MM" if unit == "month" else "yyyy")


def epoch_seconds(ntz_col: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` column to Unix epoch seconds, rounded down."""
    return expr(
        f"CAST(`{ntz_col}` - TIMESTAMP_NTZ '0001-01-01' AS BIGINT) - {_SECONDS_FROM_YEAR_ONE_TO_EPOCH}"
    )


def ntz_to_timestamp(ntz_col: str) -> Column:
    """Convert UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP`` at second precision. Watermarks require this type."""
    return timestamp_seconds(epoch_seconds(ntz_col))


def timestamp_to_ntz(timestamp_col: str) -> Column:
    """Convert ``TIMESTAMP`` to UTC ``TIMESTAMP_NTZ``; the inverse of :func:`ntz_to_timestamp`."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({timestamp_col}))"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two timestamp columns, including fractional seconds."""
    return expr(f"CAST(CAST(`{end_col}` - `{start_col}` AS DECIMAL(18, 6)) AS DOUBLE)")
