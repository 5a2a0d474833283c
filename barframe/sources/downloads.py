"""Parse and deduplicate raw text rows from downloads with overlapping symbols and dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, explode, isnull, struct

from barframe.functions.parsing import parse_date, parse_measure
from barframe.plans.top import first_per_key
from barframe.schemas import BAR_COLUMNS, BAR_KEY, VENDOR_NAMES

LINE_KEY = ("download_id", "line_no")

# Deduplication keeps the last row in this order for each symbol and date.
ARRIVAL_ORDER = ("fetched_at", *LINE_KEY)

MEASURE_TEXT_COLUMNS = {
    measure: f"{vendor}_text" for measure, vendor in VENDOR_NAMES.items()
}


def arrival_order_desc() -> list[Column]:
    return [desc(name) for name in ARRIVAL_ORDER]


def undated_rows(downloads: DataFrame) -> DataFrame:
    """Return the rows rejected for an unparseable date, with their original text."""
    return downloads.filter(isnull(parse_date("date_text")))


def get_valid_date_rows(downloads: DataFrame) -> DataFrame:
    """Return the rows with a valid date, parsed into ``bar_date``. Measures remain strings."""
    # Use a generator, since Spark would inline a plain column's parsing expression into every date filter.
    return downloads.withColumn(
        "bar_date", explode(array(parse_date("date_text")))
    ).filter("bar_date IS NOT NULL")


def parse_download_rows(downloads: DataFrame) -> DataFrame:
    """Parse rows with valid dates into bars with the :data:`ARRIVAL_ORDER` columns. Malformed measures become null."""
    return _with_parsed_measures(get_valid_date_rows(downloads)).select(
        *BAR_COLUMNS, *ARRIVAL_ORDER
    )


def deduplicate_bars(downloads: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol and date, even if it contains nulls.

    Duplicates are dropped before and after a single shuffle, and measures are parsed only for the remaining rows.
    """
    latest_df = first_per_key(
        get_valid_date_rows(downloads), BAR_KEY, arrival_order_desc()
    )
    return _with_parsed_measures(latest_df).select(*BAR_COLUMNS, *ARRIVAL_ORDER)


def deduplicate_bars_with_counts(downloads: DataFrame) -> DataFrame:
    """Deduplicate like :func:`deduplicate_bars`, returning each bar's source ``download_id`` and download count."""
    line = struct(*ARRIVAL_ORDER, *MEASURE_TEXT_COLUMNS.values())
    per_download_df = (
        get_valid_date_rows(downloads)
        .groupBy(*BAR_KEY, "download_id")
        .agg(F.max(line).alias("line"))
    )
    latest_df = per_download_df.groupBy(*BAR_KEY).agg(
        F.max("line").alias("line"), count("*").alias("n_downloads")
    )
    parsed_df = _with_parsed_measures(
        latest_df.select(*BAR_KEY, "line.*", "n_downloads")
    )
    return parsed_df.select(*BAR_COLUMNS, "download_id", "n_downloads")


def _with_parsed_measures(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            measure: parse_measure(text_col)
            for measure, text_col in MEASURE_TEXT_COLUMNS.items()
        }
    )
