"""Jobs that ingest vendor data into typed tables and quarantine invalid records alongside them."""

from pyspark.sql import DataFrame

from barframe.operators.intraday import intraday_to_daily, get_rows_missing_timestamp
from barframe.operators.revisions import build_revision_history
from barframe.plans.partitions import repartition_if_needed
from barframe.sinks.outputs import JobOutputs
from barframe.sources.downloads import deduplicate_bars_with_counts, undated_rows
from barframe.sources.extracts import extract_bars, get_rejected_extracts


def load_extracts(extracts: DataFrame, output: str) -> DataFrame:
    """Parse CSV extracts into ``bars``, one row per line, and write ``rejected_extracts`` with reasons."""
    outputs = JobOutputs(output, "load_extracts", [extracts])
    bars = extract_bars(repartition_if_needed(extracts, "extract_id"))
    return outputs.write_all(
        bars=bars, rejected_extracts=get_rejected_extracts(extracts)
    )["bars"]


def load_downloads(downloads: DataFrame, output: str) -> DataFrame:
    """Write the latest bar per symbol and date to ``bars``, and rows with invalid dates to ``undated_rows``."""
    outputs = JobOutputs(output, "load_downloads", [downloads])
    return outputs.write_all(
        bars=deduplicate_bars_with_counts(downloads),
        undated_rows=undated_rows(downloads),
    )["bars"]


def load_revisions(downloads: DataFrame, output: str) -> DataFrame:
    """Write every version of each downloaded bar, with its validity interval, to ``bar_versions``."""
    outputs = JobOutputs(output, "load_revisions", [downloads])
    return outputs.write("bar_versions", lambda: build_revision_history(downloads))


def roll_up_feed(feed: DataFrame, output: str) -> DataFrame:
    """Aggregate the intraday feed into ``daily_bars``, and write rows without a timestamp to ``untimed_rows``."""
    outputs = JobOutputs(output, "roll_up_feed", [feed])
    return outputs.write_all(
        daily_bars=intraday_to_daily(feed),
        untimed_rows=get_rows_missing_timestamp(feed),
    )["daily_bars"]
