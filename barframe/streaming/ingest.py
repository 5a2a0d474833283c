"""Streaming ingestion of vendor data. Both streams are stateless, and neither reads its target table."""

from pyspark.sql import DataFrame

from barframe.schemas import BAR_PARTITION_EXPR, BAR_KEY
from barframe.sinks.keyed_table import KeyedTable
from barframe.sources.downloads import (
    ARRIVAL_ORDER,
    deduplicate_bars,
    parse_download_rows,
    undated_rows,
)
from barframe.sources.extracts import extract_bars, build_extract_ledger
from barframe.streaming.job import LiveJob


def load_extracts(job: LiveJob, extracts: DataFrame) -> KeyedTable:
    """Append each extract's parsed rows to ``extract_bars``, and upsert its summary into ``extract_ledger``."""
    job.append("extract_bars", extract_bars(extracts))
    return job.upsert("extract_ledger", build_extract_ledger(extracts), ["extract_id"])


def upsert_downloads(job: LiveJob, downloads: DataFrame) -> KeyedTable:
    """Upsert the latest downloaded bar per symbol and date, and append rows without a valid date to ``undated_rows``.

    The table ranks a bar's versions by fetch time rather than write time, so
    an older download that arrives late never overwrites a newer bar.
    """
    schema = parse_download_rows(downloads).schema.toDDL()
    table = job.table(
        "bars",
        schema,
        BAR_KEY,
        rank_by=ARRIVAL_ORDER,
        descending=True,
        era=BAR_PARTITION_EXPR,
    )
    job.on_each_batch(
        "bars",
        downloads,
        lambda batch, batch_id: table.upsert(deduplicate_bars(batch), batch_id),
    )
    job.append("undated_rows", undated_rows(downloads))
    return table
