"""Corpus-wide n-gram counts and first occurrences."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from barframe.llm.kernels.census import (
    MESSAGE_SCHEMA,
    RepeatedNgrams,
    answer,
    build_count_requests,
    parse_count_responses,
)
from barframe.llm.kernels.words import bounded_batches
from barframe.plans.partitions import spread
from barframe.session import get_shuffle_partitions

# Approximate bytes of text per batch. A bucket holds the n-grams of about as much text. This bounds task memory.
BATCH_BYTES = 6 << 20


def map_repeated_ngrams(
    texts: DataFrame,
    cut: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    map_batch: Callable[[RepeatedNgrams], pa.Table],
    schema: str,
) -> DataFrame:
    """Count n-grams across all ``(key, text)`` rows and apply ``map_batch`` to each batch's repeated n-grams.

    ``cut`` maps texts to n-gram hashes and the n-gram count per text. Each batch sends its distinct n-grams once
    to their hash buckets, which respond only for n-grams that repeat. The texts are therefore never shuffled, and
    an n-gram present in every document adds only one entry per batch to its bucket.

    Batches are built from sorted partitions, so a retried task sends the same messages.
    """
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    batch_bytes = BATCH_BYTES
    n_buckets = max(
        math.ceil(n_bytes / batch_bytes), 4 * get_shuffle_partitions(texts.sparkSession)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, batch_bytes):
            yield from build_count_requests(
                batch["key"].to_numpy(), *cut(batch["text"]), n_buckets
            )

    def process_responses(messages: pa.Table) -> pa.Table:
        return map_batch(parse_count_responses(messages))

    requests = (
        texts.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(emit_requests, MESSAGE_SCHEMA)
    )
    responses = (
        spread(requests, "bucket")
        .groupBy("bucket")
        .applyInArrow(answer, MESSAGE_SCHEMA)
    )
    return (
        spread(responses, "batch")
        .groupBy("batch")
        .applyInArrow(process_responses, schema)
    )
