"""Read and write a corpus as a single stream of token ids in compact binary files.

A token directory contains ``data`` files in the :mod:`barframe.llm.kernels.token_segments` format and a Parquet
``index`` table with one row per segment. Only indexed segments are part of the stream. Each task attempt writes
its own file and the index is committed last, so a lost executor or an interrupted job cannot corrupt the stream.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from barframe.llm.corpus import Corpus
from barframe.llm.kernels import simple8b
from barframe.llm.kernels.token_segments import Segment, read_documents, write_file
from barframe.llm.kernels.tokenizing import TextEncoder
from barframe.llm.kernels.words import bounded_batches
from barframe.llm.plans import running_total, settle, broadcast_model
from barframe.plans.partitions import spread
from barframe.session import get_shuffle_partitions
from barframe.sinks.folder import Folder

# Approximate size of the input text per segment.
SEGMENT_TEXT_BYTES = 6 << 20

_DATA, _INDEX = "data", "index"
_ENTRY_SCHEMA = (
    "part long, file string, offset long, n_bytes long, crc32 long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    n_files: int | None = None,
) -> None:
    """Tokenize each text, append ``end_id``, and write all ids in ``doc_id`` order to a new directory at ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine; no special tokens are added.
    ``path`` must be on a file system that PyArrow can access from the executors. By default, one file is
    written per shuffle partition.

    A null or empty text produces only ``end_id``. Rows with a null id come last, and duplicate rows are all written.
    """
    if not 0 <= end_id < 1 << 31:
        raise ValueError(f"end_id must be a token id; got {end_id}")
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.holds(_INDEX):
        raise FileExistsError(f"{path} already holds token files")
    encoder = broadcast_model(
        spark, TextEncoder(Path(tokenizer_file).read_text("utf-8"), end_id)
    )
    data_uri = folder.uri(_DATA)
    segment_text_bytes = SEGMENT_TEXT_BYTES

    def encode_segment(batch: pa.RecordBatch) -> Segment:
        ids, lengths = encoder.value.encode(batch["text"])
        return Segment(batch["id"], lengths, simple8b.encode(ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = map(encode_segment, bounded_batches(batches, segment_text_bytes))
        if first := next(segments, None):
            yield write_file(
                data_uri,
                TaskContext.get().partitionId(),
                itertools.chain([first], segments),
            )

    texts = Corpus(docs, id="doc_id", text="text").keyed.select(
        "key", col("id").cast("long"), "text"
    )
    sorted_texts = texts.repartitionByRange(
        n_files or get_shuffle_partitions(spark), "key"
    ).sortWithinPartitions("key")
    index_entries = settle(
        sorted_texts.mapInArrow(write_partition, _ENTRY_SCHEMA), "segments"
    )
    with_offsets = running_total(
        index_entries, [], ["part", "offset"], col("n_tokens"), "end"
    )
    folder.add_table(
        _INDEX, with_offsets.withColumn("start", expr("end - n_tokens")).drop("end")
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode a token directory into one row per document, failing if a file is corrupt.

    The columns are ``doc_id``, ``start`` (token offset in the stream), ``n_tokens``, ``ids_crc32`` (checksum of the
    decoded ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    folder = Folder(spark, path)
    index = spread(spark.read.parquet(folder.child(_INDEX)), "part", "offset")
    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    return index.mapInArrow(
        partial(read_documents, folder.uri(_DATA), with_ids=with_ids), schema
    )
