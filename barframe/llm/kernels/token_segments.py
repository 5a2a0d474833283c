"""Binary format of token files.

A file is a sequence of segments, each of which holds complete documents and can be read independently. A segment is
:data:`MAGIC`, the lengths of eight arrays as 64-bit integers, and then the arrays. All values are little-endian:

    doc_ids int64, lengths int64, then the five arrays of a Simple-8b stream (words uint64; dictionary, escapes,
    word_offsets and escape_offsets uint32), and finally a null mask with one byte per document (1 if its id is null).
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from barframe.llm.kernels import ragged, simple8b

MAGIC = b"S8BTOK01"

_FIELD_DTYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4", "<u4", "?")


class Segment(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    packed: simple8b.PackedBlocks


def to_bytes(segment: Segment) -> bytes:
    doc_ids = segment.doc_ids
    arrays = [
        doc_ids.fill_null(0).to_numpy(),
        segment.lengths,
        *segment.packed,
        doc_ids.is_null().to_numpy(False),
    ]
    sizes = np.array([len(array) for array in arrays], "<i8")
    return b"".join(
        [
            MAGIC,
            sizes,
            *(array.astype(dtype) for array, dtype in zip(arrays, _FIELD_DTYPES)),
        ]
    )


def from_bytes(content: bytes) -> Segment:
    if not content.startswith(MAGIC):
        raise ValueError("this is not a segment of a token file")
    sizes = np.frombuffer(content, "<i8", len(_FIELD_DTYPES), len(MAGIC))
    arrays, offset = [], len(MAGIC) + sizes.nbytes
    for size, dtype in zip(sizes, _FIELD_DTYPES):
        arrays.append(np.frombuffer(content, dtype, size, offset))
        offset += arrays[-1].nbytes
    doc_ids, lengths, *packed, is_null = arrays
    return Segment(
        pa.array(doc_ids, mask=is_null), lengths, simple8b.PackedBlocks(*packed)
    )


def write_file(folder: str, part: int, segments: Iterable[Segment]) -> pa.RecordBatch:
    """Write one or more segments to a uniquely named file and return one index row per segment."""
    name = f"part-{part:06d}-{uuid.uuid4().hex}.s8b"
    entries = []
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as stream:
        for segment in segments:
            content = to_bytes(segment)
            entries.append(
                (
                    part,
                    name,
                    stream.tell(),
                    len(content),
                    zlib.crc32(content),
                    int(segment.lengths.sum()),
                )
            )
            stream.write(content)
    return pa.record_batch(
        list(map(list, zip(*entries))),
        ["part", "file", "offset", "n_bytes", "crc32", "n_tokens"],
    )


def read_documents(
    folder: str, index: Iterable[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of documents for each segment listed in ``index``, after verifying its checksum."""
    filesystem, path = _resolve_filesystem(folder)
    for entry in (entry for batch in index for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
            content = stream.read_at(entry["n_bytes"], entry["offset"])
        if zlib.crc32(content) != entry["crc32"]:
            raise OSError(
                f"{folder}/{entry['file']} is damaged after byte {entry['offset']}"
            )
        segment = from_bytes(content)
        offsets = ragged.lengths_to_offsets(segment.lengths)
        ids = simple8b.decode(segment.packed, 0, offsets[-1]).astype("<u4", copy=False)
        columns = {
            "doc_id": segment.doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": segment.lengths,
            "ids_crc32": [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, offsets[1:-1])
            ],
        }
        yield pa.record_batch(
            columns
            | (
                {"ids": ragged.list_array(ids.view(np.int32), offsets)}
                if with_ids
                else {}
            )
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        "s3" + folder[3:] if folder.startswith("s3a:") else folder
    )
