"""The three stages of :func:`barframe.llm.census.map_repeated_ngrams` and the messages they exchange.

A message is one row that holds many entries in packed columns. ``key`` and ``at`` give an entry's location: its
document key and its n-gram position within that document.

- QUESTIONS are requests from a batch to a bucket, one per distinct n-gram: its hash, first location and local count.
- ANSWERS are responses for n-grams that occur more than once: the corpus-wide count and first location.
- COPIES and SIZES are metadata routed back to the same batch: a mapping from each duplicate n-gram to its first
  occurrence in the batch, and the n-gram count of each document.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from barframe.llm.kernels import ragged, varints
from barframe.llm.kernels.words import mix64

QUESTIONS, ANSWERS, COPIES, SIZES = range(4)

_PACKED_FIELDS = ("key", "at", "count", "first_key", "first_at")
MESSAGE_SCHEMA = "bucket long, batch long, kind long, hash binary, " + ", ".join(
    f"{name} binary" for name in _PACKED_FIELDS
)


class RepeatedNgrams(NamedTuple):
    """A batch's documents and, in document order, their occurrences of n-grams that repeat anywhere in the corpus."""

    keys: np.ndarray
    sizes: np.ndarray
    document: np.ndarray
    at: np.ndarray
    count: np.ndarray
    first_key: np.ndarray
    first_at: np.ndarray


def build_count_requests(
    keys: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, n_buckets: int
) -> list[pa.RecordBatch]:
    """Build a batch's messages. ``keys`` must be ascending, and ``sizes`` is the number of ``hashes`` per document."""
    key = np.repeat(keys, sizes)
    pos = ragged.concat_ranges(np.zeros_like(sizes), sizes)
    codes, unique_hashes = pd.factorize(hashes)
    first_indices = ragged.first_occurrence_indices(codes)
    duplicate_indices = np.flatnonzero(first_indices[codes] != np.arange(len(codes)))
    original_indices = first_indices[codes[duplicate_indices]]

    bucket = (unique_hashes % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    request_indices = first_indices[order]
    batch_id = keys[:1]
    metadata_bucket = mix64(batch_id.view(np.uint64)) % np.uint64(n_buckets)
    return [
        _build_messages(
            QUESTIONS,
            bucket[order[starts]],
            batch_id.repeat(len(starts)),
            np.append(starts, len(order)),
            hashes=unique_hashes[order],
            key=key[request_indices],
            at=pos[request_indices],
            count=np.bincount(codes)[order],
        ),
        _build_messages(
            COPIES,
            metadata_bucket,
            batch_id,
            np.array([0, len(duplicate_indices)]),
            key=key[duplicate_indices],
            at=pos[duplicate_indices],
            first_key=key[original_indices],
            first_at=pos[original_indices],
        ),
        _build_messages(
            SIZES,
            metadata_bucket,
            batch_id,
            np.array([0, len(keys)]),
            key=keys,
            count=sizes,
        ),
    ]


def answer(bucket: pa.Table) -> pa.Table:
    """Respond to a bucket's count requests and pass other messages through."""
    is_request = pc.equal(bucket["kind"], QUESTIONS)
    requests = bucket.filter(is_request)
    (key, offsets), (pos, _), (local_count, _) = (
        varints.unpack(requests[name]) for name in ("key", "at", "count")
    )
    codes, unique_hashes = pd.factorize(
        ragged.flatten_bytes(requests["hash"])[0].view(np.uint64)
    )
    count = np.bincount(codes, local_count).astype(np.int64)
    repeated = np.flatnonzero(count[codes] > 1)
    key = key[repeated]
    pos = pos[repeated]
    codes = codes[repeated]

    # Keys are unique per n-gram, since each document belongs to one batch and each batch requests an n-gram once.
    first_key = np.full(len(unique_hashes), np.iinfo(np.int64).max)
    np.minimum.at(first_key, codes, key)
    is_first = key == first_key[codes]
    first_pos = np.zeros(len(unique_hashes), np.int64)
    first_pos[codes[is_first]] = pos[is_first]

    offsets = np.searchsorted(repeated, offsets)
    responses = _build_messages(
        ANSWERS,
        requests["bucket"].to_numpy(),
        requests["batch"].to_numpy(),
        offsets,
        key=key,
        at=pos,
        count=count[codes],
        first_key=first_key[codes],
        first_at=first_pos[codes] - pos,
    ).filter(np.diff(offsets) > 0)
    passthrough = bucket.filter(pc.invert(is_request)).cast(responses.schema)
    return pa.Table.from_batches([responses, *passthrough.to_batches()])


def parse_count_responses(batch: pa.Table) -> RepeatedNgrams:
    """Reconstruct a batch's repeated n-gram occurrences from its responses and metadata."""
    keys, sizes = _unpack_entries(batch, SIZES, "key", "count")
    offsets = ragged.lengths_to_offsets(sizes)

    def to_flat_indices(key: np.ndarray, pos: np.ndarray) -> np.ndarray:
        return offsets[np.searchsorted(keys, key)] + pos

    key, pos, count, first_key, first_pos_delta = _unpack_entries(
        batch, ANSWERS, *_PACKED_FIELDS
    )
    response_index = np.full(offsets[-1], -1)
    response_index[to_flat_indices(key, pos)] = np.arange(len(key))
    dup_key, dup_pos, original_key, original_pos = _unpack_entries(
        batch, COPIES, "key", "at", "first_key", "first_at"
    )
    response_index[to_flat_indices(dup_key, dup_pos)] = response_index[
        to_flat_indices(original_key, original_pos)
    ]

    repeated = np.flatnonzero(response_index >= 0)
    doc = np.searchsorted(offsets, repeated, side="right") - 1
    indices = response_index[repeated]
    first_pos = (pos + first_pos_delta)[indices]
    return RepeatedNgrams(
        keys,
        sizes,
        doc,
        repeated - offsets[doc],
        count[indices],
        first_key[indices],
        first_pos,
    )


def _build_messages(
    kind: int,
    bucket: np.ndarray,
    batch: np.ndarray,
    offsets: np.ndarray,
    hashes: np.ndarray | None = None,
    **entries: np.ndarray,
) -> pa.RecordBatch:
    nulls = pa.nulls(len(bucket), pa.binary())
    return pa.record_batch(
        {
            "bucket": bucket.astype(np.int64),
            "batch": batch,
            "kind": np.full(len(bucket), kind, np.int64),
            "hash": (
                nulls
                if hashes is None
                else ragged.binary_array(hashes.view(np.uint8), 8 * offsets)
            ),
            **{
                name: varints.pack(entries[name], offsets) if name in entries else nulls
                for name in _PACKED_FIELDS
            },
        }
    )


def _unpack_entries(messages: pa.Table, kind: int, *names: str) -> list[np.ndarray]:
    filtered = messages.filter(pc.equal(messages["kind"], kind))
    return [varints.unpack(filtered[name])[0] for name in names]
