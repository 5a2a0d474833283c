"""Ragged array helpers. Sequences share one flat array; ``offsets`` holds each start, followed by the final end."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence. Empty sequences sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def chunk_slices(lengths: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group sequences into slices of about ``chunk_size`` elements. Sequences stay whole, so a slice may be larger."""
    bounds = [
        *np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // chunk_size, prepend=-1)
        ).tolist(),
        len(lengths),
    ]
    return map(slice, bounds, bounds[1:])


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be numbered in order of first occurrence."""
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, missing: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=missing
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
