"""Delta and zigzag varint encoding of integer sequences, which shrinks positions to a byte or two in a shuffle."""

import numpy as np
import pyarrow as pa

from barframe.llm.kernels import ragged


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each sequence of 64-bit integers as one binary value."""
    values = values.astype(np.int64, copy=False)
    deltas = np.diff(values, prepend=0)
    starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[starts] = values[starts]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    sizes = np.ones(len(zigzag), np.uint8)
    for bits in range(7, int(zigzag.max(initial=0)).bit_length(), 7):
        sizes += zigzag >= (1 << bits)
    byte_offsets = ragged.lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = zigzag > 0x7F
        data[positions] = (zigzag.astype(np.uint8) & 0x7F) | (
            has_more.view(np.uint8) << 7
        )
        pending_idx = np.flatnonzero(has_more)
        positions = positions[pending_idx] + 1
        zigzag = zigzag[pending_idx] >> 7
    return ragged.binary_array(data, byte_offsets[offsets])


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into values and sequence offsets."""
    data, byte_offsets = ragged.flatten_bytes(packed)
    last_byte_idx = np.flatnonzero(data <= 0x7F)
    sizes = np.diff(last_byte_idx, prepend=-1)
    zigzag = data[last_byte_idx].astype(np.uint64)
    for lookback in range(1, sizes.max(initial=0)):
        pending_idx = np.flatnonzero(sizes > lookback)
        zigzag[pending_idx] = (zigzag[pending_idx] << 7) | (
            data[last_byte_idx[pending_idx] - lookback] & 0x7F
        )
    prefix_sums = ragged.lengths_to_offsets(
        ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    )
    offsets = np.searchsorted(last_byte_idx, byte_offsets)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
