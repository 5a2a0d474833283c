"""Vectorised word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barframe.llm.kernels import ragged

SPACE = 0x20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words:
    """The whitespace-delimited words of a text column. Nulls are treated as empty strings.

    ``data`` holds the bytes of all texts, each prefixed with a space. Word ``i`` is ``data[starts[i]:ends[i]]``, and
    text ``j`` contains the words from ``offsets[j]`` up to ``offsets[j + 1]``.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        self.data, self.byte_offsets = to_space_prefixed_bytes(
            pc.ascii_lower(texts) if fold_case else texts
        )
        self._inside = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self._inside, append=False)) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def single_spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes and offsets of all words, each prefixed with exactly one space."""
        keep_mask = self._inside.copy()
        keep_mask[self.starts - 1] = True
        return np.where(self._inside, self.data, np.uint8(SPACE))[
            keep_mask
        ], ragged.lengths_to_offsets(self.ends - self.starts + 1)


def to_space_prefixed_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the texts, each prefixed with a space."""
    return ragged.flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()).fill_null(""), " ")
    )


def bounded_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` each, without splitting any text."""
    return ragged.chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each holds about ``max_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in bounded_slices(batch["text"], max_bytes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a permutation of 64-bit values in which each input bit affects all output bits."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, computed in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * _HASH_MULTIPLIER
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ blocks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending.tolist():
        hashes[i] = int.from_bytes(
            hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
        )
    return hashes


def window_hashes(
    words: Words, width: int, short_as_one: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram of ``width`` words within a text, and the number of n-grams per text.

    If ``short_as_one`` is set, a text with at least one word but fewer than ``width`` is hashed as a single n-gram.
    """
    hashes = words.hashes()
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    rolling_hashes = np.zeros(len(hashes), np.uint64)
    short_rows = np.flatnonzero(
        (words.counts > 0) & (words.counts < width) & short_as_one
    )
    short_hashes = np.zeros(len(short_rows), np.uint64)
    for shift in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(hashes)]
        is_complete = words.counts[short_rows] == shift + 1
        short_hashes[is_complete] = rolling_hashes[
            words.offsets[short_rows[is_complete]]
        ]
    rolling_hashes[words.offsets[short_rows]] = short_hashes
    window_counts = np.maximum(words.counts - width + 1, 0)
    window_counts[short_rows] = 1
    return (
        mix64(rolling_hashes[ragged.concat_ranges(words.offsets[:-1], window_counts)]),
        window_counts,
    )
