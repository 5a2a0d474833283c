"""A cache of word encodings. Encoding each distinct word only once saves most of a tokenizer's work."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

from barframe.llm.kernels import ragged
from barframe.llm.kernels.words import hash_spans


class EncodedWords(NamedTuple):
    """Flattened token ``ids`` of a word sequence, with a token count (``lengths``) and metadata row (``facts``) per word."""

    ids: np.ndarray
    lengths: np.ndarray
    facts: np.ndarray


class WordCache:
    """Caches the results of ``encode``, keyed by a 64-bit word hash. ``encode`` takes words as bytes and offsets.

    The cache is cleared once it exceeds ``max_ids`` token ids. Each id costs about 12 bytes, including per-word overhead.
    """

    def __init__(
        self,
        encode: Callable[[np.ndarray, np.ndarray], EncodedWords],
        max_ids: int,
        n_facts: int = 0,
    ) -> None:
        self._encode = encode
        self._max_ids = max_ids
        self._n_facts = n_facts
        self._forget()

    def look_up(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> EncodedWords:
        """Return the encoding of each word ``data[start:end]``, encoding and storing any cache misses."""
        if len(self._known.ids) > self._max_ids:
            self._forget()
        codes, unique_hashes = pd.factorize(hash_spans(data, starts, ends))
        order = np.argsort(unique_hashes)
        sorted_hashes = unique_hashes[order]
        positions = np.searchsorted(self._hashes, sorted_hashes)
        is_miss = positions == np.searchsorted(
            self._hashes, sorted_hashes, side="right"
        )
        slots = np.empty(len(unique_hashes), np.int32)
        slots[order[~is_miss]] = self._slots[positions[~is_miss]]
        if is_miss.any():
            misses = order[is_miss]
            slots[misses] = len(self._hashes) + np.arange(len(misses))
            first_indices = ragged.first_occurrence_indices(codes)[misses]
            sizes = ends[first_indices] - starts[first_indices]
            encoded = self._encode(
                data[ragged.concat_ranges(starts[first_indices], sizes)],
                ragged.lengths_to_offsets(sizes),
            )
            self._id_starts = np.append(
                self._id_starts,
                len(self._known.ids) + ragged.lengths_to_offsets(encoded.lengths)[:-1],
            )
            self._known = EncodedWords(
                *(
                    np.concatenate(parts, dtype=parts[0].dtype)
                    for parts in zip(self._known, encoded)
                )
            )
            self._hashes = np.insert(
                self._hashes, positions[is_miss], sorted_hashes[is_miss]
            )
            self._slots = np.insert(self._slots, positions[is_miss], slots[misses])
        lengths = self._known.lengths[slots][codes]
        ids = self._known.ids[
            ragged.concat_ranges(self._id_starts[slots][codes], lengths)
        ]
        return EncodedWords(ids, lengths, self._known.facts[slots].take(codes, axis=0))

    def _forget(self) -> None:
        self._hashes, self._slots = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._id_starts = np.empty(0, np.int64)
        self._known = EncodedWords(
            np.empty(0, np.int32),
            np.empty(0, np.int32),
            np.empty((0, self._n_facts), np.int64),
        )
