"""Language model vocabulary: frequent words get their own token, and rare words are bucketed by word shape."""

import numpy as np
import pandas as pd
import pyarrow as pa

from barframe.llm.kernels import ragged
from barframe.llm.kernels.words import SPACE, Words, hash_spans

# A word's shape combines a hash of its last three bytes with whether it starts with an uppercase ASCII letter.
N_SHAPES = 2048

COUNTS_SCHEMA = "word long, shape int, count long"

# Sentinel shape for rows of the counts table whose ``word`` column holds a byte bigram instead of a word hash.
BYTE_PAIR_MARKER = -1
N_BYTE_PAIRS = 256 * 256


def count_words(texts: pa.Array) -> pa.RecordBatch:
    """Count words and their byte bigrams, padding each word with a space on both sides for the bigrams."""
    words = Words(texts)
    codes, unique_hashes = pd.factorize(words.hashes())
    first_idx = ragged.first_occurrence_indices(codes)
    word_counts = np.bincount(codes)
    bigrams, offsets = _byte_pairs(words, first_idx)
    bigram_counts = np.bincount(
        bigrams, np.repeat(word_counts, np.diff(offsets))
    ).astype(np.int64)
    bigram_ids = np.flatnonzero(bigram_counts)
    return pa.record_batch(
        {
            "word": np.append(unique_hashes.view(np.int64), bigram_ids),
            "shape": np.append(
                _shapes(words, first_idx), np.full(len(bigram_ids), BYTE_PAIR_MARKER)
            ).astype(np.int32),
            "count": np.append(word_counts, bigram_counts[bigram_ids]),
        }
    )


class Vocabulary:
    """Assigns token ids to ``frequent_words`` (rows of the counts table) and all shapes, by descending ``counts``.

    ``shape_counts`` and ``shape_sizes`` are each shape's total and distinct word counts. A shape's probability is split
    among its rare words by count. Unseen words get a pseudo-count equal to the shape's number of distinct rare words
    plus one, which is distributed among them by a byte bigram model (Witten and Bell, 1991).
    """

    def __init__(
        self,
        frequent_words: pa.Table,
        shape_counts: np.ndarray,
        shape_sizes: np.ndarray,
        bigram_counts: np.ndarray,
    ) -> None:
        words, shapes, word_counts = (
            frequent_words[name].to_numpy() for name in ("word", "shape", "count")
        )
        rare_counts = shape_counts - np.bincount(shapes, word_counts, N_SHAPES)
        unseen_counts = shape_sizes - np.bincount(shapes, minlength=N_SHAPES) + 1
        self._log_unseen = np.log(unseen_counts)
        self._log_totals = np.log(rare_counts + unseen_counts)
        counts = np.append(word_counts, rare_counts)
        order = np.argsort(-counts, kind="stable")
        self.counts = counts[order]
        self._words = pd.Index(words)
        self._token_of = np.argsort(order)
        smoothed = bigram_counts.reshape(256, 256) + 0.1
        self._pair_scores = (
            np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
            .astype(np.float32)
            .ravel()
        )

    def tokenize(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token id and the indices of the rare words, which fall back to their shape's token."""
        vocab_idx = self._words.get_indexer(words.hashes().view(np.int64))
        rare_idx = np.flatnonzero(vocab_idx < 0)
        vocab_idx[rare_idx] = len(self._words) + _shapes(words, rare_idx)
        return self._token_of[vocab_idx], rare_idx

    def shares_of_shapes(
        self, words: Words, rare_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each rare word's log pseudo-count (used if the word is unseen) and the log total count of its shape.

        The pseudo-count is scaled by the word's byte bigram probability; otherwise gibberish would score as likely.
        """
        (bigrams, offsets), shapes = _byte_pairs(words, rare_idx), _shapes(
            words, rare_idx
        )
        return (
            self._log_unseen[shapes]
            + ragged.segment_sums(self._pair_scores[bigrams], offsets),
            self._log_totals[shapes],
        )


def distinct_words_per_text(
    words: Words, word_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate the selected words within each text. Return their text indices, hashes, first positions and counts."""
    hashes = hash_spans(words.data, words.starts[word_idx], words.ends[word_idx]).view(
        np.int64
    )
    text_idx = ragged.owners(words.counts)[word_idx]
    codes, _ = pd.factorize(text_idx * len(word_idx) + pd.factorize(hashes)[0])
    first_idx = ragged.first_occurrence_indices(codes)
    return (
        text_idx[first_idx],
        hashes[first_idx],
        word_idx[first_idx],
        np.bincount(codes),
    )


def _byte_pairs(words: Words, word_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte bigrams of the selected words, each padded with a space on both sides, and per-word offsets."""
    sizes = words.ends[word_idx] - words.starts[word_idx] + 1
    offsets = ragged.lengths_to_offsets(sizes)
    padded_bytes = np.append(
        words.data[ragged.concat_ranges(words.starts[word_idx] - 1, sizes)],
        np.uint16(SPACE),
    )
    padded_bytes[offsets] = SPACE
    return 256 * padded_bytes[:-1] + padded_bytes[1:], offsets


def _shapes(words: Words, word_idx: np.ndarray) -> np.ndarray:
    starts = words.starts[word_idx]
    ends = words.ends[word_idx]
    suffix_buckets = hash_spans(
        words.data, np.maximum(starts, ends - 3), ends
    ) % np.uint64(N_SHAPES // 2)
    return 2 * suffix_buckets.view(np.int64) + (
        (words.data[starts] >= ord("A")) & (words.data[starts] <= ord("Z"))
    )
