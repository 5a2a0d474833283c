"""Build sets of word shingles and rank the shingles in a global order.

A hash of the whole set is appended to each document's shingles and counted along with them. This gives the number of
identical sets and identifies the first one.
"""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from barframe.llm.kernels import ragged
from barframe.llm.kernels.census import RepeatedNgrams
from barframe.llm.kernels.words import Words, mix64, window_hashes

# Number of low bits of a shingle's rank that hold a hash. The high bits hold its frequency bucket (log2 of its count).
RANK_HASH_BITS = 57

SETS_SCHEMA = "key long, n_shingles long, twin long, shared array<long>"


def distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes followed by its set hash, and its hash count (0 if it has no words)."""
    hashes, sizes = window_hashes(
        Words(texts, fold_case=True), width, short_as_one=True
    )
    doc_idx = ragged.owners(sizes)
    first_idx = ragged.first_occurrence_indices(
        pd.factorize(hashes + doc_idx.view(np.uint64))[0]
    )
    hashes = hashes[first_idx]
    sizes = np.bincount(doc_idx[first_idx], minlength=len(sizes))
    offsets = ragged.lengths_to_offsets(sizes)
    non_empty = sizes > 0
    set_hashes = mix64(np.add.reduceat(hashes, offsets[:-1][non_empty]))
    return np.insert(hashes, offsets[1:][non_empty], set_hashes), sizes + non_empty


def ranked_sets(repeats: RepeatedNgrams, threshold: Fraction) -> pa.Table:
    """Return each document's set size, shared shingles and ``twin`` (key of the first document with an identical set).

    ``shared`` holds the sorted ranks of the shingles that also occur in a different set. It is null for duplicates of
    an earlier set, and for sets that could not reach ``threshold`` even if one other set held all their shared shingles.
    """
    keys, doc_idx = repeats.keys, repeats.document
    sizes = np.maximum(repeats.sizes - 1, 0)
    is_set_hash = repeats.at == sizes[doc_idx]
    all_repeated = np.bincount(doc_idx, minlength=len(keys)) == repeats.sizes
    dup_idx = np.flatnonzero(
        is_set_hash & all_repeated[doc_idx] & (repeats.first_at == repeats.at)
    )
    canonical_keys = keys.copy()
    n_copies = np.ones(len(keys), np.int64)
    canonical_keys[doc_idx[dup_idx]], n_copies[doc_idx[dup_idx]] = (
        repeats.first_key[dup_idx],
        repeats.count[dup_idx],
    )

    is_shared = ~is_set_hash & (repeats.count > n_copies[doc_idx])
    n_shared = np.bincount(doc_idx[is_shared], minlength=len(keys))
    is_candidate = (
        (canonical_keys == keys)
        & (n_shared > 0)
        & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    )
    shared_idx = np.flatnonzero(is_shared & is_candidate[doc_idx])
    hashes = mix64(
        mix64(repeats.first_key[shared_idx].view(np.uint64))
        + repeats.first_at[shared_idx].view(np.uint64)
    )
    frequency_buckets = np.log2(repeats.count[shared_idx]).astype(np.int64)
    ranks = (frequency_buckets << RANK_HASH_BITS) | (
        hashes >> (64 - RANK_HASH_BITS)
    ).view(np.int64)
    offsets = ragged.lengths_to_offsets(n_shared * is_candidate)
    for candidate in np.flatnonzero(is_candidate):
        ranks[offsets[candidate] : offsets[candidate + 1]].sort()
    shared = ragged.list_array(ranks, offsets, missing=pa.array(~is_candidate))
    return pa.table(
        {"key": keys, "n_shingles": sizes, "twin": canonical_keys, "shared": shared}
    )
