"""Find duplicate word spans from repeated k-grams, hash their contents and remove them from the text."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from barframe.llm.kernels import ragged
from barframe.llm.kernels.census import RepeatedNgrams
from barframe.llm.kernels.words import Words, bounded_slices, mix64, window_hashes

STRETCH_SCHEMA = (
    "key long, start long, source_key long, source_start long, n_edges long"
)
REMAINDER_SCHEMA = "text string, n_words long, n_removed long"

_SLICE_BYTES = 4 << 20


def edge_hashes(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    return window_hashes(Words(texts), k)


def copied_stretches(repeats: RepeatedNgrams, max_edges: int) -> pa.Table:
    """Merge duplicate occurrences of edges (k-grams) into runs that are contiguous in both document and source.

    The source is the edge's previous occurrence in the same document, if any, and otherwise its first occurrence
    overall. Periodic text therefore matches itself one period back instead of starting a new run on every repetition.
    Runs are also split wherever the source position is a multiple of ``max_edges``.
    """
    key = repeats.keys[repeats.document]
    is_dup = (key != repeats.first_key) | (repeats.at != repeats.first_at)
    key = key[is_dup]
    pos = repeats.at[is_dup]
    src_key = repeats.first_key[is_dup]
    src_pos = repeats.first_at[is_dup]
    doc_edge_hashes = mix64(
        mix64(key.view(np.uint64)) + src_key.view(np.uint64)
    ) + src_pos.view(np.uint64)
    order = np.argsort(doc_edge_hashes, kind="stable")
    prev_idx = np.flatnonzero(np.diff(doc_edge_hashes[order]) == 0)
    src_key[order[prev_idx + 1]], src_pos[order[prev_idx + 1]] = (
        key[order[prev_idx]],
        pos[order[prev_idx]],
    )

    is_run_start = src_pos % max_edges == 0
    is_run_start[:1] = True
    is_run_start[1:] |= (
        (np.diff(key) != 0)
        | (np.diff(pos) != 1)
        | (np.diff(src_key) != 0)
        | (np.diff(src_pos) != 1)
    )
    run_starts = np.flatnonzero(is_run_start)
    return pa.table(
        {
            "key": key[run_starts],
            "start": pos[run_starts],
            "source_key": src_key[run_starts],
            "source_start": src_pos[run_starts],
            "n_edges": np.diff(run_starts, append=len(key)),
        }
    )


def span_digests(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return a 128-bit digest of the words in each ``(start, n_words)`` span, grouped by text."""
    digests = []
    for rows in bounded_slices(texts, _SLICE_BYTES):
        words = Words(texts[rows])
        data, offsets = words.single_spaced()
        starts, ends = _word_ranges(words, spans[rows])
        text_bytes = memoryview(data)
        bounds = zip(offsets[starts].tolist(), offsets[ends].tolist())
        digests += [
            hashlib.blake2b(text_bytes[start:end], digest_size=16).digest()
            for start, end in bounds
        ]
    return ragged.list_array(
        pa.array(digests, pa.binary()),
        ragged.lengths_to_offsets(ragged.list_lengths(spans)),
    )


def without_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Remove ``(start, n_words)`` spans and their trailing whitespace; yield texts with total and removed word counts."""
    for texts, spans in batches:
        for rows in bounded_slices(texts, _SLICE_BYTES):
            yield _remove_spans(Words(texts[rows]), spans[rows])


def _remove_spans(words: Words, spans: pa.Array) -> pa.Array:
    starts, ends = _word_ranges(words, spans)
    n_words = len(words.starts)
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_words + 1)
        - np.bincount(ends, minlength=n_words + 1)
    )
    is_removed = coverage[:-1] > 0

    # Split each text's bytes into chunks: the added space prefix, the leading whitespace, and then one chunk per word.
    text_starts = words.byte_offsets[:-1]
    insert_idx = np.repeat(words.offsets[:-1], 2)
    chunk_starts = np.insert(
        words.starts,
        insert_idx,
        np.column_stack([text_starts, text_starts + 1]).ravel(),
    )
    keep_mask = np.insert(
        ~is_removed, insert_idx, np.tile([False, True], len(text_starts))
    )
    chunk_sizes = np.diff(chunk_starts, append=len(words.data))
    out_offsets = ragged.lengths_to_offsets(chunk_sizes * keep_mask)[
        words.offsets + 2 * np.arange(len(words.offsets))
    ]
    out_texts = ragged.binary_array(
        words.data[np.repeat(keep_mask, chunk_sizes)], out_offsets
    ).cast(pa.string())
    fields = {
        "text": out_texts,
        "n_words": words.counts,
        "n_removed": ragged.segment_sums(is_removed, words.offsets),
    }
    return pa.record_batch(fields).to_struct_array()


def _word_ranges(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat_spans = spans.flatten()
    starts = (
        np.repeat(words.offsets[:-1], ragged.list_lengths(spans))
        + flat_spans.field("start").to_numpy()
    )
    return starts, starts + flat_spans.field("n_words").to_numpy()
