"""Simple-8b (Anh and Moffat, "Index compression using 64-bit words", 2010), with escapes and block offsets.

The top four bits of a word select how the other 60 are divided into equal slots. Ids are dictionary-encoded by
frequency rank, so common ids take few bits. Ids outside the dictionary are replaced by an escape code and stored in
an uncompressed list, which keeps a rare id from widening every slot in its word. No word spans two blocks, so the
block offsets allow any range of ids to be decoded without decoding the preceding blocks.
"""

from typing import NamedTuple

import numpy as np

from barframe.llm.kernels import ragged

# Slots per word and bits per slot, indexed by selector.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_IDS = 1024
MAX_DICTIONARY_IDS = 4095

# Code 0 is reserved for the most frequent id, since runs of zeros need no payload bits.
ESCAPE = 1


class PackedBlocks(NamedTuple):
    """Encoded stream. ``word_offsets`` and ``escape_offsets`` hold each block's start in ``words`` and ``escapes``."""

    words: np.ndarray
    dictionary: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> PackedBlocks:
    """Pack unsigned 32-bit ids. Only ids below ``2 ** 20`` are considered for the dictionary."""
    clipped_ids = np.minimum(ids, 1 << 20)
    counts = np.bincount(clipped_ids)
    frequent_ids = np.argsort(-counts[: 1 << 20], kind="stable")[:MAX_DICTIONARY_IDS]
    frequent_ids = frequent_ids[counts[frequent_ids] > 0]
    ranks = np.arange(len(frequent_ids))
    id_to_code = np.full(len(counts), ESCAPE, np.uint16)
    id_to_code[frequent_ids] = ranks + (ranks >= ESCAPE)
    dictionary = np.zeros(len(frequent_ids) + 2, np.uint32)
    dictionary[id_to_code[frequent_ids]] = frequent_ids

    codes = id_to_code[clipped_ids]
    escape_idx = np.flatnonzero(codes == ESCAPE)
    words, word_starts = pack_words(codes)
    block_starts = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    offsets = (
        np.searchsorted(starts, block_starts).astype(np.uint32)
        for starts in (word_starts, escape_idx)
    )
    return PackedBlocks(words, dictionary, ids[escape_idx].astype(np.uint32), *offsets)


def decode(packed: PackedBlocks, start: int, stop: int) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, unpacking only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    stop_block = -(-stop // BLOCK_IDS)
    codes = unpack_words(
        packed.words[packed.word_offsets[start_block] : packed.word_offsets[stop_block]]
    )
    ids = packed.dictionary[codes.view(np.int64)]
    ids[codes == ESCAPE] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_IDS : stop - start_block * BLOCK_IDS]


def pack_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack unsigned ``codes`` into 64-bit words. Return the words and their start indices in ``codes``."""
    selector_by_pos = _choose_densest_selectors(codes)
    is_start = np.zeros(len(codes), bool)
    positions = np.arange(0, len(codes), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selector_by_pos[positions]]
        positions = positions[(positions % BLOCK_IDS != 0) & (positions < len(codes))]
    starts = np.flatnonzero(is_start)
    selectors = selector_by_pos[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * BITS):
        word_idx = np.flatnonzero(selectors == selector)
        code_starts = starts[word_idx]
        payload = np.zeros(len(word_idx), np.uint64)
        for slot in range(SLOTS[selector]):
            payload |= codes[slot:][code_starts].astype(np.uint64) << int(
                slot * BITS[selector]
            )
        words[word_idx] |= payload
    return words, starts


def unpack_words(words: np.ndarray) -> np.ndarray:
    """Unpack ``words`` into codes, vectorized over all words that share a selector."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = ragged.lengths_to_offsets(SLOTS[selectors])
    codes = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=16) * BITS):
        word_idx = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        code_starts = offsets[word_idx]
        payload = words[word_idx]
        for slot in range(SLOTS[selector]):
            codes[slot:][code_starts] = (payload >> (slot * bits)) & ((1 << bits) - 1)
    return codes


def _choose_densest_selectors(codes: np.ndarray) -> np.ndarray:
    """For each position, return the selector with the most slots that the block's remaining codes can fill."""
    selectors = np.full(len(codes), len(SLOTS), np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_IDS, 0, -1, dtype=np.uint16), len(codes)
    )
    window_max, window = codes, 1
    for slots, bits in zip(SLOTS[::-1].tolist(), BITS[::-1].tolist()):
        if slots > window:
            window_max = np.maximum(
                window_max[: window - slots], window_max[slots - window :]
            )
            window = slots
        fits = (window_max < (1 << bits)) & (
            remaining_in_block[: len(window_max)] >= slots
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors
