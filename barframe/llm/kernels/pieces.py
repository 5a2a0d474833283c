"""Encoding and decoding with the vocabulary of a SentencePiece model."""

import bisect
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barframe.llm.kernels import ragged
from barframe.llm.kernels.lattice import NO_PATH, NO_PIECE, Lattice, PieceTrie
from barframe.llm.kernels.word_cache import EncodedWords, WordCache
from barframe.llm.kernels.words import bounded_slices, to_space_prefixed_bytes

# SentencePiece's space marker, the unknown piece's surface form, and its penalty relative to the lowest piece score.
SPACE_SIGN = "▁"
UNKNOWN_SURFACE = " ⁇ "
UNKNOWN_PENALTY = 10

_SCORE_SCALE = 1 << 20
_SLICE_BYTES = 2 << 20
_SLICE_IDS = 1 << 20
_LATTICE_BYTES = 1 << 16
_MAX_CACHED_IDS = 4_000_000

_EDIT_TYPE = pa.struct(
    [("at", pa.int32()), ("n_replaced", pa.int32()), ("ids", pa.list_(pa.int32()))]
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT_TYPE))])
)


class PieceModel:
    """Encoder and decoder built from the pieces and scores of a serialized SentencePiece model.

    Unigram model scores are log-probabilities. A BPE model only stores merge ranks, which are
    converted to log-probabilities using Zipf's law.
    """

    def __init__(self, model_proto: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        self.n_pieces = model.get_piece_size()
        self._unknown_id = model.unk_id()
        probe = "a  Ａ\tﬁé\n "
        self._adds_space = model.normalize("a").startswith(SPACE_SIGN)
        self._only_adds_space = model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_SIGN
        )

        is_lead_byte = (np.arange(256) & 0xC0) != 0x80
        fallback_ids = np.where(is_lead_byte, self._unknown_id, NO_PIECE).astype(
            np.int32
        )
        pieces, surfaces = {}, []
        for piece_id in range(self.n_pieces):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                fallback_ids[surfaces[-1][0]] = piece_id
            elif model.is_unknown(piece_id) or model.is_control(piece_id):
                surfaces.append(
                    UNKNOWN_SURFACE.encode() if model.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_SIGN, " ").encode())
                if not model.is_unused(piece_id):
                    pieces[surfaces[-1]] = piece_id
        self._spellings = pa.array(surfaces, pa.binary())
        # Text can be split between two bytes if the second starts a character and no piece contains the pair.
        self._separates = np.tile(is_lead_byte, 256)
        self._separates[
            [256 * a + b for piece in pieces for a, b in itertools.pairwise(piece)]
        ] = False

        scores = self._scores(np.array(list(pieces.values())))
        self._trie = PieceTrie(
            pieces,
            scores,
            fallback_ids,
            int(scores.min()) - UNKNOWN_PENALTY * _SCORE_SCALE,
        )
        self._cache = WordCache(self._segment_words, _MAX_CACHED_IDS, n_facts=2)

    def encode(self, texts: pa.Array, n_best: int) -> Iterator[pa.Array]:
        """Encode texts in batches, yielding each text's best ``ids``, ``score``, ``alternatives`` and ``round_trip``."""
        return (
            self._encode_slice(texts[rows], n_best)
            for rows in bounded_slices(texts, _SLICE_BYTES)
        )

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode lists of ids to text in batches. Null lists decode to empty strings."""
        return (
            self._decode_slice(id_lists[rows])
            for rows in ragged.chunk_slices(ragged.list_lengths(id_lists), _SLICE_IDS)
        )

    def _scores(self, normal_ids: np.ndarray) -> np.ndarray:
        raw_scores = np.array(
            [self._model.get_score(piece_id) for piece_id in normal_ids.tolist()]
        )
        if np.array_equal(raw_scores, np.round(raw_scores)):
            weights = 1 / np.arange(1, len(raw_scores) + 1)
            raw_scores = np.log(weights / weights.sum())
        scores = np.zeros(self.n_pieces, np.int64)
        scores[normal_ids] = np.round(raw_scores * _SCORE_SCALE)
        return scores

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized bytes, the byte offsets of the words, and the index of each text's first word.

        Words are split at every position that no piece can span, so they stay short even in text without spaces.
        """
        if self._only_adds_space:
            data, text_offsets = to_space_prefixed_bytes(texts)
            is_empty = np.diff(text_offsets) == 1
            data = np.delete(data, text_offsets[:-1][is_empty])
            text_offsets = text_offsets - ragged.lengths_to_offsets(is_empty)
        else:
            normalized = [
                self._model.normalize(text or "").replace(SPACE_SIGN, " ")
                for text in texts.to_pylist()
            ]
            data, text_offsets = ragged.flatten_bytes(pa.array(normalized, pa.string()))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return data, offsets, np.searchsorted(offsets, text_offsets)

    def _segment_words(self, data: np.ndarray, offsets: np.ndarray) -> EncodedWords:
        """Return each word's best segmentation, with its score and score margin as metadata."""
        chunks = []
        for word_slice in ragged.chunk_slices(np.diff(offsets), _LATTICE_BYTES):
            bounds = offsets[word_slice.start : word_slice.stop + 1]
            lattice = Lattice(
                self._trie, data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            ids, lengths, margins = lattice.best_paths()
            chunks.append(
                (
                    ids,
                    lengths,
                    np.column_stack(
                        [np.diff(lattice.forward[bounds - bounds[0]]), margins]
                    ),
                )
            )
        return EncodedWords(*map(np.concatenate, zip(*chunks)))

    def _encode_slice(self, texts: pa.Array, n_best: int) -> pa.Array:
        data, offsets, first_words = self._words(texts)
        ids, lengths, metadata = self._cache.look_up(data, offsets[:-1], offsets[1:])
        id_offsets = ragged.lengths_to_offsets(lengths)
        scores = ragged.segment_sums(metadata[:, 0], first_words)

        # Every path passes through all word boundaries. The n best paths therefore differ from the best one only in
        # the n - 1 words with the smallest score margins, and the search can skip all other words.
        word_ranges = itertools.pairwise(first_words)
        candidates = [
            _smallest_k_indices(metadata[start:stop, 1], n_best - 1) + start
            for start, stop in word_ranges
        ]
        candidate_idx = np.concatenate(candidates)
        nodes = ragged.lengths_to_offsets(
            offsets[candidate_idx + 1] - offsets[candidate_idx]
        )
        candidate_bytes = data[
            ragged.concat_ranges(offsets[candidate_idx], np.diff(nodes))
        ]
        lattice = (
            Lattice(self._trie, candidate_bytes, nodes) if len(candidate_idx) else None
        )

        text_offsets = id_offsets[first_words]
        alternatives = []
        n_processed = 0
        for word_idx, score, text_start in zip(
            candidates, scores.tolist(), text_offsets.tolist()
        ):
            bounds = nodes[n_processed : n_processed + len(word_idx) + 1].tolist()
            id_ranges = zip(
                id_offsets[word_idx].tolist(), id_offsets[word_idx + 1].tolist()
            )
            best = [
                (start - text_start, ids[start:stop].tolist())
                for start, stop in id_ranges
            ]
            paths = lattice.paths(bounds[0], bounds[-1], n_best) if best else ()
            path_edits = (
                (loss, _compute_edits(path, bounds, best)) for loss, path in paths
            )
            scored_edits = (
                ((score - loss) / _SCORE_SCALE, edits)
                for loss, edits in path_edits
                if edits
            )
            alternatives.append(list(itertools.islice(scored_edits, n_best - 1)))
            n_processed += len(word_idx)
        id_lists = ragged.list_array(ids, text_offsets)
        columns = {
            "ids": id_lists,
            "score": scores / _SCORE_SCALE,
            "alternatives": pa.array(alternatives, _ALTERNATIVES_TYPE),
            "round_trip": pc.equal(self._decode_slice(id_lists), texts.fill_null("")),
        }
        return pa.record_batch(columns).to_struct_array()

    def _decode_slice(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.n_pieces), ids, self._unknown_id)
        data, piece_offsets = ragged.flatten_bytes(self._spellings.take(ids))
        text_bytes = data.tobytes()
        prefix = " " if self._adds_space else ""
        bounds = itertools.pairwise(
            piece_offsets[
                ragged.lengths_to_offsets(ragged.list_lengths(id_lists))
            ].tolist()
        )
        texts = [
            text_bytes[start:end].decode(errors="replace").removeprefix(prefix)
            for start, end in bounds
        ]
        return pa.array(texts, pa.string())


def _smallest_k_indices(margins: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest margins below ``NO_PATH``. Ties go to the lowest index."""
    if not k or not len(margins):
        return np.empty(0, np.int64)
    kth = min(k, len(margins)) - 1
    candidates = np.flatnonzero(
        margins <= min(np.partition(margins, kth)[kth], NO_PATH - 1)
    )
    return np.sort(candidates[np.argsort(margins[candidates], kind="stable")[:k]])


def _compute_edits(
    path: list[tuple[int, int]], bounds: list[int], best: list[tuple[int, list[int]]]
) -> list[tuple]:
    """Diff ``path`` against ``best``, which holds (token offset in the text, ids) for each word in ``bounds``."""
    ids_by_word = [[] for _ in best]
    for start, piece_id in path:
        ids_by_word[bisect.bisect_right(bounds, start) - 1].append(piece_id)
    return [
        (offset, len(old), new)
        for (offset, old), new in zip(best, ids_by_word)
        if old != new
    ]
