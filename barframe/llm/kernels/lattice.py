"""Segmentation lattice over UTF-8 bytes, with best-path and n-best search.

Nodes are byte positions, and each occurrence of a piece is an edge. A forward Viterbi pass computes the best path
score up to every node. A backward A* search then uses these scores as an exact heuristic, so it yields complete
paths in descending score order (Soong and Huang, 1991; Nagata, 1994).

Scores are integers so that ties between paths are exact.
"""

import heapq
import itertools
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from barframe.llm.kernels import ragged

# Sentinel piece id for edges that emit no token: the continuation bytes of an unknown character.
NO_PIECE = -1

# Sentinel score margin for a word that has only one segmentation.
NO_PATH = 1 << 60


class PieceTrie:
    """Vectorized trie that matches vocabulary pieces at every position of a text.

    ``pieces`` maps UTF-8 bytes to an id, and ``scores`` is indexed by id. An out-of-vocabulary character is
    encoded byte by byte with ``fallback_ids``, for a total score of ``fallback_score``.
    """

    def __init__(
        self,
        pieces: dict[bytes, int],
        scores: np.ndarray,
        fallback_ids: np.ndarray,
        fallback_score: int,
    ) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)} | {b""}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Index s - 1 holds the transition into state s, encoded as 256 * previous state + input byte.
        self._moves = pd.Index(
            [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]],
            dtype=np.int64,
        )
        self._piece_at = np.array(
            [pieces.get(prefix, NO_PIECE) for prefix in prefixes], np.int32
        )
        self._scores = scores
        self._fallback_ids = fallback_ids
        self._fallback_score = fallback_score

    def edges(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each edge's start, end, piece id and score. An edge from byte ``i`` ends by ``limits[i]``."""
        is_lead = np.append((data & 0xC0) != 0x80, True)
        in_vocab = np.zeros(len(data), bool)
        start = np.flatnonzero(is_lead[:-1])
        state = np.zeros(len(start), np.int64)
        batches = []
        for length in itertools.count(1):
            state = self._moves.get_indexer(256 * state + data[start + length - 1]) + 1
            piece = self._piece_at[state]
            matched = np.flatnonzero(piece != NO_PIECE)
            batches.append(
                (
                    start[matched],
                    start[matched] + length,
                    piece[matched],
                    self._scores[piece[matched]],
                )
            )
            is_active = (state > 0) & (start + length < limits[start])
            start, state = start[is_active], state[is_active]
            if not len(start):
                break

        char_idx = np.cumsum(is_lead) - 1
        for starts, ends, _, _ in batches[:4]:
            in_vocab[char_idx[starts[char_idx[ends] - char_idx[starts] == 1]]] = True
        oov_idx = np.flatnonzero(~in_vocab[char_idx[:-1]])
        batches.append(
            (
                oov_idx,
                oov_idx + 1,
                self._fallback_ids[data[oov_idx]],
                self._fallback_score * is_lead[oov_idx],
            )
        )
        return tuple(np.concatenate(column[::-1]) for column in zip(*batches))


class Lattice:
    """Segmentation lattice for consecutive words, given as bytes and ``offsets``. No edge crosses a word boundary.

    ``forward`` holds the best path score from node 0 to each node.
    """

    def __init__(self, trie: PieceTrie, data: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        lengths = np.diff(offsets)
        edges = trie.edges(data, np.repeat(offsets[1:], lengths))
        end_order = np.argsort(edges[1], kind="stable")
        self._begin, self._end, self._piece, self._score = (
            column[end_order] for column in edges
        )
        # The incoming edges of node n are in the range [_into[n], _into[n + 1]).
        self._into = ragged.lengths_to_offsets(
            np.bincount(self._end, minlength=len(data) + 1)
        )
        self.forward = self._viterbi(np.repeat(offsets[:-1], lengths)[self._begin])
        self.forward[1:] += np.repeat(
            ragged.lengths_to_offsets(self.forward[offsets[1:]])[:-1], lengths
        )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best path's ids, the id count per word, and each word's score margin over its second-best path."""
        loss = self.forward[self._end] - self.forward[self._begin] - self._score
        optimal_edges = np.flatnonzero(loss == 0)
        selected_edges = optimal_edges[np.diff(self._end[optimal_edges], prepend=0) > 0]
        loss[selected_edges] = NO_PATH

        # best_edge, alt_loss and on_path store node n at index n - 1, the position of the preceding byte.
        n_bytes = self._offsets[-1]
        end_nodes = self._end[selected_edges]
        best_edge = np.zeros(n_bytes, np.int64)
        alt_loss = np.zeros(n_bytes, np.int64)
        on_path = np.zeros(n_bytes, bool)
        best_edge[end_nodes - 1] = selected_edges
        alt_loss[end_nodes - 1] = np.minimum.reduceat(loss, self._into[end_nodes])
        nodes = self._offsets[1:]
        word_starts = self._offsets[:-1]
        while len(nodes):
            on_path[nodes - 1] = True
            nodes = self._begin[best_edge[nodes - 1]]
            nodes, word_starts = (
                nodes[nodes > word_starts],
                word_starts[nodes > word_starts],
            )
        margins = np.minimum.reduceat(
            np.where(on_path, alt_loss, NO_PATH), self._offsets[:-1]
        )
        emits_id = on_path & (self._piece[best_edge] != NO_PIECE)
        return (
            self._piece[best_edge[emits_id]],
            ragged.segment_sums(emits_id, self._offsets),
            margins,
        )

    def paths(
        self, first_node: int, last_node: int, n_best: int
    ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield the ``n_best`` paths between two word boundaries as (score loss vs. the best, [(start, id), ...]).

        Ties go to the hypothesis closest to ``first_node``, so they never widen the search.
        The heuristic is exact, so the queue can safely be pruned to the top ``n_best`` hypotheses.
        """
        edge_offsets, starts, pieces, scores, forward = self._views
        best_score = forward[last_node]
        tiebreaker = itertools.count()
        heap = [(0, last_node, next(tiebreaker), 0, None)]
        while heap and n_best:
            loss, node, _, backward_score, suffix = heapq.heappop(heap)
            if node == first_node:
                path = []
                while suffix:
                    edge, suffix = suffix
                    if pieces[edge] != NO_PIECE:
                        path.append((starts[edge], pieces[edge]))
                yield loss, path
                n_best -= 1
                continue
            for edge in range(edge_offsets[node], edge_offsets[node + 1]):
                start = starts[edge]
                extended_score = backward_score + scores[edge]
                loss = best_score - forward[start] - extended_score
                heapq.heappush(
                    heap,
                    (loss, start, next(tiebreaker), extended_score, (edge, suffix)),
                )
            if len(heap) > 16 * n_best:
                heap = heapq.nsmallest(n_best, heap)

    @cached_property
    def _views(self) -> list[memoryview]:
        return [
            memoryview(array)
            for array in (
                self._into,
                self._begin,
                self._piece,
                self._score,
                self.forward,
            )
        ]

    def _viterbi(self, word_starts: np.ndarray) -> np.ndarray:
        """Compute each node's best score from the start of its word, advancing all words one byte per step."""
        depth = self._end - word_starts
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        # A word's first node is also the previous word's last, so its outgoing edges read node 0 (score 0) instead.
        source = np.where(self._begin == word_starts, 0, self._begin)[order]
        target = self._end[order]
        score = self._score[order]
        best_scores = np.full(self._offsets[-1] + 1, -NO_PATH)
        best_scores[0] = 0
        for start, stop in itertools.pairwise(np.cumsum(np.bincount(depth)).tolist()):
            np.maximum.at(
                best_scores,
                target[start:stop],
                best_scores[source[start:stop]] + score[start:stop],
            )
        return best_scores
