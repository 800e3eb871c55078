"""Subword segmentation lattices with Viterbi and N-best decoding.

A forward Viterbi pass, vectorized over a batch of words, computes the best score for reaching each
node. A backward A* search uses these scores as an exact heuristic, so it yields complete paths in
descending score order (Soong and Huang, "A tree-trellis based fast search for finding the N-best
sentence hypotheses", 1991).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd

from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets

_CODE_POINT_BITS = 21
_SENTINEL_CODE_POINT = (1 << _CODE_POINT_BITS) - 1


@dataclass(frozen=True)
class PieceTrie:
    """A trie of vocabulary pieces, with scores indexed by piece id.

    ``steps[n]`` encodes the transition into node ``n + 1`` as a parent node and a code point.
    The last two ids are reserved for an out-of-vocabulary character and a missing edge.
    """

    steps: pd.Index
    piece_at: np.ndarray
    scores: np.ndarray
    longest: int

    @classmethod
    def build(
        cls, piece_ids: Mapping[str, int], scores: np.ndarray, fallback_score: float
    ) -> PieceTrie:
        """Build a trie from the pieces in ``piece_ids``."""
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in piece_ids:
            node = 0
            for character in piece:
                node = transitions.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(transitions) + 1
                )
            terminal_nodes.append(node)
        no_edge_id = len(scores) + 1
        piece_at = np.full(
            len(transitions) + 1, no_edge_id, np.min_scalar_type(no_edge_id)
        )
        piece_at[terminal_nodes] = list(piece_ids.values())
        # Quantize scores so that sums are exact and path scores do not depend on summation order.
        scores = np.round(np.append(scores, [fallback_score, -np.inf]) * 2**20) / 2**20
        return cls(
            pd.Index(list(transitions)), piece_at, scores, max(map(len, piece_ids))
        )

    @property
    def fallback(self) -> int:
        """The piece id used for an out-of-vocabulary character."""
        return len(self.scores) - 2


class Lattice:
    """Lattices for non-empty words given as code points. A word of length n has n + 1 nodes."""

    def __init__(self, words: RaggedArray, trie: PieceTrie) -> None:
        self._trie = trie
        node_offsets = lengths_to_offsets(words.lengths + 1)
        self._starts = node_offsets[:-1]
        self._ends = node_offsets[1:] - 1
        self._characters = np.insert(words.values, words.offsets, _SENTINEL_CODE_POINT)
        self._edges = self._find_edges()
        self._forward = np.zeros(len(self._characters))
        self._best_length = np.zeros(len(self._characters), np.int16)
        self.margins = self._viterbi(words.lengths)[self._ends]

    def _find_edges(self) -> np.ndarray:
        """Build a matrix where ``[node, n]`` is the piece of length ``n + 1`` ending at ``node``."""
        trie = self._trie
        edges = np.full((len(self._characters), trie.longest), trie.piece_at[0])
        positions = np.arange(len(self._characters))
        state = np.zeros_like(positions)
        for column in range(trie.longest):
            state = (
                trie.steps.get_indexer(
                    state << _CODE_POINT_BITS | self._characters[positions]
                )
                + 1
            )
            active = np.flatnonzero(state)
            positions = positions[active]
            state = state[active]
            edges[positions, column] = trie.piece_at[state]
            positions += 1
        is_unknown = (edges[:, 0] > trie.fallback) & (
            self._characters != _SENTINEL_CODE_POINT
        )
        edges[is_unknown, 0] = trie.fallback
        return edges

    def _viterbi(self, lengths: np.ndarray) -> np.ndarray:
        """Compute the forward scores and return each node's margin over its second-best path."""
        margins = np.full(len(self._characters), np.inf)
        length_order = np.argsort(lengths, kind="stable")
        starts = self._starts[length_order]
        lengths = lengths[length_order]
        for depth in range(1, lengths.max(initial=0) + 1):
            nodes = starts[np.searchsorted(lengths, depth) :] + depth
            spans = np.arange(1, min(depth, self._trie.longest) + 1)
            candidate_scores = self._trie.scores[self._edges[nodes, : len(spans)]]
            candidate_scores += self._forward[nodes[:, None] - spans]
            rows = np.arange(len(nodes))
            best = candidate_scores.argmax(axis=1)
            self._forward[nodes] = best_scores = candidate_scores[rows, best]
            self._best_length[nodes] = spans[best]
            candidate_scores[rows, best] = -np.inf
            local_margins = (
                best_scores - candidate_scores[rows, candidate_scores.argmax(axis=1)]
            )
            margins[nodes] = np.minimum(local_margins, margins[nodes - spans[best]])
        return margins

    def best_paths(self) -> tuple[RaggedArray, np.ndarray]:
        """Return the pieces on each word's best path and the last character of each piece."""
        on_path = np.zeros(len(self._characters), bool)
        positions = self._ends
        while len(positions):
            on_path[positions] = True
            positions = positions - self._best_length[positions]
            positions = positions[self._best_length[positions] > 0]
        nodes = np.flatnonzero(on_path)
        pieces = self._edges[nodes, self._best_length[nodes] - 1]
        offsets = np.append(np.searchsorted(nodes, self._starts), len(nodes))
        return RaggedArray(pieces, offsets), self._characters[nodes]

    def paths(self, word_index: int) -> Iterator[tuple[float, list[tuple[int, int]]]]:
        """Yield all paths of a word by backward A* search, starting with the ``best_paths`` result.

        Each item is the score gap to the best path and a list of (piece, last character) pairs.
        """
        nodes = slice(self._starts[word_index], self._ends[word_index] + 1)
        forward = self._forward[nodes].tolist()
        characters = self._characters[nodes].tolist()
        edges = self._edges[nodes]
        ends, columns = np.nonzero(edges <= self._trie.fallback)
        pieces = edges[ends, columns]
        incoming_edges = [[] for _ in forward]
        edge_arrays = (ends, ends - columns - 1, pieces, self._trie.scores[pieces])
        for end, start, piece, score in zip(
            *(values.tolist() for values in edge_arrays)
        ):
            incoming_edges[end].append(
                (forward[end] - forward[start] - score, start, piece)
            )

        # Break ties in LIFO order, so one tied path is completed before others are expanded.
        tie_breaker = count(0, -1)
        frontier = [(0.0, next(tie_breaker), len(forward) - 1, None)]
        while frontier:
            cost, _, node, suffix = heapq.heappop(frontier)
            for edge_cost, start, piece in reversed(incoming_edges[node]):
                step = ((piece, characters[node]), suffix)
                heapq.heappush(
                    frontier, (cost + edge_cost, next(tie_breaker), start, step)
                )
            if node == 0:
                path = []
                while suffix:
                    step, suffix = suffix
                    path.append(step)
                yield cost, path
