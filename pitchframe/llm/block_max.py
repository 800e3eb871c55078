"""Batched exact top-k inner product search using a block-max inverted index.

The cost of a long query is dominated by the few posting lists that cover a large fraction of rows.
These long lists are split into blocks of rows, and each list stores its maximum weight per block.
A search first scores the short lists, which gives a lower bound on the k-th best score. Within a
block, the long lists contribute at most the query weights times their block maxima, so blocks
whose upper bound is below that threshold are pruned (based on Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets

# Limits the size of the score matrix for one batch of queries.
_MAX_SCORES_PER_BATCH = 1 << 20
# Round scores so that floating-point summation order does not affect tie-breaking.
_SCORE_DECIMALS = 12
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index over sparse vectors with positive weights.

    ``postings`` and the parallel ``weights`` array store the short posting lists. ``long_lists``
    maps each term to its long-list id, or -1 for a short list. For each block, ``block_lists``
    holds the ids of the long lists present and ``block_weights`` their per-row weights. ``maxima``
    holds the maximum weights, indexed by long list and block.
    """

    block_size: int
    postings: RaggedArray
    weights: np.ndarray
    long_lists: np.ndarray
    block_lists: list[np.ndarray]
    block_weights: list[np.ndarray]
    maxima: np.ndarray

    @classmethod
    def build(
        cls,
        terms: RaggedArray,
        weights: np.ndarray,
        dimensions: int,
        block_size: int = 64,
        long_list_fraction: float = 1 / 16,
    ) -> BlockMaxIndex:
        """Index the rows of ``terms``. Bounds are tightest if similar rows are adjacent."""
        lengths = np.bincount(terms.values, minlength=dimensions)
        is_long = lengths > max(long_list_fraction * len(terms), 1)
        long_lists = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        rows = terms.row_numbers()
        list_ids = long_lists[terms.values]

        block_starts = range(0, max(len(terms), 1), block_size)
        block_lists = []
        block_weights = []
        maxima = np.zeros((is_long.sum(), len(block_starts)))
        for block, start in enumerate(block_starts):
            entries = np.arange(
                *terms.offsets[[start, min(start + block_size, len(terms))]]
            )
            entries = entries[list_ids[entries] >= 0]
            block_list_ids, inverse = np.unique(list_ids[entries], return_inverse=True)
            weight_matrix = np.zeros((len(block_list_ids), block_size))
            weight_matrix[inverse, rows[entries] - start] = weights[entries]
            maxima[block_list_ids, block] = weight_matrix.max(axis=1)
            block_lists.append(block_list_ids)
            block_weights.append(weight_matrix)

        short_entries = np.flatnonzero(list_ids < 0)
        short_entries = short_entries[
            np.argsort(terms.values[short_entries], kind="stable")
        ]
        postings = RaggedArray(
            rows[short_entries].astype(np.int32), lengths_to_offsets(lengths * ~is_long)
        )
        return cls(
            block_size,
            postings,
            weights[short_entries],
            long_lists,
            block_lists,
            block_weights,
            maxima,
        )

    def nearest(
        self, terms: RaggedArray, weights: np.ndarray, k: int
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return the top ``k`` rows that share a term with each query, and their scores.

        Results are sorted by descending score, with ties broken by the lower row index.
        """
        batch_size = max(
            1, _MAX_SCORES_PER_BATCH // (len(self.block_lists) * self.block_size)
        )
        results = []
        for query_ids in np.array_split(
            np.arange(len(terms)), len(terms) // batch_size + 1
        ):
            indices = terms.places(query_ids)
            batch_terms = indices.with_values(terms.values[indices.values])
            results.append(self._search(batch_terms, weights[indices.values], k))
        rows, scores = zip(*results)
        return RaggedArray.stack(rows), np.concatenate(scores)

    def _search(
        self, terms: RaggedArray, weights: np.ndarray, k: int
    ) -> tuple[RaggedArray, np.ndarray]:
        scores = self._short_list_scores(terms, weights)
        query_ids = terms.row_numbers()
        list_ids = self.long_lists[terms.values]
        query_weights = np.zeros((len(terms), len(self.maxima)))
        query_weights[query_ids[list_ids >= 0], list_ids[list_ids >= 0]] = weights[
            list_ids >= 0
        ]
        max_scores = scores.max(axis=2)
        upper_bounds = max_scores + query_weights @ self.maxima
        # Score the block with the highest upper bound first to raise the pruning threshold.
        is_top_block = np.arange(upper_bounds.shape[1]) == upper_bounds.argmax(
            axis=1, keepdims=True
        )
        self._open(is_top_block, query_weights, scores, max_scores)
        thresholds = np.maximum(
            _top_k_lower_bound(scores[is_top_block], k),
            _top_k_lower_bound(max_scores, k),
        )
        self._open(
            ~is_top_block & (upper_bounds >= thresholds),
            query_weights,
            scores,
            max_scores,
        )

        thresholds = np.maximum(thresholds, _top_k_lower_bound(max_scores, k))
        query_ids, blocks = np.nonzero(max_scores >= thresholds)
        pair_indices, row_offsets = np.nonzero(
            scores[query_ids, blocks] >= thresholds[query_ids]
        )
        query_ids = query_ids[pair_indices]
        blocks = blocks[pair_indices]
        candidate_scores = scores[query_ids, blocks, row_offsets].round(_SCORE_DECIMALS)
        order = np.lexsort((-candidate_scores, query_ids))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
        offsets = np.searchsorted(query_ids[top_k], np.arange(len(terms) + 1))
        return (
            RaggedArray((blocks * self.block_size + row_offsets)[top_k], offsets),
            candidate_scores[top_k],
        )

    def _short_list_scores(self, terms: RaggedArray, weights: np.ndarray) -> np.ndarray:
        """Return short-list scores indexed by query, block and row.

        Queries are scored one at a time so that their postings fit in the CPU cache.
        """
        num_blocks = len(self.block_lists)
        scores = np.empty((len(terms), num_blocks * self.block_size))
        for query_scores, query_terms, query_weights in zip(
            scores, terms, terms.with_values(weights)
        ):
            indices = self.postings.places(query_terms)
            products = self.weights.take(indices.values) * np.repeat(
                query_weights, indices.lengths
            )
            query_scores[:] = np.bincount(
                self.postings.values.take(indices.values), products, len(query_scores)
            )
        return scores.reshape(len(terms), num_blocks, self.block_size)

    def _open(
        self,
        mask: np.ndarray,
        query_weights: np.ndarray,
        scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> None:
        """Add long-list scores in place for the (query, block) pairs selected by ``mask``."""
        for block in np.flatnonzero(mask.any(axis=0)):
            query_ids = np.flatnonzero(mask[:, block])
            selected_weights = query_weights[query_ids].take(
                self.block_lists[block], axis=1
            )
            total_scores = (
                scores[query_ids, block] + selected_weights @ self.block_weights[block]
            )
            scores[query_ids, block], max_scores[query_ids, block] = (
                total_scores,
                total_scores.max(axis=1),
            )


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a positive lower bound on each query's top-k scores, given a subset of its scores."""
    has_k_scores = k <= scores.shape[1]
    kth_score = (
        np.sort(scores, axis=1)[:, [-k]] if has_k_scores else np.zeros((len(scores), 1))
    )
    return np.maximum(kth_score - _SCORE_TOLERANCE, np.finfo(float).tiny)
