"""Batched suffix array construction and maximal repeat detection.

Suffixes are sorted by prefix doubling, re-sorting only those that are still tied (Larsson
and Sadakane, "Faster suffix sorting", 2007). A run of adjacent suffixes with a common prefix is an
LCP interval, and that prefix is a maximal repeat unless the same symbol precedes all of them
(Abouelhoda et al., "Replacing suffix trees with enhanced suffix arrays", 2004).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from pitchframe.llm.ragged import RaggedArray, run_start_mask


class Repeats(NamedTuple):
    """Maximal repeats as LCP intervals: ``order[first:end]`` gives each one's start positions."""

    first: np.ndarray
    end: np.ndarray
    length: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """The suffix arrays of all rows of ``sequences``, concatenated in ``order``.

    A suffix is identified by its start index in ``sequences.values`` and ends with its row.
    ``lcp[j]`` is the length of the longest common prefix of suffixes ``order[j - 1]`` and
    ``order[j]``. It is 0 at the start of each row, and a sentinel 0 follows the last row.
    """

    sequences: RaggedArray
    order: np.ndarray
    lcp: np.ndarray

    @classmethod
    def build(cls, sequences: RaggedArray) -> SuffixArray:
        """Build the suffix and LCP arrays. Symbols must be integers in [0, 2 ** 31)."""
        count = len(sequences.values)
        row_ends = np.repeat(sequences.offsets[1:], sequences.lengths)
        order, tied = np.arange(count), np.arange(count)
        keys = sequences.row_numbers() << 32 | sequences.values
        # The extra trailing entry is a sentinel for all empty suffixes.
        rank, ranks = np.zeros(count + 1, np.int32), []
        while len(tied):
            sort_indices = np.argsort(keys)
            order[tied] = suffixes = order[tied][sort_indices]
            is_run_start = run_start_mask(keys[sort_indices])
            rank[suffixes] = np.maximum.accumulate(tied * is_run_start) + 1
            ranks.append(rank.copy())
            is_singleton = is_run_start & np.append(is_run_start[1:], True)
            tied = tied[~is_singleton]
            suffixes = suffixes[~is_singleton]
            next_positions = suffixes + (1 << len(ranks) - 1)
            next_positions[next_positions >= row_ends[suffixes]] = count
            keys = rank[suffixes].astype(np.int64) << 32 | rank[next_positions]
        return cls(sequences, order, _build_lcp_array(order, row_ends, ranks))

    def maximal_repeats(self, min_length: int) -> Repeats:
        """Find repeats of at least ``min_length`` symbols that cannot be extended on either side."""
        candidates = np.flatnonzero(self.lcp >= min_length)
        # Search only the runs with LCP >= min_length, separated by zeros.
        positions = np.arange(len(candidates)) + np.cumsum(
            np.diff(candidates, prepend=-2) > 1
        )
        compact_lcp = np.zeros(positions.max(initial=0) + 2, np.int32)
        compact_lcp[positions] = self.lcp[candidates]
        start = candidates - _distance_to_next_smaller(
            compact_lcp[::-1], len(compact_lcp) - 1 - positions
        )
        end = candidates + _distance_to_next_smaller(compact_lcp, positions)
        _, unique_indices = np.unique(start << 32 | end, return_index=True)
        start = start[unique_indices]
        end = end[unique_indices]
        length = self.lcp[candidates[unique_indices]]

        previous_symbols = np.append(-1, self.sequences.values)
        previous_symbols[self.sequences.offsets] = -1
        run_ids = np.cumsum(run_start_mask(previous_symbols[self.order]))
        is_left_maximal = run_ids[end - 1] > run_ids[start]
        return Repeats(
            start[is_left_maximal], end[is_left_maximal], length[is_left_maximal]
        )

    def covered(self, repeats: Repeats) -> np.ndarray:
        """Return a mask of the symbols covered by any occurrence of the ``repeats``."""
        count = len(self.order)
        indices = np.flatnonzero(
            _interval_coverage_mask(repeats.first, repeats.end, count)
        )
        start, end = np.searchsorted(indices, (repeats.first, repeats.end))
        # Intervals nest, so enumerating all occurrences could take quadratic time. Only the longest
        # repeat starting at each position matters.
        lengths = _max_over_intervals(start, end, repeats.length, len(indices))
        return _interval_coverage_mask(
            self.order[indices], self.order[indices] + lengths, count
        )


def _build_lcp_array(
    order: np.ndarray, row_ends: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Build the LCP array. Suffixes have equal ``ranks[k]`` if their first ``2 ** k`` symbols match."""
    count = len(order)
    lcp = np.zeros(count + 1, np.int64)
    matches_by_level = [np.arange(1, count)]
    for level, rank in enumerate(ranks):
        indices = matches_by_level[-1]
        matches_by_level.append(
            indices[rank[order[indices - 1]] == rank[order[indices]]]
        )
        lcp[matches_by_level[-1]] = 1 << level
    for level in reversed(range(len(ranks) - 1)):
        indices = matches_by_level[level + 2]
        left, right = (order[side] + lcp[indices] for side in (indices - 1, indices))
        in_bounds = np.maximum(left, right) < row_ends[order[indices]]
        lcp[indices[in_bounds & (ranks[level][left] == ranks[level][right])]] += (
            1 << level
        )
    return lcp


def _distance_to_next_smaller(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each position's distance to the next smaller value. ``values`` must end in a sentinel 0."""
    sparse_table = [values]
    while sparse_table[-1].any():
        width = 1 << len(sparse_table) - 1
        sparse_table.append(
            np.minimum(sparse_table[-1], np.roll(sparse_table[-1], -width))
        )
    next_positions = positions.copy()
    for level in reversed(range(len(sparse_table))):
        next_positions[sparse_table[level][next_positions] >= values[positions]] += (
            1 << level
        )
    return next_positions - positions


def _max_over_intervals(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum of ``values`` over the intervals containing it."""
    levels = np.frexp(ends - starts)[1] - 1
    max_values = np.zeros(size, np.int64)
    # Cover each interval with two overlapping power-of-two blocks, then propagate each block's
    # maximum to its halves.
    for level in range(levels.max(initial=-1), -1, -1):
        width, level_mask = 1 << level, levels == level
        max_values[width:] = np.maximum(max_values[width:], max_values[:-width])
        for block_starts in (starts[level_mask], ends[level_mask] - width):
            np.maximum.at(max_values, block_starts, values[level_mask])
    return max_values


def _interval_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
