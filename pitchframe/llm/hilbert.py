"""Map documents to Hilbert curve keys, so that documents with nearby keys tend to share tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitchframe.llm.ragged import RaggedArray
from pitchframe.llm.words import mix64

MAX_KEY_BITS = 40


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell. ``cells`` has one row of coordinates per cell.

    Uses Skilling's method ("Programming the Hilbert curve", 2004), vectorized over all rows.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code: decode by XORing each with the previous key bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a grid of ``dimensions`` axes with ``2 ** bits`` cells each.

    Each document is a vector of token counts hashed into ``features`` buckets. The vector is
    square-root scaled, L2-normalized and projected onto random axes that depend only on ``seed``.
    """

    dimensions: int = 5
    bits: int = 8
    features: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits <= MAX_KEY_BITS:
            raise ValueError(
                f"dimensions times bits must lie between 1 and {MAX_KEY_BITS}"
            )

    def keys(self, token_ids: RaggedArray) -> np.ndarray:
        """Return each document's Hilbert index. Documents with no tokens map to the grid centre."""
        vocab_ids = np.arange(token_ids.values.max(initial=0) + 1, dtype=np.uint64)
        buckets = (mix64(vocab_ids) % self.features).astype(np.int32)
        flat_indices = (
            token_ids.row_numbers() * self.features + buckets[token_ids.values]
        )
        counts = np.bincount(flat_indices, minlength=len(token_ids) * self.features)
        frequencies = (
            counts.reshape(-1, self.features)
            / np.maximum(token_ids.lengths, 1)[:, None]
        )
        axes = np.random.default_rng(self.seed).standard_normal(
            (self.features, self.dimensions)
        )
        # Projections of unit vectors are standard normal, so a logistic approximation of the
        # normal CDF makes them roughly uniform on (0, 1).
        coords = 1 / (
            1 + np.exp(-1.702 * np.einsum("df,fa->da", np.sqrt(frequencies), axes))
        )
        grid_size = 1 << self.bits
        return hilbert_keys(np.minimum(coords * grid_size, grid_size - 1), self.bits)
