"""Vectorized tokenization and word hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from pitchframe.llm.ragged import RaggedArray, ragged_arange

# The constants of the SplitMix64 generator: its increment and its two multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def classify_characters(utf8: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return each byte's character class, calling ``classify`` once per distinct character."""
    ascii_classes = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(utf8).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(utf8 >= 0x80)
    code_points = np.frombuffer(
        utf8[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    indices, distinct = pd.factorize(code_points)
    non_ascii_classes = np.array(
        [classify(chr(code_point)) for code_point in distinct], np.uint8
    )
    classes[non_ascii] = np.repeat(
        non_ascii_classes[indices],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def find_word_spans(
    texts: RaggedArray, in_word: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets, grouped by text, and the lengths of runs of ``in_word`` bytes."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, texts.offsets)), ends - starts


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_indices = ragged_arange(np.zeros_like(starts), (lengths + 7) >> 3)
    span_indices = chunk_indices.row_numbers()
    remaining = lengths[span_indices] - 8 * chunk_indices.values
    chunks = (
        windows[starts[span_indices] + 8 * chunk_indices.values]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(mix64(chunks + remaining.view(np.uint64) * _GOLDEN_GAMMA))
    return np.diff(prefix_sums[chunk_indices.offsets[1:] - 1], prepend=np.uint64(0))


def shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Return the hashes of each text's ``width``-word shingles, in order and with duplicates.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle, and a text without words yields none.
    """
    utf8 = RaggedArray.of_bytes(texts)
    data = np.frombuffer(utf8.values.tobytes().lower(), np.uint8)
    words, lengths = find_word_spans(
        utf8, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    # Zero-pad each text so that its shingles do not extend into the next one.
    padding = width - 1
    hashes = span_hashes(data, words.values, lengths)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(max(len(hashes) - padding, 0), np.uint64)
    for offset in range(width):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
    counts = np.maximum(words.lengths - padding, words.lengths > 0)
    shingle_starts = ragged_arange(
        words.offsets[:-1] + padding * np.arange(len(words)), counts
    )
    return shingle_starts.with_values(mix64(rolling_hashes[shingle_starts.values]))
