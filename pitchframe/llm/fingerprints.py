"""Document fingerprints based on polynomial prefix hashes.

Modular prefix sums are built in one pass over a text. Any span can then be hashed in constant time,
which allows comparing arbitrary spans and finding the longest match of two texts by binary search.
Positions (0-based) and lengths are in code points. Hashes are 62-bit and not cryptographic.

All functions operate row by row on whole texts, without a shuffle. Null text is treated as empty.
Ids are not used, so duplicate rows get identical results. Empty input returns no rows.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from pitchframe.llm.batches import make_batch_udf, make_struct_array, whole_text
from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets, ragged_arange

# Two primes below 2 ** 31, each with a primitive root as its base.
_PRIMES_AND_BASES = ((2_147_483_647, 950_706_376), (2_147_483_629, 1_583_458_089))
# This many (code point * power) terms can be summed without overflowing 64 bits.
_BLOCK_SIZE = 1024
# The lengths at which a fingerprint records hashes: 1 to 8, then four per doubling.
_CHECKPOINT_LENGTHS = (
    1,
    2,
    3,
    *(step << shift for shift in range(29) for step in (4, 5, 6, 7)),
)


class _PrefixArray:
    """Prefix sums of ``symbol[i] * base ** i`` modulo a prime.

    Storing within-block and whole-block sums separately avoids a modulo operation per symbol.
    """

    def __init__(self, symbols: np.ndarray, prime: int, base: int) -> None:
        blocks = symbols.reshape(-1, _BLOCK_SIZE)
        self._prime = prime
        self._inside = np.zeros((len(blocks), _BLOCK_SIZE + 1), np.int64)
        np.multiply(blocks, self._powers(base, _BLOCK_SIZE), out=self._inside[:, 1:])
        np.cumsum(self._inside, axis=1, out=self._inside)
        self._block_powers = self._powers(pow(base, _BLOCK_SIZE, prime), len(blocks))
        self._before = lengths_to_offsets(
            self._inside[:, -1] % prime * self._block_powers % prime
        )
        self._inverse_inside = self._powers(pow(base, -1, prime), _BLOCK_SIZE)
        self._inverse_blocks = self._powers(pow(base, -_BLOCK_SIZE, prime), len(blocks))

    def span(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of each span, normalized to start at exponent 0."""
        block, offset = np.divmod(starts, _BLOCK_SIZE)
        inverse = (
            self._inverse_blocks[block] * self._inverse_inside[offset] % self._prime
        )
        difference = (
            self._prefix(starts + lengths) - self._prefix(starts)
        ) % self._prime
        return difference * inverse % self._prime

    def _prefix(self, lengths: np.ndarray) -> np.ndarray:
        block, offset = np.divmod(lengths, _BLOCK_SIZE)
        partial_sum = self._inside[block, offset] % self._prime
        return self._before[block] + partial_sum * self._block_powers[block]

    def _powers(self, base: int, count: int) -> np.ndarray:
        powers = np.ones(1, np.int64)
        while len(powers) < count:
            powers = np.append(
                powers, powers * pow(base, len(powers), self._prime) % self._prime
            )
        return powers[:count]


class PrefixHashes:
    """Prefix hash arrays for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
        self._origins = lengths_to_offsets(self.lengths)
        utf32 = (
            RaggedArray.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32, np.int32)
        symbols = np.zeros(
            (len(code_points) // _BLOCK_SIZE + 1) * _BLOCK_SIZE, np.int32
        )
        # Add 1 so that no symbol is 0; otherwise a trailing NUL would not change the hash.
        np.add(code_points, 1, out=symbols[: len(code_points)])
        self._arrays = [
            _PrefixArray(symbols, prime, base) for prime, base in _PRIMES_AND_BASES
        ]

    def span(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> np.ndarray:
        """Hash spans of the texts indexed by ``rows``. The spans must be in bounds."""
        high, low = (
            array.span(self._origins[rows] + starts, lengths) for array in self._arrays
        )
        return high << 31 | low

    def common_ends(self, other: PrefixHashes) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest common prefix and suffix lengths with ``other``, row by row."""
        rows = np.arange(len(self.lengths))

        def prefixes_match(lengths: np.ndarray) -> np.ndarray:
            return self.span(rows, 0, lengths) == other.span(rows, 0, lengths)

        def suffixes_match(lengths: np.ndarray) -> np.ndarray:
            left, right = (
                h.span(rows, h.lengths - lengths, lengths) for h in (self, other)
            )
            return left == right

        max_lengths = np.minimum(self.lengths, other.lengths)
        return _search_longest_match(
            prefixes_match, max_lengths
        ), _search_longest_match(suffixes_match, max_lengths)

    def fingerprints(self) -> list[str]:
        """Return the ``fingerprint`` of each text."""
        sizes = self.lengths
        checkpoints = ragged_arange(
            np.zeros_like(sizes),
            np.searchsorted(_CHECKPOINT_LENGTHS, sizes, side="right"),
        )
        rows = checkpoints.row_numbers()
        lengths = np.take(_CHECKPOINT_LENGTHS, checkpoints.values)
        affix_hashes = self.span(rows, 0, lengths), self.span(
            rows, sizes[rows] - lengths, lengths
        )
        checkpoint_hashes = checkpoints.with_values(
            np.column_stack(affix_hashes).astype("<u4")
        )
        full_hashes = self.span(np.arange(len(sizes)), 0, sizes)
        return [
            f"{size}:{full_hash:016x}:{base64.b64encode(hashes.tobytes()).decode()}"
            for size, full_hash, hashes in zip(
                sizes.tolist(), full_hashes.tolist(), checkpoint_hashes
            )
        ]


def _search_longest_match(
    spans_match: Callable[[np.ndarray], np.ndarray], upper_bound: np.ndarray
) -> np.ndarray:
    """Find the maximum lengths for which ``spans_match`` holds, using a vectorized binary search."""
    lower_bound = np.zeros_like(upper_bound)
    while (lower_bound < upper_bound).any():
        mid = (lower_bound + upper_bound + 1) // 2
        is_match = spans_match(mid)
        lower_bound = np.where(is_match, mid, lower_bound)
        upper_bound = np.where(is_match, upper_bound, mid - 1)
    return lower_bound


def span_hashes(
    text: Column | str, starts: Column | str, lengths: Column | str
) -> Column:
    """Hash the spans given by ``starts`` and ``lengths``. Equal spans hash equally across texts.

    Returns one hash per start. The hash is null if the span is out of bounds, or if its start or
    length is null or missing.
    """

    def hash_spans(texts: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts)
        spans, sizes = _align_arrays(starts, lengths)
        rows = spans.row_numbers()
        in_bounds = (
            (spans.values >= 0)
            & (sizes >= 0)
            & (sizes <= hashes.lengths[rows] - spans.values)
        )
        return _lists(
            spans,
            hashes.span(rows, spans.values * in_bounds, sizes * in_bounds),
            in_bounds,
        )

    return make_batch_udf(hash_spans, "array<bigint>")(
        whole_text(text), starts, lengths
    )


def longest_common_extensions(
    text: Column | str,
    other: Column | str,
    starts: Column | str,
    other_starts: Column | str,
) -> Column:
    """Return the length in code points of the texts' longest match at each pair of starts.

    Each pair takes logarithmic time. The result is null if either start is null, missing or out of
    bounds.
    """

    def compute_extensions(texts, other_texts, starts, other_starts) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        pairs, right_starts = _align_arrays(starts, other_starts)
        rows = pairs.row_numbers()
        max_lengths = np.minimum(
            left.lengths[rows] - pairs.values, right.lengths[rows] - right_starts
        )
        in_bounds = (pairs.values >= 0) & (right_starts >= 0) & (max_lengths >= 0)
        left_starts, right_starts = pairs.values * in_bounds, right_starts * in_bounds

        def spans_match(lengths: np.ndarray) -> np.ndarray:
            return left.span(rows, left_starts, lengths) == right.span(
                rows, right_starts, lengths
            )

        return _lists(
            pairs,
            _search_longest_match(spans_match, max_lengths * in_bounds),
            in_bounds,
        )

    extensions_udf = make_batch_udf(compute_extensions, "array<bigint>")
    return extensions_udf(whole_text(text), whole_text(other), starts, other_starts)


def _align_arrays(
    first_lists: pa.Array, second_lists: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Align ``second_lists`` element-wise to ``first_lists``, filling missing values with -1."""
    first = RaggedArray.of_lists(first_lists, missing=-1)
    second = RaggedArray.of_lists(second_lists, missing=-1)
    indices = ragged_arange(second.offsets[:-1], first.lengths).values
    indices[indices >= second.offsets[1:][first.row_numbers()]] = -1
    return first, np.append(second.values, -1)[indices]


def _lists(shape: RaggedArray, values: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    offsets = pa.array(shape.offsets, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(values, mask=~is_valid))


def fingerprint(text: Column | str) -> Column:
    """Return a string that identifies a text and can be compared with ``fingerprint_similarity``.

    The format is ``length:hash:checkpoints``. The hash covers the whole text. The checkpoints are
    32-bit truncated hashes of the first and last 1, 2, ... 8, 10, 12, 14, 16, 20, ... code points,
    so the fingerprint grows logarithmically with the text length.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(PrefixHashes(texts).fingerprints())

    return make_batch_udf(fingerprint_texts, "string")(whole_text(text))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is the fraction of the longer text covered by the common prefix and suffix. Each is
    rounded down to a checkpoint length, which loses less than 20%. Only identical texts score 1.
    """

    def compare(first_batch: pa.Array, second_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_similarity, first_batch.to_pylist(), second_batch.to_pylist()),
            pa.float64(),
        )

    return make_batch_udf(compare, "double")(first, second)


def _compute_similarity(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    (size, _, hashes), (other_size, _, other_hashes) = first.split(":"), second.split(
        ":"
    )
    left, right = (
        memoryview(base64.b64decode(encoded)).cast("I")
        for encoded in (hashes, other_hashes)
    )
    checkpoints = range(min(len(left), len(right)) // 2)
    common_length = 0
    for side in (0, 1):
        n_matches = bisect_left(
            checkpoints, True, key=lambda i: left[2 * i + side] != right[2 * i + side]
        )
        common_length += _CHECKPOINT_LENGTHS[n_matches - 1] if n_matches else 0
    shorter, longer = sorted((int(size), int(other_size)))
    return min(common_length, shorter) / longer


def comparison(text: Column | str, **others: Column | str) -> Column:
    """Return a struct with the text's ``fingerprint`` and one field per name in ``others``.

    Each field holds the other text's ``fingerprint``, the similarity score (``likeness``) and the
    exact ``common_prefix`` and ``common_suffix`` lengths. Prefix arrays are built once per text.
    """
    names = list(others)

    def compare_texts(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes(texts)
        fingerprints = hashes.fingerprints()

        def compare_with(other: PrefixHashes) -> pa.Array:
            other_fingerprints, (prefix, suffix) = (
                other.fingerprints(),
                hashes.common_ends(other),
            )
            scores = list(map(_compute_similarity, fingerprints, other_fingerprints))
            return make_struct_array(
                fingerprint=other_fingerprints,
                likeness=scores,
                common_prefix=prefix,
                common_suffix=suffix,
            )

        results = zip(names, map(compare_with, map(PrefixHashes, other_texts)))
        return make_struct_array(fingerprint=fingerprints, **dict(results))

    result_fields = "fingerprint: string, likeness: double, common_prefix: bigint, common_suffix: bigint"
    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` struct<{result_fields}>" for name in names)]
    )
    return make_batch_udf(compare_texts, schema)(
        *map(whole_text, (text, *others.values()))
    )


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` column, preserving duplicate rows and other columns."""
    return docs.withColumn("fingerprint", fingerprint(text_col))
