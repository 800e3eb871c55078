"""Executor-side shingle set operations for prefix joins: ordering, signatures and overlap."""

from __future__ import annotations

import hashlib
import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pitchframe.llm.batches import make_batch_udf, rechunk_batches, make_struct_array
from pitchframe.llm.ragged import sorted_distinct
from pitchframe.llm.words import shingle_hashes

# The shingle frequency table has between 2 ** 16 and 2 ** 24 counters (at most 64 MB).
_FEWEST_COUNTER_BITS, _MOST_COUNTER_BITS = 16, 24
_COUNTERS_PER_STRIPE = 1 << 14
FOLDED_BITMAP_WORDS = 8
_PROFILE_SCHEMA = """
    size int, digest_high bigint, digest_low bigint, prefix array<bigint>,
    parity binary, folded array<bigint>
"""


@dataclass(frozen=True)
class Shingling:
    """Sets of ``width``-word shingles that match at a Jaccard similarity >= ``threshold``."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("the width must be positive and the threshold in (0, 1]")

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the distinct shingle hashes of each text, in ascending order."""
        shingles = shingle_hashes(texts, self.width)
        return map(
            sorted_distinct, shingles.with_values(shingles.values.view(np.int64))
        )

    def frequencies(self, docs: DataFrame) -> np.ndarray:
        """Estimate shingle frequencies in ``text`` using a bounded table of hashed counters.

        Any fixed shingle order gives the same matches. The counts only need to keep frequent
        shingles out of prefixes, so collisions between rare ones are acceptable. Tasks emit only
        nonzero counters, using the smallest dtype that fits each stripe's counts.
        """
        bits = min(
            max((4 * docs.count()).bit_length(), _FEWEST_COUNTER_BITS),
            _MOST_COUNTER_BITS,
        )

        def count_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counters = np.zeros(1 << bits, np.uint32)
            for batch in rechunk_batches(batches):
                shingles = shingle_hashes(batch["text"], self.width).values.view(
                    np.int64
                )
                np.add.at(counters, _counter_index(shingles, counters), np.uint32(1))
            yield from _encode_stripes(
                dict(enumerate(counters.reshape(-1, _COUNTERS_PER_STRIPE)))
            )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = defaultdict(np.uint64)
            for stripe, counts in _decode_stripes(batches):
                totals[stripe] += counts
            yield from _encode_stripes(totals)

        schema = "stripe bigint, used binary, counts binary"
        partial_counts = docs.select("text").mapInArrow(count_shingles, schema)
        stripes = (
            partial_counts.repartition("stripe")
            .mapInArrow(merge_counts, schema)
            .toArrow()
        )
        table = np.zeros(1 << bits, np.uint32).reshape(-1, _COUNTERS_PER_STRIPE)
        for stripe, counts in _decode_stripes(stripes.to_batches()):
            table[stripe] = counts
        return table.ravel()

    def profile(self, text: Column | str, frequencies: np.ndarray) -> Column:
        """Compute a set's ``size``, 128-bit digest, rarest-first ``prefix`` and ``parity`` bitmap.

        ``folded`` is the bitmap XOR-folded to a fixed number of words, for comparison in a join.
        """

        def profile_sets(texts: pa.Array) -> pa.Array:
            profiles = []
            for shingles in self.sets(texts):
                size = len(shingles)
                frequency_order = np.argsort(
                    frequencies[_counter_index(shingles, frequencies)], kind="stable"
                )
                prefix = shingles[
                    frequency_order[: size - math.ceil(self.threshold * size) + 1]
                ]
                digest = struct.unpack(
                    "<qq", hashlib.blake2b(shingles, digest_size=16).digest()
                )
                profiles.append((size, *digest, prefix, _build_parity_bitmap(shingles)))
            sizes, digest_highs, digest_lows, prefixes, parities = zip(*profiles)
            return make_struct_array(
                size=pa.array(sizes, pa.int32()),
                digest_high=pa.array(digest_highs),
                digest_low=pa.array(digest_lows),
                prefix=pa.array(prefixes, pa.list_(pa.int64())),
                parity=pa.array(parities),
                folded=pa.array(
                    map(_fold_to_int64_words, parities), pa.list_(pa.int64())
                ),
            )

        return make_batch_udf(profile_sets, _PROFILE_SCHEMA)(text)

    def overlap(self, text: Column | str, other: Column | str) -> Column:
        """Compute the ``intersection`` and ``union`` sizes of two texts' shingle sets."""

        def intersect_sets(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            sizes = []
            for left, right in zip(self.sets(left_texts), self.sets(right_texts)):
                intersection_size = len(np.intersect1d(left, right, assume_unique=True))
                sizes.append(
                    (intersection_size, len(left) + len(right) - intersection_size)
                )
            intersections, unions = map(pa.array, zip(*sizes))
            return make_struct_array(intersection=intersections, union=unions)

        schema = "intersection bigint, union bigint"
        return make_batch_udf(intersect_sets, schema, filtered_on=True)(text, other)


def symmetric_difference_lower_bound(
    parity: Column | str, other: Column | str
) -> Column:
    """Return a lower bound on the size of the symmetric difference of two shingle sets.

    Each unshared shingle flips one bit between the bitmaps once both are folded to the same length.
    """

    def compare_parities(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_hamming_distance, left.to_pylist(), right.to_pylist()), pa.int64()
        )

    return make_batch_udf(compare_parities, "bigint", filtered_on=True)(parity, other)


def _counter_index(shingles: np.ndarray, counters: np.ndarray) -> np.ndarray:
    return (shingles >> 32) & (len(counters) - 1)


def _encode_stripes(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Encode each non-empty stripe as a ``used`` bitmap of nonzero counters plus their ``counts``."""
    for stripe, counters in stripes.items():
        if (is_nonzero := counters > 0).any():
            saturated = np.minimum(counters[is_nonzero], np.iinfo(np.uint32).max)
            counts = saturated.astype(np.min_scalar_type(saturated.max())).tobytes()
            bitmap = np.packbits(is_nonzero).tobytes()
            yield pa.record_batch(
                {"stripe": [stripe], "used": [bitmap], "counts": [counts]}
            )


def _decode_stripes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Decode the output of ``_encode_stripes`` into dense ``(stripe, counters)`` pairs."""
    for batch in batches:
        for row in batch.to_pylist():
            indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(row["used"], np.uint8)).view(bool)
            )
            counters = np.zeros(_COUNTERS_PER_STRIPE, np.uint32)
            counters[indices] = np.frombuffer(
                row["counts"], f"u{len(row['counts']) // len(indices)}"
            )
            yield row["stripe"], counters


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap with at least two bits per shingle, each set if an odd number hash to it."""
    bits = max(64 * FOLDED_BITMAP_WORDS, 2 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(shingles & (bits - 1), minlength=bits) & 1 == 1
    ).tobytes()


def _xor_fold(parity: bytes, width: int) -> int:
    folded = 0
    for start in range(0, len(parity), width):
        folded ^= int.from_bytes(parity[start : start + width])
    return folded


def _fold_to_int64_words(parity: bytes) -> np.ndarray:
    return np.frombuffer(
        _xor_fold(parity, 8 * FOLDED_BITMAP_WORDS).to_bytes(8 * FOLDED_BITMAP_WORDS),
        np.int64,
    )


def _hamming_distance(parity: bytes, other: bytes) -> int:
    return _xor_fold(parity + other, min(len(parity), len(other))).bit_count()
