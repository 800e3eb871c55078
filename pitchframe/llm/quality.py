"""Quality filters for repetitive text, based on a word-level suffix array.

Words are delimited by ASCII whitespace and compared exactly. Maximal repeats are detected
regardless of their length or the distance between occurrences. Their spans are merged, and the
rules limit both the fraction of the text they cover and the length of the longest repeat.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf, make_struct_array, whole_text
from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets, sorted_distinct
from pitchframe.llm.suffix_array import Repeats, SuffixArray
from pitchframe.llm.words import find_word_spans

SYMBOLS = "#*$%&|<>"
# Minimum length, in words, of a repeated n-gram that counts towards ``n_repeat_words``.
PHRASE_NGRAM_SIZE = 3

_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_passages": "bigint",
    "longest_repeat": "bigint",
    "covered_fraction": "double",
    "repeated_spans": "array<struct<start: bigint, length: bigint>>",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The base rules require at least ``fewest_words`` words, of which at most ``most_repeat_percent``
    percent belong to a repeated trigram. A passage is a maximal repeat of at least
    ``passage_words`` words. Passages, including first occurrences, may cover a fraction of at most
    ``most_covered`` of the characters in words, and none may exceed ``most_repeat_words`` words.
    """

    fewest_words: int = 50
    most_repeat_percent: int = 50
    passage_words: int = 5
    most_covered: float = 0.3
    most_repeat_words: int = 200

    def __post_init__(self) -> None:
        if self.passage_words < 1:
            raise ValueError("a passage must have at least one word")

    def base_failures(self, metrics: Column) -> dict[str, Column]:
        """Return the failure condition on ``metrics`` for each base rule, keyed by rule name."""
        n_words = metrics["n_words"]
        n_repeat_words = metrics["n_repeat_words"]
        return {
            "too_short": n_words < self.fewest_words,
            "repeated_phrases": 100 * n_repeat_words
            > self.most_repeat_percent * n_words,
        }

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Return the failure condition for every rule, including the base rules."""
        return self.base_failures(metrics) | {
            "covered_by_repeats": metrics["covered_fraction"] > self.most_covered,
            "long_repeat": metrics["longest_repeat"] > self.most_repeat_words,
        }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add text quality metrics and rule results to each row, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``. The
    passage metrics are ``n_passages``, ``longest_repeat`` (in words, 0 if there are no passages),
    ``covered_fraction`` and the merged ``repeated_spans`` (zero-based ``start`` and ``length``, in
    code points). The rule results are ``base_failed``, ``failed_rules`` (rule names) and ``kept``.

    A null or empty text has all-zero metrics and fails as too short. A value exactly at a threshold
    passes. Long texts are evaluated in full, using 100 to 350 bytes of worker memory per word.
    Duplicate rows are preserved, empty input returns no rows, and other columns pass through unless
    an output column overwrites them.
    """
    metrics = F.col("kept")
    failed_rules = _failed_rule_names(rules.failures(metrics))
    return docs.withColumn(
        "kept", measure_repetition(text_col, rules.passage_words)
    ).withColumns(
        {
            **{name: metrics[name] for name in _METRIC_TYPES},
            "base_failed": F.size(_failed_rule_names(rules.base_failures(metrics))) > 0,
            "failed_rules": failed_rules,
            "kept": F.size(failed_rules) == 0,
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return evaluate_quality(wrapped, rules).filter("kept").select("row.*")


def measure_repetition(text: Column | str, min_passage_words: int) -> Column:
    """Return a struct column of all the text metrics that ``evaluate_quality`` reports."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        utf8 = RaggedArray.of_bytes(texts)
        words, starts, ends = _encode_words(utf8)
        suffix_array = SuffixArray.build(words)
        repeats = suffix_array.maximal_repeats(
            min(PHRASE_NGRAM_SIZE, min_passage_words)
        )
        phrases, passages = (
            _filter_by_min_length(repeats, min_length)
            for min_length in (PHRASE_NGRAM_SIZE, min_passage_words)
        )
        row_indices = np.searchsorted(words.offsets, passages.first, side="right") - 1
        longest_repeat = np.zeros(len(words), np.int64)
        np.maximum.at(longest_repeat, row_indices, passages.length)

        is_covered = suffix_array.covered(passages)
        word_chars = words.with_values(ends - starts).sums()
        covered_chars = words.with_values((ends - starts) * is_covered).sums()
        runs, run_lengths = find_word_spans(words, is_covered)
        span_starts = starts[runs.values]
        span_ends = ends[runs.values + run_lengths - 1]
        spans = make_struct_array(start=span_starts, length=span_ends - span_starts)
        return make_struct_array(
            n_words=words.lengths,
            word_chars=word_chars,
            n_symbols=_count_symbols(utf8),
            n_dup_lines=_count_duplicate_lines(texts),
            n_repeat_words=_count_marked_per_row(suffix_array.covered(phrases), words),
            n_passages=np.bincount(row_indices, minlength=len(words)),
            longest_repeat=longest_repeat,
            covered_fraction=covered_chars / np.maximum(word_chars, 1),
            repeated_spans=runs.with_values(spans).to_lists(),
        )

    schema = ", ".join(map(" ".join, _METRIC_TYPES.items()))
    return make_batch_udf(compute_metrics, schema, filtered_on=True)(whole_text(text))


def _failed_rule_names(failures: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )


def _filter_by_min_length(repeats: Repeats, min_length: int) -> Repeats:
    return Repeats(*(values[repeats.length >= min_length] for values in repeats))


def _count_marked_per_row(mask: np.ndarray, rows: RaggedArray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), rows.offsets))


def _encode_words(utf8: RaggedArray) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return each text's dictionary-encoded words and their start and end code point offsets."""
    data = utf8.values
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    words, byte_lengths = find_word_spans(utf8, in_word)
    word_ids = (
        RaggedArray(data[in_word], lengths_to_offsets(byte_lengths))
        .to_binary()
        .dictionary_encode()
        .indices
    )

    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.values, continuation_bytes, side="right") - 1
    extra_bytes = np.bincount(word_indices, minlength=len(byte_lengths))
    extra_bytes_before = lengths_to_offsets(extra_bytes)
    text_starts = np.repeat(
        (utf8.offsets - extra_bytes_before[words.offsets])[:-1], words.lengths
    )
    starts = words.values - extra_bytes_before[:-1] - text_starts
    return (
        words.with_values(word_ids.to_numpy()),
        starts,
        starts + byte_lengths - extra_bytes,
    )


def _count_symbols(utf8: RaggedArray) -> np.ndarray:
    is_symbol = bytes(chr(byte) in SYMBOLS for byte in range(256))
    return _count_marked_per_row(
        np.frombuffer(utf8.values.tobytes().translate(is_symbol), bool), utf8
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten().dictionary_encode()
    is_non_blank = pc.match_substring_regex(lines.dictionary, r"[^\x20\x09-\x0D]")
    line_mask = is_non_blank.take(lines.indices).to_numpy(zero_copy_only=False)
    rows = pc.list_parent_indices(line_lists).to_numpy()[line_mask]
    distinct = sorted_distinct(rows << 32 | lines.indices.to_numpy()[line_mask]) >> 32
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct, minlength=len(texts)
    )
