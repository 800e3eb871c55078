"""Test suffix arrays and quality rules against brute-force references. All texts are synthetic."""

import re
from collections import defaultdict
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchframe.llm import queries, queries_sql
from pitchframe.llm.quality import QualityRules, drop_low_quality, evaluate_quality
from pitchframe.llm.ragged import RaggedArray, lengths_to_offsets
from pitchframe.llm.suffix_array import SuffixArray
from tests.comparing import assert_tables_equal, get_physical_plan, run_sql, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
symbol_rows_strategy = st.lists(
    st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4
)


def build_suffix_array(rows):
    symbols = np.array([symbol for row in rows for symbol in row], np.int64)
    return SuffixArray.build(
        RaggedArray(symbols, lengths_to_offsets([len(row) for row in rows]))
    )


def maximal_repeats(row, min_length):
    """Map each substring that occurs with differing left and right contexts to its start offsets."""
    occurrences = defaultdict(list)
    padded = [None, *row, None]
    for start in range(len(row)):
        for end in range(start + min_length, len(row) + 1):
            occurrences[tuple(row[start:end])].append(start)
    return {
        repeat: starts
        for repeat, starts in occurrences.items()
        if len({padded[start] for start in starts}) > 1
        and len({padded[start + len(repeat) + 1] for start in starts}) > 1
    }


def get_covered_positions(repeats):
    spans = (
        (start, len(repeat)) for repeat, starts in repeats.items() for start in starts
    )
    return {start + offset for start, length in spans for offset in range(length)}


def make_distinct_words(start, count):
    return " ".join(f"w{number:04d}" for number in range(start, start + count))


@settings(max_examples=300, deadline=None)
@given(symbol_rows_strategy)
def test_suffix_order_and_lcp_match_brute_force(rows):
    suffix_array = build_suffix_array(rows)
    for row, offset in zip(rows, suffix_array.sequences.offsets):
        starts = sorted(range(len(row)), key=lambda start: row[start:])
        suffixes = [row[start:] for start in starts]
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
        ]
        assert (
            suffix_array.order[offset : offset + len(row)] - offset
        ).tolist() == starts
        assert suffix_array.lcp[offset : offset + len(row)].tolist() == expected_lcp


@settings(max_examples=300, deadline=None)
@given(symbol_rows_strategy, st.integers(1, 4))
def test_lcp_intervals_yield_maximal_repeats_and_coverage(rows, min_length):
    suffix_array = build_suffix_array(rows)
    repeats = suffix_array.maximal_repeats(min_length)
    actual = [
        (length, sorted(suffix_array.order[first:end]))
        for first, end, length in zip(*repeats)
    ]
    expected, covered = [], set()
    for row, offset in zip(rows, suffix_array.sequences.offsets):
        row_repeats = maximal_repeats(row, min_length)
        expected += [
            (len(repeat), [offset + start for start in row_repeats[repeat]])
            for repeat in row_repeats
        ]
        covered |= {
            offset + position for position in get_covered_positions(row_repeats)
        }
    assert sorted(actual) == sorted(expected)
    assert set(np.flatnonzero(suffix_array.covered(repeats))) == covered


def test_all_metrics_match_brute_force(spark):
    rng = Random(3)
    tokens = ("a ", "a ", "é😀 ", "é😀\n", "A\t", "#<\r\n", "\n", "  ")
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 90))) for _ in range(150)]
    for row in evaluate_quality(make_documents_df(spark, enumerate(texts))).collect():
        matches = list(WORD_PATTERN.finditer(row.text))
        words = [match[0] for match in matches]
        lines = [line for line in row.text.split("\n") if WORD_PATTERN.search(line)]
        passages = maximal_repeats(words, 5)
        covered = sorted(get_covered_positions(passages))
        starts = [
            matches[position].start()
            for position in covered
            if position - 1 not in covered
        ]
        ends = [
            matches[position].end()
            for position in covered
            if position + 1 not in covered
        ]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", row.text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(
            get_covered_positions(maximal_repeats(words, 3))
        )
        assert row.n_passages == len(passages)
        assert row.longest_repeat == max(map(len, passages), default=0)
        assert row.repeated_spans == [
            (start, end - start) for start, end in zip(starts, ends)
        ]
        covered_chars = sum(len(words[position]) for position in covered)
        assert row.covered_fraction == covered_chars / max(row.word_chars, 1)


def test_each_rule_passes_at_threshold_and_fails_beyond_it(spark):
    def make_repeated_text(passage_words, filler_words):
        passage = make_distinct_words(0, passage_words)
        return f"{passage} {make_distinct_words(1000, filler_words)} {passage}"

    cases = {
        make_distinct_words(0, 50): [],
        make_distinct_words(0, 49): ["too_short"],
        make_repeated_text(15, 70): [],
        make_repeated_text(15, 69): ["covered_by_repeats"],
        make_repeated_text(25, 50): ["covered_by_repeats"],
        make_repeated_text(25, 49): ["repeated_phrases", "covered_by_repeats"],
        make_repeated_text(200, 3000): [],
        make_repeated_text(201, 3000): ["long_repeat"],
    }
    docs_df = make_documents_df(spark, enumerate(cases))
    actual = values(
        evaluate_quality(docs_df), "failed_rules", "base_failed", "kept", by="doc_id"
    )
    base_rules = {"too_short", "repeated_phrases"}
    assert actual == [
        (failed, bool(base_rules & set(failed)), not failed)
        for failed in cases.values()
    ]
    lenient_rules = QualityRules(
        fewest_words=49, most_covered=0.5, most_repeat_words=201
    )
    assert values(drop_low_quality(docs_df, lenient_rules), "doc_id", by="doc_id") == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
    ]


def test_evaluates_edge_case_and_duplicate_rows_without_shuffle(spark):
    rows = [(None, text) for text in (*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "kept", "n_words", "row"
    )
    evaluated_df = evaluate_quality(docs_df)
    actual = evaluated_df.collect()
    assert [row.n_words for row in actual] == [
        len(WORD_PATTERN.findall(text or "")) for _, text in rows
    ]
    assert [row.kept for row in actual] == [
        text == EDGE_CASE_TEXTS[-1] for _, text in rows
    ]
    assert (actual[0].covered_fraction, actual[0].repeated_spans) == (0, [])
    assert "Exchange" not in get_physical_plan(evaluated_df)
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.collect() == [docs_df.collect()[-1]] * 2
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
    assert values(
        evaluate_quality(make_documents_df(spark, [(1, None)])), "kept", by="doc_id"
    ) == [False]


def test_word_repeated_a_million_times_yields_single_span(spark):
    row = (
        evaluate_quality(make_documents_df(spark, [(1, "ha " * 1_000_000)]))
        .drop("text")
        .first()
    )
    assert (row.longest_repeat, row.n_passages) == (999_999, 999_995)
    assert row.repeated_spans == [(0, 2_999_999)]


def test_rejects_zero_passage_words():
    with pytest.raises(ValueError, match="at least one word"):
        QualityRules(passage_words=0)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.QUALITY_VERDICTS, small_dir)
    assert_tables_equal(
        queries.quality_verdicts(spark, small_dir).select(expected.column_names),
        expected,
    )
