"""Tests that hash-based span comparisons agree with direct text comparisons."""

from collections import Counter
from itertools import product
from os.path import commonprefix
from random import Random

import pytest

from pitchframe.llm.fingerprints import (
    longest_common_extensions,
    comparison,
    fingerprint,
    fingerprint_similarity,
    span_hashes,
    with_fingerprints,
)
from pitchframe.llm.ordering import with_next_text
from pitchframe.sources.inputs import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

# Two texts on which polynomial hashes modulo a power of two collide.
THUE_MORSE = [
    "".join(alphabet[n.bit_count() & 1] for n in range(4096))
    for alphabet in ("ab", "ba")
]
REPETITIVE_TEXTS = [
    *THUE_MORSE,
    "\0" * 1500,
    "😀é" * 1100 + "x" + "😀é" * 30,
    "\U0010ffff" * 2048,
]


def test_span_hashes_match_iff_spans_are_equal(spark):
    rng, rows = Random(3), []
    for text in REPETITIVE_TEXTS:
        lengths = rng.choices((0, 1, 2, 3, 16, 1024, 1025), k=400)
        rows.append(
            (text, [rng.randint(0, len(text) - length) for length in lengths], lengths)
        )
    spans_df = create_local_df(
        spark, rows, "text string, starts array<int>, lengths array<int>"
    )
    hashed_df = spans_df.coalesce(2).withColumn(
        "hashes", span_hashes("text", "starts", "lengths")
    )
    pairs = {
        (text[start : start + length], span_hash)
        for text, *columns in hashed_df.collect()
        for start, length, span_hash in zip(*columns, strict=True)
    }
    assert (
        len(pairs)
        == len({span for span, _ in pairs})
        == len({span_hash for _, span_hash in pairs})
    )


def test_out_of_bounds_span_has_null_hash(spark):
    rows = [("abc", [0, -1, 2, None, 3, 0], [3, 1, 2, 1, 0]), (None, [0, 0], [0, 1])]
    rows.append(("a", None, [1]))
    spans_df = create_local_df(
        spark, rows, "text string, starts array<bigint>, lengths array<bigint>"
    )
    actual = (
        spans_df.coalesce(1).select(span_hashes("text", "starts", "lengths")).collect()
    )
    assert [[span_hash is not None for span_hash in row[0]] for row in actual] == [
        [True, False, False, False, True, False],
        [True, False],
        [],
    ]


def test_longest_common_extensions_stop_at_first_mismatch(spark):
    rng, rows = Random(4), []
    for text, other in [
        *zip(REPETITIVE_TEXTS, REPETITIVE_TEXTS),
        THUE_MORSE,
        ("", "a"),
        (EDGE_CASE_TEXTS[-1],) * 2,
    ]:
        starts = (
            [0, *rng.choices(range(len(side) + 1), k=200), -1] for side in (text, other)
        )
        rows.append((text, other, *starts))
    pairs_df = create_local_df(
        spark, rows, "text string, other string, here array<int>, there array<int>"
    )
    result_df = pairs_df.withColumn(
        "lengths", longest_common_extensions("text", "other", "here", "there")
    )
    for text, other, text_starts, other_starts, lengths in result_df.collect():
        expected = [
            len(commonprefix([text[i:], other[j:]]))
            for i, j in zip(text_starts, other_starts)
        ]
        assert lengths == [*expected[:-1], None]


def test_only_equal_texts_share_a_fingerprint(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *REPETITIVE_TEXTS,
        "x\0",
        long_text[:99_999] + "#" + long_text[100_000:],
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts * 2]), "fingerprint"
    )
    actual = with_fingerprints(docs_df.coalesce(3)).collect()
    assert len(actual) == 2 * len(texts)
    assert len({(row.text or "", row.fingerprint) for row in actual}) == len(texts) - 1
    assert len({row.fingerprint for row in actual}) == len(texts) - 1
    assert with_fingerprints(docs_df.limit(0)).collect() == []


def test_similarity_approximates_common_prefix_and_suffix_ratio(spark):
    text = generate_text(Random(5), 500)
    half = len(text) // 2
    expected_ratios = {
        text: 1,
        text[:half] + "#" * half: 0.5,
        "#" * half + text[-half:]: 0.5,
        text + "#" * 3 * len(text): 0.25,
        f"#{text}#": 0,
        "": 0,
    }
    rows = [
        (text, other)
        for other in (*expected_ratios, text[:half] + "#" + text[half + 1 :])
    ]
    rows.append(("", None))
    pairs_df = create_local_df(spark, rows, "text string, other string").coalesce(1)
    actual = pairs_df.select(
        fingerprint_similarity(fingerprint("text"), fingerprint("other"))
    ).collect()
    *scores, one_edit_score, both_empty_score = (row[0] for row in actual)
    for score, ratio in zip(scores, expected_ratios.values(), strict=True):
        assert 0.8 * ratio <= score <= ratio
    assert scores[0] == both_empty_score == 1
    assert 0.8 < one_edit_score < 1


def test_combined_comparison_matches_individual_metrics(spark):
    long_text = EDGE_CASE_TEXTS[-1]
    texts = [
        *EDGE_CASE_TEXTS,
        *REPETITIVE_TEXTS[:4],
        f"{long_text[:99_999]}##{long_text[100_000:]}",
    ]
    pairs_df = create_local_df(
        spark, product(texts, texts), "text string, other string"
    ).coalesce(3)
    comparison_col = comparison("text", other="other", itself="text")
    fingerprint_cols = fingerprint("text"), fingerprint("other")
    assert (
        get_physical_plan(
            pairs_df.select(comparison_col.alias("it")).select("it.*")
        ).count("compare_texts")
        == 1
    )
    for text, other, actual, text_fingerprint, *other_metrics in pairs_df.select(
        "*",
        comparison_col,
        *fingerprint_cols,
        fingerprint_similarity(*fingerprint_cols),
    ).collect():
        text, other = text or "", other or ""
        affix_lengths = (
            len(commonprefix([text[::step], other[::step]])) for step in (1, -1)
        )
        assert actual == (
            text_fingerprint,
            (*other_metrics, *affix_lengths),
            (text_fingerprint, 1, len(text), len(text)),
        )


@pytest.mark.parametrize("count", [0, 1, 400])
def test_with_next_text_handles_null_duplicate_and_extreme_ids(spark, count):
    rng = Random(count)
    ids = [None, 2**63 - 1, 2**63 - 2, *range(-100, 100)]
    rows = [
        (rng.choice(ids), rng.choice([*EDGE_CASE_TEXTS[:6], *"abcdefg"]))
        for _ in range(count)
    ]
    rows += [(doc_id, EDGE_CASE_TEXTS[-1]) for doc_id in ids[: count // 100]]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows[::-1]), "range", "host", "first_id", "next_text"
    )
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]
    assert Counter(map(tuple, with_next_text(docs_df).collect())) == Counter(expected)
