"""Tests that batched BPE encoding matches the reference tokenizer library."""

from random import Random
from string import ascii_letters, digits, punctuation

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchframe.llm import batches, queries
from pitchframe.llm.byte_pairs import BytePairModel
from pitchframe.llm.storage import load, resolve_vocabulary_path
from pitchframe.llm.token_counts import count_tokens
from tests.comparing import get_physical_plan, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = (
    *("'s", "'S", "'", "'re", "ll", " ", "  ", "\n", "\t", " ", "　", "\u0085", "\x1c"),
    *("a", "aaa", "The", "é", "1", "000", "²", "!", "....", "中", "😀", "\0"),
    *("<|endoftext|>", "<|", "endoftext|>"),
)
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_token_ids_match_reference_for_any_batch(byte_pairs, library_ids, texts):
    actual = byte_pairs.encode(pa.array(["outside the slice", *texts])[1:])
    assert [ids.tolist() for ids in actual] == list(map(library_ids, texts))


@pytest.mark.parametrize(
    "alphabet", [ascii_letters, digits, punctuation, "acgt", "äßéñжя中文"]
)
def test_long_pre_token_ids_match_reference(byte_pairs, library_ids, alphabet):
    text = "".join(Random(0).choices(alphabet, k=20_000))
    assert byte_pairs.encode(pa.array([text]))[0].tolist() == library_ids(text)


def test_long_letter_sequence_is_merged_in_short_fragments(
    byte_pairs, library_ids, monkeypatch
):
    max_lengths = []
    original_merge = BytePairModel._merge

    def merge_spy(model, fragments):
        max_lengths.append(fragments.lengths.max())
        return original_merge(model, fragments)

    monkeypatch.setattr(BytePairModel, "_merge", merge_spy)
    text = "".join(Random(0).choices(ascii_letters, k=400_000))
    assert byte_pairs.count(pa.array([text])).tolist() == [len(library_ids(text))]
    assert max(max_lengths) < 200


def test_edge_case_and_duplicate_rows_are_counted(
    spark, byte_pairs, library_ids, monkeypatch
):
    monkeypatch.setattr(batches, "PORTION_BYTES", 40)
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows).coalesce(1), "n_tokens", "over_limit", "note"
    )
    actual = (
        count_tokens(docs_df, byte_pairs)
        .select("text", "n_bytes", "n_tokens", "note")
        .collect()
    )
    assert actual == [
        (text, len((text or "").encode()), len(library_ids(text)), "in the way")
        for _, text in rows
    ]


def test_token_limit_is_inclusive(spark, byte_pairs):
    docs_df = make_documents_df(
        spark, [(count, " the" * count) for count in (512, 513)]
    )
    assert values(count_tokens(docs_df, byte_pairs), "over_limit", by="doc_id") == [
        False,
        True,
    ]


def test_invalid_utf8_counts_as_replacement_character(spark, byte_pairs, library_ids):
    # The malformed text is synthetic test data.
    docs_df = spark.range(1).select(F.lit(b"ok\xff").cast("string").alias("text"))
    assert count_tokens(docs_df, byte_pairs).first().n_tokens == len(library_ids("ok�"))


def test_empty_table_returns_no_rows(spark, byte_pairs):
    assert count_tokens(make_documents_df(spark, []), byte_pairs).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairModel.load(resolve_vocabulary_path("word_bpe_49k.json"))


def test_token_counts_job_covers_all_documents_without_shuffle(
    spark, small_dir, library_ids
):
    counts_df = queries.token_counts(spark, small_dir)
    texts = values(load(spark, small_dir, "documents"), "text", by="doc_id")
    assert values(counts_df, "n_tokens", by="doc_id") == [
        len(library_ids(text)) for text in texts
    ]
    assert "Exchange" not in get_physical_plan(counts_df)
