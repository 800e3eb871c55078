"""Sequence packing preserves all tokens, leaves no gaps and groups similar documents together."""

import math
import re
import zlib
from collections import Counter
from itertools import groupby, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchframe.llm import queries
from pitchframe.llm.hilbert import hilbert_keys
from pitchframe.llm.packing import assemble_sequences, pack_along_curve
from pitchframe.llm.storage import load
from pitchframe.session import overridden
from tests.comparing import get_physical_plan, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def validate_and_sort_pieces(pieces_df, sequence_length):
    """Assert that the pieces fill the sequences without gaps and return them in curve order."""
    rows = pieces_df.orderBy("sequence_id", "offset").collect()
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        position += row.length
    assert all(prev.curve_key <= curr.curve_key for prev, curr in pairwise(rows))
    return rows


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def reference_curve_key(ids):
    """Hash and project a document's token IDs, then compute its Hilbert key bit by bit."""
    axes = np.random.default_rng(0).standard_normal((512, 5))
    bins = Counter()
    for token in ids:
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            token = (token ^ token >> shift) * factor % 2**64
        bins[token % 512] += 1
    point = [
        sum(math.sqrt(n / len(ids)) * axis[bin_index] for bin_index, n in bins.items())
        for axis in axes.T
    ]
    cell = [min(int(256 / (1 + math.exp(-1.702 * value))), 255) for value in point]
    # The curve enters each subcube in a coordinate frame whose axes are swapped and mirrored.
    frame, key = [(axis, 0) for axis in range(5)], 0
    for level in reversed(range(8)):
        corner = [cell[axis] >> level & 1 ^ mirrored for axis, mirrored in frame]
        for index, bit in enumerate(corner):
            key = 2 * key + (key + bit) % 2
            if bit:
                frame[0] = frame[0][0], 1 - frame[0][1]
            else:
                frame[0], frame[index] = frame[index], frame[0]
    return key


def test_layout_matches_reference_hilbert_order(spark, byte_pairs, library_ids):
    rng = Random(9)
    texts = [None, *(generate_text(rng, rng.randint(5, 90)) for _ in range(120))]
    expected = []
    for key, doc_id in sorted(
        (reference_curve_key(library_ids(t)), n) for n, t in enumerate(texts)
    ):
        expected += [(doc_id, key, token) for token in (*library_ids(texts[doc_id]), 0)]
    pieces = validate_and_sort_pieces(
        pack_along_curve(make_documents_df(spark, enumerate(texts)), byte_pairs, 64), 64
    )
    actual = [
        (piece.doc_id, piece.curve_key, token)
        for piece in pieces
        for token in ids_of(piece.token_ids)
    ]
    assert actual == expected


def test_edge_case_and_duplicate_rows_can_be_reassembled(
    spark, byte_pairs, library_ids
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (3, "another text"), (None, "no id")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "t", "ids", "range", "position", "offset"
    )
    rebuilt = []
    for piece in validate_and_sort_pieces(
        pack_along_curve(docs_df, byte_pairs, length=100), 100
    ):
        if piece.start == 0:
            rebuilt.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(rebuilt[-1]) - 2
        rebuilt[-1] += ids_of(piece.token_ids)
    expected = (
        (doc_id, len(ids := library_ids(text)) + 1, *ids, 0) for doc_id, text in rows
    )
    assert Counter(map(tuple, rebuilt)) == Counter(expected)


def test_long_document_does_not_replicate_token_ids_per_piece(spark, byte_pairs):
    pieces_df = pack_along_curve(
        make_documents_df(spark, [(1, " the" * 500_000)]), byte_pairs, length=16
    )
    plan_after_split, _ = get_physical_plan(pieces_df).split("split_ids(")
    assert "Generate" in plan_after_split and not re.search(r"\bids#", plan_after_split)
    assert pieces_df.agg(F.count("*"), F.sum(F.length("token_ids"))).first() == (
        31_251,
        4 * 500_001,
    )


def test_documents_cluster_by_language_regardless_of_partitioning(spark, byte_pairs):
    rng = Random(2)
    languages = (("ka", "lo", "mi"), ("ste", "rn", "ung"), ("qu", "eau", "ix"))
    docs_df = make_documents_df(
        spark, [(n, generate_text(rng, 300, languages[n % 3])) for n in range(150)]
    )
    pieces = validate_and_sort_pieces(pack_along_curve(docs_df, byte_pairs), 1024)
    assert (
        sum(prev.doc_id % 3 != curr.doc_id % 3 for prev, curr in pairwise(pieces)) < 20
    )
    with overridden(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            validate_and_sort_pieces(
                pack_along_curve(docs_df.repartition(5), byte_pairs), 1024
            )
            == pieces
        )


def test_duplicate_texts_do_not_skew_partitions(spark, byte_pairs):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "'the same text' AS text")
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        pieces_df = pack_along_curve(docs_df, byte_pairs).withColumn(
            "task", F.spark_partition_id()
        )
        assert max(Counter(row.task for row in pieces_df.collect()).values()) < 1200


@pytest.mark.parametrize(
    "words, last", [(10, [262, 262, 0, 9, 9, 9, 9, 9]), (9, [262, 0])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, byte_pairs, words, last
):
    pieces_df = pack_along_curve(
        make_documents_df(spark, [(1, " the" * words)]), byte_pairs, length=8
    )
    actual = values(
        assemble_sequences(pieces_df, 8, pad_id=9), "token_ids", by="sequence_id"
    )
    assert list(map(ids_of, actual)) == [[262] * 8, last]


def test_empty_input_returns_no_pieces(spark, byte_pairs):
    assert pack_along_curve(make_documents_df(spark, []), byte_pairs).collect() == []


def test_job_returns_checksum_for_every_piece(spark, small_dir, library_ids):
    texts = dict(load(spark, small_dir, "documents").select("doc_id", "text").collect())
    pieces = validate_and_sort_pieces(queries.packed_pieces(spark, small_dir), 1024)
    for doc_id, doc_pieces in groupby(pieces, key=lambda piece: piece.doc_id):
        ids = np.array([*library_ids(texts.pop(doc_id)), 0], "<u4")
        for piece in doc_pieces:
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
        assert piece.start + piece.length == piece.doc_tokens == len(ids)
    assert not texts
