"""N-best segmentations match an exhaustive search and decode to the original text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchframe.llm import queries
from pitchframe.llm.segmentation import (
    PieceModel,
    decode,
    encode_n_best,
    expand_segmentations,
)
from pitchframe.llm.storage import resolve_vocabulary_path
from pitchframe.sources.inputs import create_local_df
from tests.comparing import get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

FRAGMENTS = (
    "the",
    "in",
    "g",
    "aa",
    " ",
    " ",
    "é",
    "\n",
    "😀",
    "🦩",
    "<s>",
    "1",
    "你好",
    ".,",
    "’s",
)
SHORT_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=5).map("".join)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(resolve_vocabulary_path(queries.PIECE_FILE))


def enumerate_segmentations(model, text):
    """Yield (score, IDs) for each segmentation of normalized text, with no lattice or word splitting."""
    if not text:
        yield 0.0, ()
    tokenizer = model.normalizer
    scores = model.trie.scores
    for size in range(1, len(text) + 1):
        piece_id = tokenizer.piece_to_id(text[:size])
        if not tokenizer.is_unknown(piece_id) and not tokenizer.is_control(piece_id):
            score, ids = scores[piece_id], (piece_id,)
        elif size == 1:
            score = scores[model.trie.fallback]
            ids = tuple(
                tokenizer.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        else:
            continue
        for suffix_score, suffix_ids in enumerate_segmentations(model, text[size:]):
            yield score + suffix_score, ids + suffix_ids


def expand_alternatives(encoding):
    yield encoding["score"], tuple(encoding["piece_ids"])
    for alternative in encoding["alternatives"]:
        ids = list(encoding["piece_ids"])
        for edit in reversed(alternative["edits"]):
            ids[edit["start"] : edit["start"] + edit["length"]] = edit["ids"]
        yield alternative["score"], tuple(ids)


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(SHORT_TEXTS, min_size=1, max_size=4), st.sampled_from([1, 2, 3, 12]))
def test_n_best_matches_exhaustive_search(model, texts, n_best):
    for text, encoding in zip(texts, model.encode(pa.array(texts), n_best).to_pylist()):
        all_segmentations = sorted(
            enumerate_segmentations(model, model.normalizer.normalize(text)),
            reverse=True,
        )
        actual = list(expand_alternatives(encoding))
        assert [score for score, _ in actual] == [
            score for score, _ in all_segmentations[:n_best]
        ]
        assert len(set(actual) & set(all_segmentations)) == len(actual)


def test_segmentations_of_edge_case_and_duplicate_rows_round_trip(spark, model):
    docs_df = make_documents_df(
        spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]
    ).coalesce(2)
    encoded_df = encode_n_best(
        with_conflicting_columns(docs_df, "piece_ids", "score"), model, n_best=3
    )
    explode_expr = F.posexplode(
        expand_segmentations(encoded_df.piece_ids, encoded_df.alternatives)
    ).alias("rank", "ids")
    actual = (
        encoded_df.select("text", explode_expr)
        .withColumn("decoded", decode("ids", model))
        .collect()
    )
    for row in actual:
        assert row.decoded == model.normalizer.decode(row.ids) == (row.text or "")
    assert [row.rank for row in actual if not row.text] == [0] * 4
    assert (
        len({tuple(row.ids) for row in actual if row.text == EDGE_CASE_TEXTS[-1]}) == 3
    )
    assert encode_n_best(docs_df.limit(0), model).collect() == []


def test_text_without_whitespace_is_split_into_short_words(model):
    text = "你好世界，" * 20_000
    (encoding,) = model.encode(pa.array([text]), 3).to_pylist()
    assert [
        model.normalizer.decode(list(ids)) for _, ids in expand_alternatives(encoding)
    ] == [text]
    assert model._words(pa.array([text]))[1].lengths.max() <= 5


def test_decode_matches_reference_tokenizer_and_handles_invalid_ids(spark, model):
    tokenizer = model.normalizer
    valid_ids = [
        tokenizer.encode(" Hello  wörld 🦩", add_bos=True, add_eos=True),
        [0],
        [229],
        [],
    ]
    ids_df = create_local_df(
        spark, zip([*valid_ids, [None, -1, 10**6], None]), "ids array<int>"
    )
    actual = [
        row[0] for row in ids_df.coalesce(1).select(decode("ids", model)).collect()
    ]
    assert actual == [
        *map(tokenizer.decode, valid_ids),
        tokenizer.decode([0, 0, 0]),
        None,
    ]


def test_job_round_trips_every_document_without_shuffle(spark, small_dir):
    result_df = queries.piece_segmentations(spark, small_dir)
    for row in result_df.collect():
        scores = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert row.round_trip and scores == sorted(scores, reverse=True)
    assert "Exchange" not in get_physical_plan(result_df)
    assert get_physical_plan(result_df).count("segment_texts(") == 1
