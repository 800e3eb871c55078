"""Round-trip tests for conversation formatting. All turns and references are synthetic."""

import math
import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from pitchframe.llm.chat import (
    PART_FIELDS,
    compute_conversation_digests,
    format_blocks,
    format_conversations,
    extract_spans,
    parse_turns,
)
from pitchframe.session import overridden
from pitchframe.sources.inputs import create_local_df
from tests.comparing import get_physical_plan, values
from tests.event_log import logged_stages
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_SCHEMA = ", ".join(
    f"{name}: {data_type}" for name, data_type in PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_SCHEMA}>>"
)


def parse_formatted_chats(chats_df):
    """Parse each example's formatted text into its turns and loss span texts."""
    turns = parse_turns(chats_df.formatted)
    loss_texts = extract_spans(chats_df.formatted, chats_df.loss_spans)
    return values(chats_df, turns, loss_texts, by=["conv_id", "example"])


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    question = [
        dict(type="text", text="Où <|image_1|>?"),
        dict(type="image", uri="a.png", width=57, height=28),
        dict(type="AUDIO", uri="b.wav", seconds=1.5),
    ]
    answer = [
        dict(text="Là"),
        dict(type="document", uri="c.pdf", pages=2),
        dict(text="!"),
    ]
    turns_df = create_local_df(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        TYPED_TURNS_SCHEMA,
    )
    chats_df = format_conversations(turns_df, "parts")
    chat = chats_df.withColumn(
        "placeholders", extract_spans(chats_df.formatted, chats_df.attachments)
    ).first()
    assert chat.formatted == (
        "<|turn|>user<|content|>Où <\\|image_1|>?\n<|image_1|>\n<|audio_2|><|end|>"
        "<|turn|>assistant<|content|>Là\n<|document_3|>\n!<|end|>"
    )
    assert [
        (item.number, item.kind, item.uri, item.expanded_tokens)
        for item in chat.attachments
    ] == [
        (1, "image", "a.png", 3),
        (2, "audio", "b.wav", 38),
        (3, "document", "c.pdf", 1536),
    ]
    assert chat.placeholders == ["<|image_1|>", "<|audio_2|>", "<|document_3|>"]
    assert chat.attachment_tokens == 3 + 38 + 1536
    assert parse_formatted_chats(chats_df)[0][1] == ["Là", "!"]


def test_missing_and_unknown_parts_use_defaults(spark):
    malformed_parts = [
        None,
        dict(type="image", width=-30, height=-30),
        dict(type="audio", seconds=math.nan),
        dict(type="video", uri="d.mp4"),
    ]
    rows = [(1, 0, "user", malformed_parts), (1, 1, "user", []), (1, 2, "user", None)]
    chat = format_conversations(
        create_local_df(spark, rows, TYPED_TURNS_SCHEMA), "parts"
    ).first()
    assert [item.kind for item in chat.attachments] == ["image", "audio", "document"]
    assert chat.attachment_tokens == 3 * 256
    assert chat.formatted.endswith("<|turn|>user<|content|><|end|>" * 2)


def test_special_tokens_are_escaped_and_text_round_trips(spark):
    fragments = (
        "<",
        "\\",
        "|",
        "<|end|>",
        "<|turn|>",
        "</s>",
        "s>",
        "[",
        "/INST]",
        "[INST]",
        "$0",
    )
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    rows = [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)]
    rows += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    chats_df = format_conversations(create_local_df(spark, rows, TURNS_SCHEMA))
    assert parse_formatted_chats(chats_df) == [
        ([(text, text), ("assistant", text)], [text]) for text in texts
    ]
    for formatted in values(chats_df, "formatted", by="conv_id"):
        assert re.findall(r"<\||</?s>|\[/?INST]", formatted) == ["<|"] * 6


def test_edge_case_tied_and_duplicate_turns_are_preserved(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, None, None, "last"), (2, 5, "user", "b"), *[(2, 5, "user", "a")] * 2]
    rows.append((None, 0, "user", "in no conversation"))
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA), "parts", "example", "kind", "start"
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert parse_formatted_chats(format_conversations(turns_df)) == [
        ([("assistant", text) for text in texts], texts),
        ([("user", "a"), ("user", "a"), ("user", "b"), ("", "last")], []),
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_long_conversation_is_split_into_examples_with_one_shuffle(spark):
    turns_df = spark.range(5000).selectExpr(
        "id div 5000 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    chats_df = format_conversations(turns_df, turns_per_example=100)
    turn_counts_df = chats_df.withColumn(
        "turns", F.size(parse_turns(chats_df.formatted))
    )
    assert values(turn_counts_df, "turns", by="example") == [100] * 50
    assert get_physical_plan(chats_df).count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(chats_df))


def test_blocks_reconstruct_conversation_with_same_numbering_and_offsets(spark):
    rng, roles = Random(2), ("user", "assistant")
    parts = [
        dict(text="é <s>"),
        dict(type="image", uri="a.png"),
        dict(uri="b.pdf", pages=1),
        None,
    ]
    rows = [
        (1, turn, rng.choice(roles), rng.choices(parts, k=rng.randrange(5)))
        for turn in (None, 3, 3, 10**15, *range(-20, 130))
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TYPED_TURNS_SCHEMA), "origin", "block", "n_blocks"
    )
    full_chat = format_conversations(turns_df, "parts").first()
    blocks = (
        format_blocks(turns_df, "parts", turns_per_block=7).orderBy("block").collect()
    )
    assert len(full_chat.attachments) > 100 and {
        block.n_blocks for block in blocks
    } == {22}
    assert "".join(block.formatted for block in blocks) == full_chat.formatted
    for name in ("loss_spans", "attachments"):
        spans = [(span, block.origin) for block in blocks for span in block[name]]
        shifted_spans = [
            span.asDict() | {"start": offset + span.start} for span, offset in spans
        ]
        assert shifted_spans == [span.asDict() for span in full_chat[name]]


def plain_digests(turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return len(turns), digests[0], len(loss_text), digests[1]


@pytest.mark.parametrize("turns_per_block", [256, 2])
def test_digests_match_input_turns(spark, turns_per_block):
    conversations = [
        [
            ("assistant", text)
            for text in (*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "<|end|>")
        ],
        [(None, None)],
        [("user", "same"), ("assistant", "same")] * 3,
    ]
    rows = [
        (conv_id, turn, *row)
        for conv_id, turns in enumerate(conversations)
        for turn, row in enumerate(turns)
    ]
    turns_df = create_local_df(spark, rows[::-1], TURNS_SCHEMA)
    digests_df = compute_conversation_digests(
        format_blocks(turns_df, turns_per_block=turns_per_block)
    )
    assert [row[1:5] for row in sorted(digests_df.collect())] == list(
        map(plain_digests, conversations)
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", get_physical_plan(digests_df)
    )
    assert (
        compute_conversation_digests(format_blocks(turns_df.limit(0))).collect() == []
    )


def test_long_conversation_is_distributed_across_tasks(spark, tmp_path):
    turns_df = spark.range(30_000, numPartitions=8).selectExpr(
        "1L AS conv_id",
        "least(id, 20000) AS turn",
        "'assistant' AS role",
        "string(turn) AS text",
    )
    coalescing_disabled = overridden(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    with coalescing_disabled, logged_stages(spark, tmp_path) as stages:
        (actual,) = compute_conversation_digests(format_blocks(turns_df)).collect()
    texts = (str(min(turn, 20_000)) for turn in range(30_000))
    assert actual[1:5] == plain_digests([("assistant", text) for text in texts])
    assert max(task.shuffled for stage in stages for task in stage) < 10_000
