"""Format conversations with typed content parts using only DataFrame operations.

A turn is rendered as ``<|turn|>role<|content|>parts<|end|>``, with parts separated by newlines. A
visitor renders text parts as escaped text and all other parts as numbered placeholders such as
``<|image_2|>``. Each placeholder's URI and expanded token count are recorded alongside the text.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchframe.llm.ordering import split_by_group_size, with_position
from pitchframe.sources.workspace import Workspace

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>"
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
# Control strings as (first character, remainder) regex pairs. Covers anything starting with "<|",
# plus <s>, </s>, [INST] and [/INST], which common tokenizers treat as special tokens.
_CONTROL_STRINGS = (("<", r"\||/?s>"), (r"\[", r"/?INST\]"))


def escape(text: Column) -> Column:
    """Escape control strings by inserting a backslash after their first character.

    Already escaped control strings get an extra backslash, which keeps the operation reversible.
    All other text is unchanged.
    """
    pattern = "|".join(
        rf"{first}(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS
    )
    return F.regexp_replace(text, pattern, r"$0\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    pattern = "|".join(
        rf"\\(?<={first}\\)(?=\\*+(?:{rest}))" for first, rest in _CONTROL_STRINGS
    )
    return F.regexp_replace(text, pattern, "")


class PartVisitor(ABC):
    """Builds a column expression that dispatches on the content part's type."""

    def visit(self, part: Column) -> Column:
        """Dispatch on type. Null or unknown types are documents if ``uri`` is set, else text."""
        kind = F.lower(part["type"])
        return (
            F.when(kind == "text", self.text(part))
            .when(kind == "image", self.image(part))
            .when(kind == "audio", self.audio(part))
            .when((kind == "document") | part["uri"].isNotNull(), self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column:
        """Return the expression for a text part."""

    @abstractmethod
    def image(self, part: Column) -> Column:
        """Return the expression for an image part."""

    @abstractmethod
    def audio(self, part: Column) -> Column:
        """Return the expression for an audio part."""

    @abstractmethod
    def document(self, part: Column) -> Column:
        """Return the expression for a document part."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Flattens a part into a struct of ``kind``, escaped ``text`` and expanded ``tokens`` count.

    Token counts are per patch for images, per second for audio and per page for documents.
    Attachments with a missing, non-positive or non-finite size fall back to ``default_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 768
    default_tokens: int = 256

    def text(self, part: Column) -> Column:
        return self._flat("text", escape(F.coalesce(part["text"], F.lit(""))), F.lit(0))

    def image(self, part: Column) -> Column:
        n_cols, n_rows = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return self._attachment("image", F.when(n_cols > 0, n_cols * n_rows))

    def audio(self, part: Column) -> Column:
        seconds = F.when(part["seconds"] < float("inf"), part["seconds"])
        return self._attachment("audio", F.ceil(seconds * self.tokens_per_second))

    def document(self, part: Column) -> Column:
        return self._attachment(
            "document", part["pages"].cast("bigint") * self.tokens_per_page
        )

    def _attachment(self, kind: str, tokens: Column) -> Column:
        token_count = F.when(tokens > 0, tokens).otherwise(self.default_tokens)
        return self._flat(kind, F.lit(None).cast("string"), token_count)

    @staticmethod
    def _flat(kind: str, text: Column, tokens: Column) -> Column:
        fields = F.lit(kind).alias("kind"), text.alias("text")
        return F.struct(*fields, tokens.cast("bigint").alias("tokens"))


def format_conversations(
    turns: DataFrame,
    content_col: str = "text",
    flattener: PartFlattener = PartFlattener(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_example: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and content using a single shuffle.

    The content is a string, or an array of structs with any of the ``PART_FIELDS``. Returns
    ``conv_id``, ``example``, ``formatted``, ``loss_spans`` (0-based ``start`` and ``length`` in
    UTF-8 bytes of each text part of a trained role), ``attachments`` (``number``, ``kind``, ``uri``,
    ``start``, ``length`` and ``expanded_tokens`` of each placeholder) and ``attachment_tokens``.

    By default each conversation becomes one row (example 0), so it must fit in a single task. For
    unbounded conversations, set ``turns_per_example`` to split them by turn number into
    independently formatted examples, or use ``format_blocks`` to get one continuous text in blocks.

    A null role or content is treated as empty. Null turn numbers sort last, and ties are broken by
    role and content. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are
    dropped. Other columns are ignored, and empty input returns no rows.
    """
    example = (
        F.floor(F.col("turn") / turns_per_example) if turns_per_example else F.lit(0)
    )
    normalized = _normalize_turns(turns, content_col, example).withColumn(
        "earlier_attachments", F.lit(0)
    )
    return _assemble_examples(_build_segments(normalized, flattener), trained_roles)


def format_blocks(
    turns: DataFrame,
    content_col: str = "text",
    flattener: PartFlattener = PartFlattener(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_block: int = 1024,
) -> DataFrame:
    """Like ``format_conversations``, with one row per ``block`` of up to ``turns_per_block`` turns.

    Concatenating the rows in ``block`` order reproduces the full conversation text, with
    attachments numbered across blocks. ``origin`` is the block's byte offset in that text, spans
    are relative to it, and ``n_blocks`` is the conversation's block count. No task needs more than
    one block, so conversations can be arbitrarily long regardless of how turns are numbered.
    """
    if turns_per_block < 1:
        raise ValueError("a block must hold at least one turn")
    normalized = _normalize_turns(turns, content_col, F.lit(0))
    single_block_defaults = {"earlier_attachments": 0, "origin": 0, "n_blocks": 1}
    with Workspace(turns.sparkSession, "chat") as workspace:
        short_convs, long_convs = split_by_group_size(
            normalized, "conv_id", turns_per_block, workspace
        )
        with_offsets = short_convs.withColumns(
            {name: F.lit(n).cast("bigint") for name, n in single_block_defaults.items()}
        )
        if long_convs is not None:
            numbered = with_position(long_convs, "conv_id", _turn_order(), workspace)
            block = F.expr(f"position DIV {turns_per_block}")
            chunked = workspace.keep(
                numbered.withColumn("example", block).select(*normalized.columns)
            )
            offsets = _compute_block_offsets(chunked, flattener)
            with_offsets = with_offsets.unionByName(
                chunked.join(offsets, ["conv_id", "example"])
            )
    blocks = _assemble_examples(
        _build_segments(with_offsets, flattener), trained_roles, "origin", "n_blocks"
    )
    return blocks.withColumnRenamed("example", "block")


def compute_conversation_digests(blocks: DataFrame) -> DataFrame:
    """Parse formatted ``blocks`` into per-conversation digests to reconcile against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the concatenated, unescaped loss
    spans), ``formatted_chars`` and ``attachment_tokens``. Empty input returns no rows.

    Blocks are parsed before the shuffle. Spark's SHA-256 takes a single string, so a multi-block
    conversation shuffles just those two texts to one task, whose heap must hold two copies of them.
    """

    def serialize_turn(turn: Column) -> Column:
        return F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))

    def hash_if_single_block(text: Column) -> Column:
        return F.when(F.col("n_blocks") == 1, F.sha2(text, 256)).otherwise(text)

    def aggregate_digest(col_name: str) -> Column:
        # Unlike ``array_join``, this allocates its result once instead of doubling a buffer.
        joined = F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("block", col_name)))[col_name]
        )
        return F.when(F.max("n_blocks") == 1, joined).otherwise(F.sha2(joined, 256))

    formatted = F.col("formatted")
    loss_text = F.array_join(extract_spans(formatted, F.col("loss_spans")), "")
    parsed = blocks.withColumns(
        {"turns": parse_turns(formatted), "trained": loss_text}
    ).select(
        *("conv_id", "block", "n_blocks", "attachment_tokens"),
        F.size("turns").alias("n_turns"),
        F.length("trained").alias("loss_chars"),
        F.length(formatted).alias("formatted_chars"),
        hash_if_single_block(
            F.array_join(F.transform("turns", serialize_turn), "")
        ).alias("transcript"),
        hash_if_single_block(F.col("trained")).alias("trained"),
    )
    return parsed.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("transcript").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("trained").alias("loss_sha256"),
        *(F.sum(name).alias(name) for name in ("formatted_chars", "attachment_tokens")),
    )


def _normalize_turns(turns: DataFrame, content_col: str, example: Column) -> DataFrame:
    return turns.filter(F.isnotnull("conv_id")).select(
        "conv_id",
        example.cast("bigint").alias("example"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        _parts(turns, content_col).alias("parts"),
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.asc("role"), F.asc("parts")]


def _compute_block_offsets(turns: DataFrame, flattener: PartFlattener) -> DataFrame:
    """Compute byte and attachment offsets with a running sum over one summary row per block."""
    unnumbered = F.concat("opening", _render_part_body(F.lit("")), "closing")
    sizes = (
        _flatten_parts(turns, flattener)
        .groupBy("conv_id", "example")
        .agg(
            F.sum(F.octet_length(unnumbered)).alias("bytes"),
            F.count_if(F.col("kind") != "text").alias("attachments"),
        )
    )
    conv_window = Window.partitionBy("conv_id")
    preceding_totals = {
        f"earlier_{name}": F.sum(name).over(conv_window.orderBy("example"))
        - F.col(name)
        for name in ("bytes", "attachments")
    }
    # Of the numbers from 1 to n, n - 10 ** k + 1 have more than k digits.
    n_attachments = F.col("earlier_attachments")
    n_digits = sum(
        F.greatest(n_attachments - (10**power - 1), F.lit(0)) for power in range(18)
    )
    byte_offset = (F.col("earlier_bytes") + n_digits).alias("origin")
    with_totals = sizes.withColumns(
        {**preceding_totals, "n_blocks": F.count("*").over(conv_window)}
    )
    return with_totals.select(
        "conv_id", "example", n_attachments, byte_offset, "n_blocks"
    )


def _assemble_examples(
    segments: DataFrame, trained_roles: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_text = F.col("kind") == "text"
    is_trained = is_text & F.col("role").isin(*trained_roles)
    tokens = F.col("tokens").alias("expanded_tokens")
    return segments.groupBy("conv_id", "example", *passthrough_cols).agg(
        F.array_join(
            collect_sorted(F.lit(True), "start", "segment")["segment"], ""
        ).alias("formatted"),
        collect_sorted(is_trained, "start", "length").alias("loss_spans"),
        collect_sorted(
            ~is_text, "number", "kind", "uri", "start", "length", tokens
        ).alias("attachments"),
        F.sum("tokens").alias("attachment_tokens"),
    )


def _parts(turns: DataFrame, content_col: str) -> Column:
    """Normalize the content column to a non-empty array of structs with all ``PART_FIELDS``."""

    def make_part(**values: Column) -> Column:
        fields = PART_FIELDS.items()
        return F.struct(
            *(
                values.get(f, F.lit(None)).try_cast(dtype).alias(f)
                for f, dtype in fields
            )
        )

    content = F.col(content_col)
    content_type = turns.schema[content_col].dataType
    if not isinstance(content_type, ArrayType):
        return F.array(make_part(text=content))
    names = content_type.elementType.names
    parts = F.transform(
        content, lambda part: make_part(**{name: part[name] for name in names})
    )
    return F.when(F.size(content) > 0, parts).otherwise(F.array(make_part()))


def _flatten_parts(turns: DataFrame, flattener: PartFlattener) -> DataFrame:
    """Explode turns into one row per flattened part, with its opening and closing delimiters."""
    with_counts = turns.withColumn("n_parts", F.size("parts"))
    parts = with_counts.select("*", F.posexplode("parts").alias("index", "part"))
    index = F.col("index")
    header = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(CONTENT))
    return parts.withColumn("flat", flattener.visit(F.col("part"))).select(
        *turns.drop("parts").columns,
        *("index", "flat.*", "part.uri"),
        F.when(index == 0, header).otherwise("\n").alias("opening"),
        F.when(index == F.col("n_parts") - 1, END).otherwise("").alias("closing"),
    )


def _render_part_body(attachment_number: Column) -> Column:
    return F.coalesce("text", F.format_string("<|%s_%s|>", "kind", attachment_number))


def _build_segments(turns: DataFrame, flattener: PartFlattener) -> DataFrame:
    """Return one row per part with its delimited ``segment`` and the byte span of its body."""
    example_window = Window.partitionBy("conv_id", "example")
    turn_number = F.row_number().over(example_window.orderBy(*_turn_order()))
    running_window = example_window.orderBy("turn", "index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    attachment_number = F.col("earlier_attachments") + F.count_if(
        F.col("kind") != "text"
    ).over(running_window)
    body = _render_part_body(F.col("number"))
    body_end = F.sum(F.octet_length("segment")).over(running_window) - F.octet_length(
        "closing"
    )
    return (
        _flatten_parts(turns.withColumn("turn", turn_number), flattener)
        .withColumn("number", attachment_number)
        .withColumn("segment", F.concat("opening", body, "closing"))
        .withColumn("length", F.octet_length(body))
        .withColumn("start", body_end - F.col("length"))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into each turn's ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, CONTENT, 1)
        rest = F.substring_index(turn, CONTENT, -1)
        text = F.substring_index(rest, END, 1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN}\E"), ""), parse_turn
    )


def extract_spans(formatted: Column, spans: Column) -> Column:
    """Extract the unescaped text of each span in an array such as ``loss_spans``."""

    def slice_spans(utf8: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.substring(utf8, span["start"] + 1, span["length"])
        )
        return F.transform(texts, lambda text: unescape(text.cast("string")))

    # Bind the bytes to a lambda variable so the text is encoded once rather than once per span.
    return F.transform(F.array(formatted.cast("binary")), slice_spans)[0]
