"""Repair conversation structure by detecting faulty rows and enforcing alternating roles.

Each row is assigned the first fault that applies: ``blank`` if it contains only ASCII whitespace,
``duplicate`` if an earlier row in the conversation has the same role and text, or ``truncated`` if
its last non-whitespace character is not one of ``.!?``. ``role_edits`` then finds the minimum-cost
repair.

The unit of work is a section, and nearly all conversations fit in one. A long conversation of n
rows is split into sections of about sqrt(n) rows, and the same dynamic program is distributed
across the cluster: only the cost vectors at section boundaries are stored, and each section
recomputes its internal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.batches import make_batch_udf
from pitchframe.llm.ordering import split_by_group_size, with_position
from pitchframe.llm.role_edits import MUST_GO, OTHER_ROLE, START, STATES, RoleEditor
from pitchframe.sources.workspace import Workspace

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_WHITESPACE = " \t\n\v\f\r"
_EDITS_SCHEMA = "array<struct<letter: string, row: int, role: string, price: int>>"
_EDIT_FIELDS = {
    "letter": pa.string(),
    "row": pa.int32(),
    "role": pa.string(),
    "price": pa.int32(),
}


def plan_repairs(
    turns_df: DataFrame, editor: RoleEditor = RoleEditor(), section_rows: int = 1024
) -> DataFrame:
    """Build a repair plan from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``section``, with its ``rows`` (each tagged with its
    ``fault``), its ``edits``, and a ``whole`` flag for unsplit conversations. Pass the result to
    ``apply_repairs`` or ``build_repair_report``. Conversations longer than ``section_rows`` are
    split, which does not affect the repair.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null role or text is
    treated as empty, repeated rows are duplicates, and rows with a null ``conv_id`` form a single
    conversation. Texts are read in full, other columns are ignored, and empty input gives no rows.
    """
    if section_rows < 1:
        raise ValueError("a section must hold at least one row")
    text_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    # Wrap the id in a struct, which is never null, to get a null-safe join key.
    df = turns_df.select(
        F.struct("conv_id").alias("key"), F.col("turn").cast("bigint"), *text_cols
    )
    with Workspace(turns_df.sparkSession, "repair") as workspace:
        short_df, long_df = split_by_group_size(df, "key", section_rows, workspace)
        sections_df = _collect_short_conversations(short_df)
        if long_df is not None:
            split_df = workspace.keep(
                _split_long_conversations(long_df, section_rows, workspace)
            )
            sections_df = sections_df.unionByName(
                _with_boundary_states(split_df, editor, workspace)
            )
    edits = _compute_edits(editor).alias("edits")
    return sections_df.select("key.conv_id", "section", "whole", "rows", edits)


def apply_repairs(plan_df: DataFrame) -> DataFrame:
    """Return the repaired turns. Sort by ``section`` and ``place`` to get conversation order.

    Each turn has its ``role`` and ``text``, the ``edit`` that produced it (K, R or I), and its
    original ``turn`` number. Inserted turns have empty text and a null turn number.
    """
    turns_df = plan_df.select(
        "conv_id", "section", F.posexplode(_apply_edits()).alias("place", "repaired")
    )
    return turns_df.select("conv_id", "section", "place", "repaired.*")


def build_repair_report(
    plan_df: DataFrame, expected_df: DataFrame | None = None
) -> DataFrame:
    """Summarize faults and repairs, with one row per conversation.

    ``gaps`` counts missing turn numbers between the minimum and maximum, each of ``FAULT_TYPES``
    has a count, and ``illegal`` counts adjacent role pairs not in ``VALID_ROLE_TRANSITIONS``.
    ``audit`` holds the edit letters and ``cost`` their total cost. ``repaired_sha256`` hashes the
    repaired ``role:text`` lines. A ``conv_id`` in ``expected_df`` with no rows gets zeros, an empty
    audit and the hash of the empty string. Only the audit (one letter per edit) grows with the
    conversation length.
    """
    window = Window.partitionBy("key").orderBy("section")
    has_turn_overlap = F.lag("last_turn").over(window) == F.col("first_turn")
    has_invalid_boundary = ~_is_valid_transition(
        F.lag("last_role").over(window), F.col("first_role")
    )
    turn_span = F.max("last_turn").cast("decimal(20)") - F.min("first_turn") + 1
    report_df = (
        _summarize_sections(plan_df)
        .withColumns(
            {"shares_a_turn": has_turn_overlap, "meet_badly": has_invalid_boundary}
        )
        .groupBy("key")
        .agg(
            (turn_span - F.sum("turns") + F.count_if("shares_a_turn"))
            .try_cast("bigint")
            .alias("gaps"),
            *(F.sum(fault).alias(fault) for fault in FAULT_TYPES),
            (F.sum("illegal") + F.count_if("meet_badly")).alias("illegal"),
            F.sum("cost").alias("cost"),
            F.sort_array(F.collect_list(F.struct("section", "audit")))["audit"].alias(
                "audits"
            ),
            F.max("digest").alias("digest"),
        )
        .join(_compute_streaming_digests(plan_df.filter("NOT whole")), "key", "left")
    )
    if expected_df is not None:
        keys_df = expected_df.select(F.struct("conv_id").alias("key")).distinct()
        report_df = report_df.join(keys_df, "key", "full")
    return report_df.select(
        "key.conv_id",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("gaps", *FAULT_TYPES, "illegal", "cost")
        ),
        F.concat_ws("", "audits").alias("audit"),
        F.coalesce("digest", "streamed", F.sha2(F.lit(""), 256)).alias(
            "repaired_sha256"
        ),
    )


def _collect_sections(df: DataFrame, is_duplicate: Column) -> DataFrame:
    """Aggregate each section into sorted ``rows`` tagged with a ``fault``, plus their ``codes``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("seen"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )

    def encode_row(row: Column) -> Column:
        initial = _role_initial(row["role"])
        role_code = F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)
        valid_code = F.when(row["fault"].isNull(), role_code)
        return valid_code.when(
            row["fault"] == "truncated", F.upper(role_code)
        ).otherwise(MUST_GO)

    row = F.struct("turn", "role", "text", "seen", fault.alias("fault"))
    grouped = df.withColumn("seen", is_duplicate).groupBy("key", "section")
    sections_df = grouped.agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return sections_df.withColumn(
        "codes", F.array_join(F.transform("rows", encode_row), "")
    )


def _collect_short_conversations(df: DataFrame) -> DataFrame:
    """Aggregate each short conversation into one section, using a single shuffle."""
    dedup_window = Window.partitionBy("key", "role", "text").orderBy("turn")
    partitioned_df = df.repartition("key").withColumn(
        "section", F.lit(0).cast("bigint")
    )
    null_costs = F.lit(None).cast("array<double>")
    boundary_cols = {"whole": F.lit(True), "state": F.lit(START), "after": null_costs}
    return _collect_sections(
        partitioned_df, F.row_number().over(dedup_window) > 1
    ).withColumns(boundary_cols)


def _split_long_conversations(
    df: DataFrame, section_rows: int, workspace: Workspace
) -> DataFrame:
    """Assign each row of a long conversation a ``section``, and flag duplicates as ``seen``."""
    indexed_df = with_position(df, "key", ["turn", "role", "text"], workspace)
    # Join first occurrences on position so that a frequently repeated text is not a hot key.
    by_content = indexed_df.groupBy("key", "role", F.sha2("text", 256))
    first_seen_df = by_content.agg(F.min("position").alias("position")).select(
        "key", "position"
    )
    flagged_df = indexed_df.join(
        first_seen_df.withColumn("seen", F.lit(False)), ["key", "position"], "left"
    )
    section_size = F.greatest(F.ceil(F.sqrt("group_size")), F.lit(section_rows))
    section = F.floor(F.col("position") / section_size).alias("section")
    return flagged_df.select(*df.columns, section, F.isnull("seen").alias("seen"))


def _with_boundary_states(
    df: DataFrame, editor: RoleEditor, workspace: Workspace
) -> DataFrame:
    """Aggregate rows into sections, adding each one's entry ``state`` and the costs ``after`` it.

    Sections are summarized in parallel, first as a state-to-state cost matrix and then as a mapping
    from entry state to exit state. A single task combines each conversation's summaries, which is
    only a few numbers per section, with at most sqrt(n) sections for n rows.
    """

    def compute_transfer_costs(codes: pa.Array) -> pa.Array:
        matrices = map(editor.transfer, codes.to_pylist())
        return pa.array(matrices, pa.list_(pa.list_(pa.float64())))

    def propagate_costs_backward(sections: pa.Table) -> pa.Table:
        def apply_transfer(costs_after: np.ndarray, transfer: list) -> np.ndarray:
            return (costs_after[:, None] + transfer).min(axis=0)

        sections = sections.sort_by([("section", "descending")])
        transfers = sections["transfer"].to_pylist()[:-1]
        costs = list(
            accumulate(transfers, apply_transfer, initial=np.array(editor.final_costs))
        )
        costs_after = pa.array([None, *costs[1:]], pa.list_(pa.float64()))
        return sections.select(["key", "section"]).append_column("after", costs_after)

    def compute_exit_states(codes: pa.Array, costs_after: pa.Array) -> pa.Array:
        exit_states = [
            [
                editor.edits(section_codes, state, costs)[-1].next_state
                for state in STATES
            ]
            for section_codes, costs in zip(codes.to_pylist(), costs_after.to_pylist())
        ]
        return pa.array(exit_states, pa.list_(pa.int32()))

    def propagate_states_forward(sections: pa.Table) -> pa.Table:
        sections = sections.sort_by("section")
        exit_maps = sections["exits"].to_pylist()[:-1]
        states = accumulate(
            exit_maps, lambda state, exit_map: exit_map[state], initial=START
        )
        return sections.drop_columns("exits").append_column(
            "state", pa.array(states, pa.int32())
        )

    join_keys = ["key", "section"]
    schema = f"{_key_field_ddl(df)}, section bigint, after array<double>"
    sections_df = _collect_sections(df, F.col("seen"))
    codes_df = workspace.store(sections_df.select(*join_keys, "codes"))
    transfer = make_batch_udf(compute_transfer_costs, "array<array<double>>")(
        "codes"
    ).alias("transfer")
    costs_df = (
        codes_df.select(*join_keys, transfer)
        .groupBy("key")
        .applyInArrow(propagate_costs_backward, schema)
    )
    exit_states = make_batch_udf(compute_exit_states, "array<int>")(
        "codes", "after"
    ).alias("exits")
    summaries_df = codes_df.join(costs_df, join_keys).select(
        *join_keys, "after", exit_states
    )
    boundaries_df = summaries_df.groupBy("key").applyInArrow(
        propagate_states_forward, f"{schema}, state int"
    )
    return sections_df.join(workspace.keep(boundaries_df), join_keys).withColumn(
        "whole", F.lit(False)
    )


def _key_field_ddl(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}"


def _compute_edits(editor: RoleEditor) -> Column:
    """Compute a section's edits, each with its ``letter``, source ``row``, ``role`` and cost."""

    def edit_sections(
        codes: pa.Array, states: pa.Array, costs_after: pa.Array
    ) -> pa.Array:
        @cache
        def edit_section(codes: str, state: int, *costs_after: float) -> list[tuple]:
            row_indices = iter(range(len(codes)))
            return [
                (letter, None if letter == "I" else next(row_indices), role, cost)
                for letter, role, cost, _ in editor.edits(
                    codes, state, costs_after or None
                )
            ]

        sections = zip(codes.to_pylist(), states.to_pylist(), costs_after.to_pylist())
        edits = [
            edit_section(codes, state, *(costs or ()))
            for codes, state, costs in sections
        ]
        return pa.array(edits, pa.list_(pa.struct(_EDIT_FIELDS)))

    return make_batch_udf(edit_sections, _EDITS_SCHEMA)("codes", "state", "after")


def _apply_edits() -> Column:
    def apply_edit(edit: Column) -> Column:
        row = F.get("rows", edit["row"])
        return F.struct(
            F.coalesce(edit["role"], row["role"]).alias("role"),
            F.coalesce(row["text"], F.lit("")).alias("text"),
            edit["letter"].alias("edit"),
            row["turn"].alias("turn"),
        )

    return F.transform(
        F.filter("edits", lambda edit: edit["letter"] != "D"), apply_edit
    )


def _format_transcript() -> Column:
    lines = F.transform(
        _apply_edits(), lambda turn: F.concat_ws(":", turn["role"], turn["text"])
    )
    return F.array_join(lines, "\n")


def _role_initial(role: Column) -> Column:
    return F.left(role, F.lit(1))


def _is_valid_transition(role: Column, next_role: Column) -> Column:
    return F.concat(_role_initial(role), _role_initial(next_role)).isin(
        *VALID_ROLE_TRANSITIONS
    )


def _summarize_sections(plan_df: DataFrame) -> DataFrame:
    def count_matches(values: Column | str, target: str | bool) -> Column:
        return F.size(F.filter(values, lambda value: value == target))

    turns = F.col("rows.turn")
    roles = F.col("rows.role")
    transition_validity = F.zip_with(
        roles, F.slice(roles, 2, F.size(roles)), _is_valid_transition
    )
    return plan_df.select(
        F.struct("conv_id").alias("key"),
        "section",
        F.array_min(turns).alias("first_turn"),
        F.array_max(turns).alias("last_turn"),
        F.size(F.array_distinct(F.array_compact(turns))).alias("turns"),
        F.element_at(roles, 1).alias("first_role"),
        F.element_at(roles, -1).alias("last_role"),
        *(count_matches("rows.fault", fault).alias(fault) for fault in FAULT_TYPES),
        count_matches(transition_validity, False).alias("illegal"),
        F.aggregate(
            "edits.price", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("cost"),
        F.array_join("edits.letter", "").alias("audit"),
        F.when(F.col("whole"), F.sha2(_format_transcript(), 256)).alias("digest"),
    )


def _compute_streaming_digests(plan_df: DataFrame) -> DataFrame:
    """Hash each long conversation one section at a time, in order, since SHA-256 is sequential."""

    def hash_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = (
            pair for batch in batches for pair in zip(batch["key"], batch["lines"])
        )
        for key, group in groupby(sections, lambda section: section[0]):
            digest = sha256()
            for index, (_, lines) in enumerate(group):
                digest.update(b"\n" if index else b"")
                digest.update(lines.as_buffer())
            yield pa.record_batch(
                {"key": pa.repeat(key, 1), "streamed": [digest.hexdigest()]}
            )

    lines = _format_transcript().cast("binary").alias("lines")
    sections_df = plan_df.select(F.struct("conv_id").alias("key"), "section", lines)
    partitioned_df = sections_df.filter("length(lines) > 0").repartition("key")
    schema = f"{_key_field_ddl(sections_df)}, streamed string"
    return partitioned_df.sortWithinPartitions("key", "section").mapInArrow(
        hash_sections, schema
    )
