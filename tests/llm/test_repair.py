"""Test conversation repair against a reference search. All conversations are synthetic."""

import heapq
import re
import tracemalloc
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import pytest

from pitchframe.llm.repair import plan_repairs, build_repair_report, apply_repairs
from pitchframe.llm.role_edits import RoleEditor
from pitchframe.session import overridden
from pitchframe.sources.inputs import create_local_df
from tests.comparing import values
from tests.event_log import logged_stages
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_repair(rows, editor=RoleEditor()):
    """Return the cost, edit script and turns of the optimal repair of ``(role, text, fault)`` rows.

    Uses uniform-cost search. Among partial repairs that reach the same state at the same cost,
    only the one with the lexicographically smallest edit script is kept.
    """
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, turns = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if (position, role_codes[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", role_codes
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edit_script, turns
        transitions = [
            ("I", editor.insert, [(new_role, "")]) for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            transitions.append(("D", editor.delete, []))
            if fault in (None, "truncated"):
                penalty = editor.truncated if fault else 0
                transitions.append(("K", penalty, [(role, text)]))
                transitions += [
                    ("R", editor.rerole + penalty, [(r, text)])
                    for r in ("user", "assistant")
                ]
        for op, edit_cost, new_turns in transitions:
            next_state = (
                cost + edit_cost,
                edit_script + op,
                position + (op != "I"),
                (*turns, *new_turns),
            )
            heapq.heappush(heap, next_state)


def with_faults(rows):
    for index, (role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        faults = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in rows[:index],
            "truncated": non_whitespace and non_whitespace[-1] not in ".!?",
        }
        yield role, text, next(
            (fault for fault, detected in faults.items() if detected), None
        )


def reference_reports(rows):
    """Return the expected report and repaired turns for each conversation."""
    conversations = defaultdict(list)
    reports = {}
    repaired = {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turn_numbers = {turn for has_turn, turn, _, _ in conv_rows if has_turn}
        annotated_rows = list(with_faults([row[2:] for row in sorted(conv_rows)]))
        faults = [fault for _, _, fault in annotated_rows]
        cost, edit_script, repaired[conv_id] = find_min_cost_repair(annotated_rows)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                for a, b in pairwise(annotated_rows)
            ),
            cost,
            edit_script,
            sha256("\n".join(map(":".join, repaired[conv_id])).encode()).hexdigest(),
        )
    return reports, repaired


def make_rows_from_codes(codes):
    faults = (
        "blank" if code == "x" else "truncated" if code.isupper() else None
        for code in codes
    )
    return [(code.lower(), "", fault) for code, fault in zip(codes, faults)]


def summary(edits):
    return sum(edit.price for edit in edits), "".join(edit.letter for edit in edits)


def generate_edge_case_conversations():
    rng = Random(5)
    endings = (".", "! \n", "?", "", ".\xa0")
    roles = ("user", "assistant") * 4 + ("system", "tool", "User", "admin", "", None)
    for conv_id, size in [
        (None, 9),
        (-1, 150),
        *enumerate(rng.choices(range(1, 14), k=120)),
    ]:
        for _ in range(size):
            turn = rng.choice([None, *range(-2, size + 3)])
            sentence = f"é{rng.randrange(2 * size)}{rng.choice(endings)}"
            text = rng.choice([sentence] * 20 + list(EDGE_CASE_TEXTS[:6]))
            yield from [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    yield from [
        (1000, None, "user", f"{EDGE_CASE_TEXTS[-1]}."),
        (1001, None, None, None),
    ]


def test_short_sequences_get_min_cost_edits_with_lexicographic_tie_break():
    editor = RoleEditor()
    for length in range(5):
        for codes in map("".join, product("suaoSUAx", repeat=length)):
            assert (
                summary(editor.edits(codes))
                == find_min_cost_repair(make_rows_from_codes(codes))[:2]
            ), codes


@pytest.mark.parametrize(
    "editor", [RoleEditor(), RoleEditor(3, 4, 1, 2), RoleEditor(1, 1, 1, 0)]
)
def test_edits_across_many_checkpoints_match_reference_search(editor):
    rng = Random(1)
    for length in range(5, 150, 3):
        codes = "".join(rng.choices(["ua"] * 9 + list("suaoSUAOx"), k=length))
        assert (
            summary(editor.edits(codes))
            == find_min_cost_repair(make_rows_from_codes(codes), editor)[:2]
        )


def test_cost_vectors_are_not_stored_per_row():
    codes = "ua" * 5000
    tracemalloc.start()
    edits = RoleEditor().edits(codes)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert summary(edits) == (0, "K" * len(codes))
    # Edits use 8 bytes per row, whereas a cost vector would use 88.
    assert peak_bytes < 20 * len(codes)


@pytest.mark.parametrize("section_rows", [1024, 3])
def test_reports_and_turns_match_reference_regardless_of_section_size(
    spark, section_rows
):
    rows = list(generate_edge_case_conversations())
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "key", "section", "position", "count"
    )
    plan = plan_repairs(turns_df, section_rows=section_rows)
    expected_reports, expected_turns = reference_reports(rows)
    assert {
        row[0]: row[1:] for row in build_repair_report(plan).collect()
    } == expected_reports
    actual_turns = dict.fromkeys(expected_turns, ())
    sorted_turns = values(
        apply_repairs(plan), "conv_id", "role", "text", by=["section", "place"]
    )
    for conv_id, *turn in sorted_turns:
        actual_turns[conv_id] += (tuple(turn),)
    assert actual_turns == expected_turns


def test_empty_conversation_is_reported_only_if_expected(spark):
    plan = plan_repairs(create_local_df(spark, [], SCHEMA))
    assert build_repair_report(plan).collect() == apply_repairs(plan).collect() == []
    expected_ids_df = create_local_df(spark, [(7,), (7,)], "conv_id bigint")
    assert build_repair_report(plan, expected_ids_df).collect() == [
        (7, *[0] * 6, "", sha256().hexdigest())
    ]


def test_rejects_invalid_edit_cost_and_section_size(spark):
    with pytest.raises(ValueError, match="must cost something"):
        RoleEditor(insert=0)
    with pytest.raises(ValueError, match="at least one row"):
        plan_repairs(create_local_df(spark, [], SCHEMA), section_rows=0)


def test_long_conversation_is_split_across_tasks(spark, tmp_path):
    turns_df = spark.range(30_000, numPartitions=8).selectExpr(
        "1L AS conv_id",
        "least(id, 20000) AS turn",
        "if(turn % 2 = 0, 'user', 'assistant') AS role",
        "concat(turn % 20000, '.') AS text",
    )
    coalescing_disabled = overridden(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    )
    with coalescing_disabled, logged_stages(spark, tmp_path) as stages:
        (report,) = build_repair_report(
            plan_repairs(turns_df, section_rows=100)
        ).collect()
    lines = (f"{('user', 'assistant')[turn % 2]}:{turn}." for turn in range(20_000))
    assert (report.duplicate, report.audit) == (10_000, "K" * 20_000 + "D" * 10_000)
    assert report.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest()
    assert max(task.shuffled for stage in stages for task in stage) < 10_000
