"""Tests that running aggregates are independent of how a sequence is partitioned into blocks and sections."""

from functools import reduce
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchframe.operators.decisions import DecisionTimer, FrameTimer
from pitchframe.operators.running import (
    MEMBERS_COL,
    CountSinceReset,
    LastNonNull,
    RunNumber,
    Total,
    pack_blocks,
    with_running_aggregates,
)
from pitchframe.operators.stamina import ClampedSum, StaminaEstimator
from pitchframe.operators.stepwise import replay_blocks
from pitchframe.sources.inputs import create_local_df
from tests.comparing import values


@pytest.fixture(scope="module")
def sequences():
    rng, rows = Random(5), []
    for key, gaps in enumerate(
        [(1,), (1, 1, 1, 900, 4096), (1, 2, 5000, 2**30, 2**50), (2**31,)]
    ):
        positions = accumulate(
            rng.choices(gaps, k=5000 if key == 0 else 400), initial=-(2**63)
        )
        rows += [
            (key, position, rng.choice((None, 0, 1, 1, 1, 7)))
            for position in (*positions, 2**63 - 1)
        ]
    return rows


def scan_sequentially(rows, update_state, initial_state):
    """Yield the state before and after each row, scanning each key's sequence in order."""
    for _, sequence in groupby(rows, key=lambda row: row[0]):
        states = list(
            accumulate(
                (value for *_, value in sequence), update_state, initial=initial_state
            )
        )
        yield from zip(states, states[1:])


def make_df_with_duplicates(spark, rows):
    return create_local_df(
        spark, rows + rows[::3], "key int, position bigint, v bigint"
    ).repartition(5)


def test_running_aggregates_match_sequential_scan(spark, sequences):
    value = F.col("v")
    aggregates = {
        "total": Total(value),
        "latest": LastNonNull(value),
        "since": CountSinceReset(value == 1, reset=value == 7),
        "run": RunNumber(
            F.struct(value), lambda previous, row: previous["v"].eqNullSafe(row["v"])
        ),
    }

    def update_state(state, v):
        total, latest, since_reset, run_number, previous = state
        since_reset = 0 if v == 7 else since_reset + (v == 1)
        return (
            total + (v or 0),
            latest if v is None else v,
            since_reset,
            run_number + (v != previous),
            v,
        )

    exclusive_aggs = {f"{name}_before": agg for name, agg in aggregates.items()}
    input_df = make_df_with_duplicates(spark, sequences)
    result_df = with_running_aggregates(
        input_df, ["key"], ["position"], before=exclusive_aggs, through=aggregates
    )
    state_pairs = scan_sequentially(sequences, update_state, (0, None, 0, 0, "nothing"))
    expected = [(*before[:-1], *after[:-1]) for before, after in state_pairs]
    assert (
        values(result_df, *exclusive_aggs, *aggregates, by=["key", "position"])
        == expected
    )


def test_replay_blocks_matches_sequential_scan(spark, sequences):
    blocks = pack_blocks(
        make_df_with_duplicates(spark, sequences).fillna(-10), ["key"], "position"
    )
    blocks = blocks.withColumn(MEMBERS_COL, F.sort_array(MEMBERS_COL))
    deltas = F.col(MEMBERS_COL)["v"].cast("array<double>")
    levels = replay_blocks(blocks, ["key"], deltas, ClampedSum(40.0), "level")
    steps = [(key, position, -10 if v is None else v) for key, position, v in sequences]
    state_pairs = scan_sequentially(steps, lambda acc, v: min(40, max(0, acc + v)), 0)
    assert values(levels, "level", by=["key", "position"]) == [
        after for _, after in state_pairs
    ]


def replay_in_blocks(rule, sections, get_steps=np.array):
    """Replay each block from an initial state derived only from the composed preceding transitions."""
    results, section_summaries = [], []
    for blocks in sections:
        block_summaries = [rule.summarize(get_steps(block)) for block in blocks]
        for index, block in enumerate(blocks):
            prefixes = [
                reduce(rule.compose, part)
                for part in (section_summaries, block_summaries[:index])
                if part
            ]
            results += list(
                rule.replay(
                    reduce(rule.advance, prefixes, rule.start), get_steps(block)
                )
            )
        section_summaries.append(reduce(rule.compose, block_summaries))
    return results


def sections_strategy(step_strategy):
    return st.lists(
        st.lists(st.lists(step_strategy, min_size=1), min_size=1), min_size=1
    )


def flatten_sections(sections):
    return [step for blocks in sections for block in blocks for step in block]


@settings(max_examples=400, deadline=None, database=None)
@given(sections_strategy(st.integers(0, 12)), st.integers(1, 30))
def test_decision_timer_is_independent_of_block_boundaries(sections, interval):
    expected, timer, decision_count = [], interval, 0
    for millis in flatten_sections(sections):
        timer += millis
        is_decision = timer >= interval
        timer = 0 if is_decision else timer
        decision_count = decision_count + is_decision
        expected.append(decision_count if is_decision else 0)
    assert replay_in_blocks(DecisionTimer(interval), sections) == expected


@settings(max_examples=400, deadline=None, database=None)
@given(sections_strategy(st.floats(-100, 100)))
def test_clamped_sum_is_independent_of_block_boundaries(sections):
    expected = accumulate(
        flatten_sections(sections), lambda acc, v: min(100, max(0, acc + v)), initial=0
    )
    actual = replay_in_blocks(ClampedSum(100.0), sections)
    assert actual == pytest.approx(list(expected)[1:], abs=1e-9)
    assert all(0 <= level <= 100 for level in actual)


@settings(max_examples=300, deadline=None, database=None)
@given(sections_strategy(st.none()), st.integers(0, 999))
def test_frame_rules_are_independent_of_block_boundaries(layout, seed):
    rng = np.random.default_rng(seed)
    count = len(flatten_sections(layout))
    times = np.cumsum(rng.choice([1, 3, 7, 90], count))
    fields = {
        "frame_id": np.arange(count),
        "time": times,
        "elapsed_s": times.astype(float),
    }
    fields |= {name: rng.random(count) < 0.6 for name in ("is_owned", "has_ball")}
    fields |= {name: rng.choice([np.nan, 0, 0, 0, 60], count) for name in ("x", "y")}
    fields["stamina"] = rng.choice([np.nan, np.nan, np.nan, 60], count)
    frame_ids = iter(range(count))
    sections = [
        [[next(frame_ids) for _ in block] for block in blocks] for blocks in layout
    ]

    def get_steps(block):
        return {name: field[block] for name, field in fields.items()}

    for rule in (FrameTimer(DecisionTimer(8)), StaminaEstimator(still=3.0)):
        single_block_result = replay_in_blocks(
            rule, [[flatten_sections(sections)]], get_steps
        )
        np.testing.assert_allclose(
            replay_in_blocks(rule, sections, get_steps), single_block_result, atol=1e-9
        )
