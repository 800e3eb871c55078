"""Sample decision frames for scoring at a fixed interval of possession time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.clock import seconds_to_millis
from pitchframe.operators.frames import get_frame_owners
from pitchframe.operators.running import MEMBERS_COL, pack_blocks
from pitchframe.operators.stepwise import replay_blocks
from pitchframe.schemas import FRAME_KEY

DECISION_INTERVAL_MILLIS = 850


@dataclass(frozen=True)
class DecisionTimer:
    """A ``StepRule`` over the durations of owned frames. The timer resets at every decision.

    The state is the remaining wait time and the decision count. The incoming wait only determines
    which frame of a segment triggers the first decision, so a transition lists one exit state per
    possible first frame: the maximum wait that expires at that frame (``reach``), the ``wait``
    remaining after the segment and the number of ``decisions`` in it. A wait that exceeds every
    ``reach`` does not expire within the segment.
    """

    interval: int

    start = (0, 0)
    result_type = "bigint"
    transition_type = (
        "struct<millis: bigint, "
        "exits: array<struct<reach: bigint, wait: bigint, decisions: bigint>>>"
    )

    def summarize(self, steps: np.ndarray) -> dict:
        elapsed = np.cumsum(steps)
        # Use pointer doubling to follow every frame's decision chain to the end of the block.
        next_idx = np.searchsorted(elapsed, elapsed + self.interval)
        hops = (next_idx < len(elapsed)).astype(np.int64)
        last_idx = np.where(hops, next_idx, np.arange(len(elapsed)))
        while hops[last_idx].any():
            hops, last_idx = hops + hops[last_idx], last_idx[last_idx]
        waits = self.interval - (elapsed[-1] - elapsed[last_idx])
        start_indices = range(
            min(len(elapsed), np.searchsorted(elapsed, self.interval) + 1)
        )
        exits = [
            _make_exit_state(elapsed[idx], waits[idx], hops[idx] + 1)
            for idx in start_indices
        ]
        return {"millis": int(elapsed[-1]), "exits": exits}

    def compose(self, first: dict, second: dict) -> dict:
        exits = [
            _make_exit_state(
                exit_state["reach"],
                *self.advance((exit_state["wait"], exit_state["decisions"]), second),
            )
            for exit_state in first["exits"]
        ]
        for exit_state in second["exits"]:
            reach = first["millis"] + exit_state["reach"]
            if exits[-1]["reach"] < min(reach, self.interval):
                exits.append({**exit_state, "reach": reach})
        return {"millis": first["millis"] + second["millis"], "exits": exits}

    def advance(self, state: tuple[int, int], transition: dict) -> tuple[int, int]:
        wait, decisions = state
        for exit_state in transition["exits"]:
            if wait <= exit_state["reach"]:
                return exit_state["wait"], decisions + exit_state["decisions"]
        return wait - transition["millis"], decisions

    def replay(self, state: tuple[int, int], steps: np.ndarray) -> np.ndarray:
        """Return each frame's decision number, or 0 for frames without a decision."""
        wait, decisions = state
        elapsed = np.cumsum(steps)
        next_idx = np.searchsorted(elapsed, elapsed + self.interval)
        decision_numbers = np.zeros(len(elapsed), dtype=np.int64)
        idx = np.searchsorted(elapsed, wait)
        while idx < len(elapsed):
            decisions += 1
            decision_numbers[idx] = decisions
            idx = next_idx[idx]
        return decision_numbers


def _make_exit_state(reach: int, wait: int, decisions: int) -> dict:
    return {"reach": int(reach), "wait": int(wait), "decisions": int(decisions)}


@dataclass(frozen=True)
class FrameTimer:
    """A ``StepRule`` that runs a ``DecisionTimer`` over a block's frames, given in any order.

    The state is the timer's state and the time of the last frame. The duration of a block's first
    frame depends on the previous block, so a transition stores the timer's transition only for the
    remaining frames (``rest``), or ``None`` if none of them is owned.
    """

    timer: DecisionTimer

    start = (DecisionTimer.start, None)
    result_type = DecisionTimer.result_type
    transition_type = (
        "struct<first: bigint, first_is_owned: boolean, last: bigint, "
        f"rest: {DecisionTimer.transition_type}>"
    )

    def summarize(self, steps: dict[str, np.ndarray]) -> dict:
        order = np.argsort(steps["frame_id"])
        times = steps["time"][order]
        is_owned = steps["is_owned"][order]
        durations = np.diff(times).clip(0)[is_owned[1:]]
        return {
            "first": int(times[0]),
            "first_is_owned": bool(is_owned[0]),
            "last": int(times[-1]),
            "rest": self.timer.summarize(durations) if len(durations) else None,
        }

    def compose(self, first: dict, second: dict) -> dict:
        transitions = [
            *filter(None, [first["rest"]]),
            *self._parts(first["last"], second),
        ]
        rest = reduce(self.timer.compose, transitions) if transitions else None
        return {**first, "last": second["last"], "rest": rest}

    def advance(self, state: tuple, transition: dict) -> tuple:
        timer_state, prev_time = state
        return (
            reduce(self.timer.advance, self._parts(prev_time, transition), timer_state),
            transition["last"],
        )

    def replay(self, state: tuple, steps: dict[str, np.ndarray]) -> np.ndarray:
        """Return each frame's decision number, or 0 for frames without a decision."""
        (timer_state, prev_time), order = state, np.argsort(steps["frame_id"])
        times = steps["time"][order]
        is_owned = steps["is_owned"][order]
        durations = np.diff(
            times, prepend=times[0] if prev_time is None else prev_time
        ).clip(0)
        decision_numbers = np.zeros(len(order), np.int64)
        decision_numbers[order[is_owned]] = self.timer.replay(
            timer_state, durations[is_owned]
        )
        return decision_numbers

    def _parts(self, prev_time: int | None, transition: dict) -> Iterator[dict]:
        """Yield the timer transitions for a whole segment, given the preceding frame's time."""
        if transition["first_is_owned"]:
            duration = (
                0 if prev_time is None else max(transition["first"] - prev_time, 0)
            )
            yield self.timer.summarize(np.array([duration]))
        if transition["rest"]:
            yield transition["rest"]


def find_decision_frames(
    tracking: DataFrame, interval_millis: int = DECISION_INTERVAL_MILLIS
) -> DataFrame:
    """Return the first owned frame of each match and every frame at which the timer expires.

    The timer pauses while the ball is loose, and a change of carrier does not reset it.
    """
    return filter_decision_frames(
        get_frame_owners(tracking).drop("team"), interval_millis
    )


def filter_decision_frames(
    frames: DataFrame, interval_millis: int = DECISION_INTERVAL_MILLIS
) -> DataFrame:
    """Select decision frames from one row per frame with ``owner_id``, keeping other columns."""
    if interval_millis < 1:
        raise ValueError(
            "the interval between decisions must be at least a millisecond"
        )
    passthrough_cols = [
        name for name in frames.columns if name not in (*FRAME_KEY, "owner_id")
    ]
    timer_cols = {
        "time": seconds_to_millis(F.col("elapsed_s")),
        "is_owned": F.isnotnull("owner_id"),
    }
    blocks = pack_blocks(frames.withColumns(timer_cols), ["match_id"], "frame_id")
    timer = FrameTimer(DecisionTimer(interval_millis))
    return (
        replay_blocks(blocks, ["match_id"], F.col(MEMBERS_COL), timer, "decision_no")
        .filter(F.col("decision_no") > 0)
        .select(
            *FRAME_KEY,
            "decision_no",
            F.col("owner_id").alias("player_id"),
            *passthrough_cols,
        )
    )
