"""Player workload and stamina metrics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.clock import MAX_FRAME_MILLIS, match_phase, seconds_to_millis
from pitchframe.functions.geometry import distance
from pitchframe.functions.tactics import (
    EXHAUSTION_THRESHOLD,
    FULL_STAMINA,
    is_exhausted,
)
from pitchframe.operators.running import (
    MEMBERS_COL,
    LastNonNull,
    pack_blocks,
    with_running_aggregates,
)
from pitchframe.operators.situations import with_minute
from pitchframe.operators.stepwise import replay_blocks
from pitchframe.schemas import TRACKING_KEY

# Stamina change per second when running with the ball, running without it, and resting.
CARRYING_RATE = -0.9
RUNNING_RATE = -0.42
RESTING_RATE = 1.4

# A player has moved if the squared distance between two positions exceeds this threshold.
STATIONARY_SQUARED_DISTANCE = 3.0

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_APPEARANCE_KEY = ["match_id", "player_id"]
_MOVEMENT_COLUMNS = ("x", "y", "elapsed_s", "has_ball")


@dataclass(frozen=True)
class ClampedSum:
    """A ``StepRule`` for a running sum that starts at 0 and is clamped to ``[0, capacity]``.

    Any sequence of steps shifts the level by their sum, clamped between the results of applying
    the same steps starting from 0 and starting from ``capacity``.
    """

    capacity: float

    start = 0.0
    result_type = "double"
    transition_type = "struct<change: double, from_empty: double, from_full: double>"

    def summarize(self, steps: np.ndarray) -> dict:
        return {
            "change": steps.sum(),
            "from_empty": self.replay(0.0, steps)[-1],
            "from_full": self.replay(self.capacity, steps)[-1],
        }

    def compose(self, first: dict, second: dict) -> dict:
        return {
            "change": first["change"] + second["change"],
            "from_empty": self.advance(first["from_empty"], second),
            "from_full": self.advance(first["from_full"], second),
        }

    def advance(self, state: float, transition: dict) -> float:
        unclamped = state + transition["change"]
        return min(max(unclamped, transition["from_empty"]), transition["from_full"])

    def replay(self, state: float, steps: np.ndarray) -> np.ndarray:
        levels = state + np.cumsum(steps)
        # Each iteration clamps the running sum at the first bound it crosses. The result is correct
        # up to the point where it crosses the opposite bound.
        while (
            out_of_bounds := np.flatnonzero((levels < 0) | (levels > self.capacity))
        ).size:
            tail = levels[out_of_bounds[0] :]
            if tail[0] < 0:
                tail -= np.minimum.accumulate(tail)
            else:
                tail[:] = self.capacity - (np.maximum.accumulate(tail) - tail)
        return levels


@dataclass(frozen=True)
class StaminaEstimator:
    """A ``StepRule`` that estimates stamina from a block of one player's unordered tracking rows.

    The state is the stamina level (``None`` before the first reading) and the last movement sample.
    A block's first delta depends on the preceding sample, so it cannot be computed in isolation.
    The transition therefore stores the ``first`` and ``last`` samples, the effect of the remaining
    deltas (``rest``), and the final level if the block starts with no known level (``fresh``).
    """

    still: float
    reservoir: ClampedSum = ClampedSum(FULL_STAMINA)

    start = (None, None)
    result_type = "double"
    transition_type = (
        "struct<first: array<double>, last: array<double>, fresh: double, "
        f"rest: {ClampedSum.transition_type}>"
    )

    def summarize(self, steps: dict[str, np.ndarray]) -> dict:
        sort_indices, samples = _sort_by_frame(steps)
        deltas = self._changes(samples)
        seeded_deltas = _seed_with_first_reading(deltas, steps["stamina"][sort_indices])
        level = self.reservoir.replay(0.0, _sanitize_deltas(seeded_deltas))[-1]
        return {
            "first": samples[0].tolist(),
            "last": samples[-1].tolist(),
            "fresh": None if np.isnan(seeded_deltas).all() else level,
            "rest": self.reservoir.summarize(_sanitize_deltas(deltas)),
        }

    def compose(self, first: dict, second: dict) -> dict:
        return {
            "first": first["first"],
            "last": second["last"],
            "fresh": self.advance((first["fresh"], first["last"]), second)[0],
            "rest": self.reservoir.compose(
                first["rest"], self._whole(first["last"], second)
            ),
        }

    def advance(self, state: tuple, transition: dict) -> tuple:
        level, prev_sample = state
        if level is None:
            return transition["fresh"], transition["last"]
        return (
            self.reservoir.advance(level, self._whole(prev_sample, transition)),
            transition["last"],
        )

    def replay(self, state: tuple, steps: dict[str, np.ndarray]) -> np.ndarray:
        """Return the stamina level at each row, or NaN where the delta is unknown."""
        (level, prev_sample), (sort_indices, samples) = state, _sort_by_frame(steps)
        if level is None:
            deltas = _seed_with_first_reading(
                self._changes(samples), steps["stamina"][sort_indices]
            )
        else:
            deltas = self._changes(np.vstack([prev_sample, samples]))[1:]
        levels = self.reservoir.replay(level or 0.0, _sanitize_deltas(deltas))
        return np.where(np.isnan(deltas), np.nan, levels)[np.argsort(sort_indices)]

    def _whole(self, prev_sample: list[float], transition: dict) -> dict:
        """Return the full ``ClampedSum`` transition, including the delta from ``prev_sample``."""
        boundary_deltas = _sanitize_deltas(
            self._changes(np.array([prev_sample, transition["first"]]))
        )
        return self.reservoir.compose(
            self.reservoir.summarize(boundary_deltas), transition["rest"]
        )

    def _changes(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's stamina delta since the previous sample, or NaN for the first."""
        dx, dy, dt, _ = np.diff(samples, axis=0, prepend=np.nan).T
        squared_distance = dx**2 + dy**2
        moving_rate = np.where(samples[:, 3], CARRYING_RATE, RUNNING_RATE)
        rate = np.where(squared_distance <= self.still, RESTING_RATE, moving_rate)
        return np.where(np.isnan(squared_distance), 0.0, rate) * dt


def _sort_by_frame(columns: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sort_indices = np.argsort(columns["frame_id"])
    return (
        sort_indices,
        np.column_stack([columns[name] for name in _MOVEMENT_COLUMNS])[sort_indices],
    )


def _seed_with_first_reading(deltas: np.ndarray, readings: np.ndarray) -> np.ndarray:
    """Use the first reading as the initial delta from 0, setting earlier deltas to NaN."""
    has_reading = ~np.isnan(readings)
    return np.where(np.cumsum(has_reading) > has_reading, deltas, readings)


def _sanitize_deltas(deltas: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(deltas), 0.0, deltas).clip(-FULL_STAMINA, FULL_STAMINA)


def filter_low_stamina(
    tracking: DataFrame, threshold: float = EXHAUSTION_THRESHOLD
) -> DataFrame:
    """Return the distinct tracking rows with a stamina reading below ``threshold``."""
    exhausted_df = tracking.filter(is_exhausted(F.col("stamina"), threshold))
    return exhausted_df.select(*TRACKING_KEY, "team", "elapsed_s", "stamina").distinct()


def _with_previous_row(tracking: DataFrame) -> DataFrame:
    """Add a ``previous`` struct with the player's preceding position and time in the match."""
    previous_row_agg = {"previous": LastNonNull(F.struct("x", "y", "elapsed_s"))}
    samples = tracking.select(*TRACKING_KEY, *_MOVEMENT_COLUMNS, "stamina")
    return with_running_aggregates(
        samples, _APPEARANCE_KEY, ["frame_id"], before=previous_row_agg
    )


def estimate_stamina_curve(
    tracking: DataFrame, stationary_threshold: float = STATIONARY_SQUARED_DISTANCE
) -> DataFrame:
    """Estimate stamina from movement alone, starting at the player's first reading in the match.

    The estimate is clamped to [0, 100] at every step, so resting at full stamina has no effect.
    """
    samples = tracking.select(*TRACKING_KEY, *_MOVEMENT_COLUMNS, "stamina")
    blocks = pack_blocks(samples, _APPEARANCE_KEY, "frame_id")
    levels = replay_blocks(
        blocks,
        _APPEARANCE_KEY,
        F.col(MEMBERS_COL),
        StaminaEstimator(stationary_threshold),
        "level",
    )
    return levels.select(
        *TRACKING_KEY, F.nanvl("level", F.lit(None)).alias("estimated_stamina")
    )


def compute_player_workload(tracking: DataFrame) -> DataFrame:
    """Compute movement and exhaustion metrics per player and match, excluding tracking gaps."""
    step_distance = distance(F.col("previous"), F.struct("x", "y"))
    step_millis = seconds_to_millis(F.col("elapsed_s")) - seconds_to_millis(
        F.col("previous.elapsed_s")
    )
    is_valid_step = step_distance.isNotNull() & step_millis.between(1, MAX_FRAME_MILLIS)
    tracked_distance = F.when(is_valid_step, step_distance).otherwise(0.0)
    tracked_s = F.sum(F.when(is_valid_step, step_millis).otherwise(0)) / 1000.0
    return (
        _with_previous_row(tracking)
        .groupBy(*_APPEARANCE_KEY)
        .agg(
            F.count("*").alias("frame_count"),
            F.sum(tracked_distance).alias("distance_px"),
            F.sum(F.when(F.col("has_ball"), tracked_distance).otherwise(0.0)).alias(
                "distance_with_ball_px"
            ),
            tracked_s.alias("tracked_s"),
            F.try_divide(F.sum(tracked_distance), tracked_s).alias("mean_speed"),
            F.min("stamina").alias("min_stamina"),
            F.count_if(is_exhausted(F.col("stamina"))).alias("exhausted_frames"),
        )
    )


def _get_distinct_readings(tracking: DataFrame, *extra_cols: str) -> DataFrame:
    readings = tracking.filter(F.col("stamina").isNotNull())
    return readings.select(*TRACKING_KEY, "stamina", *extra_cols).distinct()


def compute_stamina_by_phase(
    tracking: DataFrame, roster: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute mean stamina and the fraction of exhausted readings by role and 15-minute phase."""
    # Pre-aggregate so that only six rows per player are joined to the roster.
    player_totals = (
        with_minute(_get_distinct_readings(tracking, "elapsed_s"), rules)
        .groupBy("player_id", match_phase(F.col("match_minute")).alias("phase"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("stamina").alias("stamina"),
            F.count_if(is_exhausted(F.col("stamina"))).alias("exhausted"),
        )
    )
    reading_count = F.sum("readings")
    return (
        player_totals.join(roster.select("player_id", "role_name"), "player_id", "left")
        .groupBy(F.coalesce("role_name", F.lit("unknown")).alias("role_name"), "phase")
        .agg(
            reading_count.alias("readings"),
            (F.sum("stamina") / reading_count).alias("mean_stamina"),
            (F.sum("exhausted") / reading_count).alias("exhausted_share"),
        )
    )


def estimate_stamina_quantiles(
    tracking: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each player's p10, p50 and p90 stamina using mergeable quantile sketches."""
    approx_quantiles = F.percentile_approx(
        "stamina", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _get_distinct_readings(tracking)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("readings"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )
