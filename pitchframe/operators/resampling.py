"""Resample tracking data of any frame rate to a fixed interval so matches can be compared.

Interpolation only spans short gaps, so each sample depends only on nearby rows. Each player's
timeline is split into time buckets, and rows near a boundary are replicated to the adjacent
bucket. This takes a single shuffle and avoids a window over an entire match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions.clock import MAX_FRAME_MILLIS, seconds_to_millis
from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.functions.tactics import FULL_STAMINA

TICK_MILLIS = 200
# Bucket width as a multiple of the maximum gap, so about one row in thirty is replicated.
_GAPS_PER_BUCKET = 64


def resample(
    tracking: DataFrame,
    tick_millis: int = TICK_MILLIS,
    longest_gap_millis: int = MAX_FRAME_MILLIS,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Return one row per match, player and tick where the player's position can be determined.

    A position is valid if it is on the pitch, and stamina if it is between 0 and 100. Each tick
    uses the valid value at that exact time, or else interpolates between the nearest valid values
    on either side if they are at most ``longest_gap_millis`` apart. Position and stamina are
    interpolated independently and never extrapolated. ``team`` and ``has_ball`` are forward-filled
    from the latest row, valid or not.
    """
    if tick_millis < 1 or longest_gap_millis < 0:
        raise ValueError(
            "ticks must lie a positive time apart, and a gap cannot be negative"
        )
    millis = F.col("millis")
    tick = F.col("elapsed_ms")

    def can_interpolate(measurement: str) -> Column:
        gap = F.col(f"next_{measurement}.millis") - F.col(f"last_{measurement}.millis")
        return gap <= longest_gap_millis

    def interpolate_at_tick(measurement: str, field: str) -> Column:
        prev_valid = F.col(f"last_{measurement}")
        next_valid = F.col(f"next_{measurement}")
        fraction = (tick - prev_valid["millis"]) / (
            next_valid["millis"] - prev_valid["millis"]
        )
        interpolated = prev_valid[field] + fraction * (
            next_valid[field] - prev_valid[field]
        )
        exact_value = F.when(prev_valid["millis"] == tick, prev_valid[field])
        return exact_value.when(can_interpolate(measurement), interpolated).alias(field)

    # Each row generates the ticks from its own timestamp up to, but excluding, the next row's.
    first_tick = millis + F.pmod(-millis, F.lit(tick_millis))
    gap_end = F.when(can_interpolate("position"), F.col("next_position.millis"))
    end_millis = F.least(
        F.coalesce(gap_end, "last_position.millis", millis - 1),
        F.col("next_millis") - 1,
    )
    ticks = F.when(
        first_tick <= end_millis, F.sequence(first_tick, end_millis, F.lit(tick_millis))
    )
    bucketed_df = _with_adjacent_valid_values(
        _explode_time_buckets(tracking, longest_gap_millis), pitch
    )
    is_primary_bucket = F.col("stretch") == _time_bucket(millis, longest_gap_millis)
    return (
        bucketed_df.filter(is_primary_bucket)
        .withColumn("elapsed_ms", F.explode(ticks))
        .select(
            *("match_id", "player_id", "elapsed_ms", "team"),
            interpolate_at_tick("position", "x"),
            interpolate_at_tick("position", "y"),
            interpolate_at_tick("reading", "stamina"),
            "has_ball",
            (F.col("last_position.millis") != tick).alias("is_interpolated"),
        )
    )


def _time_bucket(millis: Column, longest_gap_millis: int) -> Column:
    return F.floor(millis / (_GAPS_PER_BUCKET * max(longest_gap_millis, 1)))


def _explode_time_buckets(tracking: DataFrame, longest_gap_millis: int) -> DataFrame:
    """Deduplicate rows and assign each to every bucket (``stretch``) within the maximum gap."""
    millis = F.col("millis")
    buckets = (
        _time_bucket(millis + offset, longest_gap_millis)
        for offset in (-longest_gap_millis, longest_gap_millis)
    )
    row = F.struct("millis", "frame_id", "team", "has_ball", "x", "y", "stamina")
    return (
        tracking.withColumn("millis", seconds_to_millis(F.col("elapsed_s")))
        .withColumn("stretch", F.explode(F.array_distinct(F.array(*buckets))))
        .groupBy("match_id", "player_id", "stretch")
        .agg(F.collect_set(row).alias("rows"))
        .select("match_id", "player_id", "stretch", F.inline("rows"))
    )


def _with_adjacent_valid_values(df: DataFrame, pitch: Pitch) -> DataFrame:
    """Add the last valid position and stamina at or before each row, and the next ones after it."""
    x, y, stamina = map(F.col, ("x", "y", "stamina"))
    valid_values = {
        "position": F.when(pitch.contains(x, y), F.struct("millis", x, y)),
        "reading": F.when(
            stamina.between(0, FULL_STAMINA), F.struct("millis", stamina)
        ),
    }
    bucket_window = Window.partitionBy("match_id", "player_id", "stretch").orderBy(
        "millis", "frame_id"
    )
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjacent_values = {"next_millis": F.lead("millis").over(bucket_window)}
    for name in valid_values:
        adjacent_values[f"last_{name}"] = F.last(name, ignorenulls=True).over(
            cumulative_window
        )
        adjacent_values[f"next_{name}"] = F.expr(
            f"lead({name}) IGNORE NULLS OVER "
            "(PARTITION BY match_id, player_id, stretch ORDER BY millis, frame_id)"
        )
    return df.withColumns(valid_values).withColumns(adjacent_values)
