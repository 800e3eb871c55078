"""Event enrichment and player-level aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.clock import match_minute, to_utc_date
from pitchframe.functions.teams import attack_direction, team_name
from pitchframe.operators.joins import join_optional
from pitchframe.operators.rules import passes_per_goal, target_score
from pitchframe.schemas import EVENT_KEY

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.5%.
_SKETCH_LG_K = 15


def enrich_events(events: DataFrame, roster: DataFrame, rules: DataFrame) -> DataFrame:
    """Add actor, receiver and team rule columns to distinct events. Unmatched events are kept."""
    actors = roster.select(
        "player_id",
        F.col("shirt_number").alias("actor_number"),
        F.col("role_name").alias("actor_role"),
        F.col("passing_accuracy").alias("actor_accuracy"),
    )
    receivers = roster.select(
        F.col("player_id").alias("receiver_id"),
        F.col("team").alias("receiver_team"),
        F.col("shirt_number").alias("receiver_number"),
        F.col("role_name").alias("receiver_role"),
    )
    team = F.col("team")
    return (
        events.select(*EVENT_KEY, "team", "player_id", "receiver_id", "elapsed_s")
        .distinct()
        .join(rules, "match_id", "left")
        .join(actors, "player_id", "left")
        .transform(join_optional, receivers, "receiver_id", EVENT_KEY)
        .select(
            *EVENT_KEY,
            team_name(team).alias("team_name"),
            attack_direction(team).alias("attack_direction"),
            *actors.columns[1:],
            *receivers.columns[1:],
            target_score(team).alias("target_score"),
            passes_per_goal(team).alias("passes_per_goal"),
            match_minute(F.col("elapsed_s"), F.col("match_seconds")).alias(
                "match_minute"
            ),
        )
    )


def compute_player_totals(events: DataFrame) -> DataFrame:
    """Aggregate attacking and defensive totals across matches for each player, rostered or not."""
    is_actor = F.col("side") == 0
    count_conditions = {
        "passes": is_actor & actions.is_pass(),
        "passes_completed": is_actor & actions.is_completed(),
        "shots": is_actor & actions.is_shot(),
        "goals": is_actor & actions.is_goal(),
        "turnovers": is_actor & actions.is_turnover(),
        "passes_received": ~is_actor & actions.is_completed(),
        "interceptions": ~is_actor & actions.has_outcome("intercepted"),
        "blocks": ~is_actor & actions.has_outcome("blocked"),
        "passes_resolved": is_actor & actions.is_resolved_pass(),
    }
    participants = F.posexplode(F.array("player_id", "receiver_id")).alias(
        "side", "player_id"
    )
    return (
        events.select(*EVENT_KEY, "player_id", "receiver_id", "action_type", "outcome")
        .distinct()
        .select("match_id", "action_type", "outcome", participants)
        .filter(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count_distinct("match_id").alias("match_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .withColumn(
            "completion_rate", F.try_divide("passes_completed", "passes_resolved")
        )
        .drop("passes_resolved")
    )


def estimate_daily_active_players(events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct player counts for each UTC day.

    Each day is pre-aggregated to one HyperLogLog sketch, so the windows process one small row
    per calendar day.
    """
    dated_events = events.withColumn("event_day", to_utc_date("ts"))
    match_counts = dated_events.groupBy("event_day").agg(
        F.count_distinct("match_id").alias("match_count")
    )
    sketches = dated_events.groupBy("event_day").agg(
        F.hll_union(
            F.hll_sketch_agg("player_id", _SKETCH_LG_K),
            F.hll_sketch_agg("receiver_id", _SKETCH_LG_K),
        ).alias("players")
    )
    day_window = Window.orderBy(F.unix_date("event_day"))
    window_starts = {
        "day_players": 0,
        "week_players": -6,
        "total_players": Window.unboundedPreceding,
    }
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("players").over(day_window.rangeBetween(start, 0))
        )
        for name, start in window_starts.items()
    }
    return (
        match_counts.join(sketches, "event_day").withColumns(estimates).drop("players")
    )
