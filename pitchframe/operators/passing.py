"""Pass networks and pass completion metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.functions import actions
from pitchframe.functions.geometry import PITCH, Pitch
from pitchframe.functions.tactics import is_exhausted, pass_chance
from pitchframe.operators.joins import join_skewed_summary
from pitchframe.operators.situations import tracked_events
from pitchframe.schemas import EVENT_KEY


def get_completed_passes(events: DataFrame) -> DataFrame:
    """Return distinct completed passes whose passer and receiver are non-null and different."""
    is_to_other_player = F.col("player_id") != F.col("receiver_id")
    return (
        events.filter(actions.is_completed() & is_to_other_player)
        .select(*EVENT_KEY, F.col("player_id").alias("passer_id"), "receiver_id")
        .distinct()
    )


def build_pass_network(events: DataFrame) -> DataFrame:
    """Count completed passes and return passes per match, passer and receiver."""

    def make_edge(
        passer_col: str, receiver_col: str, passes_col: str, returns_col: str
    ) -> Column:
        return F.struct(
            F.col(passer_col).alias("passer_id"),
            F.col(receiver_col).alias("receiver_id"),
            F.col(passes_col).alias("passes"),
            F.col(returns_col).alias("return_passes"),
        )

    # Aggregate both directions of a pair together to avoid a self-join for the reverse edge.
    pair_cols = ("passer_id", "receiver_id")
    is_ascending = F.col("passer_id") < F.col("receiver_id")
    edge_pair = F.array(
        make_edge("low", "high", "up", "down"), make_edge("high", "low", "down", "up")
    )
    edges = (
        get_completed_passes(events)
        .groupBy(
            "match_id",
            F.least(*pair_cols).alias("low"),
            F.greatest(*pair_cols).alias("high"),
        )
        .agg(
            F.count_if(is_ascending).alias("up"),
            F.count_if(~is_ascending).alias("down"),
        )
        .select("match_id", F.inline(edge_pair))
        .filter(F.col("passes") > 0)
    )
    passer_key = ("match_id", "passer_id")
    totals = edges.groupBy(*passer_key).agg(F.sum("passes").alias("all_passes"))
    share = F.col("passes") / F.col("all_passes")
    return join_skewed_summary(edges, totals, *passer_key).select(
        *edges.columns, share.alias("passer_share")
    )


def compute_completion_by_pressure(
    events: DataFrame, tracking: DataFrame, pitch: Pitch = PITCH
) -> DataFrame:
    """Compute the completion rate of tracked passes by pressing opponent count and exhaustion."""
    return (
        tracked_events(events.filter(actions.is_resolved_pass()), tracking, pitch)
        .groupBy(
            F.col("nearby_defenders").alias("defenders"),
            is_exhausted(F.col("stamina")).alias("exhausted"),
        )
        .agg(
            F.count("*").alias("passes"),
            F.count_if(actions.is_completed()).alias("passes_completed"),
            F.count_distinct("player_id").alias("passers"),
        )
        .withColumn("completion_rate", F.col("passes_completed") / F.col("passes"))
    )


def rank_passers_over_expected(
    events: DataFrame,
    tracking: DataFrame,
    roster: DataFrame,
    top_n: int = 20,
    pitch: Pitch = PITCH,
) -> DataFrame:
    """Return each team's ``top_n`` players by completed passes minus summed pass probabilities."""
    rated_players = roster.filter(F.col("passing_accuracy").isNotNull())
    # Round so that floating-point summation order does not affect how ties are ranked.
    over_expected = F.round(F.col("passes_completed") - F.col("expected_passes"), 6)
    rank_window = Window.partitionBy("team").orderBy(over_expected.desc(), "player_id")
    return (
        tracked_events(events.filter(actions.is_resolved_pass()), tracking, pitch)
        .drop("team")
        .join(
            rated_players.select("player_id", "team", "passing_accuracy"), "player_id"
        )
        .groupBy("team", "player_id")
        .agg(
            F.count("*").alias("passes"),
            F.count_if(actions.is_completed()).alias("passes_completed"),
            F.sum(pass_chance()).alias("expected_passes"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "team",
            "place",
            "player_id",
            "passes",
            "passes_completed",
            "expected_passes",
        )
    )
