"""Player centrality in the pass network, computed with PageRank over all matches.

Ranks propagate along edges through a join and a sum, so neither the edges nor the ranks have to
fit on one machine. Passes between squads are rare, so plain power iteration converges slowly; the
ranks are therefore extrapolated every few iterations (Sidi, 2008, "Vector Extrapolation Methods
with Applications to Solution of Large Systems of Equations and to PageRank Computations").
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.joins import join_skewed_summary
from pitchframe.operators.passing import get_completed_passes
from pitchframe.session import cached
from pitchframe.sources.workspace import Workspace

_ITERATIONS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 200
_LINKS_PER_SALT = 4096


def pass_network_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each player's passes made and received, and a ``centrality`` normalized to sum to 1.

    Iterates until the relative change in every player's rank is at most ``tolerance``.
    """
    passes = get_completed_passes(events)
    with Workspace(events.sparkSession, "pass-network-rank") as workspace:
        links = workspace.store(passes.groupBy("passer_id", "receiver_id").count())
        players = workspace.keep(_compute_player_degrees(links))
        initial_ranks = players.select("player_id", "salts", F.lit(1.0).alias("rank"))
        with cached(_build_salted_edge_weights(links, players)) as edge_weights:
            ranks, total_rank = _iterate_until_converged(
                edge_weights, initial_ranks, damping, tolerance, workspace
            )

    # The rank of dangling nodes (players who never pass) is distributed uniformly, like the
    # teleport term. Omitting it from the iterations changes only the total.
    centrality = (F.col("rank") / total_rank).alias("centrality")
    return players.join(ranks, "player_id").select(
        *players.drop("salts").columns, centrality
    )


def _compute_player_degrees(links: DataFrame) -> DataFrame:
    """Return each player's pass counts and the number of ``salts`` for their outgoing edges."""
    is_passer = F.col("end") == 0
    return (
        links.select(
            "count",
            F.posexplode(F.array("passer_id", "receiver_id")).alias("end", "id"),
        )
        .groupBy(F.col("id").alias("player_id"))
        .agg(
            F.sum(F.when(is_passer, F.col("count")).otherwise(0)).alias("passes_made"),
            F.sum(F.when(~is_passer, F.col("count")).otherwise(0)).alias(
                "passes_received"
            ),
            (F.floor(F.count_if(is_passer) / _LINKS_PER_SALT) + 1).alias("salts"),
        )
    )


def _build_salted_edge_weights(links: DataFrame, players: DataFrame) -> DataFrame:
    """Weight each edge by its share of the passer's passes.

    The result is salted, partitioned and sorted once for reuse across all iterations.
    """
    outgoing_edges = links.withColumnRenamed("passer_id", "player_id")
    edge_weights = join_skewed_summary(outgoing_edges, players, "player_id").select(
        "player_id",
        F.pmod(F.xxhash64("receiver_id"), "salts").alias("salt"),
        "receiver_id",
        (F.col("count") / F.col("passes_made")).alias("share"),
    )
    # Zero-weight self-loops preserve every player and their rank history across iterations.
    self_loops = players.select("player_id", F.lit(0), "player_id", F.lit(0.0))
    spark = links.sparkSession
    target_partitions = links.count() // _LINKS_PER_SALT + 1
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    join_keys = ("player_id", "salt")
    return (
        edge_weights.union(self_loops)
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )


def _iterate_until_converged(
    edge_weights: DataFrame,
    ranks: DataFrame,
    damping: float,
    tolerance: float,
    workspace: Workspace,
) -> tuple[DataFrame, float]:
    """Return the converged ranks and their sum. Each checkpoint replaces the previous one."""
    rank_cols = [f"rank_{i}" for i in range(_ITERATIONS_PER_CHECKPOINT + 1)]
    deltas = [
        F.col(current) - F.col(previous) for previous, current in pairwise(rank_cols)
    ]
    convergence_aggs = (
        F.sum(rank_cols[-1]).alias("total"),
        F.sum(F.abs(deltas[-1])).alias("movement"),
        F.count_if(F.abs(deltas[-1]) > tolerance * F.col(rank_cols[-1])).alias(
            "unsettled"
        ),
        F.array(*(F.sum(a * b) for a in deltas for b in deltas)).alias("products"),
    )
    iteration_aggs = [
        _iteration_aggregates(rank_cols[:i], rank_cols[i], damping)
        for i in range(1, len(rank_cols))
    ]
    receiver = F.col("receiver_id").alias("player_id")
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    residual_bound = math.inf
    use_extrapolation = True
    history = None
    for _ in range(_MAX_CHECKPOINTS):
        previous_checkpoint = history
        history = ranks.withColumnRenamed("rank", rank_cols[0])
        for aggs in iteration_aggs:
            contributions = edge_weights.join(
                history.withColumn("salt", exploded_salts), ["player_id", "salt"]
            )
            history = contributions.groupBy(receiver).agg(*aggs)
        history = workspace.keep(history)
        workspace.release(previous_checkpoint)
        stats = history.agg(*convergence_aggs).first()
        if not stats.unsettled:
            return (
                history.select("player_id", F.col(rank_cols[-1]).alias("rank")),
                stats.total or 1.0,
            )

        # Disable extrapolation for good if the residual exceeds plain iteration's guaranteed bound.
        use_extrapolation &= stats.movement <= residual_bound
        residual_bound = stats.movement * damping**_ITERATIONS_PER_CHECKPOINT
        weights = (
            _solve_extrapolation_weights(stats.products)
            if use_extrapolation
            else np.eye(len(deltas))[-1]
        )
        weighted_rank = sum(
            F.col(name) * weight
            for name, weight in zip(rank_cols[1:], weights.tolist())
        )
        ranks = history.select("player_id", "salts", weighted_rank.alias("rank"))
    raise RuntimeError(f"the ranks did not settle to within {tolerance}")


def _iteration_aggregates(
    previous_cols: list[str], output_col: str, damping: float
) -> list[Column]:
    """Return aggregates over incoming edges that keep previous ranks and compute the next one."""
    is_self_loop = F.col("player_id") == F.col("receiver_id")
    incoming_rank = F.sum(F.col(previous_cols[-1]) * F.col("share"))
    return [
        *(
            F.max(F.when(is_self_loop, F.col(column))).alias(column)
            for column in ("salts", *previous_cols)
        ),
        ((1.0 - damping) + damping * incoming_rank).alias(output_col),
    ]


def _solve_extrapolation_weights(inner_products: list[float]) -> np.ndarray:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of rank deltas."""
    gram = np.reshape(
        inner_products, (_ITERATIONS_PER_CHECKPOINT, _ITERATIONS_PER_CHECKPOINT)
    )
    norms = np.sqrt(np.diag(gram))
    regularized_gram = gram / np.outer(norms, norms) + 1e-12 * np.eye(len(gram))
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return weights / weights.sum()
