"""Tests comparing approximate and iterative jobs with exact brute-force results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pitchframe.operators import centrality, shooting
from pitchframe.operators.stamina import QUANTILES
from pitchframe.plans import models, models_sql, play, play_sql, tracking, tracking_sql
from tests.comparing import assert_tables_equal, run_sql, values


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = dict(
        zip(*run_sql(tracking_sql.STAMINA_READINGS, data_dir).to_pydict().values())
    )
    actual = tracking.stamina_quantiles(spark, data_dir).collect()
    assert {row.player_id: row.readings for row in actual} == {
        k: len(v) for k, v in exact.items()
    }
    for row in actual:
        readings = exact[row.player_id]
        for name, quantile in QUANTILES.items():
            assert row[name] in readings
            assert (
                bisect_left(readings, row[name])
                <= (quantile + 0.01) * len(readings) + 1
            )
            assert (
                bisect_right(readings, row[name])
                >= (quantile - 0.01) * len(readings) - 1
            )


def test_active_players_are_within_two_percent(spark, data_dir):
    exact = run_sql(play_sql.EXACT_ACTIVE_PLAYERS, data_dir).sort_by("event_day")
    actual = play.active_players_daily(spark, data_dir).toArrow().sort_by("event_day")
    assert_tables_equal(actual.select([0, 1]), exact.select([0, 1]))
    for name in ("day_players", "week_players", "total_players"):
        np.testing.assert_allclose(actual[name], exact[name], rtol=0.02)


def test_roc_auc_is_within_relative_tolerance(spark, data_dir):
    exact = run_sql(models_sql.EXACT_ROC_AUC, data_dir)
    assert_tables_equal(models.pass_roc_area(spark, data_dir), exact, rel=0.001)


def solve_reference_centrality(passes):
    """Return passes made, passes received and PageRank (solved as a linear system) per player."""
    players, edge_indices = np.unique(passes, return_inverse=True)
    transitions = np.zeros((len(players), len(players)))
    np.add.at(transitions, tuple(edge_indices.T), 1)
    passes_made = transitions.sum(axis=1)
    passes_received = transitions.sum(axis=0)
    transitions[passes_made == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(players)) - 0.85 * transitions.T, np.full(len(players), 0.15)
    )
    return np.column_stack([passes_made, passes_received, ranks / len(players)])


def collect_centrality(ranks_df):
    return values(
        ranks_df, "passes_made", "passes_received", "centrality", by="player_id"
    )


def test_pagerank_matches_exact_solution(spark, small_dir):
    edges = run_sql(play_sql.PASS_NETWORK, small_dir).to_pylist()
    endpoints = [(edge["passer_id"], edge["receiver_id"]) for edge in edges]
    passes = np.repeat(endpoints, [edge["passes"] for edge in edges], axis=0)
    actual = collect_centrality(play.pass_network_rank(spark, small_dir))
    np.testing.assert_allclose(actual, solve_reference_centrality(passes), rtol=1e-7)


@pytest.mark.parametrize(
    "passes",
    [
        pytest.param([(1, 2), (2, 1)], id="balanced"),
        pytest.param(
            [(1, 2), (2, 1), (3, 1), (4, 5), (4, 5), (4, 6)], id="loop and dead ends"
        ),
        pytest.param([(n, n + 1) for n in range(14)] + [(14, 12)], id="long chain"),
    ],
)
def test_pagerank_converges_on_edge_case_graphs(table, passes, monkeypatch):
    monkeypatch.setattr(centrality, "_LINKS_PER_SALT", 2)
    invalid_passes = [(1, 1), (None, 2), (1, None)]
    rows = [
        dict(seq=seq, outcome="completed", player_id=passer, receiver_id=receiver)
        for seq, (passer, receiver) in enumerate(passes + invalid_passes)
    ]
    ranks_df = centrality.pass_network_rank(table("match_events", rows + rows[:1]))
    np.testing.assert_allclose(
        collect_centrality(ranks_df), solve_reference_centrality(passes), rtol=1e-7
    )


def test_goal_threat_propagates_to_earlier_zones_in_attack(table):
    actions = [
        (100, "completed"),
        (1000, None),
        (1000, "goal"),
        (100, "intercepted"),
        (500, "wide"),
    ]
    events = [
        dict(seq=seq, outcome=outcome) for seq, (_, outcome) in enumerate(actions)
    ]
    positions = [dict(frame_id=seq, x=x, y=100) for seq, (x, _) in enumerate(actions)]
    threat_df = shooting.compute_zone_goal_threat(
        table("match_events", events), table("tracking", positions)
    )
    assert values(threat_df, "zone_x", "threat", by="zone_x") == [
        (0, 1.0),
        (5, 0.0),
        (9, 0.5),
    ]
