"""Tests for tracking operators against hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F

from pitchframe.functions.geometry import Pitch
from pitchframe.operators import decisions, possession, prediction_log, spatial, stamina
from pitchframe.session import overridden
from tests.comparing import values


@pytest.fixture
def crowded(table):
    positions = [
        ("A", 480, 200),  # exactly 20 behind the ball
        ("A", 500, 300),  # has the ball
        ("A", 481, 400),  # 19 behind the ball
        ("A", 700, 300),
        ("A", 200, 545),
        ("B", 593, 424),  # exactly 155 from the ball
        ("B", 530, 340),  # 50 from the ball, tied with the next player
        ("B", 470, 340),
        ("B", 656, 300),  # 156 from the ball
        ("B", 925, 350),  # y is at the pitch centre, which differs from the goal centre
    ]
    rows = [
        dict(player_id=player, team=team, x=x, y=y, has_ball=player == 1)
        for player, (team, x, y) in enumerate(positions)
    ]
    return table("tracking", rows * 2)


def test_press_radius_is_inclusive(crowded):
    counts = values(
        spatial.nearby_defenders(crowded), "nearby_defenders", by="player_id"
    )
    assert counts[1] == 3
    assert sum(counts[:5]) == sum(counts[5:])


def test_press_radius_is_configurable(crowded):
    counts_df = spatial.nearby_defenders(crowded, Pitch(press_radius=50))
    assert values(counts_df, "nearby_defenders", by="player_id")[1] == 2


def test_ties_are_broken_by_roster_order(crowded):
    nearest_df = spatial.find_nearest_opponents(crowded)
    assert values(nearest_df, "opponent_id", "opponent_distance", by="player_id")[
        1
    ] == (6, 50.0)
    assert values(spatial.find_acting_keepers(crowded), "keeper_id", by="team") == [
        1,
        6,
    ]


@pytest.mark.parametrize("batch_rows", [1, 3, 1000])
def test_keeper_selection_is_independent_of_arrow_batch_size(spark, table, batch_rows):
    frames = [
        [(5, 350.0), (9, None), (4, 330.0), (3, 329.0), (4, 330.0)],
        [(1, float("nan")), (2, float("inf")), (3, 900.0)],
        [(1, 341.0), (None, 339.0)],
        [(None, 300.0), (2**62 + 1, 340.0), (2**62 + 2, 340.0)],
        [(1, None)],
    ]
    rows = [
        dict(frame_id=frame, team=team, player_id=player, y=y)
        for frame, positions in enumerate(frames)
        for player, y in positions
        for team in ("A", None)
    ]
    with overridden(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        keepers = spatial.find_acting_keepers(table("tracking", rows).coalesce(1))
        actual = values(keepers, "keeper_id", "centre_offset", by=["team", "frame_id"])
    assert actual == [(4, 10.0), (3, 560.0), (None, 1.0), (2**62 + 1, 0.0)] * 2


def test_keeper_selection_ignores_players_filtered_out_by_join(crowded, table):
    roster = table("roster", [dict(player_id=player) for player in (0, 2, 5, 9)])
    keepers = spatial.find_acting_keepers(
        crowded.coalesce(1).join(roster, "player_id", "left_semi")
    )
    assert values(keepers, "keeper_id", by="team") == [2, 9]


def test_finds_interceptor_for_each_forward_pass_option(crowded):
    result_df = spatial.find_likely_interceptors(crowded)
    assert values(result_df, "receiver_id", "interceptor_id", by="receiver_id") == [
        (2, 7),
        (3, 8),
    ]


def test_pass_options_fall_back_to_all_teammates_when_none_are_ahead(crowded):
    options = spatial.find_pass_options(
        crowded.withColumn("has_ball", F.col("player_id") == 3)
    )
    actual = values(options, "receiver_id", "is_fallback", by="receiver_id")
    assert actual == [(0, True), (1, True), (2, True), (4, True)]


def make_possession_tracking(table, owner_ids, seconds_apart=1.0):
    return table(
        "tracking",
        [
            {
                "frame_id": frame,
                "elapsed_s": frame * seconds_apart,
                "player_id": owner_id or 9,
                "has_ball": owner_id is not None,
            }
            for frame, owner_id in enumerate(owner_ids)
        ],
    )


def test_loose_ball_forms_separate_possession_spell(table):
    spells = possession.build_possession_spells(
        make_possession_tracking(table, [1, 1, None, None, 3, 1])
    )
    actual = values(spells, "owner_id", "frame_count", by="spell_no")
    assert actual == [(1, 2), (None, 2), (3, 1), (1, 1)]


def test_decision_timer_pauses_while_ball_is_loose(table):
    frames = make_possession_tracking(
        table, [None, 1, 1, None, None, 2, 2, 2, 2, 2], seconds_apart=0.3
    )
    assert values(
        decisions.find_decision_frames(frames), "frame_id", by="decision_no"
    ) == [1, 6, 9]


def test_stamina_is_clamped_at_every_step(table):
    resting = [(0, False, None), (0, False, 99.5), (0, False, 1)]
    high_stamina = [*resting, (9, False, 1), (18, True, 1), (18, False, 1)]
    low_stamina = [
        (0, False, 0.5),
        (9, True, 80),
        (9, False, None),
        (None, False, None),
    ]
    rows = [
        dict(
            player_id=player,
            frame_id=frame,
            x=x,
            y=0,
            has_ball=has_ball,
            stamina=reading,
        )
        for player, samples in enumerate((high_stamina, low_stamina))
        for frame, (x, has_ball, reading) in enumerate(samples)
    ]
    curve = stamina.estimate_stamina_curve(table("tracking", rows))
    actual = values(curve, "estimated_stamina", by=["player_id", "frame_id"])
    assert actual == pytest.approx(
        [None, 99.5, 100, 99.58, 98.68, 100, 0.5, 0, 1.4, 1.4]
    )


def test_asof_join_uses_latest_complete_prediction_without_mixing_rows(table):
    scores = dict(pass_success_probability=0.5, goal_probability=0.5, fatigue_risk=0.5)
    log = [
        dict(scores, frame_id=1, caption="first"),
        dict(scores, frame_id=2, caption="incomplete", fatigue_risk=None),
        dict(scores, frame_id=3, caption=None),
    ]
    joined_df = prediction_log.join_predictions_asof(
        make_possession_tracking(table, [1] * 4), table("prediction_log", log)
    )
    captions = values(joined_df, "caption", by="frame_id")
    assert captions == ["Building first read", "first", "first", None]
