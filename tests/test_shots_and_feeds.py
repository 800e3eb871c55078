"""Tests against hand-computed scenarios that combine event and tracking data."""

import math

import pytest

from pitchframe.operators import both_feeds, formation, shooting
from tests.comparing import values


def make_player_row(player_id, team, x, y, **extra_fields):
    return dict(player_id=player_id, team=team, x=float(x), y=float(y), **extra_fields)


def test_on_target_includes_posts_and_is_null_for_blocked_shots(table):
    cases = [
        ("goal", 282.0),
        ("wide", 398.0),
        ("goal", 398.5),
        ("blocked", 340.0),
        ("wide", None),
    ]
    rows = [
        dict(seq=seq, outcome=outcome, end_y=y)
        for seq, (outcome, y) in enumerate(cases)
    ]
    rows.append(dict(seq=9, outcome="completed"))
    shots = shooting.flag_shots_on_target(table("match_events", rows))
    assert values(shots, "on_target", by="seq") == [True, True, False, None, None]


def test_blocker_is_nearest_opponent_to_shooter(table):
    frame = [
        make_player_row(1, "A", 0, 0),
        make_player_row(2, "A", 1, 0),
        make_player_row(3, "B", 6, 8),
        make_player_row(4, "B", 3, 4),
    ]
    shots = [
        dict(seq=seq, frame_id=frame_id, outcome="blocked", receiver_id=recorded_id)
        for seq, frame_id, recorded_id in [(1, 1, 4), (2, 1, 3), (3, 7, 4)]
    ]
    result_df = shooting.find_shot_blockers(
        table("match_events", shots), table("tracking", frame)
    )
    assert values(result_df, "nearest_id", "nearest_distance", "agrees", by="seq") == [
        (4, 5.0, True),
        (4, 5.0, False),
        (None, None, None),
    ]


def test_wide_shot_keeper_is_selected_at_restart_frame(table):
    def make_frame(frame_id, owner_id, player7_y, player8_y):
        players = (
            make_player_row(1, "A", 90, 340),
            make_player_row(7, "B", 990, player7_y),
            make_player_row(8, "B", 990, player8_y),
        )
        return [
            dict(player, frame_id=frame_id, has_ball=player["player_id"] == owner_id)
            for player in players
        ]

    # The defenders swap positions while the first shot is in flight; a non-keeper collects the second shot.
    first_shot_rows = (
        make_frame(1, 1, 340, 200)
        + make_frame(2, None, 280, 260)
        + make_frame(3, 8, 200, 340)
    )
    second_shot_rows = (
        make_frame(4, 7, 340, 200)
        + make_frame(20, 1, 200, 340)
        + make_frame(25, 7, 200, 340)
    )
    shots = [dict(seq=seq, outcome="wide") for seq in (1, 20, 40)]
    tracking = table(
        "tracking", first_shot_rows + second_shot_rows + make_frame(46, 8, 200, 340)
    )
    result_df = shooting.find_wide_shot_restarts(table("match_events", shots), tracking)
    assert values(
        result_df, "restart_frame_id", "keeper_id", "recorded_id", "agrees", by="seq"
    ) == [
        (3, 8, 8, True),
        (25, 8, 7, False),
        (None, None, None, None),
    ]


def test_expected_goals_sums_shots_with_tracking_data(table):
    frame = [
        make_player_row(1, "A", 865, 300, stamina=60.0),
        make_player_row(2, "B", 900, 300),
    ]
    shots = [dict(seq=1, outcome="goal"), dict(seq=2, frame_id=1, outcome="wide")]
    shots.append(dict(seq=3, outcome="goal"))
    result_df = shooting.compute_expected_goals(
        table("match_events", shots),
        table("tracking", frame),
        table("roster", [dict(passing_accuracy=70.0)]),
        table("match_rules"),
    )
    goal_probability = 1 / (1 + math.exp(-(2.5 + 0.9 + 0.77 - 1.1 - 0.48 - 0.004)))
    assert result_df.collect() == [(1, "A", 2, 1, pytest.approx(2 * goal_probability))]


def test_match_replay_applies_events_from_next_frame(table):
    frame_times = [(1, 1), (2, 2), (4, 4.399), (5, 4.4)]
    frames = [
        dict(frame_id=frame_id, elapsed_s=time, has_ball=frame_id < 3)
        for frame_id, time in frame_times
    ]
    events = table(
        "match_events", [dict(seq=1, outcome="completed"), dict(seq=3, outcome="goal")]
    )
    rules = table("match_rules", [dict(red_target_score=1, blue_target_score=0)])
    columns = (
        "owner_id",
        "last_seq",
        "score_a",
        "progress_a",
        "finished",
        "goal_flash",
    )
    result_df = both_feeds.build_match_replay(
        table("tracking", frames * 2), events, rules
    )
    assert values(result_df, *columns, by="frame_id") == [
        (1, None, 0, 0, False, False),
        (1, 1, 0, 1, False, False),
        (None, 3, 1, 0, True, True),
        (None, 3, 1, 0, True, False),
    ]


def test_reconciliation_reports_missing_records_and_player_mismatches(table):
    owners = {1: 1, 2: None, 3: 2, 4: 3, 5: 4, 6: 5, 9: 6}
    frames = [
        dict(frame_id=frame_id, player_id=owner or 1, has_ball=bool(owner))
        for frame_id, owner in owners.items()
    ]
    passes = [
        (1, 2, 1, None),
        (2, 2, 1, 2),
        (3, 4, 9, 4),
        (4, 5, 4, 9),
        (5, 6, 5, 6),
        (6, 7, 5, 6),
    ]
    events = [
        dict(
            seq=seq,
            frame_id=frame_id,
            player_id=actor,
            receiver_id=receiver,
            outcome="completed",
        )
        for seq, frame_id, actor, receiver in passes
    ]
    result_df = both_feeds.reconcile_transfers(
        table("tracking", frames), table("match_events", events * 2)
    )
    assert values(
        result_df, "seq", "from_frame_id", "to_frame_id", "status", by="seq"
    ) == [
        (None, 3, 4, "no_event"),
        (1, 1, 3, "agreed"),
        (2, None, None, "no_transfer"),
        (3, 4, 5, "other_actor"),
        (4, 5, 6, "other_receiver"),
        (5, None, None, "no_transfer"),
    ]


def test_team_shape_excludes_off_pitch_players(table):
    positions = [(100, 100), (100, 200), (300, 100), (300, 200), (200, 150), (20, 150)]
    rectangle_rows = [
        make_player_row(i, "A", x, y, has_ball=x < 55)
        for i, (x, y) in enumerate(positions)
    ]
    collinear_rows = [
        make_player_row(10 + i, "B", 1045 - 10.1 * i, 100 + 20.3 * i) for i in range(3)
    ]
    roster = table("roster", [dict(player_id=0, home_x=103.0, home_y=104.0)])
    result_df = formation.compute_team_shape(
        table("tracking", (rectangle_rows + collinear_rows) * 2), roster
    ).orderBy("team")
    assert [tuple(row) for row in result_df.collect()] == [
        (1, "A", "attacking", 1, 145, 200, 100, 20_000, 5),
        pytest.approx((1, "B", "defending", 1, 10.1, 20.2, 40.6, 0, None), abs=1e-9),
    ]
