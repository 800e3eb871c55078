"""Tests against a hand-computed match. Each team needs one goal; Red requires two passes and Blue one."""

import pytest

from pitchframe.operators import boards, events, possession, setups, tallies, timeline
from tests.comparing import values

PLAY_BY_PLAY = [
    ("A", "completed", 1, "Red random pass 1/2"),
    ("A", "intercepted", 1, "Red pass intercepted by Blue #8"),
    ("B", "wide", 0, "Blue shot goes wide before required passes (0/1)"),
    ("A", "blocked", 1, "Blue wins ball from early Red shot"),
    ("B", "intercepted", 0, "Blue pass intercepted by Red #?"),
    ("A", "completed", 2, "Red random pass 2/2"),
    ("A", "goal", 0, "Red goal after required passes"),
    ("B", None, 0, "Blue carries ball"),
    ("B", "intercepted", 0, "Blue pass intercepted by Red #?"),
    ("A", "completed", 0, "Red keeps ball; target score reached"),
    ("A", "wide", 0, "Red shot goes wide before required passes (0/2)"),
    ("B", "completed", 1, "Blue random pass 1/1"),
    ("B", "goal", 0, "FULL TIME - Red 1 - 1 Blue"),
]
MATCH_SETUP = dict(
    red_target_score=1,
    blue_target_score=1,
    red_passes_per_goal=2,
    blue_passes_per_goal=1,
)


def make_first_events(count, match_id=1):
    return [
        dict(match_id=match_id, seq=seq, team=team, outcome=outcome, receiver_id=seq)
        for seq, (team, outcome, *_) in enumerate(PLAY_BY_PLAY[:count], start=1)
    ]


@pytest.fixture
def match(table):
    return table("match_events", make_first_events(13)[::-1] * 2), table(
        "match_rules", [MATCH_SETUP]
    )


@pytest.fixture
def roster(table):
    return table("roster", [dict(player_id=2, team="B", shirt_number=8)])


def test_pass_progress_persists_across_turnovers_and_stops_at_target_score(match):
    actual = values(
        timeline.compute_pass_progress(*match), "progress", "ready_to_score", by="seq"
    )
    assert actual == [
        (event[2], seq in (6, 12)) for seq, event in enumerate(PLAY_BY_PLAY, start=1)
    ]


def test_commentary_describes_each_event(match, roster):
    lines = values(
        boards.build_event_commentary(*match, roster), "commentary", by="seq"
    )
    assert lines == [line for *_, line in PLAY_BY_PLAY]


def test_last_commentary_is_derived_from_match_totals(table, roster):
    prefix_lengths = range(1, len(PLAY_BY_PLAY) + 1)
    events_df = table(
        "match_events",
        [row for count in prefix_lengths for row in make_first_events(count, count)],
    )
    rules = table(
        "match_rules", [dict(MATCH_SETUP, match_id=count) for count in prefix_lengths]
    )
    totals = tallies.compute_match_totals(
        tallies.compute_block_counts(events_df, tallies.LAST_EVENT_COLUMNS), rules
    )
    lines = values(
        boards.with_last_commentary(totals, roster), "commentary", by="match_id"
    )
    assert lines == [line for *_, line in PLAY_BY_PLAY]


def test_wide_shots_are_not_turnovers_and_passes_after_target_are_excluded(match):
    columns = ("passes", "passes_completed", "shots", "wide", "turnovers")
    actual = values(tallies.compute_team_stats(*match), *columns, by="team")
    assert actual == [(2, 3, 3, 1, 2), (1, 1, 2, 1, 2)]


def test_match_with_zero_target_scores_is_finished_without_events(table, match):
    rules = table(
        "match_rules",
        [MATCH_SETUP, dict(match_id=2, red_target_score=0, blue_target_score=0)],
    )
    actual = values(
        timeline.find_full_time_events(match[0], rules),
        "finished",
        "full_time_seq",
        by="match_id",
    )
    assert actual == [(True, 13), (True, None)]


def test_action_priors_use_team_state_before_each_event(match):
    actual = values(
        timeline.compute_action_priors(*match), "team_state", "shoot_prior", by="seq"
    )
    building = ("building", 0.12)
    ready = ("ready", 0.76)
    target_reached = ("target_reached", 0.12)
    assert actual == [
        *[building] * 6,
        ready,
        building,
        building,
        target_reached,
        target_reached,
        building,
        ready,
    ]


def test_reports_each_rule_violation_type(table, match):
    assert timeline.find_rule_violations(*match).isEmpty()
    team_outcomes = zip("AABBBA", ["goal", "goal", "completed", None, "goal", None])
    rows = [
        dict(seq=seq, team=team, outcome=outcome)
        for seq, (team, outcome) in enumerate(team_outcomes)
    ]
    violations = timeline.find_rule_violations(table("match_events", rows), match[1])
    assert values(violations, "seq", "breach", by="seq") == [
        (0, "early_goal"),
        (1, "goal_over_target"),
        (3, "ready_without_shot"),
        (5, "after_full_time"),
    ]


def test_possession_chains_end_with_shot_or_interception(match):
    chains = possession.build_possession_chains(match[0])
    assert values(chains, "team", "first_seq", "last_seq", "ending", by="chain_no") == [
        ("A", 1, 2, "intercepted"),
        ("B", 3, 3, "wide"),
        ("A", 4, 4, "blocked"),
        ("B", 5, 5, "intercepted"),
        ("A", 6, 7, "goal"),
        ("B", 8, 9, "intercepted"),
        ("A", 10, 11, "wide"),
        ("B", 12, 13, "goal"),
    ]


def test_match_summary_before_final_goal(table, match):
    summary = tallies.build_match_summary(
        table("match_events", make_first_events(12)), match[1]
    ).first()
    assert summary.asDict() == {
        **dict(match_id=1, score_a=1, score_b=0, target_a=1, target_b=1),
        **dict(progress_a=0, progress_b=1, shots_a=3, shots_b=1),
        **dict(match_minute=10, owner_id=12, finished=False),
    }


def test_events_are_enriched_with_receiver_and_team_rules(match, roster):
    columns = ("team_name", "attack_direction", "receiver_number", "passes_per_goal")
    enriched = events.enrich_events(match[0], roster, match[1])
    actual = values(enriched, *columns, "match_minute", by="seq")
    assert actual[1:3] == [("Red", 1, 8, 2, 2), ("Blue", -1, None, 1, 3)]


def test_kick_commentary_describes_action_in_progress(match, roster):
    actual = values(
        boards.build_kick_commentary(*match, roster), "caption", "commentary", by="seq"
    )
    assert [actual[seq - 1] for seq in (1, 3, 4, 7, 8)] == [
        ("Random pass", "Red random pass toward #?"),
        ("Random shot", "Blue shoots early and sends it wide (0/1)"),
        ("Random shot", "Red early shot is blocked by Blue #?"),
        ("Shoot after user passes", "Red shoots after required passes"),
        ("Random carry", "Blue carries ball"),
    ]


def test_full_time_banner_is_emitted_even_with_zero_target_scores(table, match):
    rules = table(
        "match_rules",
        [MATCH_SETUP, dict(match_id=2, red_target_score=0, blue_target_score=0)],
    )
    assert boards.build_goal_banners(match[0], rules).orderBy(
        "match_id", "seq"
    ).collect() == [
        (1, 7, 6, "Red team scored", "1 - 0", None),
        (1, 13, 10, "Blue team scored", "1 - 1", "Red 1 - 1 Blue"),
        (2, None, 1, None, None, "Red 0 - 0 Blue"),
    ]


def test_only_answers_before_first_valid_answer_are_rejected(table):
    raw_answers = ["2.5", "-1", "99999999999", " 3 ", "nonsense", "5"]
    rows = [
        dict(answer_id=i, prompt="red_target_score", typed_text=text)
        for i, text in enumerate(raw_answers)
    ]
    answers = table("setup_answers", rows * 2)
    rejected = setups.get_rejected_answers(answers)
    reasons = values(rejected, "fault", by="answer_id")
    assert reasons == ["not_whole_number", "out_of_range", "out_of_range"]
    assert tuple(setups.build_rules_from_answers(answers, rejected).first()) == (
        1,
        3,
        1,
        4,
        4,
        3,
    )
