"""Tests for resampling, ball trajectory reconstruction and nearest-neighbour search for similar plays."""

import numpy as np
import pytest

from pitchframe.ml.advice import find_similar_plays
from pitchframe.operators import nearest
from pitchframe.operators.ball import compute_ball_trajectory
from pitchframe.operators.resampling import resample
from pitchframe.schemas import FEATURES
from pitchframe.sources.inputs import create_local_df
from tests.building import make_untrained_predictor
from tests.comparing import get_physical_plan, values
from tests.event_log import logged_stages


def readings(table, *rows, start=0):
    records = [
        dict(
            frame_id=frame_id,
            elapsed_s=(start + millis) / 1000,
            x=x,
            y=100.0,
            stamina=stamina,
        )
        for frame_id, (millis, x, stamina) in enumerate(rows)
    ]
    return table(
        "tracking", [row | {"has_ball": row["x"] is None} for row in records * 2]
    )


@pytest.mark.parametrize("start", [0, 127_000, 127_800])
def test_position_and_stamina_are_interpolated_independently_across_time_buckets(
    table, start
):
    rows = [
        (100, 100.0, 80.0),
        (300, None, 60.0),
        (500, 500.0, 101.0),
        (600, 55.0, None),
    ]
    samples = resample(readings(table, *rows, (2601, 900.0, 9.0), start=start))
    columns = ("elapsed_ms", "x", "stamina", "has_ball", "is_interpolated")
    assert values(samples, *columns, by="elapsed_ms") == [
        (start + 200, 200, 70, False, True),
        (start + 400, 400, None, True, True),
        (start + 600, 55, None, False, False),
    ]
    assert get_physical_plan(samples).count("Exchange") == 1


def test_gap_of_exactly_two_seconds_is_interpolated(table):
    samples = resample(
        readings(table, (0, 100.0, 0.0), (2000, 200.0, 100.0), start=127_000)
    )
    assert values(samples, "x", by="elapsed_ms") == pytest.approx(range(100, 201, 10))


def test_ball_moves_toward_target_until_received_or_timed_out(table):
    frame_times = {0: 0, 1: 0.5, 2: 2, 3: 2.001, 4: 3, 5: 3.1, 6: 3.2, 7: 3.3}
    tracking = [
        dict(frame_id=frame_id, elapsed_s=elapsed_s, player_id=player_id, x=x, y=340.0)
        | {"has_ball": (frame_id, player_id) in {(0, 1), (4, 2), (6, 3)}}
        for frame_id, elapsed_s in frame_times.items()
        for player_id, x in ((1, 100.0), (2, 900.0), (3, None))
    ]
    events = [
        dict(seq=1, frame_id=0, outcome="completed", receiver_id=2),
        dict(seq=2, frame_id=1, elapsed_s=0.5),
        dict(seq=3, frame_id=4, elapsed_s=3, player_id=2, outcome="goal", end_y=340.0),
    ]
    trajectory = compute_ball_trajectory(
        table("tracking", tracking), table("match_events", events * 2)
    )
    assert values(trajectory, "ball_state", "ball_x", by="frame_id") == [
        ("owned", 100),
        ("kicked", 430),
        ("kicked", 900),
        ("unknown", None),
        ("owned", 900),
        ("kicked", 966),
        ("owned", None),
        ("unknown", None),
    ]


def find_nearest_ids(spark, queries, points, scales, k):
    queries_df = create_local_df(
        spark, enumerate(queries.tolist()), "query_id bigint, point array<double>"
    )
    rows = [({"id": point_id}, point) for point_id, point in enumerate(points.tolist())]
    candidates_df = create_local_df(
        spark, rows, "candidate struct<id: bigint>, point array<double>"
    )
    neighbours_df = nearest.knn_join(queries_df, candidates_df, scales, k)
    return values(neighbours_df, "candidate.id", by=["query_id", "rank"])


@pytest.mark.parametrize("count", [0, 3, 3000])
def test_knn_join_matches_brute_force_with_ties_and_skew(spark, monkeypatch, count):
    monkeypatch.setattr(nearest, "_CELL_POINTS", 8)
    monkeypatch.setattr(nearest, "_TILE_SIDE", 7)
    rng = np.random.default_rng(4)
    scales = np.array([1.0, 3.0, 0.5])
    points = rng.integers(0, 12, (count, 3)) * (rng.random((count, 1)) > 1 / 3).astype(
        float
    )
    outliers = [[1e6, 0, 0], [1e200, 0, 0]]
    queries = np.vstack(
        [rng.integers(-4, 30, (150, 3)) / 2, np.zeros((60, 3)), outliers]
    )
    with np.errstate(over="ignore"):
        distances = np.linalg.norm((queries[:, None] - points) / scales, axis=2).round(
            9
        )
    expected = np.argsort(distances, axis=1, kind="stable")[:, :5]
    assert (
        find_nearest_ids(spark, queries, points, scales, 5) == expected.ravel().tolist()
    )


def test_distant_queries_are_not_replicated_to_every_cell(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(nearest, "_CELL_POINTS", 64)
    rng = np.random.default_rng(5)
    points = rng.random((4000, 3))
    queries = rng.random((2000, 3)) + [2, 0, 0]
    with logged_stages(spark, tmp_path) as stages:
        actual = find_nearest_ids(spark, queries, points, np.ones(3), 5)
    distances = np.linalg.norm(queries[:, None] - points, axis=2).round(9)
    assert (
        actual == np.argsort(distances, axis=1, kind="stable")[:, :5].ravel().tolist()
    )
    assert sum(task.shuffled for tasks in stages for task in tasks) < 25 * len(queries)


def test_queries_resolved_in_one_cell_are_not_reshuffled(spark, tmp_path):
    rng = np.random.default_rng(6)
    points = rng.random((50, 3))
    queries = rng.random((4000, 3))
    queries_df = create_local_df(
        spark, enumerate(queries.tolist()), "query_id bigint, point array<double>"
    )
    rows = [({"id": point_id}, point) for point_id, point in enumerate(points.tolist())]
    candidates_df = create_local_df(
        spark, rows, "candidate struct<id: bigint>, point array<double>"
    )
    with logged_stages(spark, tmp_path) as stages:
        neighbours_df = nearest.knn_join(queries_df, candidates_df, np.ones(3), 5)
    *_, write_stage = stages
    assert sum(task.scanned for task in write_stage) == len(queries)
    assert not any(task.shuffled for task in write_stage)
    distances = np.linalg.norm(queries[:, None] - points, axis=2).round(9)
    expected_ids = np.argsort(distances, axis=1, kind="stable")[:, :5].tolist()
    expected = [pair for ids in expected_ids for pair in enumerate(ids, start=1)]
    assert (
        values(neighbours_df, "rank", "candidate.id", by=["query_id", "rank"])
        == expected
    )


@pytest.mark.parametrize(
    "ids, seqs", [((1, 2), [1, 2, 9, 8]), ((1, 1), [1, 9]), ((None, None), [1, 9])]
)
def test_similar_plays_returns_one_result_set_per_request_id(spark, table, ids, seqs):
    base_features = dict.fromkeys(FEATURES, 1.0)
    rows = [
        dict(base_features, request_id=request_id, stamina=stamina)
        for request_id, stamina in zip(ids, (1.0, 9.0))
    ]
    requests = table(
        "scoring_requests",
        [*rows, *rows, dict(base_features, request_id=3, stamina=None)],
    )
    feature_exprs = {name: "1" for name in FEATURES} | {"stamina": "seq"}
    plays = table("match_events", [dict(seq=seq) for seq in range(1, 10)]).selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
    )
    similar_plays = find_similar_plays(
        requests, plays, make_untrained_predictor(), count=2
    )
    actual = values(similar_plays, "seq", "outcome", by=["request_id", "neighbour_no"])
    assert actual == [(seq, None) for seq in seqs]
