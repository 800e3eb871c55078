"""Tests that streaming jobs buffer non-final results, evict state and recover after a restart."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pitchframe.sources import versions
from pitchframe.sources.tables import HistoryTable, read_table
from pitchframe.streaming.events import LiveMatchState, PassAccuracy, TeamActivity
from pitchframe.streaming.requests import LiveRecommendations
from pitchframe.streaming.spells import LivePossession, LowStaminaAlerts
from tests.building import after_kick_off, build_arrow_table, make_untrained_predictor
from tests.comparing import values

CUTOFF = 2995


@pytest.fixture(scope="module")
def growing(odd_dir, tmp_path_factory):
    """Return directories holding the edge-case dataset as received by ``CUTOFF`` and in full.

    Adds a match in which the cutoff falls inside a frame, a possession spell, a low-stamina episode
    and a window, and between a pass and its prediction.
    """
    frames = [
        dict(match_id=9, frame_id=second) for second in range(CUTOFF - 700, CUTOFF + 9)
    ]
    carrier = dict(player_id=2, x=500.0, y=300.0, stamina=9.0, has_ball=True)
    defender = dict(player_id=1, team="B", x=510.0, y=300.0, delay=3)
    extra_rows = {
        "tracking": [
            frame | player for frame in frames for player in (carrier, defender)
        ],
        "match_events": [
            dict(frame, seq=frame["frame_id"], outcome="completed") for frame in frames
        ],
        "prediction_log": [
            dict(frame, pass_success_probability=0.9, delay=3) for frame in frames
        ],
    }
    partial_dir, full_dir = (
        tmp_path_factory.mktemp(name) for name in ("early", "whole")
    )
    for path in Path(odd_dir).iterdir():
        extra_table = build_arrow_table(path.stem, extra_rows.get(path.stem, []))
        rows = pa.concat_tables([pq.read_table(path), extra_table])
        pq.write_table(rows, full_dir / path.name)
        if "received_at" in rows.column_names:
            rows = rows.filter(pc.field("received_at") <= after_kick_off(CUTOFF))
        pq.write_table(rows, partial_dir / path.name)
    return str(partial_dir), str(full_dir)


@pytest.fixture
def feed(table):
    """Provide a helper that runs a job on new rows per feed and returns its state row count.

    If ``now`` is given, each feed also receives a heartbeat at that time.
    """

    def run_job(job, now=None, **rows_by_feed):
        streams = {}
        for name, rows in rows_by_feed.items():
            inbox = job.inbox(name)
            inbox.deliver(table(name, rows))
            if now is not None:
                inbox.deliver(inbox.heartbeat(after_kick_off(now)))
            streams[name] = inbox.stream()
        (query,) = job.start(streams, availableNow=True)
        query.awaitTermination()
        return sum(state.numRowsTotal for state in query.lastProgress.stateOperators)

    return run_job


def test_low_stamina_episode_spans_batches_and_gaps_of_exactly_five_seconds(
    spark, folder, feed
):
    job = LowStaminaAlerts(spark, folder)
    feed(job, tracking=[dict(frame_id=0, stamina=20), dict(frame_id=10, stamina=9)])
    next_batch = [
        dict(frame_id=5, stamina=23, delay=60),
        dict(frame_id=15, elapsed_s=15.001, stamina=1),
    ]
    assert feed(job, now=1000, tracking=next_batch) == 0
    assert values(job.result(), "readings", "min_stamina", by="first_frame_id") == [
        (3, 9),
        (1, 1),
    ]


def test_possession_spell_stays_open_until_match_is_idle(spark, folder, feed):
    job = LivePossession(spark, folder)
    feed(
        job,
        tracking=[dict(frame_id=second, has_ball=second > 2) for second in range(700)],
    )
    assert values(job.result(), "owner_id", "frame_count", by="first_frame_id") == [
        (None, 3)
    ]
    assert read_table(spark, job.open_spells).count() == 1
    feed(job, now=2000, tracking=[dict(frame_id=701, has_ball=True)])
    feed(job, now=3000, tracking=[])
    actual = values(job.result(), "owner_id", "frame_count", by="first_frame_id")
    assert actual == [(None, 3), (1, 698)]
    assert read_table(spark, job.open_spells).isEmpty()


def test_late_arriving_goal_corrects_match_state(spark, table, folder, feed):
    job = LiveMatchState(spark, folder, table("match_rules"))
    columns = ("goals", "passes", "progress", "ready_to_score")
    feed(
        job,
        match_events=[
            dict(seq=seq, outcome="completed") for seq in (1, 3, 5, 5000, 9000)
        ],
    )
    assert values(job.result(), *columns, by="team") == [
        (0, 5, 5, True),
        (0, 0, 0, False),
    ]
    feed(job, match_events=[dict(seq=4, outcome="goal", delay=900_000)] * 2)
    assert values(job.result(), *columns, by="team")[0] == (1, 5, 3, False)
    feed(
        job,
        match_events=[dict(seq=seq, outcome="goal", delay=990_000) for seq in (2, 4)],
    )
    assert values(job.result(), *columns, by="team")[0] == (2, 2, 0, False)


def test_requests_are_deduplicated_across_batches(spark, folder, feed):
    job = LiveRecommendations(spark, folder, make_untrained_predictor())
    feed(job, scoring_requests=[dict(request_id=1)])
    assert (
        feed(job, scoring_requests=[dict(request_id=n, delay=500_000) for n in (1, 2)])
        == 0
    )
    assert values(job.result(), "request_id", by="request_id") == [1, 2]


def test_event_is_counted_once_per_sliding_window(spark, folder, feed):
    job = TeamActivity(spark, folder)
    feed(job, match_events=[dict(seq=10, outcome="goal")])
    assert feed(job, now=1000, match_events=[dict(seq=10, outcome="goal")]) == 0
    assert values(job.result(), "goals", by="window_start") == [1, 1, 1]


def test_match_state_keeps_no_streaming_state_and_writes_one_bucket(
    spark, table, folder, feed
):
    job = LiveMatchState(spark, folder, table("match_rules"))
    history = [
        dict(match_id=1000 * n, seq=seq) for n in range(5) for seq in (1, 2**22, 2**23)
    ]
    assert feed(job, match_events=history) == 0
    assert feed(job, match_events=[dict(match_id=3000, seq=2**22 + 1)]) == 0
    written_df = read_table(spark, job.table.folder)
    assert values(written_df, "match_id", "block", by="block") == [(3000, 2**10)]
    assert versions.get_current_version(spark, job.table.folder).number == 1


def test_state_partition_count_is_configurable(spark, folder, feed):
    feed(TeamActivity(spark, folder, state_partitions=3), match_events=[dict(seq=1)])
    assert len(list(Path(folder, "checkpoints/rows/state/0").glob("[0-9]*"))) == 3


def test_predictions_and_passes_join_in_either_arrival_order(spark, folder, feed):
    job = PassAccuracy(spark, folder)
    positive_prediction = dict(pass_success_probability=0.5)
    completed_pass = dict(outcome="completed")
    early_passes = [dict(completed_pass, seq=2), dict(completed_pass, seq=3)]
    feed(
        job,
        prediction_log=[dict(positive_prediction, frame_id=1)],
        match_events=early_passes,
    )
    num_state_rows = feed(
        job,
        now=9000,
        prediction_log=[
            dict(positive_prediction, frame_id=2, elapsed_s=62),
            dict(positive_prediction, frame_id=3, elapsed_s=64),
        ],
        match_events=[dict(seq=1, outcome="intercepted", delay=500)],
    )
    assert num_state_rows == 0
    assert values(
        job.result(), "true_positives", "false_positives", by="hour_start"
    ) == [(1, 1)]


def make_predicted_pass_feeds(*seconds):
    """Build prediction and event rows for a correctly predicted completed pass at each second."""
    return dict(
        prediction_log=[
            dict(frame_id=second, pass_success_probability=0.9) for second in seconds
        ],
        match_events=[dict(seq=second, outcome="completed") for second in seconds],
    )


def test_pass_accuracy_buffers_only_rows_that_can_still_be_joined(spark, folder, feed):
    job = PassAccuracy(spark, folder)

    def get_buffered_frame_ids(feed_name):
        buffered_df = spark.read.parquet(
            f"{versions.get_current_path(spark, job.carried)}/waiting"
        )
        return values(
            buffered_df.filter(F.col("feed") == feed_name), "frame_id", by="frame_id"
        )

    assert feed(job, **make_predicted_pass_feeds(*range(2000))) == 0
    assert not list(Path(folder).glob("checkpoints/*/state"))
    assert get_buffered_frame_ids("match_events") == list(range(1339, 2000))
    assert get_buffered_frame_ids("prediction_log") == list(range(1279, 2000))
    assert values(job.result(), "true_positives", by="hour_start") == [600]
    feed(job, now=9000, **make_predicted_pass_feeds(5, 1399, 1999, 2000))
    assert (
        get_buffered_frame_ids("match_events")
        == get_buffered_frame_ids("prediction_log")
        == []
    )
    assert values(job.result(), "true_positives", by="hour_start") == [600, 1401]


def test_passes_are_buffered_while_prediction_feed_lags(spark, folder, feed):
    job = PassAccuracy(spark, folder)
    rows_by_feed = make_predicted_pass_feeds(1, 2, 9000)
    feed(job, prediction_log=[], match_events=rows_by_feed["match_events"])
    for prediction in rows_by_feed["prediction_log"]:
        assert job.result().isEmpty()
        feed(job, prediction_log=[prediction], match_events=[])
    assert values(job.result(), "true_positives", by="hour_start") == [2]


@pytest.mark.parametrize(
    "owner, step", [(HistoryTable, "merge"), (PassAccuracy, "_absorb")]
)
def test_pass_accuracy_batch_replay_is_idempotent(
    spark, folder, feed, monkeypatch, owner, step
):
    job = PassAccuracy(spark, folder)
    original_method = getattr(owner, step)

    def fail_after_step(*args):
        original_method(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(owner, step, fail_after_step)
        feed(job, **make_predicted_pass_feeds(1, 700, 2000))
    feed(job, now=9000, **make_predicted_pass_feeds())
    assert values(job.result(), "true_positives", by="hour_start") == [1, 2]
