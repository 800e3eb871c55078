"""Scalability tests: jobs minimize scans and shuffles, and no single task processes an entire match."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchframe.operators import (
    boards,
    decisions,
    events,
    possession,
    spatial,
    stamina,
    timeline,
)
from pitchframe.operators.ball import compute_ball_trajectory
from pitchframe.operators.joins import join_skewed_summary
from pitchframe.operators.resampling import resample
from pitchframe.plans import dataset, intake, matches, models, play, tracking
from pitchframe.session import overridden
from pitchframe.sources.ingest import EventStore
from pitchframe.streaming.spells import LowStaminaAlerts
from tests.building import KICK_OFF, build_arrow_table
from tests.comparing import get_physical_plan
from tests.event_log import logged_stages


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    with (
        overridden(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        yield


def executed_plan(df):
    df.collect()
    return get_physical_plan(df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "LessThan(stamina,24.0)" in get_physical_plan(
        tracking.low_stamina(spark, small_dir)
    )
    assert "EqualTo(action_type,shot)" in get_physical_plan(
        play.shot_on_target(spark, small_dir)
    )
    read_schemas = set(
        re.findall(
            r"ReadSchema: (\S+)",
            get_physical_plan(matches.running_score(spark, small_dir)),
        )
    )
    assert read_schemas == {
        "struct<match_id:bigint,seq:bigint,team:string,outcome:string>"
    }


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (tracking.nearby_defenders, 1),
        (tracking.likely_interceptor, 1),
        (dataset.stratified_split, 0),
        (models.predict_batch, 0),
    ],
)
def test_job_has_expected_shuffle_count(spark, small_dir, job, shuffles):
    assert get_physical_plan(job(spark, small_dir)).count("Exchange") == shuffles


def test_top_passers_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(play.top_passers_over_expected(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_inference_runs_once_per_row(spark, small_dir):
    assert (
        get_physical_plan(models.advice_vs_action(spark, small_dir)).count(
            "run_network("
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        tracking.stamina_curve,
        tracking.decision_frames,
        tracking.possession_spells,
        matches.event_commentary,
        matches.full_time,
        play.pass_network,
        models.match_advice,
    ],
    ids=lambda job: job.__name__,
)
def test_reused_feed_is_scanned_once(spark, small_dir, as_if_large, job):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", executed_plan(job(spark, small_dir))
    )
    assert len([scan for scan in scans if "frame_id" in scan or "seq" in scan]) == 1


@pytest.mark.parametrize(
    "job",
    [play.shot_blocker, play.wide_shot_restarts, play.expected_goals],
    ids=lambda job: job.__name__,
)
def test_semi_join_selects_shot_frames_before_aggregation(spark, small_dir, job):
    frame_agg_pattern = r"partial_collect_set|partial_min\(struct\(centre_offset"
    child_plan = re.split(frame_agg_pattern, get_physical_plan(job(spark, small_dir)))[
        1
    ]
    assert "LeftSemi" in child_plan.partition("FileScan")[0]


def test_summary_join_splits_skewed_partition(spark, as_if_large):
    key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 40_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id")
    )
    joined_df = join_skewed_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    with (
        overridden(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
        ),
        overridden(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"),
    ):
        assert "skew=true" in executed_plan(joined_df)
    assert joined_df.count() == 40_000


def test_single_long_match_is_distributed_across_partitions(spark, table, as_if_large):
    ids = spark.range(4000).select((F.col("id") * 100).alias("id"))
    player = dict(
        match_id=1, team="A", player_id=1, receiver_id=2, x=99.0, y=99.0, stamina=50.0
    )
    constants = {
        **player,
        "has_ball": True,
        "action_type": "pass",
        "outcome": "completed",
    }
    constants |= {"ts": KICK_OFF, "end_y": 340.0}
    feed = ids.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
        | {"seq": F.col("id"), "frame_id": F.col("id"), "elapsed_s": F.col("id") / 100}
    )
    rules = table("match_rules", [{}])
    for df in (
        timeline.compute_pass_progress(feed, rules),
        boards.build_goal_banners(feed.withColumn("outcome", F.lit("goal")), rules),
        possession.get_frame_durations(feed),
        decisions.find_decision_frames(feed),
        stamina.estimate_stamina_curve(feed),
        spatial.nearby_defenders(feed),
        resample(feed, tick_millis=1000, longest_gap_millis=500),
        compute_ball_trajectory(feed, feed),
    ):
        partition_ids = (
            df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas().task
        )
        assert len(partition_ids) == 4000
        assert partition_ids.value_counts().max() < 1000


def test_null_receivers_and_single_player_readings_do_not_cause_skew(
    spark, table, as_if_large, folder, tmp_path
):
    num_rows, row_id = 40_000, F.col("id")
    timestamp = F.timestamp_seconds(1_700_000_000 + row_id)

    def generate_table(name, template_row, **columns):
        df = table(name, [template_row]).withColumn(
            "id", F.explode(F.sequence(F.lit(1), F.lit(num_rows)))
        )
        columns.update(frame_id=row_id * 25, ts=timestamp, received_at=timestamp)
        df.withColumns(columns).drop("id").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    carries = generate_table(
        "match_events", dict(seq=1), match_id=row_id, player_id=row_id
    )
    readings = generate_table("tracking", dict(stamina=9.0))
    roster = table("roster", [{}])
    rules = table("match_rules", [{}])
    with logged_stages(spark, tmp_path) as stages:
        for df in (
            events.enrich_events(carries, roster, rules),
            boards.build_event_commentary(carries, rules, roster),
            EventStore(spark, folder, roster).with_reason(carries),
        ):
            assert len(df.toArrow()) == num_rows
        alerts = LowStaminaAlerts(spark, f"{folder}/alerts")
        inbox = alerts.inbox("tracking")
        inbox.deliver(readings.union(inbox.heartbeat(KICK_OFF)))
        alerts.catch_up({"tracking": inbox.stream()})
    assert alerts.result().first().readings == num_rows
    shuffle_counts = [[task.shuffled for task in tasks] for tasks in stages]
    large_stages = [counts for counts in shuffle_counts if sum(counts) >= num_rows / 2]
    assert len(large_stages) > 8 and all(
        max(counts) < sum(counts) / 4 for counts in large_stages
    )


@pytest.fixture
def as_if_on_one_core(spark):
    """Size partitions by bytes rather than core count, as for tables large enough to saturate all cores."""
    with (
        overridden(spark, "spark.sql.files.minPartitionNum", "1"),
        overridden(
            spark, "spark.sql.adaptive.coalescePartitions.parallelismFirst", False
        ),
    ):
        yield


@pytest.fixture
def largest_share_read(spark, as_if_on_one_core, tmp_path):
    """Return a job runner that reports the largest fraction of a ~40 MB tracking file read by one task."""
    num_rows = 500_000
    template_row = build_arrow_table("tracking", [dict(x=99.0, y=99.0, stamina=50.0)])
    arrow_table = template_row.take(np.zeros(num_rows, int)).drop_columns("frame_id")
    arrow_table = arrow_table.append_column("frame_id", [np.arange(num_rows)])
    write_options = dict(
        compression="none", use_dictionary=False, row_group_size=10_000
    )
    pq.write_table(arrow_table, tmp_path / "tracking.parquet", **write_options)

    def measure_max_scan_fraction(job):
        with logged_stages(spark, tmp_path) as stages:
            job(spark, str(tmp_path))
        return max(task.scanned for tasks in stages for task in tasks) / num_rows

    return measure_max_scan_fraction


def test_ingest_input_per_task_is_bounded(largest_share_read):
    assert 0 < largest_share_read(intake.ingest_tracking) < 0.6


def test_acting_keeper_input_per_task_is_bounded(largest_share_read):
    assert (
        0
        < largest_share_read(lambda *args: tracking.acting_keeper(*args).toArrow())
        < 0.6
    )


def test_acting_keeper_plan_has_no_sort_or_aggregate_before_shuffle(table):
    plan = get_physical_plan(
        spatial.find_acting_keepers(table("tracking", [dict(y=99.0)] * 2))
    )
    _, exchange, map_side_plan = plan.partition("Exchange")
    assert exchange and "Sort" not in map_side_plan and "Aggregate" not in map_side_plan


def test_acting_keeper_task_count_scales_with_input_size(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(tracking, "_ROWS_PER_KEEPER_TASK", 200, raising=False)
    feed = table(
        "tracking", [dict(frame_id=frame_id, y=99.0) for frame_id in range(6000)]
    )
    feed.write.parquet(str(tmp_path / "tracking.parquet"))
    with logged_stages(spark, tmp_path) as stages:
        assert len(tracking.acting_keeper(spark, str(tmp_path)).toArrow()) == 6000
    assert 0 < max(task.shuffled for tasks in stages for task in tasks) < 300


def test_keeper_rows_are_deduplicated_before_shuffle(spark, table, tmp_path):
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(50_000)))
    feed = table("tracking", [dict(player_id=7, y=99.0)]).withColumn("copy", copy_index)
    with logged_stages(spark, tmp_path) as stages:
        assert [
            row.keeper_id for row in spatial.find_acting_keepers(feed).collect()
        ] == [7]
    assert max(task.shuffled for tasks in stages for task in tasks) < 10


def test_latest_owners_uses_hash_aggregate_instead_of_sort(table):
    plan = get_physical_plan(
        boards.get_latest_owners(table("tracking", [{}]), table("roster", [{}]))
    )
    first_operator = plan.partition("LocalTableScan")[0].splitlines()[-2]
    assert (
        "HashAggregate" in first_operator and "partial_max(frame_id" in first_operator
    )


def test_stamina_quantiles_shuffle_per_task_is_bounded(
    spark, as_if_on_one_core, tmp_path
):
    num_rows = 1_500_000
    id_columns = {
        name: F.xxhash64("id", F.lit(name)) for name in ("match_id", "frame_id")
    }
    feed = spark.range(num_rows).withColumns(
        id_columns | {"player_id": F.lit(1), "stamina": F.rand(1)}
    )
    with logged_stages(spark, tmp_path) as stages:
        assert [
            row.readings for row in stamina.estimate_stamina_quantiles(feed).collect()
        ] == [num_rows]
    assert max(task.shuffled for tasks in stages for task in tasks) < 0.6 * num_rows
