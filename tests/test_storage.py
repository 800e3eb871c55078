"""Tests that writes are idempotent and interrupted writes never expose partial output."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pitchframe.operators.rules import SETTINGS
from pitchframe.plans import dataset, dataset_sql, intake, intake_sql, matches
from pitchframe.schemas import FEATURES, LABELS
from pitchframe.sources import files, ingest, versions
from pitchframe.sources.dataset_csv import UploadStore, parse_lines, write_dataset
from pitchframe.sources.inputs import load, create_local_df
from pitchframe.sources.metrics_json import parse_metrics, read_metrics
from pitchframe.sources.tables import (
    BucketedTable,
    HistoryTable,
    build_id_range_filter,
    merge_table,
    read_table,
    overwrite_table,
)
from pitchframe.sources.workspace import Workspace
from tests.comparing import assert_tables_equal, get_physical_plan, run_sql, values
from tests.event_log import logged_stages

FULL_YEAR_RANGE = (date(2025, 1, 1), date(2025, 12, 31))


def inject_failure(df):
    return df.filter(F.raise_error("stopped").isNull())


def test_failed_overwrite_preserves_previous_version(spark, folder):
    overwrite_table(spark.range(3), folder)
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(inject_failure(spark.range(5)), folder)
    assert read_table(spark, folder).count() == 3
    overwrite_table(spark.range(1), folder)
    assert read_table(spark, folder).count() == 1


def test_overwrite_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    previous_df = overwrite_table(spark.range(3), str(tmp_path))
    overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert previous_df.count() == 3


def test_history_table_deduplicates_by_key(spark, folder):
    history = HistoryTable(spark, folder, "id bigint, part bigint", ["id"], "part")
    assert history.read().isEmpty()
    for start, end in [(0, 25), (20, 40), (0, 40), (0, 0)]:
        history.merge(
            spark.range(start, end).withColumn("part", F.floor(F.col("id") / 10))
        )
    assert values(history.read(), "id", by="id") == list(range(40))


def test_merge_ignores_temporary_files_from_killed_merge(spark, folder):
    spark.range(3).write.parquet(
        f"{folder}/_temporary/0/task_202503030000_0001_m_000000"
    )
    history = HistoryTable(spark, folder, "id bigint", ["id"])
    history.merge(spark.range(3))
    assert values(history.read(), "id", by="id") == [0, 1, 2]


def test_upsert_keeps_latest_row_per_key(spark, folder):
    target = BucketedTable(spark, folder, ["key"], ["key"], precedence=["frame"])
    batches = [
        [(1, 5, "a"), (2, 5, "b")],
        [(1, 4, "older")],
        [(3, 1, "c")],
        [(2, 5, "again")],
        [],
    ]
    for rows in [[], *batches]:
        target.upsert(create_local_df(spark, rows, "key int, frame int, text string"))
    assert values(target.read(), "text", by="key") == ["a", "again", "c"]


def test_upsert_reads_and_writes_only_affected_buckets(
    spark, folder, monkeypatch, tmp_path
):
    monkeypatch.delattr(files, "child_names")
    initial_df = spark.range(4000).withColumn("value", F.lit(0))
    BucketedTable(spark, folder, ["id"], ["id"], buckets=8).upsert(initial_df)
    target = BucketedTable(spark, folder, ["id"], ["id"])
    delta = spark.sql("SELECT 7L id, 1 value")
    with logged_stages(spark, tmp_path) as stages:
        target.upsert(delta)
    rows_scanned = sum(task.scanned for stage in stages for task in stage)
    rows_written = read_table(spark, folder).count()
    assert 400 < rows_written == target.read(near=delta).count() <= rows_scanned < 600
    assert values(target.read(), "id", "value", by="id") == [
        (n, n == 7) for n in range(4000)
    ]
    assert "Exchange" not in get_physical_plan(target.read())


def test_upsert_failing_before_commit_leaves_table_unchanged(
    spark, folder, monkeypatch
):
    target = BucketedTable(spark, folder, ["id"], ["id"], buckets=2)
    target.upsert(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "move")
        target.upsert(spark.range(5))
    target.upsert(spark.range(9, 10))
    assert values(target.read(), "id", by="id") == [0, 1, 9]


def test_merge_table_writes_full_snapshot(spark, folder):
    for rows in ([(1, "a"), (2, "b")], [(2, "new"), (3, "c")], []):
        merge_table(
            create_local_df(spark, rows, "key int, text string"), folder, ["key"]
        )
    actual = read_table(spark, folder).orderBy("key").collect()
    assert actual == [(1, "a"), (2, "new"), (3, "c")]


def test_id_range_filter_is_pushed_down_for_any_batch_size(spark, folder):
    target = BucketedTable(spark, folder, ["id"], ["id"], buckets=2)
    target.upsert(spark.range(-5, 60_000).withColumn("value", F.lit(1)))
    outliers_df = create_local_df(
        spark, [[-(2**63)], [59_000], [2**63 - 1], [None]], "id bigint"
    )
    for count in (0, 3, 25_000):
        filtered_df = target.read().filter(
            build_id_range_filter(spark.range(-1, count - 1).union(outliers_df), "id")
        )
        assert "PushedFilters: [Or(" in get_physical_plan(filtered_df)
        assert values(filtered_df, "id", by="id") == [*range(-1, count - 1), 59_000]
    sparse_df = spark.range(0, 60_000, 701)
    assert (
        sparse_df.filter(build_id_range_filter(sparse_df, "id")).count()
        == sparse_df.count()
    )
    assert target.read().filter(build_id_range_filter(spark.range(0), "id")).isEmpty()


def test_workspace_cleans_up_intermediate_and_released_tables(spark):
    with Workspace(spark, "test") as workspace:
        stored_df = workspace.store(spark.range(1))
        retained_df = workspace.keep(stored_df)
        released_df = workspace.keep(stored_df)
        paths = [df.inputFiles()[0] for df in (stored_df, retained_df, released_df)]
        workspace.release(released_df)
    assert [files.exists(spark, path) for path in paths] == [False, True, False]


def test_summaries_are_upserted_by_match(spark, odd_dir, small_dir, folder):
    initial = matches.match_summary(spark, odd_dir, folder).collect()
    matches.match_summary(spark, small_dir, folder)
    merged = matches.match_summary(spark, odd_dir, folder).collect()
    assert sorted(merged) == sorted(
        initial + matches.match_summary(spark, small_dir).collect()
    )


def test_export_writes_plain_csv(table, folder):
    rows = [
        dict(situation_id=1, stamina=70, goal_probability=0.1 + 0.2),
        dict(situation_id=2),
    ]
    (file,) = Path(write_dataset(table("situations", rows).coalesce(1), folder)).glob(
        "*.csv"
    )
    header = ",".join((*FEATURES, *LABELS))
    assert file.read_text().splitlines() == [
        header,
        "70,,,,,,0.30000000000000004,",
        ",,,,,,,",
    ]


def test_export_overwrites_previous_export_only_on_success(spark, table, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    first_df, second_df = (
        table("situations", [dict(stamina=value)] * value) for value in (3, 2)
    )
    paths = {write_dataset(df, str(tmp_path)) for df in (first_df, second_df)}
    with pytest.raises(Exception, match="stopped"):
        write_dataset(inject_failure(first_df), str(tmp_path))
    assert paths == {f"{tmp_path}/current"}
    recursive_options = dict(
        path=str(tmp_path), recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    for options in (dict(path=paths.pop()), recursive_options):
        assert values(
            spark.read.csv(**options, header=True), "stamina", by="stamina"
        ) == ["2", "2"]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_export_refuses_to_overwrite_unmanaged_directory(table, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        write_dataset(table("situations"), str(tmp_path))


@pytest.mark.parametrize(
    "job, statement",
    [
        (dataset.export_dataset_csv, dataset_sql.EXPORTED_DATASET),
        (dataset.import_dataset_csv, dataset_sql.IMPORTED_LINES),
    ],
    ids=["export", "import"],
)
def test_csv_jobs_are_idempotent(spark, odd_dir, folder, job, statement):
    job(spark, odd_dir, folder)
    assert_tables_equal(job(spark, odd_dir, folder), run_sql(statement, odd_dir))


def test_malformed_lines_are_quarantined_with_raw_text(spark, table, folder):
    # The malformed line is synthetic test data.
    store = UploadStore(spark, folder)
    store.import_lines(
        table("dataset_lines", [dict(file_id=1, line_no=2, line_text=" 1;2 ")])
    )
    assert store.quarantine.read().collect() == [(1, 2, "field_count", " 1;2 ")]


def test_probabilities_are_validated_at_full_precision(table):
    cases = {
        "1." + "0" * 30: "ok",
        "1." + "0" * 30 + "1": "out_of_range",
        "0.5\n": "not_number",
    }
    texts = [f"1,1,1,1,1,1,1,{probability}" for probability in cases]
    lines = [dict(file_id=1, line_no=n, line_text=text) for n, text in enumerate(texts)]
    actual = values(parse_lines(table("dataset_lines", lines)), "status", by="line_no")
    assert actual == list(cases.values())


def test_read_metrics_handles_multiline_and_missing_files(spark, tmp_path):
    (tmp_path / "metrics.json").write_text(
        json.dumps({"rows": 1600.0, "test_mae": 0.03}, indent=2)
    )
    metrics = read_metrics(spark, str(tmp_path / "metrics.json")).first()
    assert metrics.status == "ok"
    assert (metrics.total_rows, metrics.test_mae, metrics.test_loss) == (
        1600,
        0.03,
        None,
    )
    assert read_metrics(spark, str(tmp_path / "other.json")).first().status == "missing"


def test_parse_metrics_requires_single_valid_json_object(table):
    # The malformed payloads are synthetic test data.
    with_trailing_data = ["{}]", "{},{}", '{},"a":1', "{} x"]
    malformed = [
        *with_trailing_data,
        "null",
        '"{}"',
        "[{}]",
        "{'rows': 1}",
        '{"rows": 1,}',
    ]
    rows = [
        dict(run_id=n, metrics_json=text)
        for n, text in enumerate([" {\n} ", *malformed])
    ]
    actual = values(parse_metrics(table("training_runs", rows)), "status", by="run_id")
    assert actual == ["ok"] + ["broken"] * len(malformed)


def test_match_rules_upsert_is_idempotent(spark, odd_dir, folder):
    first_df = intake.match_rules_upsert(spark, odd_dir, folder)
    rerun_df = intake.match_rules_upsert(spark, odd_dir, folder)
    assert_tables_equal(
        rerun_df.select("match_id", *SETTINGS), first_df.select("match_id", *SETTINGS)
    )
    assert set(values(rerun_df, "change_kind", by="match_id")) == {"kept"}
    assert versions.get_current_version(spark, folder).number == 2


@pytest.mark.parametrize(
    "job, statement",
    [
        (intake.ingest_tracking, intake_sql.TRACKING_QUALITY),
        (intake.ingest_match_events, intake_sql.EVENT_VALIDATION_RESULTS),
    ],
    ids=["tracking", "events"],
)
def test_interrupted_load_can_be_retried_with_different_batch_count(
    spark, odd_dir, folder, monkeypatch, job, statement
):
    original_merge = HistoryTable.merge
    merge_calls = []

    def interrupt_second_merge(self, *args, **kwargs):
        merge_calls.append(self)
        if len(merge_calls) == 2:
            raise KeyboardInterrupt
        original_merge(self, *args, **kwargs)

    monkeypatch.setattr(HistoryTable, "merge", interrupt_second_merge)
    with pytest.raises(KeyboardInterrupt):
        job(spark, odd_dir, folder, instalments=1)
    assert_tables_equal(
        job(spark, odd_dir, folder, instalments=3), run_sql(statement, odd_dir)
    )
    assert_tables_equal(
        job(spark, odd_dir, folder, instalments=1), run_sql(statement, odd_dir)
    )


def test_late_rows_use_event_date_partition_and_duplicates_are_only_counted(
    spark, table, folder
):
    row = dict(x=100, y=100)
    feed = table(
        "tracking",
        [row, dict(row, delay=200_000), dict(row, frame_id=2, delay=200_000)],
    )
    store = ingest.TrackingStore(spark, folder)
    store.catch_up(feed)
    assert [path.name for path in Path(store.history.folder).glob("day=*")] == [
        "day=2025-03-03"
    ]
    report = store.report().first()
    assert (report.stored_rows, report.repeated_rows, report.late_rows) == (2, 1, 1)


def test_catch_up_loads_only_days_with_new_rows(spark, table, folder, monkeypatch):
    rows = [dict(frame_id=frame, x=100, y=100) for frame in (1, 100_000, 100_001)]
    store = ingest.TrackingStore(spark, folder)
    loaded_ranges = []
    store.catch_up(table("tracking", rows[:2]))

    def spy_on_load(self, feed, *date_range):
        loaded_ranges.append(date_range)
        ingest.FeedStore.load(self, feed, *date_range)

    monkeypatch.setattr(ingest.TrackingStore, "load", spy_on_load)
    for _ in range(2):
        store.catch_up(table("tracking", rows))
    assert loaded_ranges == [(date(2025, 3, 5), date(2025, 3, 5))]
    report = store.report().first()
    assert (report.delivered_rows, report.stored_rows) == (3, 3)


def test_batch_load_scans_feed_once(spark, table, folder):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed = table("match_events", [dict(seq=seq) for seq in range(10)])
    store = ingest.EventStore(spark, folder, table("roster", [{}]))
    store.load(feed.mapInArrow(count_rows, feed.schema), *FULL_YEAR_RANGE)
    assert rows_read.value == store.report().count() == 10


def test_load_does_not_rescan_newly_written_rows(spark, table, folder, tmp_path):
    row_count = 3000
    store = ingest.TrackingStore(spark, folder)
    rows = [
        dict(frame_id=n, x=100 if n % 100 else None, y=100) for n in range(row_count)
    ]
    table("tracking", rows).coalesce(1).write.parquet(f"{folder}/tracking.parquet")
    with logged_stages(spark, tmp_path) as stages:
        store.load(load(spark, folder, "tracking"), *FULL_YEAR_RANGE)
    assert (
        row_count
        <= sum(task.scanned for tasks in stages for task in tasks)
        < 1.1 * row_count
    )
    assert values(store.report(), "stored_rows", "no_position_rows", by="match_id") == [
        (2970, 30)
    ]


def test_deduplication_keeps_first_delivery_and_prefers_valid_row_on_tie(
    spark, table, folder
):
    valid = dict(x=100, y=100)
    invalid = dict(x=0, y=100)
    late = dict(delay=200_000)
    deliveries = [
        (invalid, valid, invalid),
        (valid, invalid | late),
        (invalid, valid | late),
        (invalid, invalid | late),
    ]
    rows = [
        dict(row, frame_id=n)
        for n, duplicates in enumerate(deliveries)
        for row in duplicates
    ]
    # Keys containing a null never match, so the valid and invalid rows are both retained.
    rows += [dict(row, frame_id=9, player_id=None) for row in (valid, valid, invalid)]
    store = ingest.TrackingStore(spark, folder)
    store.load(table("tracking"), *FULL_YEAR_RANGE)
    assert store.report().isEmpty()
    store.catch_up(table("tracking", rows))
    assert values(store.history.read(), "frame_id", by="frame_id") == [0, 1, 9]
    assert values(store.quarantine.read(), "frame_id", by="frame_id") == [2, 3, 9]
    assert values(store.report(), "delivered_rows", "repeated_rows", by="match_id") == [
        (12, 6)
    ]


def test_catch_up_without_new_rows_skips_ledger_scan(spark, odd_dir, folder, tmp_path):
    feed = load(spark, odd_dir, "match_events")
    store = ingest.EventStore(spark, folder, load(spark, odd_dir, "roster"))
    store.catch_up(feed)
    with logged_stages(spark, tmp_path) as stages:
        store.catch_up(feed)
    partition_count = len(list(Path(folder, "deliveries").glob("received_day=*")))
    assert (
        sum(task.scanned for tasks in stages for task in tasks)
        == feed.count() + partition_count
    )


def test_duplicate_events_are_counted_across_batches(spark, table, folder):
    feed = table(
        "match_events", [dict(seq=1, delay=delay) for delay in (0, 0, 80_000, 300_000)]
    )
    store = ingest.EventStore(spark, folder, table("roster", [{}]))
    store.catch_up(feed)
    store.load(feed, *FULL_YEAR_RANGE)
    assert store.history.read().count() == 1
    assert values(store.report(), "status", "deliveries", by="seq") == [("ok", 4)]


def test_event_validation_status_is_preserved_when_roster_changes(
    spark, odd_dir, table, folder
):
    for roster in (load(spark, odd_dir, "roster"), table("roster")):
        store = ingest.EventStore(spark, folder, roster)
        store.load(load(spark, odd_dir, "match_events"), *FULL_YEAR_RANGE)
    assert_tables_equal(
        store.report(), run_sql(intake_sql.EVENT_VALIDATION_RESULTS, odd_dir)
    )
