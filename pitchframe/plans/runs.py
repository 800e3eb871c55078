"""Jobs that process artifacts from previous training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchframe.ml import runs
from pitchframe.schemas import METRICS
from pitchframe.session import resolve_output_dir
from pitchframe.sources.inputs import load
from pitchframe.sources.metrics_json import (
    parse_metrics,
    overwrite_json_records,
    cast_count_metrics,
)


def _load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_metrics(load(spark, data_dir, "training_runs"))


def read_training_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's metrics as a typed JSON record, tolerating missing and malformed files."""
    records = cast_count_metrics(_load_metrics(spark, data_dir)).select(
        "run_id", "status", *METRICS
    )
    return overwrite_json_records(
        records, resolve_output_dir(spark, out_dir, "training-metrics")
    )


def training_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a human-readable report for each run with complete metrics."""
    reports = runs.training_reports(_load_metrics(spark, data_dir), "run_id")
    runs.write_reports(reports, resolve_output_dir(spark, out_dir, "training-reports"))
    return reports


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status line for each run with its accuracy, row count and MAE."""
    return _load_metrics(spark, data_dir).select(
        "run_id", runs.status_line().alias("status_line")
    )


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping to find each run's stopping epoch and best epoch."""
    return runs.early_stopping_replay(load(spark, data_dir, "training_runs"))
