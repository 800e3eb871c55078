"""Collect per-task read metrics for each stage from the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Input and shuffle read record counts for one task."""

    scanned: int
    shuffled: int


@contextmanager
def logged_stages(spark: SparkSession, folder: Path) -> Iterator[list[list[Task]]]:
    """Log Spark events to ``folder`` and fill the yielded list with per-stage metrics on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    stages, tasks_by_stage = [], defaultdict(list)
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield stages
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            input_records = metrics["Input Metrics"]["Records Read"]
            shuffle_records = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks_by_stage[event["Stage ID"]].append(
                Task(input_records, shuffle_records)
            )
    stages += tasks_by_stage.values()
