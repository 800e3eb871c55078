"""Spark session configuration, and helpers for shared storage, checkpointing and caching."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

JOB_DEFAULTS = {
    # One match or player can account for a third of a feed. Without this, AQE skips skew join
    # optimization whenever a downstream operator could reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feeds compress to a few bytes per row, so even a megabyte is worth splitting across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    # An aggregating task holds its whole partition, and 128 MB is over 15 million feed rows.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled feed rows likewise expand to about eight times their size when grouped.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# On a cluster, streaming state is kept on disk so that it can exceed the heap size.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming and iterative jobs repeatedly use the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` value."""
    builder = SparkSession.builder.appName("pitchframe")
    if master:
        builder = builder.master(master)
    return configure_session(
        builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default job settings without overriding any that are already set."""
    for name, value in (
        JOB_DEFAULTS | ({} if is_local(spark) else CLUSTER_DEFAULTS)
    ).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, name: str, value: str | bool) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchframe-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, or a unique path for this run under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark)}/pitchframe/{job_name}-{uuid.uuid4().hex}"
    )


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint that survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
