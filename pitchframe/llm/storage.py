"""Table loading and vocabulary path resolution for corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchframe.llm.batches import PORTION_BYTES
from pitchframe.session import configure_session

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BROADCAST_IDS = 4_000_000


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, with Arrow batches sized for long texts."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, PORTION_BYTES)
    return configure_session(spark).read.parquet(f"{data_dir}/{table}.parquet")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary path in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver reads it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a materialized ID list if it is small enough, to filter texts without a shuffle.

    Larger lists fall back to a regular join, with the same result.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
