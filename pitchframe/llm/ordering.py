"""Range-partitioned operations on ordered tables that avoid a global window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchframe.llm.storage import broadcast_if_small
from pitchframe.session import overridden
from pitchframe.sources.workspace import Workspace

_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 16
MAX_RANGES = 1 << 18
_RANGE_SAMPLE_SIZE_CONF = "spark.sql.execution.rangeExchange.sampleSizePerPartition"


def with_range_bucket(df: DataFrame, key: Column) -> DataFrame:
    """Add ``range``, a bucket id below ``MAX_RANGES``, non-decreasing in the non-null ``key``.

    Buckets have roughly equal row counts. Their boundaries come from a bounded sample and, unlike
    those of ``repartitionByRange``, are fixed in the query plan, so every job and retried task
    that reads the result assigns a row to the same bucket.
    """
    keyed = df.withColumn("range_key", key.cast("double"))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(num_partitions * _RANGES_PER_PARTITION, MAX_RANGES)
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(df.count(), 1))
    sample = keyed.select("range_key").sample(fraction, seed=0).toArrow()[0].to_numpy()
    bounds = np.unique(
        np.quantile(
            sample if len(sample) else [0], np.arange(1, num_ranges) / num_ranges
        )
    )
    splits = [-np.inf, *bounds.tolist(), np.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="range_key", outputCol="range"
    ).transform(keyed)
    return bucketed.withColumn("range", bucketed["range"].cast("int")).drop("range_key")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next_text`` in id order, wrapping around at the end.

    Ids are bucketed into ranges, and rows with each range's first id are replicated to the previous
    range. This shuffles the texts only once and avoids a global window over the table.

    Null ids sort first, and rows with the same id are ordered by text. Null texts stay null, a
    single row is its own successor, and empty input returns no rows.
    """
    key = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    bucketed = with_range_bucket(docs.select("doc_id", "text"), key)
    # Global windows are safe here: there is one row per range, and the range count is bounded.
    min_ids = bucketed.groupBy("range").agg(
        F.min(F.struct("doc_id"))["doc_id"].alias("first_id")
    )
    prev_range = F.lag("range").over(Window.orderBy("range"))
    lookup = min_ids.withColumn(
        "host", F.coalesce(prev_range, F.max("range").over(Window.partitionBy()))
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    replica_flags = F.when(is_first, F.lit([False, True])).otherwise(F.lit([False]))
    replicated = bucketed.join(F.broadcast(lookup), "range").withColumn(
        "visiting", F.explode(replica_flags)
    )
    partition_key = F.when(F.col("visiting"), F.col("host")).otherwise(F.col("range"))
    range_window = Window.partitionBy(partition_key).orderBy(
        "visiting", "doc_id", "text"
    )
    with_next = replicated.withColumn("next_text", F.lead("text").over(range_window))
    return with_next.filter(~F.col("visiting")).select("doc_id", "text", "next_text")


def split_by_group_size(
    df: DataFrame, group_col: str, max_rows: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by the size of their group, keyed on the non-null ``group_col``.

    Returns the rows in groups of at most ``max_rows``, and the rest (None if there are none).
    """
    sizes = df.groupBy(group_col).count()
    hot_keys = workspace.keep(sizes.filter(F.col("count") > max_rows).select(group_col))
    if hot_keys.isEmpty():
        return df, None
    hot_keys = broadcast_if_small(hot_keys)
    return df.join(hot_keys, group_col, "left_anti"), df.join(
        hot_keys, group_col, "left_semi"
    )


def with_position(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    workspace: Workspace,
) -> DataFrame:
    """Add each row's consecutive, zero-based ``position`` within its group, and the ``group_size``.

    Rows are range-partitioned, sorted and materialized, which spreads a large group over many tasks
    even if all its rows are identical. The window then runs over just one count per group and
    partition. Nulls sort first, and ties in ``order_by`` are broken arbitrarily.
    """
    with_ids = df.withColumn("position", F.monotonically_increasing_id())
    # Materialize the ids so that a retried task cannot partition identical rows differently.
    sorted_df = workspace.store(with_ids).orderBy(group_col, *order_by, "position")
    index_cols = {
        "task": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    # Limit the sort's sample size: it holds entire sort keys, which may be full texts.
    with overridden(df.sparkSession, _RANGE_SAMPLE_SIZE_CONF, str(_SAMPLES_PER_RANGE)):
        indexed = workspace.store(sorted_df.withColumns(index_cols))

    # A struct join key is never null, so rows with a null group still match.
    indexed = indexed.withColumn("piece", F.struct(group_col, "task"))
    stats = indexed.groupBy("piece").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    group_window = Window.partitionBy(F.col("piece")[group_col])
    preceding_rows = F.sum("n").over(group_window.orderBy("first")) - F.col("n")
    group_size = F.sum("n").over(group_window).alias("group_size")
    offsets = stats.select(
        "piece", (preceding_rows - F.col("first")).alias("shift"), group_size
    )
    position = (F.col("position") + F.col("shift")).alias("position")
    return indexed.join(offsets, "piece").select(*df.columns, position, "group_size")
