"""Base classes and shared utilities for streaming jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pitchframe.functions.clock import is_on_time, to_utc_date
from pitchframe.session import cached, is_local, overridden
from pitchframe.sources import files, versions
from pitchframe.sources.tables import BucketedTable, HistoryTable, overwrite_table
from pitchframe.streaming.feeds import WATERMARK_DELAY, Inbox

Feeds = Mapping[str, DataFrame]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Concurrently active ids tend to be close together, so each run of 256 ids shares a bucket.
_RUN_BITS = 8


@dataclass(frozen=True, eq=False)
class LiveJob(ABC):
    """A set of streaming queries that store their checkpoints and output in ``folder``.

    Feeds are streaming DataFrames from any source, keyed by table name.

    ``state_partitions`` is the number of state store partitions, fixed on first start for the life
    of the checkpoint. It defaults to ``spark.sql.shuffle.partitions`` regardless of the available
    executors. If that is unset in a local session, one partition per core is used instead.

    ``state_buckets`` is the bucket count of each match state table, fixed by its first batch. Every
    batch rewrites the affected buckets, so set it high enough to keep each bucket small.
    """

    spark: SparkSession
    folder: str
    state_partitions: int | None = field(default=None, kw_only=True)
    state_buckets: int = field(default=BucketedTable.buckets, kw_only=True)

    # Feeds that are read with a watermark and must therefore arrive in delivery order.
    watermarked: ClassVar[tuple[str, ...]] = ()
    # Whether batch size can be unbounded because rows bypass the state store.
    takes_any_batch: ClassVar[bool] = False

    @abstractmethod
    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output produced so far."""

    def result_at_end(self, recordings: Feeds) -> DataFrame:
        """Return the output as if the feeds ended with the already processed ``recordings``.

        Jobs with pending output compute it from the last recorded rows, without modifying state.
        """
        return self.result()

    def inbox(self, table: str) -> Inbox:
        """Return the job's landing folder for a feed that has no other source."""
        return Inbox(self.spark, f"{self.folder}/inbox/{table}", table)

    def start(self, feeds: Feeds, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume the job, with a ``trigger`` such as ``processingTime="5 seconds"``."""
        partitions = self.state_partitions or self.spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        if not partitions and is_local(self.spark):
            partitions = self.spark.sparkContext.defaultParallelism
        with overridden(
            self.spark,
            _SHUFFLE_PARTITIONS_KEY,
            partitions or self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
        ):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    queryName=self._checkpoint(name),
                    checkpointLocation=self._checkpoint(name),
                )
                for name, writer in self.writers(feeds).items()
            ]

    def catch_up(self, feeds: Feeds) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(feeds, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _checkpoint(self, query_name: str) -> str:
        return f"{self.folder}/checkpoints/{query_name}"

    def match_table(
        self,
        name: str,
        keys: Sequence[str] = ("match_id",),
        placed_by: Sequence[str] = ("match_id",),
        precedence: Sequence[str] = (),
    ) -> BucketedTable:
        """Return a job state table, bucketed by ranges of the integer keys in ``placed_by``."""
        folder = f"{self.folder}/{name}"
        bucket_exprs = [F.shiftright(key, _RUN_BITS) for key in placed_by]
        return BucketedTable(
            self.spark, folder, keys, bucket_exprs, precedence, self.state_buckets
        )

    def provisional(self, rows: DataFrame) -> DataFrame:
        """Overwrite the provisional output, which later data may still change."""
        return overwrite_table(rows, f"{self.folder}/provisional")


def is_after(timestamp: Column, micros: int | None) -> Column:
    """Check whether ``timestamp`` is after ``micros``. Always true if ``micros`` is ``None``."""
    return (
        F.lit(True) if micros is None else timestamp > F.timestamp_micros(F.lit(micros))
    )


@dataclass(frozen=True, eq=False)
class Backlog:
    """The on-time ``rows`` that a micro-batch must process. Rows up to the ``watermark`` are final.

    A streaming aggregation would write every row of a batch to the state store, only to evict
    nearly all of them again. Instead, only rows after the watermark are saved for the next batch.
    """

    rows: DataFrame
    watermark: int | None

    @classmethod
    def of(cls, batch: DataFrame, state: versions.Version | None) -> Backlog:
        """Drop late rows from ``batch`` and add the pending rows saved in ``state``."""
        spark = batch.sparkSession
        rows = batch.filter(is_on_time())
        delay_micros = WATERMARK_DELAY // timedelta(microseconds=1)
        watermarks = [batch.agg(F.max(F.unix_micros("ts")) - delay_micros).first()[0]]
        if state:
            prev_watermark = json.loads(
                files.read_bytes(spark, f"{state.path}/_backlog/watermark")
            )
            pending_rows = spark.read.schema(batch.schema).parquet(
                f"{state.path}/_backlog/rows"
            )
            rows = rows.filter(is_after(F.col("ts"), prev_watermark)).union(
                pending_rows
            )
            watermarks.append(prev_watermark)
        return cls(
            rows,
            max((micros for micros in watermarks if micros is not None), default=None),
        )

    def final(self) -> DataFrame:
        """Return the rows of finalized frames, which can receive no more on-time rows."""
        return self.rows.filter(~is_after(F.col("ts"), self.watermark))

    def save(self, df: DataFrame, path: str) -> None:
        """Write the watermark and the rows of ``df`` after it to the new version at ``path``."""
        pending_rows = df.filter(is_after(F.col("ts"), self.watermark))
        pending_rows.distinct().write.parquet(f"{path}/_backlog/rows")
        watermark_json = json.dumps(self.watermark).encode()
        files.write_bytes(df.sparkSession, f"{path}/_backlog/watermark", watermark_json)


class WindowedJob(LiveJob):
    """A job that appends finalized time windows. Spark's file sink writes each exactly once."""

    # Name of the output column that holds the window start time.
    window_start: ClassVar[str]

    @property
    def lookback(self) -> timedelta:
        """How far a row can precede a window's start and still affect that window."""
        return timedelta()

    @abstractmethod
    def rows(self, feeds: Feeds) -> DataFrame:
        """Return the stream of finalized output rows."""

    def writers(self, feeds: Feeds) -> dict[str, DataStreamWriter]:
        sink = self.rows(feeds).writeStream.format("parquet")
        return {"rows": sink.option("path", f"{self.folder}/rows")}

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows")

    def result_at_end(self, recordings: Feeds) -> DataFrame:
        # Windows are finalized in time order, so any after the last written window are still open.
        written = self.result()
        start = F.col(self.window_start)
        last_start = written.agg(F.max(F.unix_micros(start))).first()[0]
        is_recent = is_after(F.col("ts") + F.lit(self.lookback), last_start)
        recent = {table: rows.filter(is_recent) for table, rows in recordings.items()}
        return written.union(
            self.provisional(self.rows(recent).filter(is_after(start, last_start)))
        )


@dataclass(frozen=True)
class TimeSeriesTable:
    """A ``HistoryTable`` for streaming output, partitioned and pruned by event time ``ts``.

    A batch covers a short time range, so merging it skips nearly all stored data.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    @property
    def _history(self) -> HistoryTable:
        # Parquet keeps no usable statistics for Spark's default timestamps, but does for integers.
        schema = f"{self.schema}, micros bigint, day date"
        return HistoryTable(self.spark, self.folder, schema, self.keys, "day", "micros")

    def merge(self, rows: DataFrame) -> None:
        """Append the rows whose key is not yet in the table."""
        with_time_cols = rows.withColumns(
            {"micros": F.unix_micros("ts"), "day": to_utc_date("ts")}
        )
        with cached(with_time_cols) as cached_rows:
            self._history.merge(cached_rows)

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._history.read().drop("micros", "day")

    def last_micros(self) -> int | None:
        """Return the latest event time, if any, reading only the last day's partition."""
        names = files.child_names(self.spark, self.folder)
        day_dirs = [name for name in names if name.startswith("day=")]
        if not day_dirs:
            return None
        last_day = self.spark.read.schema("micros bigint").parquet(
            f"{self.folder}/{day_dirs[-1]}"
        )
        return last_day.agg(F.max("micros")).first()[0]


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that caches each batch and passes it to ``handler``, which must be idempotent.

    Empty batches are skipped, except for the first batch, so ``handler`` can create its tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as rows:
            if rows.count() or batch_id == 0:
                # Stateful queries disable adaptive execution. The count has committed their state,
                # so re-enable it to split skewed joins in the remaining batch work.
                with overridden(rows.sparkSession, "spark.sql.adaptive.enabled", True):
                    handler(rows, batch_id)

    return stream.writeStream.foreachBatch(process_batch)
