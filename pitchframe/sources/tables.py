"""Idempotent write patterns for Parquet tables, all safe to retry after an interruption."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchframe.session import cached
from pitchframe.sources import files, versions

_MANIFEST_FILE = "_buckets.json"
_MAX_FILTER_RANGES = 16
_BUCKETS_PER_DOUBLING = 128


def build_id_range_filter(rows: DataFrame, id_column: str) -> Column:
    """Build a filter matching a superset of the ids in ``rows``, to prune a table before a join.

    The filter consists of a few id ranges, which allows data skipping with Parquet statistics.
    Ids are grouped into a bounded number of log-scale buckets regardless of their cardinality,
    and the ranges are split at the widest gaps.
    """
    id_value = F.col(id_column).cast("double")
    bucket = F.floor(
        F.signum(id_value) * F.log2(F.abs(id_value) + 1) * _BUCKETS_PER_DOUBLING
    )
    bucket_bounds = (
        rows.groupBy(bucket).agg(F.min(id_column), F.max(id_column)).dropna()
    )
    ranges = sorted((low, high) for _, low, high in bucket_bounds.collect())
    if not ranges:
        return F.lit(False)
    gaps = (
        (before, after)
        for (_, before), (after, _) in pairwise(ranges)
        if after > before + 1
    )
    widest_gaps = nlargest(
        _MAX_FILTER_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = sorted([ranges[0][0], *chain(*widest_gaps), ranges[-1][1]])
    return reduce(
        or_, (F.col(id_column).between(*id_range) for id_range in batched(bounds, 2))
    )


def overwrite_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read back the new version."""
    spark = rows.sparkSession
    with versions.new_version(spark, folder) as path:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table written by ``overwrite_table``."""
    return spark.read.parquet(versions.get_current_path(spark, folder))


def upsert_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``precedence`` values per key; ties go to ``updates``."""
    flagged_updates = updates.withColumn("_changed", F.lit(True))
    combined = target.withColumn("_changed", F.lit(False)).unionByName(flagged_updates)
    row = F.struct(*updates.columns)
    rank = F.struct(*precedence, "_changed")
    return (
        combined.groupBy(*keys).agg(F.max_by(row, rank).alias("_row")).select("_row.*")
    )


def merge_table(updates: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into the table in ``folder``, creating it or rewriting it in full."""
    if version := versions.get_current_version(updates.sparkSession, folder):
        target = updates.sparkSession.read.schema(updates.schema).parquet(version.path)
        updates = upsert_rows(target, updates, keys)
    return overwrite_table(updates, folder)


@dataclass(frozen=True)
class HistoryTable:
    """An append-only Parquet table of immutable facts, with one row per key.

    A merge appends only rows with new keys, so it is idempotent and a retry completes a partial
    write. It scans only the partitions of the incoming rows, filtered to their range of
    ``narrow_by`` (by default the first key). Duplicates of a row must have the same value in that
    column and in ``partition``, which must be a date or integer column.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition: str | None = None
    narrow_by: str | None = None

    def read(self) -> DataFrame:
        """Read all rows. The result is empty before the first merge."""
        files.make_dirs(self.spark, self.folder)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def merge(
        self,
        rows: DataFrame,
        unless_in: Sequence[HistoryTable] = (),
        extent: Row | None = None,
    ) -> None:
        """Append the ``rows`` whose key is in neither this table nor any ``unless_in`` table.

        ``rows`` must be unique by key. They are evaluated twice unless ``extent`` is given, so
        cache them if they are expensive to compute.
        """
        new_rows = self.absent_from([self, *unless_in], rows, extent)
        self._append(new_rows.select(*StructType.fromDDL(self.schema).names))

    def absent_from(
        self, tables: Sequence[HistoryTable], rows: DataFrame, extent: Row | None = None
    ) -> DataFrame:
        """Anti-join ``rows`` by key against the files that ``tables`` contain at call time."""
        for existing_keys in self._keys_near(
            rows, [table.folder for table in tables], extent
        ):
            rows = rows.join(existing_keys, list(self.keys), "left_anti")
        return rows

    def extent(self, condition: Column | None = None) -> Column:
        """Build an aggregate of the range and ``partitions`` of the rows matching ``condition``."""

        def mask_column(name: str) -> Column:
            return F.col(name) if condition is None else F.when(condition, F.col(name))

        range_col = mask_column(self._narrowing)
        partitions = (
            F.collect_set(mask_column(self.partition)) if self.partition else F.array()
        )
        return F.struct(
            F.min(range_col), F.max(range_col), partitions.alias("partitions")
        )

    @property
    def _narrowing(self) -> str:
        return self.narrow_by or self.keys[0]

    def _append(self, rows: DataFrame) -> None:
        partition_cols = [self.partition] if self.partition else []
        # Rebalancing avoids small files while still splitting skewed partitions.
        writer = rows.hint("rebalance", *partition_cols).write.partitionBy(
            partition_cols
        )
        # Hadoop stages all jobs under attempt 0, and would commit a killed job's files with ours.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.mode("append").parquet(self.folder)

    def _keys_near(
        self, rows: DataFrame, folders: Sequence[str], extent: Row | None
    ) -> Iterator[DataFrame]:
        """Yield each folder's keys that may match ``rows``, without listing other partitions."""
        listings = {folder: files.child_names(self.spark, folder) for folder in folders}
        if not any(listings.values()):
            return
        range_col = F.col(self._narrowing)
        low, high, partition_values = extent or rows.agg(self.extent()).first()[0]
        partition_dirs = {f"{self.partition}={value}" for value in partition_values}
        for folder, names in listings.items():
            if self.partition:
                paths = [
                    f"{folder}/{name}" for name in partition_dirs.intersection(names)
                ]
            else:
                paths = [folder] if names else []
            if paths:
                reader = self.spark.read.schema(self.schema).option("basePath", folder)
                yield reader.parquet(*paths).filter(
                    range_col.between(low, high)
                ).select(*self.keys)


class _BucketManifest(NamedTuple):
    """A bucketed table's schema, bucket count, and the version folder of each populated bucket."""

    schema: dict
    buckets: int
    folders: dict[str, str]


@dataclass(frozen=True, eq=False)
class BucketedTable:
    """An alternative to ``merge_table`` for tables too large to rewrite on every batch.

    Data is stored as plain Parquet with one row per key, partitioned by a hash of the ``place``
    expressions, which must depend only on ``keys``. An upsert reads only the affected buckets and
    writes them to a new version, whose manifest also points to the unchanged buckets. The first
    upsert fixes the bucket count.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    place: Sequence[Column | str]
    precedence: Sequence[str] = ()
    buckets: int = 1024

    def upsert(self, updates: DataFrame) -> None:
        """Atomically insert or replace the rows in ``updates``."""
        manifest = self._listing() or _BucketManifest(
            updates.schema.jsonValue(), self.buckets, {}
        )
        with cached(updates), versions.new_version(self.spark, self.folder) as path:
            affected = self._buckets_of(updates, manifest)
            rows = upsert_rows(
                self._read(manifest, affected), updates, self.keys, self.precedence
            )
            rows = rows.withColumn("bucket", self._bucket(manifest)).hint(
                "rebalance", "bucket"
            )
            sorted_rows = rows.sortWithinPartitions("bucket", *self.keys)
            sorted_rows.write.parquet(path, partitionBy="bucket")
            manifest.folders.update(dict.fromkeys(affected, path.rpartition("/")[2]))
            files.write_bytes(
                self.spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest).encode()
            )

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return versions.get_next_version_number(self.spark, self.folder) > 0

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only from the buckets that ``near``'s rows hash to."""
        manifest = self._listing()
        if not manifest:
            raise FileNotFoundError(f"there is no complete table in {self.folder}")
        buckets = manifest.folders if near is None else self._buckets_of(near, manifest)
        return self._read(manifest, buckets)

    def read_after(self, updates: DataFrame) -> DataFrame:
        """Return the result of upserting ``updates``, without writing it."""
        return upsert_rows(self.read(), updates, self.keys, self.precedence)

    def _listing(self) -> _BucketManifest | None:
        if version := versions.get_current_version(self.spark, self.folder):
            manifest_json = files.read_bytes(
                self.spark, f"{version.path}/{_MANIFEST_FILE}"
            )
            return _BucketManifest(*json.loads(manifest_json))
        return None

    def _bucket(self, manifest: _BucketManifest) -> Column:
        return F.pmod(F.xxhash64(*self.place), F.lit(manifest.buckets))

    def _buckets_of(self, rows: DataFrame, manifest: _BucketManifest) -> list[str]:
        return [
            f"bucket={n}"
            for n in rows.agg(F.collect_set(self._bucket(manifest))).first()[0]
        ]

    def _read(self, manifest: _BucketManifest, buckets: Iterable[str]) -> DataFrame:
        stored = manifest.folders.keys() & buckets
        paths = (
            f"{self.folder}/{manifest.folders[bucket]}/{bucket}"
            for bucket in sorted(stored)
        )
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *paths
        )
