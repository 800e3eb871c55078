"""Intermediate tables that truncate a long computation's lineage and are cleaned up afterwards."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pitchframe.session import resolve_output_dir
from pitchframe.sources import files


class Workspace:
    """Scratch storage for the tables materialized during one operator run.

    Tables are written to a new folder under ``spark.checkpoint.dir``, so they survive executor
    loss. Exiting the ``with`` block deletes intermediate tables and retains those backing results.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self._spark = spark
        self._folder = resolve_output_dir(spark, None, job)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        files.remove_work_dir(self._spark, f"{self._folder}/intermediate")

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that is only valid inside the ``with`` block."""
        return self._write(df, "intermediate")

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains valid after the ``with`` block."""
        return self._write(df, "kept")

    def release(self, *tables: DataFrame | None) -> None:
        """Delete tables that are no longer needed, ignoring any not written by this workspace."""
        for table in tables:
            if table in self._paths:
                files.remove_work_dir(self._spark, self._paths.pop(table))

    def _write(self, df: DataFrame, subfolder: str) -> DataFrame:
        path = f"{self._folder}/{subfolder}/{next(self._numbers)}"
        df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table
