"""Joins that mitigate data skew from hot or frequently null join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed_summary(
    rows: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` aggregated by skewed integer ``keys``.

    Spark splits a skewed join only if both sides come directly from a shuffle, but by default it
    reuses the summary's partitioning. Recomputing the keys forces a reshuffle of the summary, which
    is the smaller side. A summary that is small enough to broadcast is still broadcast.
    """
    recomputed_keys = {key: F.col(key).bitwiseXOR(0) for key in keys}
    return rows.withColumns(recomputed_keys).join(
        summary.withColumns(recomputed_keys), list(keys), how
    )


def join_optional(
    rows: DataFrame, details: DataFrame, key: str, row_id: Sequence[str]
) -> DataFrame:
    """Left-join ``details`` on an integer ``key`` that is null in many of the ``rows``.

    Null keys would all be shuffled to one task, so they are salted with a hash of ``row_id``.
    Those rows remain unmatched.
    """
    salted_key = F.coalesce(key, F.xxhash64(*row_id))
    join_condition = (salted_key == F.col("details_key")) & F.col(key).isNotNull()
    joined = rows.join(
        details.withColumnRenamed(key, "details_key"), join_condition, "left"
    )
    return joined.drop("details_key")
