"""Feature standardization and drift metrics based on training set statistics."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.numeric import finite_or_null
from pitchframe.schemas import FEATURES


class Scaler(NamedTuple):
    """The mean and scale of each feature, in feature order; None if there were no rows."""

    means: list[float | None]
    scales: list[float | None]


def _finite_feature(feature: str) -> Column:
    return finite_or_null(F.col(feature).cast("double"))


def _double_lit(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _mean(feature: str) -> Column:
    return F.avg(feature)


def _scale(feature: str) -> Column:
    """Return the population standard deviation, or 1 for a constant feature."""
    return F.when(F.min(feature) == F.max(feature), 1.0).otherwise(
        F.stddev_pop(feature)
    )


def _aggregate_features(aggregate: Callable[[str], Column]) -> Column:
    return F.array(*map(aggregate, FEATURES))


def scaler_aggregates() -> list[Column]:
    """Return aggregate expressions for the ``Scaler`` fields, usable alone or with others."""
    return [
        _aggregate_features(_mean).alias("means"),
        _aggregate_features(_scale).alias("scales"),
    ]


def fit_scaler(train_df: DataFrame) -> Scaler:
    """Fit the scaler to complete rows in one pass."""
    return Scaler(*train_df.agg(*scaler_aggregates()).first())


def build_scaler_table(train_df: DataFrame) -> DataFrame:
    """Compute scaler statistics from complete rows, returning one row per feature."""

    def feature_stats(feature: str) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(FEATURES.index(feature)).alias("feature_index"),
            F.count("*").alias("row_count"),
            _mean(feature).alias("feature_mean"),
            _scale(feature).alias("feature_scale"),
        )

    return train_df.agg(_aggregate_features(feature_stats).alias("features")).select(
        F.inline("features")
    )


def standardize(situations: DataFrame, scaler: Scaler) -> DataFrame:
    """Add a ``z_`` column per feature. A null or non-finite value nulls only its own z-score."""
    return situations.withColumns(
        {
            f"z_{feature}": (_finite_feature(feature) - _double_lit(mean))
            / _double_lit(scale)
            for feature, mean, scale in zip(FEATURES, *scaler, strict=True)
        }
    )


def compute_feature_drift(train_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Compare each feature in ``live_df`` with its range and mean in ``train_df``."""
    train_stats = train_df.agg(
        *map(_aggregate_features, (F.min, F.max, _mean, _scale))
    ).first()

    def drift_metrics(feature: str) -> Column:
        low, high, mean, scale = (
            _double_lit(stat[FEATURES.index(feature)]) for stat in train_stats
        )
        value = _finite_feature(feature)
        return F.struct(
            F.lit(feature).alias("feature"),
            low.alias("train_min"),
            high.alias("train_max"),
            mean.alias("train_mean"),
            F.count_if(value.isNull()).alias("unusable_count"),
            F.count(value).alias("live_count"),
            F.count_if(value < low).alias("below_count"),
            F.count_if(value > high).alias("above_count"),
            F.avg(value).alias("live_mean"),
            ((F.avg(value) - mean) / scale).alias("mean_shift"),
        )

    return live_df.agg(_aggregate_features(drift_metrics).alias("features")).select(
        F.inline("features")
    )
