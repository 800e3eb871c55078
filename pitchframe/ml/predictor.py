"""A fitted scaler and network, with persistence to tables and versioned model directories."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitchframe.ml import network
from pitchframe.ml.scaling import Scaler
from pitchframe.schemas import FEATURES, TABLES
from pitchframe.sources import files, versions
from pitchframe.sources.inputs import load, create_local_df

# Artifacts stored in each version of a model directory.
PREDICTOR_ARTIFACT = "predictor"
METRICS_ARTIFACT = "metrics"
REPORT_ARTIFACT = "report"


@dataclass(frozen=True, eq=False)
class Predictor:
    """A scaler and the network trained on its output. The size is fixed at about 25 kB."""

    scaler: Scaler
    parameters: np.ndarray
    model_id: int = 1

    def __post_init__(self) -> None:
        if {len(self.scaler.means), len(self.scaler.scales)} != {len(FEATURES)}:
            raise ValueError(
                f"model {self.model_id} needs a mean and a scale for each feature"
            )
        values = np.array(
            [*self.scaler.means, *self.scaler.scales, *self.parameters], float
        )
        if not np.isfinite(values).all() or min(self.scaler.scales) <= 0:
            raise ValueError(
                f"model {self.model_id} needs finite numbers and positive scales"
            )

    @classmethod
    def from_row(cls, row: Row) -> Predictor:
        """Deserialize a row of a predictors table, validating its layer shapes."""
        layers = [[np.array(part, float) for part in layer] for layer in row.layers]
        expected = [
            ((inputs, units), (units,))
            for inputs, units in pairwise(network.LAYER_SIZES)
        ]
        if [(weights.shape, biases.shape) for weights, biases in layers] != expected:
            raise ValueError(
                f"model {row.model_id} does not have layers of {network.LAYER_SIZES}"
            )
        parameters = np.concatenate(
            [part.ravel() for layer in layers for part in layer]
        )
        return cls(
            Scaler(row.feature_means, row.feature_scales), parameters, row.model_id
        )

    def digest(self) -> str:
        """Return a SHA-256 fingerprint of the scaler and network parameters that determine scores."""
        values = np.array(
            [*self.scaler.means, *self.scaler.scales, *self.parameters], "<f8"
        )
        return sha256(values.tobytes()).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the predictor as a single-row predictors table with the current timestamp."""
        layers = [
            {"weights": weights.tolist(), "biases": biases.tolist()}
            for weights, biases in network.unpack_layers(self.parameters)
        ]
        row = (self.model_id, datetime.now(UTC), *self.scaler, layers)
        return create_local_df(spark, [row], TABLES["predictors"])


def _take_latest(predictors: DataFrame, count: int) -> list[Predictor]:
    return [
        Predictor.from_row(row)
        for row in predictors.orderBy(F.desc("model_id")).take(count)
    ]


def get_latest_predictors(predictors: DataFrame, count: int = 1) -> list[Predictor]:
    """Return the ``count`` predictors with the highest ids, latest first."""
    latest = _take_latest(predictors, count)
    if len(latest) < count:
        raise ValueError(
            f"expected at least {count} saved predictors, found {len(latest)}"
        )
    return latest


def iter_predictor_batches(
    predictors: DataFrame, batch_size: int
) -> Iterator[list[Predictor]]:
    """Yield all predictors in a table of any size, in batches of at most ``batch_size``."""
    while batch := _take_latest(predictors, batch_size):
        yield batch
        if len(batch) < batch_size:
            return
        predictors = predictors.filter(F.col("model_id") < batch[-1].model_id)


def save_predictor(spark: SparkSession, predictor: Predictor, model_dir: str) -> None:
    """Save ``predictor`` as the current version in ``model_dir``, leaving earlier ones unchanged."""
    with versions.new_version(spark, model_dir) as path:
        predictor.to_table(spark).write.parquet(f"{path}/{PREDICTOR_ARTIFACT}")


def find_predictor(spark: SparkSession, model_dir: str) -> Predictor | None:
    """Return the current model in ``model_dir``, or None if it is missing or partially saved."""
    version = versions.get_current_version(spark, model_dir)
    if version is None or not files.exists(
        spark, f"{version.path}/{PREDICTOR_ARTIFACT}"
    ):
        return None
    saved = spark.read.schema(TABLES["predictors"]).parquet(
        f"{version.path}/{PREDICTOR_ARTIFACT}"
    )
    return next(iter(_take_latest(saved, 1)), None)


def load_predictor(spark: SparkSession, model_dir: str) -> Predictor:
    """Load the current model in ``model_dir``, raising ``FileNotFoundError`` if there is none."""
    predictor = find_predictor(spark, model_dir)
    if predictor is None:
        raise FileNotFoundError(f"there is no complete model in {model_dir}")
    return predictor


def resolve_predictor(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Predictor:
    """Load the model from ``model_dir`` if given, otherwise the latest in the ``predictors`` table."""
    if model_dir:
        return load_predictor(spark, model_dir)
    return get_latest_predictors(load(spark, data_dir, "predictors"))[0]
