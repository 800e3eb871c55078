"""Batch and streaming inference on situations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.tactics import classify_pass, recommend_strategy
from pitchframe.ml import network
from pitchframe.ml.predictor import Predictor
from pitchframe.schemas import FEATURES, LABELS, OUTPUTS

ADVICE_OUTPUTS = (*OUTPUTS, "recommended_strategy")


def predict_outputs(
    predictor: Predictor, features: Sequence[Column] | None = None
) -> Column:
    """Return a struct of the three ``OUTPUTS``, or null if any feature is missing or non-finite.

    Features are not clipped to the training ranges. Inference is vectorized over Arrow batches,
    and only the five feature columns are transferred out of the JVM.
    """
    means, scales = map(np.array, predictor.scaler)
    layers = network.unpack_layers(predictor.parameters)
    forward = network.forward

    @F.arrow_udf(", ".join(f"{name} double" for name in OUTPUTS))
    def run_network(*columns: pa.Array) -> pa.Array:
        inputs = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        with np.errstate(invalid="ignore", over="ignore"):
            outputs = forward(layers, (inputs - means) / scales)
        is_valid = np.isfinite(inputs).all(axis=1) & np.isfinite(outputs).all(axis=1)
        return pa.StructArray.from_arrays(
            list(outputs.T), OUTPUTS, mask=pa.array(~is_valid)
        )

    return run_network(
        *(feature.cast("double") for feature in features or map(F.col, FEATURES))
    )


def select_strategy(prediction: Column) -> Column:
    """Select a strategy from a ``predict_outputs`` struct and the row's unscaled defender count."""
    return recommend_strategy(
        *(prediction[name] for name in OUTPUTS), F.col("nearby_defenders")
    )


def with_predictions(situations: DataFrame, predictor: Predictor) -> DataFrame:
    """Add the three ``OUTPUTS`` columns, overwriting any labels with the same names."""
    output_cols = {name: F.col("_predicted")[name] for name in OUTPUTS}
    scored_df = situations.withColumn("_predicted", predict_outputs(predictor))
    return scored_df.withColumns(output_cols).drop("_predicted")


def with_strategy(scored_df: DataFrame) -> DataFrame:
    """Add ``recommended_strategy`` to situations that have ``OUTPUTS`` columns from any model."""
    return scored_df.withColumn(
        "recommended_strategy", select_strategy(F.struct(*OUTPUTS))
    )


def with_advice(situations: DataFrame, predictor: Predictor) -> DataFrame:
    """Add the ``ADVICE_OUTPUTS`` columns. Rows that cannot be scored are kept, with nulls."""
    return with_strategy(with_predictions(situations, predictor))


def predict_labelled(situations: DataFrame, predictor: Predictor) -> DataFrame:
    """Return predictions for labelled situations, with the labels as ``actual_`` columns."""
    return situations.withColumn("predicted", predict_outputs(predictor)).select(
        "situation_id",
        "predicted.*",
        classify_pass(F.col("predicted.pass_success_probability")).alias(
            "predicted_pass"
        ),
        *(F.col(label).alias(f"actual_{label}") for label in LABELS),
    )


def deduplicate_requests(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the request id, ``extra_cols`` and features, and drop duplicate rows."""
    return requests.select("request_id", *extra_cols, *FEATURES).distinct()
