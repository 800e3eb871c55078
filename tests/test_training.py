"""Tests that training meets holdout thresholds, is reproducible, and recovers from interruption."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from pitchframe.ml import network, pass_models
from pitchframe.ml.scoring import with_advice
from pitchframe.ml.stages import SituationNetwork, StrategyAdvisor
from pitchframe.operators.dataset import filter_complete_rows, generate_situations
from pitchframe.schemas import FEATURES, LABELS
from pitchframe.sources.inputs import load
from tests.comparing import assert_tables_equal


def to_feature_label_arrays(situations):
    pandas_df = filter_complete_rows(situations).toArrow().to_pandas()
    return pandas_df[list(FEATURES)].to_numpy(float), pandas_df[list(LABELS)].to_numpy(
        float
    )


def run_forward_pass(predictor, features):
    means, scales = predictor.scaler
    return network.forward(
        network.unpack_layers(predictor.parameters), (features - means) / scales
    )


def assert_metrics_within_thresholds(metrics):
    assert metrics.pass_accuracy >= 0.94
    assert metrics.test_mae <= 0.05
    assert metrics.test_loss <= 0.015


def fine_tune_locally(situations, predictor, num_steps):
    features, labels = to_feature_label_arrays(situations)
    inputs = (features - predictor.scaler.means) / predictor.scaler.scales
    parameters = predictor.parameters
    moment1 = 0
    moment2 = 0
    loss_history = []
    for t in range(1, num_steps + 2):
        errors = network.forward(network.unpack_layers(parameters), inputs) - labels
        loss_history.append((t - 1, np.square(errors).mean(), np.abs(errors).mean()))
        gradient = network.compute_gradient(
            network.unpack_layers(parameters), inputs, labels
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        step_size = 0.001 * math.sqrt(1 - 0.999**t) / (1 - 0.9**t)
        parameters = parameters - step_size * moment1 / (np.sqrt(moment2) + 1e-7)
    return loss_history


def test_pipeline_stages_support_fit_save_and_load(spark, odd_dir, folder):
    Pipeline(stages=[SituationNetwork(maxIter=2), StrategyAdvisor()]).save(
        f"{folder}/recipe"
    )
    model = Pipeline.load(f"{folder}/recipe").fit(load(spark, odd_dir, "situations"))
    model.save(f"{folder}/fitted")
    test_df = generate_situations(spark.range(50)).drop(*LABELS)
    expected = with_advice(test_df, model.stages[0].predictor)
    assert_tables_equal(
        PipelineModel.load(f"{folder}/fitted").transform(test_df), expected, rel=0
    )


@pytest.mark.parametrize(
    "labels", [[1], [1, 1, 1], [0, 0, 1, 1]], ids=["one row", "one class", "separable"]
)
def test_logistic_baseline_fits_without_unique_likelihood_maximum(table, labels):
    base_row = dict.fromkeys((*FEATURES, *LABELS), 1)
    rows = [
        dict(base_row, stamina=n, pass_success=label) for n, label in enumerate(labels)
    ]
    actual = pass_models.fit_logistic_baseline(table("situations", rows)).collect()
    assert [row.row_count for row in actual] == [len(labels)] * 6


def test_logistic_baseline_logs_non_convergence(spark, small_dir, caplog):
    pass_models.fit_logistic_baseline(load(spark, small_dir, "situations"))
    assert "not converged" not in caplog.text
    pass_models.fit_logistic_baseline(
        load(spark, small_dir, "situations"), most_passes=2
    )
    assert "not converged in 2 passes" in caplog.text
