"""Tests for the neural network's numerics, Spark inference and model persistence."""

import numpy as np
import pytest
from pyspark.sql import Row

from pitchframe.ml import network
from pitchframe.ml.predictor import (
    Predictor,
    find_predictor,
    load_predictor,
    save_predictor,
)
from pitchframe.ml.scaling import Scaler
from pitchframe.ml.scoring import with_advice
from pitchframe.operators.dataset import generate_situations
from tests.building import make_untrained_predictor


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = make_untrained_predictor().parameters
    inputs = rng.normal(size=(9, 5))
    labels = rng.random((9, 3))

    def mse_loss(params):
        return np.square(
            network.forward(network.unpack_layers(params), inputs, chunk=9) - labels
        ).mean()

    perturbations = 1e-6 * np.eye(len(parameters))
    numerical_grad = [
        (mse_loss(parameters + delta) - mse_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    analytic_grad = network.compute_gradient(
        network.unpack_layers(parameters), inputs, labels
    )
    np.testing.assert_allclose(analytic_grad, numerical_grad, atol=1e-8)


def test_adam_updates_match_hand_computed_values():
    optimizer_state = np.array([[1.0], [0.0], [0.0]])
    network.adam_update(optimizer_state, np.array([2.0]), 1)
    assert optimizer_state[:, 0] == pytest.approx([0.999, 0.2, 0.004])
    network.adam_update(optimizer_state, np.array([-1.0]), 2)
    assert optimizer_state[:, 0] == pytest.approx(
        [0.99873366, 0.08, 0.004996], abs=1e-8
    )


def test_advice_is_independent_of_batching_and_partitioning(spark):
    situations = generate_situations(spark.range(1500))
    baseline_rows = set(
        with_advice(situations.coalesce(1), make_untrained_predictor()).collect()
    )
    subset_df = with_advice(
        situations.filter("stamina > 90").repartition(16), make_untrained_predictor()
    )
    assert set(subset_df.collect()) < baseline_rows


def test_predictor_save_load_round_trip(spark, folder):
    assert find_predictor(spark, folder) is None
    for seed in (1, 2):
        save_predictor(spark, make_untrained_predictor(seed), folder)
    loaded = load_predictor(spark, folder)
    assert loaded.scaler == make_untrained_predictor(2).scaler
    assert (loaded.parameters == make_untrained_predictor(2).parameters).all()


def test_predictor_rejects_invalid_layers_or_scaler(spark):
    valid_predictor = make_untrained_predictor()
    serialized = valid_predictor.to_table(spark).first().asDict()
    with pytest.raises(ValueError, match="layers"):
        Predictor.from_row(Row(**serialized | {"layers": serialized["layers"][1:]}))
    with pytest.raises(ValueError, match="each feature"):
        Predictor(Scaler([0.0] * 4, [1.0] * 5), valid_predictor.parameters)
    with pytest.raises(ValueError, match="positive scales"):
        Predictor(Scaler([0.0] * 5, [0.0] * 5), valid_predictor.parameters)
