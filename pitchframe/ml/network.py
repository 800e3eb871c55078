"""A NumPy feed-forward network that each task runs on its own batches of rows.

Hidden layers use ReLU. The three outputs are independent sigmoids, trained on mean squared error.
All weights and biases are stored in one flat vector so that updates can be summed across tasks.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

LAYER_SIZES = (5, 64, 32, 16, 3)
PARAMETER_COUNT = sum((inputs + 1) * units for inputs, units in pairwise(LAYER_SIZES))

# Adam (Kingma and Ba, 2015).
LEARNING_RATE = 0.001
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7

Layers = list[tuple[np.ndarray, np.ndarray]]


def unpack_layers(parameters: np.ndarray) -> Layers:
    """Return each layer's weights and biases as views of ``parameters``."""
    layers, start = [], 0
    for inputs, units in pairwise(LAYER_SIZES):
        block = parameters[start : start + (inputs + 1) * units].reshape(
            inputs + 1, units
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def initialize_parameters(rng: np.random.Generator) -> np.ndarray:
    """Return a parameter vector with Glorot-uniform weights and zero biases."""
    parameters = np.zeros(PARAMETER_COUNT)
    for weights, _ in unpack_layers(parameters):
        limit = np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-limit, limit, weights.shape)
    return parameters


def _forward_pass(layers: Layers, inputs: np.ndarray) -> list[np.ndarray]:
    activations = [inputs]
    for weights, biases in layers[:-1]:
        hidden = activations[-1] @ weights
        hidden += biases
        activations.append(np.maximum(hidden, 0, out=hidden))
    weights, biases = layers[-1]
    return [
        *activations,
        np.exp(-np.logaddexp(0, -(activations[-1] @ weights + biases))),
    ]


def forward(layers: Layers, inputs: np.ndarray, chunk: int = 512) -> np.ndarray:
    """Compute the network outputs for rows of standardized inputs.

    Rows are processed in chunks that fit in the CPU cache. Padding every chunk to the same shape
    also makes a row's floating-point rounding independent of the rest of the batch.
    """
    padded = np.zeros((len(inputs) + -len(inputs) % chunk, LAYER_SIZES[0]))
    padded[: len(inputs)] = inputs
    outputs = np.empty((len(padded), LAYER_SIZES[-1]))
    for start in range(0, len(padded), chunk):
        outputs[start : start + chunk] = _forward_pass(
            layers, padded[start : start + chunk]
        )[-1]
    return outputs[: len(inputs)]


def compute_gradient(
    layers: Layers, inputs: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the squared error, averaged over rows and outputs."""
    *layer_inputs, outputs = _forward_pass(layers, inputs)
    delta = (outputs - labels) * outputs * (1 - outputs) * (2 / labels.size)
    gradients = []
    for (weights, _), layer_input in zip(
        reversed(layers), reversed(layer_inputs), strict=True
    ):
        gradients += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
        if layer_input is not inputs:
            delta = (delta @ weights.T) * (layer_input > 0)
    return np.concatenate(gradients[::-1])


def init_optimizer_state(parameters: np.ndarray) -> np.ndarray:
    """Return three rows: the parameters and Adam's zero-initialized first and second moments."""
    return np.vstack([parameters, np.zeros((2, PARAMETER_COUNT))])


def adam_update(state: np.ndarray, gradient: np.ndarray, step: int) -> None:
    """Apply one Adam update to ``state`` in place. ``step`` starts at 1."""
    parameters, first_moment, second_moment = state
    first_moment += (1 - ADAM_BETA1) * (gradient - first_moment)
    second_moment += (1 - ADAM_BETA2) * (gradient * gradient - second_moment)
    step_size = LEARNING_RATE * (1 - ADAM_BETA2**step) ** 0.5 / (1 - ADAM_BETA1**step)
    parameters -= step_size * first_moment / (np.sqrt(second_moment) + ADAM_EPSILON)
