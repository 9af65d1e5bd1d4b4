"""A two-layer MLP for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.002
# Gaussian noise added to the standardised inputs to reduce overfitting on small training sets.
_INPUT_NOISE = 0.3
# Every fifth row of each class is held out from training and used to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class MLPClassifier:
    """Classifier with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_mlp(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> MLPClassifier:
    """Train a classifier on labels 0 and 1. The rows must already be in random order.

    If either class is missing, the model always predicts the smoothed positive rate, which is 0.5
    for empty input.
    """
    num_positives = labels.sum()
    num_features = features.shape[1]
    if num_positives in (0, len(labels)):
        log_odds = np.log([(num_positives + 1) / (len(labels) - num_positives + 1)])
        constant_weights = [
            np.zeros((num_features, 1)),
            np.zeros(1),
            np.zeros(1),
            log_odds,
        ]
        return MLPClassifier(
            np.zeros(num_features), np.ones(num_features), constant_weights
        )

    position_in_class = np.where(labels == 1, np.cumsum(labels), np.cumsum(1 - labels))
    is_held_out = position_in_class % _CALIBRATION_STRIDE == 0
    centre = features.mean(axis=0, dtype=np.float64)
    scale = np.maximum(features.std(axis=0, dtype=np.float64), 1e-3)
    weights = _train_with_adam(
        (features[~is_held_out] - centre) / scale, labels[~is_held_out], seed
    )
    model = MLPClassifier(centre, scale, weights)
    if not is_held_out.any():
        return model
    temperature = fit_temperature(
        model.logits(features[is_held_out]), labels[is_held_out]
    )
    return replace(model, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss (Guo et al., 2017).

    Targets are smoothed as in Platt scaling, to avoid overconfidence when every row is classified
    correctly.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    losses = [
        (np.logaddexp(0, logits / t) - targets * logits / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: list[np.ndarray], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = weights
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    return hidden, hidden @ output_weights + output_bias


def _gradients(
    weights: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list:
    hidden_weights, _, output_weights, _ = weights
    hidden, logits = _forward(weights, inputs)
    logit_grad = (_sigmoid(logits) - labels) / len(labels)
    hidden_grad = np.outer(logit_grad, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grad + _WEIGHT_DECAY * hidden_weights,
        hidden_grad.sum(axis=0),
        hidden.T @ logit_grad + _WEIGHT_DECAY * output_weights,
        logit_grad.sum(keepdims=True),
    ]


def _train_with_adam(
    inputs: np.ndarray, labels: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Minimise log loss with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    num_features = inputs.shape[1]
    weights = [
        rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    ]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
        noisy_inputs = inputs[batch_idx] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, num_features)
        )
        gradients = _gradients(weights, noisy_inputs, labels[batch_idx])
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
