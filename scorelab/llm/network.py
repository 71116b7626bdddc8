"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from scorelab.defaults import SEED

TEMPERATURES = np.geomspace(0.25, 16, 241)

# Standard Adam decay rates (beta1, beta2) for the first and second moments.
_MOMENTUM, _SCALE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for mini-batch Adam with an L2 penalty. Calibration uses ``n_folds``-fold cross-validation."""

    n_hidden: int = 32
    n_steps: int = 800
    batch_size: int = 128
    learning_rate: float = 0.01
    penalty: float = 0.003
    n_folds: int = 4
    seed: int = SEED


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with standardised inputs, one hidden ReLU layer and a sigmoid output."""

    mean: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        settings: TrainingSettings = TrainingSettings(),
    ) -> MlpClassifier:
        """Train on all rows and calibrate the temperature on out-of-fold predictions.

        If fewer than two classes are present, return a constant model that predicts the smoothed positive rate.
        """
        if len(np.unique(labels)) < 2:
            return cls._constant(
                features.shape[1], (labels.sum() + 1) / (len(labels) + 2)
            )
        folds = np.argsort(np.argsort(labels, kind="stable")) % settings.n_folds
        oof_logits = np.empty(len(labels))
        for fold in np.unique(folds):
            holdout = folds == fold
            oof_logits[holdout] = cls._train(
                features[~holdout], labels[~holdout], settings
            ).logits(features[holdout])
        return replace(
            cls._train(features, labels, settings),
            temperature=fit_temperature(oof_logits, labels),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return uncalibrated logits. Unlike matmul, ``einsum`` gives identical rows identical results in any batch."""
        hidden = (
            np.einsum(
                "ni,ih->nh", (features - self.mean) / self.scale, self.hidden_weights
            )
            + self.hidden_bias
        )
        return (
            np.einsum("nh,h->n", np.maximum(hidden, 0), self.output_weights)
            + self.output_bias
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self.logits(features) / self.temperature)

    @classmethod
    def _constant(cls, n_inputs: int, probability: float) -> MlpClassifier:
        empty = np.zeros(0)
        log_odds = np.log([probability / (1 - probability)])
        return cls(
            np.zeros(n_inputs),
            np.ones(n_inputs),
            np.zeros((n_inputs, 0)),
            empty,
            empty,
            log_odds,
        )

    @classmethod
    def _train(
        cls, features: np.ndarray, labels: np.ndarray, settings: TrainingSettings
    ) -> MlpClassifier:
        rng, (n_rows, n_inputs) = np.random.default_rng(settings.seed), features.shape
        weights = [
            rng.normal(0, n_inputs**-0.5, (n_inputs, settings.n_hidden)),
            np.zeros(settings.n_hidden),
            rng.normal(0, settings.n_hidden**-0.5, settings.n_hidden),
            np.zeros(1),
        ]
        model = cls(
            features.mean(axis=0, dtype=float),
            features.std(axis=0, dtype=float) + 1e-3,
            *weights,
        )
        inputs = (features - model.mean) / model.scale
        moments = [np.zeros((2, *weight.shape)) for weight in weights]
        for step in range(1, settings.n_steps + 1):
            batch_indices = rng.integers(n_rows, size=settings.batch_size)
            gradients = model._gradients(
                inputs[batch_indices], labels[batch_indices], settings.penalty
            )
            step_size = settings.learning_rate * (1 - (step - 1) / settings.n_steps)
            step_size *= np.sqrt(1 - _SCALE_DECAY**step) / (1 - _MOMENTUM**step)
            for weight, gradient, (first_moment, second_moment) in zip(
                weights, gradients, moments, strict=True
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SCALE_DECAY) * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def _gradients(
        self, inputs: np.ndarray, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Compute the gradients of the L2-regularised mean log loss with respect to the four parameter arrays."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        errors = (
            _sigmoid(hidden @ self.output_weights + self.output_bias) - labels
        ) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + penalty * self.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + penalty * self.output_weights,
            errors.sum(keepdims=True),
        ]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the value in :data:`TEMPERATURES` that minimises log loss."""
    margins = np.where(labels == 1, logits, -logits)
    return float(
        min(
            TEMPERATURES,
            key=lambda temperature: np.logaddexp(0, -margins / temperature).mean(),
        )
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
