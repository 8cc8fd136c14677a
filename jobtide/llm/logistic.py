"""Sparse multinomial logistic regression, for fitting a classifier on a bounded sample."""

import warnings
from collections import deque
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

TOLERANCE = 1e-7
MAX_STEPS = 5000
REMEMBERED_STEPS = 10

Example = Mapping[Hashable, float]


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with a features-by-classes ``weights`` matrix and one ``bias`` per class."""

    features: list[Hashable]
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the class logits for each example. Unseen features are ignored."""
        return _SparseRows(examples, self.features).times(self.weights) + self.bias

    def log_odds(self) -> tuple[float, dict[Hashable, float]]:
        """Return a binary model's bias and weights for the log-odds of class 1 versus class 0."""
        weights = self.weights[:, 1] - self.weights[:, 0]
        return float(self.bias[1] - self.bias[0]), dict(
            zip(self.features, weights.tolist())
        )


def fit_logistic(
    examples: Sequence[Example], targets: np.ndarray, penalty: float
) -> LogisticModel:
    """Minimise L2-regularised cross-entropy against ``targets``, the per-row class probabilities.

    The bias is regularised too, so an empty training set gives uniform probabilities and a
    single-class training set gives finite logits.
    """
    features = list(
        dict.fromkeys(feature for example in examples for feature in example)
    )
    feature_matrix = _SparseRows(examples, features)
    n_classes = targets.shape[1]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefficients = params.reshape(-1, n_classes)
        log_probs = log_softmax(
            feature_matrix.times(coefficients[1:]) + coefficients[0]
        )
        errors = np.exp(log_probs) - targets
        gradient = np.vstack(
            [errors.sum(axis=0), feature_matrix.transposed_times(errors)]
        ).ravel()
        return (
            penalty * params @ params / 2 - (targets * log_probs).sum(),
            gradient + penalty * params,
        )

    initial_params = np.zeros((len(features) + 1) * n_classes)
    coefficients = _minimise(loss_and_gradient, initial_params).reshape(-1, n_classes)
    return LogisticModel(features, coefficients[1:], coefficients[0])


def fit_binary(
    examples: Sequence[Example], target_probs: Sequence[float], penalty: float
) -> tuple[float, dict[Hashable, float]]:
    """Fit a binary model to positive-class ``target_probs``; return its log-odds bias and weights."""
    target_probs = np.asarray(target_probs, float)
    return fit_logistic(
        examples, np.column_stack([1 - target_probs, target_probs]), penalty
    ).log_odds()


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of scores to log-probabilities."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


class _SparseRows:
    def __init__(self, examples: Sequence[Example], features: Sequence[Hashable]):
        feature_index = {feature: column for column, feature in enumerate(features)}
        coo_entries = (
            (row, feature_index[feature], value)
            for row, example in enumerate(examples)
            for feature, value in example.items()
            if feature in feature_index
        )
        rows, columns, self.values = np.fromiter(coo_entries, (float, 3)).T.copy()
        self.rows = rows.astype(np.intp)
        self.columns = columns.astype(np.intp)
        self.height = len(examples)
        self.width = len(features)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return self._gather(matrix, self.columns, self.rows, self.height)

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        return self._gather(matrix, self.rows, self.columns, self.width)

    def _gather(self, matrix, source, target, size: int) -> np.ndarray:
        sums = [
            np.bincount(target, self.values * column[source], size)
            for column in matrix.T
        ]
        return np.column_stack(sums)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative loss improvement is at most ``TOLERANCE``."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=REMEMBERED_STEPS)
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        if loss - trial[0] <= TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    warnings.warn(
        f"logistic regression has not converged in {MAX_STEPS} steps", stacklevel=3
    )
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
