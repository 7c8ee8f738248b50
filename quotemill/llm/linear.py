"""Ridge-regularised linear classifiers for size-limited training samples."""

from collections.abc import Callable

import numpy as np

# Maps signed margins to each example's loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_NEWTON_STEPS = 50


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    hinge = np.maximum(1 - margins, 0)
    return hinge**2, -2 * hinge, 2 * np.sign(hinge)


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1), features.dtype)])


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss: Loss,
    cost: np.ndarray | float,
    offset: float = 0.0,
) -> np.ndarray:
    """Minimise `||weights||^2 / 2 + sum(cost * loss)` with the damped Newton method.

    Each example is scored as `features @ weights + offset`. Labels must be 0 or 1.
    """
    signs = 2.0 * labels - 1

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scores = features @ weights.astype(features.dtype) + offset
        losses, derivatives, curvatures = (cost * term for term in loss(signs * scores))
        return weights @ weights / 2 + losses.sum(), signs * derivatives, curvatures

    weights = np.zeros(features.shape[1])
    objective, derivatives, curvatures = evaluate_objective(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = weights + derivatives.astype(features.dtype) @ features
        scaled_features = features[curvatures > 1e-9]
        scaled_features *= np.sqrt(curvatures[curvatures > 1e-9])[:, None]
        step = np.linalg.solve(
            scaled_features.T @ scaled_features + np.eye(len(weights)), gradient
        )
        while (
            step @ gradient > 1e-6 * objective
            and evaluate_objective(weights - step)[0] >= objective
        ):
            step /= 2
        if step @ gradient <= 1e-6 * objective:
            break
        weights = weights - step
        objective, derivatives, curvatures = evaluate_objective(weights)
    return weights
