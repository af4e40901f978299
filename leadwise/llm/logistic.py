"""L2-regularized logistic regression on a few features, for calibrating scores to probabilities."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float = 1.0
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with mean `prior`, using damped Newton steps."""
    weights = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + l2_penalty * (
            weights - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-8:
            break
    return weights
