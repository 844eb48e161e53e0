"""Logistic regression on a bounded sample. The last element of each weight vector is the intercept."""

import numpy as np


def log_odds(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights using damped Newton steps, with an L2 ``penalty`` on their distance from ``prior``."""
    design, weights = np.column_stack([features, np.ones(len(features))]), prior

    def loss(weights: np.ndarray) -> float:
        logits, delta = design @ weights, weights - prior
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + penalty * delta @ delta / 2
        )

    while True:
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (probabilities - targets) + penalty * (weights - prior)
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-6:
            return weights
        while loss(weights - step) > loss(weights) - gradient @ step / 4:
            step /= 2
        weights = weights - step


def calibrate(scores: np.ndarray, labels: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Fit Platt scaling on held-out scores, with label smoothing to limit overconfidence."""
    targets = np.where(
        labels == 1,
        (labels.sum() + 1) / (labels.sum() + 2),
        1 / ((1 - labels).sum() + 2),
    )
    return fit_logistic(scores, targets, prior, penalty=1.0)
