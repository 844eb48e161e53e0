"""Textbook dense-matrix reference solvers, used to verify the library with independent algorithms."""

import numpy as np


def r2(revenue: np.ndarray, predicted: np.ndarray) -> float:
    return float(
        1 - ((revenue - predicted) ** 2).sum() / ((revenue - revenue.mean()) ** 2).sum()
    )


def centred_column_norms(features: np.ndarray) -> np.ndarray:
    return np.where(
        np.ptp(features, axis=0) > 0,
        np.linalg.norm(features - features.mean(axis=0), axis=0),
        0,
    )


def ridge(
    features: np.ndarray, revenue: np.ndarray, alpha: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit ridge regression as least squares augmented with one penalty row per feature."""
    augmented = np.vstack(
        [
            features - features.mean(axis=0),
            np.sqrt(alpha) * np.diag(centred_column_norms(features)),
        ]
    )
    coefficients = np.linalg.lstsq(
        augmented, np.append(revenue - revenue.mean(), np.zeros(features.shape[1]))
    )[0]
    return coefficients, revenue.mean() - features.mean(axis=0) @ coefficients


def lasso(
    features: np.ndarray, revenue: np.ndarray, alpha: float = 0.1
) -> tuple[np.ndarray, float]:
    """Fit lasso regression with ADMM, iterating until convergence."""
    scale = np.where(
        centred_column_norms(features) > 0, centred_column_norms(features), np.inf
    )
    scaled = (features - features.mean(axis=0)) / scale
    rho = 0.05
    inverse = np.linalg.inv(scaled.T @ scaled + rho * np.eye(len(scale)))
    xty = scaled.T @ revenue
    sparse = dual = np.zeros(len(scale))
    for _ in range(200_000):
        dense = inverse @ (xty + rho * (sparse - dual))
        previous = sparse
        sparse = np.sign(dense + dual) * np.maximum(
            np.abs(dense + dual) - alpha * len(revenue) / rho, 0
        )
        dual = dual + dense - sparse
        if max(np.abs(dense - sparse).max(), np.abs(sparse - previous).max()) < 1e-10:
            return sparse / scale, revenue.mean() - features.mean(axis=0) @ (
                sparse / scale
            )
    raise AssertionError("no convergence")


def lasso_objective(
    features, revenue, coefficients, intercept, alpha: float = 0.1
) -> float:
    residuals = revenue - features @ coefficients - intercept
    return (residuals**2).mean() / 2 + alpha * centred_column_norms(
        features
    ) @ np.abs(coefficients)


def fit_kernel_svr(
    kernel: np.ndarray, revenue: np.ndarray, c: float = 1.0, epsilon: float = 0.2
):
    """Return each city's dual weight and the intercept, using sequential minimal optimisation (SMO)."""
    weights = np.zeros(len(revenue))
    residuals = revenue.astype(float)
    while True:
        gain_up = np.where(
            weights < c, residuals - np.where(weights >= 0, epsilon, -epsilon), -np.inf
        )
        gain_down = np.where(
            weights > -c, np.where(weights > 0, epsilon, -epsilon) - residuals, -np.inf
        )
        up_idx = gain_up.argmax()
        gains = np.maximum(gain_up[up_idx] + gain_down, 0)
        if gains.max() < 1e-8:
            return weights, float(np.median([residuals - epsilon, residuals + epsilon]))
        curvatures = np.maximum(
            kernel[up_idx, up_idx] + kernel.diagonal() - 2 * kernel[up_idx], 1e-12
        )
        down_idx = (gains**2 / curvatures).argmax()
        max_step_up = c - weights[up_idx] if weights[up_idx] >= 0 else -weights[up_idx]
        max_step_down = (
            weights[down_idx] if weights[down_idx] > 0 else c + weights[down_idx]
        )
        step = min(gains[down_idx] / curvatures[down_idx], max_step_up, max_step_down)
        weights[up_idx] += step
        weights[down_idx] -= step
        residuals = residuals - step * (kernel[up_idx] - kernel[down_idx])


def linear_svr(
    features: np.ndarray, revenue: np.ndarray, **settings
) -> tuple[np.ndarray, float]:
    weights, intercept = fit_kernel_svr(features @ features.T, revenue, **settings)
    return weights @ features, intercept


def svr_objective(
    features, revenue, coefficients, intercept, c: float = 1.0, epsilon: float = 0.2
) -> float:
    abs_residuals = np.abs(revenue - features @ coefficients - intercept)
    return (
        coefficients @ coefficients / 2
        + c * np.maximum(abs_residuals - epsilon, 0).sum()
    )


def gaussian_kernel(features: np.ndarray) -> np.ndarray:
    return np.array(
        [np.exp(-((features - city) ** 2).mean(axis=1)) for city in features]
    )


def eliminate_features(solver, features: np.ndarray, revenue: np.ndarray, down_to: int):
    """Yield the remaining columns, coefficients and intercept at each step of recursive feature elimination."""
    columns = list(range(features.shape[1]))
    while True:
        coefficients, intercept = solver(features[:, columns], revenue)
        yield list(columns), coefficients, intercept
        if len(columns) <= down_to:
            return
        columns.pop(int(np.abs(coefficients).argmin()))
