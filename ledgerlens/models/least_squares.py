"""Ridge and lasso regression.

Both depend on the data only through its moments, so one Spark pass serves every fold, penalty and
elimination step. MLlib's ``LinearRegression`` would rescan the data for each of those fits.

Penalties apply to weights: a coefficient times its feature's centred L2 norm (the root of the summed squared
deviations over the training rows). The intercept is not penalised, and a constant feature gets coefficient 0.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ledgerlens.models.training import FitTask, LinearFit, Moments, TrainingData


class _PenalisedLeastSquares(ABC):
    def fit(self, data: TrainingData, tasks: Sequence[FitTask]) -> list[LinearFit]:
        return [self.fit_moments(data.fitted(task.held_out), task) for task in tasks]

    def fit_moments(self, moments: Moments, task: FitTask) -> LinearFit:
        """Regress the last column of the moments on the task's features."""
        features = np.array(task.features, dtype=int)
        has_variance = moments.low[features] < moments.high[features]
        nonconstant = features[has_variance]
        norms = np.sqrt(moments.scatter[nonconstant, nonconstant])
        weights = self._solve(
            moments.scatter[np.ix_(nonconstant, nonconstant)] / np.outer(norms, norms),
            moments.scatter[nonconstant, -1] / norms,
            moments.count,
            task.starting_coefficients()[has_variance] * norms,
        )
        coefficients = np.zeros(len(features))
        coefficients[has_variance] = weights / norms
        intercept = float(moments.mean[-1] - moments.mean[features] @ coefficients)
        squared_error = moments.squared_error(task.features, coefficients, intercept)
        objective = float(self._objective(squared_error, weights, moments.count))
        return LinearFit(
            task.held_out, task.features, coefficients, intercept, objective
        )

    @abstractmethod
    def _solve(
        self,
        gram: np.ndarray,
        xty: np.ndarray,
        n_samples: int,
        initial_weights: np.ndarray,
    ) -> np.ndarray:
        """Return the optimal weights, given X'X and X'y for the centred, unit-norm features X and revenue y."""

    @abstractmethod
    def _objective(
        self, squared_error: float, weights: np.ndarray, n_samples: int
    ) -> float:
        """Compute the objective that the model minimises."""


@dataclass(frozen=True)
class Ridge(_PenalisedLeastSquares):
    """Minimises the sum of squared errors plus ``alpha`` times the squared L2 norm of the weights."""

    alpha: float = 1.0

    def _solve(
        self,
        gram: np.ndarray,
        xty: np.ndarray,
        n_samples: int,
        initial_weights: np.ndarray,
    ) -> np.ndarray:
        return np.linalg.solve(gram + self.alpha * np.eye(len(xty)), xty)

    def _objective(
        self, squared_error: float, weights: np.ndarray, n_samples: int
    ) -> float:
        return squared_error + self.alpha * weights @ weights


@dataclass(frozen=True)
class Lasso(_PenalisedLeastSquares):
    """Minimises half the mean squared error plus ``alpha`` times the L1 norm of the weights.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000), which terminates at the exact optimum.
    Inactive weights are therefore exactly zero, as feature elimination requires.
    """

    alpha: float = 0.1
    max_steps: int = 20_000

    def _solve(
        self,
        gram: np.ndarray,
        xty: np.ndarray,
        n_samples: int,
        initial_weights: np.ndarray,
    ) -> np.ndarray:
        penalty = self.alpha * n_samples
        tolerance = 1e-10 * np.abs(xty).max(initial=0.0)
        # Add jitter: the system is singular with duplicate features, or with more features than samples.
        gram = gram + 1e-12 * np.eye(len(xty))
        weights = initial_weights.copy()
        signs = np.sign(initial_weights)
        for _ in range(self.max_steps):
            active = np.flatnonzero(signs)
            candidate = np.linalg.solve(
                gram[np.ix_(active, active)], xty[active] - penalty * signs[active]
            )
            sign_flips = np.flatnonzero(candidate * signs[active] < 0)
            if len(sign_flips):
                # Step only until the first weight reaches zero, then remove it from the active set.
                step_sizes = (
                    weights[active][sign_flips]
                    / (weights[active] - candidate)[sign_flips]
                )
                weights[active] += step_sizes.min() * (candidate - weights[active])
                leaving_idx = active[sign_flips[step_sizes.argmin()]]
                weights[leaving_idx] = signs[leaving_idx] = 0.0
                continue
            weights[active] = candidate
            correlations = np.where(signs == 0, xty - gram @ weights, 0.0)
            if np.abs(correlations).max(initial=0.0) <= penalty + tolerance:
                return weights
            entering_idx = np.abs(correlations).argmax()
            signs[entering_idx] = np.sign(correlations[entering_idx])
        raise ArithmeticError(f"the lasso did not converge in {self.max_steps} steps")

    def _objective(
        self, squared_error: float, weights: np.ndarray, n_samples: int
    ) -> float:
        return squared_error / (2 * n_samples) + self.alpha * np.abs(weights).sum()
