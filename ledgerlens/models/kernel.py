"""Support vector regression with an approximate Gaussian kernel and a check on the approximation error.

The exact kernel has an entry for every pair of cities. The Nyström method (Williams and Seeger, 2001) instead
compares each city with a sample of landmark cities, producing explicit features for the linear solver. All cities
are still used for training. An extra pass measures the prediction error relative to the exact kernel, and the
landmark count is doubled until that error is negligible. When the linear solver's matrices would be too large, the
same model is fitted by :mod:`conjugate gradients <ledgerlens.models.matrix_free>` with the same tolerance.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from ledgerlens.models.gaussian import gaussian_kernel, kernel_tiles
from ledgerlens.models.matrix_free import Basis, fit_matrix_free
from ledgerlens.models.selection import fit_folds
from ledgerlens.models.svr import LinearSvr
from ledgerlens.models.training import NO_HOLDOUT, Block, Moments, TrainingData
from ledgerlens.operators.market.features import TrainingTable

# The kernel is nearly linear in the features, so landmarks must outnumber features by a wide margin.
_LANDMARKS_PER_FEATURE = 3
_MIN_LANDMARKS = 128
# Landmark limit for the dense solver, which uses quadratic memory but needs about a tenth of the passes.
DENSE_LANDMARKS = 2048
# Capped because every task receives the features of all landmarks.
MAX_LANDMARKS = 1 << 17
# Number of cities sampled to validate the approximation against the exact kernel.
_NUM_PROBES = 256
# Tolerance at the probes: an absolute term plus a fraction of the predictions' standard deviation, capped by
# the allowed loss in R2.
_ALLOWED_GAP = 0.005
_ALLOWED_SHARE = 0.025
_ALLOWED_R2 = 0.01


@dataclass(frozen=True)
class GaussianFeatures:
    """Maps features to vectors whose dot products approximate exp(-gamma * squared distance)."""

    landmarks: np.ndarray
    gamma: float
    projection: np.ndarray

    @classmethod
    def of(cls, landmarks: np.ndarray, gamma: float) -> "GaussianFeatures":
        eigenvalues, eigenvectors = np.linalg.eigh(
            gaussian_kernel(landmarks, landmarks, gamma)
        )
        # Duplicate landmarks produce near-zero eigenvalues that are only rounding error.
        is_significant = eigenvalues > 1e-12 * eigenvalues[-1]
        return cls(
            landmarks,
            gamma,
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]),
        )

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return gaussian_kernel(features, self.landmarks, self.gamma) @ self.projection


class KernelFit(NamedTuple):
    """A kernel model with one weight per landmark, fitted without the ``held_out`` fold, and its R2 score."""

    held_out: int
    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float
    r2: float | None

    def predict(self, features: np.ndarray) -> np.ndarray:
        tiles = kernel_tiles(features, self.landmarks, self.gamma)
        return (
            np.concatenate([[], *(kernel @ self.weights for _, kernel in tiles)])
            + self.intercept
        )


def fit_kernel_svr(
    table: TrainingTable,
    data: TrainingData,
    svr: LinearSvr,
    folds: Iterable[int] = (NO_HOLDOUT,),
    gamma: float | None = None,
    landmarks: int | None = None,
) -> dict[int, KernelFit]:
    """Fit one model per held-out fold. ``landmarks`` is the initial landmark count.

    ``gamma`` defaults to 1 / number of features. Raises ``ArithmeticError`` rather than returning an inaccurate
    model if the approximation error still exceeds the tolerance at ``MAX_LANDMARKS``.
    """
    gamma = gamma or 1 / len(data.features)
    pending_folds = list(folds)
    accepted_fits = {}
    num_landmarks = landmarks or max(
        _MIN_LANDMARKS, _LANDMARKS_PER_FEATURE * len(data.features)
    )
    probes = _sample_features(table, _NUM_PROBES, "probes")
    while True:
        sampled_landmarks = _sample_features(table, num_landmarks, "landmarks")
        solve = (
            _fit_dense
            if len(sampled_landmarks) <= DENSE_LANDMARKS
            else _fit_matrix_free
        )
        fits, errors = solve(sampled_landmarks, gamma, data, svr, pending_folds, probes)
        for fit, error in zip(fits, errors):
            # The kernel is exact when every city is a landmark.
            if num_landmarks >= table.size or error <= _error_tolerance(
                fit, probes, data.scored(fit.held_out)
            ):
                accepted_fits[fit.held_out] = fit
                pending_folds.remove(fit.held_out)
        if not pending_folds:
            return dict(sorted(accepted_fits.items()))
        if num_landmarks >= MAX_LANDMARKS:
            raise ArithmeticError(
                f"{num_landmarks} landmarks miss the exact kernel's predictions by {max(errors):.3g}"
            )
        num_landmarks = min(2 * num_landmarks, MAX_LANDMARKS)


def _sample_features(table: TrainingTable, count: int, salt: str) -> np.ndarray:
    """Return the features of ``count`` cities, sampled deterministically by a salted hash of the city name."""
    hashed = table.rows.selectExpr(
        "features", f"xxhash64('{salt}', city) / pow(2, 64) + 0.5 AS lot"
    )
    # Only the lowest hashes can be selected. Prefilter so that each task does not have to send its own top k rows.
    candidates = hashed.where(f"lot * {table.size} <= {4 * count + _MIN_LANDMARKS}")
    return np.array([row.features for row in candidates.orderBy("lot").take(count)])


def _fit_dense(
    landmarks: np.ndarray,
    gamma: float,
    data: TrainingData,
    svr: LinearSvr,
    folds: list[int],
    probes: np.ndarray,
) -> tuple[list[KernelFit], np.ndarray]:
    """Return a fitted model for each fold and its approximation error relative to the exact kernel."""
    feature_map = GaussianFeatures.of(landmarks, gamma)
    projection = feature_map.projection
    with data.mapped(feature_map, projection.shape[1]).cached() as mapped:
        fits = [
            KernelFit(
                fit.held_out,
                landmarks,
                gamma,
                projection @ fit.coefficients,
                fit.intercept,
                mapped.r2(fit),
            )
            for fit in fit_folds(svr, mapped, folds)
        ]
    return fits, _approximation_errors(feature_map, fits, probes, data, svr)


def _fit_matrix_free(
    landmarks: np.ndarray,
    gamma: float,
    data: TrainingData,
    svr: LinearSvr,
    folds: list[int],
    probes: np.ndarray,
) -> tuple[list[KernelFit], np.ndarray]:
    """Like :func:`_fit_dense`, with a third of the tolerance allotted to the solver and the rest to the landmarks."""
    basis = Basis.of(landmarks, gamma)
    solution = fit_matrix_free(
        basis,
        data,
        svr,
        folds,
        probes,
        lambda scale: (_ALLOWED_GAP + _ALLOWED_SHARE * scale) / 3,
    )
    fits = [
        KernelFit(
            fold,
            basis.landmarks,
            gamma,
            weights[:-1],
            float(weights[-1]),
            data.scored(fold).explained(error),
        )
        for fold, weights, error in zip(
            folds, solution.weights.T, solution.squared_errors
        )
    ]
    return fits, solution.misses.std(axis=0)


def _approximation_errors(
    feature_map: GaussianFeatures,
    fits: Sequence[KernelFit],
    probes: np.ndarray,
    data: TrainingData,
    svr: LinearSvr,
) -> np.ndarray:
    """Return the standard deviation of each fit's approximation error at the probes.

    A prediction is the kernel-weighted sum of all cities' dual coefficients. This compares that sum under the exact
    and approximate kernels. Refitting would adjust the coefficients and reduce the difference.
    """
    points = np.vstack([probes, feature_map.landmarks])
    exact, at_landmarks = np.split(
        data.summarize(partial(_kernel_contributions, fits, points, svr), np.add),
        [len(probes)],
    )
    return (
        exact - feature_map(probes) @ (feature_map.projection.T @ at_landmarks)
    ).std(axis=0)


def _kernel_contributions(
    fits: Sequence[KernelFit], points: np.ndarray, svr: LinearSvr, block: Block
) -> np.ndarray:
    residuals = np.array(
        [
            (block.revenue - fit.predict(block.features))
            * (block.folds != fit.held_out)
            for fit in fits
        ]
    )
    dual_coefficients = svr.c * np.sign(residuals) * (np.abs(residuals) > svr.epsilon)
    return gaussian_kernel(points, block.features, fits[0].gamma) @ dual_coefficients.T


def _error_tolerance(
    fit: KernelFit, probes: np.ndarray, eval_moments: Moments
) -> float:
    tolerance = _ALLOWED_GAP + _ALLOWED_SHARE * fit.predict(probes).std()
    if fit.r2 is None:
        return tolerance
    # At worst, the approximation error adds fully to the residuals. For R2 below -1, the R2 tolerance is relative.
    unexplained = 1 - fit.r2
    r2_tolerance = _ALLOWED_R2 * max(1, -fit.r2)
    return min(
        tolerance,
        eval_moments.deviation([-1], np.ones(1))
        * ((unexplained + r2_tolerance) ** 0.5 - unexplained**0.5),
    )
