"""Matrix-free kernel support vector regression, for when the landmark kernel matrix does not fit in memory.

The model has one weight per landmark and an intercept. Newton's method minimises the loss, smoothed as in
:mod:`ledgerlens.models.svr` with a decreasing width. Each step is solved by conjugate gradients, which need only
Hessian-vector products: one pass over the data each, recomputing the kernel values. Landmarks are rows of the data,
so the same pass yields the product with the landmark kernel matrix. The preconditioner is block-diagonal, using the
exact Hessian within small groups of neighbouring landmarks.

Driver and task memory is thus linear in the number of landmarks. All folds share each pass, one column per fold.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast

from ledgerlens.models.gaussian import gaussian_kernel, kernel_tiles
from ledgerlens.models.svr import LinearSvr
from ledgerlens.models.training import NO_HOLDOUT, Block, TrainingData

# Number of landmarks in each diagonal block of the preconditioner.
_GROUP_SIZE = 64
# Added to the preconditioner's diagonal, so that near-duplicate landmarks do not make it ill-conditioned.
_JITTER = 0.01
# A task's partial sums hold up to _GROUP_SIZE values per landmark, so limit how many are merged at once.
_FAN_IN = 8
# Factor applied to the smoothing width each time it is reduced.
_SHRINK_FACTOR = 0.25
# Stopping criteria for conjugate gradients: relative residual tolerance and maximum number of passes.
_FORCING, _MOST_PRODUCTS = 0.3, 50
# Candidate step sizes for the line search, all evaluated in one pass.
_STEP_SIZES = np.append(0.7 ** np.arange(30), 0)


@dataclass(frozen=True)
class Basis:
    """Deduplicated landmarks, ordered so that each preconditioner group holds neighbouring points."""

    landmarks: np.ndarray
    gamma: float

    @classmethod
    def of(cls, samples: np.ndarray, gamma: float) -> "Basis":
        return cls(_order_by_proximity(np.unique(samples + 0.0, axis=0)), gamma)

    def numbers(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's landmark index, or ``len(landmarks)`` if it is not a landmark."""
        return np.array(
            [
                self._numbers.get(row.tobytes(), len(self.landmarks))
                for row in samples + 0.0
            ],
            int,
        )

    @cached_property
    def _numbers(self) -> dict[bytes, int]:
        return {
            landmark.tobytes(): index for index, landmark in enumerate(self.landmarks)
        }


class Solution(NamedTuple):
    """Solver output, with one column per fold in each array. The last row of ``weights`` is the intercept."""

    weights: np.ndarray
    # Summed over each fold's evaluation rows.
    squared_errors: np.ndarray
    # Approximation error at each probe: the exact dual expansion over all samples minus the landmark expansion.
    misses: np.ndarray


class _Iterate(NamedTuple):
    svr: LinearSvr
    folds: np.ndarray
    weights: np.ndarray
    width: float


class _Tile(NamedTuple):
    """A batch of rows with its design matrix (kernel values and intercept), residuals and per-fold loss weights."""

    cities: Block
    design: np.ndarray
    landmarks: np.ndarray
    errors: np.ndarray
    shares: np.ndarray

    def at_landmarks(self, values: np.ndarray) -> np.ndarray:
        """Sum the values by landmark index, ignoring rows that are not landmarks."""
        sums = np.zeros((self.design.shape[1], values.shape[1]))
        np.add.at(sums, self.landmarks, values)
        return sums[:-1]


def fit_matrix_free(
    basis: Basis,
    data: TrainingData,
    svr: LinearSvr,
    folds: Sequence[int],
    probes: np.ndarray,
    tolerance_fn: Callable[[float], float],
) -> Solution:
    """Fit one model per held-out fold. ``tolerance_fn`` maps the predictions' standard deviation to a tolerance."""
    shared_basis = data.blocks.context.broadcast(basis)
    try:
        return _NewtonSolver(shared_basis, data, svr, folds).solve(probes, tolerance_fn)
    finally:
        shared_basis.unpersist()


class _NewtonSolver:
    def __init__(
        self,
        shared_basis: Broadcast,
        data: TrainingData,
        svr: LinearSvr,
        folds: Sequence[int],
    ):
        self._shared = shared_basis
        self._data = data
        self._passes = 0
        fold_moments = [data.fitted(fold) for fold in folds]
        weights = np.zeros((len(shared_basis.value.landmarks) + 1, len(folds)))
        weights[-1] = [moments.mean[-1] for moments in fold_moments]
        width = (
            max(moments.deviation([-1], np.ones(1)) for moments in fold_moments) or 1.0
        )
        self.point = _Iterate(svr, np.array(folds), weights, width)
        (self._copies,) = self._sum(_copies)

    def solve(
        self, probes: np.ndarray, tolerance_fn: Callable[[float], float]
    ) -> Solution:
        while True:
            neg_loss_gradient, landmark_sums, hessian_blocks, intercept_hessian = (
                self._sum(_compute_gradient_terms)
            )
            fitted = self._per_landmark(landmark_sums)
            # The gradient at a landmark is its prediction minus the one implied by the dual coefficients.
            gradient = fitted - neg_loss_gradient
            tolerance = tolerance_fn(fitted[:-1].std(axis=0).min())
            step = self._conjugate_gradients(
                -gradient, self._preconditioner(hessian_blocks, intercept_hessian)
            )
            rms_change = self._move_along(step, fitted)
            if self.point.width > tolerance and rms_change <= self.point.width:
                self.point = self.point._replace(
                    width=max(self.point.width * _SHRINK_FACTOR, 0.9 * tolerance)
                )
            elif (
                not rms_change
                or max(rms_change, gradient[:-1].std(axis=0).max()) <= tolerance
            ):
                self._centre_intercepts()
                landmarks = self._shared.value.landmarks
                gamma = self._shared.value.gamma
                squared_errors, exact = self._sum(
                    partial(_evaluate_tile, probes, gamma)
                )
                approximate = (
                    gaussian_kernel(probes, landmarks, gamma) @ self.point.weights[:-1]
                )
                return Solution(self.point.weights, squared_errors, exact - approximate)

    def _conjugate_gradients(
        self, rhs: np.ndarray, precondition: Callable
    ) -> np.ndarray:
        step, residual = np.zeros_like(rhs), rhs
        direction = precondition(residual)
        sq_norm = initial_sq_norm = _column_dot_products(residual, direction)
        for _ in range(_MOST_PRODUCTS):
            if (sq_norm <= _FORCING**2 * initial_sq_norm).all():
                break
            loss_hvp, landmark_sums = self._sum(
                partial(_hessian_vector_product, direction)
            )
            hvp = loss_hvp + self._per_landmark(landmark_sums)
            step_size = _safe_divide(sq_norm, _column_dot_products(direction, hvp))
            step = step + step_size * direction
            residual = residual - step_size * hvp
            preconditioned = precondition(residual)
            direction = (
                preconditioned
                + _safe_divide(_column_dot_products(residual, preconditioned), sq_norm)
                * direction
            )
            sq_norm = _column_dot_products(residual, preconditioned)
        return step

    def _preconditioner(
        self, hessian_blocks: np.ndarray, intercept_hessian: float
    ) -> Callable[[np.ndarray], np.ndarray]:
        landmarks = self._shared.value.landmarks
        gamma = self._shared.value.gamma
        for hessian, start in zip(
            hessian_blocks, range(0, len(landmarks), _GROUP_SIZE)
        ):
            group = landmarks[start : start + _GROUP_SIZE]
            hessian[: len(group), : len(group)] += gaussian_kernel(group, group, gamma)
        inverses = np.linalg.inv(hessian_blocks + _JITTER * np.eye(_GROUP_SIZE))

        def precondition(vectors: np.ndarray) -> np.ndarray:
            solved = (inverses @ _reshape_into_groups(vectors[:-1])).reshape(
                -1, vectors.shape[1]
            )
            return np.vstack(
                [solved[: len(landmarks)], vectors[-1] / (intercept_hessian + _JITTER)]
            )

        return precondition

    def _move_along(self, step: np.ndarray, fitted: np.ndarray) -> float:
        """Update the weights by line search. Return the full step's largest RMS prediction change across folds.

        A fold that no step size improves has converged up to rounding error, and is excluded from the result.
        """
        losses, landmark_sums = self._sum(partial(_compute_step_losses, step))
        delta = self._per_landmark(landmark_sums)
        step_sizes = _STEP_SIZES[:, None]
        objectives = (
            losses
            + step_sizes * _column_dot_products(step, fitted)
            + step_sizes**2 * _column_dot_products(step, delta) / 2
        )
        best_sizes = _STEP_SIZES[objectives.argmin(axis=0)]
        self.point = self.point._replace(weights=self.point.weights + best_sizes * step)
        return float(
            np.sqrt(((delta[:-1] + step[-1]) ** 2).mean(axis=0)).max(
                where=best_sizes > 0, initial=0
            )
        )

    def _centre_intercepts(self) -> None:
        """Centre each intercept between its nearest breakpoints if the loss is flat (as many above as below)."""
        imbalance, gap_above, gap_below = self._sum(
            _find_breakpoints, _merge_breakpoints
        )
        self.point.weights[-1] += np.where(
            imbalance == 0, (gap_above - gap_below) / 2, 0
        )

    def _per_landmark(self, sums: np.ndarray) -> np.ndarray:
        """Average over each landmark's duplicate rows, and append a zero row for the unpenalised intercept."""
        return np.vstack([sums / self._copies, np.zeros(sums.shape[1])])

    def _sum(
        self, measure: Callable[[_Iterate, _Tile], tuple], merge: Callable | None = None
    ) -> tuple:
        self._passes += 1
        if self._passes > _MOST_PRODUCTS * self.point.svr.max_passes:
            raise ArithmeticError(
                f"the kernel fit did not converge in {self._passes} passes"
            )
        merge = merge or _add_tuples
        return self._data.summarize(
            partial(_aggregate_block, self._shared, self.point, measure, merge),
            merge,
            _FAN_IN,
        )


def _aggregate_block(
    shared_basis: Broadcast,
    point: _Iterate,
    measure: Callable,
    merge: Callable,
    block: Block,
) -> tuple:
    return reduce(
        merge,
        (
            measure(point, tile)
            for tile in _iter_tiles(shared_basis.value, point, block)
        ),
    )


def _iter_tiles(basis: Basis, point: _Iterate, block: Block) -> Iterator[_Tile]:
    for rows, kernel in kernel_tiles(block.features, basis.landmarks, basis.gamma):
        batch = Block(*(column[rows] for column in block))
        design = np.column_stack([kernel, np.ones(len(kernel))])
        residuals = batch.revenue[:, None] - design @ point.weights
        is_train = batch.folds[:, None] != point.folds
        yield _Tile(
            batch,
            design,
            basis.numbers(batch.features),
            residuals,
            point.svr.c * is_train,
        )


def _copies(point: _Iterate, tile: _Tile) -> tuple:
    return (tile.at_landmarks(np.ones((len(tile.design), 1))),)


def _compute_gradient_terms(point: _Iterate, tile: _Tile) -> tuple:
    duals, curvatures = _loss_derivatives(point, tile)
    weighted = _reshape_into_groups(
        tile.design[:, :-1].T * np.sqrt(curvatures.mean(axis=1))
    )
    fitted = tile.cities.revenue[:, None] - tile.errors - point.weights[-1]
    return (
        tile.design.T @ duals,
        tile.at_landmarks(fitted),
        weighted @ weighted.transpose(0, 2, 1),
        curvatures.mean(axis=1).sum(),
    )


def _hessian_vector_product(vectors: np.ndarray, point: _Iterate, tile: _Tile) -> tuple:
    deltas = tile.design @ vectors
    return tile.design.T @ (
        _loss_derivatives(point, tile)[1] * deltas
    ), tile.at_landmarks(deltas - vectors[-1])


def _compute_step_losses(step: np.ndarray, point: _Iterate, tile: _Tile) -> tuple:
    deltas = tile.design @ step
    hinges = _hinge_residuals(point, tile.errors - _STEP_SIZES[:, None, None] * deltas)
    losses = (hinges + np.hypot(hinges, point.width)).sum(axis=0) / 2
    return (losses * tile.shares).sum(axis=1), tile.at_landmarks(deltas - step[-1])


def _find_breakpoints(point: _Iterate, tile: _Tile) -> tuple:
    breakpoints = np.stack(
        [tile.errors - point.svr.epsilon, tile.errors + point.svr.epsilon]
    )
    is_above = (tile.shares > 0) & (breakpoints > 0)
    is_below = (tile.shares > 0) & (breakpoints <= 0)
    gaps = (
        np.abs(breakpoints).min(axis=(0, 1), where=mask, initial=np.inf)
        for mask in (is_above, is_below)
    )
    return is_above.sum(axis=(0, 1)) - is_below.sum(axis=(0, 1)), *gaps


def _merge_breakpoints(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], *map(np.minimum, left[1:], right[1:])


def _evaluate_tile(
    probes: np.ndarray, gamma: float, point: _Iterate, tile: _Tile
) -> tuple:
    is_scored = (tile.cities.folds[:, None] == point.folds) | (
        point.folds == NO_HOLDOUT
    )
    exact = (
        gaussian_kernel(probes, tile.cities.features, gamma)
        @ _loss_derivatives(point, tile)[0]
    )
    return (tile.errors**2 * is_scored).sum(axis=0), exact


def _loss_derivatives(point: _Iterate, tile: _Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient (dual coefficient) and curvature of the loss with respect to each prediction."""
    hinges = _hinge_residuals(point, tile.errors)
    smooth_abs = np.hypot(hinges, point.width)
    upper, lower = hinges / smooth_abs
    return (
        tile.shares * (upper - lower) / 2,
        tile.shares * (point.width**2 / smooth_abs**3).sum(axis=0) / 2,
    )


def _hinge_residuals(point: _Iterate, residuals: np.ndarray) -> np.ndarray:
    return np.stack([residuals, -residuals]) - point.svr.epsilon


def _order_by_proximity(points: np.ndarray) -> np.ndarray:
    """Order points by recursive bisection along their first principal component, splitting at group boundaries."""
    if len(points) <= _GROUP_SIZE:
        return points
    centred = points - points.mean(axis=0)
    ordered = points[
        np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
    ]
    split_idx = _GROUP_SIZE * -(-len(points) // (2 * _GROUP_SIZE))
    return np.vstack(
        [
            _order_by_proximity(ordered[:split_idx]),
            _order_by_proximity(ordered[split_idx:]),
        ]
    )


def _reshape_into_groups(rows: np.ndarray) -> np.ndarray:
    """Reshape one row per landmark into one matrix per group, zero-padding the last group."""
    return np.pad(rows, [(0, -len(rows) % _GROUP_SIZE), (0, 0)]).reshape(
        -1, _GROUP_SIZE, rows.shape[1]
    )


def _column_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is not positive (a fold already solved exactly)."""
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )


def _add_tuples(left: tuple, right: tuple) -> tuple:
    return tuple(map(add, left, right))
