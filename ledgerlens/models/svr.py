"""Support vector regression, which MLlib lacks, trained in the primal with one Spark pass per iteration.

A city's loss is the sum of two hinges, one for each side of the epsilon-insensitive tube. Each hinge
max(t, 0) is smoothed to (t + sqrt(t^2 + width^2)) / 2, Newton steps minimise the smoothed objective,
and the width decays until it is negligible. The Hessian uses an estimate of each hinge's slope at the
optimum (Chan, Golub and Mulet, 1999), which keeps full steps stable at small widths. A step that reduces
the width also corrects for the resulting shift in the optimum, so a fit takes about fifteen passes
regardless of the number of cities, and a refit about half as many.

A refit's passes also build a :mod:`screen <ledgerlens.models.screening>`. Once the optimum provably lies within
its radius, the remaining iterations run on the driver without a Spark pass, and later refits may do the same.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np

from ledgerlens.models.screening import Origin, Screen
from ledgerlens.models.training import Block, FitTask, LinearFit, Moments, TrainingData

# Factor applied to the smoothing width each time it is reduced.
_SMOOTHING_DECAY = 0.05
# Maximum total number of Hessian entries across the fits batched into one pass.
_MATRIX_ENTRIES = 1 << 23
# A screen's radius is a worst-case bound. An optimum within this many radii is usually correct and worth checking.
_OPTIMISTIC_RADII = 30
# Maximum jumps to such an optimum per fit, and maximum iterations to find one.
_LEAPS, _SCREENED_STEPS = 2, 40
# Maximum smoothing width in screen radii. Wider smoothing would reach cities that were screened out.
_WIDTH_RADII = 3
# Relative differences below this are rounding error.
_ROUNDING_TOLERANCE = 1e-13
# Row 0 is the hinge for revenue above the prediction, row 1 for revenue below it.
_HINGE_SIGNS = np.array([[1.0], [-1.0]])


class _Iterate(NamedTuple):
    # The coefficients, then the intercept for centred features and revenue.
    weights: np.ndarray
    width: float


class _EvaluationRequest(NamedTuple):
    """A request to evaluate the loss and its derivatives at the last iterate in ``trail``."""

    held_out: int
    features: tuple[int, ...]
    center: np.ndarray
    epsilon: float
    trail: Sequence[_Iterate]
    # If set, also build a screen around this origin.
    origin: Origin | None = None


class _Sums(NamedTuple):
    loss: float
    # Extra loss introduced by smoothing.
    excess: float
    gradient: np.ndarray
    # Derivative of the gradient with respect to the smoothing width.
    drift: np.ndarray
    # The Hessian is symmetric, so only its lower triangle is sent.
    curvature: np.ndarray
    # Hinge breakpoints as intercept offsets: how many are positive, and the distance to the nearest on each side.
    turns_above: int
    room_above: float
    room_below: float

    def merge(self, other: "_Sums") -> "_Sums":
        totals = (a + b for a, b in zip(self[:-2], other[:-2]))
        return _Sums(
            *totals,
            min(self.room_above, other.room_above),
            min(self.room_below, other.room_below),
        )


_EvaluationResult = tuple[_Sums, Screen | None]


@dataclass(frozen=True)
class LinearSvr:
    """Minimises half the squared L2 norm of the coefficients plus ``c`` times the epsilon-insensitive loss.

    ``tolerance`` is the relative tolerance on the objective. If a range of intercepts is optimal, its midpoint
    is used. A refit's screen collects at most ``near_cities`` cities to the driver; 0 disables screening.
    """

    c: float = 1.0
    epsilon: float = 0.2
    tolerance: float = 1e-8
    max_passes: int = 500
    near_cities: int = 512

    def fit(self, data: TrainingData, tasks: Sequence[FitTask]) -> list[LinearFit]:
        """Fit the tasks in batches, sharing each pass over the data among a batch's unconverged fits."""
        solvers = [_Descent(self, data.fitted(task.held_out), task) for task in tasks]
        for solver in solvers:
            solver.try_screen(solver.task.start and solver.task.start.screen)
        batch_size = max(1, _MATRIX_ENTRIES // (len(data.features) + 1) ** 2)
        batches = (
            solvers[start : start + batch_size]
            for start in range(0, len(solvers), batch_size)
        )
        return [fit for batch in batches for fit in self._descend(data, batch)]

    def _descend(
        self, data: TrainingData, solvers: Sequence["_Descent"]
    ) -> list[LinearFit]:
        for _ in range(self.max_passes):
            active = [solver for solver in solvers if solver.result is None]
            if not active:
                return [solver.result for solver in solvers]
            requests = [solver.probe() for solver in active]
            results = data.summarize(
                partial(_evaluate_requests, requests), _merge_results
            )
            for solver, request, (sums, screen) in zip(active, requests, results):
                solver.advance(sums)
                solver.try_screen(screen and screen._replace(origin=request.origin))
        raise ArithmeticError(
            f"the support vector fit did not converge in {self.max_passes} passes"
        )


class _Descent:
    """Solver state for one fit: requests an evaluation of the current iterate and updates it from the result."""

    def __init__(self, model: LinearSvr, moments: Moments, task: FitTask):
        self.model = model
        self.cities = moments
        self.task = task
        self.center = moments.mean[[*task.features, -1]]
        self.revenue_deviation = moments.deviation([-1], np.ones(1))
        self.trail = [self._first_point()]
        # The smoothed objective at the last accepted iterate.
        self.to_beat = math.inf
        # The Hessian at the first iterate, where the smoothing width is close to a refit's initial width.
        self.curvature = np.eye(len(task.features) + 1)
        self.result: LinearFit | None = None
        self.leaps_left = _LEAPS
        if moments.high[-1] - moments.low[-1] <= 2 * model.epsilon:
            self._finish(
                np.zeros(len(task.features)),
                (moments.high[-1] + moments.low[-1]) / 2,
                objective=0.0,
            )

    def probe(self, screening: bool = True) -> _EvaluationRequest:
        model, task, origin = self.model, self.task, None
        if screening and task.start and model.near_cities:
            origin = Origin.at(
                self.trail[-1].weights,
                task,
                self.cities,
                model.epsilon,
                model.near_cities,
            )
        return _EvaluationRequest(
            task.held_out, task.features, self.center, model.epsilon, self.trail, origin
        )

    def try_screen(self, screen: Screen | None) -> None:
        """Continue solving on only the cities the screen retained, and finish if the result is provably optimal."""
        if screen is not None and self.result is None:
            trial = _Descent(self.model, self.cities, self.task)
            trial.trail = [
                self.trail[-1]._replace(
                    width=min(self.trail[-1].width, _WIDTH_RADII * screen.radius)
                )
            ]
            distance = trial._descend_within(screen) if screen.radius else math.inf
            if distance < screen.radius:
                self.result = trial.result
            elif distance < _OPTIMISTIC_RADII * screen.radius and self.leaps_left:
                self.trail, self.to_beat = [
                    _Iterate(trial.trail[-1].weights, distance)
                ], math.inf
                self.leaps_left -= 1
        if self.result is not None:
            self.result = replace(self.result, screen=screen)

    def _descend_within(self, screen: Screen) -> float:
        """Fit assuming no screened-out city crosses a breakpoint, and return the radius in which that must hold."""
        features = self.task.features
        linear_term = screen.pull_on(self.task.features)
        for _ in range(_SCREENED_STEPS):
            weights = self.trail[-1].weights
            if (
                distance := screen.distance(features, weights)
            ) > _OPTIMISTIC_RADII * screen.radius:
                break
            sums = _compute_sums(
                self.probe(screening=False)._replace(
                    features=screen.columns_of(features)
                ),
                screen.near,
            )
            breakpoints_above = sums.turns_above + screen.turns_above
            loss = sums.loss + screen.offset - linear_term @ weights
            self.advance(
                sums._replace(
                    loss=loss,
                    gradient=sums.gradient - linear_term,
                    turns_above=breakpoints_above,
                )
            )
            if self.result is not None:
                # The midpoint of the optimal intercept range is known only if both endpoints are.
                return distance + (
                    max(sums.room_above, sums.room_below)
                    if breakpoints_above == self.cities.count
                    else 0
                )
        return math.inf

    def advance(self, sums: _Sums) -> None:
        """Halve the last step if it overshot; otherwise finish if converged, or take a Newton step."""
        (weights, width), c = self.trail[-1], self.model.c
        coefficients = weights[:-1]
        objective = coefficients @ coefficients / 2 + c * sums.loss
        smoothing_gap = c * sums.excess
        if objective + smoothing_gap > self.to_beat * (1 + _ROUNDING_TOLERANCE):
            previous = self.trail[-2]
            self.trail[-1] = _Iterate(
                (weights + previous.weights) / 2, (width + previous.width) / 2
            )
            return

        gradient = np.append(coefficients, 0.0) + c * sums.gradient
        # Add a tiny ridge term for the intercept, which has zero curvature where a range of values is optimal.
        ridge = np.append(np.ones(len(coefficients)), 1e-9 * c / self.revenue_deviation)
        hessian = np.diag(ridge) + c * _symmetric_from_triangle(
            sums.curvature, len(ridge)
        )
        if len(self.trail) == 1:
            self.curvature = hessian
        step, drift = -np.linalg.solve(
            hessian, np.column_stack([gradient, c * sums.drift])
        ).T
        converged = -gradient @ step <= max(
            smoothing_gap, _ROUNDING_TOLERANCE * objective
        )
        if converged and self._sharp_enough(objective, smoothing_gap):
            intercept = self.center[-1] + weights[-1] - self.center[:-1] @ coefficients
            # With as many breakpoints above as below, every intercept between the nearest two is optimal.
            if sums.turns_above == self.cities.count:
                intercept += (sums.room_above - sums.room_below) / 2
            self._finish(coefficients, intercept, objective)
        else:
            next_width = width * _SMOOTHING_DECAY if converged else width
            self.trail.append(
                _Iterate(weights + step + drift * (next_width - width), next_width)
            )
            self.to_beat = objective + smoothing_gap

    def _sharp_enough(self, objective: float, smoothing_gap: float) -> bool:
        """Return whether the smoothing error is within tolerance.

        A single revenue outlier inflates the objective, so the width is also checked against the prediction scale.
        """
        (weights, width), tolerance = self.trail[-1], self.model.tolerance
        scale = (
            self.cities.deviation(self.task.features, weights[:-1]) + self.model.epsilon
        )
        is_narrow = width <= math.sqrt(tolerance) * (
            scale + _ROUNDING_TOLERANCE * self.revenue_deviation
        )
        return is_narrow and 2 * smoothing_gap <= tolerance * objective

    def _first_point(self) -> _Iterate:
        """Return the initial iterate, with a smoothing width close to the expected change in predictions.

        After feature elimination, the previous Hessian estimates how the remaining features offset the dropped ones.
        """
        start = self.task.start
        coefficients = self.task.starting_coefficients()
        if start is None:
            return _Iterate(np.append(coefficients, 0.0), self.revenue_deviation)
        mean_prediction = (
            start.intercept
            + self.cities.mean[list(start.features)] @ start.coefficients
        )
        weights = np.append(start.coefficients, mean_prediction - self.center[-1])
        retained = np.append(np.isin(start.features, self.task.features), True)
        delta = np.where(retained, 0.0, -weights)
        delta[retained] = np.linalg.solve(
            start.curvature[np.ix_(retained, retained)],
            -start.curvature[retained] @ delta,
        )
        width = max(
            self.cities.deviation(start.features, delta[:-1]),
            1e-4 * self.revenue_deviation,
        )
        return _Iterate((weights + delta)[retained], width)

    def _finish(
        self, coefficients: np.ndarray, intercept: float, objective: float
    ) -> None:
        held_out, features, _ = self.task
        fit_fields = float(intercept), float(objective), self.curvature
        self.result = LinearFit(held_out, features, coefficients, *fit_fields)


def _evaluate_requests(
    probes: Sequence[_EvaluationRequest], block: Block
) -> list[_EvaluationResult]:
    return [
        (
            _compute_sums(request, block),
            request.origin and _screen_block(request.origin, block),
        )
        for request in probes
    ]


def _screen_block(origin: Origin, block: Block) -> Screen:
    """Screen one block, omitting the origin's metric: merging does not need it and the driver already has it."""
    return Screen.of(origin, block)._replace(origin=origin._replace(metric=None))


def _merge_results(
    left: list[_EvaluationResult], right: list[_EvaluationResult]
) -> list[_EvaluationResult]:
    return [
        (sums.merge(other_sums), screen and screen.merge(other_screen))
        for (sums, screen), (other_sums, other_screen) in zip(left, right)
    ]


def _compute_sums(request: _EvaluationRequest, block: Block) -> _Sums:
    train_indices = np.flatnonzero(block.folds != request.held_out)
    design = np.ones((len(train_indices), len(request.center)))
    design[:, :-1] = (
        block.features[train_indices][:, list(request.features)] - request.center[:-1]
    )
    weights, widths = zip(*request.trail)
    residuals = (
        block.revenue[train_indices] - request.center[-1] - np.array(weights) @ design.T
    )
    hinges = _HINGE_SIGNS * residuals[:, None, :] - request.epsilon
    hinge = hinges[-1]
    width = widths[-1]
    slopes = _estimate_slopes(hinges, widths)
    norm = np.sqrt(hinge**2 + width**2)
    hinge_curvature = (1 - slopes * hinge / norm) / norm
    weighted_design = (
        design * np.sqrt(np.maximum(hinge_curvature, 0.0).sum(axis=0) / 2)[:, None]
    )
    breakpoints = _HINGE_SIGNS * hinge
    return _Sums(
        loss=np.maximum(hinge, 0.0).sum(),
        excess=(width**2 / (norm + np.abs(hinge))).sum() / 2,
        gradient=-(_HINGE_SIGNS * hinge / norm).sum(axis=0) @ design / 2,
        drift=(_HINGE_SIGNS * slopes * width / norm**2).sum(axis=0) @ design / 2,
        curvature=(weighted_design.T @ weighted_design)[
            np.tri(len(request.center), dtype=bool)
        ],
        turns_above=int((breakpoints > 0).sum()),
        room_above=breakpoints.min(where=breakpoints > 0, initial=np.inf),
        room_below=-breakpoints.max(where=breakpoints <= 0, initial=-np.inf),
    )


def _symmetric_from_triangle(triangle: np.ndarray, size: int) -> np.ndarray:
    matrix = np.empty((size, size))
    lower = np.tri(size, dtype=bool)
    matrix[lower] = matrix.T[lower] = triangle
    return matrix


def _estimate_slopes(hinges: np.ndarray, widths: Sequence[float]) -> np.ndarray:
    """Estimate each hinge's slope at the optimum, scaled from -1 (inactive) to 1 (active).

    Slopes are recomputed from the recent iterates, so tasks are stateless and tolerate executor loss.
    """
    slopes = hinges[0] / np.sqrt(hinges[0] ** 2 + widths[0] ** 2)
    for hinge, next_hinge, width, next_width in zip(
        hinges, hinges[1:], widths, widths[1:]
    ):
        norm = np.sqrt(hinge**2 + width**2)
        norm_delta = (
            hinge * (next_hinge - hinge) + width * (next_width - width)
        ) / norm
        proposed = (next_hinge - slopes * norm_delta) / norm
        slopes = np.clip(proposed, 0.01 * slopes - 0.99, 0.01 * slopes + 0.99)
    return slopes
