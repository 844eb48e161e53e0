"""Safe screening: exclude samples that cannot cross a loss breakpoint while a linear model stays near a reference.

A sample's support vector loss is linear as long as the sample stays above, inside or below the epsilon tube. All
such terms aggregate into one vector, leaving a reduced problem on the few samples close to a breakpoint. If its
optimum lies within the screen's radius, it is also the optimum on the full dataset, and no extra pass is needed.

The distance between two models is the root mean square difference of their predictions. By the Cauchy-Schwarz
inequality, a sample's prediction changes by at most that distance times the sample's Mahalanobis norm.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ledgerlens.models.training import Block, FitTask, Moments


class Origin(NamedTuple):
    """Reference model for a screen. Weights end with the intercept, and apply to features minus ``center``."""

    held_out: int
    features: tuple[int, ...]
    center: np.ndarray
    weights: np.ndarray
    # Maps a weight difference to a vector whose L2 norm is the distance between the models.
    metric: np.ndarray
    epsilon: float
    most_kept: int

    @classmethod
    def at(
        cls,
        weights: np.ndarray,
        task: FitTask,
        moments: Moments,
        epsilon: float,
        most_kept: int,
    ) -> "Origin":
        held_out, features, _ = task
        gram = np.eye(len(features) + 1)
        covariance = moments.scatter[np.ix_(features, features)] / moments.count
        # Any positive definite matrix gives a valid bound, so jitter is safe for duplicate and constant features.
        gram[:-1, :-1] = covariance + 1e-8 * (covariance.trace() or 1.0) * np.eye(
            len(features)
        )
        center = moments.mean[[*features, -1]]
        return cls(
            held_out,
            features,
            center,
            weights,
            np.linalg.cholesky(gram).T,
            epsilon,
            most_kept,
        )


class Screen(NamedTuple):
    """The samples ``near`` a breakpoint, and the linear loss of the rest, which cannot cross one within ``radius``."""

    origin: Origin
    # The retained samples, restricted to the origin's features.
    near: Block
    # Minimum distance the model must move for each retained sample to cross a breakpoint.
    margins: np.ndarray
    radius: float
    # The loss of the screened-out samples is ``offset - pull @ weights``.
    offset: float
    pull: np.ndarray
    # Number of the screened-out samples' breakpoints that lie above the prediction.
    turns_above: int

    @classmethod
    def of(cls, origin: Origin, block: Block) -> "Screen":
        train_block = Block(
            *(column[block.folds != origin.held_out] for column in block)
        )
        train_block = train_block._replace(
            features=train_block.features[:, list(origin.features)]
        )
        design, revenue = _center_block(origin, train_block)
        norms = np.linalg.norm(design @ np.linalg.inv(origin.metric), axis=1)
        margins = (
            np.abs(np.abs(revenue - design @ origin.weights) - origin.epsilon) / norms
        )
        return cls(
            origin,
            train_block,
            margins,
            math.inf,
            0.0,
            np.zeros(len(origin.weights)),
            0,
        )._narrowed()

    def merge(self, other: "Screen") -> "Screen":
        near = Block(*map(np.concatenate, zip(self.near, other.near)))
        margins = np.append(self.margins, other.margins)
        radius = min(self.radius, other.radius)
        totals = (left + right for left, right in zip(self[-3:], other[-3:]))
        return Screen(self.origin, near, margins, radius, *totals)._narrowed()

    def distance(self, features: Sequence[int], weights: np.ndarray) -> float:
        """Return the distance from the origin to a model that uses a subset of its features."""
        delta = -self.origin.weights
        delta[self._among(features)] += weights
        return float(np.linalg.norm(self.origin.metric @ delta))

    def pull_on(self, features: Sequence[int]) -> np.ndarray:
        return self.pull[self._among(features)]

    def columns_of(self, features: Sequence[int]) -> tuple[int, ...]:
        """Return the column indices of the given features in ``near``."""
        return tuple(np.flatnonzero(self._among(features)[:-1]))

    def _among(self, features: Sequence[int]) -> np.ndarray:
        return np.append(np.isin(self.origin.features, features), True)

    def _narrowed(self) -> "Screen":
        """Keep the ``most_kept`` samples with the smallest margins and aggregate the rest into the linear loss."""
        origin = self.origin
        retained_idx, screened_idx = np.split(
            np.argsort(self.margins, kind="stable"), [origin.most_kept]
        )
        design, revenue = _center_block(
            origin, Block(*(column[screened_idx] for column in self.near))
        )
        residuals = revenue - design @ origin.weights
        signs = (residuals > origin.epsilon).astype(int) - (
            residuals <= -origin.epsilon
        )
        return Screen(
            origin,
            Block(*(column[retained_idx] for column in self.near)),
            self.margins[retained_idx],
            self.margins[screened_idx].min(initial=self.radius),
            self.offset + signs @ revenue - origin.epsilon * np.abs(signs).sum(),
            self.pull + signs @ design,
            self.turns_above + int((signs + 1).sum()),
        )


def _center_block(origin: Origin, block: Block) -> tuple[np.ndarray, np.ndarray]:
    design = np.ones((len(block.revenue), len(origin.center)))
    design[:, :-1] = block.features - origin.center[:-1]
    return design, block.revenue - origin.center[-1]
