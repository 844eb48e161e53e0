"""Distributed training data, and the input and output types shared by all estimators."""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import add
from typing import Any, NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ledgerlens.session import ship_package

# Sentinel fold number: all cities are used for both training and scoring.
NO_HOLDOUT = 0

# Approximate maximum number of partial results merged by one task.
_FAN_IN = 64
# Up to this many partial results are merged on the driver, as they do not justify another stage.
_MAX_UNMERGED_SUMMARIES = 3

Summary = TypeVar("Summary")


@dataclass(frozen=True)
class LinearFit:
    """A linear model over the given feature indices, trained on all folds except ``held_out``."""

    held_out: int
    features: tuple[int, ...]
    coefficients: np.ndarray
    intercept: float
    objective: float
    # Hessian of the objective in the coefficients and intercept, if the solver keeps it to warm-start a refit.
    curvature: np.ndarray | None = None
    # Optional screening state that may let the solver refit without a pass over the data.
    screen: Any = None


class FitTask(NamedTuple):
    held_out: int
    features: tuple[int, ...]
    # Warm start: a fit on the same cities and a superset of these features.
    start: LinearFit | None = None

    def starting_coefficients(self) -> np.ndarray:
        if self.start is None:
            return np.zeros(len(self.features))
        return self.start.coefficients[np.isin(self.start.features, self.features)]


class Estimator(Protocol):
    def fit(self, data: "TrainingData", tasks: Sequence[FitTask]) -> list[LinearFit]:
        """Fit all tasks together."""


class Block(NamedTuple):
    """One Arrow batch of cities."""

    folds: np.ndarray
    features: np.ndarray
    revenue: np.ndarray


@dataclass(frozen=True)
class Moments:
    """Mean, scatter matrix and range for a set of cities. Columns are the features, then revenue."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def deviation(self, columns: Sequence[int], weights: np.ndarray) -> float:
        """Return the standard deviation of a weighted sum of columns."""
        return math.sqrt(
            max(weights @ self.scatter[np.ix_(columns, columns)] @ weights, 0.0)
            / self.count
        )

    def squared_error(
        self, features: Sequence[int], coefficients: np.ndarray, intercept: float
    ) -> float:
        """Return a linear model's sum of squared errors over these cities."""
        residual_weights = np.zeros(len(self.mean))
        residual_weights[list(features)], residual_weights[-1] = -coefficients, 1.0
        bias = residual_weights @ self.mean - intercept
        return float(
            max(residual_weights @ self.scatter @ residual_weights, 0.0)
            + self.count * bias**2
        )

    def r2(self, fit: LinearFit) -> float | None:
        """Return a fit's R-squared against the last column, or None if that column is constant."""
        return self.explained(
            self.squared_error(fit.features, fit.coefficients, fit.intercept)
        )

    def explained(self, squared_error: float) -> float | None:
        """Like :meth:`r2`, but computed from a given sum of squared errors."""
        return (
            None
            if self.low[-1] == self.high[-1]
            else float(1 - squared_error / self.scatter[-1, -1])
        )


class TrainingData:
    """City-level training data, held as NumPy blocks on the executors.

    This is an RDD because an iterative solver sums matrices over the same blocks many times, which
    suits a cached tree reduction. A lost block is recomputed from the checkpointed training table.
    """

    def __init__(self, blocks: RDD, width: int):
        self.blocks = blocks
        self.features = tuple(range(width))

    @classmethod
    def from_rows(cls, df: DataFrame, width: int) -> "TrainingData":
        """Build training data from a non-empty DataFrame with ``fold``, ``features`` and ``revenue`` columns."""
        ship_package(df.sparkSession)
        serialized_df = df.select("fold", "features", "revenue").mapInArrow(
            _serialize_blocks, "block BINARY"
        )
        return cls(serialized_df.rdd.map(lambda row: pickle.loads(row.block)), width)

    @contextmanager
    def cached(self) -> Iterator["TrainingData"]:
        self.blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield self
        finally:
            self.blocks.unpersist()

    def mapped(
        self, transform: Callable[[np.ndarray], np.ndarray], width: int
    ) -> "TrainingData":
        """Return new training data with ``transform`` applied to each block's features."""
        broadcast = self.blocks.context.broadcast(transform)
        blocks = self.blocks.map(
            lambda block: block._replace(features=broadcast.value(block.features))
        )
        return TrainingData(blocks, width)

    def summarize(
        self,
        map_block: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
        fan_in: int = _FAN_IN,
    ) -> Summary:
        """Aggregate all blocks in one pass. The data sent to the driver does not grow with the number of cities.

        ``treeReduce`` would leave the last and widest level of merging to the driver.
        """
        merge_partition = partial(_merge_partition, merge)
        partials = self.blocks.map(map_block).mapPartitionsWithIndex(merge_partition)
        while (num_partitions := partials.getNumPartitions()) > _MAX_UNMERGED_SUMMARIES:
            # Use one shuffle partition per result, so the merging task reads them one at a time in a fixed order.
            shuffled = partials.partitionBy(num_partitions, int).coalesce(
                math.ceil(num_partitions / fan_in)
            )
            partials = shuffled.values().mapPartitionsWithIndex(merge_partition)
        return reduce(merge, partials.values().collect())

    def fitted(self, held_out: int) -> Moments:
        """Return the moments of the training set: all folds except ``held_out``."""
        return reduce(
            add,
            (
                moments
                for fold, moments in sorted(self._by_fold.items())
                if fold != held_out
            ),
        )

    def scored(self, held_out: int) -> Moments:
        """Return the moments of the evaluation set: the held-out fold, or all cities if there is none."""
        return (
            self.fitted(NO_HOLDOUT)
            if held_out == NO_HOLDOUT
            else self._by_fold[held_out]
        )

    def r2(self, fit: LinearFit) -> float | None:
        """Return a fit's R-squared on its evaluation set, or None if revenue is constant there."""
        return self.scored(fit.held_out).r2(fit)

    @cached_property
    def _by_fold(self) -> dict[int, Moments]:
        return self.summarize(_compute_fold_moments, _merge_fold_moments)


def as_matrix(features: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix."""
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = Block(
            batch["fold"].to_numpy(),
            as_matrix(batch["features"]),
            batch["revenue"].to_numpy(),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _merge_partition(
    merge: Callable[[Summary, Summary], Summary],
    partition: int,
    summaries: Iterator[Summary],
) -> Iterator[tuple[int, Summary]]:
    """Yield the partition index and its merged summary, or nothing for an empty partition."""
    for first in summaries:
        yield partition, reduce(merge, summaries, first)


def _compute_fold_moments(block: Block) -> dict[int, Moments]:
    matrix = np.column_stack([block.features, block.revenue])
    return {
        int(fold): Moments.of(matrix[block.folds == fold])
        for fold in np.unique(block.folds)
    }


def _merge_fold_moments(
    left: dict[int, Moments], right: dict[int, Moments]
) -> dict[int, Moments]:
    return (
        left
        | right
        | {fold: left[fold] + right[fold] for fold in left.keys() & right.keys()}
    )
