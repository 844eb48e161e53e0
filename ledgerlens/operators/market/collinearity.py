"""Pairwise correlations between city statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import exprs
from ledgerlens.operators.market.correlation import (
    MOMENT_COLUMNS,
    PEARSON,
    merge_moments,
)
from ledgerlens.operators.market.wide import WideTable
from ledgerlens.session import ship_package


def compute_collinearity(cities: WideTable, threshold: float = 0.9) -> DataFrame:
    """Compute the correlation of each pair of statistics and flag pairs with ``abs(r) >= threshold``.

    Each task reduces its partition to moment matrices, which Spark then merges. This avoids exploding
    each city into one row per pair.
    """
    ship_package(cities.rows.sparkSession)
    partial_moments = cities.rows.select("vector").mapInArrow(
        partial(_compute_partition_moments, width=len(cities.names)),
        f"a INT, b INT, {MOMENT_COLUMNS}",
    )
    correlations = merge_moments(partial_moments, ["a", "b"]).select(
        cities.name_of("a").alias("statistic_a"),
        cities.name_of("b").alias("statistic_b"),
        *exprs("n_cities", f"{PEARSON} AS r"),
    )
    return correlations.selectExpr(
        "*", f"(round(abs(r), 6) >= {threshold}) IS TRUE AS near_copy"
    )


@dataclass(frozen=True)
class _PairMatrices:
    """Pairwise moments. Entry [i, j] summarizes statistic i over the cities where both i and j are non-null."""

    count: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_PairMatrices":
        shape = (values.shape[1],) * 2
        matrices = cls(
            *np.zeros((4, *shape)), np.full(shape, np.inf), np.full(shape, -np.inf)
        )
        by_statistic = np.ascontiguousarray(values.T)
        not_null = ~np.isnan(by_statistic)
        # Process statistics with the same null mask as one block; most have no nulls.
        indices_by_mask: dict[bytes, list[int]] = {}
        for index, mask in enumerate(not_null):
            indices_by_mask.setdefault(mask.tobytes(), []).append(index)
        for left, right in combinations_with_replacement(indices_by_mask.values(), 2):
            pair_mask = not_null[left[0]] & not_null[right[0]]
            if pair_mask.any():
                block = np.ix_(left, right)
                transposed_block = np.ix_(right, left)
                centred_left = matrices._describe(
                    block, by_statistic[left][:, pair_mask]
                )
                centred_right = matrices._describe(
                    transposed_block, by_statistic[right][:, pair_mask]
                )
                matrices.products[block] = centred_left @ centred_right.T
                matrices.products[transposed_block] = matrices.products[block].T
        return matrices

    def _describe(self, block: tuple, values: np.ndarray) -> np.ndarray:
        """Fill a block with summaries of ``values`` (one row per statistic) and return the mean-centred rows."""
        centred = values - (mean := values.mean(axis=1, keepdims=True))
        self.count[block], self.mean[block] = values.shape[1], mean
        self.squares[block] = (centred**2).sum(axis=1, keepdims=True)
        self.low[block] = values.min(axis=1, keepdims=True)
        self.high[block] = values.max(axis=1, keepdims=True)
        return centred

    def __add__(self, other: "_PairMatrices") -> "_PairMatrices":
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / np.maximum(count, 1)
        return _PairMatrices(
            count,
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * self.count * weight,
            self.products + other.products + delta * delta.T * self.count * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _PairMatrices.of(
            batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        )
        total = total + moments if total else moments
    if total:
        a, b = (index.astype(np.int32) for index in np.triu_indices(width, 1))
        columns = {"a": a, "b": b, "n_cities": total.count[a, b].astype(np.int64)}
        columns |= {"mean_x": total.mean[a, b], "mean_y": total.mean[b, a]}
        columns |= {
            "sxx": total.squares[a, b],
            "syy": total.squares[b, a],
            "sxy": total.products[a, b],
        }
        columns |= {"low_x": total.low[a, b], "low_y": total.low[b, a]}
        columns |= {"high_x": total.high[a, b], "high_y": total.high[b, a]}
        yield pa.record_batch(columns)
