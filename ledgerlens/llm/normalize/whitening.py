"""PCA whitening for embeddings, using an exact covariance that is independent of partitioning.

Vectors are converted to fixed point and centred. Sums of squares are accumulated as integers for each dimension and
for each pairwise sum of dimensions. The polarisation identity, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2, then
gives each covariance with a single rounding. Only these sums, one per pair of dimensions, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.batches import Batches, Columns, map_batches, to_lists

_EXACT_INT_TYPE = "decimal(38, 0)"
# Maximum fixed-point magnitude, chosen so that sums and differences of two values fit in a long.
_MAX_MAGNITUDE = float(1 << 60)
# Sums of squares are split into digits of this many bits, so a decimal can sum them across tasks without overflow.
_DIGIT_BITS = 62
# Approximate number of entries per tile, small enough to fit in the CPU cache.
_TILE_ENTRIES = 1 << 16
# A saved model has one row per dimension. Row i also holds the i-th eigenvalue if that component was retained.
_MODEL_SCHEMA = (
    "dimension int, n long, whole long, remainder long, covariances array<double>, loadings array<double>, "
    "eigenvalue double"
)


@dataclass(frozen=True)
class ExactMean:
    """Exact mean of ``count`` vectors, represented per dimension as ``whole + remainder / count``."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    @property
    def fits(self) -> str:
        """SQL predicate that checks whether ``vector`` has the same number of dimensions as the mean."""
        return f"size(vector) = {len(self.whole)}"

    def tiles(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Split batches into tiles and yield each tile with its vectors minus the integer part of the mean."""
        tile_rows = max(_TILE_ENTRIES // max(len(self.whole), 1), 256)
        for batch in batches:
            for tile in (
                batch[start : start + tile_rows]
                for start in range(0, len(batch), tile_rows)
            ):
                yield tile, tile["vector"].flatten().to_numpy().reshape(
                    len(tile), -1
                ) - self.whole

    def deviations(self, offsets: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance from the mean, scaled by ``count`` squared, as Python integers."""
        max_abs = int(np.abs(offsets).max())
        n = self.count
        offsets = _widen_to_avoid_overflow(
            offsets, len(self.whole) * max_abs * max(max_abs, n)
        )
        squared_norms = (offsets * offsets).sum(axis=1)
        cross_terms = offsets @ self.remainder.astype(offsets.dtype)
        constant = sum(x * x for x in self.remainder.tolist())
        return (
            n * n * squared_norms.astype(object)
            - 2 * n * cross_terms.astype(object)
            + constant
        )


@dataclass(frozen=True)
class Whitening:
    """Fitted whitening model. Each column of ``components`` is a unit eigenvector of the covariance matrix."""

    centre: ExactMean
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.covariance)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly as Parquet so that new vectors can be projected into the same space.

        Fails if the path already exists, because vectors whitened by different models are not comparable.
        """
        centre, n_dims = self.centre, len(self.covariance)
        columns = (
            centre.whole,
            centre.remainder,
            self.covariance,
            self.components,
            self.eigenvalues,
        )
        rows = zip_longest(
            range(n_dims),
            [centre.count] * n_dims,
            *(column.tolist() for column in columns),
        )
        spark.createDataFrame(list(rows), _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by :meth:`save`. Input vectors must use the fixed-point scale it was fitted with."""
        rows = spark.read.parquet(path).toArrow().sort_by("dimension")
        n_dims = len(rows)
        eigenvalues = rows["eigenvalue"].drop_null().to_numpy()
        covariance, components = (
            pc.list_flatten(rows[name]).to_numpy()
            for name in ("covariances", "loadings")
        )
        if covariance.size != n_dims * n_dims:
            raise ValueError(f"{path} lacks some dimensions of its whitening")
        centre = ExactMean(
            rows["n"][0].as_py() if n_dims else 0,
            rows["whole"].to_numpy(),
            rows["remainder"].to_numpy(),
        )
        # Rounding in a matrix product depends on memory layout, so restore the fitted model's column-major order.
        components = np.asfortranarray(components.reshape(n_dims, len(eigenvalues)))
        return cls(centre, covariance.reshape(n_dims, n_dims), eigenvalues, components)


def to_fixed_point(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``embedding`` entry multiplied by ``scale`` and floored to a long.

    Drops null vectors and vectors with an entry that is null, non-finite or above 2^60 in magnitude after scaling.
    """
    scaled = f"{scale} * double(entry)"
    return embeddings.where(
        f"forall(embedding, entry -> abs({scaled}) <= {_MAX_MAGNITUDE}D)"
    ).selectExpr("vec_id", f"transform(embedding, entry -> floor({scaled})) AS vector")


def fit_whitening(
    vectors: DataFrame, components: int | None = None, max_dimensions: int = 4096
) -> Whitening:
    """Fit a model on :func:`to_fixed_point` output in two passes, keeping the top ``components`` (all by default).

    Only non-empty vectors of the most common length are used, with ties going to the longer length. Rows are not
    deduplicated. Zero-variance directions cannot be whitened and are dropped, so there are no components if the
    input is empty or all vectors are equal. Each component's largest-magnitude entry is positive. Repeated
    eigenvalues get an arbitrary orthogonal basis of their eigenspace.

    Raises ValueError above ``max_dimensions``, because every task and the driver hold one sum per pair of dimensions.
    """
    centre = _compute_mean(vectors)
    if len(centre.whole) > max_dimensions:
        raise ValueError(
            f"the vectors have {len(centre.whole)} dimensions; raise max_dimensions if memory allows"
        )
    if not centre.count:
        return Whitening(centre, np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    covariance = _compute_covariance(
        vectors.where(centre.fits).select("vector"), centre
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    tolerance = 16 * len(eigenvalues) * np.finfo(float).eps * eigenvalues[-1]
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:components]
    signs = np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0)[top_indices], top_indices]
    )
    return Whitening(
        centre,
        covariance,
        eigenvalues[top_indices],
        eigenvectors[:, top_indices] * signs,
    )


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Whiten vectors of the fitted length, returning ``vec_id``, ``whitened`` and ``deviation``.

    ``whitened`` has one value per component. ``deviation`` is the exact sum of (n * x - S)^2 over all dimensions,
    where n is the number of training vectors and S their sum, or null if it exceeds 38 digits. The input may
    differ from the training data. Does not shuffle.
    """
    centre = model.centre
    projection = vectors.sparkSession.sparkContext.broadcast(
        model.components / np.sqrt(model.eigenvalues)
    )

    def project(batches: Batches) -> Columns:
        for tile, offsets in centre.tiles(batches):
            values = (offsets - centre.remainder / centre.count) @ projection.value
            deviations = [
                value if value < 10**38 else None
                for value in centre.deviations(offsets)
            ]
            yield tile["vec_id"], to_lists(
                values.ravel(), np.full(len(tile), values.shape[1])
            ), deviations

    valid = vectors.where(centre.fits if centre.count else "false").selectExpr(
        "bigint(vec_id) AS vec_id", "vector"
    )
    return map_batches(
        valid,
        project,
        f"vec_id long, whitened array<double>, deviation {_EXACT_INT_TYPE}",
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity (0 if empty)."""

    def compute_moments(batches: Batches) -> Columns:
        gram_matrix = 0
        for batch in batches:
            values = batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
            # Prepend a column of ones so the Gram matrix also contains the row count and column sums.
            augmented = np.column_stack([np.ones(len(batch)), values])
            gram_matrix = gram_matrix + augmented.T @ augmented
        if np.ndim(gram_matrix):
            yield np.arange(gram_matrix.size), gram_matrix.ravel()

    partials = map_batches(
        whitened.select("whitened").where("size(whitened) > 0"),
        compute_moments,
        "cell long, total double",
    )
    totals = (
        partials.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if not len(totals):
        return 0.0
    means = totals.reshape(round(len(totals) ** 0.5), -1) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _compute_mean(vectors: DataFrame) -> ExactMean:
    entries = vectors.selectExpr(
        "size(vector) AS length", "posexplode(vector) AS (dimension, x)"
    )
    sums = entries.groupBy("length", "dimension").agg(
        *exprs("count(*) AS n", f"sum(CAST(x AS {_EXACT_INT_TYPE})) AS s")
    )
    by_length = sums.groupBy("n", "length").agg(
        expr("sort_array(collect_list(struct(dimension, s))).s")
    )
    count, _, totals = by_length.orderBy(desc("n"), desc("length")).first() or (
        0,
        0,
        [],
    )
    quotient, remainder = (
        np.array([divmod(int(total), count) for total in totals], np.int64)
        .reshape(-1, 2)
        .T
    )
    return ExactMean(count, quotient, remainder)


def _compute_covariance(vectors: DataFrame, centre: ExactMean) -> np.ndarray:
    """Compute the covariance matrix, keeping variances as integers scaled by n^2 until the final division."""
    n, n_dims = centre.count, len(centre.whole)
    i, j = np.triu_indices(n_dims)
    digits = map_batches(
        vectors, partial(_sum_squares, centre), "pair long, shift int, digit long"
    )
    totals = (
        digits.groupBy("pair", "shift")
        .agg(F.sum(col("digit").cast(_EXACT_INT_TYPE)))
        .toArrow()
    )
    sums_of_squares = np.zeros(len(i), object)
    for pair, shift, digit in zip(*totals.to_pydict().values()):
        sums_of_squares[pair] += int(digit) << shift
    remainder = centre.remainder.astype(object)
    variances = (
        n * sums_of_squares
        - np.where(i == j, remainder[i], remainder[i] + remainder[j]) ** 2
    )
    diagonal = variances[i == j]
    numerators = np.where(i == j, 2 * variances, variances - diagonal[i] - diagonal[j])
    covariance = np.empty((n_dims, n_dims))
    covariance[i, j] = covariance[j, i] = numerators / (2 * n * n)
    return covariance


def _sum_squares(centre: ExactMean, batches: Batches) -> Columns:
    """Yield a partition's sums of squares for each dimension, followed by its pairwise sums with later dimensions."""
    totals = 0
    for _, offsets in centre.tiles(batches):
        columns = _widen_to_avoid_overflow(
            offsets.T.copy(), len(offsets) * (2 * int(np.abs(offsets).max())) ** 2
        )
        sums_of_squares = []
        for dimension, column in enumerate(columns):
            pair_sums = columns[dimension:] + column
            pair_sums[0] = column
            sums_of_squares.append(np.vecdot(pair_sums, pair_sums))
        totals = totals + np.concatenate(sums_of_squares).astype(object)
    for shift in range(0, int(np.max(totals)).bit_length(), _DIGIT_BITS):
        digits = (totals >> shift) % (1 << _DIGIT_BITS)
        yield np.arange(len(totals)), np.full(
            len(totals), shift, np.int32
        ), digits.astype(np.int64)


def _widen_to_avoid_overflow(integers: np.ndarray, max_result: int) -> np.ndarray:
    """Cast to arbitrary-precision Python integers if ``max_result`` would overflow int64."""
    return integers if max_result < 1 << 63 else integers.astype(object)
