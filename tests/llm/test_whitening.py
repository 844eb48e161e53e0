"""Test whitening against a reference using centred, arbitrary-precision integers. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ledgerlens.llm import queries
from ledgerlens.llm.normalize.whitening import (
    Whitening,
    fit_whitening,
    to_fixed_point,
    identity_error,
    whiten,
)
from tests.llm.corpora import collect_by_id, with_conflicting_columns


def generate_correlated_vectors(
    count: int, width: int, scale: float = 300
) -> list[list[int]]:
    rng = np.random.default_rng(width)
    return (
        (scale * rng.normal(size=(count, width)) @ rng.normal(size=(width, width)))
        .astype(np.int64)
        .tolist()
    )


def make_vectors_df(spark, vectors):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(enumerate(vectors)), "vec_id long, vector array<long>"
        )
    )


def centre_and_scale_by_count(vectors) -> np.ndarray:
    matrix = np.array(vectors, object)
    return len(matrix) * matrix - matrix.sum(axis=0)


def exact_covariance(vectors) -> np.ndarray:
    centred = centre_and_scale_by_count(vectors)
    return (centred.T @ centred / len(centred) ** 3).astype(float)


def assert_report_equals_brute_force(
    report_df, vectors: dict[int, list[int]], n_components: int
) -> None:
    n = len(vectors)
    centred = centre_and_scale_by_count(list(vectors.values()))
    eigenvalues, eigenvectors = np.linalg.eigh(exact_covariance(list(vectors.values())))
    rows_by_key = {(row.vec_id, row.component): row for row in report_df.collect()}
    assert len(rows_by_key) == report_df.count() == n * n_components
    for component in range(1, n_components + 1):
        component_rows = [rows_by_key[vec_id, component] for vec_id in vectors]
        expected = (
            (centred / n).astype(float)
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        actual = np.array([row.whitened for row in component_rows])
        assert actual == pytest.approx(expected * np.sign(actual @ expected), abs=1e-9)
        assert [row.deviation for row in component_rows] == (centred**2).sum(
            axis=1
        ).tolist()
        ((count, explained_ratio, error),) = {
            (row.n, row.explained, row.identity_error) for row in component_rows
        }
        assert (count, explained_ratio) == (
            n,
            pytest.approx(eigenvalues[-component] / eigenvalues.sum()),
        ) and error < 1e-9


@pytest.mark.parametrize(("size", "offset"), [(300, 0), (2, 10**15), (1e16, -(10**17))])
def test_covariance_is_exact_regardless_of_partitioning(spark, size, offset):
    vectors = [
        [value + offset for value in vector]
        for vector in generate_correlated_vectors(701, 6, size)
    ]
    for n_partitions in (1, 7):
        model = fit_whitening(make_vectors_df(spark, vectors).repartition(n_partitions))
        assert (model.covariance == exact_covariance(vectors)).all()


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(1024 * value) for value in row["embedding"]]
        for row in rows
    }
    assert_report_equals_brute_force(
        queries.whitened_embeddings(spark, sample_dir), vectors, 8
    )


def test_drops_invalid_vectors_and_keeps_duplicates(as_on_a_cluster, spark):
    valid_vectors = [
        *generate_correlated_vectors(20, 3),
        [0, 0, 0],
        [5, -5, 5],
        [5, -5, 5],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 50_000,
        *([1.0, 2.0, value] for value in (None, math.nan, -math.inf, 1e30)),
    ]
    rows = enumerate(
        [
            *([(value + 0.5) / 1024 for value in vector] for vector in valid_vectors),
            *invalid_vectors,
        ]
    )
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    )
    report_df = queries.whitening_report(
        to_fixed_point(embeddings_df.selectExpr("*", "1 AS vector", "2 AS entry"))
    )
    assert_report_equals_brute_force(report_df, dict(enumerate(valid_vectors)), 3)


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [([], 0), ([[]], 0), ([[1, 2]] * 3, 0), (generate_correlated_vectors(4, 20), 3)],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    rows = queries.whitening_report(make_vectors_df(spark, vectors)).collect()
    assert len(rows) == rank * len(vectors) and all(
        row.identity_error < 1e-9 for row in rows
    )


def test_whitening_handles_repeated_eigenvalues(spark):
    vectors_df = make_vectors_df(
        spark, [[x, y, z] for x in (-4, 4) for y in (-4, 4) for z in (-4, 4)]
    )
    model = fit_whitening(vectors_df)
    assert (
        model.explained == pytest.approx([1 / 3] * 3)
        and identity_error(whiten(vectors_df, model)) < 1e-12
    )


def test_whitens_unseen_vectors_and_measures_their_identity_error(spark):
    model = fit_whitening(make_vectors_df(spark, [[0], [4]]))
    whitened_df = whiten(make_vectors_df(spark, [[10], [22], [1, 2]]), model)
    assert collect_by_id(whitened_df) == {0: ([4.0], 16**2), 1: ([10.0], 40**2)}
    assert identity_error(whitened_df) == pytest.approx(3**2 - 1)


def test_deviation_falls_back_to_decimal_on_long_overflow(spark):
    row, _ = queries.whitening_report(make_vectors_df(spark, [[0], [2**40]])).collect()
    assert (row.deviation, row.wide_deviation) == (None, 2**80)


@pytest.mark.parametrize(
    "vectors",
    [generate_correlated_vectors(50, 12, 1e16), [[1, 2]] * 3, []],
    ids=["large", "equal", "none"],
)
def test_reloaded_model_produces_identical_output(spark, mounted, vectors):
    model = fit_whitening(make_vectors_df(spark, vectors), components=5)
    model.save(spark, f"{mounted}/fit")
    loaded_model = Whitening.load(spark, f"{mounted}/fit")
    unseen_df = make_vectors_df(spark, [*generate_correlated_vectors(9, 12), [7, 7]])
    assert np.array_equal(loaded_model.covariance, model.covariance) and np.array_equal(
        loaded_model.explained, model.explained
    )
    assert collect_by_id(whiten(unseen_df, loaded_model)) == collect_by_id(
        whiten(unseen_df, model)
    )


def test_save_rejects_existing_path_and_load_rejects_incomplete_model(spark, tmp_path):
    model = fit_whitening(make_vectors_df(spark, generate_correlated_vectors(9, 3)))
    complete_path = str(tmp_path / "a")
    partial_path = str(tmp_path / "b")
    model.save(spark, complete_path)
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, complete_path)
    spark.read.parquet(complete_path).where("dimension != 1").write.parquet(
        partial_path
    )
    with pytest.raises(ValueError, match="lacks some dimensions"):
        Whitening.load(spark, partial_path)


def test_rejects_too_many_dimensions_before_computing_covariance(spark):
    with pytest.raises(ValueError, match="50000 dimensions"):
        fit_whitening(make_vectors_df(spark, [[1] * 50_000]))
