import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.dedup import embeddings
from ledgerlens.llm.dedup.embeddings import find_embedding_duplicates
from ledgerlens.llm.dedup.forest import Forest, ForestParams, l2_normalize
from tests.llm.corpora import (
    collect_by_id,
    components,
    track_grouped_row_counts,
    with_conflicting_columns,
)


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force(vectors: np.ndarray) -> dict:
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    return {
        n: (adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    }


def rotate_vectors(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_link_counts(
    spark, vectors: np.ndarray, **options
) -> tuple[np.ndarray, np.ndarray]:
    """Return the actual and brute-force link counts for each unit vector."""
    actual = collect_by_id(
        find_embedding_duplicates(
            table(spark, list(enumerate(vectors.tolist()))), **options
        )
    )
    expected = np.concatenate(
        [
            (chunk @ vectors.T >= 0.95).sum(axis=1) - 1
            for chunk in np.array_split(vectors, 20)
        ]
    )
    return np.array([actual[n][0] for n in range(len(vectors))]), expected


def test_report_matches_brute_force(spark, sample_dir):
    vectors = (
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert collect_by_id(
        queries.embedding_duplicates(spark, sample_dir)
    ) == brute_force(np.array(vectors))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    # Use a non-zero mean, since real embeddings are not centred on the origin.
    base = l2_normalize(rng.standard_normal((3000, 48)) + 0.7)
    vectors = np.vstack(
        [
            base,
            rotate_vectors(base[:1000], 0.9501, rng),
            rotate_vectors(base[1000:2000], 0.9499, rng),
        ]
    )
    result = collect_by_id(
        find_embedding_duplicates(
            table(spark, list(enumerate(vectors.tolist()))),
            leaf_size=64,
            sample_size=800,
        )
    )
    actual, expected = (
        np.array([rows[n][0] for n in range(5000)])
        for rows in (result, brute_force(vectors))
    )
    assert (
        expected.sum() == 2000
        and (actual <= expected).all()
        and actual.sum() >= 0.97 * expected.sum()
    )


def test_dense_cluster_links_are_counted_once_across_trees_balls_and_blocks(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(rng.standard_normal((200, 16)))
    tight_cluster = rotate_vectors(np.repeat(centres[:1], 150, axis=0), 0.998, rng)
    loose_cluster = rotate_vectors(np.repeat(centres[:1], 60, axis=0), 0.975, rng)
    vectors = np.vstack(
        [
            centres,
            tight_cluster,
            loose_cluster,
            tight_cluster[:10],
            centres[5:8],
            3 * centres[5:8],
        ]
    )
    df = table(spark, list(enumerate(vectors.tolist())))
    result_df = find_embedding_duplicates(
        df, recall=1, leaf_size=24, spill=0.3, block_bytes=48 * 16 * 8
    )
    assert collect_by_id(result_df) == brute_force(vectors)


@pytest.mark.parametrize("mutual_cosine", [0.95, 0.96])
def test_finds_all_links_in_large_near_duplicate_cluster(spark, mutual_cosine):
    rng = np.random.default_rng(4)
    background = l2_normalize(rng.standard_normal((8000, 64)))
    cluster = rotate_vectors(
        np.repeat(background[:1], 4000, axis=0), math.sqrt(mutual_cosine), rng
    )
    actual, expected = get_actual_and_expected_link_counts(
        spark, np.vstack([background, cluster])
    )
    assert actual.sum() == expected.sum() and (actual == expected).all()


def test_links_are_counted_once_for_overlapping_clusters_and_border_points(spark):
    rng = np.random.default_rng(5)
    # Spread vectors along an arc too long for a single dense cluster, with a tight ball at one end.
    angles = np.append(rng.uniform(0, 1.5, 1200), np.zeros(150))
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((len(angles), 30))])
    vectors = np.vstack(
        [rotate_vectors(arc[:1200], 0.98, rng), rotate_vectors(arc[1200:], 0.998, rng)]
    )
    vectors = np.vstack([vectors, rotate_vectors(vectors[::30], 0.951, rng)])
    df = table(spark, list(enumerate(vectors.tolist())))
    result_df = find_embedding_duplicates(
        df, leaf_size=64, sample_size=1000, block_bytes=128 * 32 * 8
    )
    assert collect_by_id(result_df) == brute_force(vectors)


def test_recall_holds_for_clusters_too_small_to_detect(spark):
    rng = np.random.default_rng(6)
    centres = l2_normalize(rng.standard_normal((12, 64)))
    vectors = rotate_vectors(np.repeat(centres, 400, axis=0), math.sqrt(0.955), rng)
    actual, expected = get_actual_and_expected_link_counts(
        spark, vectors, sample_size=200
    )
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_exact_search_finds_all_links_and_shuffles_loose_cluster_once(
    spark, monkeypatch
):
    shuffled_row_counts = track_grouped_row_counts(monkeypatch, embeddings)
    rng = np.random.default_rng(7)
    base = l2_normalize(rng.standard_normal((500, 64)))
    cluster = rotate_vectors(np.repeat(base[:1], 8000, axis=0), math.sqrt(0.96), rng)
    actual, expected = get_actual_and_expected_link_counts(
        spark,
        np.vstack([base, rotate_vectors(base, 0.9501, rng), cluster]),
        leaf_size=10**9,
    )
    assert (actual == expected).all() and sum(shuffled_row_counts) < 9100


def test_two_vector_input_is_not_separated_by_median_split(spark):
    result_df = find_embedding_duplicates(
        table(spark, [(0, [1.0, 0.0]), (1, [1.0, 0.2])])
    )
    assert collect_by_id(result_df) == {0: (1, 0, True), 1: (1, 0, False)}


def test_invalid_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
    ]
    rows += [
        (23, [1.0, 0.0, 0.0]),
        (24, [2.0, 0.0, 0.1]),
        (25, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    singletons = {n: (0, n, True) for n in [*range(12), 25]}
    linked = {
        20: (2, 20, True),
        21: (2, 20, False),
        22: (2, 20, False),
        23: (1, 23, True),
        24: (1, 23, False),
    }
    assert (
        collect_by_id(find_embedding_duplicates(table(spark, rows)))
        == singletons | linked
    )


def test_spill_replicates_vectors_to_bounded_number_of_leaves():
    vectors = l2_normalize(np.random.default_rng(3).standard_normal((2000, 32)))
    tree = Forest.fit(vectors, 10**9, 0.95, 0.5, ForestParams(256, 0.2)).trees[0]
    leaves_per_vector = np.bincount(tree.leaves(vectors)[0])
    assert leaves_per_vector.min() >= 1 and 1 < leaves_per_vector.max() <= 8


def test_empty_table(spark):
    assert find_embedding_duplicates(table(spark, [])).collect() == []
