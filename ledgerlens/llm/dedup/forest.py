"""A forest of random projection spill trees, fitted on a sample and applicable to any unit vector.

Each tree level has a random direction, and each node splits at the median projection of its vectors. Vectors
near the median go to both children (Liu et al., "An investigation of practical approximate nearest neighbor
algorithms", 2004), so splits rarely separate close neighbours. Median splits would divide a dense cluster of
near-duplicates (a "crowd") and miss most of its links, so each cluster bypasses the trees and gets its own leaf.
"""

import math
from typing import NamedTuple

import numpy as np

from ledgerlens.llm.common.arrays import lengths_to_offsets, runs, stable_argsort

# A leaf id stores the path in these low bits and the tree index in the bits above.
PATH_BITS = 48

_MIN_TREES = 8
_MIN_SPLIT_SIZE = 64
_NUM_PROBES = 1024
_ROW_BATCH_SIZE = 256


class ForestParams(NamedTuple):
    """Hyperparameters for fitting a forest."""

    leaf_size: int
    # Fraction of a node's vectors sent to both children.
    spill: float
    # After this many spills a path follows only one child, which bounds a vector's leaves per tree.
    max_spills: int = 3
    # Minimum number of sampled vectors, all linked to one of them, that form a dense cluster.
    min_crowd: int = 32


class Tree(NamedTuple):
    """A spill tree with a direction per level and, per node, a band of projections sent to both children.

    The last band of each level is fitted on the whole sample. It is the fallback for nodes with too few samples.
    """

    directions: np.ndarray
    nodes: list[np.ndarray]
    bands: list[np.ndarray]
    max_spills: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        depth: int,
        params: ForestParams,
        rng: np.random.Generator,
    ) -> "Tree":
        tree = cls(
            rng.standard_normal((depth, sample.shape[1])), [], [], params.max_spills
        )
        paths, quantiles = _Paths.start(len(sample)), [
            (1 - params.spill) / 2,
            (1 + params.spill) / 2,
        ]
        for level, projections in enumerate(tree.directions @ sample.T):
            order = stable_argsort(paths.nodes)
            groups = [
                order[run]
                for run in runs(paths.nodes[order])
                if run.stop - run.start >= _MIN_SPLIT_SIZE
            ]
            tree.nodes.append(
                np.array([*(paths.nodes[group[0]] for group in groups), 1 << PATH_BITS])
            )
            node_projections = [
                *(projections[paths.rows[group]] for group in groups),
                projections,
            ]
            tree.bands.append(
                np.array(
                    [np.quantile(values, quantiles) for values in node_projections]
                )
            )
            paths = tree._descend(paths, level, projections)
        return tree

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices into ``vectors`` and their leaves, with one entry per row and leaf."""
        paths = _Paths.start(len(vectors))
        for level, projections in enumerate(self.directions @ vectors.T):
            paths = self._descend(paths, level, projections)
        return paths.rows, paths.nodes

    def parted(self, vectors: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the pairs of row indices whose vectors share no leaf."""
        unique_rows, inverse = np.unique(pairs.ravel(), return_inverse=True)
        rows, leaves = self.leaves(vectors[unique_rows])
        leaves = leaves[stable_argsort(rows)]
        counts = np.bincount(rows)
        # Build one row per vector, padded with its last leaf.
        leaf_indices = np.minimum(np.arange(1 << self.max_spills), counts[:, None] - 1)
        leaf_table = leaves[lengths_to_offsets(counts)[:-1, None] + leaf_indices]
        return pairs[
            ~(leaf_table[inverse[::2], :, None] == leaf_table[inverse[1::2], None]).any(
                axis=(1, 2)
            )
        ]

    def _descend(
        self, paths: "_Paths", level: int, projections: np.ndarray
    ) -> "_Paths":
        node_indices = np.searchsorted(self.nodes[level], paths.nodes)
        low, high = self.bands[level][
            np.where(self.nodes[level][node_indices] == paths.nodes, node_indices, -1)
        ].T
        values = projections[paths.rows]
        should_spill = (
            (low <= values) & (values <= high) & (paths.spills < self.max_spills)
        )
        nodes = 2 * paths.nodes + (values > (low + high) / 2)
        spills = paths.spills + should_spill
        return _Paths(
            np.append(paths.rows, paths.rows[should_spill]),
            np.append(nodes, nodes[should_spill] ^ 1),
            np.append(spills, spills[should_spill]),
        )


class Crowds(NamedTuple):
    """Dense clusters of near-duplicates detected in the sample, numbered from 1.

    A vector belongs to the first cluster where its similarity to the centre meets that cluster's ``cosines`` entry.
    By the triangle inequality, any vector linked to a member is at most the threshold angle further out, a bound
    stored in ``reaches``. The first ``balls`` clusters have a radius of half the threshold angle, so their members
    are all linked and need no comparisons.
    """

    centres: np.ndarray
    cosines: np.ndarray
    reaches: np.ndarray
    balls: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, threshold: float, min_cluster_size: int
    ) -> tuple["Crowds", np.ndarray]:
        """Return the fitted clusters and the unclustered sample vectors."""
        ball_cosine = math.cos(math.acos(threshold) / 2) + 1e-12
        ball_centres, unclustered = _find_centres(
            sample, ball_cosine, _NUM_PROBES, min_cluster_size
        )
        wide_centres, unclustered = _find_centres(
            unclustered, threshold, len(unclustered), min_cluster_size
        )
        cosines = np.repeat(
            [ball_cosine, threshold], [len(ball_centres), len(wide_centres)]
        )
        candidate_cosines = np.cos(np.arccos(cosines) + math.acos(threshold)) - 1e-9
        return (
            cls(
                np.vstack([ball_centres, wide_centres]),
                cosines,
                candidate_cosines,
                len(ball_centres),
            ),
            unclustered,
        )

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's cluster id (0 for none), then row indices and the clusters they are compared in.

        A vector skips clusters after its own, so members of two clusters are compared only in the earlier one.
        """
        cosines = vectors @ self.centres.T
        cluster_ids = np.column_stack(
            [np.zeros(len(vectors), bool), cosines >= self.cosines]
        ).argmax(axis=1)
        rows, centre_indices = np.nonzero(cosines >= self.reaches)
        is_candidate = (cluster_ids[rows] == 0) | (centre_indices < cluster_ids[rows])
        return cluster_ids, rows[is_candidate], centre_indices[is_candidate] + 1


class Forest(NamedTuple):
    """An index of dense clusters, plus spill trees for the unclustered vectors."""

    trees: list[Tree]
    crowds: Crowds

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        recall: float,
        params: ForestParams,
    ) -> "Forest":
        """Fit trees deep enough for ``num_vectors`` vectors, adding trees until the target ``recall`` is met.

        The target must be met on actual links between unclustered sample vectors and, since a sparse sample has few
        of those, also on synthetic pairs exactly at the threshold.
        """
        clusters, unclustered = Crowds.fit(sample, threshold, params.min_crowd)
        depth = max(
            0,
            math.ceil(
                math.log(num_vectors / params.leaf_size)
                / math.log(2 / (1 + params.spill))
            ),
        )
        # A single-leaf tree separates no pairs, so one is enough.
        min_trees = _MIN_TREES if depth else 1
        rng = np.random.default_rng(0)
        links = _links(unclustered, threshold)
        if len(unclustered) < _MIN_SPLIT_SIZE:
            # Pad with random vectors: a tiny sample's median can fall between the same two in every direction.
            unclustered = np.vstack(
                [
                    unclustered,
                    l2_normalize(rng.standard_normal((_NUM_PROBES, sample.shape[1]))),
                ]
            )
        probes = np.arange(min(len(unclustered), _NUM_PROBES))
        vectors = np.vstack(
            [
                unclustered,
                _random_vectors_at_cosine(unclustered[probes], threshold, rng),
            ]
        )
        synthetic_pairs = np.column_stack([probes, len(unclustered) + probes])
        trees, missed = [], [links, synthetic_pairs]
        max_misses = [(1 - recall) * len(pairs) for pairs in missed]
        while len(trees) < min_trees or any(
            len(pairs) > limit for pairs, limit in zip(missed, max_misses)
        ):
            trees.append(Tree.fit(unclustered, depth, params, rng))
            missed = [trees[-1].parted(vectors, pairs) for pairs in missed]
        return cls(trees, clusters)

    def place(
        self, vectors: np.ndarray, matches_dimension: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's cluster id, leaf ids and leaf count. A cluster's leaf id is its negated cluster id.

        Only vectors whose original dimension equals the sample's (``matches_dimension``) can belong to a cluster.
        """
        cluster_ids, candidate_rows, candidate_clusters = self.crowds.place(
            vectors * matches_dimension[:, None]
        )
        unclustered_rows = np.flatnonzero(cluster_ids == 0)
        assignments = [tree.leaves(vectors[unclustered_rows]) for tree in self.trees]
        rows = np.concatenate(
            [candidate_rows, *(unclustered_rows[rows] for rows, _ in assignments)]
        )
        leaves = np.concatenate(
            [
                -candidate_clusters,
                *(
                    tree_idx << PATH_BITS | paths
                    for tree_idx, (_, paths) in enumerate(assignments)
                ),
            ]
        )
        return cluster_ids, leaves[stable_argsort(rows)], np.bincount(rows)


class _Paths(NamedTuple):
    rows: np.ndarray
    nodes: np.ndarray
    spills: np.ndarray

    @classmethod
    def start(cls, num_vectors: int) -> "_Paths":
        return cls(
            np.arange(num_vectors),
            np.zeros(num_vectors, np.int64),
            np.zeros(num_vectors, np.int8),
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow on large values. Zero rows are unchanged."""
    scaled = np.ldexp(
        vectors,
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
        dtype=np.float64,
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _find_centres(
    sample: np.ndarray, min_cosine: float, num_probes: int, min_cluster_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres of clusters seeded from the first ``num_probes`` vectors, and the unclustered vectors."""
    centres = []
    is_unclustered = np.ones(len(sample), bool)
    for start in range(0, num_probes, _ROW_BATCH_SIZE):
        rows = start + np.flatnonzero(is_unclustered[start : start + _ROW_BATCH_SIZE])
        for probe, is_neighbour in zip(rows, sample[rows] @ sample.T >= min_cosine):
            if (
                is_unclustered[probe]
                and np.count_nonzero(is_member := is_unclustered & is_neighbour)
                >= min_cluster_size
            ):
                centres.append(
                    l2_normalize(sample[is_member].mean(axis=0, keepdims=True))[0]
                )
                is_unclustered &= sample @ centres[-1] < min_cosine
    return np.reshape(centres, (-1, sample.shape[1])), sample[is_unclustered]


def _links(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return all linked pairs of row indices. Unclustered sample vectors have few links, so the result is small."""
    links = [np.empty((0, 2), np.int64)]
    for start in range(0, len(vectors), _ROW_BATCH_SIZE):
        pairs = start + np.argwhere(
            vectors[start : start + _ROW_BATCH_SIZE] @ vectors[start:].T >= threshold
        )
        links.append(pairs[pairs[:, 0] < pairs[:, 1]])
    return np.vstack(links)


def _random_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return l2_normalize(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)
