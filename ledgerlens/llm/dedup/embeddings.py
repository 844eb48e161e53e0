"""Find near-duplicate vectors by comparing those that share a leaf in a random projection forest.

Each vector carries its list of leaves, so a pair is counted only in its first shared leaf and candidate pairs
never need deduplicating. Oversized leaves are split into blocks, which are compared pairwise.
Each dense cluster of near-duplicates (``crowd``) has one leaf, holding its members and any non-members ("guests")
that could link to them. Its blocks are as large as memory allows, since each vector is shuffled once per block.
"""

from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, mode

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    from_lists,
    map_batches,
    map_groups,
    to_lists,
    whole,
)
from ledgerlens.llm.common.groups import bounded_sample, workspace
from ledgerlens.llm.dedup.forest import PATH_BITS, Forest, ForestParams, l2_normalize
from ledgerlens.llm.dedup.links import (
    LINK_SUMMARY_SCHEMA,
    LinkAccumulator,
    with_components,
    with_representatives,
)
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import TempWorkspace, materialize

_IS_FINITE_NONZERO = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)
# Non-members in a cluster's leaf are compared with each other elsewhere; this shared ball id skips those pairs.
_GUESTS = -1
_PAIR_BATCH_SIZE = 1 << 20


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    leaf_size: int = 256,
    spill: float = 0.05,
    sample_size: int = 16384,
    trees_per_pass: int = 2,
    max_spills: int = 3,
    min_crowd: int = 32,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and that vector is kept. There are no false positives. All links are
    found for members of dense clusters detected in the sample. For other vectors, trees are added until the target
    ``recall`` is met on both their actual links in the sample and synthetic pairs exactly at the threshold.

    Splits are fitted on at most ``sample_size`` vectors, and all vectors are indexed. A ``spill`` fraction of each
    node goes to both children, at most ``max_spills`` times along a vector's path in a tree. A dense cluster needs
    ``min_crowd`` sampled vectors linked to one vector. A ``leaf_size`` of at least the number of vectors disables
    splitting and makes the search exact. Processing ``trees_per_pass`` trees at a time bounds disk usage, and a task
    holds two blocks with ``block_bytes`` of vectors each; neither setting affects the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Rows with a null id are dropped, and duplicate rows count once.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1 and 0 <= spill <= 0.5):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and spill between 0 and 0.5"
        )
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "vec_id IS NOT NULL"
    )
    fingerprints = vectors.selectExpr(
        "*", f"coalesce({_IS_FINITE_NONZERO}, false) AS usable"
    ).selectExpr(
        "vec_id",
        "usable",
        "xxhash64(embedding) AS content",
        "IF(usable, xxhash64(size(embedding), embedding), vec_id) AS content_check",
    )
    with workspace(vectors.sparkSession) as work:
        members = work.store(
            with_representatives(
                fingerprints.distinct(),
                "vec_id",
                ["usable", "content", "content_check"],
            )
        )
        representatives = members.where("usable AND vec_id = representative").select(
            "vec_id", "copies"
        )
        distinct_vectors = work.store(
            representatives.join(vectors.where(_IS_FINITE_NONZERO), "vec_id")
            .dropDuplicates(["vec_id"])
            .selectExpr("*", "size(embedding) AS dimension")
        )
        summaries = [vectors.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA)]
        if size := distinct_vectors.count():
            params = ForestParams(leaf_size, spill, max_spills, min_crowd)
            forest = Forest.fit(
                _sample_unit_vectors(distinct_vectors, sample_size),
                size,
                threshold,
                recall,
                params,
            )
            # Later trees check whether each pair shared an earlier leaf, which needs memory quadratic in block size.
            max_block_size = f"greatest({block_bytes // 8} div dimension, 1)"
            block_size = f"IF(leaf < {1 << PATH_BITS}, {max_block_size}, least({max_block_size}, {2 * leaf_size}))"
            summaries = _search(
                distinct_vectors, forest, threshold, block_size, trees_per_pass, work
            )
        components = with_components(
            members, "vec_id", reduce(DataFrame.union, summaries), work
        )
        return materialize(
            components.select("vec_id", "n_links", "component_id", "kept")
        )


def _sample_unit_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sample vectors of the most common dimension and L2-normalize them."""
    dimension = vectors.select(mode("dimension", deterministic=True)).first()[0]
    sample = bounded_sample(
        vectors.where(f"dimension = {dimension}"), "vec_id", size
    ).select("embedding")
    return l2_normalize(
        from_lists(sample.toArrow()["embedding"].combine_chunks())[0].reshape(
            -1, dimension
        )
    )


def _search(
    vectors: DataFrame,
    forest: Forest,
    threshold: float,
    block_size: str,
    trees_per_pass: int,
    work: TempWorkspace,
) -> list[DataFrame]:
    """Return link summaries for the balls (fully linked clusters), the cluster leaves and each batch of trees."""
    assign_leaves = partial(
        _assign_leaves, vectors.sparkSession.sparkContext.broadcast(forest)
    )
    indexed = work.store(
        map_batches(
            vectors,
            assign_leaves,
            f"{vectors.schema.toDDL()}, crowd long, leaves array<long>",
        )
    )
    indexed = indexed.selectExpr(
        "*", f"IF(crowd <= {forest.crowds.balls}, crowd, 0) AS ball"
    )
    ball_members = indexed.where("ball > 0")
    ball_stats = ball_members.groupBy("ball").agg(
        *exprs("sum(copies) AS members", "min(vec_id) AS smallest")
    )
    # Safe to broadcast: there are fewer balls than sampled vectors.
    summaries = [
        ball_members.join(broadcast(ball_stats), "ball").selectExpr(
            "vec_id", "members - copies", "smallest"
        )
    ]

    leaf_members = indexed.selectExpr("*", "explode(leaves) AS leaf")
    leaf_members = leaf_members.withColumn(
        "ball", expr(f"IF(leaf < 0 AND leaf != -crowd, {_GUESTS}, ball)")
    ).drop("crowd")
    oversized_leaves = work.store(_find_oversized_leaves(leaf_members, block_size))
    leaf_filters = ["leaf < 0"] if len(forest.crowds.centres) else []
    for first_tree in range(0, len(forest.trees), trees_per_pass):
        leaf_filters.append(
            f"shiftright(leaf, {PATH_BITS}) BETWEEN {first_tree} AND {first_tree + trees_per_pass - 1}"
        )
    for leaf_filter in leaf_filters:
        comparison_rows = _assign_block_pairs(
            leaf_members.where(leaf_filter), oversized_leaves
        )
        keys = ["leaf", "dimension", "first_block", "second_block"]
        summaries.append(
            work.store(
                map_groups(
                    comparison_rows,
                    keys,
                    partial(_compare_blocks, threshold),
                    LINK_SUMMARY_SCHEMA,
                )
            )
        )
    return [
        summary.toDF("representative", "n_links", "reached") for summary in summaries
    ]


def _assign_leaves(shared_forest: Broadcast, batches: Batches) -> Columns:
    forest = shared_forest.value
    dimension = forest.crowds.centres.shape[1]
    for batch in batches:
        values, lengths = from_lists(batch["embedding"])
        # Vectors of other dimensions are truncated or zero-padded for leaf assignment, but compared in full.
        vectors = np.zeros((len(batch), dimension))
        clipped_lengths = np.minimum(lengths, dimension)
        vectors[np.arange(dimension) < clipped_lengths[:, None]] = values[
            concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
        ]
        cluster_ids, *leaves = forest.place(l2_normalize(vectors), lengths == dimension)
        yield *batch.columns, cluster_ids, to_lists(*leaves)


def _find_oversized_leaves(leaf_members: DataFrame, block_size: str) -> DataFrame:
    """Return leaves too large for one comparison, with block counts for each ball and for the remaining vectors."""
    block_counts_expr = f"map_from_entries(collect_list(struct(ball, ceil(count / {block_size})))) AS blocks"
    return (
        leaf_members.groupBy("leaf", "dimension", "ball")
        .count()
        .groupBy("leaf", "dimension")
        .agg(*exprs(block_counts_expr, "sum(count) AS members"))
        .where(f"members > 2 * {block_size}")
        .drop("members")
    )


def _assign_block_pairs(
    leaf_members: DataFrame, oversized_leaves: DataFrame
) -> DataFrame:
    """Return a row per vector and block pair, skipping pairs within a ball. A normal-sized leaf is a single block."""
    block_expr = (
        "coalesce(shiftleft(ball, 32) + pmod(xxhash64(vec_id), blocks[ball]), 0)"
    )
    other_blocks_expr = """flatten(transform(
        filter(map_entries(blocks), part -> part.key = 0 OR part.key != ball),
        part -> sequence(shiftleft(part.key, 32), shiftleft(part.key, 32) + part.value - 1)))"""
    return (
        lookup_join(
            leaf_members,
            oversized_leaves,
            ["leaf", "dimension"],
            "left",
            spread_by=["vec_id"],
        )
        .withColumn(
            "leaves", expr("filter(leaves, earlier -> earlier >= 0 AND earlier < leaf)")
        )
        .selectExpr(
            "*",
            f"{block_expr} AS block",
            f"explode(coalesce({other_blocks_expr}, array(0L))) AS other",
        )
        .selectExpr(
            "*",
            "least(block, other) AS first_block",
            "greatest(block, other) AS second_block",
        )
        .drop("blocks", "other")
    )


def _compare_blocks(
    threshold: float,
    leaf: int,
    dimension: int,
    first_block: int,
    second_block: int,
    batches: Batches,
) -> Columns:
    members = whole(batches)
    ids, copies, balls, blocks = (
        members[name].to_numpy() for name in ("vec_id", "copies", "ball", "block")
    )
    rows = np.flatnonzero(blocks == first_block)
    columns = np.flatnonzero(blocks == second_block)
    vectors = l2_normalize(from_lists(members["embedding"])[0].reshape(-1, dimension))
    earlier_leaves, leaf_counts = from_lists(members["leaves"])
    leaf_ids, leaf_indices = np.unique(earlier_leaves, return_inverse=True)
    leaf_membership = np.zeros((len(members), len(leaf_ids)), np.float32)
    leaf_membership[parent_indices(leaf_counts), leaf_indices] = 1
    accumulator = LinkAccumulator(ids, copies)
    right_vectors = vectors[columns]
    for tile in np.array_split(rows, len(rows) * len(columns) // _PAIR_BATCH_SIZE + 1):
        is_linked = vectors[tile] @ right_vectors.T >= threshold
        is_linked &= (balls[tile, None] != balls[columns]) | (balls[columns] == 0)
        if first_block == second_block:
            is_linked &= tile[:, None] < columns
        if len(leaf_ids) and is_linked.any():
            is_linked &= leaf_membership[tile] @ leaf_membership[columns].T == 0
        left, right = np.nonzero(is_linked)
        accumulator.add(tile[left], columns[right])
    yield accumulator.summary()
