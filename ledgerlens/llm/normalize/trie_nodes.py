"""Distributed assignment of trie node ids.

In sorted order, each word adds one node per code point beyond its common prefix with the previous word. Words are
range-partitioned, and each partition assigns its own node ids. A node shared by two partitions is on the path of
the later partition's first word, so each partition's first word is assigned ids up front. The cost is linear in
the total word length, and partitions stay balanced even when many words share a prefix.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ledgerlens.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_contiguous_groups,
    split_batches,
    to_lists,
)
from ledgerlens.sources.storage import checkpoint

# Each range partition allocates node ids from its own block. The first block is reserved for shared nodes.
_RANGE_BITS = 40
# A word and the node id of each of its prefixes, starting with the empty prefix.
_Path = tuple[str, np.ndarray]


def with_trie_nodes(
    df: DataFrame, word_expr: str, output_col: str, num_partitions: int
) -> DataFrame:
    """Add the array ``output_col``, whose element i is the node id of the first i code points of ``word_expr``.

    Two prefixes share a node id if and only if they are equal. The array may be truncated, but only where
    no other word shares a longer prefix. Words must not be null.
    """
    sorted_df = (
        df.withColumn("_key", expr(word_expr))
        .repartitionByRange(num_partitions, "_key")
        .sortWithinPartitions("_key")
    )
    sorted_df = checkpoint(sorted_df.withColumn("_range", spark_partition_id()))
    first_words = dict(sorted(sorted_df.groupBy("_range").agg(F.min("_key")).collect()))
    # The last partition has no successor, so use an empty sentinel that shares only the root.
    boundary_words = [*first_words.values(), ""]
    node_ids, sizes, _ = assign_node_ids(boundary_words)
    paths = list(zip(boundary_words, np.split(node_ids, np.cumsum(sizes))))
    borders = df.sparkSession.sparkContext.broadcast(
        dict(zip(first_words, zip(paths, paths[1:])))
    )
    return map_contiguous_groups(
        sorted_df,
        "_range",
        partial(_assign_range_node_ids, borders),
        f"{df.schema.toDDL()}, {output_col} array<long>",
    )


def assign_node_ids(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened node ids, each word's node count, and the count it shares with the previous word.

    ``words`` must be sorted. Ids are assigned in breadth-first order, starting from 0 at the root.
    """
    # Prepend a space to each word to represent the root.
    code_points = np.frombuffer(
        "".join(f" {word}" for word in words).encode("utf-32-le"), np.uint32
    )
    sizes = np.array([len(word) + 1 for word in words])
    depths = concat_ranges(0, sizes)
    prev_sizes = np.repeat(np.append(0, sizes[:-1]), sizes)
    matches_prev = (depths < prev_sizes) & (
        code_points == code_points[np.arange(len(code_points)) - prev_sizes]
    )
    n_shared = np.minimum.reduceat(
        np.where(matches_prev, np.repeat(sizes, sizes), depths),
        lengths_to_offsets(sizes)[:-1],
    )
    level_order = stable_argsort(depths)
    node_ids = np.empty(len(code_points), np.int64)
    node_ids[level_order] = (
        np.cumsum((depths >= np.repeat(n_shared, sizes))[level_order]) - 1
    )
    return node_ids, sizes, n_shared


def _assign_range_node_ids(
    borders: Broadcast, number: int, batches: Batches
) -> Columns:
    prev_path, next_path = borders.value[number]
    next_id = (number + 1) << _RANGE_BITS
    for batch in split_batches(batches, "_key"):
        words = batch["_key"].to_pylist()
        paths, prev_path = _assign_node_ids_between(
            prev_path, words, next_path, next_id
        )
        next_id += sum(map(len, words))
        yield *batch.drop_columns(["_key", "_range"]).columns, paths


def _assign_node_ids_between(
    prev_path: _Path, words: list[str], next_path: _Path, next_id: int
) -> tuple[pa.ListArray, _Path]:
    """Return node ids for the words between two already assigned paths, and the last word's full path."""
    local_ids, sizes, n_shared = assign_node_ids([prev_path[0], *words, next_path[0]])
    offsets = lengths_to_offsets(sizes)
    id_map = np.full(local_ids.max() + 1, -1)
    id_map[local_ids[: offsets[1]]], id_map[local_ids[offsets[-2] :]] = (
        prev_path[1],
        next_path[1],
    )
    unassigned = np.flatnonzero(id_map < 0)
    id_map[unassigned] = next_id + np.arange(len(unassigned))
    node_ids = id_map[local_ids]
    # The last word's successor is not known here, so keep its full path.
    lengths = np.append(np.maximum(n_shared[1:-2], n_shared[2:-1]), sizes[-2])
    return to_lists(node_ids[concat_ranges(offsets[1:-2], lengths)], lengths), (
        words[-1],
        node_ids[offsets[-3] : offsets[-2]],
    )
