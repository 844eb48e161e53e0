"""Pack document pieces into training sequences and report how close the packing is to optimal.

Pieces are hashed into partitions of bounded size. Each partition is packed with best-fit decreasing and is done
if it meets its lower bound. Partitions above their bound are paired up: each pair repacks the pieces from its
partially filled sequences and keeps the result unless it needs more sequences than before.
Packing uses only the lengths; the token data is shuffled once, at the end.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.batches import Batches, Columns, map_groups, whole
from ledgerlens.llm.common.groups import working_settings, workspace
from ledgerlens.llm.tokens.bins import best_fit_decreasing, bin_count_lower_bound
from ledgerlens.operators.ordering import number_rows
from ledgerlens.sources.storage import TempWorkspace, materialize

_PIECE_KEY_COLUMNS = ("doc_id", "piece", "length", "row_id")
_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, length long, row_id long,"
    " partition long, bin long, offset long, n_sequences long, lower_bound long"
)


class PackingResult(NamedTuple):
    """The ``pieces`` with ``sequence_id`` and ``offset``, plus ``n_sequences`` and ``lower_bound`` per partition."""

    pieces: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces: DataFrame, capacity: int, partition_size: int = 1 << 16, exchanges: int = 2
) -> PackingResult:
    """Assign each (``doc_id``, ``piece``, ``length``) row to a sequence of at most ``capacity`` tokens.

    Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. Ties in length
    are broken by id. Duplicate rows and rows with null ids are each placed separately. A length that is null,
    below 1 or above the capacity raises ``ValueError``. Partitions above their lower bound are repacked in pairs
    for up to ``exchanges`` rounds.
    """
    key_exprs = (
        "bigint(doc_id)",
        "int(piece)",
        "bigint(length)",
        "monotonically_increasing_id()",
    )
    keyed_pieces = pieces.drop("sequence_id", "offset").selectExpr(
        *key_exprs, "struct(*)"
    )
    with working_settings(pieces.sparkSession):
        stored_pieces = materialize(keyed_pieces.toDF(*_PIECE_KEY_COLUMNS, "given"))
    num_pieces, num_valid = stored_pieces.selectExpr(
        "count(*)", f"count_if(length BETWEEN 1 AND {capacity})"
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces have no length between 1 and {capacity}"
        )
    partition_expr = f"pmod(xxhash64(doc_id, piece), {max(1, math.ceil(num_pieces / partition_size))}) AS partition"
    partitioned = stored_pieces.selectExpr(*_PIECE_KEY_COLUMNS, partition_expr)
    with workspace(pieces.sparkSession) as ws:
        placements = ws.store(
            map_groups(
                partitioned,
                ["partition"],
                partial(_pack_partition, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
        for iteration in range(exchanges):
            pairs = _pair_partitions_above_bound(placements, iteration, ws)
            if pairs is None:
                break
            repack = partial(_repack_partition_pair, capacity)
            repacked = map_groups(
                placements.join(pairs, "partition"), ["pair"], repack, _PLACEMENT_SCHEMA
            )
            placements = ws.store(
                repacked.unionByName(placements.join(pairs, "partition", "left_anti"))
            )
        placements = materialize(placements.drop("doc_id", "piece", "length"))
    assignments = placements.selectExpr(
        "row_id", "shiftleft(partition, 32) + bin AS sequence_id", "offset"
    )
    packed = stored_pieces.join(assignments, "row_id").select(
        "given.*", "sequence_id", "offset"
    )
    return PackingResult(packed, _summarize_partitions(placements))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ordered ``doc_ids`` and ``lengths`` and concatenated binary ``ids``."""
    parts_expr = expr(
        "array_sort(collect_list(struct(offset, doc_id, length, ids))) AS parts"
    )
    ids_expr = "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids"
    grouped = packed.groupBy("sequence_id").agg(parts_expr)
    return grouped.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", ids_expr
    )


def _summarize_partitions(placements: DataFrame) -> DataFrame:
    aggregates = exprs(
        "max(n_sequences) AS n_sequences", "max(lower_bound) AS lower_bound"
    )
    return placements.groupBy("partition").agg(*aggregates)


def _pair_partitions_above_bound(
    placements: DataFrame, iteration: int, ws: TempWorkspace
) -> DataFrame | None:
    """Assign a ``pair`` id to each ``partition`` above its lower bound, seeded by ``iteration``.

    Return None if there are fewer than two such partitions.
    """
    above_bound = _summarize_partitions(placements).where("n_sequences > lower_bound")
    sort_key = xxhash64(lit(iteration), "partition")
    ranked, num_partitions = number_rows(
        above_bound, "rank", sort_key, "partition", store=ws.store
    )
    if num_partitions < 2:
        return None
    return ranked.selectExpr("partition", f"pmod(rank, {num_partitions // 2}) AS pair")


def _pack_partition(capacity: int, partition: int, batches: Batches) -> Columns:
    pieces = _sort_pieces(batches)
    yield _to_placement_columns(
        pieces,
        partition,
        *best_fit_decreasing(pieces["length"].to_numpy(), capacity),
        capacity,
    )


def _repack_partition_pair(capacity: int, pair: int, batches: Batches) -> Columns:
    pieces = _sort_pieces(batches)
    lengths = pieces["length"].to_numpy()
    offsets = pieces["offset"].to_numpy().copy()
    partitions, partition_index = np.unique(
        pieces["partition"].to_numpy(), return_inverse=True
    )
    bins = pieces["bin"].to_numpy() * len(partitions) + partition_index
    repack_mask = np.bincount(bins, lengths)[bins] < capacity
    new_bins, new_offsets = best_fit_decreasing(lengths[repack_mask], capacity)
    if len(np.unique(new_bins)) <= len(np.unique(bins[repack_mask])):
        bins[repack_mask], offsets[repack_mask] = bins.max() + 1 + new_bins, new_offsets
    for partition_index, partition in enumerate(partitions):
        mask = bins % len(partitions) == partition_index
        yield _to_placement_columns(
            pieces.filter(mask), partition, bins[mask], offsets[mask], capacity
        )


def _sort_pieces(batches: Batches) -> pa.RecordBatch:
    return whole(batches).sort_by([(name, "ascending") for name in _PIECE_KEY_COLUMNS])


def _to_placement_columns(
    pieces: pa.RecordBatch,
    partition: int,
    bins: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
) -> tuple:
    used_bins, bins = np.unique(bins, return_inverse=True)
    bound = bin_count_lower_bound(pieces["length"].to_numpy(), capacity)
    fill = partial(np.full, len(pieces))
    return (
        *pieces.select(_PIECE_KEY_COLUMNS).columns,
        fill(partition),
        bins,
        offsets,
        fill(len(used_bins)),
        fill(bound),
    )
