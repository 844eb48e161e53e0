"""Exact substring deduplication across documents, using sharded, leveled suffix arrays.

Suffixes are hash-partitioned by their head (leading bytes), so all matches are local to a shard. Each shard inserts
them into its levels in batches. Entries are deduplicated map-side to limit skew: a passage that occurs in a third
of the corpus is shuffled to its shard about once per 4 MB of input, not once per document.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from ledgerlens.functions.expressions import exprs, over_clause, cumulative_over_clause
from ledgerlens.llm.common.arrays import (
    run_start_mask,
    run_offsets,
    runs,
    stable_argsort,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    map_contiguous_groups,
    split_batches,
)
from ledgerlens.llm.common.documents import select_texts_with_id
from ledgerlens.llm.common.groups import workspace
from ledgerlens.llm.common.parcels import PAYLOAD_SCHEMA, pack, aggregate_counts, unpack
from ledgerlens.llm.dedup.suffix_index import LEVEL_SCHEMA, IndexLayout, StoredIndex
from ledgerlens.llm.dedup.suffix_levels import SuffixLevels
from ledgerlens.llm.dedup.suffixes import SuffixShape
from ledgerlens.sources.storage import materialize

_SUFFIX_BATCH_SIZE = 1 << 18
_NUM_SPLITS = 8
_HEAD_BUCKETS = 1 << 20
_HOT_BUCKET_FRACTION = 1 / 8
# If ``original`` is negative, the bytes from start to end are repeated. Otherwise the suffix duplicates the one
# at position ``original`` in the same document, and inherits its matches.
_MATCH_SCHEMA = "doc_id long, position int, start int, end int, original int"


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    index_dir: str | None = None,
    expected_bytes: int = 0,
    shard_bytes: int = 4 << 20,
    batch_suffixes: int = 1 << 15,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` (UTF-8 byte offsets) for each maximal span of repeated bytes.

    A byte is repeated if it lies in a substring of ``min_length`` bytes that also occurs in a document with a
    lower id. Repeats within one document are ignored, and matches never cross document boundaries. Null, empty
    and short texts have no spans; long texts are not truncated. Rows with a null id are dropped, and duplicate
    rows count once.

    If ``index_dir`` is set, the levels are persisted so that later calls can match against all indexed documents
    without rereading their texts. A call that adds lower ids also returns the newly repeated spans of previously
    indexed documents.

    Each task holds the suffixes for ``shard_bytes`` of text, using about seven times that much memory, and inserts
    ``batch_suffixes`` at a time. For an index that will grow, pass its final size as ``expected_bytes``.
    """
    if min_length < 2:
        raise ValueError(f"min_length must be at least 2, not {min_length}")
    spark = docs.sparkSession
    texts = select_texts_with_id(docs)
    index = StoredIndex(spark, index_dir) if index_dir else None
    layout = (
        index
        and index.layout()
        or _plan_layout(texts, min_length, expected_bytes, shard_bytes)
    )
    if layout.length != min_length:
        raise ValueError(
            f"the index is for repeats of {layout.length} bytes, not {min_length}"
        )
    route = partial(_route_suffixes, spark.sparkContext.broadcast(layout))
    # Sort for deterministic retries: downstream tasks may already have read the previous attempt's output.
    payloads = map_batches(
        texts.sortWithinPartitions("doc_id"), route, PAYLOAD_SCHEMA
    ).selectExpr("*", "int(NULL) AS level")
    if index:
        payloads = payloads.unionByName(index.levels())
    partitioned = payloads.repartition("address").sortWithinPartitions(
        "address", asc_nulls_last("level")
    )
    scan = partial(
        _scan_shard, SuffixShape(min_length), batch_suffixes, index is not None
    )
    with workspace(spark) as temp_workspace:
        results = temp_workspace.store(
            map_contiguous_groups(
                partitioned, "address", scan, f"{_MATCH_SCHEMA}, {LEVEL_SCHEMA}"
            )
        )
        spans = materialize(
            _merge_spans(_propagate_to_duplicates(results.where("doc_id IS NOT NULL")))
        )
        if index:
            index.add(
                layout,
                results.where("parcel IS NOT NULL").select(
                    "address", "parcel", "level"
                ),
            )
    return spans


def _plan_layout(
    texts: DataFrame, length: int, expected_bytes: int, shard_bytes: int
) -> IndexLayout:
    shape = SuffixShape(length)

    def count_heads(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            shape.count_heads(batch["text"], counts)

    counts = aggregate_counts(texts.select("text"), count_heads, _HEAD_BUCKETS)
    num_shards = math.ceil(max(int(counts.sum()), expected_bytes, 1) / shard_bytes)
    return IndexLayout(
        length,
        num_shards,
        np.packbits(counts > np.quantile(counts, 1 - _HOT_BUCKET_FRACTION)).tobytes(),
    )


def _route_suffixes(shared_layout: Broadcast, batches: Batches) -> Columns:
    """Route suffixes to their shards. Matches resolved map-side are emitted under negative addresses."""
    length, num_shards, hot_buckets = shared_layout.value
    shape, hot_buckets = SuffixShape(length), np.unpackbits(
        np.frombuffer(hot_buckets, np.uint8)
    )
    sampled = (
        chunk
        for docs in split_batches(batches)
        for chunk in shape.sample(docs, hot_buckets)
    )
    for entries, keys in _buffer_entries(sampled, shape):
        distinct_idx, matches = _deduplicate_entries(entries, keys, shape)
        yield [-1 - int(keys.sum() >> 2)], [pack(*matches)]
        shard_ids = ((keys[distinct_idx] >> 32) % num_shards).view(np.int64)
        # Serialize a subset of the shards at a time to avoid copying all entries at once.
        for split in range(_NUM_SPLITS):
            selected = np.flatnonzero(shard_ids % _NUM_SPLITS == split)
            yield shape.records.to_parcels(
                shard_ids[selected], entries.take(distinct_idx[selected])
            )


def _buffer_entries(
    sampled: Iterator[tuple[np.ndarray, np.ndarray]], shape: SuffixShape
) -> Iterator[list[np.ndarray]]:
    """Yield entries and keys in fixed-size batches, then any remainder. Each batch overwrites the previous one."""
    buffers, filled = [
        np.empty(_SUFFIX_BATCH_SIZE, dtype) for dtype in (shape.entry, np.uint64)
    ], 0
    for columns in sampled:
        while size := min(len(columns[0]), _SUFFIX_BATCH_SIZE - filled):
            for buffer, column in zip(buffers, columns):
                buffer[filled : filled + size] = column[:size]
            columns, filled = [column[size:] for column in columns], (
                filled + size
            ) % _SUFFIX_BATCH_SIZE
            if not filled:
                yield buffers
    if filled:
        yield [buffer[:filled] for buffer in buffers]


def _deduplicate_entries(
    entries: np.ndarray, keys: np.ndarray, shape: SuffixShape
) -> tuple[np.ndarray, list]:
    """Deduplicate entries, keeping the first occurrence in the document with the lowest id.

    Return the indices of the retained entries and the match columns for the dropped ones.
    """
    order = stable_argsort((keys ^ keys >> 32) & ((1 << 42) - 1))
    # Most entries have a unique key and do not need to be copied for comparison.
    is_run_start = run_start_mask(keys[order])
    is_unique = is_run_start & np.roll(is_run_start, -1)
    unique_idx = order[is_unique]
    order = order[~is_unique]
    entries = entries.take(order)
    contexts = (
        np.ascontiguousarray(entries["context"])
        .view(f"S{shape.reach + shape.length}")
        .ravel()
    )
    bounds = run_offsets(contexts, entries["windows"])
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    is_repeat = (
        entries["doc_id"]
        > np.minimum.reduceat(entries["doc_id"], bounds[:-1])[group_ids]
    )
    min_doc_idx = np.flatnonzero(~is_repeat)
    is_first = run_start_mask(group_ids[min_doc_idx])
    retained_idx = min_doc_idx[is_first]
    duplicate_idx = min_doc_idx[~is_first]
    repeats = _to_match_columns(entries.compress(is_repeat), shape)
    duplicates = _to_match_columns(
        entries.take(duplicate_idx),
        shape,
        entries["position"][retained_idx[group_ids[duplicate_idx]]],
    )
    return np.sort(np.append(unique_idx, order[retained_idx])), [
        np.concatenate(column) for column in zip(repeats, duplicates)
    ]


def _to_match_columns(
    entries: np.ndarray, shape: SuffixShape, original_positions: np.ndarray | int = -1
) -> list[np.ndarray]:
    original_positions = np.broadcast_to(original_positions, len(entries)).astype(
        np.int32
    )
    return [
        entries["doc_id"],
        entries["position"],
        *shape.covered_bytes(entries),
        original_positions,
    ]


def _scan_shard(
    shape: SuffixShape,
    batch_suffixes: int,
    keep_levels: bool,
    shard: int,
    batches: Batches,
) -> Columns:
    def pad_with_nulls(matches: list[np.ndarray]) -> list:
        return [*matches, *[pa.nulls(len(matches[0]))] * 3]

    def split_new_and_stored(batch: pa.RecordBatch) -> Iterator[tuple[bool, pa.Array]]:
        is_new = batch["level"].is_null().to_numpy(zero_copy_only=False)
        return ((is_new[run.start], batch["parcel"][run]) for run in runs(is_new))

    if shard < 0:
        yield from (
            pad_with_nulls(unpack(payload.as_py()))
            for batch in batches
            for payload in batch["parcel"]
        )
        return
    shard_levels = SuffixLevels(shape)
    for is_new, group in groupby(
        (chunk for batch in batches for chunk in split_new_and_stored(batch)),
        itemgetter(0),
    ):
        payloads = map(itemgetter(1), group)
        if is_new:
            for (entries,) in shape.records.of_parcels(payloads, batch_suffixes):
                yield pad_with_nulls(
                    _to_match_columns(shard_levels.add(entries), shape)
                )
        else:
            for level in chain.from_iterable(payloads):
                shard_levels.restore(*shape.unpack(level.as_py()))
    if keep_levels:
        for level_number, (entries, _) in enumerate(
            shard_levels.levels[shard_levels.untouched :], shard_levels.untouched
        ):
            yield *[[None]] * 5, [shard], [shape.pack(entries)], [level_number]


def _propagate_to_duplicates(matches: DataFrame) -> DataFrame:
    repeats = matches.where("original < 0").select("doc_id", "position", "start", "end")
    duplicates = matches.where("original >= 0").selectExpr(
        "doc_id", "original AS position", "position - original AS shift"
    )
    propagated = duplicates.join(repeats, ["doc_id", "position"]).selectExpr(
        "doc_id", "start + shift", "end + shift"
    )
    return repeats.drop("position").union(propagated)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    over_preceding = over_clause(
        ["doc_id"], "start", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        spans.selectExpr(
            "*", f"IF(start <= max(end) {over_preceding}, NULL, start) AS opening"
        )
        .selectExpr(
            "doc_id",
            f"max(opening) {cumulative_over_clause(['doc_id'], 'start')} AS start",
            "end",
        )
        .groupBy("doc_id", "start")
        .agg(*exprs("max(end) AS end"))
    )
