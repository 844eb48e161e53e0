"""Build a dictionary of word-level passages that recur across documents.

A window is a fixed number of consecutive words. Its anchor (minimizer) is the minimum hash of the shorter shingles
it contains, so identical windows share an anchor, and adjacent windows usually do. Counting anchors therefore prunes
most text at a fifth of the cost of counting windows. Only windows with a recurring anchor are then counted, keyed by
a fingerprint of all their words. Confirmed recurring windows that always occur together are merged into passages.

Both counts use map-side aggregation, so even a passage in a third of the corpus is shuffled only once per task.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from ledgerlens.functions.expressions import exprs, over_clause, cumulative_over_clause
from ledgerlens.llm.common.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    run_offsets,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    to_lists,
)
from ledgerlens.llm.common.groups import apply_bloom_filter
from ledgerlens.llm.common.words import hash_shingles, hash_strings, split_words
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import TempWorkspace

# Maximum number of windows per passage. Longer passages are split to keep the row size bounded.
_PASSAGE_WINDOWS = 1024
_WINDOW_SCHEMA = "fingerprint long, doc_id long, start int, n int, before int"


class _Windows(NamedTuple):
    """The row index, start offset and three hashes of each window in a batch of texts."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray
    # Hash of the preceding word, or 0 at the start of a text.
    before: np.ndarray


def find_candidate_windows(
    texts: DataFrame, width: int, workspace: TempWorkspace
) -> DataFrame:
    """Return a superset of the windows that occur in multiple documents, with one row per window and document.

    Each row has the window's ``fingerprint``, the ``doc_id``, its first ``start`` and occurrence count ``n`` in that
    document, and ``before``: the hash of the word that precedes every occurrence, or 0 if there is no such word.
    """
    with TempWorkspace(texts.sparkSession) as staging:
        anchors = staging.store(
            map_batches(
                texts, partial(_extract_anchors, width), "doc_id long, anchor long"
            )
        )
        anchor_stats = anchors.groupBy("anchor").agg(
            *exprs("min(doc_id) < max(doc_id) AS recurs")
        )
        recurring = staging.store(anchor_stats.where("recurs").select("anchor"))
        matches = lookup_join(
            apply_bloom_filter(anchors, recurring, ["anchor"]),
            recurring,
            ["anchor"],
            spread_by=["doc_id"],
        )
        anchors_by_doc = staging.store(
            matches.groupBy("doc_id").agg(collect_list("anchor").alias("anchors"))
        )
        candidate_docs = apply_bloom_filter(texts, anchors_by_doc, ["doc_id"]).join(
            anchors_by_doc, "doc_id"
        )
        return workspace.store(
            map_batches(
                candidate_docs, partial(_select_anchored_windows, width), _WINDOW_SCHEMA
            )
        )


def find_recurring_passages(
    texts: DataFrame, windows: DataFrame, width: int, workspace: TempWorkspace
) -> DataFrame:
    """Return each ``passage`` that occurs in multiple documents, with its words joined by single spaces.

    ``first_id`` is the lowest id of those documents, ``n_occurrences`` is the total occurrence count, and
    ``fingerprint`` identifies the first window. Each recurring window belongs to exactly one passage and only
    occurs as part of that full passage.
    """
    window_stats = windows.groupBy("fingerprint").agg(
        *exprs(
            "min(doc_id) AS first_id",
            "max(doc_id) AS last_id",
            "min_by(start, doc_id) AS start",
            "sum(n) AS n",
            "min(before) = max(before) AND min(before) != 0 AS is_bound",
        )
    )
    # If a window always has the same predecessor and their counts are equal, the two always occur together.
    over_doc = over_clause(["first_id"], "start")
    is_continuation = (
        f"is_bound AND n = lag(n) {over_doc} AND start - 1 = lag(start) {over_doc}"
    )
    opening_expr = f"IF({is_continuation} AND start % {_PASSAGE_WINDOWS} != 0, NULL, fingerprint) AS opening"
    spans_by_doc = workspace.store(
        window_stats.where("first_id < last_id")
        .selectExpr("first_id", "start", "n", opening_expr)
        .selectExpr(
            "*",
            f"last(opening, true) {cumulative_over_clause(['first_id'], 'start')} AS fingerprint",
        )
        .groupBy("first_id", "fingerprint", "n")
        .agg(
            *exprs(
                "min(start) AS start", f"max(start) - min(start) + {width} AS length"
            )
        )
        .groupBy(col("first_id").alias("doc_id"))
        .agg(*exprs("collect_list(struct(fingerprint, n, start, length)) AS places"))
    )
    source_docs = (
        apply_bloom_filter(texts, spans_by_doc, ["doc_id"])
        .join(spans_by_doc, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    schema = "fingerprint long, first_id long, n_occurrences long, passage string"
    return workspace.store(map_batches(source_docs, _extract_passages, schema))


def _iter_windows(
    batches: Batches, width: int
) -> Iterator[tuple[pa.RecordBatch, _Windows]]:
    anchor_width = max(width // 2, 1)
    for batch in split_batches(batches):
        words, word_counts = split_words(batch["text"])
        hashes, sizes = hash_strings(words), np.maximum(word_counts - width + 1, 0)
        if not sizes.any():
            continue
        # Hash the batch as one sequence of words, then skip windows that cross a document boundary.
        total, start, flat_idx = (
            np.array([len(words)]),
            concat_ranges(0, sizes),
            concat_ranges(lengths_to_offsets(word_counts)[:-1], sizes),
        )
        (fingerprints, _), (shingles, _) = (
            hash_shingles(hashes, total, size) for size in (width, anchor_width)
        )
        anchors = shingles[: len(fingerprints)].copy()
        for shift in range(1, width - anchor_width + 1):
            np.minimum(anchors, shingles[shift : shift + len(anchors)], out=anchors)
        hash_columns = (
            column[flat_idx].view(np.int64) for column in (anchors, fingerprints)
        )
        yield batch, _Windows(
            parent_indices(sizes),
            start,
            *hash_columns,
            np.where(start > 0, hashes[flat_idx - 1].astype(np.int32), 0),
        )


def _extract_anchors(width: int, batches: Batches) -> Columns:
    for batch, windows in _iter_windows(batches, width):
        is_run_start = run_start_mask(windows.row, windows.anchor)
        yield batch["doc_id"].to_numpy()[windows.row[is_run_start]], windows.anchor[
            is_run_start
        ]


def _select_anchored_windows(width: int, batches: Batches) -> Columns:
    for batch, windows in _iter_windows(batches, width):
        selected = np.flatnonzero(pc.is_in(windows.anchor, batch["anchors"].flatten()))
        selected = selected[
            np.lexsort((windows.fingerprint[selected], windows.row[selected]))
        ]
        bounds, prev_hashes = (
            run_offsets(windows.row[selected], windows.fingerprint[selected]),
            windows.before[selected],
        )
        min_hash, max_hash = (
            ufunc.reduceat(prev_hashes, bounds[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        first_idx = selected[bounds[:-1]]
        doc_ids = batch["doc_id"].to_numpy()[windows.row[first_idx]]
        yield windows.fingerprint[first_idx], doc_ids, windows.start[
            first_idx
        ], np.diff(bounds), min_hash * (min_hash == max_hash)


def _extract_passages(batches: Batches) -> Columns:
    for batch in split_batches(batches):
        words, word_counts = split_words(batch["text"])
        spans = [
            pc.list_parent_indices(batch["places"]),
            *batch["places"].flatten().flatten(),
        ]
        row, _, _, start, length = spans = np.array(spans, np.int64)
        # A span can only be out of bounds if it came from a different text with the same id.
        row, fingerprint, n, start, length = spans[
            :, start + length <= word_counts[row]
        ]
        passages = to_lists(
            words.take(
                concat_ranges(lengths_to_offsets(word_counts)[row] + start, length)
            ),
            length,
        )
        yield fingerprint, batch["doc_id"].take(row), n, pc.binary_join(
            passages, pa.scalar(" ", words.type)
        )
