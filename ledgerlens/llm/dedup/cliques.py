"""Detect cliques of near-duplicates without pairwise comparisons.

Sets X and Y that contain x and y shingles of a *core* set C share at least x + y - |C| shingles. They reach Jaccard
similarity t if they share t / (1 + t) * (|X| + |Y|). This gives a bound that can be checked on each set independently:

    (1 + t) * (2 x - |C|) >= 2 t * |X|

All sets that satisfy this bound for the same core form a clique, whose link count follows from its size. The bound
holds for any core. Each block uses the shingles found in a majority of its members. The blocks of a cluster are
random subsets of it, so they derive the same core without exchanging data.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.llm.common.arrays import list_sums, mix64
from ledgerlens.llm.common.batches import Batches, Columns, map_groups, whole
from ledgerlens.llm.common.groups import with_group_aggregates
from ledgerlens.llm.dedup.prefixes import shingle_sets

NO_CLIQUE = 0


def find_cliques(blocks: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Find a clique of similar ``text`` per ``block``; return its members' ``doc_id`` and ``clique`` (core hash)."""
    find_clique = partial(_find_block_clique, threshold=threshold, width=width)
    return map_groups(
        blocks.select("block", "doc_id", "text"),
        ["block"],
        find_clique,
        "doc_id long, clique long",
    )


def summarize_clique_links(members: DataFrame) -> DataFrame:
    """Summarize intra-clique links as ``LINK_SUMMARY_SCHEMA`` from stored ``doc_id``, ``copies``, ``clique`` rows."""
    aggregates = {"members": ("sum", "copies"), "reached": ("min", "doc_id")}
    with_totals = with_group_aggregates(
        members.where(f"clique != {NO_CLIQUE}"), ["clique"], "doc_id", **aggregates
    )
    return with_totals.selectExpr(
        "doc_id AS representative", "members - copies AS n_links", "reached"
    )


def find_core_and_clique(
    shingles: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core (majority shingles) and a mask of the sets that satisfy its bound. Sets must be non-empty."""
    distinct, inverse, doc_frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    in_core = 2 * doc_frequencies > len(sizes)
    overlap_bound = (
        2 * list_sums(in_core[inverse].astype(np.int64), sizes) - in_core.sum()
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        distinct[in_core],
        (numerator + denominator) * overlap_bound >= 2 * numerator * sizes,
    )


def _find_block_clique(
    block: int, batches: Batches, threshold: Fraction, width: int
) -> Columns:
    docs = whole(batches)
    core, in_clique = find_core_and_clique(
        *shingle_sets(docs["text"], width), threshold
    )
    # Set the low bit so the clique id never equals NO_CLIQUE.
    yield docs["doc_id"].filter(in_clique), np.full(
        in_clique.sum(), mix64(core).view(np.int64).sum() | 1
    )
