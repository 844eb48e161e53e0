"""Group similar items into connected components, aggregating links within each task to avoid shuffling them."""

from collections.abc import Sequence
from typing import Self

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.groups import with_group_aggregates
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import TempWorkspace

# Per-task summary of a linked item: the number of links found and the minimum id reachable through them.
LINK_SUMMARY_SCHEMA = "representative long, n_links long, reached long"


def with_representatives(
    items: DataFrame, id_column: str, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``representative`` (minimum id) and ``copies`` (row count) for each group of equal ``key_columns``."""
    return with_group_aggregates(
        items,
        key_columns,
        id_column,
        representative=("min", id_column),
        copies=("sum", "1"),
    )


class LinkAccumulator:
    """Incremental union-find that stores only a link count and a component root per item."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids))
        self._roots = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> Self:
        """Add links between the items at indices ``left`` and ``right``. Each link must be added only once."""
        roots = self._roots
        self._links += np.bincount(left, self._copies[right], len(roots))
        self._links += np.bincount(right, self._copies[left], len(roots))
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, roots[roots]):
                roots[:] = roots[roots]
        return self

    def summary(self) -> tuple:
        """Return the ``LINK_SUMMARY_SCHEMA`` columns for items with at least one link."""
        min_ids = self._ids.copy()
        is_linked = self._links > 0
        np.minimum.at(min_ids, self._roots, self._ids)
        return (
            self._ids[is_linked],
            self._links[is_linked].astype(np.int64),
            min_ids[self._roots[is_linked]],
        )


def with_components(
    members: DataFrame, id_column: str, summaries: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to the materialized output of :func:`with_representatives`."""
    summaries = workspace.store(summaries)
    roots = connected_components(summaries, "representative", "reached")
    link_stats = workspace.store(
        summaries.select("representative", "n_links")
        .unionByName(
            roots.withColumnRenamed("node", "representative"), allowMissingColumns=True
        )
        .groupBy("representative")
        .agg(*exprs("sum(n_links) AS other_links", "min(root) AS root"))
    )
    return (
        lookup_join(
            members, link_stats, ["representative"], "left", spread_by=[id_column]
        )
        .selectExpr(
            *members.columns,
            "copies - 1 + coalesce(other_links, 0) AS n_links",
            "coalesce(root, representative) AS component_id",
        )
        .selectExpr("*", f"{id_column} = component_id AS kept")
    )
