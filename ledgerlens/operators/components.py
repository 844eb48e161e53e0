"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and long chains need only polylogarithmically many steps. A node's smallest
neighbour is found by aggregation and joined back, so no task ever holds a whole neighbourhood.
"""

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import exprs
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import TempWorkspace, materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component."""
    with TempWorkspace(df.sparkSession) as workspace:
        edges = workspace.store(
            df.where(f"{src_col} != {dst_col}")
            .selectExpr(
                f"greatest({src_col}, {dst_col}) AS child",
                f"least({src_col}, {dst_col}) AS parent",
            )
            .distinct()
        )
        while not _is_star_forest(edges):
            edges = workspace.store(_large_star(workspace.store(_small_star(edges))))
        return materialize(edges.selectExpr("child AS node", "parent AS root"))


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(*exprs("min(parent) AS lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    joined_df = lookup_join(
        edges, _find_min_parents(edges), ["child"], spread_by=["parent"]
    )
    return joined_df.selectExpr(
        "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to its parent's minimum parent, if there is one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("child", "parent")
    joined_df = lookup_join(
        edges, grandparents, ["parent"], "left", spread_by=["child"]
    )
    return joined_df.selectExpr(
        "child", "coalesce(lowest, parent) AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one edge, which means its parent is the root."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    nodes = endpoints.groupBy("node").agg(
        *exprs("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
