"""Exact per-group quantiles without requiring a group to fit in one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import exprs, cumulative_over_clause
from ledgerlens.sources.storage import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``n_rows`` and the named nearest-rank ``percentiles`` (0-100) of ``column`` for each group.

    Value counts are computed first and range-partitioned by a sort. Totals per group and partition then give
    each partition's rank offset. Values are compared in their original type, and null keys also form groups.
    """
    counts = df.groupBy(*keys, column).count().orderBy(*keys, column)
    partitioned = materialize(
        counts.selectExpr(
            f"struct({', '.join(keys)}) AS key",
            column,
            "count",
            "spark_partition_id() AS slice",
        )
    )
    offsets = (
        partitioned.groupBy("key", "slice")
        .agg(*exprs("sum(count) AS in_slice"))
        .selectExpr(
            "*",
            f"sum(in_slice) {cumulative_over_clause(['key'], 'slice')} - in_slice AS below",
            "sum(in_slice) OVER (PARTITION BY key) AS n_rows",
        )
    )
    ranked = partitioned.join(offsets, ["key", "slice"]).selectExpr(
        "key.*",
        column,
        "n_rows",
        f"below + sum(count) {cumulative_over_clause(['key', 'slice'], column)} AS place",
    )
    agg_exprs = (
        f"min(IF(100 * place >= {p} * n_rows, {column}, NULL)) AS {name}"
        for name, p in percentiles.items()
    )
    return ranked.groupBy(*keys, "n_rows").agg(*exprs(*agg_exprs))
