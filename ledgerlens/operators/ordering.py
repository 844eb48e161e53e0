"""Global row numbering without a single-partition shuffle."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerlens.functions.expressions import collection_literal, exprs
from ledgerlens.sources.storage import checkpoint


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame,
    output_col: str,
    *order_by: str | Column,
    store: Callable[[DataFrame], DataFrame] = checkpoint
) -> NumberedRows:
    """Add a 1-based row number as ``output_col``. The ``order_by`` columns must have no ties.

    The sort range-partitions the data, and rows are numbered within each partition. Per-partition row
    counts then give the global offsets. The sorted data is materialized with ``store`` because
    recomputing the sort could produce different partition boundaries.
    """
    partitioned = store(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _seen",
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(*exprs("count(*)", "min(_seen)")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total_rows = 0
    for partition_id, row_count, min_row_id in partition_stats:
        offsets[partition_id] = total_rows + 1 - min_row_id
        total_rows += row_count
    row_number = (
        col("_seen") + collection_literal(offsets, "array<bigint>")[col("_slice")]
    )
    return NumberedRows(
        partitioned.withColumn(output_col, row_number).drop("_slice", "_seen"),
        total_rows,
    )
