"""Detection of sales that a partner resent in a later delivery.

Identical rows within a sale's earliest delivery all count as originals, since they may be separate sales.
Every DataFrame here has the sale key, ``received_at`` and a ``copies`` count. Skewed keys are not shuffled
to a single partition, so a sale can have any number of duplicates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import exprs, is_in, sum_columns
from ledgerlens.operators.joins import find_skewed_keys, key_hash, lookup_join
from ledgerlens.operators.sizing import task_count
from ledgerlens.sources.feeds import SALE_FIELDS
from ledgerlens.sources.storage import TempWorkspace, materialize

# Rows that share this key report the same sale. The timestamp comes first because of its high cardinality.
SALE_KEY = (
    "sale_ts",
    "sale_month",
    "feed",
    *(field for field in SALE_FIELDS if field != "sale_ts"),
)


def find_resends(sales: DataFrame) -> DataFrame:
    """Return the records received after their sale's earliest delivery."""
    return (
        _count_delivery_copies(sales, DataFrame.repartition, materialize)
        .where("is_resend")
        .drop("is_resend")
    )


def split_resends(
    sales: DataFrame, workspace: TempWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Split sales into originals and resends. The underlying files are range-partitioned by sale time."""
    deliveries = workspace.store(
        _count_delivery_copies(sales, DataFrame.repartitionByRange, workspace.store)
    )
    return deliveries.where("NOT is_resend").drop("is_resend"), deliveries.where(
        "is_resend"
    ).drop("is_resend")


def _count_delivery_copies(
    sales: DataFrame,
    repartition_fn: Callable[..., DataFrame],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Count copies per sale and delivery and add an ``is_resend`` flag. Both steps share one shuffle."""
    num_partitions = task_count(sales)
    skewed_hashes = (
        sorted(find_skewed_keys(sales, SALE_KEY, num_partitions))
        if num_partitions > 1
        else []
    )
    is_skewed = is_in(key_hash(SALE_KEY), skewed_hashes)
    non_skewed = _copies(
        repartition_fn(sales.where(f"NOT ({is_skewed})"), num_partitions, *SALE_KEY)
    )
    deliveries = non_skewed.selectExpr(
        "*", f"min(received_at) OVER (PARTITION BY {', '.join(SALE_KEY)}) AS first_at"
    )
    if skewed_hashes:
        skewed = materialize_fn(_copies(sales.where(is_skewed)))
        earliest = materialize_fn(
            skewed.groupBy(*SALE_KEY).agg(*exprs("min(received_at) AS first_at"))
        )
        deliveries = deliveries.unionByName(
            lookup_join(
                skewed, earliest, SALE_KEY, nulls_match=True, spread_by=["received_at"]
            )
        )
    return deliveries.selectExpr(
        *SALE_KEY,
        "received_at",
        "copies",
        "(received_at > first_at) IS TRUE AS is_resend",
    )


def _copies(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SALE_KEY, "received_at").agg(*exprs(*sum_columns("copies")))
