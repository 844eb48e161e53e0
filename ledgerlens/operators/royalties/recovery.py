"""Reprocessing of sales that failed to match a contract because of a misspelled code."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from ledgerlens.functions.expressions import exprs
from ledgerlens.functions.names import normalize_code
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.royalties.ledger import (
    LEDGER_KEY,
    union_entries,
    build_cost_entries,
    build_royalty_entries,
)
from ledgerlens.operators.royalties.reports import ACCOUNT_MONTH_KEY, accrual_totals
from ledgerlens.operators.royalties.revisions import compare_ledgers
from ledgerlens.sources.storage import materialize


def repair_codes(sales: DataFrame, **reference_tables: DataFrame) -> DataFrame:
    """Replace the codes in each named column with the reference code that has the same normalized form.

    Codes with no match or an ambiguous match are unchanged. The delivered value is kept as ``original_<column>``.
    """
    for column, table in reference_tables.items():
        normalized_expr = f"{normalize_code(column)} AS loose"
        candidates = table.groupBy(expr(normalized_expr)).agg(
            *exprs(f"min({column}) AS meant", f"max({column}) AS last")
        )
        unambiguous_codes = materialize(candidates.where("meant = last").drop("last"))
        normalized_sales = sales.selectExpr(
            "*", f"{column} AS original_{column}", normalized_expr
        )
        matched = lookup_join(
            normalized_sales,
            unambiguous_codes,
            ["loose"],
            "left",
            spread_by=["sale_ts"],
        )
        sales = matched.withColumn(column, coalesce("meant", column)).drop(
            "loose", "meant"
        )
    return sales


def compute_recovery_adjustments(
    accrual: DataFrame,
    recovered: DataFrame,
    costs: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return the account-months that gain ``recovered`` accrual rows or whose payment changes as a result.

    For ``num_partitions``, see ``ledger.union_entries``.
    """
    recovered_totals = accrual_totals(
        recovered, ["vendor_id", *ACCOUNT_MONTH_KEY], ["net_revenue", "royalty"]
    )
    royalties = build_royalty_entries(
        recovered_totals, "true AS added", "net_revenue", "accrual_rows"
    ).unionByName(
        build_royalty_entries(accrual, "false AS added"), allowMissingColumns=True
    )
    entries = union_entries(
        royalties, build_cost_entries(costs, "false AS added"), num_partitions
    )
    recovery_aggs = (
        "coalesce(sum(accrual_rows), 0) AS recovered_rows",
        "coalesce(sum(net_revenue), 0) AS net_revenue",
    )
    changed = compare_ledgers(entries, *recovery_aggs).where(
        "recovered_rows > 0 OR adjustment != 0"
    )
    return changed.selectExpr(
        *LEDGER_KEY,
        "recovered_rows",
        "net_revenue",
        "restated_royalty - stated_royalty AS royalty",
        "stated_payment AS old_payment",
        "restated_payment AS new_payment",
        "adjustment",
    )
