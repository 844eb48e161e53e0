"""Restate previously reported figures for late-arriving sales and revised exchange rates."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import start_of_day_literal
from ledgerlens.functions.expressions import (
    all_not_null,
    exprs,
    sum_columns,
    sum_columns_or_zero,
)
from ledgerlens.functions.money import payable_amount
from ledgerlens.operators.royalties.accrual import (
    Lookups,
    regime_tax_rate,
    compute_sale_amounts,
    with_fx,
    join_terms,
)
from ledgerlens.operators.royalties.ledger import (
    ACCOUNT_RUNNING_WINDOW,
    LEDGER_KEY,
    union_entries,
    build_cost_entries,
    build_royalty_entries,
    with_balances,
)
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.storage import materialize

_RATE_KEY = ["currency", "rate_month"]
# Ledger version -> monthly net change expression. Each version builds on the previous one.
_VERSIONS = {
    "stated": "stated_cost + stated_royalty",
    "with_sales": "stated_cost + full_royalty",
    "with_costs": "full_cost + full_royalty",
    "with_rates": "full_cost + revalued_royalty",
}


def restate_ledger(accrual: DataFrame, costs: DataFrame, close_date: date) -> DataFrame:
    """Return the ledger rows that change when sales received on or after ``close_date`` are included.

    ``accrual`` and ``costs`` must contain only rows dated before the close.
    """
    entries = build_royalty_entries(
        accrual, f"received_at >= {start_of_day_literal(close_date)} AS added"
    ).unionByName(
        build_cost_entries(costs).selectExpr("*", "false AS added"),
        allowMissingColumns=True,
    )
    comparison = compare_ledgers(entries, "bool_and(added) AS is_new")
    return comparison.where(
        "is_new OR stated_royalty != restated_royalty OR adjustment != 0"
    )


def compare_ledgers(entries: DataFrame, *extra_aggs: str) -> DataFrame:
    """Compare royalties and payments per account and month, with and without the ``added`` entries.

    The stated and restated ledgers share one aggregation and one window. ``extra_aggs`` adds aggregate columns.
    """
    monthly = entries.groupBy(*LEDGER_KEY).agg(
        *exprs(
            *extra_aggs,
            *sum_columns_or_zero("recoupable"),
            "coalesce(sum(IF(added, NULL, royalty)), 0) AS stated_royalty",
            "coalesce(sum(royalty), 0) AS restated_royalty",
        )
    )
    changes = {side: f"recoupable + {side}_royalty" for side in ("stated", "restated")}
    balances = (
        f"sum({change}) {ACCOUNT_RUNNING_WINDOW} AS {side}_balance"
        for side, change in changes.items()
    )
    payments = (
        f"{payable_amount(f'{side}_balance', change)} AS {side}_payment"
        for side, change in changes.items()
    )
    return (
        monthly.selectExpr("*", *balances)
        .selectExpr(
            "* EXCEPT (recoupable, stated_balance, restated_balance)", *payments
        )
        .selectExpr("*", "restated_payment - stated_payment AS adjustment")
    )


def upsert_rates(fx_rates: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one rate per currency and date, using the latest update or falling back to the highest existing rate."""
    existing = (
        fx_rates.where(all_not_null(_RATE_KEY))
        .groupBy(*_RATE_KEY)
        .agg(*exprs("max(exchange_rate) AS old_rate", "count(*) AS n_stored"))
    )
    latest_expr = "max_by(struct(exchange_rate, file_id), struct(received_at, file_id, row_no)) AS latest"
    return existing.join(
        updates.groupBy(*_RATE_KEY).agg(*exprs(latest_expr)), _RATE_KEY, "full"
    ).selectExpr(
        *_RATE_KEY,
        "coalesce(latest.exchange_rate, old_rate) AS exchange_rate",
        "old_rate",
        "latest.file_id",
        """CASE WHEN latest IS NULL THEN 'kept'
                WHEN n_stored IS NULL THEN 'inserted'
                ELSE 'updated' END AS change_kind""",
    )


def compare_rates(old_rates: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Return each distinct rate with its row count in the ``old`` and ``new`` tables."""
    rate_columns = [*_RATE_KEY, "exchange_rate"]
    return (
        old_rates.selectExpr(*rate_columns, "1 AS old", "0 AS new")
        .union(new_rates.selectExpr(*rate_columns, "0 AS old", "1 AS new"))
        .groupBy(*rate_columns)
        .agg(*exprs(*sum_columns("old", "new")))
    )


def revalue_accrual(
    sales: DataFrame,
    lookups: Lookups,
    new_rates: DataFrame,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each rights holder and month whose accrual changes under ``new_rates``.

    Sales are scanned and joined once. Each distinct rate is weighted by its row counts in the old and new
    tables, so a sale whose rate is unchanged is also valued only once.
    """
    rate_counts = materialize(compare_rates(lookups.fx_rates, new_rates))
    accrual = compute_sale_amounts(
        with_fx(join_terms(sales, lookups), rate_counts), regime_tax_rate(policy)
    )
    monthly = accrual.groupBy("rights_holder", "sale_month").agg(
        *exprs(
            "sum(old) AS old_rows",
            "sum(new) AS new_rows",
            "coalesce(sum(old * royalty), 0) AS old_royalty",
            "coalesce(sum(new * royalty), 0) AS new_royalty",
        )
    )
    comparison = monthly.selectExpr("*", "new_royalty - old_royalty AS difference")
    return comparison.where("old_rows != new_rows OR difference != 0")


def union_additions(stated: DataFrame, additions: DataFrame) -> DataFrame:
    """Union both inputs using the columns of ``stated``, flagging rows from ``additions`` as ``added``."""
    return stated.selectExpr("*", "false AS added").union(
        additions.selectExpr(*stated.columns, "true")
    )


def build_ledger_versions(
    accrual: DataFrame, costs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate stated and full costs, and stated, full and revalued royalties, per account and month.

    Both inputs come from :func:`union_additions`, and the accrual uses the rates from :func:`compare_rates`.
    ``num_partitions`` is passed to ``ledger.union_entries``.
    """
    royalties = build_royalty_entries(accrual, "added", "old", "new")
    entries = union_entries(
        royalties, build_cost_entries(costs, "added", "1L AS new"), num_partitions
    )
    amounts = {
        "stated_cost": "IF(added, NULL, recoupable)",
        "full_cost": "recoupable",
        "stated_royalty": "IF(added, NULL, old * royalty)",
        "full_royalty": "old * royalty",
        "revalued_royalty": "new * royalty",
    }
    sum_exprs = (
        f"coalesce(sum({amount}), 0) AS {name}" for name, amount in amounts.items()
    )
    return entries.groupBy(*LEDGER_KEY).agg(
        *exprs(*sum_exprs, "max(new) > 0 AS is_final")
    )


def build_final_ledger(versions: DataFrame) -> DataFrame:
    """Build the recoupment ledger for the final version from :func:`build_ledger_versions`."""
    flow_exprs = (
        "full_cost AS recoupable",
        "revalued_royalty AS royalty",
        f"{_VERSIONS['with_rates']} AS net_change",
    )
    return with_balances(
        versions.where("is_final").selectExpr(*LEDGER_KEY, *flow_exprs)
    )


def compute_payment_effects(versions: DataFrame) -> DataFrame:
    """Compute payment deltas between consecutive versions from :func:`build_ledger_versions`, using one window."""
    balances = (
        f"sum({change}) {ACCOUNT_RUNNING_WINDOW} AS {name}"
        for name, change in _VERSIONS.items()
    )
    payments = (
        f"{payable_amount(name, change)} AS {name}"
        for name, change in _VERSIONS.items()
    )
    return (
        versions.selectExpr("*", *balances)
        .selectExpr(*LEDGER_KEY, *payments)
        .selectExpr(
            *LEDGER_KEY,
            "stated AS old_payment",
            "with_sales - stated AS sales_effect",
            "with_costs - with_sales AS cost_effect",
            "with_rates - with_costs AS rate_effect",
            "with_rates AS new_payment",
        )
    )
