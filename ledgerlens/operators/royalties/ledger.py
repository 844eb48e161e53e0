"""The recoupment ledger: a rights holder is paid only after royalties have recouped a title's costs.

Entries are aggregated per account and month before any window function runs, so a window partition has
at most one row per month regardless of the account's sales volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.expressions import (
    all_not_null,
    exprs,
    literal,
    cumulative_over_clause,
    sum_columns,
    sum_columns_or_zero,
)
from ledgerlens.functions.money import payable_amount, safe_divide, recoupable_cost
from ledgerlens.operators.royalties.accrual import join_lookup_sheet

# Costs are recouped separately for each combination of these columns.
ACCOUNT_KEY = ("region", "rights_holder", "title")
LEDGER_KEY = (*ACCOUNT_KEY, "ledger_month")
LEDGER_AMOUNTS = (
    "recoupable",
    "royalty",
    "net_change",
    "cum_balance",
    "positive_balance",
    "payment_owed",
)
# Windows partition by title first because sorting is fastest with a high-cardinality leading column.
ACCOUNT_PARTITION_KEY = ("title", "rights_holder", "region")
ACCOUNT_RUNNING_WINDOW = cumulative_over_clause(ACCOUNT_PARTITION_KEY, "ledger_month")


def build_royalty_entries(accrual: DataFrame, *extra_exprs: str) -> DataFrame:
    return accrual.selectExpr(
        *ACCOUNT_KEY,
        "sale_month AS ledger_month",
        "'royalty' AS entry_kind",
        "vendor_id",
        "royalty",
        *extra_exprs,
    )


def build_cost_entries(costs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Build ledger entries from costs with a non-null date and account key.

    No contract is required. Amounts are negative, except for credits.
    """
    return costs.where(all_not_null([*ACCOUNT_KEY, "cost_date"])).selectExpr(
        *ACCOUNT_KEY,
        f"{month_start('cost_date')} AS ledger_month",
        "'cost' AS entry_kind",
        "vendor_id",
        f"{recoupable_cost()} AS recoupable",
        *extra_exprs,
    )


def ledger_entries(
    accrual: DataFrame, costs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Union royalty and cost entries, so that a month with only one kind still gets a ledger row."""
    return union_entries(
        build_royalty_entries(accrual), build_cost_entries(costs), num_partitions
    )


def union_entries(
    royalties: DataFrame, costs: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Union royalty and cost entries, repartitioning by account if ``num_partitions`` is given.

    The monthly aggregation and the balance windows both reuse that shuffle. Only set ``num_partitions`` for royalties
    already aggregated per film and month, since a popular film's individual sales would skew its partition.
    """
    if not num_partitions:
        return royalties.unionByName(costs, allowMissingColumns=True)
    monthly_costs = costs.groupBy(*costs.drop("vendor_id", "recoupable").columns).agg(
        *exprs(*sum_columns("recoupable"))
    )
    return royalties.unionByName(monthly_costs, allowMissingColumns=True).repartition(
        num_partitions, *ACCOUNT_PARTITION_KEY
    )


def aggregate_monthly_ledger(entries: DataFrame) -> DataFrame:
    """Compute cost, royalty and ``net_change`` per account and month. Months without entries are omitted."""
    monthly = entries.groupBy(*LEDGER_KEY).agg(
        *exprs(*sum_columns_or_zero("recoupable", "royalty"))
    )
    return monthly.selectExpr("*", "recoupable + royalty AS net_change")


def with_balances(monthly: DataFrame, opening_balance_expr: str = "0") -> DataFrame:
    """Add the running balance, the balance floored at zero, and the payment owed (the change in the floored balance).

    Deficits carry forward. A cost or refund after a payment makes the next payment negative.
    """
    balance_expr = f"{opening_balance_expr} + sum(net_change) {ACCOUNT_RUNNING_WINDOW} AS cum_balance"
    return monthly.selectExpr("*", balance_expr).selectExpr(
        "*",
        "greatest(cum_balance, 0) AS positive_balance",
        f"{payable_amount('cum_balance', 'net_change')} AS payment_owed",
    )


def recoupment_ledger(entries: DataFrame) -> DataFrame:
    return with_balances(aggregate_monthly_ledger(entries))


def get_currency_rates(fx_rates: DataFrame, currency: str) -> DataFrame:
    """Return one currency's FX rates by ``ledger_month``, in a column such as ``brl_rate``."""
    return fx_rates.where(f"currency = {literal(currency)}").selectExpr(
        "rate_month AS ledger_month", f"exchange_rate AS {currency.lower()}_rate"
    )


def with_payout_rates(
    monthly: DataFrame, fx_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Join each currency's FX rate. A missing rate drops the month's rows, and a duplicate rate duplicates them."""
    for currency in currencies:
        monthly = join_lookup_sheet(
            monthly, get_currency_rates(fx_rates, currency), ["ledger_month"]
        )
    return monthly


def with_payouts(
    ledger: DataFrame, fx_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Convert payments to each payout currency. Months dropped for a missing rate still count in later balances."""
    codes = [currency.lower() for currency in currencies]
    payment_exprs = (
        f"{safe_divide('payment_owed', f'{code}_rate')} AS payment_{code}"
        for code in codes
    )
    return with_payout_rates(ledger, fx_rates, currencies).selectExpr(
        "*", *payment_exprs
    )


def closing_balances(
    entries: DataFrame, opening_balances: DataFrame | None = None
) -> DataFrame:
    """Compute each account's ``closing_balance`` from entries or ledger rows.

    Accounts with no activity keep their opening balance.
    """
    net_change_expr = "coalesce(recoupable, 0) + coalesce(royalty, 0)"
    changes = entries.selectExpr(*ACCOUNT_KEY, f"{net_change_expr} AS closing_balance")
    if opening_balances is not None:
        changes = changes.unionByName(opening_balances)
    return changes.groupBy(*ACCOUNT_KEY).agg(
        *exprs(*sum_columns_or_zero("closing_balance"))
    )


def continue_ledger(entries: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Build a new period's ledger from its entries and the previous period's closing balances."""
    monthly = aggregate_monthly_ledger(entries).join(
        opening_balances, list(ACCOUNT_KEY), "left"
    )
    with_opening = monthly.selectExpr(
        "*", "coalesce(closing_balance, 0) AS brought_forward"
    )
    return with_balances(with_opening, "brought_forward").select(
        *LEDGER_KEY, "brought_forward", *LEDGER_AMOUNTS
    )


def recompute_affected_months(
    existing_ledger: DataFrame, additions: DataFrame
) -> DataFrame:
    """Recompute each account's ledger rows from the earliest of its monthly ``additions`` onward.

    ``existing_ledger`` must contain the full history of every account in ``additions``.
    """
    flow_columns = [*LEDGER_KEY, "recoupable", "royalty", "net_change"]
    monthly = (
        existing_ledger.selectExpr(*flow_columns, "false AS added")
        .union(additions.selectExpr(*flow_columns, "true AS added"))
        # Both inputs are already at monthly grain, so the aggregation and the windows can share one shuffle.
        .repartition(*ACCOUNT_PARTITION_KEY)
        .groupBy(*LEDGER_KEY)
        .agg(
            *exprs(
                *sum_columns_or_zero("recoupable", "royalty", "net_change"),
                "bool_or(added) AS added",
            )
        )
    )
    revised_expr = f"bool_or(added) {ACCOUNT_RUNNING_WINDOW} AS revised"
    return (
        with_balances(monthly.selectExpr("*", revised_expr))
        .where("revised")
        .drop("added", "revised")
    )
