"""Rights holder statements and payments under alternative recoupment terms.

All windows run on aggregated monthly rows, partitioned by account or rights holder.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from ledgerlens.functions.dates import calendar_months_between
from ledgerlens.functions.expressions import (
    exprs,
    over_clause,
    cumulative_over_clause,
    sum_columns,
    sum_columns_or_zero,
)
from ledgerlens.functions.money import payable_amount, recoupable_cost
from ledgerlens.operators.royalties.ledger import (
    ACCOUNT_KEY,
    ACCOUNT_RUNNING_WINDOW,
    ACCOUNT_PARTITION_KEY,
    LEDGER_AMOUNTS,
)
from ledgerlens.sources.storage import materialize

_BALANCE_COLUMNS = ("cum_balance", "positive_balance")
_HOLDER_RUNNING_WINDOW = cumulative_over_clause(["rights_holder"], "ledger_month")

# Calendar step -> expressions for (number of steps from ledger_month to last_day, date of a given step).
_CALENDAR_STEPS = {
    "month": (
        calendar_months_between("ledger_month", "last_day"),
        "add_months(ledger_month, step)",
    ),
    "day": ("datediff(last_day, ledger_month)", "date_add(ledger_month, step)"),
}


def fill_calendar(ledger: DataFrame, step: str = "month") -> DataFrame:
    """Fill date gaps so each account has a row per 'month' or 'day' from its first entry to the end of the ledger.

    Generated rows have forward-filled balances and zero flows, so totals are unchanged. Each ledger row
    is exploded into the missing dates that follow it, which avoids joining to a calendar table.
    """
    if step not in _CALENDAR_STEPS:
        raise ValueError(
            f"step must be one of {', '.join(_CALENDAR_STEPS)}, not {step!r}"
        )
    last_step_expr, step_date_expr = _CALENDAR_STEPS[step]
    ledger = materialize(ledger)
    ledger_end = ledger.agg(F.max("ledger_month")).scalar()
    gap_end = expr(
        f"date_sub(lead(ledger_month) {over_clause(ACCOUNT_PARTITION_KEY, 'ledger_month')}, 1)"
    )
    amounts = (
        name if name in _BALANCE_COLUMNS else f"IF(step = 0, {name}, 0) AS {name}"
        for name in LEDGER_AMOUNTS
    )
    return (
        ledger.withColumn("last_day", coalesce(gap_end, ledger_end))
        .selectExpr("*", f"explode(sequence(0, {last_step_expr})) AS step")
        .selectExpr(
            *ACCOUNT_KEY,
            f"{step_date_expr} AS ledger_month",
            *amounts,
            "step > 0 AS is_filled",
        )
    )


def holder_statements(ledger: DataFrame) -> DataFrame:
    """Aggregate accounts by rights holder and month, with the amount owed to date and the unrecouped balance."""
    monthly = ledger.groupBy("rights_holder", "ledger_month").agg(
        *exprs(
            "count(*) AS n_accounts",
            *sum_columns("royalty", "recoupable", "payment_owed"),
            "sum(least(payment_owed, 0)) AS clawback",
        )
    )
    # An account's deficit moves by its net change minus its payment. A running sum of these deltas
    # includes inactive accounts without needing a row for them in every month.
    return monthly.selectExpr(
        "*",
        f"sum(payment_owed) {_HOLDER_RUNNING_WINDOW} AS owed_to_date",
        f"sum(royalty + recoupable - payment_owed) {_HOLDER_RUNNING_WINDOW} AS unrecouped",
    )


def compute_remittances(ledger: DataFrame) -> DataFrame:
    """Compute each rights holder's monthly remittance, assuming past payments are never reclaimed.

    Negative amounts are offset against later remittances; ``overpaid`` is the amount still to be offset.
    """
    monthly = ledger.groupBy("rights_holder", "ledger_month").agg(
        *exprs(*sum_columns("payment_owed"))
    )
    previously_paid = (
        f"lag(paid_to_date, 1, 0) {over_clause(['rights_holder'], 'ledger_month')}"
    )
    return (
        monthly.selectExpr(
            "*", f"sum(payment_owed) {_HOLDER_RUNNING_WINDOW} AS owed_to_date"
        )
        .selectExpr(
            "*",
            f"greatest(max(owed_to_date) {_HOLDER_RUNNING_WINDOW}, 0) AS paid_to_date",
        )
        .selectExpr(
            "*",
            f"paid_to_date - {previously_paid} AS remittance",
            "paid_to_date - owed_to_date AS overpaid",
        )
    )


def compute_recoupment_status(ledger: DataFrame) -> DataFrame:
    """Determine whether each account has recouped its costs and, if so, the month it last cleared a deficit."""
    accounts = ledger.groupBy(*ACCOUNT_KEY).agg(
        *exprs(
            "min(ledger_month) AS first_month",
            "max(ledger_month) AS last_month",
            "sum(recoupable) AS total_cost",
            "sum(royalty) AS total_royalty",
            "sum(net_change) AS final_balance",
            "min(cum_balance) AS lowest_balance",
            "max(ledger_month) FILTER (WHERE cum_balance - net_change < 0) AS last_opened_in_deficit",
        )
    )
    with_status = accounts.selectExpr(
        "* EXCEPT (last_opened_in_deficit)",
        """CASE WHEN final_balance < 0 THEN 'unrecouped'
                WHEN lowest_balance < 0 THEN 'recouped'
                ELSE 'never_in_deficit' END AS status""",
        "IF(final_balance >= 0, last_opened_in_deficit, NULL) AS recouped_month",
    )
    return with_status.selectExpr(
        "*",
        f"{calendar_months_between('first_month', 'recouped_month')} AS months_to_recoup",
    )


def find_payment_clawbacks(ledger: DataFrame) -> DataFrame:
    """Return negative payments, with the overpaid amount and the month the balance recovered to its peak."""
    peak_expr = f"max(positive_balance) {ACCOUNT_RUNNING_WINDOW} AS peak_balance"
    # A row with a negative payment is below its running peak, so the first peak month in its frame is a later one.
    peak_month = "IF(positive_balance = peak_balance, ledger_month, NULL)"
    recovery_expr = f"min({peak_month}) {cumulative_over_clause(ACCOUNT_PARTITION_KEY, 'ledger_month DESC')} AS recovered_month"
    return (
        ledger.selectExpr("*", peak_expr)
        .selectExpr("*", "peak_balance - positive_balance AS overpaid", recovery_expr)
        .where("payment_owed < 0")
        .drop("net_change", *_BALANCE_COLUMNS)
    )


def compute_pooled_holder_balance(ledger: DataFrame) -> DataFrame:
    """Compare payments from one pooled account per rights holder with payments from separate accounts."""
    monthly = ledger.groupBy("rights_holder", "ledger_month").agg(
        *exprs(*sum_columns("net_change", "payment_owed"))
    )
    return (
        monthly.selectExpr(
            "*", f"sum(net_change) {_HOLDER_RUNNING_WINDOW} AS pooled_balance"
        )
        .selectExpr(
            "* EXCEPT (payment_owed)",
            f"{payable_amount('pooled_balance', 'net_change')} AS pooled_payment",
            "payment_owed AS separate_payment",
        )
        .selectExpr("*", "pooled_payment - separate_payment AS difference")
    )


def compute_upfront_balance(accrual: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute payments as if each title and holder's lifetime costs across all regions were due at the first sale.

    Titles without a dated cost are excluded.
    """
    keys = ["title", "rights_holder"]
    lifetime_costs = (
        costs.where("cost_date IS NOT NULL")
        .groupBy(*keys)
        .agg(*exprs(f"coalesce(sum({recoupable_cost()}), 0) AS lifetime_cost"))
    )
    metrics = ("units", "net_revenue", "royalty")
    monthly = accrual.groupBy(*keys, "sale_month").agg(
        *exprs(*sum_columns_or_zero(*metrics))
    )
    running_totals = (
        f"sum({name}) {cumulative_over_clause(keys, 'sale_month')} AS cum_{name}"
        for name in metrics
    )
    previously_paid = f"lag(positive_balance, 1, 0) {over_clause(keys, 'sale_month')}"
    return (
        monthly.join(lifetime_costs, keys)
        .selectExpr(*keys, "sale_month", "lifetime_cost", "royalty", *running_totals)
        .selectExpr("*", "lifetime_cost + cum_royalty AS balance")
        .selectExpr("*", "greatest(balance, 0) AS positive_balance")
        .selectExpr("*", f"positive_balance - {previously_paid} AS payment_owed")
    )
