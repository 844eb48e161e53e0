"""Reconciliation checks for amounts dropped or double-counted between the feeds and the reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import start_of_day_literal, month_start
from ledgerlens.functions.expressions import (
    array_literal,
    exprs,
    over_clause,
    is_in,
    sum_columns,
)
from ledgerlens.functions.money import cast_money, tax_class
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.royalties.accrual import (
    Lookups,
    accrue,
    join_lookup_sheet,
    with_contract,
    with_fx,
    with_region,
    with_tax_rates,
)
from ledgerlens.operators.royalties.ledger import (
    build_cost_entries,
    build_royalty_entries,
    with_payout_rates,
)
from ledgerlens.operators.royalties.reports import SUMMARY_FILTER
from ledgerlens.operators.royalties.resends import find_resends
from ledgerlens.operators.royalties.sales import clean_sales
from ledgerlens.operators.sizing import fits_broadcast, shuffle_partitions, task_count
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.storage import materialize

# Sales that share this key join to the same rows in every lookup.
_MATCH_KEY = ("vendor_id", "country_code", "currency", "sale_month")
_UNMATCHED_OUTCOMES = ("no_region", "no_contract", "no_tax_rate", "no_fx_rate")


class SalesReconciliation(NamedTuple):
    # Sale and accrual row counts per feed, month and outcome.
    summary: DataFrame
    # Sales dropped by a lookup join, each with its outcome.
    lost: DataFrame


def reconcile_sales(
    conformed: DataFrame, lookups: Lookups, policy: RoyaltyPolicy = STANDARD_POLICY
) -> SalesReconciliation:
    """Classify each delivered sale as filtered out, unmatched in a lookup, or accrued.

    Sales guaranteed to share an outcome are pre-aggregated and traced through the lookups as one group.
    """
    filter_reason = f"""CASE WHEN royalty_price = 0 THEN 'zero_royalty'
                        WHEN sale_ts IS NULL THEN 'no_date'
                        WHEN sale_ts < {start_of_day_literal(policy.first_sale_date)} THEN 'before_floor' END"""
    groups = (
        conformed.selectExpr(
            "*",
            f"{month_start('sale_ts')} AS sale_month",
            f"{filter_reason} AS filtered",
        )
        .groupBy("feed", *_MATCH_KEY, "filtered")
        .agg(*exprs("count(*) AS n_sales"))
    )
    outcomes = materialize(_trace_lookups(groups, lookups))
    summary = outcomes.groupBy("feed", "sale_month", "outcome").agg(
        *exprs(*sum_columns("n_sales", "accrual_rows"))
    )
    join_key = ["feed", *_MATCH_KEY]
    unmatched_groups = outcomes.where(is_in("outcome", _UNMATCHED_OUTCOMES)).select(
        *join_key, "outcome"
    )
    sales = clean_sales(conformed, policy)
    unmatched_sales = lookup_join(
        sales,
        unmatched_groups,
        join_key,
        nulls_match=True,
        spread_by=["sale_ts"],
        sized=True,
    )
    return SalesReconciliation(summary, unmatched_sales)


def _trace_lookups(groups: DataFrame, lookups: Lookups) -> DataFrame:
    """Run the accrual's lookups as left joins and label each group with the first lookup that has no match."""
    num_buckets = None
    if not fits_broadcast(lookups.periods):
        # Even a popular film has few groups. Partitioning by film avoids another shuffle when counting matches.
        num_buckets = max(task_count(groups), shuffle_partitions(groups.sparkSession))
        groups = groups.repartition(num_buckets, "vendor_id")
    matches = with_contract(
        with_region(groups, lookups.regions, "left"),
        lookups.periods,
        "left",
        num_buckets,
    )
    matches = with_tax_rates(
        matches, lookups.regimes.selectExpr("*", "true AS taxed"), "left"
    )
    matches = with_fx(
        matches, lookups.fx_rates.selectExpr("*", "true AS converted"), "left"
    )
    accrual_count_expr = "count_if(filtered IS NULL AND taxed AND converted)"
    outcome_expr = f"""CASE WHEN filtered IS NOT NULL THEN filtered
                       WHEN count(region) = 0 THEN 'no_region'
                       WHEN count(regime) = 0 THEN 'no_contract'
                       WHEN count(taxed) = 0 THEN 'no_tax_rate'
                       WHEN {accrual_count_expr} = 0 THEN 'no_fx_rate'
                       WHEN {accrual_count_expr} = 1 THEN 'accrued_once'
                       ELSE 'accrued_many' END"""
    return matches.groupBy(*groups.columns).agg(
        *exprs(
            f"{outcome_expr} AS outcome",
            f"n_sales * {accrual_count_expr} AS accrual_rows",
        )
    )


def find_multiplied_royalties(
    sales: DataFrame, lookups: Lookups, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report sales accrued more than once, and their excess royalty, per film and month.

    The excess is a sale's total royalty minus its largest single royalty by magnitude. Identical sales
    are accrued as one row with a count, so no sale ID is needed.
    """
    sale_key = [*_MATCH_KEY, "provider", "royalty_price", "customer_price", "units"]
    sale_counts = sales.groupBy(*sale_key).agg(*exprs("count(*) AS copies"))
    royalty_expr = "coalesce(royalty, 0)"
    per_sale = (
        accrue(sale_counts, lookups, policy)
        .groupBy(*sale_key, "copies")
        .agg(
            *exprs(
                "count(*) AS matches",
                f"sum({royalty_expr}) AS total",
                f"IF(max({royalty_expr}) >= -min({royalty_expr}), max({royalty_expr}), min({royalty_expr})) AS largest",
            )
        )
    )
    return (
        per_sale.where("matches > 1")
        .groupBy("vendor_id", "sale_month")
        .agg(
            *exprs(
                "sum(copies) AS n_sales",
                "sum(copies * matches) AS accrual_rows",
                "sum(copies * total) AS royalty",
                "sum(copies * (total - largest)) AS excess_royalty",
            )
        )
    )


def resent_royalties(
    sales: DataFrame, lookups: Lookups, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Sum the amounts accrued on sales already received in an earlier delivery, per feed, holder and month."""
    resends = materialize(find_resends(sales.selectExpr("*", "1L AS copies")))
    amount_aggs = (
        f"sum(copies * {amount}) AS {amount}" for amount in ("net_revenue", "royalty")
    )
    monthly = accrue(resends, lookups, policy).groupBy(
        "feed", "rights_holder", "sale_month"
    )
    return monthly.agg(*exprs("sum(copies) AS accrual_rows", *amount_aggs))


def find_fx_coverage_gaps(sales: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Find currency-months that have sales but a missing, duplicate or non-positive FX rate.

    USD revenue is estimated using the latest positive rate from an earlier month.
    """
    monthly = sales.groupBy("currency", "sale_month").agg(
        *exprs(
            "count(*) AS n_sales",
            f"{cast_money('sum(royalty_price * units)')} AS local_revenue",
        )
    )
    gaps = _filter_rate_problems(
        with_fx(monthly, _count_rates(fx_rates), "left"), usable="rate > 0"
    )
    fallback_rates = (
        _count_rates(fx_rates.where("exchange_rate > 0 AND rate_month IS NOT NULL"))
        .selectExpr("currency", "rate_month AS fallback_date", "rate AS fallback_rate")
        .selectExpr(
            "*",
            f"lead(fallback_date) {over_clause(['currency'], 'fallback_date')} AS next_date",
        )
    )
    as_of_condition = (
        "fallback_date < sale_month AND (next_date IS NULL OR next_date >= sale_month)"
    )
    return join_lookup_sheet(
        gaps, fallback_rates, ["currency"], "left", as_of_condition
    ).selectExpr(
        "currency",
        "sale_month",
        "problem",
        "n_sales",
        "local_revenue",
        "fallback_date",
        "fallback_rate",
        "double(local_revenue) * double(fallback_rate) AS estimated_usd",
    )


def find_unconverted_payments(
    ledger: DataFrame, fx_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Find payments owed per holder in months with a missing, duplicate or zero rate for a payout currency."""
    payments = (
        ledger.groupBy("rights_holder", "ledger_month")
        .agg(*exprs("count(*) AS n_accounts", *sum_columns("payment_owed")))
        .selectExpr(
            "*",
            "ledger_month AS rate_month",
            f"explode({array_literal(currencies)}) AS currency",
        )
    )
    payments_with_rates = join_lookup_sheet(
        payments, _count_rates(fx_rates), ["currency", "rate_month"], "left"
    )
    return (
        _filter_rate_problems(payments_with_rates, usable="rate != 0")
        .select(
            "rights_holder",
            "ledger_month",
            "currency",
            "problem",
            "n_accounts",
            "payment_owed",
        )
        .withColumnRenamed("currency", "payout_currency")
    )


def _count_rates(fx_rates: DataFrame) -> DataFrame:
    return fx_rates.groupBy("currency", "rate_month").agg(
        *exprs("count(*) AS n_rates", "max(exchange_rate) AS rate")
    )


def _filter_rate_problems(df: DataFrame, usable: str) -> DataFrame:
    problem_expr = f"""CASE WHEN n_rates IS NULL THEN 'missing'
                       WHEN n_rates > 1 THEN 'repeated'
                       WHEN ({usable}) IS NOT TRUE THEN 'unusable' END"""
    return df.selectExpr("*", f"{problem_expr} AS problem").where("problem IS NOT NULL")


def find_untaxed_revenue(
    accrual: DataFrame, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find revenue that yields no royalty because its provider is unlisted or its tax regime has a null rate."""
    group_key = ["rights_holder", "provider", "regime", "tax_year"]
    reason_expr = f"IF({tax_class(policy)} = 'none', 'unlisted_provider', 'missing_rate') AS reason"
    return (
        accrual.where("net_revenue IS NOT NULL AND tax IS NULL")
        .groupBy(*group_key)
        .agg(
            *exprs(reason_expr, "count(*) AS accrual_rows", *sum_columns("net_revenue"))
        )
    )


def reconcile_reports(
    accrual: DataFrame, costs: DataFrame, fx_rates: DataFrame, currencies: Sequence[str]
) -> DataFrame:
    """Compare royalty totals per region and month across the ledger, accrual summary and balance report.

    Each report's rules for dropping and duplicating rows are applied in a single pass over the
    accrual, so neither report has to be built.
    """
    entries = build_royalty_entries(accrual, f"{SUMMARY_FILTER} AS in_summary")
    monthly = (
        entries.unionByName(build_cost_entries(costs), allowMissingColumns=True)
        .groupBy("region", "ledger_month")
        .agg(
            *exprs(
                "coalesce(sum(royalty), 0) AS ledger_royalty",
                "coalesce(sum(IF(in_summary, royalty, NULL)), 0) AS summary_royalty",
            )
        )
    )
    rate_months = fx_rates.selectExpr("rate_month AS ledger_month").distinct()
    monthly_fanout = (
        with_payout_rates(rate_months, fx_rates, currencies)
        .groupBy("ledger_month")
        .count()
    )
    return (
        monthly.join(monthly_fanout, "ledger_month", "left")
        .selectExpr(
            *monthly.columns, "ledger_royalty * coalesce(count, 0) AS balance_royalty"
        )
        .selectExpr(
            "*",
            "ledger_royalty - summary_royalty AS summary_gap",
            "ledger_royalty - balance_royalty AS balance_gap",
        )
        .selectExpr("*", "summary_gap = 0 AND balance_gap = 0 AS agrees")
    )
