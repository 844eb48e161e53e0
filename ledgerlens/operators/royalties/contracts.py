"""Derive contracts and their effective periods from the catalogue."""

from functools import reduce

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import month_start, calendar_months_between
from ledgerlens.functions.expressions import (
    all_not_null,
    exprs,
    over_clause,
    cumulative_over_clause,
)

# Rights are held per film and region.
RIGHT_KEY = ("vendor_id", "region")
# Catalogue rows that share this composite key belong to the same contract.
CONTRACT_KEY = (*RIGHT_KEY, "rights_holder", "title", "regime", "commission")


def compute_contract_bounds(catalogue: DataFrame) -> DataFrame:
    """Drop catalogue rows with nulls in the contract key, and add ``first_month`` and ``last_month``.

    Reversed dates are swapped. A row with one date covers one month, and a row with neither has null bounds.
    """
    return catalogue.where(all_not_null(CONTRACT_KEY)).selectExpr(
        "*",
        f"{month_start('least(start_date, end_date)')} AS first_month",
        f"{month_start('greatest(start_date, end_date)')} AS last_month",
    )


def contract_periods(catalogue: DataFrame) -> DataFrame:
    """Return one row per dated contract, with its earliest month, latest month and maximum tax rates.

    A renewal on identical terms is the same contract, so the period also covers any gap before the renewal.
    """
    periods = compute_contract_bounds(catalogue).groupBy(*CONTRACT_KEY)
    return periods.agg(
        *exprs(
            "min(first_month) AS first_month",
            "max(last_month) AS last_month",
            "max(tax_withholding) AS tax_withholding",
            "max(now_tax) AS now_tax",
        )
    ).where("first_month IS NOT NULL")


def contract_months(periods: DataFrame) -> DataFrame:
    """Explode periods to one row per contract and active month."""
    month_offset_expr = f"explode(sequence(0, {calendar_months_between('first_month', 'last_month')})) AS age"
    months = periods.selectExpr("*", month_offset_expr)
    return months.selectExpr(
        *CONTRACT_KEY, "add_months(first_month, age) AS contract_month"
    )


def compute_coverage_intervals(**periods: DataFrame) -> DataFrame:
    """Split the timeline of each film and region at period boundaries, and count active periods per interval.

    Each keyword argument produces a count column of the same name. The final, open-ended interval has a null
    ``last_month``. A sweep line over the boundaries avoids exploding periods to months or comparing them pairwise.
    """
    events_expr = "stack(2, first_month, 1, add_months(last_month, 1), -1) AS (first_month, change)"
    events = reduce(
        DataFrame.union,
        (
            table.selectExpr(*RIGHT_KEY, f"'{name}' AS counted", events_expr)
            for name, table in periods.items()
        ),
    )
    net_change_exprs = (
        f"sum(IF(counted = '{name}', change, 0)) AS {name}" for name in periods
    )
    return (
        events.groupBy(*RIGHT_KEY, "first_month")
        .agg(*exprs(*net_change_exprs))
        .selectExpr(
            *RIGHT_KEY,
            "first_month",
            f"add_months(lead(first_month) {over_clause(RIGHT_KEY, 'first_month')}, -1) AS last_month",
            *(
                f"sum({name}) {cumulative_over_clause(RIGHT_KEY, 'first_month')} AS {name}"
                for name in periods
            ),
        )
    )
