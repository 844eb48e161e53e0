"""Aggregate reports for the monthly close."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import inline

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.expressions import (
    all_not_null,
    collection_literal,
    exprs,
    cumulative_over_clause,
    sum_columns,
)
from ledgerlens.functions.money import MONEY_TYPE, cast_money, recoupable_cost
from ledgerlens.operators.buckets import KeyGroups
from ledgerlens.operators.royalties.accrual import AMOUNTS
from ledgerlens.operators.royalties.ledger import ACCOUNT_KEY
from ledgerlens.operators.royalties.sales import drop_zero_amounts
from ledgerlens.session import observed

ACCOUNT_MONTH_KEY = (*ACCOUNT_KEY, "sale_month")
SUMMARY_KEY = (
    "sale_month",
    "vendor_id",
    "provider",
    "country_code",
    "title",
    "region",
    "rights_holder",
    "product_type",
    "flavor",
)
# The summary excludes sales with a null in any key column, although the ledger still pays royalties on them.
SUMMARY_FILTER = all_not_null(SUMMARY_KEY)
# Sorting a film's rows by this key clusters equal amounts, which greatly improves file compression.
REPORT_SORT_KEY = (
    "region",
    "rights_holder",
    "sale_month",
    "country_code",
    "provider",
    "product_type",
    "flavor",
)


def accrual_summary(accrual: DataFrame) -> DataFrame:
    """Sum units and amounts by month, film, provider, country, holder and product."""
    return (
        accrual.where(SUMMARY_FILTER)
        .groupBy(*SUMMARY_KEY)
        .agg(*exprs(*sum_columns("units", *AMOUNTS)))
    )


def accrual_totals(
    accrual: DataFrame, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Count accrual rows and sum ``amount_columns``, grouped by ``keys``."""
    return accrual.groupBy(*keys).agg(
        *exprs("count(*) AS accrual_rows", *sum_columns(*amount_columns))
    )


def compute_film_subtotals(
    accrual: KeyGroups, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Return rows that sum to :func:`accrual_totals`: per-film subtotals if bucketed, otherwise unaggregated rows."""
    if not accrual.buckets:
        return accrual.rows.selectExpr(
            accrual.key, *keys, "1L AS accrual_rows", *amount_columns
        )
    return accrual.per_key(
        lambda df: accrual_totals(df, [accrual.key, *keys], amount_columns)
    ).rows


def compute_title_subtotals(
    accrual: KeyGroups, keys: Sequence[str], amount_columns: Sequence[str]
) -> DataFrame:
    """Like :func:`compute_film_subtotals`, but repartition bucketed sums by title to avoid later per-title shuffles."""
    subtotals = compute_film_subtotals(accrual, keys, amount_columns)
    return (
        subtotals.repartition(accrual.buckets, "title")
        if accrual.buckets
        else subtotals
    )


def recoupable_report(costs: DataFrame) -> DataFrame:
    """Sum costs by month, title and holder, excluding input rows that total zero."""
    valid_costs = costs.where(
        all_not_null(["cost_date", "title", "rights_holder"])
    ).selectExpr(
        f"{month_start('cost_date')} AS cost_month",
        "title",
        "rights_holder",
        f"{cast_money('encoding_usd')} AS encoding_usd",
        f"{cast_money('media_usd')} AS media_usd",
        f"{recoupable_cost()} AS recoupable",
    )
    grouped = drop_zero_amounts(valid_costs, "recoupable").groupBy(
        "cost_month", "title", "rights_holder"
    )
    return grouped.agg(*exprs(*sum_columns("encoding_usd", "media_usd", "recoupable")))


def compute_title_month_totals(accrual: DataFrame) -> DataFrame:
    """Sum units and net revenue per title and month, across all regions and holders."""
    return accrual.groupBy("title", "sale_month").agg(
        *exprs(*sum_columns("units", "net_revenue"))
    )


def title_running_totals(accrual: DataFrame) -> DataFrame:
    """Compute each title's monthly totals and its running totals since its first sale."""
    running_window = cumulative_over_clause(["title"], "sale_month")
    return compute_title_month_totals(accrual).selectExpr(
        "*",
        f"sum(units) {running_window} AS cum_units",
        f"sum(net_revenue) {running_window} AS cum_net_revenue",
    )


class ControlTotals:
    """Collects each report's row count and control column sum as observed metrics during the write."""

    def __init__(self, columns: Mapping[str, str | None]):
        self._columns = columns
        self._observations: dict[str, Observation] = {}

    def counting(self, name: str, report: DataFrame) -> DataFrame:
        """Attach an observation that collects the report's control totals.

        Write the result without further transformations: in a job's final stage, a retried task counts only once.
        """
        self._observations[name] = Observation()
        return report.observe(self._observations[name], *self._figures(name))

    def table(self, spark: SparkSession, written: Mapping[str, DataFrame]) -> DataFrame:
        """Return one row per report. A ``written`` report is re-read only if Spark lost its observed metrics."""
        rows = []
        for name in self._columns:
            metrics = (
                observed(self._observations[name])
                or written[name].agg(*self._figures(name)).first().asDict()
            )
            rows.append({"report": name} | metrics)
        struct_fields = (
            f"report: string, row_count: bigint, control_total: {MONEY_TYPE}"
        )
        return spark.range(1, numPartitions=1).select(
            inline(collection_literal(rows, f"array<struct<{struct_fields}>>"))
        )

    def _figures(self, name: str) -> list[Column]:
        total_expr = cast_money(
            f"coalesce(sum({self._columns[name]}), 0)"
            if self._columns[name]
            else "NULL"
        )
        return exprs("count(*) AS row_count", f"string({total_expr}) AS control_total")
