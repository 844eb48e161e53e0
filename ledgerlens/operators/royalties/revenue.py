"""Revenue analysis for tax filings and management."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col

from ledgerlens.functions.dates import calendar_months_between
from ledgerlens.functions.expressions import (
    exprs,
    over_clause,
    cumulative_over_clause,
    sum_columns,
    sum_columns_or_zero,
)
from ledgerlens.functions.money import safe_divide, tax_class
from ledgerlens.operators.buckets import KeyGroups
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.royalties.contracts import (
    RIGHT_KEY,
    compute_coverage_intervals,
)
from ledgerlens.operators.royalties.reports import (
    compute_title_month_totals,
    compute_title_subtotals,
)
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.storage import materialize


def build_annual_tax_report(
    accrual: DataFrame, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Break down taxed revenue into tax, fee and royalty per year, regime and tax class."""
    amount_aggs = sum_columns("net_revenue", "tax", "fee", "royalty")
    yearly = (
        accrual.where("tax IS NOT NULL")
        .groupBy("tax_year", "regime", *exprs(f"{tax_class(policy)} AS tax_class"))
        .agg(*exprs("count(DISTINCT rights_holder) AS n_holders", *amount_aggs))
    )
    return yearly.selectExpr(
        "*", f"{safe_divide('tax', 'net_revenue')} AS effective_rate"
    )


def revenue_rollup(accrual: DataFrame | KeyGroups) -> DataFrame:
    """Roll up totals by year, region, country and provider. ``depth`` 0 is the grand total."""
    levels = ["sale_year", "region", "country_code", "provider"]
    amount_columns = ["units", "customer_gross", "net_revenue", "fee", "royalty"]
    film_groups = (
        accrual if isinstance(accrual, KeyGroups) else KeyGroups("vendor_id", accrual)
    )
    with_year = film_groups.per_key(
        lambda df: df.selectExpr("*", "year(sale_month) AS sale_year")
    )
    # A rollup replicates each input row once per level, so pre-aggregate sales per title.
    subtotals = compute_title_subtotals(with_year, [*levels, "title"], amount_columns)
    per_title = subtotals.groupBy(*levels, "title").agg(
        *exprs(*sum_columns("accrual_rows", *amount_columns))
    )
    # Count titles by flagging their first row in each group. A distinct count would hold all titles once per level.
    group_keys = [
        f"struct({', '.join(['title', *levels[:depth]])})"
        for depth in range(len(levels) + 1)
    ]
    title_window = over_clause(["title"], ", ".join(levels))
    first_row_flags = (
        f"title IS NOT NULL AND NOT {key} <=> lag({key}) {title_window}"
        for key in group_keys
    )
    flagged = per_title.selectExpr(
        "*", *(f"{flag} AS first_{depth}" for depth, flag in enumerate(first_row_flags))
    )
    title_counts = ", ".join(
        f"count_if(first_{depth})" for depth in range(len(group_keys))
    )
    depth_expr = " - ".join(
        [str(len(levels)), *(f"grouping({level})" for level in levels)]
    )
    count_aggs = (
        *sum_columns("accrual_rows"),
        f"array({title_counts})[{depth_expr}] AS n_titles",
    )
    rollup = flagged.rollup(*levels).agg(
        *exprs(f"{depth_expr} AS depth", *count_aggs, *sum_columns(*amount_columns))
    )
    return rollup.selectExpr("depth", "* EXCEPT (depth)")


def rank_top_titles(accrual: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` titles by revenue per region and month, with their previous month's rank, however low.

    A full ranking would sort all of a group's titles in one task. Instead, each task keeps only its local
    top N, and the previous rank is the count of titles that ranked at least as high.
    """
    group_key = ["region", "sale_month"]
    revenue = materialize(
        accrual.groupBy(*group_key, "title").agg(
            *exprs(*sum_columns_or_zero("net_revenue"))
        )
    )
    rank_expr = (
        f"row_number() {over_clause(group_key, 'net_revenue DESC, title')} AS place"
    )
    top_titles = revenue.selectExpr(
        *group_key, rank_expr, "title", "net_revenue"
    ).where(f"place <= {top_n}")

    previous_month = revenue.withColumn("sale_month", add_months("sale_month", 1))
    previous_revenue = previous_month.withColumnRenamed(
        "net_revenue", "earlier_revenue"
    )
    top_titles = materialize(
        top_titles.join(previous_revenue, [*group_key, "title"], "left")
    )
    previous_titles = previous_month.withColumnsRenamed(
        {"title": "rival", "net_revenue": "rival_revenue"}
    )
    ranks_at_or_above = "rival_revenue > earlier_revenue OR (rival_revenue = earlier_revenue AND rival <= title)"
    previous_ranks = (
        lookup_join(
            previous_titles,
            top_titles,
            group_key,
            where=ranks_at_or_above,
            spread_by=["rival"],
        )
        .groupBy(*group_key, "place")
        .agg(*exprs("count(*) AS previous_place"))
    )
    return top_titles.join(previous_ranks, [*group_key, "place"], "left").drop(
        "earlier_revenue"
    )


def build_title_revenue_curve(accrual: DataFrame) -> DataFrame:
    """Compute revenue by months since launch for each cohort of titles that first sold in the same month."""
    by_age = (
        compute_title_month_totals(accrual)
        .selectExpr("*", "min(sale_month) OVER (PARTITION BY title) AS cohort_month")
        .groupBy(
            "cohort_month",
            *exprs(
                f"{calendar_months_between('cohort_month', 'sale_month')} AS age_months"
            ),
        )
        .agg(*exprs("count(*) AS active_titles", *sum_columns_or_zero("net_revenue")))
    )
    cohort_window = cumulative_over_clause(["cohort_month"], "age_months")
    # Every title in a cohort is active at age 0, so the first row gives the cohort size.
    return by_age.selectExpr(
        "cohort_month",
        "age_months",
        f"first(active_titles) {cohort_window} AS cohort_titles",
        "active_titles",
        "net_revenue",
        f"sum(net_revenue) {cohort_window} AS cum_net_revenue",
    ).selectExpr(
        "*", f"{safe_divide('cum_net_revenue', 'cohort_titles')} AS revenue_per_title"
    )


def find_expiring_rights(
    accrual: DataFrame, periods: DataFrame, notice_months: int = 12
) -> DataFrame:
    """Find rights held in the latest sales month that expire within ``notice_months`` of it.

    A right does not expire if another contract follows without a gap. ``trailing_revenue`` is its trailing
    twelve-month net revenue as of the latest sales month: the annual revenue at risk if it is not renewed.
    """
    monthly = materialize(
        accrual.groupBy(*RIGHT_KEY, "sale_month").agg(
            *exprs(*sum_columns("net_revenue"))
        )
    )
    latest_month = monthly.agg(F.max("sale_month")).scalar()
    trailing_revenue = (
        monthly.where(col("sale_month") > add_months(latest_month, -12))
        .groupBy(*RIGHT_KEY)
        .agg(*exprs(*sum_columns("net_revenue")))
    )
    expiring_rights = (
        compute_coverage_intervals(contracts=periods)
        .withColumn("as_of", latest_month)
        .where("last_month IS NULL OR last_month >= as_of")
        .groupBy(*RIGHT_KEY, "as_of")
        .agg(
            *exprs(
                "bool_or(contracts > 0 AND first_month <= as_of) AS held",
                "add_months(min(IF(contracts = 0, first_month, NULL)), -1) AS held_until",
            )
        )
        .selectExpr(
            "*", f"{calendar_months_between('as_of', 'held_until')} AS months_left"
        )
        .where(f"held AND months_left <= {notice_months}")
    )
    return expiring_rights.join(trailing_revenue, list(RIGHT_KEY), "left").selectExpr(
        *RIGHT_KEY,
        "held_until",
        "months_left",
        "coalesce(net_revenue, 0) AS trailing_revenue",
    )
