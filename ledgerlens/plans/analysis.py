"""Exact and approximate revenue analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.royalties import estimates, revenue
from ledgerlens.plans.books import Books
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.outputs import Outputs


def annual_tax_report(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report annual taxed revenue and tax by regime and provider class (domestic or offshore)."""
    return revenue.build_annual_tax_report(
        Books(spark, data_dir, policy).accrual, policy
    )


def revenue_rollup(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Roll up revenue, fees and royalties with subtotals by year, region, country and provider."""
    return revenue.revenue_rollup(Books(spark, data_dir, policy).film_accrual)


def top_titles(
    spark: SparkSession,
    data_dir: str,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    places: int = 10,
) -> DataFrame:
    """Rank the top-earning titles per region and month, including each title's rank in the previous month."""
    return revenue.rank_top_titles(Books(spark, data_dir, policy).accrual, places)


def title_revenue_curve(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute cumulative revenue by title age, with titles grouped into cohorts by first sale month."""
    return revenue.build_title_revenue_curve(Books(spark, data_dir, policy).accrual)


def expiring_rights(
    spark: SparkSession,
    data_dir: str,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    notice_months: int = 12,
) -> DataFrame:
    """Find film rights that expire soon after the latest sales, with the annual revenue at risk."""
    books = Books(spark, data_dir, policy)
    return revenue.find_expiring_rights(books.accrual, books.periods, notice_months)


def approx_active_films(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate the number of distinct films sold per country and period from the monthly ``film_sketches``."""
    sketches = estimates.build_film_sketches(Books(spark, data_dir, policy).sales)
    stored_sketches = Outputs(spark, out_dir).write("film_sketches", sketches)
    return estimates.estimate_active_films(stored_sketches, policy.first_sale_date)


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Estimate quantiles of net revenue per sale for each region, provider and year."""
    return estimates.compute_revenue_quantiles(Books(spark, data_dir, policy).accrual)


def approx_heavy_films(
    spark: SparkSession,
    data_dir: str,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    places: int = 20,
) -> DataFrame:
    """Estimate each feed's most frequent vendor IDs without counting every ID."""
    return estimates.estimate_frequent_films(
        Books(spark, data_dir, policy).sales, places
    )
