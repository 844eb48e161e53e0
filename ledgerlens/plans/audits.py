"""Data quality audits for feeds and manually maintained sheets, and their reconciliation with the reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.royalties import catalogue_audits, feed_audits, reconciliation
from ledgerlens.operators.royalties.lookup_audits import SHEET_RULES, audit_sheets
from ledgerlens.operators.royalties.sales import conform_feed
from ledgerlens.plans.books import Books
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.feeds import APPLE
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.tables import TableReader


def provider_inventory(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """List the providers in each feed before cleaning, showing which have no tax class."""
    return feed_audits.provider_inventory(
        Books(spark, data_dir, policy).conformed, policy
    )


def feed_delivery_profile(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count the total, incomplete, free, refunded and late-arriving rows in each delivery."""
    return feed_audits.profile_deliveries(Books(spark, data_dir, policy).conformed)


def repeated_sales(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find duplicate sales within each feed. The period close pays royalties on every duplicate."""
    return feed_audits.find_duplicate_sales(Books(spark, data_dir, policy).conformed)


def report_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales per month that appear in both the historical and current Apple report files."""
    apple_sales = TableReader(spark, data_dir).read(APPLE.schema)
    return feed_audits.compute_report_file_overlap(
        conform_feed(apple_sales, APPLE, keep=["report_file"])
    )


def royalty_price_outliers(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find sales priced more than 10x above or below their product's median, e.g. from a misplaced decimal point."""
    return feed_audits.find_price_outliers(Books(spark, data_dir, policy).sales)


def missing_vendor_ids(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find vendor IDs that have sales but are missing from the catalogue, with the most likely catalogue match."""
    books = Books(spark, data_dir, policy)
    return catalogue_audits.find_missing_vendor_ids(books.sales, books.catalogue)


def sales_outside_contract(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find films sold in a region or month that no contract covers."""
    books = Books(spark, data_dir, policy)
    return catalogue_audits.find_sales_outside_contract(
        books.sales, books.regions, books.periods
    )


def contract_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods where contracts overlap for a film and region, causing each sale to be paid more than once."""
    return catalogue_audits.find_contract_overlaps(Books(spark, data_dir).periods)


def contract_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between a film's licences, and the months in those gaps that still accrue royalties."""
    return catalogue_audits.find_contract_gaps(Books(spark, data_dir).catalogue)


def costs_without_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs that can never be recouped because their account has no matching contract."""
    books = Books(spark, data_dir)
    return catalogue_audits.find_costs_without_contract(books.costs, books.periods)


def title_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group title spellings and vendor IDs that refer to the same film, to detect accounts split by a misspelling."""
    books = Books(spark, data_dir)
    return catalogue_audits.resolve_title_identities(books.catalogue, books.costs)


def lookup_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count rule violations in the five manually maintained sheets and write invalid rows to ``lookup_faults``."""
    reader = TableReader(spark, data_dir)
    reader.open(*SHEET_RULES)
    audit = audit_sheets({schema: reader.read(schema) for schema in SHEET_RULES})
    Outputs(spark, out_dir).write("lookup_faults", audit.faults)
    return audit.summary


def sales_reconciliation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Reconcile all delivered sales and write those dropped by a lookup join to ``quarantined_sales``."""
    books = Books(spark, data_dir, policy)
    result = reconciliation.reconcile_sales(books.conformed, books.lookups, policy)
    Outputs(spark, out_dir).write("quarantined_sales", result.lost)
    return result.summary


def multiplied_royalties(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find excess royalties caused by join fan-out from overlapping contracts or duplicate lookup rows."""
    books = Books(spark, data_dir, policy)
    return reconciliation.find_multiplied_royalties(books.sales, books.lookups, policy)


def resent_royalties(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the royalties double-counted for each rights holder because partners resent sales."""
    books = Books(spark, data_dir, policy)
    return reconciliation.resent_royalties(books.sales, books.lookups, policy)


def fx_coverage_gaps(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find each currency and month whose sales lack a unique usable exchange rate, with the affected revenue."""
    books = Books(spark, data_dir, policy)
    return reconciliation.find_fx_coverage_gaps(books.sales, books.fx_rates)


def untaxed_revenue(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find revenue that earns no royalties because its provider or regime has no tax rate."""
    return reconciliation.find_untaxed_revenue(
        Books(spark, data_dir, policy).accrual, policy
    )


def unconverted_payments(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find payments that the balance report drops, duplicates or cannot convert because of its payout rates."""
    books = Books(spark, data_dir, policy)
    return reconciliation.find_unconverted_payments(
        books.ledger, books.fx_rates, policy.payout_currencies
    )


def report_reconciliation(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Reconcile the accrual summary and the balance report against the ledger, per region and month."""
    books = Books(spark, data_dir, policy)
    return reconciliation.reconcile_reports(
        books.accrual, books.costs, books.fx_rates, policy.payout_currencies
    )
