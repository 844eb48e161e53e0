"""Rights holder statements and what-if payments under alternative terms."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.royalties import statements
from ledgerlens.operators.royalties.accrual import accrue_at_contract_rates
from ledgerlens.operators.royalties.reports import ACCOUNT_MONTH_KEY, accrual_totals
from ledgerlens.plans.books import Books
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.editions import OutputTransaction


def holder_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write each holder's monthly statement and its account lines.

    Both are partitioned by month and sorted by holder. This keeps single-statement lookups fast and avoids
    the small files problem that partitioning by holder would cause.
    """
    write_options = {"partition_by": ["ledger_month"], "sort_by": ["rights_holder"]}
    with OutputTransaction(spark, out_dir) as txn:
        lines = txn.write(
            "statement_lines", Books(spark, data_dir, policy).ledger, **write_options
        )
        txn.write(
            "holder_statements", statements.holder_statements(lines), **write_options
        )
    return txn.published("holder_statements")


def holder_remittances(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each holder's monthly remittance, offsetting negative payments against later ones."""
    return statements.compute_remittances(Books(spark, data_dir, policy).ledger)


def ledger_calendar(
    spark: SparkSession,
    data_dir: str,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    step: str = "month",
) -> DataFrame:
    """Return the ledger with each account's balance forward-filled to every month, or every day if ``step='day'``."""
    return statements.fill_calendar(Books(spark, data_dir, policy).ledger, step)


def recoupment_status(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return whether and when each account recouped its costs, and the amount outstanding."""
    return statements.compute_recoupment_status(Books(spark, data_dir, policy).ledger)


def payment_clawbacks(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return negative payments caused by later costs or refunds, and when each was recovered."""
    return statements.find_payment_clawbacks(Books(spark, data_dir, policy).ledger)


def pooled_holder_balance(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute payments as if each holder's costs were recouped across all titles and regions."""
    return statements.compute_pooled_holder_balance(
        Books(spark, data_dir, policy).ledger
    )


def upfront_balance(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute payments as if all of a title's costs were charged from its first month of sales."""
    books = Books(spark, data_dir, policy)
    return statements.compute_upfront_balance(books.accrual, books.costs)


def contract_tax_accrual(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute monthly royalties per account as if sales were taxed at contract-specific rates."""
    books = Books(spark, data_dir, policy)
    accrual = accrue_at_contract_rates(
        books.sales, books.regions, books.periods, books.fx_rates, policy
    )
    return accrual_totals(
        accrual,
        ACCOUNT_MONTH_KEY,
        ["net_revenue", "tax", "after_tax", "fee", "royalty"],
    )
