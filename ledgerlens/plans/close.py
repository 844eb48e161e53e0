"""Royalty close jobs, both end to end and as individual steps.

Rerunning into the same directory overwrites earlier output. Reports are replaced only once the new ones are complete.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import require_month_start
from ledgerlens.functions.expressions import is_in
from ledgerlens.operators.buckets import KeyGroups
from ledgerlens.operators.royalties import (
    catalogue_audits,
    contracts,
    feed_audits,
    ledger,
    reports,
    revisions,
)
from ledgerlens.operators.royalties.accrual import ACCRUAL_DETAIL, AMOUNTS
from ledgerlens.operators.royalties.sales import read_csv_feeds, filter_sales_by_date
from ledgerlens.operators.sheets import DELIVERED_SHEETS, WorkbookDelivery
from ledgerlens.plans.books import LOOKUP_TABLES, Books
from ledgerlens.plans.closing import CloseWriter, stage_sales
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.session import run_concurrently
from ledgerlens.sources.editions import OutputTransaction, publish
from ledgerlens.sources.feeds import FeedLocation
from ledgerlens.sources.monthly_sales import MonthlySales
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.schemas import RECOUPABLE_COSTS
from ledgerlens.sources.storage import TempWorkspace, materialize
from ledgerlens.sources.workbooks import load_workbook_files


def royalty_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    reuse_staged: bool = False,
    report_format: str = "parquet",
    by_film: bool = False,
) -> DataFrame:
    """Run the full close and return the row count and control total of each of its six reports.

    The feeds are read once and staged; ``reuse_staged`` starts from the existing staging table. The provider
    inventory, contract months, accrual detail, ledger entries and USD ledger are persisted as Parquet for
    inspection. Downstream steps read these outputs, so no sale is joined or valued twice. The reports are
    published in one transaction, so a failed run leaves the previous reports unchanged.

    ``by_film`` buckets the staged sales by film. This helps when the catalogue is too large to broadcast and the
    close is rerun after catalogue corrections: reruns join to the contracts without shuffling the sales.
    """
    books = Books(spark, data_dir, policy)
    return _run_close(
        books,
        lambda: books.conformed,
        OutputTransaction(spark, out_dir, report_format),
        reuse_staged,
        by_film,
    )


def csv_royalty_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: Sequence[FeedLocation] = (),
    policy: RoyaltyPolicy = STANDARD_POLICY,
    reuse_staged: bool = False,
    report_format: str = "parquet",
    by_film: bool = False,
) -> DataFrame:
    """Run the full close on CSV deliveries, using the lookup tables in ``data_dir``.

    Each entry in ``deliveries`` is a layout and a directory (LAYOUT=FOLDER on the command line). Duplicate entries
    are double-counted. Defaults to the subdirectories of ``data_dir`` named after the feeds.
    """
    deliveries = deliveries or [
        FeedLocation(feed, f"{data_dir}/{feed}") for feed in policy.feeds
    ]
    load = partial(read_csv_feeds, spark, deliveries)
    return _run_close(
        Books(spark, data_dir, policy),
        load,
        OutputTransaction(spark, out_dir, report_format),
        reuse_staged,
        by_film,
    )


def supplementary_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    report_format: str = "parquet",
) -> DataFrame:
    """Rerun the close with sales, costs and rates from delivered workbooks, and break down each payment change.

    Returns ``payment_effects``: the change in each account's monthly payment due to additional sales, additional
    costs and revised rates, applied in that order. It is published in one transaction with the six revised reports,
    ``quarantined_files``, ``quarantined_rates``, ``unread_amounts`` and ``workbooks_from_1904``. The last lists
    workbooks that declare, and are parsed with, the 1904 date system. All sales are joined and valued in one pass.
    """
    books = Books(spark, data_dir, policy)
    files = load_workbook_files(spark, data_dir, workbook_dir)
    books.tables.open(
        *(feed.schema for feed in books.feeds), *LOOKUP_TABLES, RECOUPABLE_COSTS
    )
    with OutputTransaction(spark, out_dir, report_format) as txn, TempWorkspace(
        spark
    ) as workspace:
        delivery = WorkbookDelivery(files, DELIVERED_SHEETS, declared_epochs=True)
        added_costs = delivery.costs()
        rate_updates = delivery.rate_updates()
        added_sales, new_rates, books.periods = run_concurrently(
            spark,
            lambda: workspace.store(
                delivery.sales().where(is_in("feed", policy.feeds))
            ),
            lambda: workspace.store(
                revisions.upsert_rates(books.fx_rates, rate_updates.rows)
            ),
            lambda: workspace.store(books.periods),
        )
        costs = workspace.store(
            revisions.union_additions(books.costs, added_costs.rows)
        )
        revised_books = books.with_sales(
            revisions.union_additions(books.feed_rows(), added_sales)
        )
        revised_books.fx_rates = workspace.store(
            revisions.compare_rates(books.fx_rates, new_rates)
        )
        revision_cols = ["added", "old", "new"]
        report_cols = [*reports.SUMMARY_KEY, *revision_cols, "units", *AMOUNTS]
        accrual = revised_books.film_accrual.per_key(lambda df: df.select(*report_cols))
        accrual = accrual.stored(
            Outputs(spark, workspace.path()), "accrual", reports.REPORT_SORT_KEY
        )
        royalties = reports.compute_film_subtotals(
            accrual, [*reports.ACCOUNT_MONTH_KEY, *revision_cols], ["royalty"]
        )
        ledger_versions = workspace.store(
            revisions.build_ledger_versions(royalties, costs, accrual.buckets)
        )
        if accrual.buckets:
            # Repartition explicitly: Spark sizes partitions by compressed bytes, which would cause spills here.
            ledger_versions = ledger_versions.repartition(
                accrual.buckets, *ledger.ACCOUNT_PARTITION_KEY
            )
        writer = CloseWriter(txn, policy)
        run_concurrently(
            spark,
            partial(writer.audit_sales, revised_books.sales, books.catalogue),
            partial(
                writer.report_accrual, accrual.per_key(lambda df: df.where("new > 0"))
            ),
            partial(writer.report_costs, costs),
            partial(
                writer.report_balance,
                revisions.build_final_ledger(ledger_versions),
                new_rates,
            ),
            partial(
                txn.write,
                "payment_effects",
                revisions.compute_payment_effects(ledger_versions),
            ),
            partial(
                writer.attach,
                quarantined_files=delivery.quarantine(),
                quarantined_rates=rate_updates.rejects,
                unread_amounts=added_costs.rejects,
                workbooks_from_1904=delivery.dated_from_1904(),
            ),
        )
        writer.finish()
    return txn.published("payment_effects")


def conformed_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_staged: bool = False,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    by_film: bool = False,
) -> DataFrame:
    """Stage all feeds in a common schema. With ``reuse_staged``, read an existing staging table instead."""
    books = Books(spark, data_dir, policy)
    return stage_sales(
        books, lambda: books.conformed, Outputs(spark, out_dir), reuse_staged, by_film
    ).conformed


def contract_earnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    reuse_staged: bool = False,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write life-to-date units, net revenue, fee and royalty for each contract with sales.

    Rerun this job to check catalogue corrections. Staged sales are bucketed by film, so ``reuse_staged`` joins the
    corrected contracts without shuffling the sales. A close in the same directory can reuse them too.
    """
    books = Books(spark, data_dir, policy)
    outputs = Outputs(spark, out_dir)
    accrual = stage_sales(
        books, lambda: books.conformed, outputs, reuse_staged, by_film=True
    ).accrual
    earnings = reports.accrual_totals(
        accrual, contracts.CONTRACT_KEY, ["units", "net_revenue", "fee", "royalty"]
    )
    return publish(spark, outputs.folder, "contract_earnings", earnings)


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    from_month: date | None = None,
) -> DataFrame:
    """Write royalty-eligible sales, partitioned by month.

    ``from_month`` updates an existing table incrementally: partitions from that month onward are overwritten if the
    feeds have sales for them, and all others are preserved. A failed update leaves the table unchanged.
    """
    sales = Books(spark, data_dir, policy).sales
    outputs = Outputs(spark, out_dir)
    if from_month:
        recent_sales = filter_sales_by_date(sales, require_month_start(from_month))
        return MonthlySales(spark, outputs.path("clean_sales")).replace_months(
            recent_sales
        )
    return outputs.write("clean_sales", sales, partition_by=["sale_month"])


def contract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contract, with its tax rates and the range of months used to match sales to it."""
    return Books(spark, data_dir).periods


def contract_months(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per contract and active month."""
    months = contracts.contract_months(Books(spark, data_dir).periods)
    return Outputs(spark, out_dir).write("contract_months", months)


def royalty_accrual(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write revenue, tax, fee and royalty in USD for every sale under each active contract."""
    detail = Books(spark, data_dir, policy).accrual.select(*ACCRUAL_DETAIL)
    return Outputs(spark, out_dir).write("royalty_accrual", detail)


def ledger_entries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write the individual royalty and cost entries that the ledger aggregates."""
    return Outputs(spark, out_dir).write(
        "ledger_entries", Books(spark, data_dir, policy).entries
    )


def recoupment_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write each account's monthly balance and USD payment, along with the underlying entries."""
    outputs = Outputs(spark, out_dir)
    entries = ledger_entries(spark, data_dir, outputs.folder, policy)
    return outputs.write("recoupment_ledger", ledger.recoupment_ledger(entries))


def royalty_balance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write the amount owed to each holder per title, region and month, in USD and the payout currencies."""
    books = Books(spark, data_dir, policy)
    balance = ledger.with_payouts(
        books.ledger, books.fx_rates, policy.payout_currencies
    )
    return publish(spark, out_dir, "royalty_balance", balance)


def accrual_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write units and amounts by month, film, provider, country, holder and product."""
    summary = Books(spark, data_dir, policy).film_accrual.per_key(
        reports.accrual_summary
    )
    return publish(spark, out_dir, "accrual_summary", summary.rows)


def recoupable_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write encoding, media and total cost by month, title and holder."""
    report = reports.recoupable_report(Books(spark, data_dir).costs)
    return publish(spark, out_dir, "recoupable_report", report)


def title_running_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write each title's monthly and life-to-date units and net revenue."""
    totals = reports.title_running_totals(Books(spark, data_dir, policy).accrual)
    return publish(spark, out_dir, "title_running_totals", totals)


def sales_without_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write the vendor ID of every sale with no match in the catalogue."""
    books = Books(spark, data_dir, policy)
    unmatched_sales = catalogue_audits.sales_without_metadata(
        catalogue_audits.count_sales_by_film(books.sales), books.catalogue
    )
    return publish(spark, out_dir, "sales_without_metadata", unmatched_sales)


def titles_without_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write the vendor ID of every catalogue row with no sales."""
    books = Books(spark, data_dir, policy)
    unsold_titles = catalogue_audits.titles_without_sales(
        books.catalogue, catalogue_audits.count_sales_by_film(books.sales)
    )
    return publish(spark, out_dir, "titles_without_sales", unsold_titles)


def _run_close(
    books: Books,
    load: Callable[[], DataFrame],
    txn: OutputTransaction,
    reuse: bool,
    by_film: bool,
) -> DataFrame:
    """Stage the sales, then write the reports. Independent steps run concurrently."""
    spark = txn.spark
    writer = CloseWriter(txn, books.policy)
    intermediates = Outputs(spark, txn.folder)
    books.tables.open(*LOOKUP_TABLES, RECOUPABLE_COSTS)
    books, periods = run_concurrently(
        spark,
        partial(stage_sales, books, load, intermediates, reuse, by_film),
        partial(materialize, books.periods),
    )
    books.periods = periods

    def write_input_reports() -> None:
        writer.audit_sales(books.sales, books.catalogue)
        run_concurrently(
            spark,
            partial(writer.report_costs, books.costs),
            partial(
                writer.attach,
                provider_inventory=feed_audits.provider_inventory(
                    books.conformed, books.policy
                ),
            ),
            partial(
                intermediates.write,
                "contract_months",
                contracts.contract_months(periods),
            ),
        )

    def write_ledger_and_balance(accrual: KeyGroups) -> None:
        royalties = reports.compute_film_subtotals(
            accrual, reports.ACCOUNT_MONTH_KEY, ["royalty"]
        )
        written = intermediates.write_all(
            recoupment_ledger=ledger.recoupment_ledger(
                ledger.ledger_entries(royalties, books.costs, accrual.buckets)
            ),
            ledger_entries=ledger.ledger_entries(accrual.rows, books.costs),
        )
        writer.report_balance(written["recoupment_ledger"], books.fx_rates)

    def write_royalty_reports() -> None:
        detail = books.film_accrual.per_key(lambda df: df.select(*ACCRUAL_DETAIL))
        accrual = detail.stored(
            intermediates, "royalty_accrual", reports.REPORT_SORT_KEY
        )
        run_concurrently(
            spark,
            partial(write_ledger_and_balance, accrual),
            partial(writer.report_accrual, accrual),
        )

    with txn:
        run_concurrently(spark, write_royalty_reports, write_input_reports)
        writer.finish()
    return txn.published("control_totals")
