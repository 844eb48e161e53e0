"""Ingestion jobs for delivered workbooks and CSV files.

Workbook jobs read the ``workbook_files`` table or, if ``workbook_dir`` is set, a directory of xlsx files with
one subdirectory per file kind.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.expressions import is_in
from ledgerlens.operators.conversion import WORKBOOK_SHEETS, WorkbookConversion
from ledgerlens.operators.royalties.accrual import AMOUNTS
from ledgerlens.operators.royalties.reports import ACCOUNT_MONTH_KEY, accrual_totals
from ledgerlens.operators.royalties.sales import read_csv_feeds
from ledgerlens.operators.sheets import RECOUPABLE_SHEET, SALES_SHEETS, WorkbookDelivery
from ledgerlens.plans.books import Books
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.session import run_concurrently
from ledgerlens.sources.batch_tables import AppendTable
from ledgerlens.sources.editions import publish_all
from ledgerlens.sources.feeds import SALE_COLUMNS, FeedLocation
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.schemas import BOOK_FILES
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.workbooks import load_workbook_files


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
    sheet: str | None = None,
    first_sheet: bool = False,
) -> DataFrame:
    """Return each cell value with its column header, from all sheets, the named ``sheet`` or the first sheet.

    Unreadable files are listed in ``unreadable_files`` and do not fail the job.
    """
    delivery = WorkbookDelivery(
        load_workbook_files(spark, data_dir, workbook_dir), wanted=None
    )
    unreadable_files = (
        delivery.quarantine()
        .where("error IS NOT NULL")
        .select("file_id", "file_name", "error")
    )
    Outputs(spark, out_dir).write("unreadable_files", unreadable_files)
    return delivery.cell_values(0 if first_sheet else sheet)


def workbook_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Validate sheets and headers and detect resent workbooks. Invalid files go to ``quarantined_files``."""
    delivery = WorkbookDelivery(
        load_workbook_files(spark, data_dir, workbook_dir), wanted=()
    )
    Outputs(spark, out_dir).write("quarantined_files", delivery.quarantine())
    return delivery.validation()


def workbook_sales_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Append sales from workbooks not yet imported to ``imported_sales`` and return the full table.

    Each run's append is atomic, so rerunning after an interruption never loads a file twice.
    Files that fail validation go to ``quarantined_files``.
    """
    outputs = Outputs(spark, out_dir)
    table = AppendTable(
        spark,
        outputs.path("imported_sales"),
        f"file_id BIGINT, row_no INT, {SALE_COLUMNS}",
    )
    files = load_workbook_files(spark, data_dir, workbook_dir).where(
        "file_kind != 'lookup'"
    )
    if committed_batches := table.batches():
        files = files.join(
            table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
    delivery = WorkbookDelivery(files, SALES_SHEETS.values())
    run_concurrently(
        spark,
        partial(outputs.write, "quarantined_files", delivery.quarantine()),
        lambda: table.write(max(committed_batches, default=0) + 1, delivery.sales()),
    )
    return table.read()


def workbook_cost_import(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Write the costs from all valid lookup workbooks. Unparseable amounts go to ``unread_amounts``."""
    files = load_workbook_files(spark, data_dir, workbook_dir).where(
        "file_kind = 'lookup'"
    )
    costs = WorkbookDelivery(files, [RECOUPABLE_SHEET]).costs()
    written = Outputs(spark, out_dir).write_all(
        imported_costs=costs.rows, unread_amounts=costs.rejects
    )
    return written["imported_costs"]


def workbook_accrual_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Write royalties per account and month from sales workbooks and the lookup tables in ``data_dir``.

    Files that fail validation go to ``quarantined_files``.
    """
    files = load_workbook_files(spark, data_dir, workbook_dir).where(
        "file_kind != 'lookup'"
    )
    delivery = WorkbookDelivery(files, SALES_SHEETS.values())
    books = Books(spark, data_dir, policy).with_sales(materialize(delivery.sales()))
    books = books.where(is_in("feed", policy.feeds))
    written = Outputs(spark, out_dir).write_all(
        workbook_accrual=accrual_totals(
            books.accrual, ACCOUNT_MONTH_KEY, ["units", *AMOUNTS]
        ),
        quarantined_files=delivery.quarantine(),
    )
    return written["workbook_accrual"]


def convert_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Convert an Excel-only dataset into a directory of the ten input tables that the other jobs read.

    Files come from ``book_files`` or ``workbook_dir`` and are of kind 'apple', 'cable', 'google', 'lookup'
    (sheets Titles, Regions, Currency, Recoupable and Regime) or 'market' (sheets Cities and Stores). All ten tables
    are overwritten in one transaction, even with empty results, so a close never joins new sales to stale rates.
    Files that fail validation go to ``quarantined_files``, and values that cannot be cast to their column type go
    to ``unread_cells``. Returns control totals per table, file and column.
    """
    conversion = WorkbookConversion(
        load_workbook_files(spark, data_dir, workbook_dir, BOOK_FILES)
    )
    written = publish_all(
        spark,
        out_dir,
        conversion_totals=conversion.control_totals(),
        unread_cells=conversion.unread_cells(),
        quarantined_files=conversion.delivery.quarantine(),
        **{
            f"{sheet.schema.name}.parquet": conversion.table(sheet)
            for sheet in WORKBOOK_SHEETS
        },
    )
    return written["conversion_totals"]


def csv_feed_import(
    spark: SparkSession, data_dir: str, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return conformed sales with their remarks, read from CSV files in subdirectories named after the feeds."""
    return read_csv_feeds(
        spark,
        [FeedLocation(feed, f"{data_dir}/{feed}") for feed in policy.feeds],
        "remark",
    )
