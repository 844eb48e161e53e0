"""Steps shared by all close jobs: staging sales and writing the six reports with their control totals."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from ledgerlens.operators.buckets import BucketedTable, KeyGroups
from ledgerlens.operators.royalties import catalogue_audits, reports
from ledgerlens.operators.royalties.ledger import with_payouts
from ledgerlens.plans.books import Books
from ledgerlens.policy import RoyaltyPolicy
from ledgerlens.session import run_concurrently
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import materialize

# Maps each close report to the column summed for its control total.
CONTROL_COLUMNS = {
    "accrual_summary": "royalty",
    "royalty_balance": "payment_owed",
    "recoupable_report": "recoupable",
    "title_running_totals": "net_revenue",
    "sales_without_metadata": None,
    "titles_without_sales": None,
}

_STAGING_TABLE = "conformed_sales"


def stage_sales(
    books: Books,
    load: Callable[[], DataFrame],
    outputs: Outputs,
    reuse: bool,
    by_film: bool,
) -> Books:
    """Return ``Books`` backed by a staged copy of ``load()``. ``reuse`` accepts an existing copy, bucketed or not."""
    path = outputs.path(_STAGING_TABLE)
    if reuse and (bucketed := BucketedTable.open(outputs.spark, path)):
        return books.with_sales(bucketed)
    if by_film and not (reuse and outputs.has(_STAGING_TABLE)):
        return books.with_sales(BucketedTable.write(load(), path, "vendor_id"))
    return books.with_sales(outputs.stage(_STAGING_TABLE, load, reuse))


class CloseWriter:
    """Writes the reports for one close. Steps may run in any order or concurrently, but ``finish`` must run last."""

    def __init__(self, outputs: Outputs, policy: RoyaltyPolicy):
        self._outputs, self._policy = outputs, policy
        self._totals = reports.ControlTotals(CONTROL_COLUMNS)
        self._written: dict[str, DataFrame] = {}

    def audit_sales(self, sales: DataFrame, catalogue: DataFrame) -> None:
        sales_counts = materialize(catalogue_audits.count_sales_by_film(sales))
        self._write(
            sales_without_metadata=catalogue_audits.sales_without_metadata(
                sales_counts, catalogue
            ),
            titles_without_sales=catalogue_audits.titles_without_sales(
                catalogue, sales_counts
            ),
        )

    def report_accrual(self, accrual: KeyGroups) -> None:
        monthly_subtotals = reports.compute_title_subtotals(
            accrual, ["title", "sale_month"], ["units", "net_revenue"]
        )
        self._write(
            accrual_summary=accrual.per_key(reports.accrual_summary).rows,
            title_running_totals=reports.title_running_totals(monthly_subtotals),
        )

    def report_costs(self, costs: DataFrame) -> None:
        self._write(recoupable_report=reports.recoupable_report(costs))

    def report_balance(self, ledger: DataFrame, fx_rates: DataFrame) -> None:
        self._write(
            royalty_balance=with_payouts(
                ledger, fx_rates, self._policy.payout_currencies
            )
        )

    def attach(self, **tables: DataFrame) -> None:
        """Write supporting tables as Parquet, regardless of the report format."""
        write_tasks = (
            partial(self._outputs.write, name, df, file_format="parquet")
            for name, df in tables.items()
        )
        run_concurrently(self._outputs.spark, *write_tasks)

    def finish(self) -> None:
        """Write ``control_totals`` without rescanning the reports."""
        self.attach(
            control_totals=self._totals.table(self._outputs.spark, self._written)
        )

    def _write(self, **reports_by_name: DataFrame) -> None:
        tracked_reports = {
            name: self._totals.counting(name, report)
            for name, report in reports_by_name.items()
        }
        self._written.update(self._outputs.write_all(**tracked_reports))
