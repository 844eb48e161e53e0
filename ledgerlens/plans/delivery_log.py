"""Feed file state for incremental jobs, so that each run processes only new data.

Change detection has three stages, each applied to fewer files than the last:

1. Files with an unchanged path, size and modification time are skipped. ``file_contents`` caches their summaries.
2. Other files are read, and their row count and checksum per delivery are compared with applied ``deliveries``.
3. Only if a delivery has both added and removed files are individual sales compared, using ``sale_fingerprints``.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerlens.functions.expressions import exprs, is_in, sum_columns
from ledgerlens.operators.royalties.accrual import join_lookup_sheet
from ledgerlens.operators.royalties.deliveries import (
    DELIVERY_FILE_KEY,
    find_changed_delivery_files,
    summarize_delivery_files,
    compute_fingerprints,
    find_new_delivery_files,
)
from ledgerlens.plans.books import Books
from ledgerlens.sources.batch_tables import AppendTable
from ledgerlens.sources.files import (
    FILE_STAMP_EXPR,
    file_stamp_filter,
    list_file_stamps,
)
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import materialize

_FILE_COLUMNS = "feed STRING, received_at TIMESTAMP_NTZ, file_name STRING"
_FILE_SUMMARY_COLUMNS = f"{_FILE_COLUMNS}, n_rows BIGINT, checksum DECIMAL(38, 0)"


class PendingDeliveries(NamedTuple):
    """Summaries of delivery files not yet applied, their sales, and the years in which they were received."""

    shares: DataFrame
    sales: DataFrame
    years: list[int]


class DeliveryLog:
    """Tracks deliveries in three state tables in a job's output directory. Not safe for concurrent runs."""

    def __init__(self, books: Books, outputs: Outputs):
        self.books, spark = books, outputs.spark
        self._contents = AppendTable(
            spark,
            outputs.path("file_contents"),
            f"{_FILE_SUMMARY_COLUMNS}, file_stamp BIGINT",
        )
        self._shares = AppendTable(
            spark,
            outputs.path("deliveries"),
            f"{_FILE_SUMMARY_COLUMNS}, merged_as BIGINT",
        )
        self._sales = AppendTable(
            spark,
            outputs.path("sale_fingerprints"),
            f"{_FILE_COLUMNS}, fingerprint BIGINT, merged_as BIGINT",
        )

    def pending(self, applied_batches: Sequence[int]) -> PendingDeliveries:
        """Return the feed data not covered by ``applied_batches``. Raise if an applied delivery was modified."""
        is_applied = is_in("merged_as", applied_batches)
        file_summaries = self._present_contents()
        current_files = file_summaries.groupBy(*DELIVERY_FILE_KEY).agg(
            *exprs(*sum_columns("n_rows", "checksum"))
        )
        changed_files = materialize(
            find_changed_delivery_files(
                current_files, self._shares.read().where(is_applied)
            )
        )
        files_to_read = materialize(
            file_summaries.join(changed_files, list(DELIVERY_FILE_KEY), "left_semi")
        )
        (min_received_at,) = files_to_read.selectExpr("min(received_at)").first()
        # Pushing down the timestamp predicate also skips older row groups in the feed files and fingerprints.
        is_recent = (
            f"received_at >= TIMESTAMP_NTZ '{min_received_at}'"
            if min_received_at
            else "false"
        )
        sales = self._rows_of(files_to_read).where(is_recent)
        applied_fingerprints = (
            self._sales.read().where(f"{is_applied} AND {is_recent}").drop("merged_as")
        )
        new_files = materialize(
            find_new_delivery_files(
                changed_files, compute_fingerprints(sales), applied_fingerprints
            )
        )
        first_conflict_expr = "min(IF(unclear, file_name, NULL))"
        years, conflicting_file = new_files.selectExpr(
            "collect_set(year(received_at))", first_conflict_expr
        ).first()
        if conflicting_file:
            raise ValueError(
                f"{conflicting_file} changes a delivery that is merged already; start afresh in a new folder"
            )
        return PendingDeliveries(
            new_files,
            join_lookup_sheet(sales, new_files, DELIVERY_FILE_KEY, "left_semi"),
            sorted(years),
        )

    def runs(self) -> int:
        """Return the number of recorded runs."""
        return len(self._shares.batches())

    def record(self, pending: PendingDeliveries, batch: str) -> None:
        """Log each delivery file with its ``batch``, a SQL expression. It counts as applied once that batch is."""
        run_id = self.runs()
        self._shares.write(
            run_id, pending.shares.selectExpr("*", f"{batch} AS merged_as")
        )
        self._sales.write(
            run_id,
            compute_fingerprints(pending.sales).selectExpr(
                "*", f"{batch} AS merged_as"
            ),
        )

    def _present_contents(self) -> DataFrame:
        """Return per-delivery summaries of the current feed files, reading only new or modified files.

        Files that yield no rows are not recorded, so a file added or modified mid-run is picked up by the next run.
        """
        tables = self.books.tables
        feeds = self.books.feeds
        listings = (
            list_file_stamps(tables.spark, tables.path(f.schema)).withColumn(
                "feed", lit(f.name)
            )
            for f in feeds
        )
        files = materialize(reduce(DataFrame.union, listings))
        unread_files = materialize(
            files.join(self._contents.read(), "file_stamp", "left_anti")
        )
        sample_files = unread_files.groupBy("feed").agg(F.max("path")).collect()
        for feed in feeds:
            tables.read(
                feed.schema,
                checked_files=[
                    path for name, path in sample_files if name == feed.name
                ],
            )
        if sample_files:
            fingerprints = compute_fingerprints(
                self._rows_of(unread_files), "file_stamp"
            )
            self._contents.write(
                len(self._contents.batches()),
                summarize_delivery_files(fingerprints, "file_stamp"),
            )
        return self._contents.read().join(files, "file_stamp", "left_semi")

    def _rows_of(self, files: DataFrame) -> DataFrame:
        sales = self.books.feed_rows(
            "received_at", "_metadata.file_name", f"{FILE_STAMP_EXPR} AS file_stamp"
        )
        return sales.where(file_stamp_filter(files, "file_stamp"))
