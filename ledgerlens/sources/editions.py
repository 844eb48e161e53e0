"""Transactional, all-or-nothing publishing of reports.

Reports are staged under ``_editions``, which readers of the output folder ignore. A single rename marks the
transaction as ready, and two more per report move it into place. A failed run therefore changes nothing, and a run
killed during those final renames is completed by the next run or by :func:`finish_publishing`. Until then some
reports are missing, but old and new versions are never mixed.

Published data is never deleted: replaced reports are archived in ``_editions/<time>/replaced`` as an audit trail.
Renames are instant on HDFS and mounted file systems; object stores copy the files instead.
"""

import logging
import threading
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.outputs import SUCCESS_MARKER, Outputs
from ledgerlens.sources.storage import Folder

_log = logging.getLogger(__name__)

_EDITIONS = "_editions"
# Jobs in one application may share a folder. Separate applications must not use it concurrently.
_PUBLISH_LOCK = threading.Lock()


class OutputTransaction(Outputs):
    """Context manager that stages outputs and publishes them if the block exits without an error.

    DataFrames returned by ``write`` are valid only inside the block. Afterwards, use :meth:`published`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
    ):
        super().__init__(spark, folder, file_format)
        self._root = Folder(spark, self.folder)
        self._own = (
            self._root
            / _EDITIONS
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        )
        self._readers: dict[str, Callable[[str], DataFrame]] = {}

    def __enter__(self) -> Self:
        finish_publishing(self.spark, self.folder)
        (self._own / "draft").make()
        return self

    def __exit__(self, error: type | None, *exc_details) -> None:
        try:
            if error is None:
                self._publish()
        finally:
            (self._own / "draft").remove()
            for directory in (self._own / "ready", self._own / "replaced", self._own):
                if not directory.names():
                    directory.remove()

    def path(self, name: str) -> str:
        return (self._own / "draft" / name).location

    def published(self, name: str) -> DataFrame:
        """Read a report written by this transaction from its published location."""
        return self._readers[name](super().path(name))

    def _read_back(self, name: str, reader: Callable[[str], DataFrame]) -> DataFrame:
        self._readers[name] = reader
        return super()._read_back(name, reader)

    def _publish(self) -> None:
        """Commit the staged reports, rolling back if a rename fails. A failed rollback leaves the transaction ready."""
        staging_dir = self._own / "draft"
        ready_dir = self._own / "ready"
        with _PUBLISH_LOCK:
            staging_dir.move_to(ready_dir)
            completed_renames = [(staging_dir, ready_dir)]
            try:
                for source, target in _get_pending_renames(self._root, self._own):
                    source.move_to(target)
                    completed_renames.append((source, target))
            except Exception:
                for source, target in reversed(completed_renames):
                    target.move_to(source)
                raise
        _log.info("Published %s in %s", ", ".join(sorted(self._readers)), self.folder)


def publish(
    spark: SparkSession, folder: str | None, name: str, df: DataFrame
) -> DataFrame:
    """Replace one report in a transaction and return the published result."""
    with OutputTransaction(spark, folder) as txn:
        txn.write(name, df)
    return txn.published(name)


def publish_all(
    spark: SparkSession, folder: str | None, /, **reports: DataFrame
) -> dict[str, DataFrame]:
    """Write independent reports concurrently, publish them in one transaction, and return them."""
    with OutputTransaction(spark, folder) as txn:
        txn.write_all(**reports)
    return {name: txn.published(name) for name in reports}


def publish_partitions(table_path: str, df: DataFrame, partition_by: str) -> DataFrame:
    """Overwrite the partitions present in ``df`` in one transaction and return the full table.

    Spark's dynamic overwrite deletes partitions one by one, and a partially overwritten table still looks complete.
    """
    with OutputTransaction(df.sparkSession, table_path) as txn:
        # Write to the staging root so that each partition is published as a separate report.
        txn.write("", df, [partition_by])
    return txn.published("")


def finish_publishing(spark: SparkSession, folder: str) -> None:
    """Complete any transactions that an interrupted run had marked as ready."""
    root = Folder(spark, str(folder))
    with _PUBLISH_LOCK:
        for ready_dir in (root / _EDITIONS).matching("*/ready"):
            for source, target in _get_pending_renames(root, ready_dir.parent):
                _log.warning(
                    "Finishing a stopped run: %s becomes %s",
                    source.location,
                    target.location,
                )
                source.move_to(target)


def _get_pending_renames(root: Folder, txn_dir: Folder) -> list[tuple[Folder, Folder]]:
    """Return the (source, target) renames still needed to publish a transaction.

    All old outputs are archived before new ones are moved in. A success marker is archived first and published last.
    """
    names = sorted((txn_dir / "ready").names(), key=lambda name: name != SUCCESS_MARKER)
    archive_renames = [
        (root / name, txn_dir / "replaced" / name)
        for name in names
        if (root / name).exists()
    ]
    return archive_renames + [
        (txn_dir / "ready" / name, root / name) for name in reversed(names)
    ]
