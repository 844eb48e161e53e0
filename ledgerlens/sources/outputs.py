"""Output folder management for a job's reports and staged tables."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_concurrently
from ledgerlens.sources import csv_files
from ledgerlens.sources.storage import Folder, new_scratch_path

_log = logging.getLogger(__name__)

# Spark writes this file once all tasks of a write have committed, if the option below is enabled.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Snappy, the default codec, compresses the padding in wide decimals poorly.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Format -> (write options, read options).
_FORMATS = {
    "parquet": (COMPRESSION_OPTIONS, {}),
    "csv": (csv_files.WRITE_OPTIONS, csv_files.READ_OPTIONS),
}


class Outputs:
    """Named outputs in one folder. Without a folder, they go to a scratch path that lasts as long as the application.

    Outputs are overwritten in place, which suits large tables that can be recomputed. For reports that must survive
    a failed run, use :class:`~ledgerlens.sources.editions.OutputTransaction`.

    Unless ``compression`` is set, Parquet is compressed with Zstandard and CSV is uncompressed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        if file_format not in _FORMATS:
            raise ValueError(
                f"file_format must be one of {', '.join(_FORMATS)}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)
        self.file_format = file_format
        self._packing = {"compression": compression} if compression else {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the output has a success marker from a completed write."""
        return Folder(self.spark, f"{self.path(name)}/{SUCCESS_MARKER}").exists()

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        file_format: str | None = None,
    ) -> DataFrame:
        """Overwrite an output and return a DataFrame that reads it back.

        A partitioned output is rebalanced first: small partitions get one file each, and skewed partitions
        are split across tasks. ``sort_by`` sorts within each file to enable data skipping.
        """
        file_format = file_format or self.file_format
        write_options, read_options = _FORMATS[file_format]
        output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
        if file_format == "csv" and len(rows.columns) - len(partition_by) == 1:
            # A null in a single-column file would be an empty line, which CSV readers and writers skip.
            output_df = output_df.selectExpr("*", "string(NULL) AS _")
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
        writer = output_df.write.options(
            partitionOverwriteMode="static",
            **SUCCESS_MARKER_OPTIONS,
            **write_options | self._packing,
        )
        writer.save(
            self.path(name), file_format, "overwrite", list(partition_by) or None
        )
        _log.info("Wrote %s", self.path(name))

        def read_output(path: str) -> DataFrame:
            written_df = self.spark.read.load(
                path, file_format, output_df.schema, **read_options
            )
            return written_df if output_df is rows else written_df.select(*rows.columns)

        return self._read_back(name, read_output)

    def write_all(self, **outputs: DataFrame) -> dict[str, DataFrame]:
        """Write independent outputs concurrently."""
        write_actions = (partial(self.write, name, df) for name, df in outputs.items())
        return dict(zip(outputs, run_concurrently(self.spark, *write_actions)))

    def stage(
        self, name: str, load: Callable[[], DataFrame], reuse: bool = False
    ) -> DataFrame:
        """Stage the result of ``load()`` as Parquet. With ``reuse``, return any existing copy, even if stale."""
        if reuse and self.has(name):
            _log.info("Reusing %s", self.path(name))
            return self.spark.read.parquet(self.path(name))
        return Outputs(self.spark, self.folder).write(name, load())

    def fixed_setting(self, name: str, value: int) -> int:
        """Return a setting that the folder layout depends on. The first run persists ``value``; later runs reuse it."""
        return self.stage(
            name,
            lambda: self.spark.range(value, value + 1, numPartitions=1),
            reuse=True,
        ).first()[0]

    def _read_back(self, name: str, reader: Callable[[str], DataFrame]) -> DataFrame:
        return reader(self.path(name))
