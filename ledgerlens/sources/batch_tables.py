"""Parquet tables with exactly-once batch writes, for incremental and streaming jobs.

Each batch is written to its own directory and is committed once Spark writes the success marker, so the
directories also serve as the commit log. Writes are atomic and idempotent: an interrupted job commits all
of a batch or none of it, and a replayed batch is skipped. Only one job may write to a table at a time.
"""

import logging
import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.functions.expressions import exprs, over_clause, is_in
from ledgerlens.sources.outputs import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTIONS,
)
from ledgerlens.sources.storage import glob_paths

_log = logging.getLogger(__name__)


def month_partition_expr(month_col: str) -> str:
    return f"coalesce(year({month_col}) * 100 + month({month_col}), 0)"


def hash_partition_expr(keys: Sequence[str], num_partitions: int) -> str:
    return f"pmod(xxhash64({', '.join(keys)}), {num_partitions})"


class _Commit(NamedTuple):
    version: int
    batch: int


class _PartitionVersion(NamedTuple):
    """One batch's output for one partition. ``whole`` marks a full snapshot that supersedes older versions."""

    version: int
    batch: int
    whole: int
    part: int


class AppendTable:
    """An append-only table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs, oldest first."""
        return [commit.batch for commit in self._commits()]

    def read(self) -> DataFrame:
        return self._scan(self._commits()).drop("version")

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        commits = self._commits()
        if any(commit.batch == batch for commit in commits):
            _log.info("Batch %d is already in %s", batch, self.path)
            return
        commit = _Commit(commits[-1].version + 1 if commits else 0, batch)
        self._writer(rows).options(
            **SUCCESS_MARKER_OPTIONS, **COMPRESSION_OPTIONS
        ).mode("overwrite").parquet(self._folder(commit))
        _log.info("Applied batch %d to %s", batch, self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.schema.names).write

    def _commits(self) -> list[_Commit]:
        return sorted(
            _Commit(*values)
            for values in self._listed(f"version=*/batch=*/{SUCCESS_MARKER}")
        )

    def _listed(self, pattern: str) -> list[list[int]]:
        """Parse the integer values from the ``key=value`` directory names of each matching path."""
        paths = glob_paths(self.spark, f"{self.path}/{pattern}")
        return [
            [
                int(value)
                for value in re.findall(r"=(-?\d+)", path)[-pattern.count("=") :]
            ]
            for path in paths
        ]

    def _folder(self, path_spec: _Commit | _PartitionVersion) -> str:
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in path_spec._asdict().items()),
            ]
        )

    def _scan(self, path_specs: Sequence[_Commit | _PartitionVersion]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "long")
        reader = self.spark.read.schema(schema)
        if path_specs:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, path_specs)).select(*schema.names)


class UpsertTable(AppendTable):
    """A merge-on-read table that upserts rows by key. Key comparison is null-safe.

    ``part`` is an integer partition expression over the key columns, such as a month or a hash. A batch reads
    only the affected partitions and writes only the changed rows; readers take the latest row per key. A
    partition changed by ``compact_every`` batches is compacted on its next write. The cost of a batch therefore
    scales with the affected partitions, not with the size of the table.

    Writes shuffle by partition to avoid small files, unless the input is ``clustered`` (few partitions per task).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        part: str = "0",
        compact_every: int = 16,
        clustered: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.part = part
        self.compact_every = compact_every
        self.clustered = clustered

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join with ``matching``.

        ``matching`` holds key columns and must include those used by the partition expression.
        """
        versions = self._layers(None if matching is None else self.parts_of(matching))
        versioned_df = self._versions(versions, matching)
        one_version_per_partition = len({entry.part for entry in versions}) == len(
            versions
        )
        return (
            versioned_df.drop("version")
            if one_version_per_partition
            else self._newest(versioned_df)
        )

    def merge(self, batch: int, rows: DataFrame, *agg_exprs: str) -> None:
        """Upsert one row per key, combining it with any existing row using ``agg_exprs``."""
        existing_df = self._versions(
            self._layers(self.parts_of(rows)), rows.select(*self.keys)
        )
        # Ranking new and existing rows together lets deduplication and aggregation share one shuffle.
        latest_two_df = self._newest(
            existing_df.unionByName(rows, allowMissingColumns=True), count=2
        )
        self.write(batch, latest_two_df.groupBy(*self.keys).agg(*exprs(*agg_exprs)))

    def parts_of(self, rows: DataFrame) -> set[int]:
        if self.part.isdigit():
            return {int(self.part)}
        return {part for (part,) in rows.selectExpr(self.part).distinct().collect()}

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        version_counts = Counter(entry.part for entry in self._layers())
        to_compact = {
            part
            for part, num_versions in version_counts.items()
            if num_versions >= self.compact_every
        }
        if to_compact := to_compact and to_compact & self.parts_of(rows):
            rows = self._newest(
                self._scan(self._layers(to_compact)).unionByName(
                    rows, allowMissingColumns=True
                )
            )
        snapshot_flag_expr = f"int({is_in(self.part, sorted(to_compact))}) AS whole"
        output_df = rows.selectExpr(
            *self.schema.names, snapshot_flag_expr, f"{self.part} AS part"
        )
        if not self.part.isdigit() and (to_compact or not self.clustered):
            output_df = output_df.hint("rebalance", "part")
        return output_df.write.partitionBy("whole", "part").option(
            "partitionOverwriteMode", "static"
        )

    def _layers(
        self, partitions: Collection[int] | None = None
    ) -> list[_PartitionVersion]:
        """List the committed versions needed to read the current rows of the given partitions (default: all)."""
        commits = set(self._commits())
        part_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, partitions))}}}"
        )
        candidates = (
            _PartitionVersion(*values)
            for values in self._listed(f"version=*/batch=*/whole=*/part={part_glob}")
        )
        committed = sorted(entry for entry in candidates if entry[:2] in commits)
        snapshot_versions = {
            entry.part: entry.version for entry in committed if entry.whole
        }
        return [
            entry
            for entry in committed
            if entry.version >= snapshot_versions.get(entry.part, 0)
        ]

    def _versions(
        self, versions: list[_PartitionVersion], keys_df: DataFrame | None
    ) -> DataFrame:
        rows = self._scan(versions)
        if keys_df is None or not versions:
            return rows
        join_condition = " AND ".join(
            f"stored.{key} <=> wanted.{key}" for key in keys_df.columns
        )
        return rows.alias("stored").join(
            keys_df.alias("wanted"), exprs(join_condition), "left_semi"
        )

    def _newest(self, rows: DataFrame, count: int = 1) -> DataFrame:
        """Return the latest ``count`` rows per key. Rows with a null version are not yet written and rank first."""
        rank_expr = (
            f"row_number() {over_clause(self.keys, 'version DESC NULLS FIRST')} AS age"
        )
        return (
            rows.selectExpr("*", rank_expr)
            .where(f"age <= {count}")
            .drop("version", "age")
        )
