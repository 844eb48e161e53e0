"""Bucketed storage that lets a large table be joined repeatedly on one key without shuffling it.

Spark puts all rows of a key into one bucket, and each bucket is read by one task. Hot keys that would skew a
bucket are therefore stored separately, in unbucketed files that can be split across any number of tasks:

    <path>/hot=false    bucketed rows
    <path>/hot=true     hot-key rows
    <path>/_layout      metadata (key, bucket count, hot-key hashes and schema); written last

Reading the directory as plain Parquet returns all rows.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.functions.expressions import collection_literal, literal, is_in
from ledgerlens.operators.joins import find_skewed_keys, key_hash
from ledgerlens.operators.sizing import (
    MEGABYTE,
    known_input_bytes,
    shuffle_partitions,
    task_count,
)
from ledgerlens.sources.outputs import (
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER,
    SUCCESS_MARKER_OPTIONS,
    Outputs,
)
from ledgerlens.sources.storage import Folder, materialize

_BUCKET_BYTES = 256 * MEGABYTE


@dataclass(frozen=True)
class BucketedTable:
    """A table split into ``bucketed`` and ``hot`` rows. There are fewer ``hot_hashes`` than ``buckets``."""

    key: str
    buckets: int
    hot_hashes: Sequence[int]
    bucketed: DataFrame
    hot: DataFrame

    @classmethod
    def write(
        cls, rows: DataFrame, path: str, key: str, buckets: int | None = None
    ) -> "BucketedTable":
        """Overwrite ``path``. Defaults to one bucket per 256 MB of input, and at least one per shuffle partition."""
        spark = rows.sparkSession
        required_buckets = math.ceil(known_input_bytes(rows) / _BUCKET_BYTES)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = buckets or min(
            max(required_buckets, shuffle_partitions(spark)), max_buckets
        )
        hashes = sorted(find_skewed_keys(rows, [key], buckets))
        is_hot = is_in(key_hash([key]), hashes)
        # Skip the success marker so the directory does not look complete before the layout is written.
        hot_writer = (
            rows.where(is_hot)
            .withColumn("hot", lit(True))
            .write.options(**dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false"))
        )
        hot_writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", "hot"
        )
        with _temporary_table_name(spark) as table_name:
            writer = (
                rows.where(f"NOT ({is_hot})")
                .repartition(buckets, key)
                .write.bucketBy(buckets, key)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=_resolve_bucket_path(spark, path),
            )
        layout = (
            lit(key),
            lit(buckets),
            collection_literal(hashes, "array<bigint>"),
            lit(rows.schema.toNullable().toDDL()),
        )
        layout_df = (
            spark.range(1, numPartitions=1)
            .select(*layout)
            .toDF("key", "buckets", "hot_hashes", "columns")
        )
        layout_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            f"{path}/_layout/settings"
        )
        return cls.open(spark, path)

    @classmethod
    def shuffled(cls, rows: DataFrame, key: str) -> "BucketedTable":
        """Build the same layout for one-off use without writing it. Each bucket is sized to fit in task memory."""
        buckets = max(task_count(rows), shuffle_partitions(rows.sparkSession))
        hashes = sorted(find_skewed_keys(rows, [key], buckets))
        is_hot = is_in(key_hash([key]), hashes)
        return cls(
            key,
            buckets,
            hashes,
            rows.where(f"NOT ({is_hot})").repartition(buckets, key),
            rows.where(is_hot),
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BucketedTable | None":
        """Open the table at ``path``, or return None if no application has completed a write there."""
        if not Folder(spark, f"{path}/_layout/settings/{SUCCESS_MARKER}").exists():
            return None
        key, buckets, hashes, schema_ddl = spark.read.parquet(
            f"{path}/_layout/settings"
        ).first()
        bucketed_df = _read_buckets(
            spark, _resolve_bucket_path(spark, path), schema_ddl, key, buckets
        )
        hot_paths = (
            folder.location for folder in Folder(spark, path).matching("hot=true")
        )
        return cls(
            key,
            buckets,
            hashes,
            bucketed_df,
            spark.read.schema(schema_ddl).parquet(*hot_paths),
        )

    @property
    def rows(self) -> DataFrame:
        return self.bucketed.unionByName(self.hot)

    @property
    def is_hot(self) -> str:
        """SQL predicate that matches the hot keys, usable on any table with the key column."""
        return is_in(key_hash([self.key]), self.hot_hashes)


@dataclass(frozen=True)
class KeyGroups:
    """Rows split into two parts with disjoint ``key`` values. Grouping ``bucketed`` by the key needs no shuffle.

    ``loose`` holds the unbucketed rows: those with hot keys, or all rows if ``buckets`` is not set.
    """

    key: str
    loose: DataFrame
    bucketed: DataFrame | None = None
    buckets: int | None = None

    @property
    def rows(self) -> DataFrame:
        return self.bucketed.unionByName(self.loose) if self.buckets else self.loose

    def per_key(self, transform: Callable[[DataFrame], DataFrame]) -> "KeyGroups":
        """Apply ``transform`` to each part. It must preserve the key and never combine rows with different keys."""
        return replace(
            self,
            loose=transform(self.loose),
            bucketed=transform(self.bucketed) if self.buckets else None,
        )

    def stored(
        self, outputs: Outputs, name: str, sort_by: Sequence[str] = ()
    ) -> "KeyGroups":
        """Overwrite an output with all rows as one plain Parquet directory, and return them with bucketing intact."""
        if not self.buckets:
            return replace(self, loose=outputs.write(name, self.loose))
        spark = outputs.spark
        unbucketed_df = materialize(self.loose)
        path = Folder(spark, outputs.path(name)).full_location
        with _temporary_table_name(spark) as table_name:
            writer = self.bucketed.write.options(
                **COMPRESSION_OPTIONS, **dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
            )
            writer = writer.bucketBy(self.buckets, self.key).sortBy(self.key, *sort_by)
            writer.saveAsTable(table_name, "parquet", "overwrite", path=path)
        # A scan's file listing is fixed when it is opened, so open it before appending the unbucketed rows.
        bucketed_df = _read_buckets(
            spark,
            path,
            self.bucketed.schema.toNullable().toDDL(),
            self.key,
            self.buckets,
        )
        unbucketed_df.write.options(
            **COMPRESSION_OPTIONS, **SUCCESS_MARKER_OPTIONS
        ).parquet(path, "append")
        return replace(self, loose=unbucketed_df, bucketed=bucketed_df)


def _read_buckets(
    spark: SparkSession, location: str, schema_ddl: str, key: str, buckets: int
) -> DataFrame:
    with _temporary_table_name(spark) as table_name:
        storage_clause = (
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION {literal(location)}"
        )
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {storage_clause}"
        )
        return spark.table(table_name)


def _resolve_bucket_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified bucket path, as the catalog resolves relative paths against its warehouse."""
    return Folder(spark, f"{path}/hot=false").full_location


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its files in place.

    Spark supports bucketing only for catalog tables.
    """
    table_name = f"ledgerlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
