"""Persist suffix array levels to shared storage for incremental runs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.functions.expressions import over_clause
from ledgerlens.sources.outputs import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS
from ledgerlens.sources.storage import glob_paths

# Shard id, serialized level and level number.
LEVEL_SCHEMA = "address long, parcel binary, level int"


class IndexLayout(NamedTuple):
    """Settings that all runs on an index must share so that identical windows map to the same shard."""

    length: int
    shards: int
    crowded: bytes


class StoredIndex:
    """Append-only index in which each run adds a directory with the levels it created or merged.

    Concurrent runs are not supported.
    """

    def __init__(self, spark: SparkSession, index_dir: str):
        self.spark = spark
        self.folder = str(index_dir).rstrip("/")
        markers = sorted(
            glob_paths(spark, f"{self.folder}/run-*/layout/{SUCCESS_MARKER}")
        )
        self.runs = [marker.rsplit("/", 2)[0] for marker in markers]

    def layout(self) -> IndexLayout | None:
        return (
            IndexLayout(*self.spark.read.parquet(f"{self.runs[0]}/layout").first())
            if self.runs
            else None
        )

    def levels(self) -> DataFrame:
        """Read the current levels. Within a shard, a new level supersedes older levels of equal or higher number."""
        stored = self.spark.read.schema(f"{LEVEL_SCHEMA}, run int").parquet(
            *(f"{run}/levels" for run in self.runs)
        )
        over_later_runs = over_clause(
            ["address"], "run", "RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING"
        )
        current = (
            stored.selectExpr(
                "address",
                "level",
                "run",
                f"min(level) {over_later_runs} AS replaced_from",
            )
            .where("replaced_from IS NULL OR level < replaced_from")
            .drop("replaced_from")
        )
        return stored.join(current, ["address", "level", "run"], "left_semi").drop(
            "run"
        )

    def add(self, layout: IndexLayout, levels: DataFrame) -> None:
        """Append a run to the index. The layout is written last and acts as the commit marker."""
        run_number = len(glob_paths(self.spark, f"{self.folder}/run-*"))
        run_dir = f"{self.folder}/run-{run_number:06}"
        levels.withColumn("run", lit(run_number)).write.parquet(f"{run_dir}/levels")
        layout_df = self.spark.createDataFrame(
            [layout], "length int, shards int, crowded binary"
        )
        layout_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{run_dir}/layout")
