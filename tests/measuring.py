"""Test helpers for capturing Spark execution metrics and reading job output files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    bytes_read: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_to_driver: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Aggregate metrics for all Spark jobs started in the block. The totals are populated on exit."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark may already have evicted skipped stages from its status store.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.bytes_read += stage_metrics.inputBytes()
        metrics.rows_read += stage_metrics.inputRecords()
        metrics.rows_shuffled += stage_metrics.shuffleWriteRecords()
        metrics.bytes_to_driver += stage_metrics.resultSize()


def read_file_contents(base_dir: Path, *subdirs: str) -> dict[Path, bytes]:
    """Return the contents of every file under the given subdirectories, keyed by relative path."""
    files = (
        file
        for subdir in subdirs
        for file in (base_dir / subdir).rglob("*")
        if file.is_file()
    )
    return {file.relative_to(base_dir): file.read_bytes() for file in files}
