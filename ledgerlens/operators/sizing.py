"""Estimate a DataFrame's size from its query plan without executing it."""

import math
import sys

from pyspark.sql import DataFrame, SparkSession

MEGABYTE = 1 << 20

# Target input per task. Sales expand to about 20x their Parquet size when sorted or aggregated in memory.
_TASK_BYTES = 4 * MEGABYTE
# Smaller inputs do not justify the overhead of a task, even if a core is idle.
_MIN_TASK_BYTES = MEGABYTE // 4
# More tasks would make shuffle blocks too small. Past this limit, partitions grow instead and may spill.
_MAX_TASKS = 20_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's output size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's inputs."""
    return sum(_input_sizes(rows))


def known_input_bytes(rows: DataFrame) -> int:
    """Like :func:`scanned_bytes`, but exclude inputs of unknown size, which Spark treats as unbounded."""
    return sum(size for size in _input_sizes(rows) if size < sys.maxsize)


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative where broadcasts are switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def task_count(rows: DataFrame) -> int:
    """Estimate the number of shuffle tasks needed for each partition to fit in memory.

    Spark's own sizing uses compressed shuffle bytes and never exceeds the session's shuffle partition count.
    """
    input_bytes = known_input_bytes(rows)
    min_tasks = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_TASK_BYTES,
    )
    return min(max(math.ceil(input_bytes / _TASK_BYTES), min_tasks, 1), _MAX_TASKS)


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle exchange. Broadcast subtrees are ignored."""

    def contains_shuffle(node) -> bool:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return contains_shuffle(node.initialPlan())
        if name.endswith("Exchange"):
            return name == "Exchange"
        return any(
            contains_shuffle(children.apply(index)) for index in range(children.size())
        )

    return contains_shuffle(rows._jdf.queryExecution().executedPlan())


def _input_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    ]
