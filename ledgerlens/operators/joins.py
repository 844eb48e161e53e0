"""Skew-resistant joins between a large fact table and a lookup table."""

import logging
import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

from ledgerlens.functions.expressions import collection_literal, is_in
from ledgerlens.operators.sizing import (
    MEGABYTE,
    broadcast_threshold,
    estimated_bytes,
    needs_shuffle,
    scanned_bytes,
    shuffle_partitions,
    task_count,
)

_log = logging.getLogger(__name__)

# Approximate sample size for hot-key detection. Sampling only affects partitioning; all rows are still joined.
_SAMPLE_BYTES = 2 * MEGABYTE
_PROBED_SPLITS = 256
# Maximum lookup size per task for a shuffled hash join, as estimated from file sizes.
_HASHED_BYTES = 16 * MEGABYTE


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: str = "true",
    nulls_match: bool = False,
    spread_by: Sequence[str] = (),
    broadcast_limit: int | None = None,
    sized: bool = False,
) -> DataFrame:
    """Equi-join ``facts`` with ``lookup`` on ``keys``, with ``where`` as an additional join condition.

    A lookup within ``broadcast_limit`` (by default the session's threshold) is broadcast to avoid shuffling
    the facts. A larger one uses a shuffle join, with each hot key salted over as many partitions as its
    share of the facts would fill; only the lookup rows for those keys are replicated. The salt is derived
    from a row's input partition and its ``spread_by`` columns, so it is deterministic across task retries.
    With ``sized``, an inner or left join repartitions large facts so each task can sort its partition in memory.

    Spark cannot push filters down past the salt, so filter the facts first. Skew detection is skipped for facts
    that need a shuffle, as it would run that shuffle twice; materialize a skewed aggregation before joining it.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if broadcast_limit is None:
        broadcast_limit = broadcast_threshold(facts.sparkSession)
    num_partitions = None
    if estimated_bytes(lookup) <= broadcast_limit:
        lookup = broadcast(lookup)
    elif not needs_shuffle(facts):
        # Spark would push a semi or anti join below the repartition, so only its result would be repartitioned.
        if sized and how in ("inner", "left"):
            num_partitions = _choose_join_partitions(facts, lookup, keys)
        if skewed_keys := find_skewed_keys(facts, keys, num_partitions):
            _log.info("Salting %d hot values of %s", len(skewed_keys), ", ".join(keys))
            facts, lookup = _add_salt(facts, lookup, keys, skewed_keys, spread_by)
            keys = [*keys, "_salt"]
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        f"{key} {'<=>' if nulls_match else '='} {alias}"
        for key, alias in aliases.items()
    ]
    if num_partitions and nulls_match:
        # Spark rewrites null-safe keys, which would add a second shuffle. Join on the hash, then compare the keys.
        facts = facts.repartition(num_partitions, expr(key_hash(keys)))
        predicates = [
            f"{key_hash(keys)} = {key_hash(list(aliases.values()))}",
            f"least(true, {', '.join(predicates)})",
        ]
    elif num_partitions:
        facts = facts.repartition(num_partitions, *keys)
    condition = " AND ".join([*predicates, f"({where})"])
    joined_df = facts.join(lookup.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop("_salt", *aliases.values())


def _choose_join_partitions(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> int | None:
    """Return the join's partition count, or None to defer to Spark if the facts are small or the keys need a cast."""
    required_partitions = task_count(facts)
    if (
        required_partitions == 1
        or facts.select(*keys).dtypes != lookup.select(*keys).dtypes
    ):
        return None
    return max(required_partitions, shuffle_partitions(facts.sparkSession))


def bucket_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    buckets: int,
    where: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Like :func:`lookup_join`, for facts already bucketed by the first key. The facts are never shuffled.

    A large lookup is shuffled to match the ``buckets``. If it is small per bucket, a hash join also avoids the sort.
    """
    lookup_bytes = estimated_bytes(lookup)
    if lookup_bytes <= broadcast_threshold(facts.sparkSession):
        return lookup_join(facts, lookup, keys, how, where=where)
    aliases = {key: f"_lookup_{key}" for key in keys}
    # Spark partitions on all equi-join keys, so compare the remaining keys with range predicates instead.
    range_predicates = (
        f"{key} BETWEEN {aliases[key]} AND {aliases[key]}" for key in keys[1:]
    )
    condition = " AND ".join(
        [f"{keys[0]} = {aliases[keys[0]]}", *range_predicates, f"({where})"]
    )
    lookup = lookup.withColumnsRenamed(aliases).hint(
        "shuffle_hash" if lookup_bytes <= buckets * _HASHED_BYTES else "merge"
    )
    return facts.join(lookup, expr(condition), how).drop(*aliases.values())


def find_skewed_keys(
    facts: DataFrame, keys: Sequence[str], partitions: int | None = None
) -> dict[int, int]:
    """Map the hash of each key too large for one partition to the number of partitions it would fill.

    ``partitions`` defaults to the shuffle partition count. Only a fixed number of input splits is read,
    so the cost does not grow with the table.
    """
    partitions = partitions or shuffle_partitions(facts.sparkSession)
    bytes_to_scan = min(scanned_bytes(facts), _PROBED_SPLITS * 128 * MEGABYTE)
    sample_df = facts.selectExpr(f"{key_hash(keys)} AS key").sample(
        min(1.0, _SAMPLE_BYTES / max(bytes_to_scan, 1)), 0
    )
    # A hash is never null, so the null key is the rollup's grand total.
    counts = dict(
        _sample_splits(sample_df)
        .rollup("key")
        .count()
        .orderBy(desc("count"))
        .take(partitions + 1)
    )
    total = counts.pop(None, 0)
    partitions_per_key = {
        key: math.ceil(partitions * count / total) for key, count in counts.items()
    }
    return {key: n for key, n in partitions_per_key.items() if n > 1}


def _sample_splits(rows: DataFrame) -> DataFrame:
    """Read a random subset of input splits. DataFrames cannot skip splits, so this uses a JVM-side RDD."""
    spark = rows.sparkSession
    jvm_rdd = rows._jdf.rdd()
    splits = range(jvm_rdd.getNumPartitions())
    sampled_splits = spark._jvm.PythonUtils.toSeq(
        random.Random(0).sample(splits, min(len(splits), _PROBED_SPLITS))
    )
    pruned_rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        jvm_rdd, sampled_splits.toSet()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(pruned_rdd, rows._jdf.schema()), spark
    )


def _add_salt(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    skewed_keys: dict[int, int],
    spread_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    hash_expr = key_hash(keys)
    # Salts hash to arbitrary partitions, so use twice as many as needed to keep a collision from overloading one.
    salt_counts = map_from_arrays(
        collection_literal(list(skewed_keys), "array<bigint>"),
        collection_literal([2 * n for n in skewed_keys.values()], "array<bigint>"),
    )
    num_salts = when(
        expr(is_in(hash_expr, list(skewed_keys))), salt_counts[expr(hash_expr)]
    ).otherwise(1)
    salt_seed = expr(
        f"bigint(spark_partition_id()) + hash({', '.join(spread_by) or 0})"
    )
    return (
        facts.withColumn("_salt", pmod(salt_seed, num_salts)),
        lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )


def key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
