"""Skew-resistant DataFrame transformations. None of them uses Python UDFs."""

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, expr

from ledgerlens.functions.expressions import exprs
from ledgerlens.operators.sizing import shuffle_partitions
from ledgerlens.session import changed_settings
from ledgerlens.sources.storage import TempWorkspace

BLOOM_FILTER_WORDS = 1 << 19

_CONF_OVERRIDES = {
    # Shuffle files are no longer needed once a step is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch is held off-heap twice: in the executor and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_LOCK = threading.Lock()
_SESSION_REF_COUNTS: Counter[SparkSession] = Counter()
_CONF_RESTORE_STACKS: dict[SparkSession, ExitStack] = {}


@contextmanager
def working_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each query.

    Session config is shared across threads, so it is restored only when the last context exits.
    """
    with _LOCK:
        if not _SESSION_REF_COUNTS[spark]:
            _CONF_RESTORE_STACKS.setdefault(spark, ExitStack()).enter_context(
                changed_settings(spark, _CONF_OVERRIDES)
            )
        _SESSION_REF_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _SESSION_REF_COUNTS[spark] -= 1
            if not _SESSION_REF_COUNTS[spark]:
                del _SESSION_REF_COUNTS[spark]
                _CONF_RESTORE_STACKS.pop(spark).close()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[TempWorkspace]:
    """Open a :class:`TempWorkspace` with :func:`working_settings` applied."""
    with working_settings(spark), TempWorkspace(spark) as temp_workspace:
        yield temp_workspace


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to every row, each specified as ``name=('sum' or 'min' or 'max', expression)``.

    Unlike a plain window, this avoids sending a whole group to one task: groups are salted by the hash of
    ``spread_by``, and only the partial aggregates are merged. Rows with a null key are dropped.
    ``rows`` is scanned twice.
    """
    salt = f"pmod(xxhash64({spread_by}), {shuffle_partitions(rows.sparkSession)})"
    salted_rows = rows.withColumn("_part", expr(salt))
    salted_keys = [*keys, "_part"]
    partial_aggs = salted_rows.groupBy(*salted_keys).agg(
        *exprs(
            *(
                f"{func}({expression}) AS {name}"
                for name, (func, expression) in aggs.items()
            )
        )
    )
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    group_aggs = partial_aggs.selectExpr(
        *salted_keys,
        *(f"{func}({name}) {window} AS {name}" for name, (func, _) in aggs.items()),
    )
    return salted_rows.join(group_aggs, salted_keys).drop("_part")


def apply_bloom_filter(
    rows: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Keep rows whose ``keys`` occur in ``build_df``, plus false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of at most ``num_words`` 64-bit words, regardless of cardinality.
    The false positive rate rises as the filter fills up.
    """
    return rows.join(*_build_bloom_filter(build_df, keys, num_words), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that pass :func:`apply_bloom_filter` and the rest, without shuffling them.

    ``build_df`` must already be materialized.
    """
    bloom = _build_bloom_filter(build_df, keys, BLOOM_FILTER_WORDS)
    return rows.join(*bloom, "left_semi"), rows.join(*bloom, "left_anti")


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows for model fitting, selected and ordered by the hash of ``key``.

    Rows are pre-filtered within each partition, so the data sent to a single task does not grow with the input.
    """
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    uniform_hash = expr(
        f"shiftrightunsigned(xxhash64('sample', {key}), 11) / {float(1 << 53)}D"
    )
    return rows.where(uniform_hash < fraction).orderBy(uniform_hash).limit(max_rows)


def _build_bloom_filter(
    build_df: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, Column]:
    """Return the filter as a broadcast table of at most ``num_words`` rows, and the join condition to probe it."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 12), {num_words})")
    mask = expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63))"
    )
    bloom = build_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return broadcast(bloom), (word_index == bloom["_word"]) & (
        mask.bitwiseAND(bitwise_not(bloom["_bits"])) == 0
    )
