"""Exact deduplication by progressive refinement, using only DataFrame operations.

Texts are grouped by length, then by prefix hash, then by full content hash, and only groups with multiple members
advance to the next stage. The first two stages use a narrow table built in one scan. Each stage passes its
candidate groups to the next through a fixed-size Bloom filter, so the text itself is never shuffled. Bloom filter
false positives end up in singleton groups.
"""

from pyspark.sql import DataFrame

from ledgerlens.llm.common.documents import select_texts_with_id
from ledgerlens.llm.common.groups import (
    BLOOM_FILTER_WORDS,
    apply_bloom_filter,
    with_group_aggregates,
    workspace,
)
from ledgerlens.sources.storage import TempWorkspace, materialize


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "max",
    prefix_chars: int = 128,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are duplicates if they are byte-identical. Each group keeps the document with the largest id,
    or the smallest with ``keep='min'``. Null texts are treated as empty, and long texts are not truncated.
    Rows with a null id are dropped, and duplicate rows count once.
    """
    if keep not in ("min", "max"):
        raise ValueError(f"keep must be 'min' or 'max', not {keep!r}")
    texts = select_texts_with_id(docs)
    with workspace(docs.sparkSession) as work:
        candidates = find_duplicate_candidates(texts, work, prefix_chars, sieve_words)
        digests = work.store(
            candidates.selectExpr(
                "doc_id", "unhex(sha2(text, 256)) AS digest"
            ).distinct()
        )
        groups = with_group_aggregates(
            digests,
            ["digest"],
            "doc_id",
            keep_id=(keep, "doc_id"),
            group_size=("sum", "1"),
        )
        duplicates = materialize(groups.where("group_size > 1").drop("digest"))
    return (
        texts.select("doc_id")
        .distinct()
        .join(duplicates, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
        )
        .selectExpr("*", "doc_id = keep_id AS kept")
    )


def find_duplicate_candidates(
    texts: DataFrame, work: TempWorkspace, prefix_chars: int, sieve_words: int
) -> DataFrame:
    """Return the texts that may be duplicates based on their length and prefix hash."""
    with_signatures = texts.selectExpr(
        "*",
        "octet_length(text) AS length",
        f"xxhash64(left(text, {prefix_chars})) AS prefix",
    )
    signatures = work.store(with_signatures.select("length", "prefix"))
    shared_lengths = work.store(signatures.groupBy("length").count().where("count > 1"))
    length_candidates = apply_bloom_filter(
        signatures, shared_lengths, ["length"], sieve_words
    )
    shared_prefixes = work.store(
        length_candidates.groupBy("length", "prefix").count().where("count > 1")
    )
    return apply_bloom_filter(
        with_signatures, shared_prefixes, ["length", "prefix"], sieve_words
    )
