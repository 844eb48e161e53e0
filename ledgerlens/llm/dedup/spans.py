"""Remove byte spans, given as ``doc_id``, ``start`` and ``end``, from texts. Spans must not overlap."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, struct, when

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.batches import Batches, Columns, map_batches, split_batches
from ledgerlens.llm.common.documents import DOC_ID, select_texts_with_id
from ledgerlens.llm.common.groups import split_by_bloom_filter


def cut_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans and return ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``.

    Rows with a null id are dropped, duplicate rows are preserved, and null texts are treated as empty.
    A span may split a multi-byte character, so ``kept`` may not be valid UTF-8.
    """
    texts = select_texts_with_id(docs).selectExpr(
        "*", "bigint(octet_length(text)) AS n_bytes"
    )
    cleaned = _cut_texts(texts, spans, b"".join)
    return cleaned.selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept) AS n_removed", "n_spans", "kept"
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from ``text`` and update ``n_chars`` if that column exists.

    Partially covered characters are removed entirely. Rows with a null id and rows emptied by the removal are
    dropped; other rows without spans pass through. Duplicate rows have the same spans removed.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    texts = docs.where("doc_id IS NOT NULL").select(
        *exprs(DOC_ID, "text"), other_columns
    )
    cleaned = _cut_texts(texts, spans, _join_valid_utf8).where(
        "n_spans = 0 OR length(kept) > 0"
    )
    columns = {name: col("rest")[name] for name in docs.columns} | {
        "text": expr("string(kept)")
    }
    if "n_chars" in columns:
        char_count = length(columns["text"]).cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_spans") > 0, char_count).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def _join_valid_utf8(parts: Iterable[bytes]) -> bytes:
    return "".join(part.decode(errors="ignore") for part in parts).encode()


def _cut_texts(
    texts: DataFrame, spans: DataFrame, concat_fn: Callable[[Iterable[bytes]], bytes]
) -> DataFrame:
    """Remove spans from each text, replacing the ``text`` column with ``n_spans`` and ``kept``.

    Slicing runs in Python because SQL's substring would copy the text once per span. A Bloom filter lets texts
    without spans skip both the shuffle and the Python worker.
    """

    def strip_spans(text: bytes | None, bounds: list[int]) -> bytes | None:
        retained_ranges = zip([0, *bounds[1::2]], [*bounds[::2], None])
        return (
            concat_fn(text[start:stop] for start, stop in retained_ranges)
            if bounds
            else text
        )

    def process_batches(batches: Batches) -> Columns:
        for batch in split_batches(batches):
            bounds = [doc_bounds or [] for doc_bounds in batch["bounds"].to_pylist()]
            cleaned = list(
                map(strip_spans, batch["text"].cast("binary").to_pylist(), bounds)
            )
            yield *batch.drop_columns(["text", "bounds"]).columns, [
                len(doc_bounds) // 2 for doc_bounds in bounds
            ], cleaned

    candidates, unmatched = split_by_bloom_filter(
        texts, spans.selectExpr(DOC_ID), ["doc_id"]
    )
    bounds = expr("sort_array(flatten(collect_list(array(start, end)))) AS bounds")
    joined = candidates.join(spans.groupBy("doc_id").agg(bounds), "doc_id", "left")
    schema = (
        f"{joined.drop('text', 'bounds').schema.toDDL()}, n_spans long, kept binary"
    )
    return map_batches(joined, process_batches, schema).union(
        unmatched.selectExpr("* EXCEPT (text)", "0L", "binary(text)")
    )
