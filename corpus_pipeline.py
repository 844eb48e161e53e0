"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, and its output is written to Parquet before the next stage reads it.
All but the last preserve the columns of ``docs``. Every stage drops rows with a null id, and the document
deduplication stages also drop duplicate rows.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from ledgerlens.llm.common.documents import DOC_ID
from ledgerlens.llm.common.groups import split_by_bloom_filter, working_settings
from ledgerlens.llm.dedup.exact import find_exact_duplicates
from ledgerlens.llm.dedup.jaccard import find_jaccard_duplicates
from ledgerlens.llm.dedup.passages import find_repeated_spans
from ledgerlens.llm.dedup.spans import remove_spans
from ledgerlens.llm.filters.language import (
    UNDETERMINED,
    fit_language_classifier,
    identify_languages,
)
from ledgerlens.llm.queries import SEQUENCE_LENGTH, tokenize_with_checksums, read_table
from ledgerlens.llm.tokens.packing import pack_pieces
from ledgerlens.session import build_session
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import TempWorkspace, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The classifier is trained on documents with a ``lang`` label. If there are none, all documents are dropped.
    """
    # Python workers return predictions without the text. The digest distinguishes texts that share an id.
    predictions = identify_languages(
        docs, fit_language_classifier(docs), carry=_text_hash("text")
    )
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    with working_settings(spark):
        rejected = materialize(
            predictions.where(~is_known).selectExpr("doc_id", "carried AS digest")
        )
    candidates, unaffected = split_by_bloom_filter(
        _key_by_doc_id(docs), rejected, ["doc_id"]
    )
    retained = candidates.withColumn("digest", _text_hash("document.text")).join(
        rejected, ["doc_id", "digest"], "left_anti"
    )
    return unaffected.union(retained.drop("digest")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id. Null and empty texts are treated as equal."""
    return _select_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Texts without words are always kept."""
    return _select_kept_documents(
        docs, find_jaccard_duplicates(docs, count_links=False)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a smaller id, and drop documents that become empty.

    ``n_chars`` is updated for modified texts. Other documents pass through unchanged, even if null or empty.
    """
    return remove_spans(docs, find_repeated_spans(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids`` and position.

    A null text produces only the end-of-document token.
    """
    return pack_pieces(
        tokenize_with_checksums(docs.where("doc_id IS NOT NULL")), SEQUENCE_LENGTH
    ).pieces


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, write the result to ``out_dir`` and return it."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (output_name, packing_stage) = STAGES
    with TempWorkspace(spark) as temp_workspace:
        for _, stage in cleaning_stages:
            docs = temp_workspace.store(stage(spark, docs, sf_dir))
        return Outputs(spark, out_dir).write(
            output_name, packing_stage(spark, docs, sf_dir)
        )


def _text_hash(text_col: str) -> Column:
    return expr(f"sha2(coalesce({text_col}, ''), 256)")


def _key_by_doc_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full row as a ``document`` struct, dropping rows with a null id."""
    return docs.where("doc_id IS NOT NULL").select(
        expr(DOC_ID), struct("*").alias("document")
    )


def _select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per retained document.

    Only rejected documents, those with duplicate ids and Bloom filter false positives are shuffled.
    """
    keyed_docs = _key_by_doc_id(docs)
    duplicate_ids = (
        keyed_docs.groupBy("doc_id")
        .count()
        .where("count > 1")
        .selectExpr("doc_id", "true AS kept")
    )
    affected_ids = materialize(
        decisions.where("NOT kept").select("doc_id", "kept").union(duplicate_ids)
    )
    candidates, unaffected = split_by_bloom_filter(keyed_docs, affected_ids, ["doc_id"])
    retained = candidates.join(
        affected_ids.where("NOT kept"), "doc_id", "left_anti"
    ).dropDuplicates(["doc_id"])
    return unaffected.union(retained).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("--input", required=True, help="folder with documents.parquet")
    parser.add_argument("--output", required=True, help="folder to write to")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
