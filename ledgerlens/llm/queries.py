"""Reports that run each corpus operator on a full table in a data directory, with one row per input row or piece."""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from ledgerlens.functions.expressions import collection_literal
from ledgerlens.llm.common.documents import select_texts_with_id
from ledgerlens.llm.common.groups import workspace
from ledgerlens.llm.dedup.automata import remove_repeated_phrases
from ledgerlens.llm.dedup.embeddings import find_embedding_duplicates
from ledgerlens.llm.dedup.exact import find_exact_duplicates
from ledgerlens.llm.dedup.jaccard import find_jaccard_duplicates
from ledgerlens.llm.dedup.passages import find_repeated_spans
from ledgerlens.llm.dedup.spans import cut_spans
from ledgerlens.llm.filters.language import fit_language_classifier, identify_languages
from ledgerlens.llm.filters.quality import score_quality
from ledgerlens.llm.filters.urls import UrlRule, classify_urls
from ledgerlens.llm.normalize.spelling import (
    extract_letter_runs,
    find_spelling_variants,
)
from ledgerlens.llm.normalize.whitening import (
    fit_whitening,
    to_fixed_point,
    identity_error,
    whiten,
)
from ledgerlens.llm.scoring.model import train_and_score
from ledgerlens.llm.tokens import sentence_pieces
from ledgerlens.llm.tokens.byte_pairs import tokenize_into_pieces
from ledgerlens.llm.tokens.packing import pack_pieces
from ledgerlens.sources.storage import materialize

SENTENCE_PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 2
# Shorter words produce too many false matches at edit distance 1.
MIN_WORD_LENGTH = 7
WHITENED_COMPONENTS = 8
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by co-training on ``labels``."""
    return score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95 and its duplicate group."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_classifier(docs.where(~held_out(5)))
    )
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and hashes of its token ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_MODEL, tokenizer_dir)
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model_path
    ).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS array<string>)), 256) AS ids_sha256",
    )
    decoded = sentence_pieces.decode(encoded, model_path)
    with workspace(spark):
        return materialize(
            decoded.selectExpr("* EXCEPT (text)", "sha2(text, 256) AS decoded_sha256")
        )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = tokenize_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH).pieces


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with earlier ones in spans of 50+ bytes, and a hash of the remaining text.

    Duplicate input rows are not matched against each other, and each one appears in the output.
    """
    docs = read_table(spark, data_dir, "documents")
    return (
        cut_spans(docs, find_repeated_spans(docs))
        .withColumn("kept_sha256", sha2("kept", 256))
        .drop("kept")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using Jaccard similarity >= 0.8 over five-word shingles."""
    return find_jaccard_duplicates(
        read_table(spark, data_dir, "documents"), count_links=False
    )


def identical_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text, and include a hash of that text.

    Duplicate input rows count once within their group, but each one appears in the output.
    """
    docs = read_table(spark, data_dir, "documents")
    digests = select_texts_with_id(docs).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256"
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out 10% of documents from training."""
    scores = train_and_score(read_table(spark, data_dir, "documents"), ~held_out(10))
    return scores.select("doc_id", held_out(10).alias("held_out"), *scores.columns[1:])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using ``URL_RULES`` or decision trees trained on them."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring long word in the documents to its likely canonical spelling."""
    return find_spelling_variants(
        extract_letter_runs(read_table(spark, data_dir, "documents"), MIN_WORD_LENGTH),
        MIN_WORD_LENGTH,
    )


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in phrases of 13+ words seen in an earlier one, and hash the remaining text."""
    cleaned = remove_repeated_phrases(read_table(spark, data_dir, "documents"))
    single_spaced = r"trim(regexp_replace(text, r'\s\s+|[\t-\r]', ' '))"
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({single_spaced}, 256) AS kept_sha256"
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's whitened values on the top principal components, with fit diagnostics."""
    return whitening_report(to_fixed_point(read_table(spark, data_dir, "embeddings")))


REPORTS = (
    document_quality,
    document_languages,
    url_verdicts,
    identical_texts,
    near_duplicates,
    repeated_passages,
    repeated_phrases,
    word_spellings,
    embedding_duplicates,
    whitened_embeddings,
    language_model_scores,
    sentence_piece_round_trip,
    packed_pieces,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return a predicate that selects the holdout set: one of ``n_folds`` folds, assigned by hashing ``doc_id``."""
    return expr(f"crc32(string(doc_id)) % {n_folds} = 0")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents with byte-level BPE into pieces that fit in a sequence, adding an ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        END_ID,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def whitening_report(
    vectors: DataFrame, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Fit a whitening model on fixed-point vectors and return one row per vector and component.

    With millions of vectors, ``deviation`` overflows a long and becomes null; ``wide_deviation`` retains the value.
    """
    model = fit_whitening(vectors, components)
    whitened = whiten(vectors, model)
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        expr("place + 1 AS component"),
        expr(f"{model.centre.count}L AS n"),
        expr("try_cast(deviation AS long) AS deviation"),
        "whitened",
        collection_literal(model.explained.tolist(), "array<double>")[
            col("place")
        ].alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )


def load_report_sql(name: str) -> str:
    """Load the DuckDB query from the ``sql`` directory that defines a report or its model-independent columns."""
    return (
        resources.files("ledgerlens.llm")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )
