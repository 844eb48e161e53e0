"""Shared column expressions for reading a documents table."""

from pyspark.sql import DataFrame

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(text, '') AS text"
# Spark strings can hold arbitrary bytes. Replace invalid UTF-8 with U+FFFD for code that decodes characters.
VALID_TEXT = "make_valid_utf8(coalesce(text, '')) AS text"


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id. Null text becomes an empty string."""
    return docs.selectExpr(DOC_ID, TEXT).where("doc_id IS NOT NULL")
