"""Tests for off-heap memory usage of the corpus stages: Arrow batches and lookup tables in Python workers."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from ledgerlens.llm import queries
from ledgerlens.llm.common.words import split_words
from ledgerlens.llm.tokens import byte_pairs
from ledgerlens.llm.tokens.chunks import ChunkedTexts


def make_chunked_texts(text_batches) -> ChunkedTexts:
    batches = (
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in text_batches
    )
    return ChunkedTexts.of(batches, split_words)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_known_languages, corpus_pipeline.pack_sequences]
)
def test_texts_are_sent_to_python_in_small_arrow_batches(spark, monkeypatch, stage):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' information', 3000) AS text", "'xx' AS lang"
    )
    bytes_received = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs).mapInArrow

    def track_batch_size(batch):
        bytes_received.add(batch.nbytes)
        oversized_batches.add(batch.nbytes > 5 << 20)
        return batch

    def map_with_size_tracking(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(docs), "mapInArrow", map_with_size_tracking)
    assert {
        row.doc_id for row in stage(spark, docs, "").select("doc_id").collect()
    } == set(range(200))
    assert bytes_received.value > 7_000_000
    assert oversized_batches.value == 0


def test_tokenizer_is_cached_per_worker():
    tokenizer_path = Path(queries.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER))
    first, second = (
        byte_pairs._load_tokenizer(tokenizer_path.read_text("utf-8"))[0]
        for _ in range(2)
    )
    assert first is second


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("aé ", max_size=30), min_size=1, max_size=5),
        min_size=1,
        max_size=5,
    )
)
def test_chunks_are_dictionary_encoded_across_batches_in_first_seen_order(text_batches):
    tokenized = [text.split() for batch in text_batches for text in batch]
    words = [word for doc_words in tokenized for word in doc_words]
    _, dictionary, codes, lengths = make_chunked_texts(text_batches)
    assert dictionary.to_pylist() == list(dict.fromkeys(words))
    assert dictionary.take(codes).to_pylist() == words
    assert lengths.tolist() == [len(doc_words) for doc_words in tokenized]


def test_batches_support_any_number_of_distinct_chunks():
    sizes = 255, 256, 257, 65_536, 70_000
    codes = make_chunked_texts(
        [" ".join(map(str, range(size)))] for size in sizes
    ).codes
    assert np.array_equal(codes, np.concatenate([np.arange(size) for size in sizes]))
