import hashlib
import random
from types import SimpleNamespace

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import queries
from ledgerlens.llm.tokens.sentence_pieces import decode, encode, require_separate_words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.SENTENCE_PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_report_matches_reference_tokenizer(spark, sample_dir, library):
    expected = {}
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        ids = library.encode(row.text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        expected[row.doc_id] = len(ids), *(
            hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
        )
    assert (
        collect_by_id(queries.sentence_piece_round_trip(spark, sample_dir)) == expected
    )


def test_edge_case_rows_across_blocks(spark, settings, model_file, library):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(" ▁\n\ra.é😀 the", k=rng.randint(0, 25)))
        for _ in range(300)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 300_000), *random_texts]),
        (4, "a"),
        (None, "no id"),
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        actual = encode(
            make_documents_df(spark, rows), model_file, shards=5, block_bytes=1000
        ).collect()
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_returns_no_tokens(spark, model_file, texts):
    assert [
        row.ids
        for row in encode(make_documents_df(spark, texts), model_file, False).collect()
    ] == [[]] * len(texts)


def test_decode_preserves_extra_columns_and_handles_nulls(spark, model_file, library):
    rows = [
        (1, [None, *library.encode("one 😀 two"), 2], "old"),
        (2, None, "old"),
        (3, [], "old"),
    ]
    decoded = decode(
        spark.createDataFrame(rows, "key int, ids array<int>, text string"), model_file
    )
    assert collect_by_id(decoded) == {1: ("one 😀 two",), 2: (None,), 3: ("",)}


def test_rejects_model_with_pieces_crossing_word_boundaries():
    pieces = ["▁", "▁▁", "▁of▁the"]
    with pytest.raises(ValueError, match="cross white space"):
        require_separate_words(
            SimpleNamespace(
                id_to_piece=pieces.__getitem__, get_piece_size=pieces.__len__
            )
        )
