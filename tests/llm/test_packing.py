import random
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import queries
from ledgerlens.llm.tokens.bins import best_fit_decreasing, bin_count_lower_bound
from ledgerlens.llm.tokens.byte_pairs import tokenize_into_pieces
from ledgerlens.llm.tokens.packing import pack_pieces, assemble_sequences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def compute_reference_chunks(rows, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
    )
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, end in enumerate(range(len(ids), 0, -max_length)[::-1]):
            start = max(end - max_length, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return sorted(pieces, key=str)


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = {}
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths.get(row.sequence_id, 0)
        sequence_lengths[row.sequence_id] = row.offset + row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_lengths_df(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_report_matches_reference_tokenizer_with_near_optimal_packing(
    spark, sample_dir
):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_reference_chunks(docs, 1024)
    ]
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(tuple(row[:5]) for row in rows) == sorted(expected)
    lower_bound = bin_count_lower_bound(np.array([row.length for row in rows]), 1024)
    assert lower_bound <= count_valid_sequences(rows, 1024) <= lower_bound + 1


def test_edge_case_texts_match_reference_tokenizer(spark):
    rng = random.Random(0)
    fragments = [
        *"  \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u3000'sa1.é€😀",
        "'ll",
        " the",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 100_000),
                " a" * 63,
                " a" * 64,
                *random_texts,
            ]
        ),
        (4, "a"),
        (None, "no id"),
    ]
    pieces = tokenize_into_pieces(
        make_documents_df(spark, rows),
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER),
        64,
        2,
    )
    assert sorted(map(tuple, pieces.collect()), key=str) == compute_reference_chunks(
        rows, 64
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(
            make_documents_df(spark, []),
            queries.resolve_tokenizer_path("word_bpe_49k.json"),
            64,
            2,
        )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c), max_size=9))
    )
)
def test_lower_bound_never_exceeds_optimum_and_best_fit_selects_fullest_bin(case):
    capacity = case[0]
    lengths = sorted(case[1], reverse=True)

    @cache
    def find_min_bin_count(n_placed: int, loads: tuple) -> int:
        if n_placed == len(lengths):
            return len(loads)
        choices = [
            (*loads[:i], load + lengths[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            find_min_bin_count(n_placed + 1, tuple(sorted(choice)))
            for choice in choices
            if max(choice) <= capacity
        )

    loads = [0] * len(lengths)
    for length, bin_index, offset in zip(
        lengths, *best_fit_decreasing(np.array(lengths, int), capacity)
    ):
        assert (
            offset
            == loads[bin_index]
            == max(load for load in loads if load + length <= capacity)
        )
        loads[bin_index] += length
    assert (
        -(-sum(lengths) // capacity)
        <= bin_count_lower_bound(np.array(lengths, int), capacity)
        <= find_min_bin_count(0, ())
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(90, 35), 100) == 45
    assert bin_count_lower_bound(np.repeat([97, 4], [50, 50]), 100) == 52


def test_exchanges_reduce_sequence_count_and_certificates_remain_valid(spark):
    rng = random.Random(1)
    pieces = make_lengths_df(spark, [rng.randint(20, 50) for _ in range(900)])
    sequence_counts = []
    for exchanges in (0, 2):
        packing = pack_pieces(pieces, 100, partition_size=30, exchanges=exchanges)
        rows, certificates = packing.pieces.collect(), packing.certificates.collect()
        sequence_counts.append(count_valid_sequences(rows, 100))
        assert sorted(row.doc_id for row in rows) == list(range(900))
        assert sum(row.n_sequences for row in certificates) == sequence_counts[-1]
        for partition, n_sequences, lower_bound in certificates:
            partition_lengths = np.array(
                [row.length for row in rows if row.sequence_id >> 32 == partition]
            )
            assert (
                lower_bound
                == bin_count_lower_bound(partition_lengths, 100)
                <= n_sequences
            )
    assert sequence_counts[1] < sequence_counts[0]


def test_packs_duplicate_rows_and_null_ids_and_preserves_extra_columns(spark):
    rows = [
        (1, 0, 2, b"ab"),
        (1, 0, 2, b"ab"),
        (None, None, 1, b"c"),
        (2, 0, 3, b"def"),
    ]
    pieces = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, piece int, length long, ids binary")
    )
    packed = pack_pieces(pieces, 4).pieces
    assert set(packed.columns) == {*pieces.columns, "sequence_id"}
    assert sorted(
        (row.ids, row.doc_ids) for row in assemble_sequences(packed).collect()
    ) == [
        (b"abab", [1, 1]),
        (b"defc", [2, None]),
    ]


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_lengths_df(spark, [None, 0, 4, 5]), 4)


def test_empty_table(spark):
    assert (
        pack_pieces(
            queries.tokenize_with_checksums(make_documents_df(spark, [])), 1024
        ).pieces.collect()
        == []
    )
