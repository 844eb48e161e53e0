import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.dedup.passages import StoredIndex, find_repeated_spans
from ledgerlens.llm.dedup.spans import cut_spans, remove_spans
from ledgerlens.llm.dedup.suffix_levels import SuffixLevels
from ledgerlens.llm.dedup.suffixes import SuffixShape
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def brute_force(texts: dict, min_length: int = 50) -> list[tuple]:
    seen, spans = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows, duplicate_mask = [
            data[offset : offset + min_length]
            for offset in range(len(data) - min_length + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + min_length] = b"x" * min_length
        spans += [
            (doc_id, *match.span()) for match in re.finditer(b"x+", duplicate_mask)
        ]
        seen.update(windows)
    return spans


def test_report_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    spans, expected = brute_force(texts), {}
    for doc_id, text in texts.items():
        doc_spans = [span for span in spans if span[0] == doc_id]
        data = text.encode()
        cleaned = bytearray(data)
        for _, start, end in reversed(doc_spans):
            del cleaned[start:end]
        expected[doc_id] = (
            len(data),
            len(data) - len(cleaned),
            len(doc_spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
    assert (
        spans
        and collect_by_id(queries.repeated_passages(spark, sample_dir)) == expected
    )


@pytest.mark.parametrize("shard_bytes", [200_000, 3_000])
def test_edge_case_rows_across_shards_and_levels(spark, as_on_a_cluster, shard_bytes):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text, 3, 5000),
        "ab" * 400,
        "-" + "ab" * 90,
        "\x00" * 70,
    ]
    # Repeats that are one byte too short, exactly the minimum length, split across two documents, or within one document.
    texts += [
        passage[:49],
        passage[:50],
        "!" + passage[:50],
        passage[60:90],
        passage[90:120],
        generate_text(4, 20) * 2,
    ]
    texts += [
        f"{generate_text(seed, seed % 9)} {passage} {generate_text(-seed - 99, 5)}"
        for seed in range(40)
    ] + ["\x00" * 50]
    rows = [*enumerate(texts), (40, texts[40]), (None, passage)]
    random.Random(0).shuffle(rows)
    spans = find_repeated_spans(
        make_documents_df(spark, rows), shard_bytes=shard_bytes, batch_suffixes=10
    )
    assert_same_rows(spans, brute_force(dict(enumerate(texts))))


def test_report_preserves_duplicate_rows_without_self_matching(spark, tmp_path):
    text = generate_text(1, 30)
    make_documents_df(spark, [(1, text), (2, text)] * 2 + [(3, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = queries.repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed"
    )
    assert_same_rows(report, [(1, 0), (2, len(text))] * 2 + [(3, 0)])


def test_task_with_more_suffixes_than_fit_in_one_batch(spark):
    texts = [random.Random(seed).randbytes(1_500_000).hex() for seed in (1, 2)]
    spans = find_repeated_spans(
        make_documents_df(spark, [*texts, f"{texts[1][1000:]}-{texts[0][:99]}"], 1)
    )
    assert_same_rows(spans, [(2, 0, 2_999_000), (2, 2_999_001, 2_999_100)])


@pytest.mark.parametrize("length", [2, 13, 120])
def test_custom_min_lengths_on_highly_repetitive_texts(spark, length):
    rng = random.Random(length)
    fragments = ["a" * max(1, length // 12), "b" * max(1, length // 11)]
    texts = {
        n * 37 % 101 - 50: "".join(rng.choices(fragments, k=rng.randint(0, 90)))
        for n in range(80)
    }
    spans = find_repeated_spans(
        make_documents_df(spark, list(texts.items()), 8), length, batch_suffixes=20
    )
    assert_same_rows(spans, brute_force(texts, length))


def test_stored_index_finds_duplicates_across_runs_without_earlier_texts(
    spark, tmp_path
):
    texts = {
        n: f"{generate_text(n, 60)} {generate_text(100 + n % 5, 30)} {generate_text(200 + n, 10)}"
        for n in range(16)
    }
    actual_spans, level_counts = set(), []
    # The last run has the smallest ids, so matching passages in previously indexed documents become the duplicates.
    for first_id in (4, 8, 12, 0):
        batch = make_documents_df(
            spark, [(n, texts[n]) for n in range(first_id, first_id + 4)], 1
        )
        actual_spans.update(
            map(tuple, find_repeated_spans(batch, index_dir=tmp_path).collect())
        )
        level_counts.append(StoredIndex(spark, tmp_path).levels().count())

    def get_covered_offsets(spans) -> set:
        return {
            (doc_id, offset)
            for doc_id, start, end in spans
            for offset in range(start, end)
        }

    assert get_covered_offsets(actual_spans) == get_covered_offsets(brute_force(texts))
    assert max(level_counts) <= 2
    with pytest.raises(ValueError, match="50 bytes"):
        find_repeated_spans(make_documents_df(spark, []), 60, tmp_path)


def test_levels_are_sorted_compacted_and_do_not_grow_with_duplicates():
    shape = SuffixShape(50)
    distinct_index = SuffixLevels(shape)
    duplicate_index = SuffixLevels(shape)
    for doc_id in range(100):
        for index, text in (
            (distinct_index, generate_text(doc_id, 200)),
            (duplicate_index, generate_text(0, 200)),
        ):
            docs = pa.record_batch({"doc_id": [-doc_id], "text": [text]})
            ((entries, _),) = shape.sample(docs, np.zeros(4, np.uint8))
            index.add(entries)
    size_tiers = [len(level.entries).bit_length() for level in distinct_index.levels]
    assert size_tiers == sorted(set(size_tiers), reverse=True)
    for level in distinct_index.levels:
        suffixes = [
            bytes(context[shape.reach :]) for context in level.entries["context"]
        ]
        assert suffixes == sorted(suffixes)
    assert sum(len(level.entries) for level in duplicate_index.levels) <= 2 * len(
        entries
    )


def test_mid_character_spans_cut_exact_bytes_or_remove_whole_characters(spark):
    rows = [
        (1, "aé😀b😀c", 6),
        (2, None, 7),
        (3, "gone", 4),
        (4, "", 0),
        (5, "éé", 2),
        (None, "x", 1),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    )
    span_rows = [(1, 2, 4), (1, 9, 10), (3, 0, 4), (5, 1, 3)]
    spans = spark.createDataFrame(span_rows, "doc_id long, start int, end int")
    assert collect_by_id(cut_spans(docs, spans)) == {
        1: (13, 3, 2, b"a\xc3\x9f\x98\x80b\xf0\x98\x80c"),
        2: (0, 0, 0, b""),
        3: (4, 4, 1, b""),
        4: (0, 0, 0, b""),
        5: (4, 2, 1, b"\xc3\xa9"),
    }
    cleaned = remove_spans(docs, spans)
    assert cleaned.dtypes == docs.dtypes
    assert collect_by_id(cleaned.select("doc_id", "text", "n_chars")) == {
        1: ("abc", 3),
        2: (None, 7),
        4: ("", 0),
    }


@pytest.mark.parametrize(
    "texts", [[], [None, "short", "also short, " * 3, "also short, " * 3]]
)
def test_empty_or_short_input_returns_no_spans(spark, texts):
    assert find_repeated_spans(make_documents_df(spark, texts, 1)).collect() == []
