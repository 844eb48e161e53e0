"""Test repeated-phrase removal against a brute-force index of every word window. All texts are synthetic."""

import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.common.documents import select_texts_with_id
from ledgerlens.llm.dedup.automata import PhraseAutomaton, remove_repeated_phrases
from ledgerlens.llm.dedup.phrases import find_recurring_passages, find_candidate_windows
from ledgerlens.sources.storage import TempWorkspace
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    first_doc_by_window, results = {}, []
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        raw_words = re.findall(f"[^{WHITESPACE}]+[{WHITESPACE}]*", text)
        words, removed = [word.rstrip(WHITESPACE) for word in raw_words], [False] * len(
            raw_words
        )
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed[start : start + width] = [True] * width
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        )
        cleaned = re.match(f"[{WHITESPACE}]*", text)[0] + "".join(
            word for word, is_removed in zip(raw_words, removed) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(words),
                sum(removed),
                [(run[0], run[-1] + 1) for run in runs],
                cleaned,
            )
        )
    return results


def assert_equals_brute_force(
    spark, rows: list[tuple], width: int = 13, **options
) -> None:
    result_df = remove_repeated_phrases(
        make_documents_df(spark, rows), width, **options
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows, width)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 300), (2, 20), (5, 3), (13, 2)])
def test_matches_brute_force_on_random_repeats(
    as_on_a_cluster, spark, width, vocabulary
):
    rng = random.Random(width)
    texts = (
        " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(90)))
        for _ in range(60)
    )
    assert_equals_brute_force(
        spark, list(zip(rng.sample(range(-99, 99), 60), texts)), width, shard_windows=40
    )


def test_handles_duplicates_near_duplicates_and_frequent_boilerplate(spark):
    source = generate_text(1, 300)
    boilerplate = generate_text(2, 60)
    texts = [
        f"{generate_text(n, 30)} {boilerplate if n % 3 == 0 else ''}\n{generate_text(n + 999, 20)}"
        for n in range(10, 160)
    ]
    texts += [apply_random_edits(source, seed, seed % 7) for seed in range(40)] + [
        source.replace(" ", " \r\n"),
        source.upper(),
    ]
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(spark, list(enumerate(texts)), shard_windows=500)


@pytest.mark.parametrize("width", [2, 13])
def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, width):
    long_text = generate_text(3, 120_000)
    periodic_text = "la " * 5000
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ".join(EDGE_CASE_TEXTS[1:]),
                periodic_text,
                f"{'y' * 900_000} {generate_text(4, 20)}",
            ]
            * 2
        )
    )
    rows += [
        (100, long_text),
        (101, apply_random_edits(long_text, 1, 50)),
        (None, generate_text(5, 40)),
        *[(102, generate_text(5, 40))] * 2,
        rows[-1],
    ]
    assert_equals_brute_force(
        spark,
        [*rows, (-(2**63), generate_text(6, 13)), (2**63 - 1, generate_text(6, 13))],
        width,
    )


def test_different_texts_with_same_id_are_each_cleaned(spark):
    rows = [
        (1, generate_text(1, 20)),
        (2, f"own {generate_text(1, 20)}"),
        (2, f"{generate_text(2, 300)} {generate_text(1, 20)}"),
        (3, generate_text(2, 300)),
    ]
    result_df = (
        remove_repeated_phrases(make_documents_df(spark, rows))
        .where("doc_id < 3")
        .select("n_words", "n_removed")
    )
    assert_same_rows(result_df, [(20, 0), (21, 20), (320, 20)])


def test_ignores_matches_shorter_than_window_or_spanning_documents(settings, spark):
    words = generate_text(7, 26).split()
    texts = [words, words[:12], words[12:13], words[:6], words[6:13], words[5:18]]
    with settings({"spark.sql.shuffle.partitions": "1"}):
        result_df = remove_repeated_phrases(
            make_documents_df(spark, map(" ".join, [*texts, words[:13]]), 1)
        )
    assert [row.n_removed for row in sorted(result_df.collect())] == [
        0,
        0,
        0,
        0,
        0,
        13,
        13,
    ]


@pytest.mark.parametrize(
    "texts", [[], [None, "short"], [generate_text(1, 50), generate_text(2, 50)]]
)
def test_corpus_without_repeats_is_unchanged(spark, texts):
    assert_equals_brute_force(spark, list(enumerate(texts)))


def test_recurring_passages_are_deduplicated_and_split_where_copies_diverge(spark):
    texts_df = select_texts_with_id(
        make_documents_df(
            spark, ["a b c d e f g", "x a b c d e f g", "y y y y c d e z", "p q r"]
        )
    )
    with TempWorkspace(spark) as workspace:
        passages_df = find_recurring_passages(
            texts_df, find_candidate_windows(texts_df, 3, workspace), 3, workspace
        ).drop("fingerprint")
        assert_same_rows(
            passages_df, [(0, 2, "a b c d"), (0, 3, "c d e"), (0, 2, "d e f g")]
        )


def test_automaton_finds_overlapping_occurrences_of_whole_words_only():
    matches = PhraseAutomaton(pa.array(["a b a", "b"])).find(
        pa.array("a b a b a ab bb".split())
    )
    assert sorted(zip(*matches)) == [(0, 0, 3), (0, 2, 5), (1, 1, 2), (1, 3, 4)]


def test_report_matches_reference_sql(spark, larger_sample_dir, tmp_path):
    edge_cases_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            " ".join(EDGE_CASE_TEXTS[1:]),
            "\x0b".join(["new", *EDGE_CASE_TEXTS[5:], "end\n"]),
        ],
    )
    edge_cases_df.write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir in (larger_sample_dir, str(tmp_path)):
        assert_matches_sql(
            queries.repeated_phrases(spark, data_dir),
            queries.load_report_sql("repeated_phrases"),
            data_dir,
        )
