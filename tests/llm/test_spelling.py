"""Tests for spelling variant detection against a brute-force pairwise comparison. All words are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.normalize.spelling import (
    extract_letter_runs,
    build_node_pair_index,
    find_spelling_variants,
)
from ledgerlens.llm.normalize.trie_nodes import with_trie_nodes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
)


def tokenize_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def brute_force(
    words, min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> dict:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    # A single edit leaves either the prefix or the suffix unchanged, so use both as blocking keys.
    affix_length = max(min_length - 1, 0) // 2
    blocks = {}
    corrections = {}
    neighbors = {}
    blocking_keys = {
        word: [("start", word[:affix_length]), ("end", word[::-1][:affix_length])]
        for word in counts
    }
    for word in counts:
        for block_key in blocking_keys[word]:
            blocks.setdefault(block_key, []).append(word)
    for word in counts:
        neighbors[word] = {
            candidate
            for block_key in blocking_keys[word]
            for candidate in blocks[block_key]
            if is_one_edit_apart(word, candidate)
        }
        best = min(
            neighbors[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        corrections[word] = best if counts[best] >= ratio * counts[word] else None

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return {
        word: (
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    }


def make_occurrences_df(spark, counts: dict):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, times int")
    return with_conflicting_columns(
        counts_df.selectExpr(
            "word", "explode(sequence(1, times)) AS n", "0 AS rank", "'x' AS form"
        )
    )


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_prefixes_map_one_to_one_to_trie_nodes(as_on_a_cluster, spark, partitions):
    rng = random.Random(1)
    words = {"".join(rng.choices("ab é😀", k=rng.randint(0, 6))) for _ in range(300)}
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    paths = dict(with_trie_nodes(words_df, "word", "nodes", partitions).collect())
    prefix_nodes = {
        (word[:depth], node)
        for word, nodes in paths.items()
        for depth, node in enumerate(nodes)
    }
    assert (
        len(prefix_nodes)
        == len({prefix for prefix, _ in prefix_nodes})
        == len({node for _, node in prefix_nodes})
    )
    for word in words:
        assert len(paths[word]) > max(
            len(commonprefix([word, other])) for other in words - {word}
        )


@pytest.mark.parametrize("alphabet", ["ab", "aé😀z"])
def test_dense_vocabulary_matches_brute_force(as_on_a_cluster, spark, alphabet):
    rng = random.Random(2)
    words = ("".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(500))
    counts = {word: rng.choice([1, 2, 2, 3, 6, 6, 20, 70]) for word in words}
    variants_df = find_spelling_variants(
        make_occurrences_df(spark, counts | {None: 5}), min_length=0, ratio=3
    )
    assert collect_by_id(variants_df) == brute_force(
        Counter(counts).elements(), min_length=0, ratio=3
    )


def test_tie_breaking_frequency_ratio_and_doubled_letters(spark):
    counts = {
        "balloons": 20,
        "ballsons": 20,
        "baloons": 2,
        "ballxons": 2,
        "ballyons": 3,
        "ballzons": 1,
        "ballonos": 2,
    }
    assert collect_by_id(
        find_spelling_variants(make_occurrences_df(spark, counts | {"baloon": 900}))
    ) == {
        "balloons": (None, "balloons", 20, 4, None),
        "ballsons": (None, "ballsons", 20, 3, None),
        "baloons": ("balloons", "balloons", 2, 1, 20),
        "ballxons": ("balloons", "balloons", 2, 3, 20),
        "ballyons": (None, "ballyons", 3, 3, None),
        "ballonos": (None, "ballonos", 2, 0, None),
    }


@pytest.mark.parametrize("steps", [2, 3, 9])
def test_longest_possible_chain_resolves_to_root(spark, steps):
    counts = {"a" * (7 + step): 2 * 2**step for step in range(steps + 1)}
    assert {
        row.root
        for row in find_spelling_variants(
            make_occurrences_df(spark, counts), ratio=2
        ).collect()
    } == {max(counts)}


def test_edge_case_texts_duplicate_rows_and_very_long_words(spark):
    long_word = "é" * 150_000
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLIERS Écoliers écoliers×2 ĀBCDEFGH",
        f"{long_word}a{long_word} " * 10,
        f"{long_word}b{long_word} {long_word * 2}",
    ]
    rows = [*enumerate(texts), *enumerate(texts), (None, "écoliers")]
    actual = collect_by_id(
        find_spelling_variants(extract_letter_runs(make_documents_df(spark, rows)))
    )
    assert actual == brute_force(
        word for _, text in rows for word in tokenize_words(text)
    )
    assert actual[long_word * 2][1] == f"{long_word}a{long_word}"


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_no_eligible_words_returns_no_rows(spark, texts):
    variants_df = find_spelling_variants(
        extract_letter_runs(make_documents_df(spark, texts))
    )
    assert variants_df.isEmpty() and variants_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]


def test_node_pair_index_avoids_skew_when_words_share_prefix_and_suffix(spark):
    words_df = spark.range(5000).selectExpr(
        "id AS rank", "concat('common', id, 'ending') AS word"
    )
    assert (
        build_node_pair_index(words_df, 8)
        .groupBy("prefix", "suffix")
        .count()
        .selectExpr("max(count)")
        .first()[0]
        == 10 + 1
    )


def test_report_matches_brute_force(spark, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert collect_by_id(queries.word_spellings(spark, sample_dir)) == brute_force(
        word for t in texts for word in tokenize_words(t)
    )
