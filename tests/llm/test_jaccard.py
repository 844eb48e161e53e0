import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.llm import queries
from ledgerlens.llm.dedup import jaccard
from ledgerlens.llm.dedup.cliques import find_core_and_clique
from ledgerlens.llm.dedup.jaccard import find_jaccard_duplicates
from ledgerlens.llm.dedup.prefixes import choose_required_matches
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    components,
    make_documents_df,
    apply_random_edits,
    generate_text,
    track_grouped_row_counts,
)


def brute_force(texts: list, threshold: str = "0.8", width: int = 5) -> dict:
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    shingle_sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b)
        and len(a & b) >= Fraction(threshold) * (len(a) + len(b) - len(a & b))
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(texts))
    component_ids = components(range(len(texts)), edges)
    return {
        n: (len(shingle_sets[n]), component_ids[n], degrees[n], component_ids[n] == n)
        for n in range(len(texts))
    }


def test_report_matches_reference_sql(spark, larger_sample_dir):
    report = queries.near_duplicates(spark, larger_sample_dir)
    assert_matches_sql(
        report, queries.load_report_sql("near_duplicates"), larger_sample_dir
    )


def test_edge_cases_chains_ties_and_large_cluster_across_blocks(spark, as_on_a_cluster):
    words = [f"w{n}" for n in range(200)]
    long_text = generate_text(0, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few WORDS",
        "few\twords",
        "few words here",
        long_text,
        apply_random_edits(long_text, 1, 2000),
    ]
    # Sharing 8 of 10 shingles meets the threshold exactly; 8 of 11 falls below it.
    texts += [" ".join(words[:size]) for size in (12, 14, 15)]
    texts += [" ".join(words[start : start + 54]) for start in range(20, 120, 5)]
    texts += [
        apply_random_edits(generate_text(2, 150), seed, seed % 5) for seed in range(120)
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, long_text)]
    assert collect_by_id(
        find_jaccard_duplicates(make_documents_df(spark, rows), block_size=16)
    ) == brute_force(texts)


@pytest.mark.parametrize(
    ("threshold", "width", "bits"), [("0.5", 1, 22), ("0.7", 2, 2)]
)
def test_finds_all_pairs_when_every_shingle_is_frequent(spark, threshold, width, bits):
    rng = random.Random(width)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789" if width == 1 else "abcde"
    texts = [" ".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(300)]
    result_df = find_jaccard_duplicates(
        make_documents_df(spark, texts),
        float(threshold),
        width,
        block_size=32,
        frequency_bits=bits,
    )
    assert collect_by_id(result_df) == brute_force(texts, threshold, width)


def test_near_identical_documents_skip_pairwise_comparison(spark, monkeypatch):
    block_pair_counts = []
    original_bundled = jaccard._bundled
    monkeypatch.setattr(
        jaccard,
        "_bundled",
        lambda pairs, n: block_pair_counts.append(pairs.count())
        or original_bundled(pairs, n),
    )
    # 3,000 texts that differ only in their last word, each appearing twice.
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(3, 60)} ', id % 3000) AS text"
    )
    assert collect_by_id(find_jaccard_duplicates(docs, block_size=64)) == {
        n: (57, 0, 5999, n == 0) for n in range(6000)
    }
    assert block_pair_counts == [0]


def test_components_are_the_same_without_counting_links(spark):
    # Two loose clusters connected by a single bridge document, their outliers, and a chain attached at one end.
    words = generate_text(4, 400).split()
    left, bridge, right = (
        " ".join(words[start : start + 150]) for start in (0, 15, 30)
    )
    texts = [
        apply_random_edits(source, seed, 1 + seed % 4)
        for source in (left, right)
        for seed in range(90)
    ] + [left, bridge, right]
    texts += [
        *EDGE_CASE_TEXTS,
        *(" ".join(words[start : start + 150]) for start in range(45, 200, 15)),
    ]
    actual = collect_by_id(
        find_jaccard_duplicates(
            make_documents_df(spark, texts), block_size=16, count_links=False
        )
    )
    assert actual == {
        n: (size, component_id, kept)
        for n, (size, component_id, _, kept) in brute_force(texts).items()
    }


def test_verification_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    verification_counts = track_grouped_row_counts(monkeypatch, jaccard)
    for size in (1000, 2000):
        verification_counts.clear()
        docs = make_documents_df(
            spark,
            [
                apply_random_edits(generate_text(5, 170), seed, 2)
                for seed in range(size)
            ],
        )
        assert (
            find_jaccard_duplicates(docs, block_size=128, count_links=False)
            .where("kept")
            .count()
            == 1
        )
        assert sum(verification_counts) <= 3 * size


@given(
    st.lists(st.sets(st.integers(0, 44), max_size=8), min_size=1, max_size=12),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]).map(Fraction),
)
def test_every_pair_in_a_clique_meets_the_threshold(diffs, threshold):
    shingle_sets = [set(range(36)) ^ diff for diff in diffs]
    shingles = np.array(
        [shingle for shingle_set in shingle_sets for shingle in shingle_set], np.uint64
    )
    _, clique_mask = find_core_and_clique(
        shingles,
        np.array([len(shingle_set) for shingle_set in shingle_sets]),
        threshold,
    )
    members = [
        shingle_set
        for shingle_set, is_member in zip(shingle_sets, clique_mask)
        if is_member
    ]
    assert all(
        len(a & b) >= threshold * len(a | b) for a, b in combinations(members, 2)
    )


def test_clique_membership_at_threshold_boundary():
    # Two sets that each replace two of 36 shingles have a Jaccard similarity of 32/40.
    shingle_sets = [np.arange(36, dtype=np.uint64) for _ in range(3)]
    shingle_sets[0][:2], shingle_sets[1][2:4], shingle_sets[2][4:7] = (
        [50, 51],
        [52, 53],
        [54, 55, 56],
    )
    core, clique_mask = find_core_and_clique(
        np.concatenate(shingle_sets), np.full(3, 36), Fraction("0.8")
    )
    assert (core.tolist(), clique_mask.tolist()) == (
        list(range(36)),
        [True, True, False],
    )


def test_prefix_extends_for_large_sets_but_excludes_frequent_tokens():
    rare = np.full(500, 0.01)
    candidate_estimates = np.concatenate(
        [rare[:10], rare, rare[:103], np.full(397, 1000)]
    )
    matches = choose_required_matches(
        candidate_estimates, np.array([10, 500, 500, 0]), np.array([2, 100, 100, 0]), 16
    )
    assert matches.tolist() == [1, 16, 3, 0]


def test_empty_table(spark):
    assert find_jaccard_duplicates(make_documents_df(spark, [])).collect() == []
