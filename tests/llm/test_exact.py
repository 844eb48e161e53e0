import hashlib

import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.common.groups import BLOOM_FILTER_WORDS
from ledgerlens.llm.dedup.exact import find_exact_duplicates, find_duplicate_candidates
from ledgerlens.sources import storage
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
)


def test_report_matches_reference_sql_and_uses_no_python_udfs(
    spark, larger_sample_dir, monkeypatch
):
    plans = []
    original_write = storage._write_and_read
    monkeypatch.setattr(
        storage,
        "_write_and_read",
        lambda df, target: plans.append(get_executed_plan(df))
        or original_write(df, target),
    )
    report_df = queries.identical_texts(spark, larger_sample_dir)
    assert_matches_sql(
        report_df, queries.load_report_sql("identical_texts"), larger_sample_dir
    )
    assert plans and not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(report_df)]
        for keyword in ("Python", "Arrow")
    )


def test_report_matches_brute_force_and_preserves_duplicate_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::2]), (5, EDGE_CASE_TEXTS[5])]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        matching_ids = {
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        }
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    assert_same_rows(queries.identical_texts(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("sieve_words", [1, BLOOM_FILTER_WORDS])
def test_handles_edge_case_rows(spark, sieve_words):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "A"),
        (5, "a "),
        (None, "a"),
        (-6, "a"),
    ]
    rows += [(7, long_text + "a"), (8, long_text + "b"), (9, long_text + "a")]
    assert collect_by_id(
        find_exact_duplicates(make_documents_df(spark, rows), sieve_words=sieve_words)
    ) == {
        1: (2, 2, False),
        2: (2, 2, True),
        3: (3, 2, True),
        4: (4, 1, True),
        5: (5, 1, True),
        -6: (3, 2, False),
        7: (9, 2, False),
        8: (8, 1, True),
        9: (9, 2, True),
    }


def test_keep_min_retains_smallest_id_in_skewed_group(spark, as_on_a_cluster):
    docs_df = spark.range(900).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    expected = {n: (1, 300, n == 1) if n % 3 == 1 else (n, 1, True) for n in range(900)}
    assert collect_by_id(find_exact_duplicates(docs_df, keep="min")) == expected


def test_duplicate_candidates_require_same_length_and_prefix(spark):
    docs_df = make_documents_df(spark, ["abcX", "abcY", "abdX", "abcXX"]).select(
        "doc_id", "text"
    )
    with storage.TempWorkspace(spark) as workspace:
        assert sorted(
            row.text
            for row in find_duplicate_candidates(
                docs_df, workspace, 3, BLOOM_FILTER_WORDS
            ).collect()
        ) == ["abcX", "abcY"]


def test_empty_table(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
