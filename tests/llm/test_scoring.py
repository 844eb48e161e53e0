import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from ledgerlens.llm import queries
from ledgerlens.llm.scoring.elias_fano import EliasFano
from ledgerlens.llm.scoring.model import (
    NgramModel,
    NgramSettings,
    score_documents,
    train_and_score,
    train_model,
)
from ledgerlens.llm.scoring.trie import Trie
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def tokens(text: str | None) -> list[bytes]:
    """Lowercase the text, split it on whitespace and pad both ends with the end token."""
    return [b"", *re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), b""]


def brute_force(train_texts, rows, order: int = 3) -> list[tuple]:
    ngram_counts = defaultdict(Counter)
    for words in map(tokens, train_texts):
        for i in range(1, len(words)):
            for start in range(max(i - order + 1, 0), i + 1):
                ngram_counts[tuple(words[start:i])][words[i]] += 1
    context_totals = {
        context: counts.total() for context, counts in ngram_counts.items()
    }
    total_tokens = context_totals[()]
    log_step = math.log(0.25 / context_totals[()]) / 254
    scored_rows = []

    def quantize(value: float) -> float:
        return (
            math.exp(log_step * round(math.log(value) / log_step)) if value > 0 else 0
        )

    for doc_id, text in rows:
        words, base_score, score = tokens(text), 0, 0
        for i, word in enumerate(words[1:], 1):
            prob = (ngram_counts[()][word] + 0.1) / (
                total_tokens + 0.1 * (len(ngram_counts[()]) + 1)
            )
            base_score += math.log10(prob)
            for context in (
                tuple(words[i - size : i]) for size in range(1, min(order, i + 1))
            ):
                if context_total := context_totals.get(context):
                    discounted_count = ngram_counts[context][word] - 0.75
                    backoff_mass = 0.75 * len(ngram_counts[context])
                    prob = (
                        quantize(discounted_count / context_total)
                        + quantize(backoff_mass / context_total) * prob
                    )
            score += math.log10(prob)
        scored_rows.append(
            (
                doc_id,
                len(words) - 1,
                sum(word in ngram_counts[()] for word in words[1:]),
                total_tokens,
                base_score,
                score,
            )
        )
    return scored_rows


@given(st.lists(st.sampled_from([0, 0, 1, 3, 200, 2**40]), min_size=1, max_size=300))
def test_elias_fano_returns_values_and_successors(gaps):
    values = np.cumsum(gaps)
    encoded = EliasFano.of(values)
    targets = np.concatenate([values, values + 1, values // 2, [0, 2**55]])
    indices, is_exact_match = encoded.successor(targets)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_has_low_space_overhead():
    values = np.cumsum(np.random.default_rng(0).integers(0, 512, 10_000))
    assert 8 * sum(array.nbytes for array in EliasFano.of(values)) / len(values) < 14


def test_report_matches_brute_force_and_beats_unigrams_on_held_out_texts(
    spark, sample_dir
):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    report = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(report.drop("held_out"), brute_force(train_texts, rows))
    held_out_count, score_gain = (
        report.where("held_out")
        .selectExpr("count(*)", "sum(score - base_score)")
        .first()
    )
    assert held_out_count == len(rows) - len(train_texts) and score_gain > 0


def test_base_score_matches_reference_sql(spark, sample_dir):
    scores = train_and_score(
        queries.read_table(spark, sample_dir, "documents"), lit(True)
    )
    assert_matches_sql(
        scores.drop("score"), queries.load_report_sql("unigram_scores"), sample_dir
    )


@pytest.mark.parametrize("order", [2, 4])
def test_edge_case_rows_and_skewed_words_across_shards(spark, settings, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 60, "ka lo").replace(" ", " of the ")
            for seed in range(40)
        ),
    ]
    rows = [
        *enumerate(texts),
        (4, "a"),
        (None, "of the unseen"),
        (-1, generate_text(99, 60_000, "ka lo mi")),
    ]
    train_filter = expr("doc_id >= 0 AND doc_id % 7 != 6")
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        scores = train_and_score(
            make_documents_df(spark, rows),
            train_filter,
            NgramSettings(order, shard_tokens=40),
        )
    train_texts = [text for doc_id, text in rows[:-2] if doc_id % 7 != 6]
    assert_same_rows(scores, brute_force(train_texts, rows, order))


def test_saved_model_is_memory_mapped_and_scores_unseen_texts(spark, tmp_path):
    train_texts = [generate_text(seed, 200, "ka lo mi") for seed in range(5)]
    rows = [(1, generate_text(9, 50)), (2, None)]
    train_model(
        make_documents_df(spark, train_texts),
        tmp_path / "a model",
        NgramSettings(shard_tokens=30),
    )
    model = NgramModel.load(spark, str(tmp_path / "a model"))
    assert_same_rows(
        score_documents(make_documents_df(spark, rows), model),
        brute_force(train_texts, rows),
    )
    allocated_before = pa.total_allocated_bytes()
    trie = Trie.open(model.shard_file(0))
    assert len(trie.levels) == 3 and pa.total_allocated_bytes() <= allocated_before


def test_rejects_directory_inaccessible_to_tasks_before_training(
    spark, tmp_path, mounted
):
    with pytest.raises(ValueError, match="mounted or that PyArrow can reach"):
        train_model(make_documents_df(spark, ["a b"]), f"{mounted}/model")
    assert not list(tmp_path.iterdir())


def test_empty_training_set(spark):
    assert_same_rows(
        train_and_score(make_documents_df(spark, ["a b"]), lit(False)),
        [(0, 3, 0, 0, 0.0, 0.0)],
    )
    assert train_and_score(make_documents_df(spark, []), lit(True)).collect() == []
