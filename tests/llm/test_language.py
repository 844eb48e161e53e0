import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.filters.language import (
    fit_language_classifier,
    count_ngrams,
    identify_languages,
)
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

NORTH = "kra sto ven grim hald"
SOUTH = "lia mo ña re ule"


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


def grams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    rows = (
        queries.document_languages(spark, larger_sample_dir)
        .join(docs, "doc_id")
        .collect()
    )
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_posterior_matches_naive_bayes_without_hashing(spark):
    rows = [
        ("abab ba", "x"),
        ("Bab", "x"),
        ("baca ça", "y"),
        ("abc", None),
        (None, "z"),
    ]
    counts = {
        lang: sum((grams(t) for t, label in rows if label == lang), Counter())
        for lang in "xy"
    }
    vocab = set(counts["x"]) | set(counts["y"])
    scores = {"x": math.log(2 / 3), "y": math.log(1 / 3)}
    for lang, lang_counts in counts.items():
        for ngram, count in grams("ba qa").items():
            scores[lang] += (
                (ngram in vocab)
                * count
                * math.log(
                    (lang_counts[ngram] + 0.1) / (lang_counts.total() + len(vocab) / 10)
                )
                / 4
            )
    (posterior,) = fit_language_classifier(
        make_labelled_df(spark, rows), bucket_bits=20
    ).posteriors(pa.array(["ba qa"]))
    assert posterior[0] == pytest.approx(
        1 / (1 + math.exp(scores["y"] - scores["x"])), rel=1e-5
    )


@pytest.mark.parametrize("held_out_label", ["x", "leaked"])
def test_report_matches_naive_bayes_regardless_of_held_out_labels(
    spark, tmp_path, held_out_label
):
    texts = {n: generate_text(n, 2, "ab ba" if n % 2 else "ba ca") for n in range(40)}
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 5 == 0}
    rows = [
        (n, text, held_out_label if n in held_out_ids else "xy"[n % 2])
        for n, text in texts.items()
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    train_texts = {
        lang: [
            text for n, text, label in rows if label == lang and n not in held_out_ids
        ]
        for lang in "xy"
    }
    counts = {
        lang: sum(map(grams, lang_texts), Counter())
        for lang, lang_texts in train_texts.items()
    }
    vocab = set(counts["x"]) | set(counts["y"])

    def compute_unnormalized_posterior(text: str, lang: str) -> float:
        known_ngrams = (ngram for ngram in grams(text).elements() if ngram in vocab)
        likelihood = math.prod(
            (counts[lang][ngram] + 0.1) / (counts[lang].total() + len(vocab) / 10)
            for ngram in known_ngrams
        )
        return len(train_texts[lang]) * likelihood**0.25

    for doc_id, actual in collect_by_id(
        queries.document_languages(spark, str(tmp_path))
    ).items():
        (other_score, _), (best_score, lang) = sorted(
            (compute_unnormalized_posterior(texts[doc_id], lang), lang) for lang in "xy"
        )
        assert actual == (
            doc_id in held_out_ids,
            lang,
            pytest.approx(best_score / (best_score + other_score), rel=1e-4),
        )


def test_every_ngram_of_long_and_short_texts_is_counted_once():
    texts = ["", generate_text(1, 40_000), "é", "😀" * 70_000]
    totals = np.zeros(4, int)
    for text_indices, _, counts in count_ngrams(pa.array(texts), 4, 18):
        np.add.at(totals, text_indices, counts)
    assert totals.tolist() == [grams(text).total() for text in texts]


def test_edge_case_rows(spark):
    north_text = generate_text(1, 300, NORTH)
    south_text = generate_text(2, 300, SOUTH)
    model = fit_language_classifier(
        make_labelled_df(
            spark, [(north_text, "no"), (south_text, "so"), (south_text, "twin")]
        )
    )
    mixed_text = f"{generate_text(3, 2000, SOUTH)} {generate_text(4, 100_000, NORTH)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 !? \n"),
        (4, mixed_text),
        (5, south_text),
        (5, south_text),
        (None, "KRASTO"),
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model)
    assert predictions.count() == 7
    assert collect_by_id(
        predictions.selectExpr("doc_id", "lang_pred", "round(score, 2)")
    ) == {
        **dict.fromkeys([1, 2, 3], ("und", 0)),
        4: ("no", 1),
        5: ("so", 0.5),
        None: ("no", 1),
    }


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_classifier(make_labelled_df(spark, []))
    assert collect_by_id(
        identify_languages(make_documents_df(spark, ["text"]), model)
    ) == {0: ("und", 0)}
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_classifier(
            make_labelled_df(spark, [("a", "x"), ("b", "y")]), max_languages=1
        )
