import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import queries
from ledgerlens.sources.storage import materialize
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import measured

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    passage = generate_text(50, 60)
    texts = {
        1: generate_text(1, 50_000),
        2: None,
        3: "12 34 !!",
        4: generate_text(4, 200),
        5: generate_text(4, 200),
        6: generate_text(6, 200),
        7: apply_random_edits(generate_text(6, 200), 7, 2),
        8: f"{generate_text(8, 200)} é{passage}",
        9: f"{generate_text(9, 200)} ©{passage}",
        10: passage,
        11: "",
        None: generate_text(12, 20),
    }
    rows = [
        (doc_id, text, None if doc_id == 6 else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs, ids_by_stage = (
        with_conflicting_columns(spark.createDataFrame([*rows, rows[0]], COLUMNS)),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, ""))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_by_stage == [
        [1, 1, 4, 5, 6, 7, 8, 9, 10],
        [1, 5, 6, 7, 8, 9, 10],
        [1, 5, 6, 8, 9, 10],
        [1, 5, 6, 8, 9],
    ]

    # The characters before the passage in documents 8 and 9 share their last UTF-8 byte, so the one in 9 is removed too.
    expected_texts = {n: texts[n] for n in (1, 5, 6, 8)} | {
        9: f"{generate_text(9, 200)} "
    }
    assert {
        row.doc_id: (row.text, row.n_chars, row.kept) for row in docs.collect()
    } == {n: (text, len(text), "clash") for n, text in expected_texts.items()}
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
    )
    pieces = sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect())
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (
            text,
            queries.END_ID,
        )


@pytest.mark.parametrize(
    ("stage", "ids"),
    list(enumerate([[2, 3, 4], [1, 2, 3, 4], *[[1, 2, 3, 4, 4]] * 2], 1)),
)
def test_downstream_stages_handle_null_and_empty_texts_and_duplicate_rows(
    spark, stage, ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, generate_text(4, 30)),
        (4, generate_text(4, 30)),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*row, None, None, None) for row in rows], COLUMNS)
    )
    docs = docs.selectExpr("*", "1 AS document")
    assert (
        sorted(
            row.doc_id
            for row in corpus_pipeline.STAGES[stage][1](spark, docs, "").collect()
        )
        == ids
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.cut_repeated_passages]
)
def test_unchanged_documents_are_not_shuffled(spark, settings, stage):
    docs = materialize(
        spark.range(3000).selectExpr(
            "id AS doc_id", "sha2(string(greatest(id, 10)), 256) AS text"
        )
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned = stage(spark, docs, "")
        with measured(spark) as metrics:
            assert len(cleaned.collect()) == 2990
    assert metrics.rows_shuffled < 100


def test_language_filter_evaluates_rows_with_the_same_id_independently(spark):
    rows = [
        (1, generate_text(1, 30)),
        (1, "12 34"),
        (1, None),
        (2, ""),
        (3, generate_text(3, 30)),
        (3, generate_text(3, 30)),
        (3, "!"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame([(*row, "xx", None, None) for row in rows], COLUMNS)
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs.selectExpr("*", "1 AS document"), ""
    )
    assert sorted(row[:2] for row in filtered_df.collect()) == [
        rows[0],
        rows[4],
        rows[5],
    ]


def test_run_writes_packed_pieces(spark, sample_dir, tmp_path):
    packed = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert all(str(tmp_path) in file for file in packed.inputFiles())
    assert 160 < packed.select("doc_id").distinct().count() < 190


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
