"""Document quality classification by co-training (Blum and Mitchell, 1998).

One classifier uses a page's content, the other only its source metadata and layout. In each round both score all
unlabelled documents, and each is refitted with the other's high-confidence pseudo-labels. Both are calibrated on
out-of-fold predictions, which are also used to fit the weights that combine them.

Each classifier has two layers. Sparse terms (hashed words and bigrams, or hashed metadata values) get naive Bayes
weights from counts computed on the executors. A logistic regression then combines the summed weights with a few
dense features. To avoid target leakage, it is trained on sums computed from the counts of the other folds.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, lit, xxhash64

from ledgerlens.llm.common.arrays import list_sums, parent_indices, run_start_mask
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    from_lists,
    map_batches,
    split_batches,
    string_bytes,
    to_lists,
)
from ledgerlens.llm.common.documents import DOC_ID, TEXT
from ledgerlens.llm.common.groups import bounded_sample, workspace
from ledgerlens.llm.common.parcels import aggregate_counts
from ledgerlens.llm.filters.logistic import calibrate, fit_logistic, log_odds
from ledgerlens.llm.filters.text_features import HashedTerms, extract_text_features
from ledgerlens.sources.storage import materialize

VIEWS = ("content", "metadata")

# The view for each term kind, in order: words, bigrams and metadata values.
_TERM_KIND_VIEWS = ("content", "content", "metadata")
# Log-scaled layout features are encoded as soft steps at these values, so a linear model can fit non-linear effects.
_LAYOUT_STEPS = np.array([1, 1.5, 1.8, 2, 2.2, 2.5, 3, 4, 5, 6, 7, 8, 9])
_NUM_FOLDS = 3
# Additive smoothing: treat every term as seen in this many extra documents of average quality.
_PRIOR_DOCUMENTS = 4
# The training set is bounded in size, so a fixed number of tasks is enough to count its terms.
_EXAMPLE_TASKS = 8


class ViewModel(NamedTuple):
    """A view's calibrated weights and its out-of-fold log-odds for each ground-truth example."""

    weights: np.ndarray
    held_out: np.ndarray


class QualityModel(NamedTuple):
    """Weights per term kind and hash bucket, regression weights per view, and weights that combine the views."""

    term_weights: np.ndarray
    views: dict[str, np.ndarray]
    combination: np.ndarray


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = ("source", "lang"),
    num_rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    pseudo_labels_per_round: int = 2_000,
    threshold: float = 0.5,
    hash_bits: int = 18,
) -> DataFrame:
    """Return ``doc_id``, ``content_score``, ``metadata_score``, the combined ``score`` and ``kept`` for each row.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) for a subset of documents. ``metadata_cols`` names the columns
    of ``docs`` that describe a page's source. Each fit uses at most ``max_labelled`` labelled rows, and the limit on
    pseudo-labelled rows grows by ``pseudo_labels_per_round`` each round. Words, bigrams and metadata values each get
    2 ** ``hash_bits`` buckets. Every text is scored in full without a shuffle, once per round and once at the end.

    Null or conflicting labels are ignored, and null metadata is its own category. Null or empty texts score
    0; with no labels, all other texts score 0.5. A score equal to ``threshold`` is kept. Duplicate rows
    and null ids are scored like any other row.
    """
    categories = array(
        *(xxhash64(lit(name), docs[name]) for name in metadata_cols)
    ).cast("array<long>")
    pages = docs.select(expr(DOC_ID), expr(TEXT), categories.alias("categories"))
    with workspace(docs.sparkSession) as ws:
        valid_labels = ws.store(
            labels.where("quality IN (0, 1)")
            .groupBy(expr(DOC_ID))
            .agg(
                expr(
                    "IF(min(quality) = max(quality), int(min(quality)), NULL) AS label"
                )
            )
            .where("label IS NOT NULL")
            .join(pages, "doc_id", "left_semi")
        )
        labelled_df = ws.store(
            _sample_examples(
                pages, valid_labels.selectExpr("*", "'both' AS pupil"), max_labelled
            )
        )
        model = _fit(labelled_df, 1 << hash_bits)
        for round_idx in range(num_rounds):
            unlabelled_df = (
                _predict_log_odds(pages, model)
                .where("has_text")
                .join(valid_labels, "doc_id", "left_anti")
            )
            pseudo_labels = ws.store(
                _generate_pseudo_labels(
                    unlabelled_df, np.log(confidence / (1 - confidence))
                )
            )
            pseudo_labelled_df = ws.store(
                _sample_examples(
                    pages, pseudo_labels, (round_idx + 1) * pseudo_labels_per_round
                )
            )
            model = _fit(
                labelled_df.unionByName(pseudo_labelled_df).coalesce(_EXAMPLE_TASKS),
                1 << hash_bits,
            )
        logit_cols = {
            "content_score": "content",
            "metadata_score": "metadata",
            "score": "combined",
        }
        score_exprs = (
            f"IF(has_text, (1 + tanh({logit} / 2)) / 2, 0) AS {name}"
            for name, logit in logit_cols.items()
        )
        scored_df = _predict_log_odds(pages, model).selectExpr("doc_id", *score_exprs)
        return materialize(scored_df.withColumn("kept", col("score") >= threshold))


def extract_page_features(
    pages: pa.RecordBatch, num_buckets: int
) -> tuple[dict[str, np.ndarray], list[HashedTerms]]:
    """Extract dense features per view and hash buckets per term kind from ``text`` and ``categories``."""
    style, layout, words, bigrams = extract_text_features(pages["text"])
    steps = (
        np.tanh(2 * (layout[:, :, None] - _LAYOUT_STEPS)).reshape(len(pages), -1) / 2
    )
    terms = words, bigrams, from_lists(pages["categories"])
    return dict(zip(VIEWS, (style, steps))), [
        HashedTerms(hashes.view(np.int64) & (num_buckets - 1), n) for hashes, n in terms
    ]


def _sample_examples(pages: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` labels, join their pages and assign folds. Only the sampled pages are shuffled."""
    sampled_labels = broadcast(bounded_sample(labels, "doc_id, pupil", max_rows))
    examples = (
        pages.where("text != ''")
        .join(sampled_labels, "doc_id")
        .dropDuplicates(["doc_id", "pupil"])
    )
    return examples.selectExpr(
        "*", f"crc32(string(doc_id)) % {_NUM_FOLDS} AS fold"
    ).repartition(_EXAMPLE_TASKS, "doc_id")


def _generate_pseudo_labels(predictions: DataFrame, min_log_odds: float) -> DataFrame:
    """Use each view's confident predictions as labels for the other view, unless it confidently disagrees."""
    unpivot_expr = "stack(2, 'metadata', content, metadata, 'content', metadata, content) AS (pupil, taught, own)"
    return (
        predictions.selectExpr("doc_id", unpivot_expr)
        .where(
            f"abs(taught) >= {min_log_odds}D AND -sign(taught) * own < {min_log_odds}D AND doc_id IS NOT NULL"
        )
        .selectExpr("doc_id", "int(taught > 0) AS label", "pupil")
    )


def _predict_log_odds(pages: DataFrame, model: QualityModel) -> DataFrame:
    """Predict each page's log-odds of being high quality, per view and combined."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Batches) -> Columns:
        term_weights, views, combination = broadcast_model.value
        for batch in split_batches(batches):
            features = _build_view_features(
                batch, term_weights[None], np.zeros(len(batch), int)
            )
            logits = [log_odds(views[view], features[view]) for view in VIEWS]
            has_text = np.diff(string_bytes(batch["text"])[1]) > 0
            yield batch["doc_id"], has_text, *logits, log_odds(
                combination, np.column_stack(logits)
            )

    return map_batches(
        pages,
        predict_batches,
        "doc_id long, has_text boolean, content double, metadata double, combined double",
    )


def _build_view_features(
    pages: pa.RecordBatch, weights_by_fold: np.ndarray, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Build each view's feature matrix: dense features, then the arcsinh-scaled sum and mean weight per term kind."""
    features, terms = extract_page_features(pages, weights_by_fold.shape[-1])
    for kind, (view, (buckets, counts)) in enumerate(zip(_TERM_KIND_VIEWS, terms)):
        total = list_sums(
            weights_by_fold[np.repeat(folds, counts), kind, buckets], counts
        )
        features[view] = np.column_stack(
            [features[view], np.arcsinh(total), total / np.maximum(counts, 1)]
        )
    return features


def _fit(examples: DataFrame, num_buckets: int) -> QualityModel:
    shape = (_NUM_FOLDS, 2, len(_TERM_KIND_VIEWS), num_buckets)
    counts = aggregate_counts(
        examples, partial(_count_terms, shape), int(np.prod(shape))
    ).reshape(shape)
    weights_by_fold = np.array(
        [_term_weights(counts.sum(axis=0) - fold_counts) for fold_counts in counts]
    )
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights_by_fold)
    schema = "doc_id long, pupil string, fold long, label int, content array<double>, metadata array<double>"
    table = map_batches(
        examples, partial(_featurize_examples, broadcast_weights), schema
    ).toArrow()
    broadcast_weights.destroy()
    table = table.sort_by([("doc_id", "ascending"), ("pupil", "ascending")])
    target_views, folds, labels = (
        table[name].to_numpy() for name in ("pupil", "fold", "label")
    )
    dummy_batch = pa.record_batch(
        {"text": [""], "categories": pa.array([[]], pa.list_(pa.int64()))}
    )
    is_ground_truth = target_views == "both"
    view_models = {}
    for view, dummy_features in _build_view_features(
        dummy_batch, weights_by_fold, np.zeros(1, int)
    ).items():
        features = from_lists(table[view].combine_chunks())[0].reshape(
            -1, dummy_features.shape[1]
        )
        mask = is_ground_truth | (target_views == view)
        view_models[view] = _fit_view(
            features[mask], labels[mask], folds[mask], is_ground_truth[mask]
        )
    weights = {view: model.weights for view, model in view_models.items()}
    return QualityModel(
        weights_by_fold.mean(axis=0),
        weights,
        _fit_view_weights(view_models, labels[is_ground_truth]),
    )


def _count_terms(shape: tuple[int, ...], batches: Batches, counts: np.ndarray) -> None:
    """Accumulate document frequencies by fold, label, term kind and bucket. A term counts once per example."""
    for batch in split_batches(batches):
        target_views, folds, labels = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("pupil", "fold", "label")
        )
        for kind, (rows, buckets) in enumerate(_distinct_terms(batch, shape[-1])):
            mask = np.isin(target_views, ["both", _TERM_KIND_VIEWS[kind]])[rows]
            np.add.at(
                counts,
                np.ravel_multi_index((folds[rows], labels[rows], kind, buckets), shape)[
                    mask
                ],
                1,
            )


def _distinct_terms(
    pages: pa.RecordBatch, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for terms in extract_page_features(pages, num_buckets)[1]:
        keys = np.sort(parent_indices(terms.counts) * num_buckets + terms.hashes)
        yield np.divmod(keys[run_start_mask(keys)], num_buckets)


def _term_weights(counts: np.ndarray) -> np.ndarray:
    """Return the log-ratio of each term's rate in positive versus negative examples, or 0 for unseen terms."""
    totals = counts.sum(axis=2, keepdims=True) + 1
    negative, positive = counts / (totals / totals.sum(axis=0)) + _PRIOR_DOCUMENTS
    return np.log(positive / negative)


def _featurize_examples(weights_by_fold: Broadcast, batches: Batches) -> Columns:
    for batch in split_batches(batches):
        features = _build_view_features(
            batch, weights_by_fold.value, batch["fold"].to_numpy()
        )
        feature_cols = (
            to_lists(matrix.ravel(), np.full(*matrix.shape))
            for matrix in features.values()
        )
        yield *batch.select(["doc_id", "pupil", "fold", "label"]).columns, *feature_cols


def _fit_view(
    features: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
    is_ground_truth: np.ndarray,
) -> ViewModel:
    """Average the cross-validation fits and calibrate them on out-of-fold predictions for ground-truth labels."""
    oof_logits = np.zeros(len(labels))
    fold_weights = []
    for holdout in (folds == fold for fold in range(_NUM_FOLDS)):
        fold_weights.append(
            fit_logistic(
                features[~holdout],
                labels[~holdout],
                np.zeros(features.shape[1] + 1),
                penalty=0.1,
            )
        )
        oof_logits[holdout] = log_odds(fold_weights[-1], features[holdout])
    slope, intercept = calibrate(
        oof_logits[is_ground_truth, None], labels[is_ground_truth], np.array([1.0, 0.0])
    )
    weights = slope * np.mean(fold_weights, axis=0)
    weights[-1] += intercept
    return ViewModel(weights, slope * oof_logits[is_ground_truth] + intercept)


def _fit_view_weights(models: dict[str, ViewModel], labels: np.ndarray) -> np.ndarray:
    """Fit weights for the views' log-odds. The prior assumes independence: their sum minus the base-rate log-odds."""
    prior = np.array([1, 1, -np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))])
    return calibrate(
        np.column_stack([models[view].held_out for view in VIEWS]), labels, prior
    )
