"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.arrays import lengths_to_offsets, run_offsets
from ledgerlens.llm.common.batches import Batches, Columns, map_batches, split_batches
from ledgerlens.llm.common.documents import DOC_ID, VALID_TEXT
from ledgerlens.llm.common.parcels import aggregate_counts

UNDETERMINED = "und"

_CHAR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model. ``log_probabilities`` has one row per language and one column per hash bucket."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int
    bucket_bits: int

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for text_idx, buckets, counts in count_ngrams(
            texts, self.longest_gram, self.bucket_bits
        ):
            starts = run_offsets(text_idx)[:-1]
            for sums, weights in zip(log_likelihoods, self.log_probabilities):
                sums[text_idx[starts]] += np.add.reduceat(
                    weights[buckets] * counts, starts
                )
        # Each character is counted once per n-gram length, so rescale to avoid overconfidence.
        scores = self.log_priors + log_likelihoods.T / self.longest_gram
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_language_classifier(
    docs: DataFrame,
    longest_gram: int = 4,
    bucket_bits: int = 18,
    smoothing: float = 0.1,
    max_languages: int = 200,
) -> LanguageClassifier:
    """Fit a classifier on the full ``text`` of every row with non-null ``lang`` and ``text``.

    The model uses four bytes per language and bucket. More than ``max_languages`` distinct labels raise a
    ``ValueError``, which bounds the data collected and broadcast. Duplicate rows are each counted.
    """
    labelled_df = docs.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr(
        "lang", VALID_TEXT
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(max_languages + 1).collect())
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"there are more than max_languages={max_languages} values of lang"
        )
    languages = tuple(doc_counts)

    def accumulate_counts(batches: Batches, totals: np.ndarray) -> None:
        for batch in split_batches(batches):
            labels = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for text_idx, buckets, counts in count_ngrams(
                batch["text"], longest_gram, bucket_bits
            ):
                np.add.at(totals, labels[text_idx] << bucket_bits | buckets, counts)

    totals = aggregate_counts(
        labelled_df, accumulate_counts, len(languages) << bucket_bits
    ).reshape(-1, 1 << bucket_bits)
    seen = totals.any(axis=0)
    probabilities = (totals + smoothing) / (
        totals.sum(axis=1, keepdims=True) + smoothing * max(seen.sum(), 1)
    )
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    # Zero out n-grams unseen in training; otherwise they would favour the language with the least text.
    log_probabilities = (np.log(probabilities) * seen).astype(np.float32)
    return LanguageClassifier(
        languages, log_priors, log_probabilities, longest_gram, bucket_bits
    )


def identify_languages(
    docs: DataFrame, classifier: LanguageClassifier, carry: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its posterior probability ``score`` per row, using only the full text.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows and null ids get no special handling.
    ``carry`` is passed through as the ``carried`` column, which avoids a join back to ``docs``.
    """
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    texts_df = docs.select(*exprs(DOC_ID, VALID_TEXT), *passthrough_cols)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(classifier)

    def predict_batches(batches: Batches) -> Columns:
        model = broadcast_model.value
        lang_codes = pa.array([UNDETERMINED, *model.languages])
        for batch in split_batches(batches):
            scores = np.zeros((len(batch), len(lang_codes)))
            if model.languages:
                has_letter = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                    zero_copy_only=False
                )
                scores[:, 1:] = model.posteriors(batch["text"]) * has_letter[:, None]
            yield batch["doc_id"], lang_codes.take(scores.argmax(axis=1)), scores.max(
                axis=1
            ), *batch.columns[2:]

    prediction_schema = StructType.fromDDL(
        "doc_id long, lang_pred string, score double"
    )
    return map_batches(
        texts_df,
        predict_batches,
        StructType([*prediction_schema, *texts_df.schema[2:]]),
    )


def count_ngrams(
    texts: pa.Array, max_n: int, bucket_bits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield partial n-gram counts in sparse COO format: rows (texts), columns (buckets) and counts to be summed.

    Texts are lower-cased and padded with a space at each end, so the first and last words also have boundaries.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    characters = "".join(padded)
    key_type = np.uint32 if len(texts) << bucket_bits <= 1 << 32 else np.uint64
    row_keys = np.arange(len(texts), dtype=key_type) << bucket_bits
    for start in range(0, len(characters), _CHAR_BATCH_SIZE):
        stop = start + _CHAR_BATCH_SIZE + max_n - 1
        code_points = np.frombuffer(
            characters[start:stop].encode("utf-32-le"), np.uint32
        )
        rows = np.repeat(row_keys, np.diff(offsets.clip(start, stop)))
        hashes = np.ones(len(code_points), np.uint32)
        keys = []
        for shift in range(min(max_n, len(code_points))):
            size = min(_CHAR_BATCH_SIZE, len(code_points) - shift)
            hashes = (hashes[:size] + code_points[shift : shift + size]) * 0x9E3779B1
            hashes ^= hashes >> 15
            in_same_text = rows[:size] == rows[shift : shift + size]
            keys.append((rows[:size] | hashes >> (32 - bucket_bits))[in_same_text])
        sorted_keys = np.sort(np.concatenate(keys))
        bounds = run_offsets(sorted_keys)
        unique_keys = sorted_keys[bounds[:-1]].astype(np.int64)
        yield unique_keys >> bucket_bits, unique_keys & (
            (1 << bucket_bits) - 1
        ), np.diff(bounds)
