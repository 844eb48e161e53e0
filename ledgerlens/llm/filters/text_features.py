"""Text content and layout features for the quality classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlens.llm.common.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
    run_offsets,
)
from ledgerlens.llm.common.batches import string_bytes
from ledgerlens.llm.common.words import hash_shingles, hash_strings, lower_words

# Byte classes: lower case, upper case, digits, prose punctuation, other symbols and non-ASCII.
_BYTE_CLASSES = (
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    range(128, 256),
)


class HashedTerms(NamedTuple):
    """Flattened term hashes for a batch of texts, with the number of terms per text."""

    hashes: np.ndarray
    counts: np.ndarray


def byte_counts(texts: pa.Array) -> np.ndarray:
    """Return a 256-bin byte histogram for each text."""
    data, offsets = string_bytes(texts)
    return np.bincount(
        parent_indices(np.diff(offsets)) << 8 | data, minlength=len(texts) << 8
    ).reshape(-1, 256)


def entropy(counts: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy in bits of each row of counts, or 0 for an all-zero row."""
    rows, columns = np.nonzero(counts)
    probabilities = counts[rows, columns] / counts.sum(axis=1)[rows]
    return np.bincount(rows, -probabilities * np.log2(probabilities), len(counts))


def extract_text_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, HashedTerms, HashedTerms]:
    """Return style and layout feature matrices with one row per text, plus hashed words and bigrams.

    Layout features describe only a text's size and shape, not its content.
    """
    counts, (words, n_words) = byte_counts(texts), lower_words(texts)
    hashes = hash_strings(words)
    text_idx = parent_indices(n_words)
    n_bytes = counts.sum(axis=1)
    n_lines = counts[:, ord("\n")] + 1
    inv_n_words = 1 / np.maximum(n_words, 1)

    class_ratios = [
        counts[:, list(byte_class)].sum(axis=1) / np.maximum(n_bytes, 1)
        for byte_class in _BYTE_CLASSES
    ]
    short_word_ratio = (
        list_sums((np.diff(string_bytes(words)[1]) <= 3).astype(np.int64), n_words)
        * inv_n_words
    )
    adjacent_repeat_ratio = (
        list_sums((~run_start_mask(hashes, text_idx)).astype(np.int64), n_words)
        * inv_n_words
    )
    repeat_ratios = [
        *_repetition_ratios(hashes, n_words),
        *_repetition_ratios(*hash_shingles(hashes, n_words, 3)),
    ]
    style = np.column_stack(
        [
            *class_ratios,
            entropy(counts) / 8,
            short_word_ratio,
            adjacent_repeat_ratio,
            *repeat_ratios,
        ]
    )
    layout = np.column_stack(
        [n_bytes, n_lines, n_bytes / n_lines, n_words / n_lines, n_bytes * inv_n_words]
    )
    return (
        np.sqrt(style),
        np.log1p(layout),
        HashedTerms(hashes, n_words),
        HashedTerms(*hash_shingles(hashes, n_words, 2)),
    )


def _repetition_ratios(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of each list that repeats an earlier element, and the fraction that repeats the mode."""
    keys = np.sort(parent_indices(lengths) << 40 | (hashes >> 24).view(np.int64))
    bounds = run_offsets(keys)
    n_distinct = np.diff(np.searchsorted(bounds, lengths_to_offsets(lengths)))
    max_repeats = np.zeros(len(lengths), int)
    np.maximum.at(max_repeats, parent_indices(n_distinct), np.diff(bounds) - 1)
    return (lengths - n_distinct) / np.maximum(lengths, 1), max_repeats / np.maximum(
        lengths, 1
    )
