"""Shingle sets and adaptive prefix filtering for set similarity joins.

Sort all shingles by a global order. If at most ``slack`` of a set's shingles may be missing from a similar set, at
least ``m`` of its first ``slack + m`` shingles occur in that set. The prefixes of two similar sets therefore share
at least as many tokens as the smaller of their two ``m`` values (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). A larger ``m`` means more index entries but fewer candidates to verify; it is chosen per set.
"""

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.common.arrays import (
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    to_lists,
)
from ledgerlens.llm.common.parcels import aggregate_counts
from ledgerlens.llm.common.words import hash_shingles, hash_strings, lower_words

# A token is a shingle hash with its frequency bin in the high byte, so that tokens sort rarest first.
_HASH_BITS = 56
_BINS_PER_DOUBLING = 5
# Expected candidate count for a shingle that the frequency table cannot distinguish from a unique one.
_RANDOM_CANDIDATES = 0.01


class TokenOrder(NamedTuple):
    """Global token order based on corpus-wide shingle frequencies, counted in a fixed number of hash buckets.

    Shingles in the same bucket share a count. Collisions weaken the filter but do not affect join correctness.
    """

    grades: np.ndarray
    partners_by_grade: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, width: int, bucket_bits: int) -> "TokenOrder":
        def count_shingles(batches: Batches, counts: np.ndarray) -> None:
            for batch in split_batches(batches):
                np.add.at(
                    counts,
                    _cells(shingle_sets(batch["text"], width)[0], len(counts)),
                    1,
                )

        counts = aggregate_counts(
            texts.select("text"), count_shingles, 1 << bucket_bits
        )
        counts -= counts.min()
        frequency_bins = np.minimum(
            _BINS_PER_DOUBLING * np.log2(counts + 1, dtype=np.float32), 255
        )
        excess_counts = (
            2 ** (np.arange(256) / _BINS_PER_DOUBLING) - 1 - np.median(counts)
        )
        return cls(
            frequency_bins.astype(np.uint8),
            np.maximum(excess_counts - 1, _RANDOM_CANDIDATES),
        )

    def tokens(self, shingles: np.ndarray) -> np.ndarray:
        frequency_bins = self.grades[_cells(shingles, len(self.grades))].astype(
            np.uint64
        )
        return frequency_bins << _HASH_BITS | shingles >> (64 - _HASH_BITS)

    def partners(self, tokens: np.ndarray) -> np.ndarray:
        """Estimate how many other documents contain each token."""
        return self.partners_by_grade[(tokens >> _HASH_BITS).view(np.int64)]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, flattened, and the number of hashes per text."""
    words, word_counts = lower_words(texts)
    shingles, sizes = hash_shingles(hash_strings(words), word_counts, width)
    _sort_lists_in_place(shingles, sizes)
    is_first = run_start_mask(shingles, parent_indices(sizes))
    return shingles[is_first], list_sums(is_first.astype(np.int64), sizes)


def adaptive_prefixes(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    max_matches: int,
    bucket_bits: int,
) -> DataFrame:
    """Compute each text's ``n_shingles``, fingerprint (``set_id``, ``set_check``), ``matches`` and ``prefix``."""
    broadcast_order = texts.sparkSession.sparkContext.broadcast(
        TokenOrder.of(texts, width, bucket_bits)
    )

    def compute_prefixes(batches: Batches) -> Columns:
        order = broadcast_order.value
        for batch in split_batches(batches):
            shingles, sizes = shingle_sets(batch["text"], width)
            fingerprint = (
                list_sums(hashes, sizes).view(np.int64)
                for hashes in (shingles, mix64(shingles))
            )
            tokens = order.tokens(shingles)
            _sort_lists_in_place(tokens, sizes)
            slack = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            matches = choose_required_matches(
                order.partners(tokens), sizes, slack, max_matches
            )
            prefix = tokens[
                concat_ranges(lengths_to_offsets(sizes)[:-1], slack + matches)
            ].view(np.int64)
            yield batch["doc_id"], sizes, *fingerprint, matches, to_lists(
                prefix, slack + matches
            )

    schema = "doc_id long, n_shingles long, set_id long, set_check long, matches int, prefix array<long>"
    return map_batches(texts, compute_prefixes, schema)


def choose_required_matches(
    candidate_counts: np.ndarray, sizes: np.ndarray, slack: np.ndarray, max_matches: int
) -> np.ndarray:
    """Return the number of required prefix matches that minimizes the estimated cost for each set.

    Each prefix token costs one index entry plus one index hit per candidate (``candidate_counts``). A candidate
    needs ``m`` hits to pass the filter, so at most hits / m are verified, each at a cost equal to the set's size.
    """
    matches = np.minimum(np.arange(1, max_matches + 1), (sizes - slack)[:, None])
    starts = lengths_to_offsets(sizes)[:-1, None]
    lengths = slack[:, None] + matches
    cumulative_hits = np.concatenate([[0], np.cumsum(candidate_counts)])
    hits = cumulative_hits[starts + lengths] - cumulative_hits[starts]
    costs = lengths + hits * (1 + sizes[:, None] / np.maximum(matches, 1))
    return matches[np.arange(len(sizes)), costs.argmin(axis=1)]


def _cells(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    return shingles.view(np.int64) & (num_buckets - 1)


def _sort_lists_in_place(values: np.ndarray, lengths: np.ndarray) -> None:
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:stop].sort()
