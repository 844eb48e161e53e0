"""Leveled suffix arrays using the logarithmic method (Bentley and Saxe, "Decomposable searching problems", 1980).

Each new batch of suffixes is sorted, probed against every level for matching heads, and added as a new level.
Levels of similar size are merged, so there are O(log n) levels and each suffix is merged O(log n) times.
"""

from typing import NamedTuple

import numpy as np

from ledgerlens.llm.common.arrays import (
    concat_ranges,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from ledgerlens.llm.dedup.suffixes import SuffixShape


class SuffixArray(NamedTuple):
    """Entries sorted bytewise by suffix, with their heads as binary search keys."""

    entries: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, entries: np.ndarray, shape: SuffixShape) -> "SuffixArray":
        """Build a suffix array by sorting the entries. Presorted runs are merged in linear time."""
        entries = entries.take(
            np.argsort(
                _as_byte_strings(entries["context"][:, shape.reach :]), kind="stable"
            )
        )
        return cls(
            entries, _as_byte_strings(entries["context"][:, shape.reach : shape.length])
        )

    def scan(self, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up sorted, distinct ``heads``. Return the indices of the heads found and of all matching entries."""
        starts = np.searchsorted(self.heads, heads)
        found = np.flatnonzero(starts < len(self.heads))
        found = found[self.heads[starts[found]] == heads[found]]
        stops = np.searchsorted(self.heads, heads[found], "right")
        return found, concat_ranges(starts[found], stops - starts[found])


class SuffixLevels:
    """The levels of one shard, largest first. Identical windows are retained only for the lowest document id.

    The size therefore scales with the amount of distinct text, regardless of the number or order of duplicates.
    ``untouched`` is the number of leading restored levels that no merge has replaced.
    """

    def __init__(self, shape: SuffixShape):
        self.shape = shape
        self.levels: list[SuffixArray] = []
        self.untouched = 0

    def restore(self, entries: np.ndarray) -> None:
        """Restore the next level persisted by a previous run."""
        self.levels.append(SuffixArray.of(entries, self.shape))
        self.untouched += 1

    def add(self, entries: np.ndarray) -> np.ndarray:
        """Insert a batch and return the new or existing entries found to be repeated.

        Their ``windows`` masks contain only the windows that also occur in a document with a lower id.
        """
        batch = SuffixArray.of(entries, self.shape)
        repeats = self._settle(self._long_matches(batch))
        while self.levels and _size_class(self.levels[-1]) <= _size_class(batch):
            merged = np.concatenate([self.levels.pop().entries, batch.entries])
            batch = SuffixArray.of(merged.compress(merged["windows"] != 0), self.shape)
        self.untouched = min(self.untouched, len(self.levels))
        self.levels.append(batch)
        return repeats

    def _long_matches(self, batch: SuffixArray) -> list[tuple[SuffixArray, np.ndarray]]:
        """For each level and the batch, return the indices of suffixes that share a head with another new suffix."""
        bounds = run_offsets(batch.heads)
        heads = batch.heads[bounds[:-1]]
        sizes = np.diff(bounds)
        is_matched, matches = sizes > 1, []
        for level in self.levels:
            found, indices = level.scan(heads)
            is_matched[found] = True
            matches.append((level, indices))
        return [*matches, (batch, np.flatnonzero(np.repeat(is_matched, sizes)))]

    def _settle(self, matches: list[tuple[SuffixArray, np.ndarray]]) -> np.ndarray:
        candidates = np.concatenate(
            [array.entries.take(indices) for array, indices in matches]
        )
        repeated_bits = candidates["windows"] = _find_repeated_windows(
            candidates, self.shape
        )
        for array, indices in matches:
            array.entries["windows"][indices] &= ~repeated_bits[: len(indices)]
            repeated_bits = repeated_bits[len(indices) :]
        return candidates.compress(candidates["windows"] != 0)


def _find_repeated_windows(entries: np.ndarray, shape: SuffixShape) -> np.ndarray:
    """Return a bitmask per entry of its windows that also occur in an entry with a lower document id.

    A window consists of some bytes before the suffix followed by a prefix of the suffix. Sorting once by suffix
    and once by the reversed preceding bytes makes entries that match on either part adjacent in that order.
    """
    forward_order, forward_lcp = _argsort_with_lcp(entries["context"][:, shape.reach :])
    backward_order, backward_lcp = _argsort_with_lcp(
        entries["context"][forward_order, shape.reach - 1 :: -1]
    )
    doc_ids = entries["doc_id"][forward_order]
    windows = entries["windows"][forward_order]
    backward_rank = stable_argsort(backward_order)
    repeated_bits = np.zeros(len(entries), np.int32)
    for offset in range(shape.reach + 1):
        candidates = np.flatnonzero(windows & (1 << offset) != 0)
        forward_groups = np.cumsum(forward_lcp < shape.length - offset)[candidates]
        is_run_start = run_start_mask(forward_groups)
        has_match = ~(is_run_start & np.roll(is_run_start, -1))
        candidates = candidates[has_match]
        forward_groups = forward_groups[has_match]
        window_keys = (
            forward_groups * (len(entries) + 1)
            + np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
        )
        order = stable_argsort(window_keys)
        candidates = candidates[order]
        bounds = run_offsets(window_keys[order])
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[candidates], bounds[:-1]), np.diff(bounds)
        )
        repeated_bits[forward_order[candidates[doc_ids[candidates] > min_doc_ids]]] |= (
            1 << offset
        )
    return repeated_bits


def _argsort_with_lcp(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of byte strings and each one's longest common prefix (LCP) length with its predecessor."""
    strings = _as_byte_strings(rows)
    order = np.argsort(strings, kind="stable")
    sorted_rows = strings[order].view(np.uint8).reshape(rows.shape)
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_rows[1:] != sorted_rows[:-1]
    return order, mismatches.argmax(axis=1)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).reshape(-1).view(f"S{rows.shape[1]}")


def _size_class(array: SuffixArray) -> int:
    return len(array.entries).bit_length()
