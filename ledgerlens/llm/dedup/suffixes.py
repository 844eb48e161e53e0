"""Sample suffixes with minimizers so that a sparse suffix array can find every long repeat.

Each window of ``length`` bytes selects one suffix starting in it as its minimizer, based on the hash of the suffix's
leading bytes, its *head*. Identical windows select the same minimizer, and adjacent windows usually do (Roberts et
al., "Reducing storage requirements for biological sequence comparison", 2004), so only about one suffix in sixteen
is indexed. Each entry stores the bytes of the windows that selected it, so comparisons are exact and do not need
the source text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlens.llm.common.arrays import mix64, run_offsets
from ledgerlens.llm.common.batches import string_bytes
from ledgerlens.llm.common.parcels import RecordCodec, pack, unpack

_WINDOW_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SuffixShape:
    """The layout of suffix entries for repeats of ``length`` bytes."""

    length: int

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to the suffix it selects."""
        return min(30, 3 * self.length // 5)

    @property
    def head(self) -> int:
        """Number of leading bytes of a suffix that lie in every window that can select it."""
        return self.length - self.reach

    @cached_property
    def entry(self) -> np.dtype:
        """Structured dtype of a suffix entry.

        ``context`` starts ``reach`` bytes before the suffix and is zeroed outside the entry's windows.
        Bit ``n`` of ``windows`` represents the window that starts ``n`` bytes before ``position``.
        """
        context = ("context", np.uint8, (self.reach + self.length,))
        return np.dtype(
            [
                ("doc_id", np.int64),
                ("position", np.int32),
                ("windows", np.int32),
                context,
            ]
        )

    def head_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 32-bit hash of the head at every position, doubling the bytes covered at each step."""
        hashes = data.astype(np.uint32)
        for step in _doubling_shifts(self.head):
            hashes = (hashes[:-step] * 0x2C1B3C6D + hashes[step:]) * 0x9E3779B1
            hashes ^= hashes >> 15
        return hashes

    def count_heads(self, texts: pa.Array, counts: np.ndarray) -> None:
        """Increment each head's hash bucket in ``counts``. The number of buckets must be a power of two."""
        data, _ = string_bytes(texts)
        for chunk_start in range(0, len(data) - self.head + 1, _WINDOW_BATCH_SIZE):
            hashes = self.head_hashes(
                data[chunk_start : chunk_start + _WINDOW_BATCH_SIZE + self.head - 1]
            )
            np.add.at(counts, (hashes & (len(counts) - 1)).astype(np.intp), 1)

    def sample(
        self, docs: pa.RecordBatch, hot_buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of entries covering all windows in ``docs``, with hash keys that match for duplicate entries.

        The upper 32 bits of a key depend only on the head. Heads in ``hot_buckets`` are selected last to avoid
        skew: a boilerplate phrase would otherwise route all the distinct text around it to one shard.
        """
        data, offsets = string_bytes(docs["text"])
        doc_ids = docs["doc_id"].to_numpy()
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOW_BATCH_SIZE):
            chunk = data[
                chunk_start : chunk_start + _WINDOW_BATCH_SIZE + self.length - 1
            ]
            hashes = self.head_hashes(chunk)
            minimizers = self._picks(
                hashes >> 1
                | hot_buckets.take(hashes & (len(hot_buckets) - 1)).astype(np.uint32)
                << 31
            )
            bounds = run_offsets(minimizers)
            minimizers = minimizers[bounds[:-1]].astype(np.int64)
            doc_idx = np.searchsorted(offsets, chunk_start + minimizers, "right") - 1
            first_window = np.maximum(bounds[:-1], offsets[doc_idx] - chunk_start)
            last_window = np.minimum(
                bounds[1:] - 1, offsets[doc_idx + 1] - chunk_start - self.length
            )
            in_doc = first_window <= last_window
            minimizers = minimizers[in_doc]
            doc_idx = doc_idx[in_doc]
            first_window = first_window[in_doc]
            last_window = last_window[in_doc]

            entries = np.empty(len(minimizers), self.entry)
            entries["doc_id"], entries["position"] = (
                doc_ids[doc_idx],
                chunk_start + minimizers - offsets[doc_idx],
            )
            entries["windows"] = (2 << (minimizers - first_window)) - (
                1 << (minimizers - last_window)
            )
            contexts = sliding_window_view(
                np.pad(chunk, self.reach), self.reach + self.length
            )
            entries["context"] = (
                contexts[minimizers]
                * self._covered[minimizers - first_window, minimizers - last_window]
            )
            boundary_hashes = (
                hashes[first_window] * 0x2C1B3C6D + hashes[last_window + self.reach]
            )
            yield entries, mix64(hashes[minimizers]) << 32 | boundary_hashes

    def covered_bytes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each entry's windows. They overlap, so they form a single span."""
        max_offset, min_offset = _highest_and_lowest_bits(entries["windows"])
        return (
            entries["position"] - max_offset,
            entries["position"] - min_offset + self.length,
        )

    def pack(self, entries: np.ndarray) -> bytes:
        """Serialize entries, including only the context bytes that their windows cover."""
        context_bytes = entries["context"][self._in_windows(entries["windows"])]
        return pack(
            entries["doc_id"], entries["position"], entries["windows"], context_bytes
        )

    def unpack(self, payload: bytes) -> tuple[np.ndarray]:
        doc_ids, positions, windows, context_bytes = unpack(payload)
        entries = np.zeros(len(doc_ids), self.entry)
        entries["doc_id"], entries["position"], entries["windows"] = (
            doc_ids,
            positions,
            windows,
        )
        entries["context"][self._in_windows(windows)] = context_bytes
        return (entries,)

    @property
    def records(self) -> RecordCodec:
        return RecordCodec([self.entry], self.pack, self.unpack)

    def _in_windows(self, windows: np.ndarray) -> np.ndarray:
        return self._covered[_highest_and_lowest_bits(windows)]

    def _picks(self, priorities: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimizer: the leftmost head with the lowest priority value."""
        min_keys = priorities.astype(np.uint64) << 32 | np.arange(
            len(priorities), dtype=np.uint64
        )
        for step in _doubling_shifts(self.reach + 1):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        return min_keys.astype(np.uint32)

    @cached_property
    def _covered(self) -> np.ndarray:
        """Masks of the context bytes in use, indexed by how far before the suffix the first and last windows start."""
        max_offset, min_offset, position = np.ogrid[
            : self.reach + 1, : self.reach + 1, -self.reach : self.length
        ]
        return (position >= -max_offset) & (position < self.length - min_offset)


def _highest_and_lowest_bits(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the highest and lowest set bits in each mask."""
    return np.frexp(windows)[1] - 1, np.frexp(windows & -windows)[1] - 1


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts for combining an array with itself until each element covers ``width`` input elements."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
