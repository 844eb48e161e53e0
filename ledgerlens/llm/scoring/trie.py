"""One shard of an n-gram model: a trie with Elias-Fano encoded levels, stored in a file that tasks memory-map.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets" (2017).
In each level, word ids are sorted within their context and offset by the last value of the previous context.
This makes the whole level one increasing sequence, so a word lookup is a single successor query.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlens.llm.common.arrays import (
    unique_with_inverse,
    lengths_to_offsets,
    run_start_mask,
)
from ledgerlens.llm.common.batches import to_lists
from ledgerlens.llm.scoring.elias_fano import EliasFano
from ledgerlens.sources.storage import resolve_task_file_system

# Quantisation codes for probabilities 1 and 0.
CERTAIN, ABSENT = 0, 255

_SEARCH_BATCH_SIZE = 1 << 15


class Smoothing(NamedTuple):
    """Interpolated absolute discounting, with probabilities quantised to one byte on a log scale.

    P(word | context) = probability + weight * P(word | context without its first word).
    """

    discount: float
    tokens: int

    def probabilities(
        self, counts: np.ndarray, context_counts: np.ndarray
    ) -> np.ndarray:
        return self._codes((counts - self.discount) / context_counts)

    def weights(self, successors: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        return self._codes(
            np.where(successors > 0, self.discount * successors / context_counts, 1)
        )

    def values(self) -> np.ndarray:
        """Return the codebook that maps each quantisation code to its probability."""
        return np.append(np.exp(self._step * np.arange(ABSENT)), 0)

    @property
    def _step(self) -> float:
        return np.log(min(self.discount, 1 - self.discount) / max(self.tokens, 1)) / (
            ABSENT - 1
        )

    def _codes(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(np.log(probabilities) / self._step).astype(np.uint8)


class TrieLevel(NamedTuple):
    """One trie level. ``pointers`` and ``weights`` are indexed by parent node, the other fields by child node."""

    pointers: EliasFano
    words: EliasFano
    weights: np.ndarray
    probabilities: np.ndarray

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or -1 if missing. Input should be grouped by parent."""
        nodes = np.empty(len(words), np.int64)
        for start in range(0, len(words), _SEARCH_BATCH_SIZE):
            batch = slice(start, start + _SEARCH_BATCH_SIZE)
            nodes[batch] = self._search(parents[batch], words[batch])
        return nodes

    def _search(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        is_run_start = run_start_mask(parents)
        contexts = parents[is_run_start]
        inverse = np.cumsum(is_run_start) - 1
        base_offsets = self.words.at(self.pointers.at(contexts))
        indices, is_match = self.words.successor(base_offsets[inverse] + words + 1)
        return np.where(
            is_match & (indices <= self.pointers.at(contexts + 1)[inverse]),
            indices - 1,
            -1,
        )


class Trie(NamedTuple):
    levels: list[TrieLevel]

    @classmethod
    def of(
        cls,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        first_word_counts: np.ndarray,
        smoothing: Smoothing,
    ) -> "Trie":
        """Build a trie from n-grams given as one array per position, zero-padded if truncated at the end of a text.

        ``first_word_counts`` is the frequency of each n-gram's first word across all shards.
        """
        levels = []
        rows = np.arange(len(counts))
        nodes = np.zeros(len(counts), np.int64)
        totals = np.ones(1)
        for words in ngrams:
            rows, nodes = rows[words[rows] > 0], nodes[words[rows] > 0]
            parents, children, nodes = _distinct_edges(nodes, words[rows])
            successors = np.bincount(parents, minlength=len(totals))
            gaps = np.where(
                run_start_mask(parents), children + 1, np.diff(children, prepend=0)
            )
            encoded_edges = EliasFano.of(lengths_to_offsets(successors)), EliasFano.of(
                lengths_to_offsets(gaps)
            )
            node_counts = np.bincount(nodes, counts[rows], len(children))
            if levels:
                codes = smoothing.weights(successors, totals), smoothing.probabilities(
                    node_counts, totals[parents]
                )
            else:
                codes, node_counts[nodes] = (
                    np.zeros((2, 0), np.uint8),
                    first_word_counts[rows],
                )
            levels.append(TrieLevel(*encoded_edges, *codes))
            totals = node_counts
        return cls(levels)

    def look_up(self, ngrams: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the weight and probability codes for every word after the first in each n-gram."""
        size = len(ngrams[0])
        codes = []
        rows = np.arange(size)
        nodes = np.zeros(size, np.int64)
        for depth, (level, words) in enumerate(zip(self.levels, ngrams)):
            parents, children, inverse = _distinct_edges(nodes, words[rows])
            child_nodes = level.children(parents, children)[inverse]
            if depth:
                weights = np.full(size, CERTAIN, np.uint8)
                probabilities = np.full(size, ABSENT, np.uint8)
                weights[rows] = level.weights[nodes]
                probabilities[rows[child_nodes >= 0]] = level.probabilities[
                    child_nodes[child_nodes >= 0]
                ]
                codes += [weights, probabilities]
            rows = rows[child_nodes >= 0]
            nodes = child_nodes[child_nodes >= 0]
        return codes

    def successor_counts(self, words: np.ndarray) -> np.ndarray:
        """Count the distinct successors of each given word in this shard."""
        nodes = self.levels[0].children(np.zeros_like(words), words)
        pointers = self.levels[1].pointers
        return pointers.at(nodes + 1) - pointers.at(np.maximum(nodes, 0))

    def write(self, uri: str) -> None:
        """Write the trie as a single-row Arrow file. The write is atomic, so task retries are safe."""
        arrays = [
            array
            for level in self.levels
            for array in (*level.pointers, *level.words, *level[2:])
        ]
        row = pa.table(
            {
                str(index): to_lists(array, [len(array)])
                for index, array in enumerate(arrays)
            }
        )
        file_system, path = resolve_task_file_system(uri)
        file_system.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, row.schema
        ) as writer:
            writer.write(row)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map the trie from a mounted file system, or read it into memory from HDFS or an object store."""
        file_system, path = resolve_task_file_system(uri)
        row = pa.ipc.open_file(file_system.open_input_file(path)).get_batch(0)
        arrays = [column.values.to_numpy() for column in row.columns]
        n_fields = len(EliasFano._fields)
        per_level = (
            arrays[start : start + 2 * n_fields + 2]
            for start in range(0, len(arrays), 2 * n_fields + 2)
        )
        return cls(
            [
                TrieLevel(
                    EliasFano(*level[:n_fields]),
                    EliasFano(*level[n_fields:-2]),
                    *level[-2:],
                )
                for level in per_level
            ]
        )


def _distinct_edges(
    nodes: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (node, word) pairs and the inverse index of each input pair."""
    word_bits = int(words.max(initial=0)).bit_length()
    edge_keys, inverse = unique_with_inverse(nodes << word_bits | words)
    return edge_keys >> word_bits, edge_keys & ((1 << word_bits) - 1), inverse
