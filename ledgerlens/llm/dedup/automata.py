"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

The dictionary of recurring passages grows with the corpus, so it cannot fit in one task, and matching each document
against every dictionary partition would not scale. Instead, documents are hash-partitioned into shards, and each
shard's automaton is built only from passages whose first window occurs in that shard. Every document is scanned by
one automaton, which finds all occurrences by comparing words rather than hashes.
"""

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerlens.llm.common.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_contiguous_groups,
    split_batches,
    string_bytes,
    to_lists,
)
from ledgerlens.llm.common.documents import select_texts_with_id
from ledgerlens.llm.common.groups import apply_bloom_filter, workspace
from ledgerlens.llm.common.words import split_words, word_starts
from ledgerlens.llm.dedup.phrases import find_recurring_passages, find_candidate_windows
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.sizing import shuffle_partitions
from ledgerlens.sources.storage import materialize

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
# A state's transitions are searched linearly, so each word is encoded as two symbols from a small alphabet.
_SYMBOLS = 2


def remove_repeated_phrases(
    docs: DataFrame, width: int = 13, shard_windows: int = 1 << 17
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, removed word ``spans`` and cleaned ``text`` for each document.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace are removed if the
    word is in a window of ``width`` words that also occurs in a document with a smaller id. Windows are evaluated on
    the original text. Repeats within one document are ignored, and matches never cross document boundaries. A text
    with nothing to remove is returned unchanged.

    Null texts are treated as empty, texts shorter than a window are unchanged, and long texts are not truncated. Rows
    with a null id are dropped. Rows with the same id are not deduplicated against each other, and each is returned.
    Each automaton handles documents with about ``shard_windows`` candidate windows in total.

    There are no false positives. A repeat can be missed only through a hash collision, or when the earlier
    document shares its id with a different text.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, not {width}")
    texts = select_texts_with_id(docs)
    num_partitions = shuffle_partitions(docs.sparkSession)
    with workspace(docs.sparkSession) as work:
        windows = find_candidate_windows(texts, width, work)
        passages = find_recurring_passages(texts, windows, width, work)
        num_shards = num_partitions * max(
            math.ceil(windows.count() / shard_windows / num_partitions), 1
        )
        shard = f"pmod(xxhash64(doc_id), {num_shards}) AS shard"
        shard_fingerprints = work.store(
            apply_bloom_filter(windows, passages, ["fingerprint"])
            .selectExpr("fingerprint", shard)
            .distinct()
        )
        shard_passages = materialize(
            lookup_join(
                shard_fingerprints, passages, ["fingerprint"], spread_by=["shard"]
            ).drop("fingerprint")
        )
    partitioned = (
        shard_passages.selectExpr(
            "shard", "false AS is_document", "first_id AS doc_id", "passage AS text"
        )
        .union(texts.selectExpr(shard, "true", "doc_id", "text"))
        .repartitionById(num_partitions, expr(f"int(shard % {num_partitions})"))
        .sortWithinPartitions("shard", "is_document")
    )
    return map_contiguous_groups(partitioned, "shard", _clean_shard, _RESULT_SCHEMA)


class PhraseAutomaton:
    """Aho-Corasick automaton that matches a set of distinct passages against a sequence of words."""

    def __init__(self, passages: pa.Array):
        words, self._lengths = split_words(passages)
        self._vocabulary = words.unique()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        encoded = self._spell(words)
        offsets = (lengths_to_offsets(self._lengths) * _SYMBOLS).tolist()
        for passage_idx, (start, stop) in enumerate(pairwise(offsets)):
            self._automaton.add_word(encoded[start:stop], passage_idx)
        self._automaton.make_automaton()

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index and start and end word offsets of every match, including overlapping matches."""
        matches = (
            self._automaton.iter(self._spell(words)) if len(self._automaton) else ()
        )
        last_symbols, passage_indices = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = (last_symbols + 1) // _SYMBOLS
        return passage_indices, ends - self._lengths[passage_indices], ends

    def _spell(self, words: pa.Array) -> str:
        """Encode each word's vocabulary index as two digits from disjoint alphabets, so matches align with words."""
        base = math.isqrt(len(self._vocabulary)) + 1
        high, low = np.divmod(
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy(),
            base,
        )
        return (
            np.column_stack([high + 1, low + 1 + base])
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )


def _clean_shard(shard: int, batches: Batches) -> Columns:
    passages, documents = _split_passages_and_documents(batches)
    automaton = PhraseAutomaton(passages["text"])
    first_ids = passages["doc_id"].to_numpy()
    for batch in split_batches(documents):
        words, word_counts = split_words(batch["text"])
        word_rows = parent_indices(word_counts)
        passage_indices, starts, ends = automaton.find(words)
        is_repeat = (word_rows[starts] == word_rows[ends - 1]) & (
            first_ids[passage_indices] < batch["doc_id"].to_numpy()[word_rows[starts]]
        )
        start_counts, end_counts = (
            np.bincount(positions[is_repeat], minlength=len(word_rows) + 1)
            for positions in (starts, ends)
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        n_removed = list_sums(is_removed.astype(np.int64), word_counts)
        yield batch["doc_id"], word_counts, n_removed, _removed_spans(
            is_removed, word_rows, word_counts
        ), _remove_words(batch["text"], is_removed, word_rows)


def _split_passages_and_documents(
    batches: Batches,
) -> tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]:
    """Split a shard into its passages, which must be sorted first, and an iterator over its document batches."""
    passages = []
    for batch in batches:
        passages.append(batch[: batch["is_document"].false_count])
        if batch["is_document"].true_count:
            return pa.concat_batches(passages), chain(
                [batch[len(passages[-1]) :]], batches
            )
    return pa.concat_batches(passages), iter(())


def _removed_spans(
    is_removed: np.ndarray, word_rows: np.ndarray, word_counts: np.ndarray
) -> pa.ListArray:
    """Return the maximal spans of consecutive removed words in each text."""
    bounds = run_offsets(word_rows, is_removed)
    starts, ends = (
        positions[is_removed[bounds[:-1]]] for positions in (bounds[:-1], bounds[1:])
    )
    doc_offsets = lengths_to_offsets(word_counts)[word_rows[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return to_lists(spans, np.bincount(word_rows[starts], minlength=len(word_counts)))


def _remove_words(
    texts: pa.Array, is_removed: np.ndarray, word_rows: np.ndarray
) -> pa.Array:
    """Remove the flagged words and their trailing whitespace from the texts."""
    data, offsets = string_bytes(texts)
    starts = word_starts(data, offsets)
    ends = np.minimum(np.append(starts, len(data))[1:], offsets[word_rows + 1])
    removed_ranges = np.column_stack([starts, ends])[is_removed]
    segment_lengths = np.diff(
        np.concatenate([[0], removed_ranges.ravel(), [len(data)]])
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    lengths = np.diff(offsets) - list_sums(
        segment_lengths[1::2], np.bincount(word_rows[is_removed], minlength=len(texts))
    )
    return pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(retained_bytes),
    )
