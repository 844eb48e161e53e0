"""Build a frequency-ranked vocabulary and encode documents as streams of word ids.

The vocabulary grows with the corpus, so it is never broadcast. Each block of documents joins only its distinct
words against it, so a word contributes one join row per block regardless of its frequency.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, lit, monotonically_increasing_id

from ledgerlens.functions.expressions import exprs
from ledgerlens.llm.common.arrays import lengths_to_offsets, chunk_slices
from ledgerlens.llm.common.batches import Batches, Columns, blocks, map_batches, whole
from ledgerlens.llm.common.documents import DOC_ID, TEXT
from ledgerlens.llm.common.parcels import (
    PAYLOAD_SCHEMA,
    RecordCodec,
    coalesce_parts,
    map_by_address,
    pack,
    unpack,
)
from ledgerlens.llm.common.words import lower_words
from ledgerlens.llm.tokens.chunks import ChunkedTexts
from ledgerlens.operators.ordering import number_rows

# End-of-text token, also used as the context of a text's first word. Real words are never empty.
END_TOKEN = ""

_BLOCK_BYTES = 20 << 20
_STREAM_TOKENS = 1 << 19
_WORD_BATCH_SIZE = 1 << 16
_COMMON_IDS = 1 << 15
# Record layout: (block-local word code, global word id).
_WORD_ID_CODEC = RecordCodec([np.int32, np.int64])


class WordCounts(NamedTuple):
    """Run-length encoded word frequencies: run k starts at id ``first_ids[k]`` and has frequency ``counts[k]``.

    Id 0 is the unknown word. Distinct counts sum to at most the token count N, so there are fewer than
    sqrt(2 N) of them.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        aggregates = exprs(
            "count(*) AS words", f"max(IF(word = '{END_TOKEN}', word_id, 0)) AS end_id"
        )
        histogram = (
            vocabulary.groupBy("count")
            .agg(*aggregates)
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts, num_words, end_ids = (column.to_numpy() for column in histogram.columns)
        return cls(
            lengths_to_offsets(np.append(1, num_words)),
            np.append(0, counts),
            int(end_ids.max(initial=0)),
        )

    @property
    def words(self) -> int:
        return int(self.first_ids[-1]) - 1

    @property
    def tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts)

    def count(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[find_id_ranges(self.first_ids, word_ids)]

    def origins(self) -> np.ndarray:
        """Return base offsets: with tokens sorted by id, a word in run k starts at ``origins[k] + id * counts[k]``."""
        return (
            lengths_to_offsets(np.diff(self.first_ids) * self.counts)[:-1]
            - self.first_ids[:-1] * self.counts
        )


def find_id_ranges(first_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return the index of the range containing each id, where ranges start at ``first_ids``.

    Most ids are small and are resolved with a lookup table instead of a binary search.
    """
    range_indices = (
        np.searchsorted(first_ids, np.arange(_COMMON_IDS), "right") - 1
    ).take(word_ids, mode="clip")
    rare_indices = np.flatnonzero(word_ids >= _COMMON_IDS)
    range_indices[rare_indices] = (
        np.searchsorted(first_ids, word_ids[rare_indices], "right") - 1
    )
    return range_indices


def build_word_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Dictionary-encode the words in each block of documents. Materialize the result to make block ids stable.

    Each block produces two kinds of rows. Dictionary rows hold a distinct ``word``, its ``code`` and its ``count``
    in documents where ``is_training`` is true. Document rows hold a batch of ``doc_ids`` and, packed into
    ``positions``, their token codes, lengths and training flags.
    """

    def encode_blocks(batches: Batches) -> Columns:
        for block_id, block_batches in enumerate(
            blocks(batches, _BLOCK_BYTES), TaskContext.get().partitionId() << 32
        ):
            rows, words, codes, lengths = ChunkedTexts.of(block_batches, lower_words)
            words = pa.concat_arrays([pa.array([END_TOKEN]), words])
            offsets = lengths_to_offsets(lengths)
            train_mask = rows["learn"].to_numpy(zero_copy_only=False)
            counts = np.zeros(len(words), np.int64)
            for span in chunk_slices(lengths + 1, _STREAM_TOKENS):
                tokens = np.insert(
                    codes[offsets[span.start] : offsets[span.stop]] + 1,
                    np.cumsum(lengths[span]),
                    0,
                )
                np.add.at(
                    counts, tokens[np.repeat(train_mask[span], lengths[span] + 1)], 1
                )
                positions = pack(tokens, lengths[span] + 1, train_mask[span])
                yield [block_id], [None], [None], [None], [
                    rows["doc_id"][span].to_pylist()
                ], [positions]
            for idx in np.array_split(
                np.arange(len(words)), 1 + len(words) // _WORD_BATCH_SIZE
            ):
                yield np.full(len(idx), block_id), words.take(idx), idx, counts[idx], *[
                    pa.nulls(len(idx))
                ] * 2

    texts = docs.select(
        *exprs(DOC_ID, TEXT), coalesce(is_training, lit(False)).alias("learn")
    )
    schema = "block long, word string, code int, count long, doc_ids array<long>, positions binary"
    return map_batches(texts, encode_blocks, schema)


def assign_word_ids(
    stored_blocks: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``word``, ``count`` and ``word_id`` for each training word, ranked from 1 by descending frequency."""
    word_counts = store(
        stored_blocks.where("count > 0")
        .groupBy("word")
        .agg(*exprs("sum(count) AS count"))
    )
    return number_rows(word_counts, "word_id", desc("count"), "word", store=store).rows


def build_id_streams(stored_blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``stream`` of about half a million tokens.

    Each row holds ``doc_ids`` and, packed into ``tokens``, their word ids, lengths and training flags.
    Materialize the result to make stream ids stable.
    """

    def serialize_word_ids(batches: Batches) -> Columns:
        for columns in coalesce_parts(
            ([column.to_numpy() for column in batch.columns] for batch in batches),
            1 << 20,
        ):
            yield _WORD_ID_CODEC.to_parcels(*columns)

    def encode_streams(block_id: int, batches: Batches) -> Columns:
        rows = whole(batches)
        ((codes, word_ids),) = _WORD_ID_CODEC.of_parcels(
            [rows["parcel"].filter(rows["doc_ids"].is_null())]
        )
        ids_by_code = np.empty_like(word_ids)
        ids_by_code[codes] = word_ids
        for _, positions, doc_ids in zip(*rows.drop_null().columns):
            codes, lengths, train_mask = unpack(positions.as_py())
            yield [doc_ids.as_py()], [pack(ids_by_code[codes], lengths, train_mask)]

    doc_rows = stored_blocks.where("positions IS NOT NULL")
    words = stored_blocks.where("word IS NOT NULL").select("block", "word", "code")
    id_lookup = words.join(vocabulary, "word", "left").selectExpr(
        "block", "code", "coalesce(word_id, 0) AS word_id"
    )
    doc_payloads = doc_rows.selectExpr(
        "block AS address", "positions AS parcel", "doc_ids"
    )
    payloads = map_batches(id_lookup, serialize_word_ids, PAYLOAD_SCHEMA).unionByName(
        doc_payloads, allowMissingColumns=True
    )
    streams = map_by_address(
        payloads, encode_streams, "doc_ids array<long>, tokens binary"
    )
    return streams.withColumn("stream", monotonically_increasing_id())
