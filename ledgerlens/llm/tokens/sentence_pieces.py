"""SentencePiece encoding via a sharded lookup table of distinct chunks, and decoding.

If no piece in the model spans a word and the whitespace after it, a text's ids are the concatenated ids of its
marker-prefixed words. Each block of texts is therefore dictionary-encoded into distinct words and their
positions. The words are hash-partitioned into shards, so each distinct word in the corpus is tokenized once.
The ids are then shuffled back to the block and joined by position. A block requests each word only once, which
limits skew: the most frequent word costs no more than any other word present in every block.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.common.arrays import runs, stable_argsort
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    blocks,
    from_lists,
    map_batches,
    map_groups,
    map_contiguous_groups,
    split_batches,
    string_bytes,
    to_lists,
    whole,
)
from ledgerlens.llm.common.documents import DOC_ID, VALID_TEXT
from ledgerlens.llm.common.parcels import pack, unpack
from ledgerlens.llm.common.words import hash_strings
from ledgerlens.llm.tokens.chunks import (
    BLOCK_BYTES,
    ChunkedTexts,
    cut_texts,
    expand_chunk_ids,
)
from ledgerlens.operators.sizing import known_input_bytes, shuffle_partitions

_SPACE_MARKER = "▁"
# Appending this protobuf fragment to a model disables its normaliser: no character map, dummy prefix or
# whitespace removal. Chunks come from text that is already normalised.
_WITHOUT_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")
# A message holds a block's words for one shard, or their token ids. Messages with a negative shard hold the
# block's document ids and word positions instead.
_MESSAGE_SCHEMA = "block long, shard long, parcel binary, doc_ids array<long>"
_WORD_BATCH_SIZE = 1 << 14
# A vocabulary grows much more slowly than its corpus, so one shard can hold the distinct words for this much input.
_SHARD_INPUT_BYTES = 1 << 30


def encode(
    docs: DataFrame,
    model_path: str,
    add_eos: bool = True,
    shards: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``ids`` SentencePiece produces for its full text, without sampling.

    Null text is treated as empty and yields only the EOS id, if enabled. Duplicate rows and null document ids get
    no special handling. A task holds either one lookup table shard or ``block_bytes`` of text in memory.
    ``shards`` defaults to one per gigabyte of input, with at least one per shuffle partition. Raises
    ``ValueError`` if the model has pieces that span whitespace.
    """
    model = Path(model_path).read_bytes()
    require_separate_words(SentencePieceProcessor(model_proto=model))
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    # Sort for determinism: a retried task must rebuild the same blocks, as earlier output may already be consumed.
    texts = docs.selectExpr(DOC_ID, VALID_TEXT).sortWithinPartitions("doc_id", "text")
    num_partitions = shuffle_partitions(spark)
    emit_requests = partial(
        _emit_encode_requests,
        broadcast_model,
        shards or max(num_partitions, known_input_bytes(docs) // _SHARD_INPUT_BYTES),
        block_bytes,
    )
    # Shards are equal in size, so assign them round-robin. Hashing would often put several in one partition.
    partition_id = expr(
        f"int(pmod(IF(shard < 0, hash(shard), shard), {num_partitions}))"
    )
    requests = (
        map_batches(texts, emit_requests, _MESSAGE_SCHEMA)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("shard")
    )
    responses = map_contiguous_groups(
        requests,
        "shard",
        partial(_serve_encode_requests, broadcast_model),
        _MESSAGE_SCHEMA,
    )
    end_ids = [SentencePieceProcessor(model_proto=model).eos_id()] if add_eos else []
    return map_groups(
        responses,
        ["block"],
        partial(_assemble_documents, end_ids),
        "doc_id long, ids array<int>",
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, preserving all other columns.

    A null array decodes to null, and null elements are skipped.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_batches(batches: Batches) -> Columns:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        for batch in batches:
            id_lists = (ids.values for ids in batch["ids"])
            texts = [
                None if ids is None else _decode_ids(processor, ids.drop_null())
                for ids in id_lists
            ]
            yield *batch.drop_columns("ids").columns, texts

    schema = StructType(
        [*encoded.drop("ids", "text").schema, StructField("text", StringType())]
    )
    return map_batches(encoded.drop("text"), decode_batches, schema)


def require_separate_words(processor: SentencePieceProcessor) -> None:
    """Raise ``ValueError`` if splitting a text before each run of space markers could change its token ids."""
    pieces = [
        processor.id_to_piece(piece_id)
        for piece_id in range(processor.get_piece_size())
    ]
    if _SPACE_MARKER not in pieces or any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            "the model has pieces that cross white space, so words cannot be encoded apart"
        )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.Array) -> str:
    return processor.decode(ids.to_numpy().tolist()) if len(ids) else ""


def _emit_encode_requests(
    model: Broadcast, shards: int, block_bytes: int, batches: Batches
) -> Columns:
    processor = SentencePieceProcessor(model_proto=model.value)
    for block_id, block_batches in enumerate(
        blocks(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        docs, words, codes, lengths = ChunkedTexts.of(
            block_batches, partial(_split_marked_words, processor)
        )
        shard_ids = (hash_strings(words) % shards).astype(np.int32)
        # Give frequent words the smallest codes, which compress best.
        frequency_order = np.lexsort(
            [shard_ids, -np.bincount(codes, minlength=len(words))]
        )
        codes = stable_argsort(frequency_order).astype(np.int32)[codes]
        shard_ids = shard_ids[frequency_order]
        yield [block_id], [-1 - block_id], [pack(codes, lengths, shard_ids)], [
            docs["doc_id"].to_pylist()
        ]
        shard_order = stable_argsort(shard_ids)
        for run in runs(shard_ids[shard_order]):
            data, offsets = string_bytes(words.take(frequency_order[shard_order[run]]))
            yield [block_id], [shard_ids[shard_order[run.start]]], [
                pack(data, np.diff(offsets))
            ], [None]


def _split_marked_words(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Normalise texts and split them into words, storing their leading markers as spaces to save memory."""
    normalised = [
        processor.normalize(text).replace(_SPACE_MARKER, " ")
        for text in texts.to_pylist()
    ]
    return cut_texts(
        pa.array(normalised), lambda data: (data == 32) & (np.roll(data, 1) != 32)
    )


def _serve_encode_requests(model: Broadcast, shard: int, batches: Batches) -> Columns:
    if shard < 0:
        yield from (batch.columns for batch in batches)
        return
    processor = SentencePieceProcessor(model_proto=model.value + _WITHOUT_NORMALISER)
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for batch in split_batches(batches, "parcel", 4 << 20):
        requests = [
            _to_words(*unpack(payload)) for payload in batch["parcel"].to_pylist()
        ]
        lookup = pa.concat_arrays([cached_words, *requests]).dictionary_encode()
        indices = lookup.indices[len(cached_words) :]
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                *_encode_words(processor, lookup.dictionary[len(cached_words) :]),
            ]
        )
        cached_words, responses = lookup.dictionary, []
        for words in requests:
            responses.append(pack(*from_lists(cached_ids.take(indices[: len(words)]))))
            indices = indices[len(words) :]
        yield batch["block"], batch["shard"], responses, batch["doc_ids"]


def _to_words(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = to_lists(data, lengths).offsets
    return pa.StringArray.from_buffers(
        len(lengths), offsets.buffers()[1], pa.py_buffer(data)
    )


def _encode_words(
    processor: SentencePieceProcessor, words: pa.Array
) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORD_BATCH_SIZE):
        ids = processor.encode(
            words[start : start + _WORD_BATCH_SIZE].to_pylist(), num_threads=1
        )
        yield pa.array(ids, pa.list_(pa.int32()))


def _assemble_documents(end_ids: list[int], block: int, batches: Batches) -> Columns:
    messages = whole(batches)
    messages = messages.take(pc.sort_indices(messages["shard"]))
    (codes, lengths, shard_ids), *responses = map(
        unpack, messages["parcel"].to_pylist()
    )
    ids_by_shard = pa.chunked_array(
        [to_lists(*response) for response in responses], pa.list_(pa.int32())
    )
    ids_by_code = ids_by_shard.combine_chunks().take(
        stable_argsort(stable_argsort(shard_ids))
    )
    for doc_slice, ids in expand_chunk_ids(ids_by_code, codes, lengths, end_ids):
        yield messages["doc_ids"][0].values[doc_slice], ids
