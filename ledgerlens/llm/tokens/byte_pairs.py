"""Tokenize documents with byte-level BPE and split them into pieces that fit a training sequence."""

import json
from functools import lru_cache, partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlens.llm.common.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    blocks,
    from_lists,
    map_batches,
    release_memory,
    string_bytes,
    to_lists,
)
from ledgerlens.llm.common.documents import DOC_ID, VALID_TEXT
from ledgerlens.llm.tokens.chunks import (
    BLOCK_BYTES,
    ChunkedTexts,
    cut_texts,
    expand_chunk_ids,
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_CHUNKS_PER_CALL = 64
_CHUNK_BATCH_SIZE = 1 << 15


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, piece_length: int, eos_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as the token ids of its full text followed by ``eos_id``. Only documents longer than
    ``piece_length`` are split: the first piece holds the remainder and the rest are full length. Null text is
    treated as empty, and special token strings are encoded as plain text. Duplicate rows and null document ids
    get no special handling.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    _require_byte_level(json.loads(definition))
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_block(block: Batches) -> Columns:
        encode = partial(_encode_chunks, *_load_tokenizer(broadcast_definition.value))
        rows, chunks, codes, lengths = ChunkedTexts.of(
            block, partial(cut_texts, may_cut=_word_starts)
        )
        starts = range(0, max(len(chunks), 1), _CHUNK_BATCH_SIZE)
        ids_by_code = pa.concat_arrays(
            [encode(chunks.slice(start, _CHUNK_BATCH_SIZE)) for start in starts]
        )
        for doc_slice, ids in expand_chunk_ids(ids_by_code, codes, lengths, [eos_id]):
            yield _split_into_pieces(
                rows["doc_id"][doc_slice], *from_lists(ids), piece_length
            )

    def tokenize_partition(batches: Batches) -> Columns:
        for block in blocks(batches, BLOCK_BYTES):
            yield from tokenize_block(block)
            release_memory()

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(docs.selectExpr(DOC_ID, VALID_TEXT), tokenize_partition, schema)


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain = definition["normalizer"] is None and all(
        token["special"] for token in definition["added_tokens"]
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not (is_plain and splits_words) or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that splits words and changes no text"
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes where the byte-level pre-tokenizer starts a word regardless of the wider context."""
    ends_word = np.roll(_IS_LETTER.take(data), 1) & (
        (data == ord(".")) | (data == ord(","))
    )
    return _space_before_word(data) | ends_word


def _space_before_word(data: np.ndarray) -> np.ndarray:
    """Mark spaces not followed by whitespace. These start a word regardless of the preceding text."""
    return (data == 32) & ~_MAY_BE_WHITESPACE[
        np.append(data[1:], np.uint8(32))[: len(data)]
    ]


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and the byte length of each token, indexed by id.

    Cached across a worker's tasks because a tokenizer does not release all of its memory after use.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return tokenizer, np.array([len(token) for token in tokens])


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Return the token ids of each chunk.

    Chunks that start a word are batched into one tokenizer call, and the output is split by byte offset.
    """
    data, offsets = string_bytes(chunks)
    can_concat = _space_before_word(data)[offsets[:-1]] & (np.diff(offsets) > 1)
    can_concat[::_CHUNKS_PER_CALL] = False
    call_offsets = offsets[np.append(~can_concat, True)].tolist()
    text = data.tobytes()
    encodings = (
        tokenizer.encode_batch_fast(
            [text[start:stop].decode()], add_special_tokens=False
        )[0].ids
        for start, stop in pairwise(call_offsets)
    )
    ids = np.fromiter(chain.from_iterable(encodings), np.int32)
    return to_lists(
        ids, np.diff(np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets))
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, piece_length: int
) -> tuple:
    piece_counts = -(-doc_lengths // piece_length)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * piece_length
    )
    starts = np.maximum(ends - piece_length, 0)
    data = ids.astype("<u4").tobytes()
    packed_ids = [
        data[start:stop]
        for start, stop in pairwise((4 * lengths_to_offsets(ends - starts)).tolist())
    ]
    return doc_ids.take(doc_indices), piece_indices, starts, ends - starts, packed_ids
