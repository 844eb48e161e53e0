"""Whitespace tokenization and vectorized string hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.common.arrays import list_sums, mix64, concat_ranges
from ledgerlens.llm.common.batches import string_bytes

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), list_sums(
        non_empty.astype(np.int64), word_lists.value_lengths().to_numpy()
    )


def lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then apply :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start byte offset of each word from :func:`split_words`, given the texts' bytes and offsets."""
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_space)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each full string, reading it in 8-byte blocks."""
    data, offsets = string_bytes(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    u64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(u64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])

    long_indices = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_indices] - 1) // 8
    parents = np.repeat(long_indices, num_tail_blocks)
    block_offsets = 8 * concat_ranges(1, num_tail_blocks)
    blocks = (
        u64_view[starts[parents] + block_offsets]
        & _BYTE_MASKS[np.minimum(lengths[parents] - block_offsets, 8)]
    )
    hashes[long_indices] += list_sums(
        mix64(blocks + block_offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
        num_tail_blocks,
    )
    return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN_RATIO_64)


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle of ``width`` consecutive words, and return the hashes and the shingle count per text.

    A text with fewer than ``width`` words produces a single shingle, and a text without words produces none.
    """
    starts = np.cumsum(word_counts + width) - word_counts - width
    padded = np.zeros(len(word_hashes) + (len(word_counts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    window_hashes = padded[:-width].copy()
    for offset in range(1, width):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += padded[offset : offset - width]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return mix64(window_hashes[concat_ranges(starts, shingle_counts)]), shingle_counts
