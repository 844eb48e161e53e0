"""Split texts at boundaries a tokenizer never merges across, so each distinct chunk is tokenized only once."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.common.arrays import (
    lengths_to_offsets,
    chunk_slices,
    run_start_mask,
)
from ledgerlens.llm.common.batches import Batches, release_memory, string_bytes, whole

# Bytes of text that share one chunk dictionary. Larger blocks deduplicate more chunks but use more memory.
BLOCK_BYTES = 40 << 20

_CHUNK_BATCH_SIZE = 1 << 18
_NUM_SPLITS = 8


class ChunkedTexts(NamedTuple):
    """Dictionary-encoded texts: ``codes`` indexes into ``distinct``, and ``lengths`` is the chunk count per text.

    ``rows`` holds the remaining input columns.
    """

    rows: pa.RecordBatch
    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls,
        batches: Batches,
        split_fn: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    ) -> "ChunkedTexts":
        """Encode the ``text`` column using ``split_fn``, which returns the chunks and the chunk count per text."""
        rows, entries, batch_codes, lengths = [], [], [], []
        for batch in batches:
            chunks, counts = split_fn(batch["text"])
            # Keep only copies, because a view would keep the batch's texts in memory.
            rows.append(whole([batch.drop_columns("text")]))
            encoded = chunks.dictionary_encode()
            entries.append(encoded.dictionary)
            batch_codes.append(
                encoded.indices.to_numpy().astype(
                    np.min_scalar_type(len(encoded.dictionary))
                )
            )
            lengths.append(counts)
        entry_offsets, starts = (
            lengths_to_offsets(np.array([len(x) for x in arrays]))
            for arrays in (entries, batch_codes)
        )
        entries = pa.concat_arrays(entries)
        release_memory()
        entries, merged_codes = _dictionary_encode(entries)
        release_memory()
        codes = np.empty(starts[-1], np.int32)
        for entry_offset, start, local_codes in zip(entry_offsets, starts, batch_codes):
            codes[start : start + len(local_codes)] = merged_codes[entry_offset:][
                local_codes
            ]
        return cls(whole(rows), entries, codes, np.concatenate(lengths))


def cut_texts(
    texts: pa.Array, may_cut: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte marked by ``may_cut``. Return the chunks and the chunk count per text.

    A text's last byte is never split off, because ``may_cut`` sees it followed by the next text.
    """
    data, offsets = string_bytes(texts)
    is_boundary = np.append(may_cut(data), True)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.diff(np.searchsorted(chunk_offsets, offsets))


def expand_chunk_ids(
    ids_by_code: pa.ListArray,
    codes: np.ndarray,
    lengths: np.ndarray,
    end_ids: list[int],
) -> Iterator[tuple[slice, pa.ListArray]]:
    """Replace chunk codes with their token ids and append ``end_ids`` to each text, yielding texts in batches."""
    lookup = pa.concat_arrays([ids_by_code, pa.array([end_ids], ids_by_code.type)])
    offsets = lengths_to_offsets(lengths)
    for span in chunk_slices(lengths + 1, _CHUNK_BATCH_SIZE):
        batch_codes = codes[offsets[span.start] : offsets[span.stop]]
        ids = lookup.take(
            np.insert(batch_codes, np.cumsum(lengths[span]), len(ids_by_code))
        )
        yield span, pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(lengths[span] + 1)), ids.values
        )


def _dictionary_encode(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct chunks in order of first occurrence, and each chunk's index among them.

    A single hash table would be several times the size of the chunks. Duplicates have equal lengths, so chunks
    are bucketed by length and deduplicated one bucket at a time.
    """
    buckets = (pc.binary_length(chunks).to_numpy() % _NUM_SPLITS).astype(np.uint8)
    first_occurrence = np.empty(len(chunks), np.int32)
    is_first = np.zeros(len(chunks), bool)
    for bucket in range(_NUM_SPLITS):
        indices = np.flatnonzero(buckets == bucket)
        codes = chunks.take(indices).dictionary_encode().indices.to_numpy()
        first_indices = indices[run_start_mask(np.maximum.accumulate(codes))]
        first_occurrence[indices], is_first[first_indices] = first_indices[codes], True
    return (
        chunks.filter(is_first),
        (np.cumsum(is_first, dtype=np.int32) - 1)[first_occurrence],
    )
