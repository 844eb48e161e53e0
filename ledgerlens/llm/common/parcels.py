"""Pack many small records into binary payloads (parcels) to reduce shuffle overhead.

A shuffle costs about 20 bytes and a few microseconds per row. Operators that emit one small record per word
or suffix therefore send one payload per batch and destination address, using a regular repartition. Payloads
shrink as destinations increase; in the worst case each holds one record and costs the same as a regular row.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from ledgerlens.llm.common.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    stable_argsort,
)
from ledgerlens.llm.common.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_contiguous_groups,
    string_bytes,
)
from ledgerlens.llm.common.groups import working_settings

PAYLOAD_SCHEMA = "address long, parcel binary"

# Per-array header: NumPy type code, bytes stored per element, and array length.
_HEADER = struct.Struct("<cBI")
# Use the fastest level, with a minimum match length short enough to catch common words.
_COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    1, min_match=5, hash_log=15
)
_STRIPES = 64
# Compressing fewer records than this takes longer than shuffling them and saves very little space.
_MIN_SIZE_TO_COMPRESS = 64


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize flat arrays into one compressed payload, grouping bytes by significance for better compression."""
    headers, chunks = [], []
    compressor = zstandard.ZstdCompressor(compression_params=_COMPRESSION).compressobj()
    for array in map(np.ascontiguousarray, arrays):
        byte_width = (
            int(array.view(f"u{array.itemsize}").max(initial=0)).bit_length() + 7
        ) // 8
        headers.append(_HEADER.pack(array.dtype.char.encode(), byte_width, len(array)))
        for plane in _byte_planes(array)[:byte_width]:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([bytes([len(arrays)]), *headers, *chunks, compressor.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialize the arrays from a payload created by :func:`pack`."""
    body_offset = 1 + parcel[0] * _HEADER.size
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(parcel[body_offset:]),
        np.uint8,
    )
    arrays = []
    for type_code, byte_width, length in _HEADER.iter_unpack(parcel[1:body_offset]):
        arrays.append(np.zeros(length, type_code.decode()))
        for plane in _byte_planes(arrays[-1])[:byte_width]:
            plane[:], data = data[:length], data[length:]
    return arrays


@dataclass(frozen=True)
class RecordCodec:
    """Encodes and decodes batches of records with the given column ``types``."""

    types: Sequence[DTypeLike]
    encode: Callable[..., bytes] = pack
    decode: Callable[[bytes], Sequence[np.ndarray]] = unpack

    def to_parcels(
        self, addresses: np.ndarray, *columns: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Encode records into the columns of ``PAYLOAD_SCHEMA``, with one row per address."""
        if (addresses[1:] < addresses[:-1]).any():
            order = stable_argsort(addresses)
            addresses, *columns = (
                column.take(order) for column in (addresses, *columns)
            )
        bounds = run_offsets(addresses)
        starts, sizes = bounds[:-1], np.diff(bounds)
        is_small = sizes < _MIN_SIZE_TO_COMPRESS
        large_runs = map(slice, starts[~is_small], bounds[1:][~is_small])
        compressed = pa.array(
            [self.encode(*(column[run] for column in columns)) for run in large_runs],
            pa.binary(),
        )
        row_indices = concat_ranges(starts[is_small], sizes[is_small])
        records = np.zeros(len(row_indices), self._plain)
        for name, column in zip(self._plain.names[1:], columns, strict=True):
            records[name] = column[row_indices]
        offsets = (lengths_to_offsets(sizes[is_small]) * records.itemsize).astype(
            np.int32
        )
        uncompressed = pa.Array.from_buffers(
            pa.binary(), is_small.sum(), [None, *map(pa.py_buffer, (offsets, records))]
        )
        return addresses[
            np.append(starts[~is_small], starts[is_small])
        ], pa.concat_arrays([compressed, uncompressed])

    def of_parcels(
        self, payloads: Iterable[pa.Array], batch_size: float = math.inf
    ) -> Iterator[list[np.ndarray]]:
        """Decode payload columns into batches of about ``batch_size`` records."""
        return coalesce_parts(
            (chunk for column in payloads for chunk in self._opened(column)), batch_size
        )

    def _opened(self, payloads: pa.Array) -> Iterator[Sequence[np.ndarray]]:
        data, offsets = string_bytes(payloads)
        is_uncompressed = data[offsets[:-1]] == 0
        yield from (
            self.decode(payloads[i].as_py()) for i in np.flatnonzero(~is_uncompressed)
        )
        if is_uncompressed.any():
            records = string_bytes(payloads.filter(is_uncompressed))[0].view(
                self._plain
            )
            yield [records[name] for name in self._plain.names[1:]]

    @property
    def _plain(self) -> np.dtype:
        """The dtype of an uncompressed record. A leading zero byte distinguishes it from a compressed payload."""
        return np.dtype(
            [(f"f{i}", dtype) for i, dtype in enumerate([np.uint8, *self.types])]
        )


def map_by_address(
    df: DataFrame, func: Callable[[int, Batches], Columns], schema: str
) -> DataFrame:
    """Call ``func(address, batches)`` once per address, with all its rows."""
    return map_contiguous_groups(
        df.repartition("address").sortWithinPartitions("address"),
        "address",
        func,
        schema,
    )


def coalesce_parts(
    chunks: Iterable[Sequence[np.ndarray]], batch_size: float = math.inf
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks into batches of at least ``batch_size`` records. The last may be smaller."""
    buffer, num_records = [], 0

    def flush() -> list[np.ndarray]:
        columns = [np.concatenate(column) for column in zip(*buffer)]
        buffer.clear()
        return columns

    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= batch_size:
            num_records = 0
            yield flush()
    if buffer:
        yield flush()


def aggregate_counts(
    df: DataFrame, update_counts: Callable[[Batches, np.ndarray], None], num_bins: int
) -> np.ndarray:
    """Call ``update_counts`` on an array of ``num_bins`` zeros per partition, and return the element-wise sum.

    The arrays are split into stripes and summed on the executors, so the driver collects only the totals.
    """

    def count_partition(batches: Batches) -> Columns:
        counts = np.zeros(num_bins, np.int64)
        update_counts(batches, counts)
        yield range(_STRIPES), [
            pack(stripe) for stripe in np.array_split(counts, _STRIPES)
        ]

    def sum_stripe(stripe: int, batches: Batches) -> Columns:
        total = sum(
            unpack(payload.as_py())[0]
            for batch in batches
            for payload in batch["counts"]
        )
        yield [stripe], [pack(total)]

    schema = "stripe int, counts binary"
    totals = np.zeros(num_bins, np.int64)
    stripes = np.array_split(totals, _STRIPES)
    with working_settings(df.sparkSession):
        for row in map_groups(
            map_batches(df, count_partition, schema), ["stripe"], sum_stripe, schema
        ).collect():
            stripes[row.stripe][:] = unpack(row.counts)[0]
    return totals


def _byte_planes(array: np.ndarray) -> np.ndarray:
    return array.view(np.uint8).reshape(-1, array.itemsize).T
