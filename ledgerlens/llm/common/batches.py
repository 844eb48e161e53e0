"""Helpers for running NumPy code over the Arrow batches of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.common.arrays import lengths_to_offsets, chunk_slices, runs
from ledgerlens.session import ship_package

Batches = Iterator[pa.RecordBatch]
# A task function yields its results batch by batch, each as one array or list per column.
Columns = Iterator[Sequence]

# Per-row overhead, so that empty texts also count toward the batch size.
_ROW_BYTES = 128


def map_batches(
    df: DataFrame, func: Callable[[Batches], Columns], schema: str | StructType
) -> DataFrame:
    """Call ``func`` once per partition."""
    to_batches = _make_batch_converter(df, schema)

    def process_partition(batches: Batches) -> Batches:
        release_memory()
        yield from to_batches(func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Call ``func(*key, batches)`` once per group. Each group is streamed rather than loaded into memory."""
    to_batches = _make_batch_converter(df, schema)

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from to_batches(func(*(scalar.as_py() for scalar in key), batches))
        pa.default_memory_pool().release_unused()

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_contiguous_groups(
    df: DataFrame, key: str, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Like :func:`map_groups`, but without a shuffle. Rows must already be contiguous by the integer ``key``."""

    def process_partition(batches: Batches) -> Columns:
        chunks = (
            batch[run] for batch in batches for run in runs(batch[key].to_numpy())
        )
        for key_value, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()):
            yield from func(key_value, group)
            pa.default_memory_pool().release_unused()

    return map_batches(df, process_partition, schema)


def release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and neither Arrow nor NumPy can use memory held by the other's allocator.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", target_bytes: int = 1 << 20
) -> Batches:
    """Split batches into chunks with about ``target_bytes`` of ``column`` data to bound task memory."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for row_slice in chunk_slices(lengths + _ROW_BYTES, target_bytes):
            yield batch[row_slice]


def blocks(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Iterator[Batches]:
    """Split batches and group the chunks into blocks of about ``target_bytes``, regardless of input batch size."""
    bytes_seen = 0

    def assign_block(chunk: pa.RecordBatch) -> int:
        nonlocal bytes_seen
        bytes_seen += chunk.nbytes
        return (bytes_seen - chunk.nbytes) // target_bytes

    return (chunks for _, chunks in groupby(split_batches(batches), assign_block))


def whole(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate a group's batches into one. The group must fit in memory."""
    return pa.concat_batches(list(batches))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and lengths of a list array. The array must not contain nulls."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _make_batch_converter(
    df: DataFrame, schema: str | StructType
) -> Callable[[Columns], Batches]:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def to_batches(results: Columns) -> Batches:
        for columns in results:
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            if len(arrays[0]):
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return to_batches
