"""Read Excel workbooks as DataFrames. Workbooks are not splittable, so parallelism scales with the file count."""

from collections.abc import Collection, Iterator
from datetime import date
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.functions.cells import EPOCH_1904, SERIAL_EPOCH
from ledgerlens.session import ship_package
from ledgerlens.sources import xlsx
from ledgerlens.sources.schemas import WORKBOOK_FILES, TableSchema
from ledgerlens.sources.storage import list_source_files
from ledgerlens.sources.tables import TableReader

_SHEET_STRUCT = pa.struct({"name": pa.string(), "headers": pa.list_(pa.string())})
_CELL_STRUCT = pa.struct({"text_value": pa.string(), "number_value": pa.float64()})
_ROW_STRUCT = pa.struct(
    {"row_no": pa.int32(), "cells": pa.map_(pa.int32(), _CELL_STRUCT)}
)
_FILE_METADATA_STRUCT = pa.struct(
    {
        "error": pa.string(),
        "date1904": pa.bool_(),
        "epoch": pa.date32(),
        "tabs": pa.list_(_SHEET_STRUCT),
    }
)
_CHUNK_STRUCT = pa.struct(
    {"tab": pa.int32(), "chunk": pa.list_(_ROW_STRUCT), "file_bytes": pa.binary()}
)
_CHUNK_ROWS = 256

# (file kind, sheet name), where a sheet name of None selects the first sheet.
SheetKey = tuple[str, str | None]


def load_workbook_files(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    schema: TableSchema = WORKBOOK_FILES,
) -> DataFrame:
    """Load one row per workbook, from ``workbook_dir`` if given, otherwise from the input table."""
    if workbook_dir:
        return read_workbook_folder(spark, workbook_dir)
    # Repartition because a row group may hold thousands of files, and parsing one costs far more than shuffling it.
    return (
        TableReader(spark, data_dir)
        .read(schema)
        .repartition(spark.sparkContext.defaultParallelism, "file_id")
    )


def read_workbook_folder(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """Recursively read a directory's xlsx files into the ``workbook_files`` schema.

    ``file_kind`` is the name of the parent directory. ``file_id`` is a hash of the path, so it is stable
    across runs.
    """
    binary_df = spark.read.load(
        str(workbook_dir),
        "binaryFile",
        pathGlobFilter="*.xlsx",
        recursiveFileLookup="true",
    )
    files_df = binary_df.selectExpr(
        "parse_url(_metadata.file_path, 'PATH') AS location",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS received_at",
        "content AS file_bytes",
    )
    # Spark lists empty files but does not scan them. They are failed deliveries and must be reported.
    all_paths_df = list_source_files(binary_df).selectExpr(
        "parse_url(uri, 'PATH') AS location"
    )
    empty_files_df = all_paths_df.join(files_df, "location", "left_anti")
    path_expr = "url_decode(replace(location, '+', '%2B'))"
    return files_df.union(
        empty_files_df.selectExpr("location", "localtimestamp()", "X''")
    ).selectExpr(
        "xxhash64(location) AS file_id",
        f"split_part({path_expr}, '/', -1) AS file_name",
        f"split_part({path_expr}, '/', -2) AS file_kind",
        "received_at",
        "file_bytes",
    )


def unpack_workbooks(
    files_df: DataFrame,
    wanted: Collection[SheetKey] | None = None,
    declared_epochs: bool = False,
) -> DataFrame:
    """Split the ``wanted`` sheets of each file (all by default) into chunks with a bounded row count.

    Every output row includes the file's ``tabs`` (sheet names and column headers), so each chunk can be
    validated and read independently. ``tab`` is the sheet index, and ``chunk`` holds the sheet rows with
    cells keyed by column number. Each file also yields one row where both are null; only that row holds
    ``file_bytes``. If a file cannot be fully parsed, that is its only row, and ``error`` is set.

    ``date1904`` indicates whether the file declares the 1904 date system. ``epoch``, the base date for serial
    dates, follows that declaration only if ``declared_epochs`` is true.
    """
    ship_package(files_df.sparkSession)
    parsed_schema = from_arrow_schema(
        pa.schema([*_FILE_METADATA_STRUCT, *_CHUNK_STRUCT])
    )
    unpack = partial(_unpack_batches, wanted, declared_epochs)
    return files_df.mapInArrow(
        unpack, StructType([*files_df.drop("file_bytes").schema, *parsed_schema])
    )


def _unpack_batches(
    wanted: Collection[SheetKey] | None,
    declared_epochs: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_info = batch.drop_columns("file_bytes")
        column_names = [
            field.name
            for field in (*file_info.schema, *_FILE_METADATA_STRUCT, *_CHUNK_STRUCT)
        ]
        for index in range(len(batch)):
            content = batch["file_bytes"][index].as_py()
            try:
                date1904 = xlsx.uses_1904_date_system(content)
                epoch = EPOCH_1904 if date1904 and declared_epochs else SERIAL_EPOCH
                sheets, chunks = _parse_workbook(
                    content, batch["file_kind"][index].as_py(), wanted, epoch
                )
                metadata = None, date1904, epoch, sheets
            except xlsx.CORRUPT_FILE_ERRORS as error:
                metadata, chunks = (repr(error), None, None, []), []
            file_columns = [
                *file_info.slice(index, 1).columns,
                *pa.array([metadata], _FILE_METADATA_STRUCT).flatten(),
            ]
            for chunk in [pa.array([(None, None, content)], _CHUNK_STRUCT), *chunks]:
                yield pa.record_batch(
                    [*file_columns, *chunk.flatten()], names=column_names
                )


def _parse_workbook(
    content: bytes, file_kind: str, wanted: Collection[SheetKey] | None, epoch: date
) -> tuple[list, list[pa.StructArray]]:
    sheets, chunks = [], []
    for sheet_index, (name, headers, rows) in enumerate(
        xlsx.read_sheets(content, epoch)
    ):
        sheets.append((name, headers))
        is_selected = (
            wanted is None
            or (file_kind, name) in wanted
            or (sheet_index == 0 and (file_kind, None) in wanted)
        )
        # Parse unselected sheets too, since corruption in any sheet must fail the whole file.
        while chunk := list(islice(rows, _CHUNK_ROWS)):
            if is_selected:
                chunk_rows = [(row_no, _cells(values)) for row_no, values in chunk]
                chunks.append(
                    pa.array([(sheet_index, chunk_rows, None)], _CHUNK_STRUCT)
                )
    return sheets, chunks


def _cells(values: dict[int, str | float]) -> list[tuple]:
    return [
        (col_no, (value, None) if isinstance(value, str) else (None, value))
        for col_no, value in values.items()
    ]
