"""Lossless CSV: an empty field is null, ``""`` is an empty string, and quoted values can contain any character."""

import csv
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerlens.functions.expressions import literal
from ledgerlens.sources.files import file_stamp_filter, read_first_lines
from ledgerlens.sources.schemas import Field, TableSchema, require_columns

_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Values may contain line breaks, so files are not splittable on read.
    "maxRecordsPerFile": "500000",
}
READ_OPTIONS = _DIALECT | {
    "multiLine": "true",
    "mode": "FAILFAST",
    # By default, quoted empty strings are also read as null. With a sentinel that appears in no file,
    # only empty fields become null.
    "nullValue": uuid.uuid4().hex,
}


class _Layout(NamedTuple):
    headers: tuple[str, ...]
    # If Spark auto-detected the line separator, it would also normalize line breaks inside values.
    line_end: str

    @classmethod
    def of(cls, header_line: str) -> "_Layout":
        return cls(
            tuple(next(csv.reader([header_line]))),
            "\r\n" if header_line.endswith("\r") else "\n",
        )


def read_csv_table(spark: SparkSession, folder: str, schema: TableSchema) -> DataFrame:
    """Read a folder of CSV deliveries into the declared schema, matching columns by header name.

    Spark maps CSV columns by position, but partners reorder them between deliveries. Files are therefore
    grouped by header line, and each group is scanned in its own column order. A missing required header
    or a value that cannot be parsed as its type raises an error. The folder can be on any file system
    that Spark supports, and its files may be compressed.
    """
    files = read_first_lines(spark, str(folder))
    # Select the most common layout by excluding the others, so the filter need not list its files.
    header_counts = files.groupBy("line").agg(
        F.min("path"), count("*").alias("n_files")
    )
    layouts = [
        (line, sample_path)
        for line, sample_path, _ in sorted(
            header_counts.collect(), key=lambda row: row.n_files
        )
    ]
    if not layouts:
        raise FileNotFoundError(f"{folder} holds no CSV files")
    for line, sample_path in layouts:
        require_columns(
            sample_path,
            _Layout.of(line).headers,
            (field.header for field in schema.delivered),
        )
    minority_filters = [
        file_stamp_filter(files.where(col("line") == line)) for line, _ in layouts[:-1]
    ]
    file_filters = [
        *minority_filters,
        f"NOT ({' OR '.join(minority_filters) or 'false'})",
    ]
    scans = (
        _scan(spark, str(folder), file_filter, _Layout.of(line), schema)
        for (line, _), file_filter in zip(layouts, file_filters)
    )
    return reduce(DataFrame.unionByName, scans)


def _scan(
    spark: SparkSession,
    folder: str,
    file_filter: str,
    layout: _Layout,
    schema: TableSchema,
) -> DataFrame:
    ddl_fields = [
        f"_unused_{position} STRING" for position in range(len(layout.headers))
    ]
    select_exprs = []
    for field in (field for field in schema.fields if field.header):
        if field.header in layout.headers:
            read_type, value_expr = _get_read_spec(field)
            # If a header is duplicated, use its first occurrence.
            ddl_fields[layout.headers.index(field.header)] = f"{field.name} {read_type}"
        else:
            value_expr = f"CAST(NULL AS {field.data_type})"
        select_exprs.append(f"{value_expr} AS {field.name}")
    reader = spark.read.schema(", ".join(ddl_fields)).options(**READ_OPTIONS)
    return (
        reader.csv(folder, lineSep=layout.line_end)
        .where(file_filter)
        .selectExpr(*select_exprs)
    )


def _get_read_spec(field: Field) -> tuple[str, str]:
    """Return the type to read a column as and the SQL expression that produces its final value."""
    if not field.data_type.startswith("DECIMAL"):
        return field.data_type, field.name
    # Spark's decimal parser strips commas, so it would read a price of '1,5' as 15.
    error_expr = (
        f"raise_error({literal(f'Not a valid {field.header}: ')} || {field.name})"
    )
    cast_expr = f"coalesce(try_cast({field.name} AS {field.data_type}), {error_expr})"
    return "STRING", f"IF({field.name} IS NULL, NULL, {cast_expr})"
