"""Order-insensitive result comparison. Values must match exactly, except for a tolerance on doubles."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual, expected = result_df.toArrow(), run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    exact_cols = [
        name for name, dtype in _columns(actual) if not dtype.startswith("double")
    ]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    # Skip the exact columns in the row comparison if they all match; otherwise keep them to show the mismatch.
    compare_cols = actual.column_names
    if all(actual[name].equals(expected[name]) for name in exact_cols):
        compare_cols = [name for name in compare_cols if name not in exact_cols]
    _assert_pairwise_close(
        _to_tuples(actual.select(compare_cols)),
        _to_tuples(expected.select(compare_cols)),
        1e-9,
    )


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    _assert_pairwise_close(actual, expected, tolerance)


def _assert_pairwise_close(
    actual_rows: list[tuple], expected_rows: list[tuple], tolerance: float
) -> None:
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or _is_close(
            actual, expected, tolerance
        ), f"{actual} != {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"{dtype.value_type}[]" if pa.types.is_list(dtype) else str(dtype)

    return [(column.name, format_type(column.type)) for column in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a key that sorts by exact values first, so floating-point error cannot misalign rows."""
    inexact_types = (float, list, type(None))
    exact_key = [() if isinstance(value, inexact_types) else (value,) for value in row]
    return exact_key, [() if value is None else (value,) for value in row]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
