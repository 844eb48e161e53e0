"""General helpers for writing Spark SQL expressions."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for use in ``agg``."""
    return [expr(expression) for expression in expressions]


def literal(value: str | int | date) -> str:
    """Format a config value as a SQL literal. Use :func:`collection_literal` for values taken from the data."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Convert a list or dict to a single literal column, regardless of its size or contents."""
    return from_json(lit(json.dumps(value)), data_type)


def array_literal(values: Iterable[str]) -> str:
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Sequence[str | int]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})" if values else "false"


def recode(expression: str, mapping: Mapping[str, str]) -> str:
    """Map codes to new values. Unmapped codes become null."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {expression} {cases} END"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true."""
    labels = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(labels)}))"


def all_not_null(columns: Iterable[str]) -> str:
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def finite_or_null(expression: str) -> str:
    """Replace NaN and infinity with null so they do not propagate through sums."""
    return f"IF(abs({expression}) < double('inf'), {expression}, NULL)"


def sum_columns(*columns: str) -> list[str]:
    """Sum each column, keeping its name. The sum is null if all values are null."""
    return [f"sum({column}) AS {column}" for column in columns]


def sum_columns_or_zero(*columns: str) -> list[str]:
    """Sum each column, keeping its name. The sum is 0 if there are no non-null values."""
    return [f"coalesce(sum({column}), 0) AS {column}" for column in columns]


def over_clause(partition_by: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build an ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by} {frame})"


def cumulative_over_clause(partition_by: Sequence[str], order_by: str) -> str:
    """Build an ``OVER`` clause whose frame spans the partition's first row through the current row."""
    return over_clause(
        partition_by, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
