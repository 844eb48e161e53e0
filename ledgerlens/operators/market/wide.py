"""Wide-format tables with one row per key and one value per name, where the names come from the data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col

from ledgerlens.functions.expressions import collection_literal, exprs
from ledgerlens.sources.storage import checkpoint


@dataclass(frozen=True)
class WideTable:
    """A wide table backed by an array column.

    ``rows`` has the ``key`` column and ``vector``, an array of doubles in the order of ``names``. Using one
    array instead of a column per name keeps query plans small and avoids column naming restrictions.
    """

    names: Sequence[str]
    rows: DataFrame
    key: str = "city"

    def checkpointed(self) -> "WideTable":
        return replace(self, rows=checkpoint(self.rows))

    def name_of(self, index_col: str) -> Column:
        return collection_literal(self.names, "array<string>")[col(index_col)]

    def to_long(self, name_col: str, value_col: str) -> DataFrame:
        """Unpivot to one row per key and name, including null values."""
        exploded = self.rows.selectExpr(
            self.key, f"posexplode(vector) AS (slot, {value_col})"
        )
        return exploded.select(
            self.key, self.name_of("slot").alias(name_col), value_col
        )

    def to_columns(self) -> DataFrame:
        """Expand the vector to one column per name and sort by key, for export.

        Spark column names are case-insensitive, so later names that collide get a suffix such as
        ' (2)'. The original is preserved under ``name`` in the column metadata.
        """
        key = self.key
        labels = _column_labels(self.key, self.names)
        df = self.rows.orderBy(key).selectExpr(
            key, *(f"vector[{i}] AS _{i}" for i in range(len(labels)))
        )
        for index, (label, name) in enumerate(zip(labels, self.names)):
            if label != name:
                df = df.withMetadata(f"_{index}", {"name": name})
        return df.toDF(key, *labels)


def distinct_names(df: DataFrame, name_col: str) -> list[str]:
    """Collect a column's distinct values in code point order.

    Raises ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = df.select(name_col).distinct().orderBy(name_col).take(limit + 1)
    if len(distinct_rows) > limit:
        raise ValueError(
            f"{name_col} has over {limit} values; raise spark.sql.pivotMaxValues if that is right"
        )
    return [value for (value,) in distinct_rows]


def pivot_wide(
    df: DataFrame,
    name_col: str,
    value_col: str,
    names: Sequence[str],
    key: str = "city",
) -> WideTable:
    """Pivot a long-format table with at most one row per key and name. Missing values become null."""
    position = array_position(
        collection_literal(names, "array<string>"), col(name_col)
    ).cast("int")
    cells_expr = (
        f"collect_list(named_struct('slot', slot, 'value', {value_col})) AS cells"
    )
    grouped = df.withColumn("slot", position).groupBy(key).agg(*exprs(cells_expr))
    missing_expr = f"array_except(sequence(1, {len(names)}), cells.slot)"
    null_cells_expr = f"transform({missing_expr}, slot -> named_struct('slot', slot, 'value', double(NULL)))"
    vector_expr = f"sort_array(concat(cells, {null_cells_expr})).value AS vector"
    return WideTable(names, grouped.selectExpr(key, vector_expr), key)


def _column_labels(key: str, names: Sequence[str]) -> list[str]:
    used_labels, labels = {key.lower(), ""}, []
    for name in names:
        label, suffix = name, 1
        while label.upper().lower() in used_labels:
            suffix += 1
            label = f"{name} ({suffix})"
        used_labels.add(label.upper().lower())
        labels.append(label)
    return labels
