"""Parse store results from fixed-size row blocks, where a row's position in its block identifies the measure."""

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import (
    exprs,
    finite_or_null,
    over_clause,
    matching_labels,
    literal,
)
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.market.wide import WideTable, distinct_names, pivot_wide
from ledgerlens.operators.ordering import number_rows
from ledgerlens.sources.storage import materialize


def split_store_blocks(stores: DataFrame, block_size: int) -> DataFrame:
    """Split each file into blocks, taking the measure ``names`` for all of them from the file's first block.

    A row's offset in its file is its global row number, from a range-partitioned sort, minus that of the
    file's first row. This distributes a large file across tasks and tolerates gaps in ``row_ord``.
    """
    if block_size < 1:
        raise ValueError(f"block_size must be at least 1, not {block_size}")
    df = stores.selectExpr(
        "* EXCEPT (measure_value)", f"{finite_or_null('measure_value')} AS value"
    )
    df = number_rows(df, "line", "source_file", "row_ord").rows
    lines_expr = (
        "sort_array(collect_list(struct(row_ord, city, measure, value))) AS lines"
    )
    blocks = (
        lookup_join(
            df,
            get_first_block_measures(df, block_size),
            ["source_file"],
            spread_by=["line"],
        )
        .groupBy(
            "source_file", *exprs(f"(line - first_line) div {block_size} AS block")
        )
        .agg(*exprs(lines_expr, "first(names) AS names"))
    )
    return blocks.selectExpr(
        "lines[0].row_ord AS first_row_ord",
        "source_file",
        "lines[0].city AS city",
        f"size(lines) = {block_size} AS is_full",
        "lines",
        "names",
    )


def get_first_block_measures(df: DataFrame, block_size: int) -> DataFrame:
    """Return each file's first line number and the measure names in its first block."""
    # Spark also applies this window limit before the shuffle, so each task sends at most one block per file.
    ranked = df.selectExpr(
        "*", f"row_number() {over_clause(['source_file'], 'line')} AS place"
    )
    first_blocks = ranked.where(f"place <= {block_size}").groupBy("source_file")
    names_expr = "sort_array(collect_list(struct(line, measure))).measure AS names"
    return first_blocks.agg(*exprs("min(line) AS first_line", names_expr))


def extract_store_measures(blocks: DataFrame) -> DataFrame:
    """Extract each city's measures from its first complete block, keeping the last of any duplicate names."""
    return (
        blocks.where("is_full AND city IS NOT NULL")
        .groupBy("city")
        .agg(
            *exprs(
                "min_by(names, first_row_ord) AS names",
                "min_by(lines.value, first_row_ord) AS figures",
            )
        )
        .selectExpr("*", "posexplode(names) AS (place, measure)")
        .where("array_position(reverse(names), measure) = size(names) - place")
        .selectExpr("city", "measure", "figures[place] AS measure_value")
    )


def build_store_table(measures: DataFrame) -> WideTable:
    return pivot_wide(
        measures, "measure", "measure_value", distinct_names(measures, "measure")
    )


def get_store_revenues(measures: DataFrame, revenue_measure: str) -> DataFrame:
    """Return each city's ``revenue_measure`` value as ``revenue``, excluding nulls."""
    revenues = measures.where(
        f"measure = {literal(revenue_measure)} AND measure_value IS NOT NULL"
    )
    return revenues.selectExpr("city", "measure_value AS revenue")


def audit_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per block and failed check.

    Measures are identified by position, so a misplaced row would be read as a different measure.
    """
    block_faults_expr = matching_labels(
        {
            "no_city": "city IS NULL",
            "mixed_city": "size(array_distinct(array_compact(lines.city))) > 1",
            "measure_mismatch": "lines.measure != names",
            "missing_value": "exists(lines, line -> line.value IS NULL)",
        }
    )
    checked = materialize(
        blocks.selectExpr("* EXCEPT (lines, names)", f"{block_faults_expr} AS faults")
    )
    first_blocks = (
        checked.where("is_full")
        .groupBy("city")
        .agg(*exprs("min(first_row_ord) AS counted"))
    )
    duplicate_city_expr = matching_labels({"repeated_city": "counted < first_row_ord"})
    faults_expr = (
        f"IF(is_full, concat(faults, {duplicate_city_expr}), array('short_block'))"
    )
    return lookup_join(
        checked, first_blocks, ["city"], "left", spread_by=["first_row_ord"]
    ).selectExpr(
        "first_row_ord", f"explode({faults_expr}) AS fault", "source_file", "city"
    )
