"""Convert accounting records kept entirely in Excel into the input tables for all other jobs."""

from dataclasses import replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame

from ledgerlens.functions.cells import parse_month_cell
from ledgerlens.functions.dates import epoch_seconds
from ledgerlens.functions.expressions import exprs, literal
from ledgerlens.operators.ordering import number_rows
from ledgerlens.operators.sheets import (
    CURRENCY_SHEET,
    RECOUPABLE_SHEET,
    SALES_SHEETS,
    WorkbookDelivery,
    Sheet,
)
from ledgerlens.sources import schemas

WORKBOOK_SHEETS = (
    *SALES_SHEETS.values(),
    Sheet("lookup", schemas.TITLE_CONTRACTS, "Titles"),
    RECOUPABLE_SHEET,
    Sheet("lookup", schemas.COUNTRY_REGIONS, "Regions"),
    Sheet("lookup", schemas.TAX_REGIMES, "Regime"),
    replace(CURRENCY_SHEET, readers={"rate_month": parse_month_cell("rate_month")}),
    Sheet(
        "market",
        schemas.CITY_STATISTICS,
        "Cities",
        positions={"survey_year": 3, "stat_value": 4},
    ),
    Sheet("market", schemas.STORE_MEASURES, "Stores", positions={"measure_value": 3}),
)

# Expressions for columns that are not in any sheet. File names may repeat, so source_file includes the file ID.
_FILE_DERIVED_COLUMNS = {
    "remark": "string(NULL)",
    "report_file": "IF(contains(lower(file_name), 'historic'), 'historic', 'current')",
    "source_file": "concat(file_name, ' #', file_id)",
}
# Expressions that convert non-numeric values to numbers for the control totals, by data type.
_CONTROL_TOTAL_EXPRS = {
    "STRING": "length({0})",
    "DATE": "unix_date({0})",
    "TIMESTAMP_NTZ": epoch_seconds("{0}"),
}


class WorkbookConversion:
    """Extracts the ten input tables from a set of workbooks, without filtering rows or deduplicating rows or files."""

    def __init__(self, files: DataFrame):
        self.delivery = WorkbookDelivery(files, WORKBOOK_SHEETS, WORKBOOK_SHEETS)

    def table(self, sheet: Sheet) -> DataFrame:
        """Return a sheet's rows from all valid files, with the full schema. ``row_ord`` orders by file ID and row."""
        df = sheet.typed(self.delivery.accepted, "received_at", "file_name")
        if "row_ord" in sheet.schema.required:
            df = number_rows(df, "row_ord", "file_id", "row_no").rows
        column_names = (column.name for column in sheet.schema.fields)
        return df.selectExpr(
            *(
                f"{_FILE_DERIVED_COLUMNS.get(name, name)} AS {name}"
                for name in column_names
            )
        )

    def unread_cells(self) -> DataFrame:
        """Return the cells that could not be parsed as their column's type and became null."""
        unparsed_df = self._cells.where("cell IS NOT NULL AND NOT has_value")
        return unparsed_df.select(
            "table_name", "file_id", "row_no", "column_name", "cell.*"
        )

    def control_totals(self) -> DataFrame:
        """Return the row count, non-null count and control total for each table, file and column."""
        agg_exprs = (
            "count(*) AS n_rows",
            "count_if(has_value) AS n_values",
            "coalesce(sum(figure), 0) AS control_total",
        )
        return self._cells.groupBy("table_name", "file_id", "column_name").agg(
            *exprs(*agg_exprs)
        )

    @cached_property
    def _cells(self) -> DataFrame:
        return reduce(DataFrame.union, map(self._cells_of, WORKBOOK_SHEETS))

    def _cells_of(self, sheet: Sheet) -> DataFrame:
        types = {column.name: column.data_type for column in sheet.schema.fields}
        control_exprs = {
            name: _CONTROL_TOTAL_EXPRS.get(types[name], "{}").format(f"typed_{name}")
            for name in sheet.values
        }
        stack_args = (
            f"{literal(name)}, {name}, typed_{name} IS NOT NULL, try_cast({control_expr} AS DECIMAL(38,10))"
            for name, control_expr in control_exprs.items()
        )
        return (
            sheet.cells(self.delivery.accepted)
            .selectExpr(
                "*",
                *(f"{value} AS typed_{name}" for name, value in sheet.values.items()),
            )
            .selectExpr(
                f"{literal(sheet.schema.name)} AS table_name",
                "file_id",
                "row_no",
                f"stack({len(control_exprs)}, {', '.join(stack_args)}) AS (column_name, cell, has_value, figure)",
            )
        )
