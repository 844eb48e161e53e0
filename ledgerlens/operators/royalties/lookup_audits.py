"""Data quality checks for manually maintained lookup sheets.

In a join, a null key silently drops amounts and a duplicate key multiplies them.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import (
    all_not_null,
    exprs,
    matching_labels,
    literal,
    sum_columns_or_zero,
)
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.royalties.contracts import CONTRACT_KEY
from ledgerlens.operators.royalties.ledger import ACCOUNT_KEY
from ledgerlens.sources import schemas
from ledgerlens.sources.schemas import TableSchema
from ledgerlens.sources.storage import materialize


class SheetRules(NamedTuple):
    key: Sequence[str]
    values: Sequence[str]
    invalid: str = "false"


class SheetAudit(NamedTuple):
    # One row of counts per sheet.
    summary: DataFrame
    # One row per record and failed check, with the record serialized as JSON.
    faults: DataFrame


SHEET_RULES = {
    schemas.COUNTRY_REGIONS: SheetRules(["country_code"], ["region"]),
    schemas.FX_RATES: SheetRules(
        ["currency", "rate_month"],
        ["exchange_rate"],
        "day(rate_month) != 1 OR exchange_rate <= 0",
    ),
    schemas.TAX_REGIMES: SheetRules(
        ["regime", "tax_year"],
        ["domestic_rate", "offshore_rate"],
        "domestic_rate NOT BETWEEN 0 AND 1 OR offshore_rate NOT BETWEEN 0 AND 1",
    ),
    schemas.TITLE_CONTRACTS: SheetRules(
        CONTRACT_KEY,
        ["start_date", "end_date"],
        "commission NOT BETWEEN 0 AND 1 OR start_date > end_date",
    ),
    schemas.RECOUPABLE_COSTS: SheetRules(
        ["cost_date", *ACCOUNT_KEY], ["encoding_usd", "media_usd"]
    ),
}

_COUNT_COLUMNS = (
    "n_rows",
    "n_null_key",
    "n_null_value",
    "n_repeated_keys",
    "n_conflicting_keys",
    "n_invalid",
)


def audit_sheets(sheets: Mapping[TableSchema, DataFrame]) -> SheetAudit:
    """Validate each sheet against its rules. Sheets are projected to a common schema to share one aggregation."""
    records = reduce(
        DataFrame.union,
        (_apply_sheet_rules(schema, sheet) for schema, sheet in sheets.items()),
    )
    key_stats = materialize(
        records.groupBy("sheet", "key").agg(
            *exprs(
                "count(*) AS n_rows",
                "IF(key IS NULL, count(*), 0) AS n_null_key",
                "count_if(null_value) AS n_null_value",
                "int(key IS NOT NULL AND count(*) > 1) AS n_repeated_keys",
                "int(key IS NOT NULL AND min(value) != max(value)) AS n_conflicting_keys",
                "count_if(invalid) AS n_invalid",
            )
        )
    )
    # Add a placeholder row per sheet so that empty sheets still appear in the summary.
    sheet_names = records.sparkSession.sql(
        f"SELECT * FROM VALUES {', '.join(literal(schema.name) for schema in sheets)} AS names(sheet)"
    )
    by_sheet = key_stats.unionByName(sheet_names, allowMissingColumns=True).groupBy(
        "sheet"
    )
    summary = by_sheet.agg(*exprs(*sum_columns_or_zero(*_COUNT_COLUMNS)))

    duplicate_keys = key_stats.where("n_repeated_keys = 1").select(
        "sheet", "key", "n_rows", "n_conflicting_keys"
    )
    faults_expr = matching_labels(
        {
            "null_key": "key IS NULL",
            "null_value": "null_value",
            "repeated_key": "n_rows > 1",
            "conflicting_key": "n_conflicting_keys = 1",
            "invalid": "invalid",
        }
    )
    flagged = lookup_join(
        records, duplicate_keys, ["sheet", "key"], "left", spread_by=["value"]
    )
    return SheetAudit(
        summary,
        flagged.selectExpr("sheet", f"explode({faults_expr}) AS fault", "record"),
    )


def _apply_sheet_rules(schema: TableSchema, sheet: DataFrame) -> DataFrame:
    rules = SHEET_RULES[schema]
    return sheet.selectExpr(
        f"{literal(schema.name)} AS sheet",
        f"IF({all_not_null(rules.key)}, to_json(struct({', '.join(rules.key)})), NULL) AS key",
        f"to_json(struct({', '.join(rules.values)})) AS value",
        f"NOT {all_not_null(rules.values)} AS null_value",
        f"{rules.invalid} AS invalid",
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
    )
