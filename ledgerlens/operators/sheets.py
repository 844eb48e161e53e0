"""Validate delivered workbooks and parse their sheets into typed tables.

Each unpacked chunk includes its file's headers, so validation and casting need no shuffle.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation

from ledgerlens.functions.cells import parse_amount_cell, parse_month_cell, cast_cell
from ledgerlens.functions.expressions import (
    array_literal,
    exprs,
    matching_labels,
    literal,
    is_in,
)
from ledgerlens.functions.money import recoupable_cost
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.royalties.sales import union_feeds
from ledgerlens.session import observed
from ledgerlens.sources import schemas
from ledgerlens.sources.feeds import FEEDS
from ledgerlens.sources.schemas import TableSchema
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.workbooks import unpack_workbooks

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Sheet:
    """The location of a table within a given kind of workbook, and the rules for parsing its cells."""

    file_kind: str
    schema: TableSchema
    # Tab name, or None to use the first tab regardless of its name.
    name: str | None = None
    # Column name -> position, for columns that have no fixed header.
    positions: Mapping[str, int] = field(default_factory=dict)
    # Column name -> parsing expression that overrides the default cast for its type.
    readers: Mapping[str, str] = field(default_factory=dict)

    @property
    def tab(self) -> str:
        """SQL expression for the sheet's index in a file's ``tabs``."""
        return (
            f"int(array_position(tabs.name, {literal(self.name)})) - 1"
            if self.name
            else "0"
        )

    @property
    def absent_headers(self) -> str:
        """SQL expression for the required headers missing from a file; null if the sheet itself is missing."""
        required_headers = array_literal(
            column.header for column in self.schema.delivered
        )
        return f"array_except({required_headers}, get(tabs, {self.tab}).headers)"

    def cells(self, chunks: DataFrame, *keep: str) -> DataFrame:
        """Extract one raw cell per table column and the file's ``epoch``, skipping rows with all these cells empty.

        If a header is duplicated, the leftmost column is used.
        """
        column_positions = {
            column.name: f"int(array_position(tabs[tab].headers, {literal(column.header)}))"
            for column in self.schema.delivered
        } | {name: str(position) for name, position in self.positions.items()}
        cell_exprs = (
            f"cells[wanted[{index}]] AS {name}"
            for index, name in enumerate(column_positions)
        )
        return (
            chunks.where(f"file_kind = {literal(self.file_kind)} AND tab = {self.tab}")
            .selectExpr("*", f"array({', '.join(column_positions.values())}) AS wanted")
            .selectExpr("*", "inline(chunk)")
            .where("arrays_overlap(map_keys(cells), wanted)")
            .selectExpr("file_id", "row_no", "epoch", *keep, *cell_exprs)
        )

    @property
    def values(self) -> dict[str, str]:
        """Mapping from each sheet column to the SQL expression that parses the raw cell of the same name."""
        return {
            column.name: self.readers.get(
                column.name, cast_cell(column.name, column.data_type)
            )
            for column in self.schema.fields
            if column in self.schema.delivered or column.name in self.positions
        }

    def typed(self, chunks: DataFrame, *keep: str) -> DataFrame:
        """Cast the rows from :meth:`cells` to the schema's column types."""
        cast_exprs = (f"{value} AS {name}" for name, value in self.values.items())
        return self.cells(chunks, *keep).selectExpr(
            f"* EXCEPT (epoch, {', '.join(self.values)})", *cast_exprs
        )


_COST_AMOUNTS = ("encoding_usd", "media_usd")

SALES_SHEETS = {feed: Sheet(feed.name, feed.schema) for feed in FEEDS}
CURRENCY_SHEET = Sheet(
    "lookup",
    schemas.FX_RATES,
    "Currency",
    readers={
        "currency": "currency.text_value",
        "rate_month": parse_month_cell("rate_month"),
    },
)
RECOUPABLE_SHEET = Sheet(
    "lookup",
    schemas.RECOUPABLE_COSTS,
    "Recoupable",
    readers={
        column: parse_amount_cell(column, schemas.COST_TYPE) for column in _COST_AMOUNTS
    },
)
# Sheets required in routine deliveries.
DELIVERED_SHEETS = (*SALES_SHEETS.values(), CURRENCY_SHEET, RECOUPABLE_SHEET)


class ImportResult(NamedTuple):
    rows: DataFrame
    # Invalid records that need manual correction in the source workbooks.
    rejects: DataFrame


class WorkbookDelivery:
    """A batch of delivered workbooks, read and validated once and reused for all results.

    A file is rejected unless it has all ``required`` sheets for its kind. Resent files are not deduplicated.
    Only cells from the ``wanted`` sheets are materialized; None selects all tabs. All files use the 1900 date
    system, unless ``declared_epochs`` is set, in which case files that declare the 1904 system use that instead.
    """

    def __init__(
        self,
        files: DataFrame,
        wanted: Iterable[Sheet] | None,
        required: Sequence[Sheet] = DELIVERED_SHEETS,
        declared_epochs: bool = False,
    ):
        tabs = (
            None
            if wanted is None
            else {(sheet.file_kind, sheet.name) for sheet in wanted}
        )
        chunks = _validate_files(
            unpack_workbooks(files, tabs, declared_epochs), required
        )
        observation = Observation()
        self._pieces = materialize(
            chunks.observe(
                observation, *exprs("count_if(date1904 AND tab IS NULL) AS from_1904")
            )
        )
        if not declared_epochs and (
            count := (observed(observation) or {}).get("from_1904")
        ):
            _log.warning(
                "%d workbooks count dates from 1904, so theirs come out four years early",
                count,
            )
        self.accepted = self._pieces.where("status = 'ok'")
        self._files = self._pieces.where("tab IS NULL").drop(
            "epoch", "tabs", "tab", "chunk"
        )

    def validation(self) -> DataFrame:
        """Return each file's validation status. For duplicates, ``copy_of`` is the first byte-identical file."""
        files = materialize(
            self._files.select("file_id", "status", "missing_headers", "digest")
        )
        originals = files.groupBy("digest").agg(*exprs("min(file_id) AS original"))
        return lookup_join(
            files, originals, ["digest"], spread_by=["file_id"]
        ).selectExpr(
            "file_id",
            "status",
            "missing_headers",
            "nullif(original, file_id) AS copy_of",
        )

    def quarantine(self) -> DataFrame:
        """Return the files that failed validation, with their raw bytes and the failure reason."""
        return self._files.where("status != 'ok'").drop("digest")

    def dated_from_1904(self) -> DataFrame:
        """Return the readable files that declare the 1904 date system."""
        return self._files.where("date1904").select(
            "file_id", "file_name", "file_kind", "status"
        )

    def cell_values(self, tab: str | int | None = None) -> DataFrame:
        """Return every cell value below row 1 in all readable files, optionally filtered by tab name or index."""
        chunks = self._pieces.selectExpr(
            "*", "tabs[tab].name AS sheet_name", "tabs[tab].headers AS headers"
        )
        if tab is not None:
            chunks = chunks.where(
                f"{'sheet_name' if isinstance(tab, str) else 'tab'} = {literal(tab)}"
            )
        cells = chunks.selectExpr("*", "inline(chunk)").selectExpr(
            "*", "explode(cells) AS (col_no, cell)"
        )
        return cells.selectExpr(
            "file_id",
            "sheet_name",
            "row_no",
            "col_no",
            "get(headers, col_no - 1) AS header",
            "cell.*",
        )

    def sales(self) -> DataFrame:
        """Return the conformed sales from all feeds, each with its ``file_id`` and ``row_no``."""
        feeds = (
            (feed, sheet.typed(self.accepted)) for feed, sheet in SALES_SHEETS.items()
        )
        conformed = union_feeds(feeds, keep=["file_id", "row_no"])
        return conformed.selectExpr("file_id", "row_no", "* EXCEPT (file_id, row_no)")

    def costs(self) -> ImportResult:
        """Return cost rows with their recoupable total, plus text amounts that could not be parsed as numbers."""
        costs = RECOUPABLE_SHEET.typed(self.accepted).selectExpr(
            "*", f"{recoupable_cost()} AS recoupable"
        )
        unparseable = (
            RECOUPABLE_SHEET.cells(self.accepted)
            .unpivot(["file_id", "row_no"], list(_COST_AMOUNTS), "amount", "cell")
            .where(
                f"cell.text_value IS NOT NULL AND {parse_amount_cell('cell', schemas.COST_TYPE)} IS NULL"
            )
        )
        return ImportResult(
            costs, unparseable.select("file_id", "row_no", "amount", "cell.text_value")
        )

    def rate_updates(self) -> ImportResult:
        """Return valid exchange rate updates with their ``received_at``, plus the rows that failed validation."""
        failed_checks = matching_labels(
            {
                "currency": "currency IS NULL",
                "month": "rate_month IS NULL",
                "rate": "(exchange_rate > 0) IS NOT TRUE",
            }
        )
        updates = CURRENCY_SHEET.typed(
            self.accepted, "received_at", "to_json(cells) AS as_typed"
        )
        updates = updates.selectExpr(
            "*", f"array_join({failed_checks}, '|') AS invalid"
        )
        valid_updates = updates.where("invalid = ''").drop("as_typed", "invalid")
        return ImportResult(valid_updates, updates.where("invalid != ''"))


def _validate_files(chunks: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Add each file's validation status and digest, keeping the raw bytes only for failed files."""
    header_checks: dict[str, list[str]] = {}
    for sheet in sheets:
        header_checks.setdefault(sheet.file_kind, []).append(sheet.absent_headers)
    when_clauses = " ".join(
        f"WHEN {literal(kind)} THEN concat({', '.join(checks)})"
        for kind, checks in header_checks.items()
    )
    status = f"""CASE WHEN NOT {is_in("file_kind", list(header_checks))} THEN 'unknown_kind'
                      WHEN error IS NOT NULL THEN 'unreadable'
                      WHEN absent IS NULL THEN 'missing_sheet'
                      WHEN size(absent) > 0 THEN 'missing_header'
                      ELSE 'ok' END"""
    return chunks.selectExpr(
        "*", f"CASE file_kind {when_clauses} END AS absent"
    ).selectExpr(
        "* EXCEPT (absent, file_bytes)",
        "unhex(sha2(file_bytes, 256)) AS digest",
        f"{status} AS status",
        "IF(status = 'ok', NULL, file_bytes) AS file_bytes",
        "nullif(array_join(sort_array(array_distinct(absent)), '|'), '') AS missing_headers",
    )
