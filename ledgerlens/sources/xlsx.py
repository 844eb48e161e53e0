"""Parse the cell values of a single xlsx file. Runs inside Spark tasks; styles and formulas are ignored."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from functools import cache
from itertools import chain
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, ParseError

from ledgerlens.functions.cells import SERIAL_EPOCH

# Exceptions that reading a corrupt, encrypted or non-xlsx file can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)

# (row number, values keyed by column number). Both numbers are 1-based.
Row = tuple[int, dict[int, str | float]]

_MAX_ROWS, _MAX_COLUMNS = 1 << 20, 1 << 14
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


def uses_1904_date_system(content: bytes) -> bool:
    """Return whether the workbook declares the 1904 date system, as those created on older Macs do."""
    with _open_archive(content) as archive:
        properties = ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            "{*}workbookPr"
        )
        return any(
            element.get("date1904", "").strip() in ("1", "true")
            for element in properties
        )


def read_sheets(
    content: bytes, epoch: date = SERIAL_EPOCH
) -> Iterator[tuple[str, list[str | None], Iterator[Row]]]:
    """Yield each sheet's name, text headers from row 1, and non-empty data rows, in workbook order.

    ISO 8601 date cells are converted to days since ``epoch``, consistent with all other date cells.
    """
    with _open_archive(content) as archive:
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        parts_by_id = {rel.get("Id"): _resolve_part_name(rel) for rel in relationships}
        shared_strings = [
            _extract_text(item)
            for rel in relationships
            if rel.attrib["Type"].endswith("/sharedStrings")
            for item in _iter_elements(archive, _resolve_part_name(rel), "si")
        ]
        for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            "{*}sheets/{*}sheet"
        ):
            attributes = {
                _strip_namespace(name): value for name, value in sheet.items()
            }
            yield attributes["name"], *_split_headers(
                _iter_rows(
                    archive, parts_by_id[attributes["id"]], shared_strings, epoch
                )
            )


def _open_archive(content: bytes) -> zipfile.ZipFile:
    archive = zipfile.ZipFile(io.BytesIO(content))
    if {part.compress_type for part in archive.infolist()} - {
        zipfile.ZIP_STORED,
        zipfile.ZIP_DEFLATED,
    }:
        raise zipfile.BadZipFile("not compressed as a workbook is")
    return archive


def _split_headers(rows: Iterator[Row]) -> tuple[list[str | None], Iterator[Row]]:
    row_no, values = next(rows, (1, {}))
    if row_no > 1:
        return [], chain([(row_no, values)], rows)
    header_values = map(values.get, range(1, max(values, default=0) + 1))
    return [value if isinstance(value, str) else None for value in header_values], rows


def _iter_rows(
    archive: zipfile.ZipFile, part_name: str, shared_strings: list[str], epoch: date
) -> Iterator[Row]:
    row_no = 0
    for row in _iter_elements(archive, part_name, "row"):
        prev_row_no = row_no
        row_no = int(row.get("r", row_no + 1))
        if not prev_row_no < row_no <= _MAX_ROWS:
            raise ValueError(f"row {row_no} cannot follow row {prev_row_no}")
        values, col_no = {}, 0
        for cell in row:
            address = cell.get("r")
            col_no = (
                _column_letters_to_number(address.rstrip("0123456789"))
                if address
                else col_no + 1
            )
            if (value := _parse_cell_value(cell, shared_strings, epoch)) not in (
                None,
                "",
            ):
                values[col_no] = value
        if values:
            yield row_no, values


def _parse_cell_value(
    cell: Element, shared_strings: list[str], epoch: date
) -> str | float | None:
    cell_type, raw_value = cell.get("t", "n"), None
    for child in cell:
        if _strip_namespace(child.tag) == "is":
            return _extract_text(child)
        if _strip_namespace(child.tag) == "v":
            raw_value = child.text
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type in ("str", "inlineStr"):
        return _unescape(raw_value)
    if cell_type == "d":
        timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
        return (timestamp - datetime.combine(epoch, time())) / timedelta(days=1)
    number = float(raw_value in ("1", "true") if cell_type == "b" else raw_value)
    return number if math.isfinite(number) else None


def _extract_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    elements = [item, *(child for child in item if _strip_namespace(child.tag) == "r")]
    return _unescape(
        "".join(
            t.text or ""
            for element in elements
            for t in element
            if _strip_namespace(t.tag) == "t"
        )
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_elements(
    archive: zipfile.ZipFile, part_name: str, tag_name: str
) -> Iterator[Element]:
    """Stream a part's ``tag_name`` elements, clearing each after use to avoid holding a large sheet in memory."""
    with archive.open(part_name) as xml:
        for _, element in ElementTree.iterparse(xml):
            if _strip_namespace(element.tag) == tag_name:
                yield element
                element.clear()


def _resolve_part_name(relationship: Element) -> str:
    return posixpath.normpath(
        posixpath.join("/xl", relationship.attrib["Target"])
    ).lstrip("/")


@cache
def _strip_namespace(tag: str) -> str:
    return tag.rpartition("}")[2]


@cache
def _column_letters_to_number(letters: str) -> int:
    number = sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"column {letters!r} lies outside the sheet")
    return number
