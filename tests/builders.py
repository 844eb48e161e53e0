"""Builders for small test inputs. All names and figures are synthetic."""

import io
import os
import random
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.sources import schemas

ALL_TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.TableSchema)
}

# Simulate large inputs: disable broadcast joins and partition coalescing, and force many Arrow batches.
CLUSTER_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}

_INCREMENTAL_TABLES = (
    "apple_feed",
    "cable_feed",
    "google_feed",
    "recoupable_costs",
    "city_statistics",
)
_NON_NULLABLE_COLUMNS = ("received_at", "report_file", "row_ord", "source_file")
_TYPES = {
    "STRING": (pa.string(), str),
    "INT": (pa.int32(), int),
    "BIGINT": (pa.int64(), int),
    "DOUBLE": (pa.float64(), float),
    "BINARY": (pa.binary(), bytes),
    "DATE": (pa.date32(), date.fromisoformat),
    "TIMESTAMP_NTZ": (pa.timestamp("us"), datetime.fromisoformat),
}


def month(number: int, year: int = 2016) -> date:
    return date(year, number, 1)


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table, empty unless rows are given for it. Dates and decimals may be strings."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in ALL_TABLES.items():
        table_rows = list(rows.pop(name, ()))
        columns = {
            field.name: _build_column(field, table_rows) for field in schema.fields
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(output_dir)


def write_incremental_batch(
    source: str, target: Path, batch_index: int, num_batches: int = 1
) -> str:
    """Append one random split of each incremental table as a new file. Copy all other tables in full."""
    for name in ALL_TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        if name in _INCREMENTAL_TABLES and num_batches > 1:
            table = table.take(
                random.Random(0).sample(range(len(table)), len(table))[
                    batch_index::num_batches
                ]
            )
        path = (
            table_dir
            / f"{batch_index if name in _INCREMENTAL_TABLES else 'all'}.parquet"
        )
        pq.write_table(table, path)
        # Give later batches older modification times to simulate files restored from an archive.
        os.utime(path, (0, path.stat().st_mtime - batch_index * 30 * 86_400))
    return str(target)


def make_sale(day: str | None, **overrides) -> dict:
    """Build a row for the Apple or cable feed."""
    return {
        "vendor_identifier": "V1",
        "units": 1,
        "customer_price": 10,
        "royalty_price": 4,
        "download_date_pst": day,
        "customer_currency": "BRL",
        "country_code": "BR",
        "product_type_identifier": "M",
        "asset_content_flavor": "HD",
        "provider": "APPLE",
        "report_file": "current",
        "received_at": day or "2016-01-01",
    } | overrides


def make_contract(start: str | None, end: str | None, **overrides) -> dict:
    terms = {"regime": "STD", "commission": "0.2", "start_date": start, "end_date": end}
    return _FILM_DEFAULTS | terms | overrides


def make_cost(day: str | None, encoding, media, **overrides) -> dict:
    return (
        _FILM_DEFAULTS
        | {"cost_date": day, "encoding_usd": encoding, "media_usd": media}
        | overrides
    )


def make_fx_rate(currency: str | None, day: str | None, rate) -> dict:
    return {"currency": currency, "rate_month": day, "exchange_rate": rate}


_FILM_DEFAULTS = {
    "vendor_id": "V1",
    "region": "Brazil",
    "title": "Film A",
    "rights_holder": "Holder X",
}

# With these lookups, a sale of Film A for 4 BRL earns its rights holder 0.72 USD. April 2016 has no MXN rate.
LOOKUPS = {
    "country_regions": [{"country_code": "BR", "region": "Brazil"}],
    "title_contracts": [make_contract("2015-01-15", "2016-12-10")],
    "tax_regimes": [
        {
            "regime": "STD",
            "tax_year": year,
            "domestic_rate": "0.2",
            "offshore_rate": "0.1",
        }
        for year in (2015, 2016)
    ],
    "fx_rates": [
        make_fx_rate(currency, str(month(number, year)), rate)
        for year in (2015, 2016)
        for number in range(1, 13)
        for currency, rate in {"USD": "1", "BRL": "0.25", "MXN": "0.05"}.items()
        if (currency, year, number) != ("MXN", 2016, 4)
    ],
}


def make_city_statistics(entries: Iterable[tuple]) -> list[dict]:
    """Build city statistics rows from (city, statistic, value) tuples, preserving input order."""
    columns = ("city", "statistic", "stat_value")
    return [
        dict(zip(columns, entry), row_ord=7 * i, source_file="a")
        for i, entry in enumerate(entries)
    ]


def make_store_measures(entries: Iterable[tuple]) -> list[dict]:
    """Build store measure rows from (city, measure, value[, source_file]) tuples, preserving input order."""
    columns = ("city", "measure", "measure_value", "source_file")
    return [
        {"source_file": "a", "row_ord": 7 * i} | dict(zip(columns, row))
        for i, row in enumerate(entries)
    ]


def inject_dirty_data(table: pa.Table) -> pa.Table:
    """Return a shuffled copy with some rows duplicated and some values nulled or copied from other rows."""
    rng = random.Random(table.num_rows)
    rows = table.to_pylist()
    if "row_ord" not in table.column_names:
        rows += map(dict, rng.sample(rows, len(rows) // 8))
    for row in rows:
        for name in table.column_names:
            if name not in _NON_NULLABLE_COLUMNS and rng.random() < 0.06:
                row[name] = rng.choice([None, rng.choice(rows)[name]])
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def _build_column(field: schemas.Field, rows: Sequence[Mapping]) -> pa.Array:
    if decimal_match := re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", field.data_type):
        dtype, convert = pa.decimal128(*map(int, decimal_match.groups())), Decimal
    else:
        dtype, convert = _TYPES[field.data_type]
    return pa.array(
        [
            None if row.get(field.name) is None else convert(row[field.name])
            for row in rows
        ],
        dtype,
    )


class RawCell(str):
    """A cell as XML, from its attributes on: for example ``t="e"><v>#N/A</v>``."""


def build_xlsx(
    sheets: Mapping[str, Sequence[Sequence]], date1904: str | None = None
) -> bytes:
    """Build an XLSX workbook. Worksheet parts are numbered in reverse to simulate reordered sheets."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{_column_index_to_letters(i)}{number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{number}">{cells}</row>' if cells else ""

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="texts" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for part, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
        body = "".join(
            render_row(number, values) for number, values in enumerate(rows, 1)
        )
        parts[f"xl/worksheets/{part}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{body}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{part}" r:id="tab{part}"/>'
        )
        rels_xml += f'<Relationship Id="tab{part}" Type="{rels_ns}/worksheet" Target="worksheets/{part}.xml"/>'
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{strings_xml}</sst>"
    properties = f'<workbookPr date1904="{date1904}"/>' if date1904 else ""
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def to_sheet_rows(
    schema: schemas.TableSchema, rows: Iterable[Mapping], epoch: str = "1899-12-30"
) -> list[list]:
    """Convert table rows to worksheet rows, with the source headers first and dates as serial numbers."""

    def to_cell(field: schemas.Field, value):
        if value is None or field.data_type == "STRING":
            return value
        if field.data_type in ("DATE", "TIMESTAMP_NTZ"):
            return (
                datetime.fromisoformat(value) - datetime.fromisoformat(epoch)
            ).total_seconds() / 86_400
        return float(value)

    fields = schema.delivered
    return [
        [field.header for field in fields],
        *([to_cell(f, row.get(f.name)) for f in fields] for row in rows),
    ]


def drop(base_dir, **files: bytes) -> str:
    """Write files to a drop folder and return its path. ``apple_x`` is written as ``apple/x.xlsx``."""
    for name, content in files.items():
        path = base_dir / "drop" / f"{name.replace('_', '/', 1)}.xlsx"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(base_dir / "drop")


def _column_index_to_letters(index: int) -> str:
    return (_column_index_to_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
