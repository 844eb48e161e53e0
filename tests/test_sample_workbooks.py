"""Test workbook jobs on the sample files against a reference parser that reads one file at a time."""

import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import imports, updates
from ledgerlens.sources import schemas
from tests.comparison import assert_same_rows

REQUIRED_SHEETS = {
    "apple": {None: schemas.APPLE_FEED},
    "cable": {None: schemas.CABLE_FEED},
    "google": {None: schemas.GOOGLE_FEED},
    "lookup": {"Currency": schemas.FX_RATES, "Recoupable": schemas.RECOUPABLE_COSTS},
}


def parse_xlsx_with_regex(content: bytes) -> dict[str, dict[int, dict]] | None:
    """Return cell values by sheet, row and column. The regexes only support the sample files' uniform XML."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub(r"<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
        )
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )
    )
    workbook = {}
    for sheet_name, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        rows = workbook[html.unescape(sheet_name)] = {1: {}}
        cells = re.findall(
            r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>',
            parts[f"xl/{targets[rel_id]}"],
        )
        for letters, row_number, attributes, body in cells:
            column = sum(
                26**power * (ord(letter) - 64)
                for power, letter in enumerate(letters[::-1])
            )
            value = (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attributes
                else extract_text(body)
            )
            if value and 't="e"' not in attributes:
                rows.setdefault(int(row_number), {})[column] = (
                    value if 't="' in attributes else Decimal(value)
                )
    return workbook


def get_sheet(file: dict, sheet_name: str | None) -> dict[int, dict] | None:
    return file["book"].get(sheet_name or next(iter(file["book"])))


def verdict(
    file: dict, required_sheets: dict = REQUIRED_SHEETS
) -> tuple[str, str | None]:
    if file["book"] is None:
        return "unreadable", None
    sheets = [
        (get_sheet(file, name), schema)
        for name, schema in required_sheets[file["file_kind"]].items()
    ]
    if any(rows is None for rows, _ in sheets):
        return "missing_sheet", None
    missing_headers = [
        f.header
        for rows, schema in sheets
        for f in schema.delivered
        if f.header not in rows[1].values()
    ]
    return (
        ("missing_header", "|".join(sorted(missing_headers)))
        if missing_headers
        else ("ok", None)
    )


def records(files: list[dict], file_kind: str, sheet_name: str | None = None):
    """Yield (file, row number, required cells) for each non-empty data row in valid files of the given kind."""
    for file in files:
        if file["file_kind"] == file_kind and verdict(file)[0] == "ok":
            rows = get_sheet(file, sheet_name)
            header_index = {
                header: column
                for column, header in sorted(rows[1].items(), reverse=True)
            }
            for row_number, row in rows.items():
                cells = [
                    row.get(header_index[field.header])
                    for field in REQUIRED_SHEETS[file_kind][sheet_name].delivered
                ]
                if row_number > 1 and any(cell is not None for cell in cells):
                    yield file, row_number, cells


def typed(cell: str | Decimal | None, data_type: str):
    if not isinstance(cell, Decimal):
        return cell if data_type == "STRING" else None
    if data_type in ("STRING", "INT"):
        return (
            {"STRING": str, "INT": int}[data_type](int(cell)) if cell % 1 == 0 else None
        )
    if data_type == "DATE":
        return date(1899, 12, 30) + timedelta(days=int(cell))
    if data_type == "TIMESTAMP_NTZ":
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
    precision, scale = map(int, re.findall(r"\d+", data_type))
    rounded = cell.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def cast_row(cells: list, schema: schemas.TableSchema) -> list:
    return [
        typed(cell, field.data_type) for cell, field in zip(cells, schema.delivered)
    ]


@pytest.fixture(scope="module")
def files(largest_sample_dir):
    rows = (
        pq.read_table(f"{largest_sample_dir}/workbook_files.parquet")
        .sort_by("file_id")
        .to_pylist()
    )
    return [row | {"book": parse_xlsx_with_regex(row["file_bytes"])} for row in rows]


def test_cells_match_reference(spark, largest_sample_dir, files):
    expected = [
        (file["file_id"], sheet_name, row_number, column, rows[1].get(column))
        + ((value, None) if isinstance(value, str) else (None, float(value)))
        for file in files
        for sheet_name, rows in (file["book"] or {}).items()
        for row_number in rows.keys() - {1}
        for column, value in rows[row_number].items()
    ]
    assert_same_rows(imports.workbook_cells(spark, largest_sample_dir), expected)


def test_validation_matches_reference(spark, largest_sample_dir, files):
    first_id_by_content, expected = {}, []
    for file in files:
        expected.append(
            (
                file["file_id"],
                *verdict(file),
                first_id_by_content.get(file["file_bytes"]),
            )
        )
        first_id_by_content.setdefault(file["file_bytes"], file["file_id"])
    assert {row[1] for row in expected} == {
        "ok",
        "unreadable",
        "missing_sheet",
        "missing_header",
    }
    assert_same_rows(imports.workbook_validation(spark, largest_sample_dir), expected)


def test_sales_import_matches_reference(spark, largest_sample_dir, files):
    expected = [
        (file["file_id"], row_number, file_kind, *cast_row(cells, schemas.APPLE_FEED))
        for file_kind in ("apple", "cable")
        for file, row_number, cells in records(files, file_kind)
    ]
    for file, row_number, cells in records(files, "google"):
        vendor, flavor, price, provider, sale_type, sold_at, country, earnings = (
            cast_row(cells, schemas.GOOGLE_FEED)
        )
        product_type = {"VOD": "D", "EST": "M"}.get(sale_type)
        fields = (
            vendor,
            1,
            price,
            earnings,
            sold_at,
            "USD",
            country,
            product_type,
            flavor,
            provider,
        )
        expected.append((file["file_id"], row_number, "google", *fields))
    assert_same_rows(imports.workbook_sales_import(spark, largest_sample_dir), expected)


def test_cost_import_matches_reference(spark, largest_sample_dir, files):
    def parse_amount(cell):
        is_numeric_text = isinstance(cell, str) and re.fullmatch(
            r" *[+-]?[0-9]+(\.[0-9]+)? *", cell
        )
        return Decimal(cell) if is_numeric_text else cell

    expected = []
    for file, row_number, cells in records(files, "lookup", "Recoupable"):
        row = cast_row(
            [*cells[:-2], *map(parse_amount, cells[-2:])], schemas.RECOUPABLE_COSTS
        )
        expected.append(
            (
                file["file_id"],
                row_number,
                *row,
                None if None in row[-2:] else sum(row[-2:]),
            )
        )
    assert_same_rows(imports.workbook_cost_import(spark, largest_sample_dir), expected)


def test_fx_rate_upsert_matches_reference(spark, largest_sample_dir, files):
    def parse_date(cell):
        try:
            return typed(cell, "DATE") or date.fromisoformat(f"{cell}-01"[:10])
        except ValueError:
            return None

    latest_rates = {}
    sorted_files = sorted(files, key=lambda file: file["received_at"])
    for file, _, (currency, month, rate) in records(sorted_files, "lookup", "Currency"):
        rate = typed(rate, schemas.EXCHANGE_RATE_TYPE)
        if isinstance(currency, str) and parse_date(month) and rate and rate > 0:
            latest_rates[currency, parse_date(month)] = (rate, file["file_id"])
    changed_df = updates.fx_rate_upsert(spark, largest_sample_dir).where(
        "change_kind != 'kept'"
    )
    assert_same_rows(
        changed_df.drop("old_rate", "change_kind"),
        [key + value for key, value in latest_rates.items()],
    )


def test_conversion_totals_match_reference(spark, larger_sample_dir):
    lookup_sheets = {
        "Titles": schemas.TITLE_CONTRACTS,
        "Regions": schemas.COUNTRY_REGIONS,
        "Regime": schemas.TAX_REGIMES,
    }
    market_sheets = {
        "Cities": schemas.CITY_STATISTICS,
        "Stores": schemas.STORE_MEASURES,
    }
    required_sheets = REQUIRED_SHEETS | {
        "lookup": REQUIRED_SHEETS["lookup"] | lookup_sheets,
        "market": market_sheets,
    }
    positions = {"survey_year": 3, "stat_value": 4, "measure_value": 3}

    def to_checksum_value(cell, field: schemas.Field):
        if (
            isinstance(cell, str)
            and field.name.endswith("_usd")
            and field.data_type == schemas.COST_TYPE
        ):
            cell = (
                Decimal(cell) if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", cell) else None
            )
        value = typed(
            cell, "DECIMAL(38,10)" if field.data_type == "DOUBLE" else field.data_type
        )
        if field.name == "rate_month" and re.fullmatch(r"\d{4}(-\d\d){1,2}", str(cell)):
            value = date.fromisoformat(f"{cell}-01"[:10])
        if isinstance(value, datetime):
            return (value - datetime(1970, 1, 1)) // timedelta(seconds=1)
        if isinstance(value, date):
            return (value - date(1970, 1, 1)).days
        return len(value) if isinstance(value, str) else value

    expected = []
    for file in pq.read_table(f"{larger_sample_dir}/book_files.parquet").to_pylist():
        file["book"] = parse_xlsx_with_regex(file["file_bytes"])
        if (
            file["file_kind"] not in required_sheets
            or verdict(file, required_sheets)[0] != "ok"
        ):
            continue
        for sheet_name, schema in required_sheets[file["file_kind"]].items():
            rows = dict(get_sheet(file, sheet_name))
            header_index = {
                header: column
                for column, header in sorted(rows.pop(1).items(), reverse=True)
            }
            columns = {field: header_index[field.header] for field in schema.delivered}
            columns |= {
                field: positions[field.name]
                for field in schema.fields
                if field.name in positions
            }
            data_rows = [
                row for row in rows.values() if row.keys() & set(columns.values())
            ]
            for field, column in columns.items() if data_rows else ():
                non_null = [
                    value
                    for row in data_rows
                    if (value := to_checksum_value(row.get(column), field)) is not None
                ]
                expected.append(
                    (
                        schema.name,
                        file["file_id"],
                        field.name,
                        len(data_rows),
                        len(non_null),
                        sum(non_null),
                    )
                )
    assert len({row[0] for row in expected}) == 10
    assert_same_rows(imports.convert_workbooks(spark, larger_sample_dir), expected)
