"""Tests for workbook imports. The corrupt files and malformed cells are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.definitions import build_definition_sql
from ledgerlens.operators import sheets
from ledgerlens.plans import close, imports, market, updates
from ledgerlens.sources import schemas
from tests.builders import (
    ALL_TABLES,
    LOOKUPS,
    RawCell,
    to_sheet_rows,
    drop,
    make_fx_rate,
    month,
    make_sale,
    write_tables,
    build_xlsx,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.example import CONTROL_TOTALS, EXAMPLE_TABLES

(APPLE_HEADERS,) = to_sheet_rows(schemas.APPLE_FEED, [])
(RATE_HEADERS,) = to_sheet_rows(schemas.FX_RATES, [])
(COST_HEADERS,) = to_sheet_rows(schemas.RECOUPABLE_COSTS, [])
FEED_KINDS = ("apple", "cable", "google")
ERROR_CELL = RawCell('t="e"><v>#N/A</v>')


def delivered(base_dir, *files, **tables) -> str:
    """Write input tables with workbooks given as (kind, content[, received_at]) tuples. File IDs start at 1."""
    columns = ("file_kind", "file_bytes", "received_at")
    rows = [
        {"file_id": file_id, "file_name": "report.xlsx", "received_at": "2016-01-01"}
        | dict(zip(columns, file))
        for file_id, file in enumerate(files, 1)
    ]
    return write_tables(base_dir / "tables", workbook_files=rows, **tables)


def make_lookup_workbook(rates=(), costs=()) -> bytes:
    return build_xlsx(
        {
            "Notes": [],
            "Currency": [RATE_HEADERS, *rates],
            "Recoupable": [COST_HEADERS, *costs],
        }
    )


def test_parses_all_cell_types(spark, tmp_path):
    rich_text = RawCell(
        't="inlineStr"><is><r><t>Ti</t></r><r><t>tle</t></r><rPh><t>hint</t></rPh></is>'
    )
    values = [
        " é&<\n😀 ",
        RawCell('t="b"><v>1</v>'),
        RawCell("><f>1/2</f><v>0.5</v>"),
        ERROR_CELL,
        "",
        rich_text,
    ]
    values += map(
        RawCell,
        ['s="1">', 't="str"><f>A1</f><v>a_x000D_b</v>', 't="d"><v>1900-01-01</v>'],
    )
    workbook = build_xlsx(
        {
            "Z": [["a", 7, rich_text], [], values, [*[None] * 27, 0]],
            "A": [[], ["no header"]],
        }
    )
    assert_same_rows(
        imports.workbook_cells(spark, delivered(tmp_path, ("other", workbook))).drop(
            "file_id"
        ),
        [
            ("Z", 3, 1, "a", " é&<\n😀 ", None),
            ("Z", 3, 2, None, None, 1.0),
            ("Z", 3, 3, "Title", None, 0.5),
            ("Z", 3, 6, None, "Title", None),
            ("Z", 3, 8, None, "a\rb", None),
            ("Z", 3, 9, None, None, 2.0),
            ("Z", 4, 28, None, None, 0.0),
            ("A", 2, 1, None, "no header", None),
        ],
    )


def test_reads_selected_sheet_from_workbook_directory(spark, tmp_path):
    workbook = build_xlsx({"Z": [["h"], ["first"]], "A": [["h"], ["second"]]})
    malformed_workbook = build_xlsx(
        {"Z": [["h"], ["lost"]], "A": [["h"], [RawCell("><v>")]]}
    )
    workbook_dir = drop(
        tmp_path,
        **{"any_a b+é%": workbook},
        any_empty=b"",
        any_cut=workbook[:-30],
        any_half=malformed_workbook,
    )
    for sheet_options, expected in [
        ({"first_sheet": True}, "first"),
        ({"sheet": "A"}, "second"),
    ]:
        cells_df = imports.workbook_cells(
            spark,
            workbook_dir,
            str(tmp_path),
            workbook_dir=workbook_dir,
            **sheet_options,
        )
        assert_same_rows(cells_df.select("text_value"), [(expected,)])
    assert spark.read.parquet(str(tmp_path / "unreadable_files")).count() == 3


def test_validation_reports_first_error_and_detects_duplicates(
    as_on_a_cluster, spark, tmp_path
):
    valid_workbook = build_xlsx({"Report": [[*APPLE_HEADERS[::-1], "extra", "Units"]]})
    bad_header_workbook = build_xlsx(
        {"Currency": [["Month", "customer currency"]], "Recoupable": [COST_HEADERS[1:]]}
    )
    files = [
        ("apple", valid_workbook),
        ("cable", valid_workbook),
        ("Apple", b""),
        ("apple", b""),
        ("lookup", build_xlsx({"Currency": [["wrong"]], "recoupable": [COST_HEADERS]})),
        ("lookup", bad_header_workbook),
        ("apple", build_xlsx({"Cover": [], "Report": [APPLE_HEADERS]})),
        ("google", build_xlsx({})),
    ]
    assert_same_rows(
        imports.workbook_validation(spark, delivered(tmp_path, *files), str(tmp_path)),
        [
            (1, "ok", None, None),
            (2, "missing_header", "CUSTOMER PRICE", 1),
            (3, "unknown_kind", None, None),
            (4, "unreadable", None, 3),
            (5, "missing_sheet", None, None),
            (6, "missing_header", "Customer Currency|Date|Exchange Rate", None),
            (7, "missing_header", "|".join(sorted(APPLE_HEADERS)), None),
            (8, "missing_sheet", None, None),
        ],
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_files"))
    assert_same_rows(quarantined_df.select("file_kind", "file_bytes"), files[1:])


def test_sales_cells_that_cannot_be_cast_become_null(spark, tmp_path):
    rows = [
        [*APPLE_HEADERS, "Units", "note"],
        [40753926238, 2.0, 1.00005, -1.00005, 42370.99999999, *[None] * 5, 9],
        [1.5, 1.5, "3", 1e8, "2016-01-01"],
        [-0.0, 2**31, 99999999.99995, ERROR_CELL, 1e300],
        [" 007", None, 0, 1e-9, 0.5, *[None] * 5, 9],
        [*[None] * 10, 9, "only unwanted columns"],
    ]
    sales_df = imports.workbook_sales_import(
        spark, delivered(tmp_path, ("apple", build_xlsx({"Report": rows})))
    )
    assert_same_rows(
        sales_df.select(
            "row_no", "vendor_id", "units", "customer_price", "royalty_price", "sale_ts"
        ),
        [
            (
                2,
                "40753926238",
                2,
                Decimal("1.0001"),
                Decimal("-1.0001"),
                datetime(2016, 1, 2),
            ),
            (3, None, None, None, None, None),
            (4, "0", None, None, None, None),
            (5, " 007", None, 0, 0, datetime(1899, 12, 30, 12)),
        ],
    )


def test_restart_loads_only_new_files(spark, tmp_path):
    workbook = build_xlsx(
        {"Report": to_sheet_rows(schemas.APPLE_FEED, [make_sale("2016-01-05")])}
    )
    for expected_count, files in [
        (1, {"apple_a": workbook}),
        (2, {"apple_b": workbook, "apple_c": b"cut"}),
        (2, {}),
    ]:
        workbook_dir = drop(tmp_path, **files)
        assert (
            imports.workbook_sales_import(
                spark, workbook_dir, str(tmp_path), workbook_dir
            ).count()
            == expected_count
        )
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_files"))
    assert_same_rows(
        quarantined_df.select("file_name", "status"), [("c.xlsx", "unreadable")]
    )


def test_accrual_from_workbooks_matches_accrual_from_feeds(spark, sample_dir, tmp_path):
    files = {}
    for kind in FEED_KINDS:
        feed_rows = pq.read_table(f"{sample_dir}/{kind}_feed.parquet").to_pylist()
        rows = [
            {name: None if v is None else str(v) for name, v in row.items()}
            for row in feed_rows
        ]
        for part, column_step in enumerate((1, -1)):
            sheet_rows = to_sheet_rows(ALL_TABLES[f"{kind}_feed"], rows[part::2])
            files[f"{kind}_{part}"] = build_xlsx(
                {"Report": [row[::column_step] for row in sheet_rows]}
            )
    amount_columns = (
        "customer_gross",
        "net_revenue",
        "tax",
        "after_tax",
        "fee",
        "royalty",
    )
    expected_sql = f"""SELECT region, rights_holder, title, sale_month, count(*) AS accrual_rows,
                          sum(units)::BIGINT AS units, {", ".join(f"sum({c}) AS {c}" for c in amount_columns)}
                   FROM ({build_definition_sql("royalty_accrual")}) GROUP BY ALL"""
    accrual_df = imports.workbook_accrual_run(
        spark, sample_dir, workbook_dir=drop(tmp_path, **files)
    )
    assert_matches_sql(accrual_df, expected_sql, sample_dir)


def test_text_amounts_are_parsed_only_if_plain_decimals(spark, tmp_path):
    amounts = [
        (" -21.1600005 ", "+3"),
        ("1,5", 2),
        ("1e3", ".5"),
        ("7\n", "5."),
        (ERROR_CELL, "1" + "0" * 12),
    ]
    cost_dates = [42370.9, "2016-01-01", None, 1e9, 0]
    workbook = make_lookup_workbook(
        costs=[
            [cost_date, 12, "T", "H", "R", *pair]
            for cost_date, pair in zip(cost_dates, amounts)
        ]
    )
    costs_df = imports.workbook_cost_import(
        spark, delivered(tmp_path, ("lookup", workbook)), str(tmp_path)
    )
    assert_same_rows(
        costs_df.select(
            "row_no",
            "cost_date",
            "vendor_id",
            "encoding_usd",
            "media_usd",
            "recoupable",
        ),
        [
            (
                2,
                date(2016, 1, 1),
                "12",
                Decimal("-21.160001"),
                3,
                Decimal("-18.160001"),
            ),
            (3, None, "12", None, 2, None),
            (4, None, "12", None, None, None),
            (5, None, "12", None, None, None),
            (6, date(1899, 12, 30), "12", None, None, None),
        ],
    )
    unparsed_amounts = pq.read_table(tmp_path / "unread_amounts")[
        "text_value"
    ].to_pylist()
    assert sorted(unparsed_amounts) == sorted(
        ["1,5", "1e3", ".5", "7\n", "5.", "1" + "0" * 12]
    )


def test_fx_upsert_keeps_latest_valid_rate_and_is_idempotent(spark, tmp_path):
    invalid_rates = [
        [986, "2016-01", 1],
        ["BRL", "2016-13", 1],
        ["BRL", "2016-1", 1],
        ["BRL", "2016-02-30", 1],
    ]
    invalid_rates += [["BRL", "2016-01", rate] for rate in ("0.9", 0, -1, 4e-11, 1e8)]
    files = [
        (
            "lookup",
            make_lookup_workbook(
                [["BRL", "2016-01", 0.1], ["BRL", 42370.5, 0.2], *invalid_rates]
            ),
            "2016-03-01",
        ),
        (
            "lookup",
            make_lookup_workbook(
                [["BRL", "2016-01-01", 0.3], ["EUR", "2016-01-15", 1.1]]
            ),
            "2016-02-01",
        ),
        (
            "lookup",
            make_lookup_workbook([["EUR", 42384, 1.2], ["MXN", "2016-01", 0.07]]),
            "2016-02-01",
        ),
    ]
    existing_rates = [
        ("BRL", "0.25"),
        ("BRL", "0.26"),
        ("MXN", None),
        ("USD", "1"),
        (None, "2"),
    ]
    fx_rates = [
        make_fx_rate(currency, "2016-01-01", rate) for currency, rate in existing_rates
    ]
    expected = [
        ("BRL", month(1), Decimal("0.2"), Decimal("0.26"), 1, "updated"),
        ("EUR", date(2016, 1, 15), Decimal("1.2"), None, 3, "inserted"),
        ("MXN", month(1), Decimal("0.07"), None, 3, "updated"),
        ("USD", month(1), 1, 1, None, "kept"),
    ]
    merged_df = updates.fx_rate_upsert(
        spark, delivered(tmp_path, *files, fx_rates=fx_rates), str(tmp_path)
    )
    assert_same_rows(merged_df, expected)
    assert pq.read_table(tmp_path / "quarantined_rates").num_rows == len(invalid_rates)

    pq.write_table(merged_df.toArrow(), tmp_path / "tables/fx_rates.parquet")
    rerun_df = updates.fx_rate_upsert(spark, str(tmp_path / "tables"))
    assert_same_rows(
        [row[:3] for row in rerun_df.collect()], [row[:3] for row in expected]
    )


def test_revaluation_equals_the_difference_of_two_full_runs(spark, rough_dir, tmp_path):
    for name in ALL_TABLES:
        pq.write_table(
            pq.read_table(f"{rough_dir}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    pq.write_table(
        updates.fx_rate_upsert(spark, rough_dir).toArrow(),
        tmp_path / "fx_rates.parquet",
    )
    monthly_sql = f"""SELECT rights_holder, sale_month, count(*), coalesce(sum(royalty), 0)
                  FROM ({build_definition_sql("royalty_accrual")}) GROUP BY ALL"""
    old_totals, new_totals = (
        {
            (holder, sale_month): (n, total)
            for holder, sale_month, n, total in map(dict.values, table.to_pylist())
        }
        for table in (run_sql(monthly_sql, rough_dir), run_sql(monthly_sql, tmp_path))
    )
    paired_totals = {
        key: (old_totals.get(key, (0, 0)), new_totals.get(key, (0, 0)))
        for key in old_totals | new_totals
    }
    expected = [
        (*key, old[0], new[0], old[1], new[1], new[1] - old[1])
        for key, (old, new) in paired_totals.items()
        if old != new
    ]
    assert 0 < len(expected) < len(paired_totals)
    assert_same_rows(updates.fx_revision_impact(spark, rough_dir), expected)


def test_excel_only_inputs_support_close_and_market_analysis(spark, tmp_path):
    def build_sheet(table: str):
        return to_sheet_rows(ALL_TABLES[table], EXAMPLE_TABLES[table])

    table_by_sheet = {
        "Titles": "title_contracts",
        "Regions": "country_regions",
        "Currency": "fx_rates",
    }
    table_by_sheet |= {"Recoupable": "recoupable_costs", "Regime": "tax_regimes"}
    cities = [["City", "City Statistic", "Year", "any"]]
    cities += [[city, "pop", 2016, value] for city, value in zip("ABA", (9, 2, 1))]
    stores = [
        ["City", "Business Measure"],
        *([c, m, v] for c, v in zip("AB", (5, 7)) for m in "xyz"),
    ]
    workbook_dir = drop(
        tmp_path,
        **{
            f"{kind}_current": build_xlsx({"Report": build_sheet(f"{kind}_feed")})
            for kind in FEED_KINDS
        },
        lookup_terms=build_xlsx(
            {
                sheet_name: build_sheet(table)
                for sheet_name, table in table_by_sheet.items()
            }
        ),
        market_study=build_xlsx({"Stores": stores, "Cities": cities}),
    )
    tables_dir = str(tmp_path / "tables")
    totals = (
        imports.convert_workbooks(spark, workbook_dir, tables_dir, workbook_dir)
        .drop("file_id")
        .collect()
    )
    assert ("apple_feed", "units", 7, 7, 155) in totals
    assert_same_rows(
        close.royalty_run(spark, tables_dir, report_format="csv"), CONTROL_TOTALS
    )
    assert_same_rows(
        market.correlation_matrix(spark, tables_dir), [("pop", 1.0, 1.0, 1.0)]
    )


def test_conversion_overwrites_all_tables_and_reports_invalid_input(spark, tmp_path):
    def make_market_workbook(city: str, year) -> bytes:
        cities = [
            ["City", "City Statistic"],
            [city, "pop", year, 0.5],
            [],
            [12, None, None, "many"],
        ]
        return build_xlsx({"Cities": cities, "Stores": [["City", "Business Measure"]]})

    files = [
        (9, "market", make_market_workbook("Z", 2016)),
        (3, "market", make_market_workbook("Aé", 2016.5)),
        (4, "apple", build_xlsx({"A": []})),
    ]
    common_fields = {"file_name": "same.xlsx", "received_at": "2016-01-01"}
    rows = [
        common_fields | dict(zip(("file_id", "file_kind", "file_bytes"), file))
        for file in files
    ]
    out_dir = write_tables(tmp_path / "out", **LOOKUPS)
    totals_df = imports.convert_workbooks(
        spark, write_tables(tmp_path / "in", book_files=rows), out_dir
    )
    assert_same_rows(
        totals_df.where("file_id = 3").drop("table_name", "file_id"),
        [
            ("city", 2, 2, 4),
            ("statistic", 2, 1, 3),
            ("survey_year", 2, 0, 0),
            ("stat_value", 2, 1, Decimal("0.5")),
        ],
    )
    output_dfs = {
        name: spark.read.parquet(f"{out_dir}/{name}.parquet") for name in ALL_TABLES
    }
    assert all(
        output_dfs[name].columns == [field.name for field in ALL_TABLES[name].fields]
        for name in output_dfs
    )
    assert output_dfs["fx_rates"].isEmpty()
    assert_same_rows(
        output_dfs["city_statistics"].select("row_ord", "source_file", "city"),
        [
            (1, "same.xlsx #3", "Aé"),
            (2, "same.xlsx #3", "12"),
            (3, "same.xlsx #9", "Z"),
            (4, "same.xlsx #9", "12"),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/unread_cells").drop("table_name"),
        [
            (3, 2, "survey_year", None, 2016.5),
            *((file_id, 4, "stat_value", "many", None) for file_id in (3, 9)),
        ],
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_files")
    assert_same_rows(
        quarantined_df.select("file_id", "status"), [(4, "missing_header")]
    )


@pytest.mark.parametrize(
    ("job", "tabs"),
    [(imports.workbook_validation, []), (imports.workbook_sales_import, [0])],
)
def test_job_materializes_only_required_cells(spark, tmp_path, monkeypatch, job, tabs):
    materialized_dfs = []
    original_materialize = sheets.materialize
    monkeypatch.setattr(
        sheets,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    workbook = build_xlsx(
        {"Report": [APPLE_HEADERS, ["V1"]], "Notes": [["note"], ["long"]]}
    )
    job(spark, delivered(tmp_path, ("apple", workbook)))
    assert [
        row.tab for row in materialized_dfs[0].where("chunk IS NOT NULL").collect()
    ] == tabs
