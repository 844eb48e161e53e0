"""Tests for rerunning the close with supplemental workbooks. The corrupt file and invalid rate are synthetic."""

import logging
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlens.definitions import build_definition_sql
from ledgerlens.plans import close, closing, imports, updates
from ledgerlens.sources import schemas
from tests.builders import (
    ALL_TABLES,
    LOOKUPS,
    RawCell,
    to_sheet_rows,
    make_cost,
    drop,
    make_fx_rate,
    month,
    make_sale,
    write_tables,
    build_xlsx,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.measuring import read_file_contents

# February's FX rate is duplicated, so its sale is double-counted in the baseline. A 100-unit sale earns a royalty of 72.
BASELINE_TABLES = LOOKUPS | {
    "fx_rates": [*LOOKUPS["fx_rates"], make_fx_rate("BRL", "2016-02-01", "0.25")],
    "apple_feed": [make_sale(f"2016-0{n}-05", units=100) for n in (1, 2, 3)]
    + [make_sale("2016-06-05", customer_currency="EUR")],
    "recoupable_costs": [make_cost("2016-01-01", -100, 0)],
}
EXPECTED_EFFECTS = [
    (month(1), 0, 44, 0, 0, 44),
    (month(2), 116, 28, -188, 0, -44),
    (month(3), 72, 0, -12, 0, 60),
    (month(5), 0, 72, 0, 0, 72),
    (month(6), 0, 0, 0, 72, 72),
]


def make_supplemental_workbooks(
    epoch: str = "1899-12-30", date1904: str | None = None
) -> dict[str, bytes]:
    sales = to_sheet_rows(
        schemas.APPLE_FEED, [make_sale("2016-01-31 23:59:59", units=100)] * 2, epoch
    )
    sales[2][4] = RawCell('t="d"><v>2016-05-01</v>')
    rates = [
        make_fx_rate("BRL", "2016-03-01", "0.5"),
        make_fx_rate("BRL", "2016-01-01", "-1"),
    ]
    lookup_sheets = {
        "Currency": [
            *to_sheet_rows(schemas.FX_RATES, rates, epoch),
            ["EUR", "2016-06", 25],
        ],
        "Recoupable": to_sheet_rows(
            schemas.RECOUPABLE_COSTS, [make_cost("2016-02-01", -150, -50)], epoch
        ),
    }
    return {
        "apple_late": build_xlsx({"Report": sales}, date1904),
        "lookup_new": build_xlsx(lookup_sheets, date1904),
        "cable_cut": b"PK",
    }


@pytest.mark.parametrize(
    ("epoch", "date1904"), [("1899-12-30", "false"), ("1904-01-01", "1")]
)
def test_effects_match_expected_in_both_date_systems_on_any_filesystem(
    spark, tmp_path, mounted, epoch, date1904
):
    write_tables(tmp_path / "tables", **BASELINE_TABLES)
    drop(tmp_path, **make_supplemental_workbooks(epoch, date1904))
    effects_df = close.supplementary_close(
        spark, f"{mounted}/tables", f"{mounted}/out", f"{mounted}/drop"
    )
    assert_same_rows(
        effects_df.drop("region", "rights_holder", "title"), EXPECTED_EFFECTS
    )

    def read_output_column(table_name: str, column: str) -> list:
        return sorted(pq.read_table(tmp_path / "out" / table_name)[column].to_pylist())

    assert read_output_column("workbooks_from_1904", "file_name") == (
        ["late.xlsx", "new.xlsx"] if date1904 == "1" else []
    )
    assert read_output_column("quarantined_files", "status") == ["unreadable"]
    assert read_output_column("quarantined_rates", "invalid") == ["rate"]


def test_failed_run_preserves_output_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_finish(_):
        raise OSError("stopped")

    tables_dir = write_tables(tmp_path / "tables", **BASELINE_TABLES)
    workbook_dir = drop(tmp_path, **make_supplemental_workbooks())
    close.supplementary_close(
        spark, tables_dir, str(tmp_path / "out"), report_format="csv"
    )
    original_output = read_file_contents(tmp_path, "out")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(closing.CloseWriter, "finish", fail_finish)
        close.supplementary_close(
            spark, tables_dir, str(tmp_path / "out"), workbook_dir
        )
    assert read_file_contents(tmp_path, "out") == original_output
    rerun_df = close.supplementary_close(
        spark, tables_dir, str(tmp_path / "out"), workbook_dir, report_format="csv"
    )
    assert_same_rows(
        rerun_df.drop("region", "rights_holder", "title"), EXPECTED_EFFECTS
    )


@pytest.mark.parametrize("folder", ["larger_sample_dir", "rough_dir", "empty_dir"])
def test_effects_and_reports_match_four_independently_computed_ledgers(
    spark, tmp_path, request, folder
):
    source_dir = request.getfixturevalue(folder)
    tables_dir = tmp_path / "tables"
    ledgers = []

    def append_ledger_version(**updated_tables) -> None:
        for name, table in updated_tables.items():
            pq.write_table(table, tables_dir / f"{name}.parquet")
        rows = run_sql(
            build_definition_sql("recoupment_ledger"), tables_dir
        ).to_pylist()
        ledgers.append({tuple(row.values())[:4]: row["payment_owed"] for row in rows})

    def union_with_existing(name: str, new_df) -> pa.Table:
        existing_table = pq.read_table(tables_dir / f"{name}.parquet")
        return pa.concat_tables(
            [existing_table, new_df.toArrow()], promote_options="default"
        )

    tables_dir.mkdir()
    append_ledger_version(
        **{name: pq.read_table(f"{source_dir}/{name}.parquet") for name in ALL_TABLES}
    )
    # Sales from all feeds share one schema, which maps onto the Apple feed's columns.
    sales_df = imports.workbook_sales_import(spark, source_dir).drop(
        "file_id", "row_no", "feed"
    )
    append_ledger_version(
        apple_feed=union_with_existing(
            "apple_feed",
            sales_df.toDF(*(field.name for field in schemas.APPLE_FEED.delivered)),
        )
    )
    costs_df = imports.workbook_cost_import(spark, source_dir).select(
        *schemas.RECOUPABLE_COSTS.required
    )
    append_ledger_version(
        recoupable_costs=union_with_existing("recoupable_costs", costs_df)
    )
    append_ledger_version(fx_rates=updates.fx_rate_upsert(spark, source_dir).toArrow())

    payments = {
        key: [ledger.get(key, 0) for ledger in ledgers]
        for ledger in ledgers
        for key in ledger
    }
    effects_df = close.supplementary_close(spark, source_dir, str(tmp_path))
    assert_same_rows(
        effects_df,
        [(*key, a, b - a, c - b, d - c, d) for key, (a, b, c, d) in payments.items()],
    )
    assert {dtype for _, dtype in effects_df.dtypes[4:]} == {"decimal(38,6)"}
    for name in closing.CONTROL_COLUMNS:
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)),
            build_definition_sql(name),
            tables_dir,
        )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "control_totals")),
        build_definition_sql("royalty_run"),
        tables_dir,
    )


def test_other_imports_use_1900_date_system_and_warn_on_1904(spark, tmp_path, caplog):
    workbook_dir = drop(tmp_path, **make_supplemental_workbooks("1904-01-01", "true"))
    with caplog.at_level(logging.WARNING):
        sales_df = imports.workbook_sales_import(
            spark, workbook_dir, workbook_dir=workbook_dir
        )
    assert_same_rows(
        sales_df.select("sale_ts"),
        [(datetime(2012, 1, 30, 23, 59, 59),), (datetime(2016, 5, 1),)],
    )
    assert "1 workbooks count dates from 1904" in caplog.text
