"""Test audits on edge cases that are rare or absent in the sample data."""

from datetime import date
from decimal import Decimal

from ledgerlens.plans import analysis, audits
from tests.builders import (
    LOOKUPS,
    make_contract,
    make_cost,
    make_fx_rate,
    month,
    make_sale,
    write_tables,
)
from tests.comparison import assert_same_rows


def test_sales_reconciliation_reports_every_outcome(spark, tmp_path):
    sales_by_outcome = {
        "zero_royalty": make_sale(None, royalty_price=0),
        "no_date": make_sale(None),
        "before_floor": make_sale("2012-12-31"),
        "no_region": make_sale("2016-01-01", country_code=None),
        "no_contract": make_sale("2016-01-01", vendor_identifier=None),
        "no_tax_rate": make_sale("2017-01-01"),
        "no_fx_rate": make_sale("2016-06-01", customer_currency=None),
        "accrued_once": make_sale("2016-06-01"),
        "accrued_many": make_sale("2015-01-01"),
    }
    extra_contracts = [
        make_contract("2016-06-01", "2017-06-01", regime="untaxed"),
        make_contract("2015-01-09", None, title="B"),
    ]
    lookups = LOOKUPS | {
        "title_contracts": LOOKUPS["title_contracts"] + extra_contracts
    }
    input_dir = write_tables(
        tmp_path / "tables", **lookups, apple_feed=[*sales_by_outcome.values()] * 2
    )
    summary_df = audits.sales_reconciliation(spark, input_dir, str(tmp_path))
    accrual_counts = {"accrued_once": 2, "accrued_many": 4}
    expected = [
        (outcome, 2, accrual_counts.get(outcome, 0)) for outcome in sales_by_outcome
    ]
    assert_same_rows(summary_df.drop("feed", "sale_month"), expected)
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_sales")).select(
        "outcome"
    )
    assert_same_rows(
        quarantined_df,
        [("no_region",), ("no_contract",), ("no_tax_rate",), ("no_fx_rate",)] * 2,
    )


def test_finds_overlaps_and_gaps_for_transferred_renewed_and_perpetual_contracts(
    spark, tmp_path
):
    contracts = [
        make_contract("2016-03-14", "2016-01-01"),
        make_contract("2016-03-15", "2016-04-30", rights_holder="Y"),
        make_contract("2016-08-01", None, rights_holder="Y"),
        make_contract("2016-11-01", "9999-12-31", rights_holder="Z"),
        make_contract(
            "2016-12-01", "9999-12-31", rights_holder="Z", title="Film A, recut"
        ),
        make_contract(None, None, rights_holder="undated"),
    ]
    input_dir = write_tables(tmp_path, title_contracts=contracts)
    assert_same_rows(
        audits.contract_overlaps(spark, input_dir).drop("vendor_id", "region"),
        [
            (month(3), month(3), 1, 2, 2),
            (month(12), date(9999, 12, 1), 7983 * 12 + 1, 2, 1),
        ],
    )
    assert_same_rows(
        audits.contract_gaps(spark, input_dir).drop("vendor_id", "region"),
        [(month(5), month(7), 3, 3), (month(9), month(10), 2, 0)],
    )


def test_outliers_differ_from_lower_median_by_more_than_10x(spark, tmp_path):
    prices = ["9.9999", 10, -100, 100, 150, 999, 1000, "-1000.0001"]
    input_dir = write_tables(
        tmp_path,
        apple_feed=[make_sale("2016-01-01", royalty_price=price) for price in prices],
    )
    assert_same_rows(
        audits.royalty_price_outliers(spark, input_dir).select(
            "royalty_price", "median_price", "n_peers"
        ),
        [(Decimal("9.9999"), 100, 8), (Decimal("-1000.0001"), 100, 8)],
    )


def test_lookup_validation_writes_every_fault_for_each_invalid_row(spark, tmp_path):
    fx_rates = [
        make_fx_rate(currency, "2016-01-01", rate)
        for currency, rate in [("BRL", 1), ("BRL", None), ("USD", 1)]
    ]
    fx_rates.append(make_fx_rate(None, "2016-01-15", 1))
    summary_df = audits.lookup_validation(
        spark, write_tables(tmp_path / "in", fx_rates=fx_rates), str(tmp_path)
    )
    assert_same_rows(summary_df.where("n_rows > 0"), [("fx_rates", 4, 1, 1, 1, 1, 1)])
    fault_counts_df = (
        spark.read.parquet(str(tmp_path / "lookup_faults")).groupBy("fault").count()
    )
    expected = {
        "repeated_key": 2,
        "conflicting_key": 2,
        "null_value": 1,
        "null_key": 1,
        "invalid": 1,
    }
    assert dict(fault_counts_df.collect()) == expected


def test_title_is_not_linked_to_vendor_id_with_same_value(spark, tmp_path):
    links = [
        ("B", "one"),
        ("B", "two"),
        ("A", "two"),
        ("C", "A"),
        (None, "one"),
        ("D", None),
    ]
    costs = [
        make_cost(None, 0, 0, vendor_id=vendor_id, title=title)
        for vendor_id, title in links
    ]
    assert_same_rows(
        audits.title_identity_groups(
            spark, write_tables(tmp_path, recoupable_costs=costs)
        ),
        [("one", "A", 2, 2), ("two", "A", 2, 2), ("A", "C", 1, 1)],
    )


def test_previous_rank_can_exceed_top_n_and_is_null_after_inactive_month(
    spark, tmp_path
):
    contracts = [
        make_contract("2016-01-01", "2016-12-01", vendor_id=name, title=name)
        for name in "ABC"
    ]
    month_vendor_pairs = [(1, "A"), (1, "B"), (1, "C"), (2, "C"), (4, "C")]
    sales = [
        make_sale(str(month(month_number)), vendor_identifier=vendor_id)
        for month_number, vendor_id in month_vendor_pairs
    ]
    input_dir = write_tables(
        tmp_path, **LOOKUPS | {"title_contracts": contracts}, apple_feed=sales
    )
    assert_same_rows(
        analysis.top_titles(spark, input_dir, places=1).select(
            "sale_month", "title", "previous_place"
        ),
        [(month(1), "A", None), (month(2), "C", 3), (month(4), "C", None)],
    )
