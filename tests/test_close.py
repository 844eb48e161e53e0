"""Test the royalty close on a dataset small enough to verify by hand."""

import csv
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import partial
from pathlib import Path

import hypothesis
import hypothesis.strategies as st
import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.royalties.accrual import AMOUNTS, compute_sale_amounts
from ledgerlens.operators.royalties.ledger import LEDGER_AMOUNTS
from ledgerlens.plans import close, holders, imports
from ledgerlens.policy import RoyaltyPolicy
from ledgerlens.sources.feeds import FeedLocation
from ledgerlens.sources.schemas import MissingColumnError
from tests.builders import ALL_TABLES, month, write_tables
from tests.comparison import assert_same_rows
from tests.example import CONTROL_TOTALS, EXAMPLE_TABLES


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **EXAMPLE_TABLES)


@pytest.fixture(scope="module")
def closed_dir(spark, example_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("closed")
    close.royalty_run(spark, example_dir, str(output_dir))
    return output_dir


@pytest.fixture
def written(spark, closed_dir):
    return lambda name, *columns: spark.read.parquet(str(closed_dir / name)).select(
        *columns or "*"
    )


def test_control_totals_cover_all_six_reports(written):
    assert_same_rows(written("control_totals"), CONTROL_TOTALS)


def test_accrual_covers_full_contract_months_with_null_tax_for_unlisted_providers(
    written,
):
    assert_same_rows(
        written("royalty_accrual", "provider", *AMOUNTS),
        [
            ("APPLE", 250, 100, 10, 90, 18, 72),
            ("NET NOW", 400, 100, 20, 80, 16, 64),
            ("OTHER", 20, 5, None, None, None, None),
            ("YouTube", 80, 50, 5, 45, 9, 36),
            ("APPLE", 125, 50, 5, 45, 9, 36),
        ],
    )


def test_ledger_carries_deficits_forward_and_applies_clawbacks(written):
    assert_same_rows(
        written("recoupment_ledger", "ledger_month", *LEDGER_AMOUNTS),
        [
            (month(1), -100, 72, -28, -28, 0, 0),
            (month(2), 0, 64, 64, 36, 36, 36),
            (month(3), -50, 0, -50, -14, 0, -36),
            (month(4), 0, 36, 36, 22, 22, 22),
            (month(5), 0, 36, 36, 58, 58, 36),
        ],
    )


def test_balance_omits_month_without_payout_rate(written):
    assert_same_rows(
        written("royalty_balance", "ledger_month", "payment_brl", "payment_mxn"),
        [
            (month(1), 0, 0),
            (month(2), 144, 720),
            (month(3), -144, -720),
            (month(5), 144, 720),
        ],
    )


def test_cost_report_drops_zero_totals_and_keeps_null_totals(written):
    assert_same_rows(
        written(
            "recoupable_report", "cost_month", "encoding_usd", "media_usd", "recoupable"
        ),
        [
            (month(1), -80, -20, -100),
            (month(3), 0, -50, -50),
            (month(5), -30, None, None),
        ],
    )


def test_running_totals_skip_months_without_sales(written):
    assert_same_rows(
        written("title_running_totals", "sale_month", "cum_units", "cum_net_revenue"),
        [
            (month(1), 100, 100),
            (month(2), 310, 205),
            (month(4), 311, 255),
            (month(5), 361, 305),
        ],
    )


def test_audits_run_on_clean_sales(written):
    assert_same_rows(written("sales_without_metadata"), [("V9",), ("V9",)])
    assert_same_rows(written("titles_without_sales"), [("V2",)])


def test_intermediate_tables_are_written_for_inspection(written):
    assert written("contract_months").count() == 5 + 2
    assert written("ledger_entries").count() == 5 + 4
    assert ("OTHER", "none") in written(
        "provider_inventory", "provider", "tax_class"
    ).collect()


def test_restart_from_staged_sales_is_idempotent_without_source_feeds(
    spark, closed_dir, tmp_path
):
    write_tables(tmp_path, **EXAMPLE_TABLES)
    for feed_path in tmp_path.glob("*_feed.parquet"):
        feed_path.unlink()
    rerun_df = close.royalty_run(
        spark, str(tmp_path), str(closed_dir), reuse_staged=True
    )
    assert_same_rows(rerun_df, CONTROL_TOTALS)


def test_feed_excluded_by_policy_is_not_required(spark, tmp_path):
    input_dir = write_tables(tmp_path, **EXAMPLE_TABLES | {"cable_feed": []})
    expected = close.royalty_run(spark, input_dir).collect()
    (tmp_path / "cable_feed.parquet").unlink()
    assert ("accrual_summary", 2, 108) in expected
    assert_same_rows(
        close.royalty_run(
            spark, input_dir, policy=RoyaltyPolicy(feeds=("google", "apple"))
        ),
        expected,
    )


def test_close_from_csv_feeds_on_mounted_storage_matches_parquet(
    spark, tmp_path, mounted
):
    def write_csv_feed(layout: str) -> FeedLocation:
        """Write one CSV file per sale, reversing the column order in every other file."""
        (feed_dir := tmp_path / "from partners" / layout).mkdir(parents=True)
        for i, row in enumerate(EXAMPLE_TABLES[f"{layout}_feed"]):
            fields = ALL_TABLES[f"{layout}_feed"].delivered[:: (-1) ** i]
            with (feed_dir / f"{i}.csv").open("w", newline="") as file:
                csv.writer(file).writerows(
                    zip(*((field.header, row[field.name]) for field in fields))
                )
        return FeedLocation(layout, f"{mounted}/from partners/{layout}")

    write_tables(
        tmp_path / "tables",
        **{name: EXAMPLE_TABLES[name] for name in EXAMPLE_TABLES if "feed" not in name},
    )
    google, apple, cable = map(write_csv_feed, ("google", "apple", "cable"))
    assert imports.csv_feed_import(spark, f"{mounted}/from partners").count() == 10
    run_close = partial(
        close.csv_royalty_run, spark, f"{mounted}/tables", f"{mounted}/out"
    )
    assert ("accrual_summary", 2, 2 * 108) in run_close([apple, apple]).collect()
    assert_same_rows(run_close([google, apple, cable]), CONTROL_TOTALS)
    assert_same_rows(
        run_close([FeedLocation("apple", "gone")], reuse_staged=True), CONTROL_TOTALS
    )
    with pytest.raises(MissingColumnError, match="CUSTOMER PRICE"):
        run_close([FeedLocation.parse(f"cable={apple.folder}")])


def test_incomplete_staged_table_is_not_reused(spark, example_dir, tmp_path):
    (tmp_path / "conformed_sales").mkdir()
    assert (
        close.conformed_sales(
            spark, example_dir, str(tmp_path), reuse_staged=True
        ).count()
        == 10
    )


def test_rerun_replaces_all_partitions_even_with_dynamic_overwrite(
    spark, settings, example_dir, tmp_path
):
    close.clean_sales(spark, example_dir, str(tmp_path))
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        close.clean_sales(
            spark,
            example_dir,
            str(tmp_path),
            RoyaltyPolicy(first_sale_date=date(2016, 5, 1)),
        )
    assert [path.name for path in tmp_path.glob("clean_sales/sale_month=*")] == [
        "sale_month=2016-05-01"
    ]


@pytest.mark.parametrize(
    ("table", "column"), [("cable_feed", "units"), ("fx_rates", "exchange_rate")]
)
def test_missing_column_raises(spark, tmp_path, table, column):
    path = Path(write_tables(tmp_path, **EXAMPLE_TABLES), f"{table}.parquet")
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnError, match=f"{table}.*{column}"):
        close.royalty_accrual(spark, str(tmp_path))


def test_policy_sets_tax_classes_and_payout_currencies(spark, example_dir):
    policy = RoyaltyPolicy(
        domestic_providers=("OTHER", "it's"),
        offshore_providers=(),
        payout_currencies=("BRL",),
    )
    balance_df = close.royalty_balance(spark, example_dir, policy=policy)
    assert balance_df.columns[-2:] == ["brl_rate", "payment_brl"]
    assert [row.royalty for row in balance_df.orderBy("ledger_month").collect()] == [
        0,
        Decimal("3.2"),
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("currencies", ["BRL", ("brl",), ("BRL", "BRL")])
def test_policy_rejects_invalid_payout_currencies(currencies):
    with pytest.raises(ValueError, match="payout_currencies"):
        RoyaltyPolicy(payout_currencies=currencies)


def test_daily_calendar_forward_fills_balances_but_not_flows(spark, example_dir):
    calendar_df = holders.ledger_calendar(spark, example_dir, step="day")
    rows_by_date = {row.ledger_month: row for row in calendar_df.collect()}
    assert len(rows_by_date) == (month(5) - month(1)).days + 1
    assert (
        rows_by_date[date(2016, 2, 29)].cum_balance,
        rows_by_date[date(2016, 2, 29)].is_filled,
    ) == (36, True)
    assert sum(row.payment_owed for row in rows_by_date.values()) == 58


def test_statements_and_statement_lines_are_partitioned_by_month(
    spark, example_dir, tmp_path
):
    holders.holder_statements(spark, example_dir, str(tmp_path))
    for name in ("holder_statements", "statement_lines"):
        march_rows = pq.read_table(
            tmp_path / name / "ledger_month=2016-03-01"
        ).to_pylist()
        assert [(row["rights_holder"], row["payment_owed"]) for row in march_rows] == [
            ("Holder X", -36)
        ]


def _decimal_strategy(precision: int, scale: int):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda unscaled: Decimal(unscaled).scaleb(-scale)
    )


@hypothesis.settings(max_examples=4, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(
        st.tuples(
            _decimal_strategy(12, 4),
            st.integers(1 - 2**31, 2**31 - 1),
            _decimal_strategy(18, 10),
            _decimal_strategy(7, 6),
        ),
        min_size=30,
    )
)
@hypothesis.example([(Decimal("0.0001"), 1, Decimal("0.0049999999"), Decimal("0.5"))])
@hypothesis.example([(Decimal("0.0001"), -1, Decimal("0.005"), Decimal("0.5"))])
@hypothesis.example(
    [
        (
            Decimal("99999999.9999"),
            2**31 - 1,
            Decimal("99999999.9999999999"),
            Decimal("9.999999"),
        )
    ]
)
def test_each_amount_is_rounded_once_across_full_input_range(spark, sales):
    def round_amount(amount: Decimal) -> Decimal:
        return amount.quantize(Decimal("0.000001"), ROUND_HALF_UP)

    expected = []
    with localcontext(prec=80):
        for price, units, exchange_rate, tax_and_fee_rate in sales:
            net = round_amount(price * units * exchange_rate)
            tax = round_amount(net * tax_and_fee_rate)
            fee = round_amount((net - tax) * tax_and_fee_rate)
            expected.append((net, net, tax, net - tax, fee, net - tax - fee))
    schema = "royalty_price DECIMAL(12,4), units INT, exchange_rate DECIMAL(18,10), commission DECIMAL(7,6)"
    sales_df = spark.createDataFrame(sales, schema).selectExpr(
        "*", "royalty_price AS customer_price"
    )
    assert_same_rows(
        compute_sale_amounts(sales_df, tax_rate="commission").select(*AMOUNTS), expected
    )
