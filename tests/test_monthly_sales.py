"""Test period jobs that read the month-partitioned sales table instead of the raw feeds."""

import re
from datetime import date

import pytest

from ledgerlens.definitions import build_definition_sql
from ledgerlens.plans import close, updates
from ledgerlens.plans.books import Books
from ledgerlens.policy import RoyaltyPolicy
from ledgerlens.sources.schemas import MissingColumnError
from ledgerlens.streaming.sales import stream_sales_ingest
from tests.builders import LOOKUPS, make_cost, month, make_sale, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.failures import inject_rename_failures
from tests.measuring import read_file_contents

SALES = [
    make_sale(day, units=100)
    for day in ("2015-03-01", "2015-12-31 23:59:59", "2016-01-01", "2016-02-20")
]
LOOKUPS_WITH_COSTS = LOOKUPS | {"recoupable_costs": [make_cost("2014-06-01", -200, 0)]}


@pytest.fixture(scope="module")
def sample_table(spark, sample_dir, tmp_path_factory) -> str:
    out_dir = tmp_path_factory.mktemp("monthly")
    close.clean_sales(spark, sample_dir, str(out_dir))
    return str(out_dir / "clean_sales")


@pytest.mark.parametrize(
    "job", [updates.ledger_roll_forward, updates.late_sales_restatement]
)
def test_sales_table_results_match_feed_results(spark, sample_dir, sample_table, job):
    assert_matches_sql(
        job(spark, sample_dir, sales_table=sample_table),
        build_definition_sql(job.__name__),
        sample_dir,
    )


def test_month_partition_filters_are_pushed_below_salted_join(
    spark, settings, sample_dir, sample_table
):
    overrides = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "200",
        "maxMetadataStringLength": "2000",
    }
    with settings({f"spark.sql.{name}": value for name, value in overrides.items()}):
        entries_df = (
            Books(spark, sample_dir, sales_table=sample_table)
            .within(month(1), month(4))
            .entries
        )
        plan = entries_df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    assert re.search(
        r"PartitionFilters: \[[^]]*sale_month#\d+ >= 2016-01-01[^]]*sale_month#\d+ < 2016-04-01",
        plan,
    )


def test_reopening_year_does_not_read_feeds_or_other_partitions(spark, tmp_path):
    out_dir = tmp_path / "out"
    lookup_dir = write_tables(tmp_path / "lookups", **LOOKUPS_WITH_COSTS)
    ledger_df = updates.yearly_closes(
        spark,
        write_tables(tmp_path / "all", **LOOKUPS_WITH_COSTS, apple_feed=SALES),
        str(out_dir),
    )
    expected = [
        (month(3, 2015), -200, 0),
        (month(12, 2015), -200, 0),
        (month(1), -56, 16),
        (month(2), -56, 72),
    ]
    assert_same_rows(
        ledger_df.select("ledger_month", "brought_forward", "payment_owed"), expected
    )

    # Corrupt these files so the job fails if it reads any of them.
    for pattern in (
        "out/clean_sales/*=2015-*/*",
        "out/clean_sales/*=2016-02-01/*",
        "lookups/*_feed.parquet",
    ):
        assert sum(file.write_bytes(b"damaged") for file in tmp_path.glob(pattern))
    january_df = updates.continue_period(
        spark,
        lookup_dir,
        str(out_dir),
        until=month(2),
        sales_table=str(out_dir / "clean_sales"),
    )
    assert_same_rows(
        january_df.select("ledger_month", "brought_forward", "payment_owed"),
        expected[2:3],
    )


def test_parallel_yearly_closes_match_sequential_closes(spark, tmp_path):
    sales = [
        make_sale(day, units=100) for day in ("2013-05-01", "2015-03-01", "2016-02-20")
    ]
    costs = [
        make_cost(day, -20, 0)
        for day in ("2011-01-01", "2014-12-31", "2015-01-01", "2030-01-01")
    ]
    data_dir = write_tables(
        tmp_path / "tables", **LOOKUPS | {"recoupable_costs": costs}, apple_feed=sales
    )
    parallel_dir = tmp_path / "together"
    sequential_dir = tmp_path / "in_turn"
    cutoffs = [month(1, y) for y in (2013, 2015, 2016)]
    updates.yearly_closes(spark, data_dir, str(parallel_dir))
    updates.close_period(spark, data_dir, str(sequential_dir), cut=cutoffs[0])
    for cutoff, next_cutoff in zip(cutoffs, [*cutoffs[1:], None]):
        updates.continue_period(
            spark, data_dir, str(sequential_dir), cut=cutoff, until=next_cutoff
        )
    for name in [
        "closing_balances",
        *(
            f"{prefix}_{cutoff}"
            for prefix in ("balances_before", "ledger_from")
            for cutoff in cutoffs
        ),
    ]:
        actual, expected = (
            spark.read.parquet(str(out_dir / name))
            for out_dir in (parallel_dir, sequential_dir)
        )
        assert actual.schema == expected.schema and not actual.isEmpty()
        assert_same_rows(actual, expected.collect())


def test_refresh_overwrites_open_months_and_preserves_closed_partitions(
    spark, tmp_path
):
    close.clean_sales(
        spark, write_tables(tmp_path / "first", apple_feed=SALES[:3]), str(tmp_path)
    )
    closed_dirs = [
        "clean_sales/sale_month=2015-03-01",
        "clean_sales/sale_month=2015-12-01",
    ]
    snapshot = read_file_contents(tmp_path, *closed_dirs)
    updated_dir = write_tables(tmp_path / "second", apple_feed=SALES[1:] * 2)
    for _ in range(2):
        sales_df = close.clean_sales(
            spark, updated_dir, str(tmp_path), from_month=month(1)
        )
        assert_same_rows(
            sales_df.groupBy("sale_month").count().select("count"),
            [(1,), (1,), (2,), (2,)],
        )
    assert snapshot and read_file_contents(tmp_path, *closed_dirs) == snapshot
    assert (
        Books(
            spark, updated_dir, sales_table=str(tmp_path / "clean_sales")
        ).sales.count()
        == 6
    )


@pytest.mark.parametrize("rename", [2, 4, 6])
def test_failed_refresh_rolls_back_or_blocks_reads_until_next_refresh(
    spark, tmp_path, monkeypatch, rename
):
    close.clean_sales(
        spark, write_tables(tmp_path / "first", apple_feed=SALES), str(tmp_path)
    )
    snapshot = read_file_contents(tmp_path, "clean_sales")
    updated_dir = write_tables(tmp_path / "second", apple_feed=SALES * 2)

    def run_failing_refresh(failing_renames) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="store is gone"
        ):
            inject_rename_failures(patch, failing_renames)
            close.clean_sales(spark, updated_dir, str(tmp_path), from_month=month(1))

    run_failing_refresh([rename])
    assert read_file_contents(tmp_path, "clean_sales") == snapshot

    run_failing_refresh(range(rename, 99))
    with pytest.raises(FileNotFoundError, match="not a finished table"):
        updates.close_period(
            spark, updated_dir, sales_table=str(tmp_path / "clean_sales")
        )
    # There are no sales from June onward, so the updated partitions must come from recovering the failed run.
    assert (
        close.clean_sales(
            spark, updated_dir, str(tmp_path), from_month=month(6)
        ).count()
        == 6
    )
    assert (
        Books(
            spark, updated_dir, sales_table=str(tmp_path / "clean_sales")
        ).sales.count()
        == 6
    )


def test_policy_applies_to_stream_ingested_table(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        apple_feed=[*SALES, make_sale("2016-02-19 23:59:59")],
        cable_feed=SALES,
    )
    stream_sales_ingest(spark, data_dir, str(tmp_path))
    policy = RoyaltyPolicy(first_sale_date=date(2016, 2, 20), feeds=("apple",))
    sales_df = Books(spark, data_dir, policy, str(tmp_path / "ingested_sales")).sales
    assert_same_rows(
        sales_df.select("feed", "units", "sale_month"), [("apple", 100, month(2))]
    )


def test_rejects_incomplete_table_or_wrong_schema(spark, sample_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a finished table"):
        close.clean_sales(spark, sample_dir, str(tmp_path), from_month=month(1))
    with pytest.raises(FileNotFoundError, match="not a finished table"):
        updates.close_period(spark, sample_dir, sales_table=str(tmp_path))
    close.conformed_sales(spark, sample_dir, str(tmp_path))
    with pytest.raises(MissingColumnError, match="sale_month"):
        updates.close_period(
            spark, sample_dir, sales_table=str(tmp_path / "conformed_sales")
        )
