import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerlens.definitions import build_definition_sql
from ledgerlens.plans import close, updates
from ledgerlens.sources.batch_tables import UpsertTable
from ledgerlens.sources.schemas import MissingColumnError
from tests.builders import (
    LOOKUPS,
    make_cost,
    write_incremental_batch,
    month,
    make_sale,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.measuring import measured


def test_merge_resumes_after_crash_and_applies_each_year_once(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_merge = UpsertTable.merge
    merged_years = []

    def crash_after_2015(table, batch_id, *args):
        original_merge(table, batch_id, *args)
        merged_years.append(int(str(batch_id)[:4]))
        if merged_years[-1] == 2015:
            raise OSError("stopped")

    monkeypatch.setattr(UpsertTable, "merge", crash_after_2015)
    with pytest.raises(OSError, match="stopped"):
        updates.incremental_accrual_merge(spark, sample_dir, str(tmp_path))
    for _ in range(2):
        resumed_df = updates.incremental_accrual_merge(spark, sample_dir, str(tmp_path))
        assert merged_years == list(range(2012, 2018))
        assert_matches_sql(
            resumed_df, build_definition_sql("incremental_accrual_merge"), sample_dir
        )


def test_merge_continues_partially_loaded_year(spark, tmp_path):
    received_timestamps = ["2015-03-01", "2015-03-01 00:00:00.000001", "2016-01-01"]
    sales = [
        make_sale("2015-02-01", units=100, received_at=ts) for ts in received_timestamps
    ]
    for num_rows in (1, 3):
        tables_dir = write_tables(
            tmp_path / str(num_rows), **LOOKUPS, apple_feed=sales[:num_rows]
        )
        merged_df = updates.incremental_accrual_merge(spark, tables_dir, str(tmp_path))
    assert_same_rows(
        merged_df.select("royalty", "first_batch", "last_batch"), [(3 * 72, 2015, 2016)]
    )


def test_merge_handles_out_of_order_files(spark, tmp_path):
    def ingest_batch(batch_id: int, **dates_by_feed: list[str]):
        sales = {
            name: [
                make_sale("2016-03-01", units=100, received_at=day)
                for day in dates_by_feed[name]
            ]
            for name in dates_by_feed
        }
        tables_dir = write_incremental_batch(
            write_tables(tmp_path / str(batch_id), **LOOKUPS, **sales),
            tmp_path / "tables",
            batch_id,
        )
        return updates.incremental_accrual_merge(
            spark, tables_dir, str(tmp_path)
        ).select("accrual_rows", "royalty")

    assert_same_rows(ingest_batch(0, apple_feed=["2016-03-05"]), [(1, 72)])
    assert_same_rows(
        ingest_batch(1, cable_feed=["2016-03-05", "2016-03-04"]), [(3, 216)]
    )
    # The rest of the first delivery arrives in a separate file, which is then overwritten with more rows.
    assert_same_rows(ingest_batch(2, apple_feed=["2016-03-05"]), [(4, 288)])
    with pytest.raises(ValueError, match="2.parquet changes a delivery"):
        ingest_batch(2, apple_feed=["2016-03-05"] * 2)


def test_merge_distinguishes_new_part_file_from_rewrite_of_archived_file(
    spark, tmp_path
):
    def ingest_single_file(batch_id: int, *units: int):
        sales = [make_sale("2016-03-01", units=count) for count in units]
        source_dir = write_tables(tmp_path / str(batch_id), **LOOKUPS, apple_feed=sales)
        tables_dir = write_incremental_batch(
            source_dir, tmp_path / f"tables{batch_id}", batch_id
        )
        return updates.incremental_accrual_merge(
            spark, tables_dir, str(tmp_path)
        ).select("accrual_rows", "units")

    assert_same_rows(ingest_single_file(0, 1, 2), [(2, 3)])
    assert_same_rows(ingest_single_file(1, 10, 20), [(4, 33)])
    assert_same_rows(ingest_single_file(2, 20, 10), [(4, 33)])
    with pytest.raises(ValueError, match="3.parquet changes a delivery"):
        ingest_single_file(3, 10, 30)


def test_merge_skips_unchanged_files(spark, tmp_path):
    def ingest_batch(batch_id: int, day: str, num_rows: int):
        source_dir = write_tables(
            tmp_path / str(batch_id),
            **LOOKUPS,
            apple_feed=[make_sale("2016-03-01", received_at=day)] * num_rows,
        )
        tables_dir = write_incremental_batch(source_dir, tmp_path / "tables", batch_id)
        with measured(spark) as metrics:
            merged_rows = (
                updates.incremental_accrual_merge(spark, tables_dir, str(tmp_path))
                .select("accrual_rows")
                .collect()
            )
        return merged_rows, metrics.rows_read

    assert ingest_batch(0, "2016-03-05", 20_000)[1] > 20_000
    # Overwrite the already merged file with garbage bytes, preserving its size and mtime.
    merged_file = tmp_path / "tables/apple_feed.parquet/0.parquet"
    original_stat = merged_file.stat()
    original_bytes = merged_file.read_bytes()
    merged_file.write_bytes(b"?" * len(original_bytes))
    os.utime(merged_file, ns=(0, original_stat.st_mtime_ns))
    for batch_id, day in enumerate(["2016-03-04", "2016-03-05", "2016-03-06"], 1):
        merged_rows, rows_read = ingest_batch(batch_id, day, 1)
        assert merged_rows == [(20_000 + batch_id,)] and rows_read < 1000

    # A file restored from backup has a new mtime, so it is read again but adds no rows.
    merged_file.write_bytes(original_bytes)
    merged_rows, rows_read = ingest_batch(4, "2016-03-07", 0)
    assert merged_rows == [(20_003,)] and 20_000 < rows_read < 21_000


def test_merge_validates_schema_of_new_file(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "source", **LOOKUPS, apple_feed=[make_sale("2016-03-01")]
    )
    tables_dir = write_incremental_batch(source_dir, tmp_path / "tables", 0)
    updates.incremental_accrual_merge(spark, tables_dir, str(tmp_path))
    table_without_units = pq.read_table(
        f"{source_dir}/apple_feed.parquet"
    ).drop_columns("units")
    pq.write_table(
        table_without_units, f"{tables_dir}/apple_feed.parquet/late [1].parquet"
    )
    with pytest.raises(MissingColumnError, match="late.*units"):
        updates.incremental_accrual_merge(spark, tables_dir, str(tmp_path))


def test_three_consecutive_periods_match_full_ledger(spark, tmp_path):
    cutoffs = [month(1, 2015), month(7, 2015), month(1), month(7)]
    sales = [
        [make_sale(day, units=100) for day in days]
        for days in (["2015-06-30"], ["2015-07-01"], ["2016-02-01"] * 2)
    ]
    costs = [
        [
            make_cost("2015-01-01", -100, 0),
            make_cost("2015-02-01", -5, 0, title="Idle"),
        ],
        [],
        [make_cost("2016-01-01", -90, 0)],
    ]
    updates.close_period(
        spark, write_tables(tmp_path / "none", **LOOKUPS), str(tmp_path), cut=cutoffs[0]
    )
    rows = []
    for start, end, period_sales, period_costs in zip(
        cutoffs, cutoffs[1:], sales, costs
    ):
        period_dir = write_tables(
            tmp_path / str(start),
            **LOOKUPS,
            apple_feed=period_sales,
            recoupable_costs=period_costs,
        )
        period_df = updates.continue_period(
            spark, period_dir, str(tmp_path), cut=start, until=end
        )
        rows += period_df.drop("brought_forward").collect()
    all_periods_dir = write_tables(
        tmp_path / "all",
        **LOOKUPS,
        apple_feed=sum(sales, []),
        recoupable_costs=sum(costs, []),
    )
    assert_same_rows(rows, close.recoupment_ledger(spark, all_periods_dir))
    balances_df = spark.read.parquet(str(tmp_path / "balances_before_2016-07-01"))
    assert_same_rows(
        balances_df.select("title", "closing_balance"), [("Film A", 98), ("Idle", -5)]
    )


def test_new_period_needs_only_the_stored_balances(spark, tmp_path):
    costs = [
        make_cost("2015-03-01", -100, 0),
        make_cost("2015-03-01", -5, 0, title="Idle"),
    ]
    old_period_dir = write_tables(tmp_path / "old", **LOOKUPS, recoupable_costs=costs)
    new_period_dir = write_tables(
        tmp_path / "new", **LOOKUPS, apple_feed=[make_sale("2016-01-01", units=200)]
    )
    updates.close_period(spark, old_period_dir, str(tmp_path))
    period_df = updates.continue_period(spark, new_period_dir, str(tmp_path))
    assert_same_rows(
        period_df.select("brought_forward", "royalty", "payment_owed"),
        [(-100, 144, 44)],
    )
    balances_df = spark.read.parquet(str(tmp_path / "closing_balances"))
    assert_same_rows(
        balances_df.select("title", "closing_balance"), [("Film A", 44), ("Idle", -5)]
    )


def test_period_cannot_start_mid_month(spark, sample_dir):
    with pytest.raises(ValueError, match="first day"):
        updates.ledger_roll_forward(spark, sample_dir, cut=date(2016, 1, 15))


def test_late_sale_changes_a_later_payment(spark, tmp_path):
    sales = [
        make_sale("2015-02-01", units=100, received_at="2016-01-01"),
        make_sale("2015-03-01", units=200),
    ]
    costs = [make_cost("2015-01-01", -100, 0)]
    tables_dir = write_tables(
        tmp_path, **LOOKUPS, apple_feed=sales, recoupable_costs=costs
    )
    assert_same_rows(
        updates.late_sales_restatement(spark, tables_dir).drop(
            "region", "rights_holder", "title"
        ),
        [
            (month(2, 2015), True, 0, 72, 0, 0, 0),
            (month(3, 2015), False, 144, 144, 44, 116, 72),
        ],
    )
