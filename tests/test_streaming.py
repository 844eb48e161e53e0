"""Streaming jobs must match the batch result regardless of arrival order or restarts."""

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlens.definitions import build_definition_sql
from ledgerlens.jobs import JOBS
from ledgerlens.sources.batch_tables import UpsertTable
from ledgerlens.streaming import market
from ledgerlens.streaming.market import stream_city_statistics, stream_correlations
from ledgerlens.streaming.royalties import stream_recoupment_ledger
from ledgerlens.streaming.sales import stream_resent_sales
from tests.builders import (
    LOOKUPS,
    make_city_statistics,
    make_cost,
    write_incremental_batch,
    month,
    make_sale,
    make_store_measures,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def delete_last_commit(out_dir: Path) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    for commits_dir in out_dir.glob("progress/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, rough_dir, tmp_path_factory):
    """Run each stream on three shuffled batches, replaying the second; return (result, out_dir) futures by job name."""

    def run_with_replay(name: str, base_dir: Path):
        tables_dir = base_dir / "tables"
        out_dir = base_dir / "out"
        write_incremental_batch(rough_dir, tables_dir, 0, 3)
        JOBS[name](
            spark,
            write_incremental_batch(rough_dir, tables_dir, 1, 3),
            str(out_dir),
            files_per_batch=1,
        )
        delete_last_commit(out_dir)
        return (
            JOBS[name](
                spark,
                write_incremental_batch(rough_dir, tables_dir, 2, 3),
                str(out_dir),
            ),
            out_dir,
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_replay, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result(interrupted, rough_dir, name):
    result_df, _ = interrupted[name].result()
    assert_matches_sql(result_df, build_definition_sql(name), rough_dir)


def test_each_unknown_vendor_triggers_one_alert(spark, interrupted):
    counts_df, out_dir = interrupted["stream_unknown_vendors"].result()
    alerts_df = spark.read.parquet(str(out_dir / "vendor_alerts"))
    unknown_vendors_df = spark.read.parquet(str(out_dir / "unknown_vendors"))
    assert (
        unknown_vendors_df.count() > counts_df.count()
    ), "some ID must sell in more than one batch"
    assert_same_rows(alerts_df.select("vendor_id"), counts_df.select("vendor_id"))


def test_ingested_table_matches_clean_sales(spark, interrupted, rough_dir):
    _, out_dir = interrupted["stream_sales_ingest"].result()
    ingested_df = spark.read.parquet(str(out_dir / "ingested_sales"))
    assert_matches_sql(ingested_df, build_definition_sql("clean_sales"), rough_dir)


def test_late_sales_are_written_exactly_once(spark, interrupted, rough_dir):
    _, out_dir = interrupted["stream_daily_sales"].result()
    late_count = sum(
        run_sql(build_definition_sql("stream_daily_sales"), rough_dir)[
            "n_late"
        ].to_pylist()
    )
    assert spark.read.parquet(str(out_dir / "late_sales")).count() == late_count > 0


def test_stream_can_start_with_empty_source(spark, sample_dir, tmp_path):
    tables_dir = tmp_path / "in box"
    out_dir = str(tmp_path / "run=1 é")
    (tables_dir / "city_statistics.parquet").mkdir(parents=True)
    assert stream_city_statistics(spark, str(tables_dir), out_dir).isEmpty()
    current_df = stream_city_statistics(
        spark, write_incremental_batch(sample_dir, tables_dir, 0), out_dir
    )
    assert_matches_sql(
        current_df, build_definition_sql("stream_city_statistics"), sample_dir
    )


def test_earlier_delivery_reclassifies_rows_as_resent_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    def ingest_batch(batch_id: int, *received_dates: str):
        rows = [
            make_sale("2016-01-05", units=None, received_at=day)
            for day in received_dates
        ]
        tables_dir = write_incremental_batch(
            write_tables(tmp_path / str(batch_id), apple_feed=rows),
            tmp_path / "tables",
            batch_id,
        )
        return stream_resent_sales(spark, tables_dir, str(tmp_path / "out"))

    def fail_write(*_):
        raise OSError("stopped between the two tables")

    assert_same_rows(
        ingest_batch(0, *["2016-02-01"] * 3, "2016-03-01"), [("apple", month(1), 3, 1)]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "write", fail_write)
        ingest_batch(1, "2016-01-06", "2016-01-06")
    resumed_df = stream_resent_sales(
        spark, str(tmp_path / "tables"), str(tmp_path / "out")
    )
    assert_same_rows(resumed_df, [("apple", month(1), 2, 4)])


def test_late_cost_rewrites_only_its_own_and_later_months(spark, tmp_path):
    def ingest_batch(batch_id: int, **table_rows):
        tables_dir = write_incremental_batch(
            write_tables(tmp_path / str(batch_id), **LOOKUPS, **table_rows),
            tmp_path / "tables",
            batch_id,
        )
        return stream_recoupment_ledger(spark, tables_dir, str(tmp_path / "out"))

    sales = [make_sale(f"2016-0{month_num}-05", units=100) for month_num in (1, 3, 5)]
    ingest_batch(
        0,
        apple_feed=sales,
        recoupable_costs=[make_cost("2016-06-01", -1, 0, title="Film B")],
    )
    ledger_df = ingest_batch(
        1, recoupable_costs=[make_cost("2016-02-10", -200, 0)]
    ).where("title = 'Film A'")
    expected_payments = [(month(1), 72), (month(2), -72), (month(3), 0), (month(5), 16)]
    assert_same_rows(
        ledger_df.select("ledger_month", "payment_owed"), expected_payments
    )
    rewritten_df = spark.read.parquet(str(tmp_path / "out/current_ledger")).where(
        "batch = 1"
    )
    assert_same_rows(
        rewritten_df.select("ledger_month", "payment_owed"), expected_payments[1:]
    )


@pytest.mark.parametrize(
    ("stream", "stored", "table", "row"),
    [
        (
            stream_recoupment_ledger,
            "current_ledger",
            "recoupable_costs",
            lambda n: make_cost("2016-01-01", -1, 0, title=n),
        ),
        (
            stream_resent_sales,
            "kept_sales",
            "apple_feed",
            lambda n: make_sale(f"{1980 + n % 40}-01-01"),
        ),
        (
            stream_correlations,
            "city_values",
            "city_statistics",
            lambda n: make_city_statistics([(n, "s", n)])[0],
        ),
    ],
)
def test_single_row_batch_prunes_state_files(
    spark, tmp_path, monkeypatch, stream, stored, table, row
):
    def ingest_batch(batch_id: int, num_rows: int) -> None:
        source_dir = write_tables(
            tmp_path / str(batch_id), **LOOKUPS, **{table: map(row, range(num_rows))}
        )
        stream(
            spark,
            write_incremental_batch(source_dir, tmp_path / "tables", batch_id),
            str(tmp_path / "out"),
        )

    original_scan = UpsertTable._scan
    files_read = set()
    main_thread = threading.current_thread()

    def scan_and_record_files(upsert_table, layers):
        df = original_scan(upsert_table, layers)
        if (
            upsert_table.path.endswith(stored)
            and threading.current_thread() is not main_thread
        ):
            files_read.update(df.inputFiles())
        return df

    ingest_batch(0, 400)
    monkeypatch.setattr(UpsertTable, "_scan", scan_and_record_files)
    ingest_batch(1, 1)
    assert sum("version=0" in file for file in files_read) == 1
    assert len(list(tmp_path.glob(f"out/{stored}/version=0/**/*.parquet"))) > 30


def test_corrected_outlier_does_not_affect_correlation(spark, tmp_path):
    stores = make_store_measures(
        (city, name, i)
        for i, city in enumerate("ABCD")
        for name in ("Lojas", None, None)
    )
    city_stats = make_city_statistics(
        (city, "s", value) for city, value in zip("ABCDAD", [1e150, 2, 4, 9, 0, "nan"])
    )
    for batch_id, rows in enumerate([city_stats[:4], city_stats[4:]]):
        source_dir = write_tables(
            tmp_path / str(batch_id), store_measures=stores, city_statistics=rows
        )
        result_df = stream_correlations(
            spark,
            write_incremental_batch(source_dir, tmp_path / "tables", batch_id),
            str(tmp_path / "out"),
        )
    assert_same_rows(result_df, [("Lojas", "s", 3, 1.0)], tolerance=1e-14)


def test_city_statistics_compaction_rewrites_only_changed_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(market, "UpsertTable", partial(UpsertTable, compact_every=1))
    city_stats = make_city_statistics(
        [*((city, "s", 0) for city in range(400)), (7, "s", 1)]
    )
    for batch_id, rows in enumerate([city_stats[:-1], city_stats[-1:]]):
        tables_dir = write_incremental_batch(
            write_tables(tmp_path / str(batch_id), city_statistics=rows),
            tmp_path / "tables",
            batch_id,
        )
        current_df = stream_city_statistics(spark, tables_dir, str(tmp_path / "out"))
    assert_same_rows(current_df.selectExpr("count(*)", "sum(stat_value)"), [(400, 1.0)])
    rewritten_df = spark.read.parquet(str(tmp_path / "out/current_statistics")).where(
        "batch = 1 AND whole = 1"
    )
    assert 1 < rewritten_df.count() < 400 / 10
