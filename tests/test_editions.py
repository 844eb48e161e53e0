"""Test that reports are replaced atomically wherever a run stops, using injected failures."""

from contextlib import suppress
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ledgerlens.operators.royalties import reports
from ledgerlens.plans import close, closing
from ledgerlens.sources.editions import OutputTransaction, finish_publishing, publish
from ledgerlens.sources.outputs import Outputs
from tests.builders import write_tables
from tests.comparison import assert_same_rows
from tests.example import CONTROL_TOTALS, EXAMPLE_TABLES
from tests.failures import inject_rename_failures
from tests.measuring import read_file_contents, measured


def publish_table_pair(spark, output_dir: Path, value: int) -> None:
    with OutputTransaction(spark, str(output_dir)) as transaction:
        transaction.write_all(
            **dict.fromkeys("ab", spark.range(value, value + 1, numPartitions=1))
        )


def read_table_pair(output_dir: Path) -> list[int]:
    return [pq.read_table(output_dir / name)["id"][0].as_py() for name in "ab"]


def test_failed_close_leaves_previous_reports_unchanged(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    names = [*closing.CONTROL_COLUMNS, "control_totals", "provider_inventory"]
    close.royalty_run(
        spark, write_tables(tmp_path / "first", **EXAMPLE_TABLES), str(output_dir)
    )
    before = read_file_contents(output_dir, *names)
    reduced_dir = write_tables(
        tmp_path / "second", **EXAMPLE_TABLES | {"cable_feed": []}
    )
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(
            closing,
            "with_payouts",
            lambda ledger, *_: ledger.where("raise_error('disk full') IS NULL"),
        )
        close.royalty_run(spark, reduced_dir, str(output_dir))
    assert read_file_contents(output_dir, *names) == before and not read_file_contents(
        output_dir, "_editions"
    )

    assert ("accrual_summary", 2, 108) in close.royalty_run(
        spark, reduced_dir, str(output_dir), reuse_staged=True
    ).collect()
    (backup_dir,) = output_dir.glob("_editions/*/replaced")
    assert read_file_contents(backup_dir, *names) == before


@pytest.mark.parametrize("rename", range(5))
def test_failed_rename_rolls_back_transaction(spark, tmp_path, monkeypatch, rename):
    publish_table_pair(spark, tmp_path, 1)
    inject_rename_failures(monkeypatch, [rename])
    with pytest.raises(OSError, match="store is gone"):
        publish_table_pair(spark, tmp_path, 2)
    finish_publishing(spark, tmp_path)
    assert read_table_pair(tmp_path) == [1, 1] and not list(
        tmp_path.glob("_editions/*")
    )


@pytest.mark.parametrize("rename", range(5))
def test_interrupted_commit_is_recovered_or_never_visible(
    spark, tmp_path, monkeypatch, rename
):
    output_dir = tmp_path / "year=2016 é"
    publish_table_pair(spark, output_dir, 1)
    with monkeypatch.context() as patch, suppress(OSError):
        inject_rename_failures(patch, range(rename, 99))
        publish_table_pair(spark, output_dir, 2)
    assert (
        len(
            {
                pq.read_table(report_dir)["id"][0].as_py()
                for report_dir in output_dir.glob("[ab]")
            }
        )
        <= 1
    )
    publish(spark, str(output_dir), "other", spark.range(1))
    assert read_table_pair(output_dir) == ([2, 2] if rename else [1, 1])


def test_report_can_overwrite_its_own_input_on_any_filesystem(spark, mounted):
    previous_df = publish(spark, mounted, "totals", spark.range(3))
    assert_same_rows(
        publish(spark, mounted, "totals", previous_df.selectExpr("sum(id)")), [(3,)]
    )


@pytest.mark.parametrize("lost", [False, True])
def test_control_totals_rescan_only_when_observed_metrics_are_missing(
    spark, monkeypatch, lost
):
    totals = reports.ControlTotals({"large": "amount", "none": "amount", "ids": None})
    amounts_df = spark.range(1000).selectExpr(
        "IF(id > 0, CAST('1e28' AS DECIMAL(38,6)) + 0.000001, NULL) AS amount"
    )
    tables = {"large": amounts_df, "none": amounts_df.where("false"), "ids": amounts_df}
    written = Outputs(spark).write_all(
        **{name: totals.counting(name, df) for name, df in tables.items()}
    )
    if lost:
        # These metrics never arrive because no action runs on the observed DataFrame.
        totals.counting("large", amounts_df)
        monkeypatch.setattr(
            reports, "observed", partial(reports.observed, patience=0.5)
        )
    with measured(spark) as metrics:
        actual = (
            totals.table(spark, written)
            .selectExpr("report", "row_count", "string(control_total)")
            .collect()
        )
    assert actual == [
        ("large", 1000, f"{999 * 10**28}.000999"),
        ("none", 0, "0.000000"),
        ("ids", 1000, None),
    ]
    assert (metrics.bytes_read > 0) == lost


def test_close_does_not_read_back_written_reports(spark, tmp_path, monkeypatch):
    read_back = OutputTransaction._read_back
    monkeypatch.setattr(
        OutputTransaction,
        "_read_back",
        lambda *args: None if args[1] in closing.CONTROL_COLUMNS else read_back(*args),
    )
    assert_same_rows(
        close.royalty_run(spark, write_tables(tmp_path, **EXAMPLE_TABLES)),
        CONTROL_TOTALS,
    )
