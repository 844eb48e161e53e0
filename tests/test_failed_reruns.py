"""Test that a failed rerun leaves a job's existing tables intact and consistent, using injected failures."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerlens.cli import main
from ledgerlens.plans import imports, modelling, updates
from tests.failures import inject_write_failure
from tests.measuring import read_file_contents


def list_tables(output_dir: Path) -> list[str]:
    return sorted(entry.name for entry in output_dir.glob("[!_.]*"))


@pytest.mark.parametrize(
    ("job", "failing"),
    [
        (imports.convert_workbooks, "fx_rates.parquet"),
        (updates.fx_rate_upsert, "quarantined_rates"),
        (updates.lost_sales_recovery, "adjustments"),
        (modelling.statistic_gap_filling, "empty_statistics"),
    ],
)
def test_job_output_tables_are_replaced_atomically(
    spark, sample_dir, empty_dir, tmp_path, monkeypatch, job, failing
):
    job(spark, sample_dir, str(tmp_path))
    table_names = list_tables(tmp_path)
    before = read_file_contents(tmp_path, *table_names)
    with monkeypatch.context() as patch, pytest.raises(
        (Py4JJavaError, PySparkException), match="disk full"
    ):
        inject_write_failure(patch, failing)
        job(spark, empty_dir, str(tmp_path))
    assert (
        failing in table_names
        and read_file_contents(tmp_path, *table_names, "_editions") == before
    )

    assert (
        job(spark, empty_dir, str(tmp_path)).isEmpty()
        and list_tables(tmp_path) == table_names
    )
    assert all(
        spark.read.parquet(str(tmp_path / name)).isEmpty() for name in table_names
    )


def test_cli_output_is_preserved_after_failed_rerun(
    spark, sample_dir, tmp_path, monkeypatch
):
    argv = ["contract_periods", "--input", sample_dir, "--output", str(tmp_path)]
    main(argv)
    before = read_file_contents(tmp_path, "contract_periods")
    inject_write_failure(monkeypatch, "contract_periods")
    with pytest.raises((Py4JJavaError, PySparkException), match="disk full"):
        main(argv)
    assert (
        before
        and read_file_contents(tmp_path, "contract_periods", "_editions") == before
    )
