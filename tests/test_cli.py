import pyarrow.parquet as pq
import pytest

from ledgerlens import cli
from ledgerlens.jobs import JOBS
from tests.builders import LOOKUPS, make_sale, write_tables


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)], ids=" ".join)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: ledgerlens" in capsys.readouterr().out


def test_cli_options_are_passed_to_job(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        **LOOKUPS,
        apple_feed=[make_sale("2016-03-01"), make_sale("2016-04-01")]
    )
    options = ["--first-sale-date", "2016-04-01", "--payout-currencies", "USD", "BRL"]
    cli.main(
        ["royalty_balance", "--input", input_dir, "--output", str(tmp_path), *options]
    )
    (row,) = pq.read_table(tmp_path / "royalty_balance").to_pylist()
    assert (row["payment_usd"], row["payment_brl"]) == (0.72, 2.88)


def test_writes_result_under_job_name_when_job_has_no_outputs(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "tables", **LOOKUPS)
    cli.main(
        [
            "contract_periods",
            "--input",
            input_dir,
            "--output",
            str(tmp_path),
            "--show",
            "5",
        ]
    )
    assert pq.read_table(tmp_path / "contract_periods").num_rows == 1
    assert "Holder X" in capsys.readouterr().out
