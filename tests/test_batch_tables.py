from pathlib import Path

import pytest

from ledgerlens.sources.batch_tables import AppendTable, UpsertTable
from tests.comparison import assert_same_rows

COLUMNS = "key STRING, amount BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, COLUMNS).coalesce(1)


def test_new_table_is_empty(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "new"), COLUMNS, ["key"])
    assert (table.batches(), table.read().columns, table.read().count()) == (
        [],
        ["key", "amount"],
        0,
    )


def test_replayed_batch_is_ignored(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), COLUMNS)
    for batch_id in (4, 2, 4):
        table.write(batch_id, rows(("a", batch_id)))
    assert table.batches() == [4, 2]
    assert_same_rows(table.read(), [("a", 4), ("a", 2)])


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, rows, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["key"])
    table.write(0, rows(("a", 1)))
    table.write(1, rows(("a", 2), ("b", 2)))
    next(Path(tmp_path).glob("version=1/*/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [("a", 1)])
    table.write(1, rows(("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


@pytest.mark.parametrize("part", ["0", "int(key IS NULL)"])
def test_merge_accumulates_totals_across_compactions(spark, rows, tmp_path, part):
    table = UpsertTable(spark, str(tmp_path), COLUMNS, ["key"], part, compact_every=2)
    for batch_id in (0, 1, 1, 2, 3):
        table.merge(
            batch_id, rows((None, 1), (f"only {batch_id}", 5)), "sum(amount) AS amount"
        )
    assert_same_rows(
        table.read(), [(None, 4), *((f"only {batch_id}", 5) for batch_id in range(4))]
    )
    assert_same_rows(
        table.read(matching=rows((None, 0), ("absent", 0)).select("key")), [(None, 4)]
    )
    assert not any(
        "version=0" in file or "version=1" in file for file in table.read().inputFiles()
    )


def test_compacts_only_frequently_updated_partitions(spark, rows, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), COLUMNS, ["key"], "length(key)", compact_every=2
    )
    table.write(0, rows(("a", 0), ("b", 0), ("idle", 0)))
    for batch_id in (1, 2):
        table.write(batch_id, rows(("a", batch_id)))
    assert_same_rows(table.read(), [("a", 2), ("b", 0), ("idle", 0)])
    assert sorted(file.split("/")[-5] for file in table.read().inputFiles()) == [
        "version=0",
        "version=2",
    ]
