"""Test staged sales bucketed by film: reruns must give the same results without shuffling the bucketed rows."""

import pytest
from pyspark.sql.functions import input_file_name

from ledgerlens.definitions import build_definition_sql
from ledgerlens.operators import joins
from ledgerlens.operators.buckets import BucketedTable
from ledgerlens.plans import close
from ledgerlens.plans.books import Books
from ledgerlens.plans.closing import stage_sales
from ledgerlens.sources.outputs import Outputs
from tests.builders import LOOKUPS, make_contract, make_sale, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.example import CONTROL_TOTALS, EXAMPLE_TABLES
from tests.measuring import measured

FILMS, SALES = 300, 30_000


@pytest.fixture(scope="module")
def hit_dir(tmp_path_factory) -> str:
    """Write a skewed dataset in which one film accounts for a third of the sales."""
    sales = [
        make_sale("2016-03-01", vendor_identifier=f"V{n // 3 % FILMS if n % 3 else 0}")
        for n in range(SALES)
    ]
    contracts = [
        make_contract("2016-01-01", "2016-12-01", vendor_id=f"V{n}", title=str(7**n))
        for n in range(FILMS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hit"),
        **LOOKUPS | {"title_contracts": contracts},
        apple_feed=sales,
    )


@pytest.fixture
def facts(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 4 != 0 THEN id % 997 END AS key"
    return spark.range(6000, numPartitions=4).selectExpr(
        "id", key_expr, "nullif(id % 3, 2) AS kind"
    )


def test_hot_keys_are_isolated_and_buckets_are_balanced(
    spark, facts, tmp_path, mounted
):
    table = BucketedTable.write(facts, f"{mounted}/by key", "key", buckets=12)
    assert_same_rows(table.rows, facts)
    assert_same_rows(spark.read.parquet(str(tmp_path / "by key")).drop("hot"), facts)
    assert_same_rows(table.hot.select("key").distinct(), [(0,), (None,)])
    bucket_sizes = [
        size for _, size in table.bucketed.groupBy(input_file_name()).count().collect()
    ]
    assert len(bucket_sizes) == 12 and max(bucket_sizes) < 1.5 * sum(bucket_sizes) / 12
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("hashed_bytes", [0, 1 << 20])
def test_bucket_join_matches_lookup_join_and_shuffles_only_lookup(
    as_on_a_cluster, spark, facts, tmp_path, monkeypatch, hashed_bytes
):
    monkeypatch.setattr(joins, "_HASHED_BYTES", hashed_bytes)
    BucketedTable.write(facts, str(tmp_path), "key", buckets=5)
    table = BucketedTable.open(spark, str(tmp_path))
    lookup_df = spark.range(900).selectExpr(
        "nullif(id % 400, 7) AS key", "nullif(id % 3, 2) AS kind", "id AS tag"
    )
    with measured(spark) as metrics:
        joined_rows = joins.bucket_join(
            table.bucketed, lookup_df, ["key", "kind"], table.buckets, "tag < id"
        ).collect()
    assert_same_rows(
        joined_rows,
        joins.lookup_join(table.bucketed, lookup_df, ["key", "kind"], where="tag < id"),
    )
    assert joined_rows and metrics.rows_shuffled <= 900


@pytest.mark.parametrize(("broadcast_limit", "moved"), [("-1", SALES // 3), ("8k", 0)])
def test_rerun_with_large_catalogue_shuffles_at_most_hot_key_sales(
    spark, settings, hit_dir, tmp_path, broadcast_limit, moved
):
    def count_shuffled_rows(books: Books) -> int:
        accrual_df = books.accrual
        with measured(spark) as metrics:
            assert accrual_df.count() == SALES
        return metrics.rows_shuffled

    close.conformed_sales(spark, hit_dir, str(tmp_path), by_film=True)
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        staged_books = stage_sales(
            Books(spark, hit_dir),
            None,
            Outputs(spark, str(tmp_path)),
            reuse=True,
            by_film=False,
        )
        assert moved < count_shuffled_rows(staged_books) < moved + 3 * FILMS
        assert count_shuffled_rows(Books(spark, hit_dir)) > SALES


def test_corrected_catalogue_applies_without_rereading_feeds(
    as_on_a_cluster, spark, hit_dir, tmp_path
):
    assert close.contract_earnings(spark, hit_dir, str(tmp_path)).count() == FILMS
    corrected_contracts = [
        make_contract("2016-01-01", "2016-12-01", vendor_id=vendor_id, commission="0")
        for vendor_id in ("V0", "V1")
    ]
    input_dir = write_tables(
        tmp_path / "corrected", **LOOKUPS | {"title_contracts": corrected_contracts}
    )
    rerun_df = close.contract_earnings(
        spark, input_dir, str(tmp_path), reuse_staged=True
    )
    assert_same_rows(
        rerun_df.select("vendor_id", "units", "fee"), [("V0", 10_068, 0), ("V1", 68, 0)]
    )


def test_close_with_bucketed_sales_matches_sql_definition(
    as_on_a_cluster, spark, rough_dir
):
    assert_matches_sql(
        close.royalty_run(spark, rough_dir, by_film=True),
        build_definition_sql("royalty_run"),
        rough_dir,
    )


def test_staging_layouts_overwrite_each_other_and_incomplete_write_is_not_reused(
    spark, hit_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    example_dir = write_tables(tmp_path / "example", **EXAMPLE_TABLES)
    close.conformed_sales(spark, hit_dir, output_dir, by_film=True)
    close.conformed_sales(spark, example_dir, output_dir)
    assert (
        close.conformed_sales(
            spark, hit_dir, output_dir, reuse_staged=True, by_film=True
        ).count()
        == 10
    )
    close.conformed_sales(spark, hit_dir, output_dir, by_film=True)
    assert (
        close.conformed_sales(spark, example_dir, output_dir, reuse_staged=True).count()
        == SALES
    )
    (tmp_path / "out/conformed_sales/_layout/settings/_SUCCESS").unlink()
    assert_same_rows(
        close.royalty_run(
            spark, example_dir, output_dir, reuse_staged=True, by_film=True
        ),
        CONTROL_TOTALS,
    )
