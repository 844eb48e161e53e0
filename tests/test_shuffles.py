"""Test sales shuffle volume when the catalogue is too large to broadcast. All sales data is synthetic."""

import pytest
from pyspark.sql.functions import expr

from ledgerlens.definitions import build_definition_sql
from ledgerlens.jobs import JOBS
from ledgerlens.operators import joins, sizing
from ledgerlens.operators.royalties import resends
from ledgerlens.plans.books import Books
from ledgerlens.sources.batch_tables import UpsertTable, month_partition_expr
from ledgerlens.sources.storage import TempWorkspace, materialize
from tests.builders import LOOKUPS, make_contract, make_cost, make_sale, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.measuring import measured

FILMS, MONTHS, HIT_SALES = 100, 24, 1200
# Baseline of one sale per film per month, excluding the hot key's additional HIT_SALES rows.
SALES_COUNT = FILMS * MONTHS


@pytest.fixture(scope="module")
def films_dir(tmp_path_factory) -> str:
    """Write input tables with identical extra sales for a hot key (half resent later) and one malformed vendor ID."""
    sale_dates = [f"{2015 + n // 12}-{n % 12 + 1:02}-05" for n in range(MONTHS)]
    sales = [
        make_sale(day, vendor_identifier=f"V{n}")
        for n in range(FILMS)
        for day in sale_dates
    ]
    sales += [
        make_sale("2016-03-01", received_at=f"2016-03-0{2 + n % 2}")
        for n in range(HIT_SALES)
    ]
    sales += [
        make_sale("2015-02-01", vendor_identifier=" v2"),
        make_sale("2015-02-01", vendor_identifier=None),
        make_sale(None),
    ]
    sales += [
        make_sale(
            "2015-02-01", vendor_identifier="V3", units=None, asset_content_flavor=None
        )
    ]
    titles = [str(7 ** (300 + n)) for n in range(FILMS)]
    contracts = [
        make_contract("2015-01-01", "2016-12-01", vendor_id=f"V{n}", title=titles[n])
        for n in range(FILMS)
    ]
    costs = [
        make_cost("2015-01-01", -1, media_cost, title=titles[2])
        for media_cost in (-1, -1, None)
    ]
    tables = LOOKUPS | {"title_contracts": contracts, "recoupable_costs": costs}
    return write_tables(tmp_path_factory.mktemp("films"), **tables, apple_feed=sales)


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    """Lower thresholds so hot-key contracts broadcast but the full table can't, and sales are split and sampled."""
    monkeypatch.setattr(sizing, "_TASK_BYTES", 1500)
    monkeypatch.setattr(joins, "_SAMPLE_BYTES", 500)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


def test_resends_are_split_and_stored_with_one_shuffle(spark, films_dir, tmp_path):
    sales_df = Books(spark, films_dir).sales.selectExpr("*", "1L AS copies")
    with TempWorkspace(spark) as workspace, measured(spark) as metrics:
        original_df, resent_df = resends.split_resends(sales_df, workspace)
        partition_expr = month_partition_expr("sale_month")
        table = UpsertTable(
            spark,
            str(tmp_path),
            original_df.schema,
            resends.SALE_KEY,
            partition_expr,
            clustered=True,
        )
        table.write(0, original_df)
        assert [row.copies for row in resent_df.collect()] == [HIT_SALES // 2]
    assert (
        sum(row.copies for row in table.read().collect())
        == sales_df.count() - HIT_SALES // 2
    )
    assert metrics.rows_shuffled < 1.2 * SALES_COUNT


def test_resent_sales_stream_matches_sql_across_multiple_tasks(spark, films_dir):
    assert_matches_sql(
        JOBS["stream_resent_sales"](spark, films_dir),
        build_definition_sql("stream_resent_sales"),
        films_dir,
    )


def measure_shuffled_rows_per_sale(
    spark, job_name: str, data_dir: str, *job_args
) -> float:
    """Run a job, check it against its SQL definition, and return the rows shuffled per baseline sale."""
    with measured(spark) as metrics:
        result = materialize(JOBS[job_name](spark, data_dir, *job_args))
    assert_matches_sql(result, build_definition_sql(job_name), data_dir)
    return metrics.rows_shuffled / SALES_COUNT


def test_supplementary_close_aggregates_sales_within_contract_join_partitions(
    spark, films_dir, tmp_path
):
    with measured(spark) as metrics:
        adjustments_df = JOBS["supplementary_close"](spark, films_dir, str(tmp_path))
    payments_df = Books(spark, films_dir).ledger.select(
        "title", "ledger_month", "payment_owed"
    )
    assert_same_rows(
        adjustments_df.selectExpr(
            "title", "ledger_month", "new_payment AS payment_owed"
        ),
        payments_df,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "control_totals")),
        build_definition_sql("royalty_run"),
        films_dir,
    )
    assert metrics.rows_shuffled < 6 * SALES_COUNT


def test_close_shuffles_sales_once_and_monthly_aggregates_once_per_report(
    spark, films_dir, tmp_path, mounted
):
    spark.range(3).write.parquet(f"{mounted}/royalty_accrual")
    assert (
        measure_shuffled_rows_per_sale(spark, "royalty_run", films_dir, mounted) < 3.6
    )
    for name in (
        "royalty_accrual",
        "ledger_entries",
        "recoupment_ledger",
        "accrual_summary",
        "title_running_totals",
    ):
        assert (tmp_path / name / "_SUCCESS").exists()
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)),
            build_definition_sql(name),
            films_dir,
        )


def test_lost_sales_recovery_matches_and_aggregates_sales_by_film(spark, films_dir):
    assert measure_shuffled_rows_per_sale(spark, "lost_sales_recovery", films_dir) < 6.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_large_join_scales_partition_count_by_size_with_one_shuffle(
    spark, as_on_a_cluster, how, nulls_match
):
    # Spark's hash ignores nulls, so the join keys (1, null) and (null, 1) collide.
    fact_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "nullif(id % 3, 0) AS a", "nullif(id % 4, 0) AS b"
    )
    lookup_df = spark.range(10).selectExpr(
        "id AS tag", "nullif(id % 3, 0) AS a", "nullif(id % 4, 0) AS b"
    )
    joined_df = joins.lookup_join(
        fact_df,
        lookup_df,
        ["a", "b"],
        how,
        where="tag < id",
        nulls_match=nulls_match,
        sized=True,
    )
    with measured(spark) as metrics:
        actual_rows = joined_df.collect()
    eq_op = "<=>" if nulls_match else "="
    expected_df = fact_df.join(
        lookup_df.toDF("tag", "c", "d"),
        expr(f"a {eq_op} c AND b {eq_op} d AND tag < id"),
        how,
    )
    assert_same_rows(actual_rows, expected_df.drop("c", "d"))
    assert (
        joined_df.rdd.getNumPartitions() == (16 if how in ("inner", "left") else 8)
        and metrics.rows_shuffled < 3200
    )


def test_resent_royalties_shuffles_sales_once(spark, films_dir, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffled_rows_per_sale(spark, "resent_royalties", films_dir) < 1.3
        )


def test_rollup_avoids_sort_merge_join_and_distinct_aggregation(spark, films_dir):
    plan = (
        JOBS["revenue_rollup"](spark, films_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortMergeJoin" not in plan and "distinct" not in plan
    assert measure_shuffled_rows_per_sale(spark, "revenue_rollup", films_dir) < 1.4


def test_accrual_summary_adds_no_extra_shuffle(spark, films_dir):
    assert measure_shuffled_rows_per_sale(spark, "accrual_summary", films_dir) < 1.2


def test_yearly_closes_shuffle_monthly_data_once_per_year(spark, films_dir):
    assert measure_shuffled_rows_per_sale(spark, "yearly_closes", films_dir) < 5


def test_incremental_merge_does_not_shuffle_hot_key_sales(spark, tmp_path):
    contracts = [
        make_contract("2016-01-01", None, vendor_id=f"V{n}", title=str(7 ** (300 + n)))
        for n in range(FILMS)
    ]
    sales = [make_sale("2016-01-05")] * SALES_COUNT + [
        make_sale("2016-01-05", vendor_identifier="V2", received_at="2017-01-01")
    ]
    data_dir = write_tables(
        tmp_path, **LOOKUPS | {"title_contracts": contracts}, apple_feed=sales
    )
    assert (
        measure_shuffled_rows_per_sale(spark, "incremental_accrual_merge", data_dir)
        < 0.5
    )
