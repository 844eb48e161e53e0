"""Test the distributed operators for correct results and even distribution of work across partitions."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from ledgerlens.operators import joins
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.joins import find_skewed_keys, lookup_join
from ledgerlens.operators.ordering import number_rows
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.operators.royalties import catalogue_audits, reconciliation
from ledgerlens.operators.royalties.contracts import contract_periods
from ledgerlens.plans import updates
from ledgerlens.plans.books import Books
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import checkpoint
from tests.comparison import assert_same_rows


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0, and a fifth of the rest have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 != 0 THEN id % 997 END AS key"
    return spark.range(6000, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(-1, 1200).selectExpr("nullif(id, -1) % 600 AS key", "id AS tag")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_equals_plain_join(
    as_on_a_cluster, facts, lookup, how, nulls_match
):
    renamed_lookup_df = lookup.withColumnRenamed("key", "other")
    condition = f"key {'<=>' if nulls_match else '='} other AND tag < id"
    salted_df = lookup_join(
        facts, lookup, ["key"], how, where="tag < id", nulls_match=nulls_match
    )
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(
        salted_df, facts.join(renamed_lookup_df, expr(condition), how).drop("other")
    )


def test_skewed_key_is_spread_across_partitions(as_on_a_cluster, facts, lookup):
    assert sorted(find_skewed_keys(facts, ["key"]).values()) == [2, 3]
    joined_df = lookup_join(facts, lookup, ["key"], "left_semi", spread_by=["id"])
    skewed_df = joined_df.selectExpr("key", "spark_partition_id() AS task").where(
        "key = 0"
    )
    assert (
        max(count for _, count in skewed_df.groupBy("task").count().collect())
        <= 2000 * 0.6
    )


def test_lookup_is_broadcast_only_within_the_limit(as_on_a_cluster, facts, lookup):
    assert "Broadcast" in get_executed_plan(
        lookup_join(facts, lookup, ["key"], broadcast_limit=1 << 20)
    )
    assert "Broadcast" not in get_executed_plan(
        lookup_join(facts, lookup, ["key"], broadcast_limit=1 << 10)
    )


def test_lookup_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, lookup, ["key"], "full")


def test_skewed_key_is_detected_without_reading_every_split(spark, monkeypatch):
    monkeypatch.setattr(joins, "_PROBED_SPLITS", 4)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(4000, numPartitions=40).mapInArrow(count_rows, "id BIGINT")
    assert list(
        find_skewed_keys(
            df.selectExpr("IF(id % 3 = 0, 0, id) AS key"), ["key"]
        ).values()
    ) == [3]
    assert rows_read.value == 400


@pytest.mark.parametrize(
    ("audit", "passes"),
    [
        (
            lambda books, read: reconciliation.find_multiplied_royalties(
                read(books.sales), books.lookups
            ),
            0,
        ),
        (
            lambda books, read: catalogue_audits.find_costs_without_contract(
                read(books.costs), books.periods
            ),
            0,
        ),
        # These scan their input to materialize, respectively: outcomes, the input, and resent sales with their rows.
        (
            lambda books, read: reconciliation.reconcile_sales(
                read(books.conformed), books.lookups
            ),
            1,
        ),
        (
            lambda books, read: catalogue_audits.find_contract_overlaps(
                contract_periods(read(books.catalogue))
            ),
            1,
        ),
        (
            lambda books, read: reconciliation.resent_royalties(
                read(books.sales), books.lookups
            ),
            2,
        ),
    ],
)
def test_skew_detection_does_not_trigger_shuffle(
    as_on_a_cluster, spark, sample_dir, monkeypatch, audit, passes
):
    monkeypatch.setattr(joins, "_PROBED_SPLITS", 1)
    splits_read = spark.sparkContext.accumulator(0)

    def count_splits(batches):
        splits_read.add(1)
        yield from batches

    audit(
        Books(spark, sample_dir),
        lambda df: checkpoint(df.repartition(8)).mapInArrow(count_splits, df.schema),
    )
    assert splits_read.value <= 8 * passes + 1


def test_quantiles_of_groups_spanning_many_partitions(as_on_a_cluster, facts):
    actual_df = exact_quantiles(
        facts.where("id % 3 = 0 OR key IS NULL"), ["key"], "id", {"low": 10, "top": 100}
    )
    assert_same_rows(actual_df, [(0, 2000, 597, 5997), (None, 800, 595, 5995)])


def test_rows_are_numbered_in_order_across_partitions(as_on_a_cluster, facts):
    numbered_df, row_count = number_rows(facts, "line", desc("key"), "id")
    expected = sorted(
        facts.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    assert row_count == 6000
    assert numbered_df.rdd.getNumPartitions() == 8
    assert_same_rows(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(expected, 1)]
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7777, 7777),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        spark.createDataFrame(edges, "a INT, b INT"), "a", "b"
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_accrual_prunes_columns_pushes_down_filters_and_never_shuffles_sales(
    spark, settings, sample_dir
):
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(Books(spark, sample_dir).accrual.select("royalty"))
    assert plan.count("BroadcastHashJoin") == 4
    # The only shuffle aggregates catalogue rows into contracts.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(download_date_pst,2013-01-01" in plan
    assert "remark" not in plan and "customer_price" not in plan


@pytest.fixture
def with_a_large_catalogue(settings):
    """Disable automatic broadcasts and use enough shuffle partitions to make the top-selling film a skewed key."""
    overrides = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "200",
        "maxMetadataStringLength": "2000",
    }
    with settings({f"spark.sql.{name}": value for name, value in overrides.items()}):
        yield


def test_large_catalogue_shuffles_sales_once_with_salting(
    with_a_large_catalogue, spark, sample_dir
):
    plan = get_executed_plan(Books(spark, sample_dir).accrual)
    assert plan.count("BroadcastHashJoin") == 3
    assert plan.count("SortMergeJoin") == 1
    assert "_salt" in plan


@pytest.mark.parametrize(
    ("job", "output", "pushed"),
    [
        (
            updates.incremental_accrual_merge,
            "additions",
            "GreaterThanOrEqual(received_at,2012-",
        ),
        (
            updates.close_period,
            "balances_before_2016-01-01",
            "LessThan(download_date_pst,2016-01-01",
        ),
        (
            updates.ledger_roll_forward,
            "ledger_from_2016-01-01",
            "GreaterThanOrEqual(download_date_pst,2016-",
        ),
        (
            updates.late_sales_restatement,
            "adjustments",
            "LessThan(download_date_pst,2016-01-01",
        ),
    ],
)
def test_date_filters_are_pushed_down_through_salted_join(
    with_a_large_catalogue, spark, sample_dir, monkeypatch, job, output, pushed
):
    original_write = Outputs.write

    def intercept_write(outputs, name, rows, **options):
        if name == output:
            raise InterruptedError(get_executed_plan(rows))
        return original_write(outputs, name, rows, **options)

    monkeypatch.setattr(Outputs, "write", intercept_write)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, sample_dir)
    assert "_salt" in str(exc_info.value) and pushed in str(exc_info.value)


def test_skewed_film_without_metadata_yields_one_row_per_sale_across_partitions(spark):
    sales_df = spark.createDataFrame(
        [("hit", 70_001), (None, 2), ("listed", 5)], "vendor_id STRING, n_sales BIGINT"
    )
    unmatched_df = catalogue_audits.sales_without_metadata(
        sales_df, sales_df.where("n_sales = 5")
    )
    counts = (
        unmatched_df.groupBy("vendor_id", spark_partition_id())
        .count()
        .groupBy("vendor_id")
    )
    assert_same_rows(
        counts.agg(F.sum("count"), F.count("*") > 1),
        [("hit", 70_001, True), (None, 2, False)],
    )
