"""Streaming jobs that incrementally update accruals and the ledger.

Each micro-batch runs through the batch operators, so its joins are sized and salted as in
a full run. It is then aggregated before being merged into the target table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.expressions import sum_columns
from ledgerlens.functions.money import MONEY_TYPE
from ledgerlens.operators.royalties import ledger
from ledgerlens.operators.royalties.accrual import AMOUNTS, Lookups, accrue
from ledgerlens.operators.royalties.ledger import ACCOUNT_PARTITION_KEY, LEDGER_AMOUNTS
from ledgerlens.operators.royalties.reports import accrual_totals
from ledgerlens.operators.royalties.sales import clean_sales
from ledgerlens.plans.books import Books
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.batch_tables import (
    UpsertTable,
    hash_partition_expr,
    month_partition_expr,
)
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.schemas import RECOUPABLE_COSTS
from ledgerlens.sources.storage import TempWorkspace, materialize
from ledgerlens.streaming.runner import (
    run_available_now,
    read_conformed_stream,
    build_foreach_batch_writer,
)


def stream_accrual_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain accrual totals per rights holder, region and month. Late-arriving sales update their sale month."""
    books = Books(spark, data_dir, policy)
    outputs = Outputs(spark, out_dir)
    key_columns = ["region", "rights_holder", "sale_month"]
    schema_ddl = f"region STRING, rights_holder STRING, sale_month DATE, accrual_rows BIGINT, {_money_columns_ddl(AMOUNTS)}"
    table = UpsertTable(
        spark,
        outputs.path("accrual_totals"),
        schema_ddl,
        key_columns,
        month_partition_expr("sale_month"),
    )
    lookups = _prepare_static_lookups(books)

    def merge_accruals(
        sales_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        batch_totals_df = accrual_totals(
            accrue(sales_df, lookups, policy), key_columns, AMOUNTS
        )
        table.merge(
            batch_id,
            workspace.store(batch_totals_df),
            *sum_columns("accrual_rows", *AMOUNTS),
        )

    run_available_now(
        outputs,
        accrual_totals=build_foreach_batch_writer(
            _read_clean_sales_stream(books, files_per_batch), merge_accruals
        ),
    )
    return table.read()


def stream_recoupment_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    files_per_batch: int | None = None,
    account_buckets: int = 32,
) -> DataFrame:
    """Update the ledger as sales and costs arrive. A late-arriving entry also updates its account's later months.

    Accounts are hash-partitioned into ``account_buckets`` buckets, and each micro-batch reads only the affected ones.
    The bucket count is fixed on the first run; choose it to keep each bucket under roughly 1 GB.
    """
    books = Books(spark, data_dir, policy)
    outputs = Outputs(spark, out_dir)
    key_ddl = "region STRING, rights_holder STRING, title STRING, ledger_month DATE"
    schema_ddl = f"{key_ddl}, {_money_columns_ddl(LEDGER_AMOUNTS)}"
    bucket_expr = hash_partition_expr(
        ACCOUNT_PARTITION_KEY, outputs.fixed_setting("account_buckets", account_buckets)
    )
    table = UpsertTable(
        spark,
        outputs.path("current_ledger"),
        schema_ddl,
        [*ACCOUNT_PARTITION_KEY, "ledger_month"],
        bucket_expr,
    )
    lookups = _prepare_static_lookups(books)

    def update_ledger(
        batch_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        sales_df = batch_df.where("cost IS NULL").drop("cost")
        costs_df = batch_df.where("cost IS NOT NULL").select("cost.*")
        entries_df = ledger.ledger_entries(accrue(sales_df, lookups, policy), costs_df)
        batch_totals_df = workspace.store(ledger.aggregate_monthly_ledger(entries_df))
        existing_df = table.read(
            matching=batch_totals_df.select(*ACCOUNT_PARTITION_KEY).distinct()
        )
        table.write(
            batch_id, ledger.recompute_affected_months(existing_df, batch_totals_df)
        )

    # Union sales and costs into one stream so that each micro-batch applies both together.
    cost_stream_df = books.tables.stream(RECOUPABLE_COSTS, files_per_batch).selectExpr(
        "struct(*) AS cost"
    )
    stream_df = _read_clean_sales_stream(books, files_per_batch).unionByName(
        cost_stream_df, allowMissingColumns=True
    )
    run_available_now(
        outputs, current_ledger=build_foreach_batch_writer(stream_df, update_ledger)
    )
    return table.read()


def _prepare_static_lookups(books: Books) -> Lookups:
    """Return the lookups with contract periods materialized, to avoid merging the catalogue in every micro-batch."""
    return replace(books.lookups, periods=materialize(books.periods))


def _read_clean_sales_stream(books: Books, files_per_batch: int | None) -> DataFrame:
    """Stream cleaned sales, dropping columns unused in valuation: Spark cannot prune them through ``foreachBatch``."""
    sales_df = clean_sales(read_conformed_stream(books, files_per_batch), books.policy)
    return sales_df.drop("feed", "sale_ts", "product_type", "flavor", "received_at")


def _money_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} {MONEY_TYPE}" for name in names)
