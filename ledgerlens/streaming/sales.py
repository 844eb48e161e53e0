"""Streaming jobs for the sales feeds: ingestion, daily totals, resend deduplication and unknown vendor IDs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import month_start
from ledgerlens.functions.expressions import exprs, literal, sum_columns
from ledgerlens.operators.royalties.resends import SALE_KEY, split_resends
from ledgerlens.operators.royalties.sales import clean_sales
from ledgerlens.plans.books import Books
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.session import changed_settings
from ledgerlens.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    month_partition_expr,
)
from ledgerlens.sources.feeds import FEEDS, SALE_COLUMNS
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import TempWorkspace
from ledgerlens.streaming.runner import (
    build_monthly_writer,
    run_available_now,
    read_conformed_stream,
    build_foreach_batch_writer,
    build_upsert_writer,
)

# A task with at most this many month partitions writes them concurrently instead of sorting its rows first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def stream_sales_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new cleaned sales to ``ingested_sales`` exactly once; return totals per feed and month."""
    outputs = Outputs(spark, out_dir)
    path = outputs.path("ingested_sales")
    sales_df = clean_sales(
        read_conformed_stream(Books(spark, data_dir, policy), files_per_batch), policy
    )
    run_available_now(outputs, ingested_sales=build_monthly_writer(sales_df, path))
    grouped_sales = (
        spark.read.schema(sales_df.schema).parquet(path).groupBy("feed", "sale_month")
    )
    return grouped_sales.agg(
        *exprs(
            "count(*) AS n_sales",
            *sum_columns("units"),
            "max(received_at) AS last_received_at",
        )
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    files_per_batch: int | None = None,
    days_open: int = 45,
) -> DataFrame:
    """Aggregate sales per day and provider, routing those received over ``days_open`` days later to ``late_sales``.

    Lateness is based on ``received_at`` rather than processing order, so replays give the same result.
    """
    outputs = Outputs(spark, out_dir)
    sales_df = clean_sales(
        read_conformed_stream(Books(spark, data_dir, policy), files_per_batch), policy
    )
    is_late = f"datediff(date(received_at), date(sale_ts)) > {days_open}"
    daily_totals_df = sales_df.groupBy(
        *exprs("date(sale_ts) AS sale_date"), "provider"
    ).agg(
        *exprs(
            f"count_if(NOT {is_late}) AS n_sales",
            f"sum(IF({is_late}, 0, coalesce(units, 0))) AS units",
            f"count_if({is_late}) AS n_late",
        )
    )
    table = UpsertTable(
        spark,
        outputs.path("daily_sales"),
        daily_totals_df.schema,
        ["sale_date", "provider"],
    )
    late_sales_writer = build_monthly_writer(
        sales_df.where(is_late), outputs.path("late_sales")
    )
    run_available_now(
        outputs,
        daily_sales=build_upsert_writer(daily_totals_df, table),
        late_sales=late_sales_writer,
    )
    return table.read()


def stream_unknown_vendors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count sales for vendor IDs missing from the catalogue, and append each ID to ``vendor_alerts`` once."""
    books = Books(spark, data_dir, policy)
    outputs = Outputs(spark, out_dir)
    sales_df = clean_sales(read_conformed_stream(books, files_per_batch), policy).where(
        "vendor_id IS NOT NULL"
    )
    feed_count_expr = " + ".join(
        f"max(int(feed = {literal(feed.name)}))" for feed in FEEDS
    )
    # Aggregate before joining to the catalogue, so that a best-selling title is one row and cannot skew the join.
    vendor_counts_df = sales_df.groupBy("vendor_id").agg(
        *exprs(
            "count(*) AS n_sales",
            f"{feed_count_expr} AS n_feeds",
            "min(received_at) AS first_received_at",
            "max(received_at) AS last_received_at",
        )
    )
    known_vendors_df = books.catalogue.select("vendor_id").distinct()
    counts_table = UpsertTable(
        spark, outputs.path("unknown_vendors"), vendor_counts_df.schema, ["vendor_id"]
    )
    alerts_table = AppendTable(
        spark, outputs.path("vendor_alerts"), vendor_counts_df.schema
    )

    def write_unknown_vendors(
        updates_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        unknown_vendors_df = workspace.store(updates_df).join(
            known_vendors_df, "vendor_id", "left_anti"
        )
        alerts_table.write(
            batch_id,
            unknown_vendors_df.join(alerts_table.read(), "vendor_id", "left_anti"),
        )
        counts_table.write(batch_id, unknown_vendors_df)

    run_available_now(
        outputs,
        unknown_vendors=build_foreach_batch_writer(
            vendor_counts_df, write_unknown_vendors
        ),
    )
    return counts_table.read()


def stream_resent_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Write first-received sales to ``kept_sales`` and later duplicates to ``resent_sales``; count both per month.

    Both tables store identical rows once, with a ``copies`` count. If an earlier delivery is processed
    out of order, the previously kept rows are reclassified as resends. The deduplication state is as large
    as the sales history, so it is stored in a table rather than the streaming state store.
    """
    outputs = Outputs(spark, out_dir)
    schema_ddl = (
        f"{SALE_COLUMNS}, sale_month DATE, received_at TIMESTAMP_NTZ, copies BIGINT"
    )
    partition_expr = month_partition_expr("sale_month")
    kept_table = UpsertTable(
        spark,
        outputs.path("kept_sales"),
        schema_ddl,
        SALE_KEY,
        partition_expr,
        clustered=True,
    )
    resent_table = AppendTable(spark, outputs.path("resent_sales"), schema_ddl)
    group_columns = ["feed", "sale_month"]
    sum_exprs = sum_columns("n_kept", "n_resent")
    counts_ddl = "feed STRING, sale_month DATE, n_kept BIGINT, n_resent BIGINT"
    counts_table = UpsertTable(
        spark, outputs.path("monthly_counts"), counts_ddl, group_columns
    )

    def deduplicate_batch(
        batch_df: DataFrame, batch_id: int, workspace: TempWorkspace
    ) -> None:
        incoming_df = workspace.store(
            batch_df.selectExpr(
                "*", f"{month_start('sale_ts')} AS sale_month", "1L AS copies"
            )
        )
        existing_df = workspace.store(
            kept_table.read(matching=incoming_df.select(*SALE_KEY).distinct())
        )
        originals_df, resends_df = split_resends(
            incoming_df.unionByName(existing_df), workspace
        )
        count_deltas_df = incoming_df.selectExpr(
            *group_columns, "copies AS n_kept", "0L AS n_resent"
        ).union(resends_df.selectExpr(*group_columns, "-copies", "copies"))
        # Write kept_sales last: until it changes, a replayed batch detects the same resends.
        resent_table.write(batch_id, resends_df)
        counts_table.merge(
            batch_id,
            count_deltas_df.groupBy(*group_columns).agg(*exprs(*sum_exprs)),
            *sum_exprs,
        )
        # Each streaming query has its own session, so this config override does not affect other jobs.
        with changed_settings(originals_df.sparkSession, _CONCURRENT_WRITERS_CONF):
            kept_table.write(batch_id, originals_df)

    stream_df = read_conformed_stream(Books(spark, data_dir, policy), files_per_batch)
    run_available_now(
        outputs, resent_sales=build_foreach_batch_writer(stream_df, deduplicate_batch)
    )
    return counts_table.read()
