"""Incremental updates to closed books: new deliveries, new periods, late sales and revised exchange rates."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.expressions import exprs, literal, sum_columns
from ledgerlens.functions.money import MONEY_TYPE
from ledgerlens.operators.royalties import ledger, recovery, revisions
from ledgerlens.operators.royalties.accrual import ACCRUAL_DETAIL
from ledgerlens.operators.royalties.ledger import ACCOUNT_PARTITION_KEY
from ledgerlens.operators.royalties.reconciliation import reconcile_sales
from ledgerlens.operators.royalties.reports import (
    ACCOUNT_MONTH_KEY,
    compute_film_subtotals,
    compute_title_subtotals,
)
from ledgerlens.operators.sheets import CURRENCY_SHEET, WorkbookDelivery, ImportResult
from ledgerlens.plans.books import Books
from ledgerlens.plans.close import clean_sales
from ledgerlens.plans.delivery_log import DeliveryLog
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.session import run_concurrently
from ledgerlens.sources.batch_tables import UpsertTable, month_partition_expr
from ledgerlens.sources.editions import OutputTransaction, publish, publish_all
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.workbooks import load_workbook_files

# The first day after the last closed year.
PERIOD_START = date(2016, 1, 1)

# Batch ID = year * _MAX_RUNS + run number.
_MAX_RUNS = 10**6
_MERGED_COLUMNS = (
    "region STRING, rights_holder STRING, title STRING, sale_month DATE, accrual_rows BIGINT, units BIGINT, "
    f"net_revenue {MONEY_TYPE}, royalty {MONEY_TYPE}, first_batch INT, last_batch INT"
)


def incremental_accrual_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Merge new deliveries, including late-arriving sales, into stored totals per account and month.

    New deliveries are batched by year. Their files are logged in ``deliveries`` first and count as applied once
    the batch is merged, so files can arrive out of order and a run can be safely interrupted at any point.
    Files unchanged since the last run are not opened. All batches are accrued in one pass.
    """
    books = Books(spark, data_dir, policy)
    outputs = Outputs(spark, out_dir)
    keys = [*ACCOUNT_PARTITION_KEY, "sale_month"]
    amounts = ["units", "net_revenue", "royalty"]
    table = UpsertTable(
        spark,
        outputs.path("accrual_by_account"),
        _MERGED_COLUMNS,
        keys,
        month_partition_expr(keys[-1]),
    )
    delivery_log = DeliveryLog(books, outputs)
    pending = delivery_log.pending(table.batches())
    run_number = delivery_log.runs()
    if not pending.years:
        return table.read()

    delivery_log.record(
        pending, batch=f"year(received_at) * {_MAX_RUNS}L + {run_number}"
    )
    accrual = books.with_sales(pending.sales).film_accrual
    accrual_with_year = accrual.per_key(
        lambda df: df.selectExpr("*", "year(received_at) AS year")
    )
    subtotals = compute_title_subtotals(
        accrual_with_year, ["year", *ACCOUNT_MONTH_KEY], amounts
    )
    increments = subtotals.groupBy("year", *ACCOUNT_MONTH_KEY).agg(
        *exprs(*sum_columns("accrual_rows", *amounts))
    )
    staged_df = Outputs(spark).write("additions", increments, partition_by=["year"])
    batch_range_aggs = (
        "min(first_batch) AS first_batch",
        "max(last_batch) AS last_batch",
    )
    for year in pending.years:
        batch_df = staged_df.where(f"year = {year}")
        batch_df = batch_df.selectExpr(
            "* EXCEPT (year)", "year AS first_batch", "year AS last_batch"
        )
        table.merge(
            year * _MAX_RUNS + run_number,
            batch_df,
            *sum_columns("accrual_rows", *amounts),
            *batch_range_aggs,
        )
    return table.read()


def close_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    cut: date = PERIOD_START,
    sales_table: str | None = None,
) -> DataFrame:
    """Write ``balances_before_<cut>``: each account's balance from all earlier sales and costs.

    If ``sales_table`` (the output of ``clean_sales``) is given, no feed is needed and only earlier months are read.
    """
    entries = Books(spark, data_dir, policy, sales_table).within(None, cut).entries
    return publish(
        spark, out_dir, f"balances_before_{cut}", ledger.closing_balances(entries)
    )


def continue_period(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    cut: date = PERIOD_START,
    until: date | None = None,
    sales_table: str | None = None,
) -> DataFrame:
    """Roll the ledger forward from the balances stored for ``cut``, without reprocessing earlier sales or costs.

    Publishes the new period as ``ledger_from_<cut>`` together with closing balances for all accounts, including
    inactive ones. ``until`` is the exclusive end date, and the next period can open from the resulting balances.
    Without it, all later entries are included and the balances are written as ``closing_balances``. If
    ``sales_table`` (the output of ``clean_sales``) is given, no feed is needed and only the period's months are read.
    """
    if until and until <= cut:
        raise ValueError(f"a period that starts on {cut} cannot end before {until}")
    entries = Books(spark, data_dir, policy, sales_table).within(cut, until).entries
    with OutputTransaction(spark, out_dir) as txn:
        opening_balances = spark.read.parquet(f"{txn.folder}/balances_before_{cut}")
        period_ledger = txn.write(
            f"ledger_from_{cut}", ledger.continue_ledger(entries, opening_balances)
        )
        balances_name = f"balances_before_{until}" if until else "closing_balances"
        txn.write(
            balances_name, ledger.closing_balances(period_ledger, opening_balances)
        )
    return txn.published(f"ledger_from_{cut}")


def ledger_roll_forward(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    cut: date = PERIOD_START,
    sales_table: str | None = None,
) -> DataFrame:
    """Close the period before ``cut``, then roll the ledger forward from the stored balances."""
    folder = Outputs(spark, out_dir).folder
    close_period(spark, data_dir, folder, policy, cut, sales_table)
    return continue_period(
        spark, data_dir, folder, policy, cut, sales_table=sales_table
    )


def yearly_closes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    sales_table: str | None = None,
) -> DataFrame:
    """Close every year that has sales, and return the union of their ledgers with balances brought forward.

    This backfills period accounting, so ``continue_period`` can reopen any year from its stored balances. Each
    period runs until the next year with sales, and the last is open-ended. The sales in ``sales_table``, which is
    written first if not given, are accrued once. All years are then closed concurrently from the monthly totals,
    since an opening balance is just the sum of the preceding months.
    """
    outputs = Outputs(spark, out_dir)
    if not sales_table:
        clean_sales(spark, data_dir, outputs.folder, policy)
    books = Books(spark, data_dir, policy, sales_table or outputs.path("clean_sales"))
    books.periods = materialize(books.periods)
    accrual = books.film_accrual
    royalties = compute_film_subtotals(accrual, ACCOUNT_MONTH_KEY, ["royalty"])
    monthly_df = materialize(
        ledger.aggregate_monthly_ledger(
            ledger.ledger_entries(royalties, books.costs, accrual.buckets)
        )
    )
    years = {month.year for month in books.monthly_sales.months()} or {
        policy.first_sale_date.year
    }
    cutoffs = [date(year, 1, 1) for year in sorted(years)]

    def close_year(cut: date, until: date | None) -> None:
        prior_df = monthly_df.where(f"ledger_month < {literal(cut)}")
        period_df = monthly_df.where(
            f"ledger_month >= {literal(cut)} AND ledger_month < {literal(until or date.max)}"
        )
        opening_balances = txn.write(
            f"balances_before_{cut}", ledger.closing_balances(prior_df)
        )
        # Rows are already monthly, so the totals, opening balances and running balances can share one shuffle.
        txn.write(
            f"ledger_from_{cut}",
            ledger.continue_ledger(
                period_df.repartition(*ledger.ACCOUNT_KEY), opening_balances
            ),
        )

    with OutputTransaction(spark, outputs.folder) as txn:
        close_actions = (
            partial(close_year, cut, until)
            for cut, until in zip(cutoffs, [*cutoffs[1:], None])
        )
        run_concurrently(
            spark,
            partial(txn.write, "closing_balances", ledger.closing_balances(monthly_df)),
            *close_actions,
        )
    return reduce(
        DataFrame.union, (txn.published(f"ledger_from_{cut}") for cut in cutoffs)
    )


def late_sales_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    close: date = PERIOD_START,
    sales_table: str | None = None,
) -> DataFrame:
    """Write adjustments to previously reported payments for sales delivered on or after ``close``."""
    # A month counts as reported if its first day is before the close date.
    first_open_month = (
        close.replace(day=1) + timedelta(days=31 if close.day > 1 else 0)
    ).replace(day=1)
    closed_books = Books(spark, data_dir, policy, sales_table).within(
        None, first_open_month
    )
    return publish(
        spark,
        out_dir,
        "adjustments",
        revisions.restate_ledger(closed_books.accrual, closed_books.costs, close),
    )


def lost_sales_recovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Reprocess sales dropped for malformed codes, and write the resulting payment adjustments per account.

    A vendor ID, country or currency is repaired if it matches exactly one lookup code, ignoring padding, case
    and leading zeros. ``recovered_sales`` holds the new accrual rows with the original and repaired codes, and
    ``quarantined_sales`` the sales that still fail to accrue. Sales that accrue as delivered are never modified.
    """
    books = Books(spark, data_dir, policy)
    books.periods = materialize(books.periods)
    lost_sales = materialize(
        reconcile_sales(books.conformed, books.lookups, policy).lost.drop(
            "outcome", "sale_month"
        )
    )
    code_lookups = {
        "country_code": books.regions,
        "currency": books.fx_rates,
        "vendor_id": books.catalogue,
    }
    repaired_books = books.with_sales(
        materialize(recovery.repair_codes(lost_sales, **code_lookups))
    )
    with OutputTransaction(spark, out_dir) as txn:
        recovered_sales = txn.write_all(
            recovered_sales=repaired_books.accrual.select(
                *ACCRUAL_DETAIL, *(f"original_{name}" for name in code_lookups)
            ),
            quarantined_sales=reconcile_sales(
                repaired_books.conformed, books.lookups, policy
            ).lost,
        )["recovered_sales"]
        accrual = books.film_accrual
        reported_df = compute_film_subtotals(accrual, ACCOUNT_MONTH_KEY, ["royalty"])
        txn.write(
            "adjustments",
            recovery.compute_recovery_adjustments(
                reported_df, recovered_sales, books.costs, accrual.buckets
            ),
        )
    return txn.published("adjustments")


def fx_rate_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Upsert exchange rates from delivered lookup workbooks into the rate table, and write the result.

    Invalid rows are written to ``quarantined_rates``.
    """
    updates = _import_rate_updates(spark, data_dir, workbook_dir)
    merged_rates = revisions.upsert_rates(Books(spark, data_dir).fx_rates, updates.rows)
    return publish_all(
        spark, out_dir, merged_rates=merged_rates, quarantined_rates=updates.rejects
    )["merged_rates"]


def fx_revision_impact(
    spark: SparkSession,
    data_dir: str,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    workbook_dir: str | None = None,
) -> DataFrame:
    """Return each rights holder's change in monthly royalty if all sales are revalued at the merged FX rates."""
    books = Books(spark, data_dir, policy)
    updates, (sales, lookups) = run_concurrently(
        spark,
        lambda: _import_rate_updates(spark, data_dir, workbook_dir),
        lambda: (books.sales, books.lookups),
    )
    merged_rates = revisions.upsert_rates(books.fx_rates, updates.rows)
    return revisions.revalue_accrual(sales, lookups, merged_rates, policy)


def _import_rate_updates(
    spark: SparkSession, data_dir: str, workbook_dir: str | None
) -> ImportResult:
    files = load_workbook_files(spark, data_dir, workbook_dir)
    return WorkbookDelivery(
        files.where("file_kind = 'lookup'"), [CURRENCY_SHEET]
    ).rate_updates()
