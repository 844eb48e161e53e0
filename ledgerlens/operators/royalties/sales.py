"""Conform and clean partner feeds into the single sales table used by downstream jobs."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import start_of_day_literal, month_start
from ledgerlens.functions.expressions import literal, recode
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.session import run_concurrently
from ledgerlens.sources.csv_files import read_csv_table
from ledgerlens.sources.feeds import SALE_FIELDS, Feed, FeedLocation, get_feed


def conform_feed(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Select the feed name and the ten standard sale fields, followed by the columns in ``keep``."""
    field_exprs = (f"{_sale_field_expr(feed, name)} AS {name}" for name in SALE_FIELDS)
    return df.selectExpr(f"{literal(feed.name)} AS feed", *field_exprs, *keep)


def union_feeds(
    feeds: Iterable[tuple[Feed, DataFrame]], keep: Sequence[str] = ("received_at",)
) -> DataFrame:
    """Conform and union all feeds. Duplicate rows are kept because they can be separate sales."""
    return reduce(
        DataFrame.unionByName, (conform_feed(df, feed, keep) for feed, df in feeds)
    )


def read_csv_feeds(
    spark: SparkSession, deliveries: Sequence[FeedLocation], *keep: str
) -> DataFrame:
    """Read CSV deliveries using their source headers and return the conformed sales."""
    feeds = [get_feed(feed_name) for feed_name, _ in deliveries]
    readers = (
        partial(read_csv_table, spark, folder, feed.schema)
        for feed, (_, folder) in zip(feeds, deliveries)
    )
    return union_feeds(zip(feeds, run_concurrently(spark, *readers)), keep)


def drop_zero_amounts(df: DataFrame, amount_column: str) -> DataFrame:
    """Drop rows whose amount is exactly zero, keeping refunds and null amounts."""
    return df.where(f"{amount_column} IS NULL OR {amount_column} != 0")


def filter_sales_by_date(
    sales: DataFrame, start: date | None, end: date | None = None
) -> DataFrame:
    """Filter sales to the range from ``start`` (inclusive) to ``end`` (exclusive).

    Timestamp predicates allow row group skipping. ``sale_month``, if present, is also filtered for partition pruning.
    """
    conditions = []
    if start:
        conditions.append(
            (
                f"sale_ts >= {start_of_day_literal(start)}",
                f"sale_month >= {literal(start.replace(day=1))}",
            )
        )
    if end:
        conditions.append(
            (f"sale_ts < {start_of_day_literal(end)}", f"sale_month < {literal(end)}")
        )
    for time_filter, month_filter in conditions:
        sales = sales.where(
            f"{time_filter} AND {month_filter}"
            if "sale_month" in sales.columns
            else time_filter
        )
    return sales


def clean_sales(
    conformed: DataFrame, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """Drop sales that are free, undated or before the policy's first sale date, and add ``sale_month``."""
    recent_sales = filter_sales_by_date(conformed, policy.first_sale_date)
    return drop_zero_amounts(recent_sales, "royalty_price").selectExpr(
        "*", f"{month_start('sale_ts')} AS sale_month"
    )


def _sale_field_expr(feed: Feed, name: str) -> str:
    if name in feed.constants:
        return literal(feed.constants[name])
    column = feed.renamed.get(name, name)
    return recode(column, feed.codes[name]) if name in feed.codes else column
