"""The feed-to-ledger pipeline shared by all royalty jobs."""

from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import require_month_start
from ledgerlens.functions.expressions import literal
from ledgerlens.operators.buckets import BucketedTable, KeyGroups
from ledgerlens.operators.royalties.accrual import Lookups, accrue
from ledgerlens.operators.royalties.contracts import contract_periods
from ledgerlens.operators.royalties.ledger import ledger_entries, recoupment_ledger
from ledgerlens.operators.royalties.sales import (
    clean_sales,
    filter_sales_by_date,
    union_feeds,
)
from ledgerlens.operators.sizing import fits_broadcast
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources import schemas
from ledgerlens.sources.feeds import get_feed
from ledgerlens.sources.monthly_sales import MonthlySales
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import TableReader

LOOKUP_TABLES = (
    schemas.COUNTRY_REGIONS,
    schemas.TITLE_CONTRACTS,
    schemas.TAX_REGIMES,
    schemas.FX_RATES,
)


class Books:
    """Lazily built DataFrames over a directory of input tables. Tables are opened on demand.

    If ``sales_table`` is set, cleaned sales are read from that monthly table and the feed tables are not required.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        policy: RoyaltyPolicy = STANDARD_POLICY,
        sales_table: str | None = None,
    ):
        self.tables = TableReader(spark, data_dir)
        self.policy = policy
        self.feeds = [get_feed(name) for name in policy.feeds]
        self.monthly_sales = MonthlySales(spark, sales_table) if sales_table else None
        self._feed_tables = (
            set() if sales_table else {feed.schema for feed in self.feeds}
        )
        self._by_film: BucketedTable | None = None

    def with_sales(self, conformed: DataFrame | BucketedTable) -> "Books":
        """Return a copy that uses the given conformed sales, so the feed tables are not required."""
        books = self._without_sales()
        if isinstance(conformed, BucketedTable):
            books._by_film, conformed = conformed, conformed.rows
        books.conformed = conformed
        return books

    def where(self, condition: str) -> "Books":
        """Return a copy with filtered sales. This filter is pushed down to the scans; one on the accrual may not be."""
        return self.with_sales(self.conformed.where(condition))

    def within(self, start: date | None, end: date | None) -> "Books":
        """Return a copy with cleaned sales and costs limited to the whole months in ``[start, end)``."""
        books = self._without_sales()
        for operator, bound in {">=": start, "<": end}.items():
            if bound:
                books.costs = books.costs.where(
                    f"cost_date {operator} {literal(require_month_start(bound))}"
                )
        books.sales = self._sales_within(start, end)
        return books

    def _without_sales(self) -> "Books":
        """Return a copy that shares the opened tables and any cached or overridden inputs other than sales."""
        books = Books(self.tables.spark, self.tables.folder, self.policy)
        books.tables, books._feed_tables = self.tables, set()
        for name in {"periods", "costs", "fx_rates"} & vars(self).keys():
            setattr(books, name, getattr(self, name))
        return books

    @property
    def catalogue(self) -> DataFrame:
        return self.tables.read(schemas.TITLE_CONTRACTS)

    @cached_property
    def costs(self) -> DataFrame:
        return self.tables.read(schemas.RECOUPABLE_COSTS)

    @property
    def regions(self) -> DataFrame:
        return self.tables.read(schemas.COUNTRY_REGIONS)

    @cached_property
    def fx_rates(self) -> DataFrame:
        return self.tables.read(schemas.FX_RATES)

    @cached_property
    def periods(self) -> DataFrame:
        return contract_periods(self.catalogue)

    @cached_property
    def lookups(self) -> Lookups:
        self.tables.open(*LOOKUP_TABLES)
        return Lookups(
            self.regions,
            self.periods,
            self.tables.read(schemas.TAX_REGIMES),
            self.fx_rates,
        )

    @cached_property
    def conformed(self) -> DataFrame:
        return self.feed_rows("received_at")

    def feed_rows(self, *extra_columns: str) -> DataFrame:
        """Return all feed rows in the conformed schema, followed by ``extra_columns``."""
        self.tables.open(*self._feed_tables)
        return union_feeds(
            ((feed, self.tables.read(feed.schema)) for feed in self.feeds),
            extra_columns,
        )

    @cached_property
    def sales(self) -> DataFrame:
        return (
            self._sales_within(None, None)
            if self.monthly_sales
            else clean_sales(self.conformed, self.policy)
        )

    def _sales_within(self, start: date | None, end: date | None) -> DataFrame:
        if not self.monthly_sales:
            return filter_sales_by_date(self.sales, start, end)
        start = max(start or date.min, self.policy.first_sale_date)
        return filter_sales_by_date(
            self.monthly_sales.read(self.policy.feeds, start), start, end
        )

    @cached_property
    def accrual(self) -> DataFrame:
        self.tables.open(*self._feed_tables, *LOOKUP_TABLES)
        if staged := self._by_film:
            bucketed_sales, hot_sales = (
                clean_sales(df, self.policy) for df in (staged.bucketed, staged.hot)
            )
            return self._accrual_by_film(
                replace(staged, bucketed=bucketed_sales, hot=hot_sales)
            ).rows
        return accrue(self.sales, self.lookups, self.policy)

    @cached_property
    def film_accrual(self) -> KeyGroups:
        """The accrual, prepared for aggregation. If the contract join needs a shuffle, the aggregation reuses it."""
        self.tables.open(*self._feed_tables, *LOOKUP_TABLES)
        if self._by_film or fits_broadcast(self.periods):
            return KeyGroups("vendor_id", self.accrual)
        return self._accrual_by_film(BucketedTable.shuffled(self.sales, "vendor_id"))

    def _accrual_by_film(self, sales: BucketedTable) -> KeyGroups:
        """Accrue sales with a bucketed contract join. Hot keys join separately, as their contracts can usually be broadcast."""
        hot_lookups = replace(
            self.lookups, periods=materialize(self.periods.where(sales.is_hot))
        )
        bucketed_accrual = accrue(
            sales.bucketed, self.lookups, self.policy, sales.buckets
        )
        return KeyGroups(
            sales.key,
            accrue(sales.hot, hot_lookups, self.policy),
            bucketed_accrual,
            sales.buckets,
        )

    @cached_property
    def entries(self) -> DataFrame:
        self.tables.open(*self._feed_tables, *LOOKUP_TABLES, schemas.RECOUPABLE_COSTS)
        return ledger_entries(self.accrual, self.costs)

    @cached_property
    def ledger(self) -> DataFrame:
        return recoupment_ledger(self.entries)
