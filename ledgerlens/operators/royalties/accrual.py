"""Join sales to contracts and rates, and compute their amounts in USD.

Accrual uses exact-match inner joins. An unmatched sale accrues nothing, and a sale with multiple matches,
such as a film with two rights holders, accrues in full for each. ``reconciliation`` reports both cases.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import is_in
from ledgerlens.functions.money import by_tax_class, apply_rate, usd_amount
from ledgerlens.operators.joins import bucket_join, lookup_join
from ledgerlens.operators.royalties.contracts import RIGHT_KEY
from ledgerlens.operators.sizing import MEGABYTE
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy

AMOUNTS = ("customer_gross", "net_revenue", "tax", "after_tax", "fee", "royalty")
ACCRUAL_DETAIL = (
    "feed",
    "vendor_id",
    "sale_ts",
    "sale_month",
    "country_code",
    "region",
    "provider",
    "product_type",
    "flavor",
    "currency",
    "title",
    "rights_holder",
    "regime",
    "commission",
    "units",
    "exchange_rate",
    *AMOUNTS,
)

# The region, tax rate and exchange rate tables do not grow with sales volume. Broadcast them up to this
# size even when automatic broadcast joins are disabled.
_SHEET_BROADCAST_BYTES = 8 * MEGABYTE
_IN_FORCE = "sale_month BETWEEN first_month AND last_month"


@dataclass(frozen=True)
class Lookups:
    """Lookup tables joined to sales. ``periods`` comes from ``contracts.contract_periods``."""

    regions: DataFrame
    periods: DataFrame
    regimes: DataFrame
    fx_rates: DataFrame


def accrue(
    sales: DataFrame,
    lookups: Lookups,
    policy: RoyaltyPolicy = STANDARD_POLICY,
    film_buckets: int | None = None,
) -> DataFrame:
    """Return one row per cleaned sale and active contract, with all sale columns and the six ``AMOUNTS``.

    If sales are bucketed by vendor ID, pass the bucket count as ``film_buckets``.
    """
    return compute_sale_amounts(
        with_fx(join_terms(sales, lookups, film_buckets), lookups.fx_rates),
        regime_tax_rate(policy),
    )


def accrue_at_contract_rates(
    sales: DataFrame,
    regions: DataFrame,
    periods: DataFrame,
    fx_rates: DataFrame,
    policy: RoyaltyPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Like :func:`accrue`, but use each contract's own tax rates, so no tax regime lookup is needed."""
    enriched_sales = with_fx(
        with_contract(with_region(sales, regions), periods), fx_rates
    )
    return compute_sale_amounts(enriched_sales, contract_tax_rate(policy))


def join_terms(
    sales: DataFrame, lookups: Lookups, film_buckets: int | None = None
) -> DataFrame:
    """Enrich sales with region, contract and tax rates. Exchange rates are joined separately."""
    regional_sales = with_region(sales, lookups.regions)
    return with_tax_rates(
        with_contract(regional_sales, lookups.periods, film_buckets=film_buckets),
        lookups.regimes,
    )


def with_region(sales: DataFrame, regions: DataFrame, how: str = "inner") -> DataFrame:
    return join_lookup_sheet(
        sales, regions.where("region IS NOT NULL"), ["country_code"], how
    )


def with_contract(
    sales: DataFrame,
    periods: DataFrame,
    how: str = "inner",
    film_buckets: int | None = None,
) -> DataFrame:
    """Join each sale to the contracts active for its film, region and month.

    This join is salted at scale because the catalogue keeps growing and the key is skewed: one film can
    account for a third of all sales. A range predicate avoids exploding contracts to one row per month.
    """
    if film_buckets:
        return bucket_join(sales, periods, RIGHT_KEY, film_buckets, _IN_FORCE, how)
    return lookup_join(
        sales,
        periods,
        RIGHT_KEY,
        how,
        where=_IN_FORCE,
        spread_by=["sale_month"],
        sized=True,
    )


def with_tax_rates(
    sales: DataFrame, regimes: DataFrame, how: str = "inner"
) -> DataFrame:
    sales_with_year = sales.selectExpr("*", "year(sale_month) AS tax_year")
    return join_lookup_sheet(sales_with_year, regimes, ["regime", "tax_year"], how)


def with_fx(sales: DataFrame, fx_rates: DataFrame, how: str = "inner") -> DataFrame:
    """Join the exchange rate for the first day of the sale month. Earlier rates are not forward-filled."""
    monthly_rates = fx_rates.withColumnRenamed("rate_month", "sale_month")
    return join_lookup_sheet(sales, monthly_rates, ["currency", "sale_month"], how)


def join_lookup_sheet(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join a region or rate lookup table, broadcasting it if it is small enough."""
    return lookup_join(
        df, lookup, join_keys, how, where=where, broadcast_limit=_SHEET_BROADCAST_BYTES
    )


def regime_tax_rate(policy: RoyaltyPolicy) -> str:
    """Return SQL for the regime's tax rate by provider. Unlisted providers have no rate and yield no royalty."""
    return by_tax_class(policy, "domestic_rate", "offshore_rate")


def contract_tax_rate(policy: RoyaltyPolicy) -> str:
    return (
        f"IF({is_in('provider', policy.now_tax_providers)}, now_tax, tax_withholding)"
    )


def compute_sale_amounts(enriched_sales: DataFrame, tax_rate: str) -> DataFrame:
    """Convert revenue to USD and split it into tax, the distributor's fee and the rights holder's royalty."""
    return (
        enriched_sales.selectExpr(
            "*",
            f"{usd_amount('customer_price', 'units', 'exchange_rate')} AS customer_gross",
            f"{usd_amount('royalty_price', 'units', 'exchange_rate')} AS net_revenue",
        )
        .selectExpr("*", f"{apply_rate('net_revenue', tax_rate)} AS tax")
        .selectExpr("*", "net_revenue - tax AS after_tax")
        .selectExpr("*", f"{apply_rate('after_tax', 'commission')} AS fee")
        .selectExpr("*", "after_tax - fee AS royalty")
    )
