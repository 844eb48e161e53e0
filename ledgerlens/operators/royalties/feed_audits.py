"""Data quality checks for partner sales feeds."""

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import month_start, calendar_months_between
from ledgerlens.functions.expressions import all_not_null, exprs, is_in, sum_columns
from ledgerlens.functions.money import tax_class
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.policy import STANDARD_POLICY, RoyaltyPolicy
from ledgerlens.sources.feeds import SALE_FIELDS
from ledgerlens.sources.storage import materialize

_SALE_TIME_AGGS = ("min(sale_ts) AS first_sale_ts", "max(sale_ts) AS last_sale_ts")
# Sales that share this key are expected to have similar prices.
_PRICE_GROUP_KEY = ("feed", "currency", "product_type", "flavor", "sale_year")


def provider_inventory(
    conformed: DataFrame, policy: RoyaltyPolicy = STANDARD_POLICY
) -> DataFrame:
    """List each distinct provider spelling per feed, with its tax class."""
    providers = conformed.groupBy("feed", "provider").agg(
        *exprs("count(*) AS n_sales", *_SALE_TIME_AGGS)
    )
    return providers.selectExpr(
        "feed",
        "provider",
        f"{tax_class(policy)} AS tax_class",
        "* EXCEPT (feed, provider)",
    )


def profile_deliveries(conformed: DataFrame) -> DataFrame:
    """Count the total, incomplete, free, refund and late-arriving rows in each delivery."""
    return conformed.groupBy("feed", "received_at").agg(
        *exprs(
            "count(*) AS n_sales",
            f"count_if(NOT {all_not_null(SALE_FIELDS)}) AS n_incomplete",
            "count_if(royalty_price = 0) AS n_free",
            "count_if(units < 0 OR royalty_price < 0) AS n_refunds",
            f"count_if({calendar_months_between('sale_ts', 'received_at')} >= 2) AS n_late",
            *_SALE_TIME_AGGS,
        )
    )


def find_duplicate_sales(conformed: DataFrame) -> DataFrame:
    """Find duplicate sales within each feed, with the count and time range of their deliveries."""
    sale_counts = conformed.groupBy("feed", *SALE_FIELDS).agg(
        *exprs(
            "count(*) AS n_copies",
            "count(DISTINCT received_at) AS n_deliveries",
            "min(received_at) AS first_received_at",
            "max(received_at) AS last_received_at",
        )
    )
    return sale_counts.where("n_copies > 1")


def compute_report_file_overlap(conformed: DataFrame) -> DataFrame:
    """Count the sales per month in a feed's 'historic' file, its 'current' file, and both.

    Duplicates are matched by count rather than joined: three copies in one file and two in the other overlap by two.
    """
    report_files = ("historic", "current")
    sale_counts = (
        conformed.where(is_in("report_file", report_files))
        .groupBy(*SALE_FIELDS)
        .agg(
            *exprs(
                *(
                    f"count_if(report_file = '{file}') AS {file}_rows"
                    for file in report_files
                )
            )
        )
    )
    overlap_expr = "sum(least(historic_rows, current_rows)) AS shared_rows"
    monthly = sale_counts.groupBy(
        *exprs(f"{month_start('sale_ts')} AS sale_month")
    ).agg(*exprs(*sum_columns("historic_rows", "current_rows"), overlap_expr))
    return monthly.selectExpr(
        "*",
        "historic_rows - shared_rows AS only_historic",
        "current_rows - shared_rows AS only_current",
    )


def find_price_outliers(sales: DataFrame, factor: int = 10) -> DataFrame:
    """Find sales whose absolute royalty price is more than ``factor`` times above or below their group's median."""
    priced = sales.where(
        all_not_null(["royalty_price", "currency", "product_type", "flavor"])
    ).selectExpr("*", "year(sale_ts) AS sale_year", "abs(royalty_price) AS price")
    is_outlier = f"price > {factor} * median_price OR {factor} * price < median_price"
    medians = exact_quantiles(priced, _PRICE_GROUP_KEY, "price", {"median_price": 50})
    medians = materialize(medians.withColumnRenamed("n_rows", "n_peers"))
    return lookup_join(
        priced, medians, _PRICE_GROUP_KEY, where=is_outlier, spread_by=["sale_ts"]
    ).select(
        "feed",
        "vendor_id",
        "sale_ts",
        "currency",
        "product_type",
        "flavor",
        "royalty_price",
        "median_price",
        "n_peers",
    )
