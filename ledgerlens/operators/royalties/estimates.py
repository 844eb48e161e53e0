"""Sales metrics computed from mergeable sketches and aggregates, which are far smaller than the raw data."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import (
    all_not_null,
    exprs,
    over_clause,
    literal,
    sum_columns,
)
from ledgerlens.operators.quantiles import exact_quantiles

# 2^14 registers give a standard error of 0.8%.
_FILM_SKETCH_BITS = 14
_QUANTILE_GROUP = ("region", "provider", "sale_year")
_PERCENTS = {"p10": 10, "p50": 50, "p90": 90, "p99": 99}
# A frequent-items sketch of this size has a maximum error of 3.5 / 4096 of its input row count.
_MAX_TRACKED_IDS = 3000
_ID_SHARDS = 32


def build_film_sketches(sales: DataFrame) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of the films sold, per country and month."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(vendor_id), {_FILM_SKETCH_BITS}) AS films"
    valid_sales = sales.where(all_not_null(["vendor_id", "country_code"]))
    return valid_sales.groupBy("country_code", "sale_month").agg(
        *exprs("count(*) AS n_sales", sketch_expr)
    )


def estimate_active_films(sketches: DataFrame, start_date: date) -> DataFrame:
    """Estimate distinct films per country by month, by year and overall, using only the monthly sketches.

    ``start_date`` is the ``period_start`` reported for the overall grain.
    """
    periods_expr = f"""stack(3, 'month', sale_month,
                           'year', trunc(sale_month, 'YEAR'),
                           'all', {literal(start_date)}) AS (grain, period_start)"""
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("country_code", "grain", "period_start")
        .agg(
            *exprs(
                *sum_columns("n_sales"),
                "hll_sketch_estimate(hll_union_agg(films)) AS approx_films",
            )
        )
    )


def compute_revenue_quantiles(accrual: DataFrame) -> DataFrame:
    """Compute exact quantiles of net revenue per sale by region, provider and year, without interpolation.

    Sale amounts have low cardinality, so exact value counts are as cheap as a sketch, which would round them.
    """
    sales = accrual.where("net_revenue IS NOT NULL").selectExpr(
        "*", "year(sale_month) AS sale_year"
    )
    quantiles = exact_quantiles(sales, _QUANTILE_GROUP, "net_revenue", _PERCENTS)
    return quantiles.withColumnRenamed("n_rows", "accrual_rows")


def estimate_frequent_films(sales: DataFrame, top_k: int = 20) -> DataFrame:
    """Estimate the ``top_k`` most frequent vendor IDs per feed, with count error within 0.1% of the feed's sales.

    IDs are hashed into shards, each with its own sketch. A sketch returns no items when no count exceeds its
    error bound. That shard's IDs are then indistinguishable, so it falls back to its minimum ID with a count of 1.
    """
    num_shards = max(_ID_SHARDS, top_k)
    shard_summaries = (
        sales.where("vendor_id IS NOT NULL")
        .groupBy("feed", *exprs(f"pmod(xxhash64(vendor_id), {num_shards}) AS shard"))
        .agg(
            *exprs(
                "count(*) AS shard_sales",
                f"approx_top_k(vendor_id, {top_k}, {max(_MAX_TRACKED_IDS, top_k)}) AS leaders",
                "array(named_struct('item', min(vendor_id), 'count', 1L)) AS filler",
            )
        )
    )
    with_feed_totals = shard_summaries.selectExpr(
        "*", "sum(shard_sales) OVER (PARTITION BY feed) AS feed_sales"
    )
    candidates = with_feed_totals.selectExpr(
        "feed",
        "inline(IF(size(leaders) > 0, leaders, filler)) AS (vendor_id, approx_sales)",
        "feed_sales",
    )
    rank_expr = (
        f"row_number() {over_clause(['feed'], 'approx_sales DESC, vendor_id')} AS place"
    )
    return candidates.selectExpr("feed", rank_expr, "* EXCEPT (feed)").where(
        f"place <= {top_k}"
    )
