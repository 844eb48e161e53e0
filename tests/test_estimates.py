"""Compare sketch-based estimates with exact results on inputs that exceed the sketches' capacity."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np

from ledgerlens.definitions import build_definition_sql
from ledgerlens.operators.royalties import estimates
from ledgerlens.plans import analysis
from tests.comparison import run_sql


def assert_film_counts(actual, sales):
    vendor_ids_by_period = defaultdict(list)
    for vendor_id, country, month in sales:
        if vendor_id is not None and country is not None:
            for period in [
                ("month", month),
                ("year", month.replace(month=1)),
                ("all", date(2013, 1, 1)),
            ]:
                vendor_ids_by_period[country, *period].append(vendor_id)
    assert sorted(row[:4] for row in actual) == sorted(
        (*key, len(ids)) for key, ids in vendor_ids_by_period.items()
    )
    for row in actual:
        exact_count = len(set(vendor_ids_by_period[row[:3]]))
        assert abs(row.approx_films - exact_count) <= 0.05 * exact_count


def assert_heavy_hitters(actual, vendor_ids):
    counts = Counter(vendor_ids)
    tolerance = 0.001 * len(vendor_ids)
    reported = {row.vendor_id: row.approx_sales for row in sorted(actual)}
    assert [row.place for row in sorted(actual)] == list(
        range(1, min(20, len(counts)) + 1)
    )
    assert list(reported) == sorted(
        reported, key=lambda vendor_id: (-reported[vendor_id], vendor_id)
    )
    assert len(reported) == len(actual) and {row.feed_sales for row in actual} == {
        len(vendor_ids)
    }
    assert all(
        counts[vendor_id] and abs(counts[vendor_id] - reported[vendor_id]) <= tolerance
        for vendor_id in reported
    )
    max_unreported_count = max(
        (count for vendor_id, count in counts.items() if vendor_id not in reported),
        default=0,
    )
    assert max_unreported_count <= min(map(counts.get, reported)) + tolerance


def test_active_films_on_dirty_sales(spark, rough_dir):
    sales = run_sql(build_definition_sql("clean_sales"), rough_dir).select(
        ["vendor_id", "country_code", "sale_month"]
    )
    actual = analysis.approx_active_films(spark, rough_dir).collect()
    assert_film_counts(actual, map(dict.values, sales.to_pylist()))


def test_active_films_with_high_cardinality_and_overlap_across_months(spark):
    sales_df = spark.range(120_000).selectExpr(
        "IF(id = 0, '', string(id % 70001)) AS vendor_id",
        "IF(id = 0, 'MX', 'BR') AS country_code",
        "add_months(DATE '2015-11-01', int(id % 3)) AS sale_month",
    )
    actual_df = estimates.estimate_active_films(
        estimates.build_film_sketches(sales_df), date(2013, 1, 1)
    )
    assert_film_counts(actual_df.collect(), sales_df.collect())


def test_quantiles_are_group_values_within_rank_tolerance(spark, larger_sample_dir):
    groups = defaultdict(list)
    for row in run_sql(
        build_definition_sql("royalty_accrual"), larger_sample_dir
    ).to_pylist():
        if row["net_revenue"] is not None:
            groups[row["region"], row["provider"], row["sale_month"].year].append(
                row["net_revenue"]
            )
    actual = analysis.approx_revenue_quantiles(spark, larger_sample_dir).collect()
    assert {row[:3]: row.accrual_rows for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        values = np.array(groups[row[:3]])
        for probability, estimate in zip([0.1, 0.5, 0.9, 0.99], row[4:]):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= probability
                <= (values <= estimate).mean() + 0.005
            )


def test_quantiles_preserve_decimal_precision_of_large_amounts(spark):
    large = Decimal("123456789012345678.123457")
    small = Decimal("0.000001")
    rows = [
        ("Brazil", None, date(2016, 1, 1), amount) for amount in (-large, small, large)
    ]
    schema = (
        "region STRING, provider STRING, sale_month DATE, net_revenue DECIMAL(38,6)"
    )
    actual_df = estimates.compute_revenue_quantiles(spark.createDataFrame(rows, schema))
    assert actual_df.collect() == [
        ("Brazil", None, 2016, 3, -large, small, large, large)
    ]


def test_quantiles_order_amounts_that_differ_only_in_their_last_digits(spark):
    amounts = [Decimal(10**12) + Decimal(step) / 10**6 for step in range(50)]
    schema = (
        "region STRING, provider STRING, sale_month DATE, net_revenue DECIMAL(38,6)"
    )
    sales_df = spark.createDataFrame(
        [("Brazil", "GVT", date(2016, 1, 1), amount) for amount in amounts], schema
    )
    assert estimates.compute_revenue_quantiles(sales_df).first()[3:] == (
        50,
        *(amounts[i] for i in (4, 24, 44, 49)),
    )


def test_heavy_hitters_on_dirty_sales(spark, rough_dir):
    sales_pdf = (
        run_sql(build_definition_sql("clean_sales"), rough_dir)
        .to_pandas()
        .dropna(subset="vendor_id")
    )
    actual = analysis.approx_heavy_films(spark, rough_dir).collect()
    for feed, feed_pdf in sales_pdf.groupby("feed"):
        assert_heavy_hitters(
            [row for row in actual if row.feed == feed], list(feed_pdf.vendor_id)
        )


def test_heavy_hitters_return_full_top_k_when_few_films_are_frequent(spark):
    vendor_id_expr = "CASE WHEN id % 3 = 0 THEN 'hit' WHEN id % 500 = 1 THEN '' ELSE string(id) END AS vendor_id"
    sales_df = spark.range(400_000).selectExpr("'apple' AS feed", vendor_id_expr)
    assert_heavy_hitters(
        estimates.estimate_frequent_films(sales_df).collect(),
        sales_df.toArrow()["vendor_id"].to_pylist(),
    )
