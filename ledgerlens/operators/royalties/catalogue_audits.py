"""Data quality checks on the catalogue's internal consistency and its agreement with sales and costs."""

from functools import reduce

from pyspark.sql import DataFrame

from ledgerlens.functions.dates import calendar_months_between
from ledgerlens.functions.expressions import (
    all_not_null,
    exprs,
    cumulative_over_clause,
    sum_columns,
    sum_columns_or_zero,
)
from ledgerlens.functions.names import normalize_code
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.royalties.accrual import with_region
from ledgerlens.operators.royalties.contracts import (
    RIGHT_KEY,
    compute_contract_bounds,
    contract_periods,
    compute_coverage_intervals,
)
from ledgerlens.operators.royalties.ledger import ACCOUNT_KEY, build_cost_entries
from ledgerlens.operators.sizing import shuffle_partitions
from ledgerlens.sources.storage import materialize

_SALES_PER_CHUNK = 10_000
_N_MONTHS = f"{calendar_months_between('first_month', 'last_month')} + 1"


def count_sales_by_film(sales: DataFrame) -> DataFrame:
    """Return ``n_sales`` per ``vendor_id``, the only sales data that the next two checks need."""
    return sales.groupBy("vendor_id").agg(*exprs("count(*) AS n_sales"))


def sales_without_metadata(sale_counts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the vendor ID of each sale that has no match in the catalogue.

    ``sale_counts`` comes from :func:`count_sales_by_film`. Counts are exploded in chunks to distribute a
    high-volume unmatched ID across tasks.
    """
    catalogue_ids = catalogue.selectExpr("vendor_id AS listed_id").distinct()
    return (
        sale_counts.join(catalogue_ids, exprs("vendor_id <=> listed_id"), "left_anti")
        .selectExpr(
            "vendor_id",
            f"explode(sequence(n_sales, 1, -{_SALES_PER_CHUNK})) AS remaining",
        )
        .repartition(
            shuffle_partitions(sale_counts.sparkSession), "vendor_id", "remaining"
        )
        .selectExpr(
            f"explode(array_repeat(vendor_id, int(least(remaining, {_SALES_PER_CHUNK})))) AS vendor_id"
        )
    )


def titles_without_sales(catalogue: DataFrame, sale_counts: DataFrame) -> DataFrame:
    """Return the vendor ID of each catalogue row with no sales, using a null-safe anti join.

    ``sale_counts`` comes from :func:`count_sales_by_film`.
    """
    unsold = lookup_join(
        catalogue,
        sale_counts,
        ["vendor_id"],
        "left_anti",
        nulls_match=True,
        spread_by=["start_date"],
    )
    return unsold.select("vendor_id")


def find_missing_vendor_ids(sales: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per vendor ID missing from the catalogue, with a suggested match if one exists.

    A suggestion is a catalogue ID that differs only in padding, case or leading zeros.
    """
    sales_summary = sales.groupBy("vendor_id").agg(
        *exprs(
            "count(*) AS n_sales",
            "min(sale_ts) AS first_sale_ts",
            "max(sale_ts) AS last_sale_ts",
        )
    )
    catalogue_ids = catalogue.selectExpr("vendor_id AS listed_id").distinct()
    suggestions = catalogue_ids.groupBy(
        *exprs(f"{normalize_code('listed_id')} AS loose_id")
    ).agg(*exprs("min(listed_id) AS likely_vendor_id"))
    return (
        sales_summary.join(catalogue_ids, exprs("vendor_id <=> listed_id"), "left_anti")
        .join(suggestions, exprs(f"{normalize_code('vendor_id')} = loose_id"), "left")
        .drop("loose_id")
    )


def find_sales_outside_contract(
    sales: DataFrame, regions: DataFrame, periods: DataFrame
) -> DataFrame:
    """Summarize sales of licensed films in a region or month that no contract covers, with the reason."""
    monthly_sales = (
        with_region(sales, regions.distinct())
        .groupBy(*RIGHT_KEY, "sale_month")
        .agg(*exprs("count(*) AS n_sales", *sum_columns("units")))
    )
    # Coverage intervals do not overlap, so each collected list is bounded by the number of calendar months.
    coverage = (
        compute_coverage_intervals(contracts=periods)
        .where("contracts > 0")
        .groupBy(*RIGHT_KEY)
        .agg(*exprs("collect_list(struct(first_month, last_month)) AS stretches"))
    )
    reason_expr = """
        CASE WHEN stretches IS NULL THEN 'unlicensed_region'
             WHEN sale_month < array_min(stretches.first_month) THEN 'before_start'
             WHEN sale_month > array_max(stretches.last_month) THEN 'after_end'
             WHEN NOT exists(stretches, s -> s.first_month <= sale_month AND sale_month <= s.last_month)
             THEN 'in_gap' END"""
    uncovered_sales = (
        monthly_sales.join(coverage, list(RIGHT_KEY), "left")
        .selectExpr(
            *RIGHT_KEY, "sale_month", f"{reason_expr} AS reason", "n_sales", "units"
        )
        .where("reason IS NOT NULL")
    )
    return uncovered_sales.join(periods.select("vendor_id").distinct(), "vendor_id")


def find_contract_overlaps(periods: DataFrame) -> DataFrame:
    """Find maximal ranges of consecutive months in which multiple contracts cover the same film and region."""
    periods = materialize(periods)
    intervals = compute_coverage_intervals(contracts=periods).selectExpr(
        "*",
        f"count_if(contracts < 2) {cumulative_over_clause(RIGHT_KEY, 'first_month')} AS run",
    )
    overlaps = (
        intervals.where("contracts >= 2")
        .groupBy(*RIGHT_KEY, "run")
        .agg(
            *exprs(
                "min(first_month) AS first_month",
                "max(last_month) AS last_month",
                "max(contracts) AS max_contracts",
            )
        )
        .selectExpr(
            *RIGHT_KEY,
            "first_month",
            "last_month",
            f"{_N_MONTHS} AS n_months",
            "max_contracts",
        )
    )
    contracts = periods.selectExpr(
        *RIGHT_KEY, "rights_holder", "first_month AS held_from", "last_month AS held_to"
    )
    overlap_condition = "held_from <= last_month AND held_to >= first_month"
    return (
        lookup_join(
            contracts,
            overlaps,
            RIGHT_KEY,
            where=overlap_condition,
            spread_by=["rights_holder", "held_from"],
        )
        .groupBy(*overlaps.columns)
        .agg(*exprs("count(DISTINCT rights_holder) AS n_holders"))
    )


def find_contract_gaps(catalogue: DataFrame) -> DataFrame:
    """Find gaps between the licence periods of each film and region.

    ``bridged_months`` counts gap months that still accrue because the licence was renewed on identical terms.
    """
    licences = compute_contract_bounds(catalogue).where("first_month IS NOT NULL")
    intervals = compute_coverage_intervals(
        licences=licences, contracts=contract_periods(catalogue)
    )
    # Contract boundaries are also licence boundaries, so each gap is one interval, bridged fully or not at all.
    return intervals.where("licences = 0 AND last_month IS NOT NULL").selectExpr(
        *RIGHT_KEY,
        "first_month",
        "last_month",
        f"{_N_MONTHS} AS n_months",
        f"IF(contracts > 0, {_N_MONTHS}, 0) AS bridged_months",
    )


def find_costs_without_contract(costs: DataFrame, periods: DataFrame) -> DataFrame:
    """Find accounts with costs but no contract to recoup them, classified by their closest partial match."""
    accounts = (
        build_cost_entries(costs)
        .groupBy(*ACCOUNT_KEY)
        .agg(*exprs("count(*) AS n_costs", *sum_columns_or_zero("recoupable")))
    )
    unmatched = accounts.join(
        periods.selectExpr(*ACCOUNT_KEY, "true AS fed").distinct(),
        list(ACCOUNT_KEY),
        "left",
    )
    unmatched = unmatched.where("fed IS NULL")
    for flag, join_keys in {
        "title_known": ["title"],
        "holder_known": ["title", "rights_holder"],
    }.items():
        contract_keys = periods.selectExpr(*join_keys, f"true AS {flag}").distinct()
        unmatched = unmatched.join(contract_keys, join_keys, "left")
    reason_expr = """CASE WHEN holder_known THEN 'other_region'
                     WHEN title_known THEN 'other_holder'
                     ELSE 'unknown_title' END"""
    return unmatched.selectExpr(
        *ACCOUNT_KEY, f"{reason_expr} AS reason", "n_costs", "recoupable"
    )


def resolve_title_identities(*tables: DataFrame) -> DataFrame:
    """Assign each title to its connected component in the graph of titles and vendor IDs from ``tables``."""
    edge_cols = ["vendor_id", "title"]
    edges = reduce(
        DataFrame.union, (table.select(*edge_cols) for table in tables)
    ).where(all_not_null(edge_cols))
    edges = materialize(edges.distinct())
    # Represent each title by its minimum vendor ID, which gives a much smaller graph of IDs only.
    titles = edges.groupBy("title").agg(*exprs("min(vendor_id) AS node"))
    id_edges = lookup_join(edges, titles, ["title"], spread_by=["vendor_id"])
    components = connected_components(id_edges, "vendor_id", "node")

    ids = edges.selectExpr("vendor_id AS node").distinct()
    members = materialize(titles.unionByName(ids, allowMissingColumns=True))
    members = lookup_join(members, components, ["node"], "left", spread_by=["title"])
    members = materialize(
        members.selectExpr("title", "coalesce(root, node) AS group_vendor_id")
    )
    component_sizes = members.groupBy("group_vendor_id").agg(
        *exprs("count_if(title IS NULL) AS n_vendor_ids", "count(title) AS n_titles")
    )
    return lookup_join(
        members.where("title IS NOT NULL"),
        component_sizes,
        ["group_vendor_id"],
        spread_by=["title"],
    )
