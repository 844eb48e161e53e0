"""City statistics in long format, where a later entry overrides an earlier one."""

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import all_not_null, exprs, finite_or_null
from ledgerlens.functions.names import loose_city
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.market.wide import WideTable, distinct_names, pivot_wide
from ledgerlens.operators.ordering import number_rows
from ledgerlens.sources.storage import materialize

ENTRY_KEY = ("city", "statistic")


def clean_entries(statistics: DataFrame) -> DataFrame:
    """Drop entries with a null city or statistic, and replace NaN and infinite values with null."""
    valid_df = statistics.where(all_not_null(ENTRY_KEY))
    return valid_df.selectExpr(
        *ENTRY_KEY, f"{finite_or_null('stat_value')} AS stat_value", "row_ord"
    )


def get_latest_values(statistics: DataFrame) -> DataFrame:
    """Return the latest entry for each city and statistic, even if its value is null. Supports streaming input."""
    latest_exprs = (
        "max_by(stat_value, row_ord) AS stat_value",
        "max(row_ord) AS row_ord",
    )
    return (
        clean_entries(statistics)
        .groupBy(*ENTRY_KEY)
        .agg(*exprs(*latest_exprs, "count(*) AS n_entries"))
    )


def build_city_table(statistics: DataFrame) -> WideTable:
    """Pivot the latest value of each statistic into a wide table with one row per city."""
    names = distinct_names(clean_entries(statistics), "statistic")
    return pivot_wide(get_latest_values(statistics), "statistic", "stat_value", names)


def statistic_revisions(statistics: DataFrame) -> DataFrame:
    """Return each city and statistic whose value was revised, with the number of changes.

    The number of entries per key is unbounded, so this avoids a window function. Entries are numbered
    with a range-partitioned sort instead, then self-joined on that number to get the previous value.
    """
    entries = clean_entries(statistics)
    summary_df = entries.groupBy(*ENTRY_KEY).agg(
        *exprs(
            "count(*) AS n_entries",
            "min(row_ord) AS cell_id",
            "min_by(stat_value, row_ord) AS first_entry",
            "max_by(stat_value, row_ord) AS last_entry",
            "min(stat_value) < max(stat_value) OR count(stat_value) NOT IN (0, count(*)) AS varies",
        )
    )
    history = lookup_join(
        entries,
        materialize(summary_df.where("varies")),
        ENTRY_KEY,
        spread_by=["row_ord"],
    )
    history = number_rows(history, "step", "cell_id", "row_ord").rows
    previous_df = history.selectExpr(
        "cell_id", "step + 1 AS step", "stat_value AS previous"
    )
    return (
        history.join(previous_df, ["cell_id", "step"])
        .groupBy(*ENTRY_KEY, "n_entries", "first_entry", "last_entry")
        .agg(*exprs("count_if(NOT stat_value <=> previous) AS n_changes"))
        .select(*ENTRY_KEY, "n_entries", "n_changes", "first_entry", "last_entry")
    )


def audit_alignment(
    statistics: DataFrame, measures: DataFrame, revenues: DataFrame
) -> DataFrame:
    """Report cities that lack the data needed for training, with a likely name match for those without statistics."""
    known_cities = (
        clean_entries(statistics).selectExpr("city", "true AS described").distinct()
    )
    flags = (
        known_cities.unionByName(
            measures.selectExpr("city", "true AS has_stores"), allowMissingColumns=True
        )
        .unionByName(
            revenues.selectExpr("city", "true AS has_revenue"), allowMissingColumns=True
        )
        .groupBy("city")
    )
    problem = """CASE WHEN count(has_stores) = 0 THEN 'no_stores'
                      WHEN count(described) = 0 THEN 'no_statistics'
                      WHEN count(has_revenue) = 0 THEN 'no_revenue' END"""
    problems = flags.agg(*exprs(f"{problem} AS problem")).where("problem IS NOT NULL")
    by_normalized_name = known_cities.groupBy(loose_city("city").alias("spelling"))
    suggestions = by_normalized_name.agg(*exprs("min(city) AS likely_city"))
    return (
        problems.withColumn("loose", loose_city("city"))
        .join(
            suggestions, exprs("loose = spelling AND problem = 'no_statistics'"), "left"
        )
        .select("city", "problem", "likely_city")
    )
