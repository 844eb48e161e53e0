"""Pearson correlations over pairwise-complete observations (cities where both values are non-null).

Correlations are computed from central moments, which are numerically stable for values far from zero
and can be merged across any partitioning of the cities. Constant variables are detected by comparing
min and max, because floating-point error can leave their variance slightly above zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from ledgerlens.functions.expressions import collection_literal, exprs
from ledgerlens.operators.market.wide import pivot_wide
from ledgerlens.operators.ordering import number_rows

PAIR_KEY = ("statistic", "measure")
MOMENT_COLUMNS = (
    "n_cities BIGINT, mean_x DOUBLE, mean_y DOUBLE, sxx DOUBLE, syy DOUBLE, sxy DOUBLE, "
    "low_x DOUBLE, low_y DOUBLE, high_x DOUBLE, high_y DOUBLE"
)

PEARSON = "IF(low_x < high_x AND low_y < high_y, try_divide(sxy, sqrt(sxx) * sqrt(syy)), NULL)"


def compute_pair_moments(
    statistics: DataFrame, measures: DataFrame, *extra_keys: str
) -> DataFrame:
    """Compute moments per statistic and measure.

    Cities without stores produce a row with a null measure. That row has no observations, but keeps
    the statistic in the output even if none of its cities has stores.
    """
    pairs = statistics.join(measures, "city", "left").selectExpr(
        *PAIR_KEY,
        *extra_keys,
        "IF(measure_value IS NULL, NULL, stat_value) AS x",
        "IF(stat_value IS NULL, NULL, measure_value) AS y",
    )
    return pairs.groupBy(*PAIR_KEY, *extra_keys).agg(
        *exprs(
            "count(x) AS n_cities",
            *(f"avg({axis}) AS mean_{axis}" for axis in "xy"),
            *(f"regr_{moment}(y, x) AS {moment}" for moment in ("sxx", "syy", "sxy")),
            *(f"min({axis}) AS low_{axis}" for axis in "xy"),
            *(f"max({axis}) AS high_{axis}" for axis in "xy"),
        )
    )


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments computed over disjoint sets of cities."""
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    pooled_mean_exprs = (
        f"try_divide(sum(n_cities * mean_{axis}) {window}, sum(n_cities) {window}) AS pooled_{axis}"
        for axis in "xy"
    )
    return (
        partial_moments.selectExpr("*", *pooled_mean_exprs)
        .selectExpr("*", "mean_x - pooled_x AS dx", "mean_y - pooled_y AS dy")
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(n_cities) AS n_cities",
                *(f"first(pooled_{axis}) AS mean_{axis}" for axis in "xy"),
                *(
                    f"sum(s{a}{b} + n_cities * d{a} * d{b}) AS s{a}{b}"
                    for a, b in ("xx", "yy", "xy")
                ),
                *(f"min(low_{axis}) AS low_{axis}" for axis in "xy"),
                *(f"max(high_{axis}) AS high_{axis}" for axis in "xy"),
            )
        )
    )


def cross_correlation(moments: DataFrame, measure_names: Sequence[str]) -> DataFrame:
    """Return ``n_cities`` and ``r`` for every statistic-measure pair, including pairs with no city in common."""
    entries_expr = f"collect_list(struct(measure, struct(n_cities, {PEARSON} AS r)))"
    return (
        moments.groupBy("statistic")
        .agg(
            *exprs(
                f"map_from_entries({entries_expr} FILTER (WHERE measure IS NOT NULL)) AS found"
            )
        )
        .withColumn(
            "measure", explode(collection_literal(measure_names, "array<string>"))
        )
        .selectExpr("measure", "statistic", "found[measure] AS pair")
        .selectExpr(
            "measure", "statistic", "coalesce(pair.n_cities, 0) AS n_cities", "pair.r"
        )
    )


def rank_correlations(correlations: DataFrame) -> DataFrame:
    """Label each pair and rank by absolute correlation, rounded so floating-point noise does not break ties."""
    label_expr = "measure || ' vs. ' || statistic AS label"
    labelled = correlations.selectExpr(
        "measure", "statistic", label_expr, "n_cities", "r"
    )
    abs_r_desc = expr("round(abs(r), 6)").desc_nulls_last()
    return number_rows(labelled, "corr_rank", abs_r_desc, "measure", "statistic").rows


def correlation_matrix(
    correlations: DataFrame, measure_names: Sequence[str]
) -> DataFrame:
    """Pivot correlations to one row per statistic and one column per measure."""
    return pivot_wide(
        correlations, "measure", "r", measure_names, key="statistic"
    ).to_columns()
