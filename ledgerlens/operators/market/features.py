"""Build the model training table from city statistics and store revenue."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import collection_literal, exprs
from ledgerlens.operators.market.wide import WideTable
from ledgerlens.operators.ordering import number_rows

FOLDS = 5


class Scale(NamedTuple):
    """Scaling parameters for one statistic: ``feature = (value - center) / span``."""

    statistic: str
    center: float
    span: float


@dataclass(frozen=True)
class TrainingTable:
    """Training data and its feature scaling parameters.

    ``rows`` has the columns ``city``, ``revenue``, ``features`` and ``line`` (the row number, ordered by city).
    """

    scales: Sequence[Scale]
    rows: DataFrame
    size: int

    @property
    def statistics(self) -> list[str]:
        return [scale.statistic for scale in self.scales]

    def in_folds(self, num_folds: int = FOLDS) -> DataFrame:
        """Assign rows to contiguous cross-validation folds, numbered from 1. Larger folds come first."""
        fold_size, num_large_folds = divmod(self.size, num_folds)
        large_fold_rows = num_large_folds * (fold_size + 1)
        fold_expr = f"""CASE WHEN line <= {large_fold_rows} THEN (line - 1) div {fold_size + 1}
                        ELSE {num_large_folds} + (line - 1 - {large_fold_rows}) div {max(fold_size, 1)} END"""
        return self.rows.selectExpr(
            "city", f"int({fold_expr}) + 1 AS fold", "revenue", "features"
        )


def profile_features(cities: WideTable) -> DataFrame:
    """Profile each statistic's completeness and range. Only complete, non-constant ones are marked 'used'."""
    status_expr = """CASE WHEN count(value) < count(*) THEN 'incomplete'
                     WHEN min(value) = max(value) THEN 'constant'
                     ELSE 'used' END"""
    profile = (
        cities.rows.selectExpr("posexplode(vector) AS (statistic, value)")
        .groupBy("statistic")
        .agg(
            *exprs(
                "count(value) AS n_present",
                "count_if(value IS NULL) AS n_missing",
                "avg(value) AS mean_value",
                "min(value) AS min_value",
                "max(value) AS max_value",
                f"{status_expr} AS status",
            )
        )
    )
    return profile.withColumn("statistic", cities.name_of("statistic"))


def excluded_features(profile: DataFrame) -> DataFrame:
    """Return the statistics excluded from the models, with the reason for each."""
    return profile.where("status != 'used'").select("statistic", "status", "n_missing")


def fit_scales(profile: DataFrame) -> list[Scale]:
    """Collect the mean and range of each statistic marked 'used', sorted by name."""
    selected = profile.where("status = 'used'").selectExpr(
        "statistic", "mean_value", "max_value - min_value"
    )
    return sorted(Scale(*row) for row in selected.collect())


def mean_normalize(cities: WideTable, scales: Sequence[Scale]) -> WideTable:
    """Return each city's mean-normalized statistics, in the order of ``scales``."""
    index_by_name = {name: index for index, name in enumerate(cities.names)}
    if missing := [
        scale.statistic for scale in scales if scale.statistic not in index_by_name
    ]:
        raise ValueError(f"the cities lack these statistics: {', '.join(missing)}")
    scale_params = collection_literal(
        [
            {"slot": index_by_name[name], "center": center, "span": span}
            for name, center, span in scales
        ],
        "array<struct<slot: int, center: double, span: double>>",
    )
    scaled = cities.rows.withColumn("terms", scale_params).selectExpr(
        "city", "transform(terms, t -> (vector[t.slot] - t.center) / t.span) AS vector"
    )
    return WideTable([scale.statistic for scale in scales], scaled)


def build_training_table(
    cities: WideTable, scales: Sequence[Scale], revenues: DataFrame
) -> TrainingTable:
    """Join features to revenue on city. Features are scaled first, so every fold uses the same scaling."""
    features = mean_normalize(cities, scales).rows.withColumnRenamed(
        "vector", "features"
    )
    return TrainingTable(
        scales, *number_rows(features.join(revenues, "city"), "line", "city")
    )
