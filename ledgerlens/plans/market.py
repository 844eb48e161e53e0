"""Feature tables, audits and correlation analysis for a retail market study."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.market import cities, correlation, features, stores
from ledgerlens.operators.market.collinearity import compute_collinearity
from ledgerlens.operators.market.features import Scale, TrainingTable
from ledgerlens.operators.market.wide import WideTable, distinct_names
from ledgerlens.policy import STANDARD_LAYOUT, StoreLayout
from ledgerlens.session import run_concurrently
from ledgerlens.sources.editions import OutputTransaction
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.schemas import CITY_STATISTICS, STORE_MEASURES
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import TableReader


class MarketStudy:
    """Lazily computed, cached tables for one market study.

    City statistics are read from ``statistics_dir``, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        layout: StoreLayout = STANDARD_LAYOUT,
        statistics_dir: str | None = None,
    ):
        self.spark = spark
        self.tables = TableReader(spark, data_dir, {CITY_STATISTICS: statistics_dir})
        self.layout = layout

    @property
    def statistics(self) -> DataFrame:
        return self.tables.read(CITY_STATISTICS)

    @cached_property
    def blocks(self) -> DataFrame:
        return stores.split_store_blocks(
            self.tables.read(STORE_MEASURES), self.layout.block_size
        )

    @cached_property
    def measures(self) -> DataFrame:
        return materialize(stores.extract_store_measures(self.blocks))

    @cached_property
    def measure_names(self) -> list[str]:
        return distinct_names(self.measures, "measure")

    @cached_property
    def correlations(self) -> DataFrame:
        self.tables.open(CITY_STATISTICS, STORE_MEASURES)
        moments = correlation.compute_pair_moments(
            cities.get_latest_values(self.statistics), self.measures
        )
        return correlation.cross_correlation(moments, self.measure_names)

    @property
    def revenues(self) -> DataFrame:
        return stores.get_store_revenues(self.measures, self.layout.revenue_measure)

    @cached_property
    def cities(self) -> WideTable:
        return cities.build_city_table(self.statistics).checkpointed()

    @cached_property
    def profile(self) -> DataFrame:
        return features.profile_features(self.cities)

    @cached_property
    def scales(self) -> list[Scale]:
        return features.fit_scales(self.profile)

    @cached_property
    def training(self) -> TrainingTable:
        self.tables.open(CITY_STATISTICS, STORE_MEASURES)
        scales, revenues = run_concurrently(
            self.spark, lambda: self.scales, lambda: self.revenues
        )
        return features.build_training_table(self.cities, scales, revenues)


def correlation_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
    report_format: str = "parquet",
) -> DataFrame:
    """Correlate every city statistic with every store measure; write the matrix and the pairs ranked by strength."""
    market = MarketStudy(spark, data_dir, layout)
    ranked = correlation.rank_correlations(market.correlations)
    matrix = correlation.correlation_matrix(ranked, market.measure_names)
    with OutputTransaction(spark, out_dir, report_format) as txn:
        txn.write_all(ranked_correlations=ranked, correlation_matrix=matrix)
    return txn.published("ranked_correlations")


def correlation_matrix(
    spark: SparkSession, data_dir: str, layout: StoreLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the correlation matrix, with one row per statistic and one column per store measure."""
    market = MarketStudy(spark, data_dir, layout)
    return correlation.correlation_matrix(market.correlations, market.measure_names)


def city_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest value per city and statistic in long format, and write the table in wide format."""
    table = MarketStudy(spark, data_dir).cities
    Outputs(spark, out_dir).write("city_features", table.to_columns())
    return table.to_long("statistic", "stat_value")


def store_measure_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Return the store measures from each city's first block of rows, and write them in wide format."""
    measures = MarketStudy(spark, data_dir, layout).measures
    Outputs(spark, out_dir).write(
        "city_measures", stores.build_store_table(measures).to_columns()
    )
    return measures


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statistic's coverage and range, and whether it is usable as a model feature."""
    return features.profile_features(
        cities.build_city_table(MarketStudy(spark, data_dir).statistics)
    )


def excluded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics excluded from modelling because they have missing values or are constant."""
    return features.excluded_features(feature_profile(spark, data_dir))


def normalized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statistics without missing values, mean-normalized as ``(value - mean) / range``."""
    market = MarketStudy(spark, data_dir)
    return features.mean_normalize(market.cities, market.scales).to_long(
        "statistic", "scaled_value"
    )


def training_table(
    spark: SparkSession, data_dir: str, layout: StoreLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return each city's scaled features, store revenue and cross-validation fold."""
    return MarketStudy(spark, data_dir, layout).training.in_folds()


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of city statistics, to detect collinear features before fitting models."""
    return compute_collinearity(
        cities.build_city_table(MarketStudy(spark, data_dir).statistics)
    )


def city_alignment_audit(
    spark: SparkSession, data_dir: str, layout: StoreLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return cities that appear in only one of the city and store sheets, or whose revenue is missing."""
    market = MarketStudy(spark, data_dir, layout)
    return cities.audit_alignment(market.statistics, market.measures, market.revenues)


def store_block_audit(
    spark: SparkSession, data_dir: str, layout: StoreLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Return block layout errors in the store sheets."""
    return stores.audit_blocks(MarketStudy(spark, data_dir, layout).blocks)


def statistic_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city statistics with conflicting entries, showing the values superseded by the latest entry."""
    return cities.statistic_revisions(MarketStudy(spark, data_dir).statistics)
