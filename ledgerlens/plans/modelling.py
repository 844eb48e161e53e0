"""Regression models that predict store revenue from city statistics."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.models import scoring, studies
from ledgerlens.models.gaps import impute_missing_values
from ledgerlens.models.least_squares import Lasso, Ridge
from ledgerlens.models.studies import N_SELECTED_FEATURES
from ledgerlens.models.svr import LinearSvr
from ledgerlens.operators.market.features import excluded_features
from ledgerlens.plans.market import MarketStudy
from ledgerlens.policy import STANDARD_LAYOUT, StoreLayout
from ledgerlens.sources.editions import publish_all
from ledgerlens.sources.outputs import Outputs
from ledgerlens.sources.storage import Folder, materialize


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
    n_features: int = N_SELECTED_FEATURES,
    statistics_dir: str | None = None,
) -> DataFrame:
    """Write four models' scores on the training set, under five-fold cross-validation and after feature elimination.

    Statistics unusable as features are written to ``excluded_statistics``. To use the imputed statistics from
    ``statistic_gap_filling`` instead, pass its output directory as ``statistics_dir``.
    """
    market = MarketStudy(spark, data_dir, layout, statistics_dir)
    scores = studies.compare_models(market.training, n_features)
    written = Outputs(spark, out_dir).write_all(
        model_scores=scores, excluded_statistics=excluded_features(market.profile)
    )
    return written["model_scores"]


def statistic_gap_filling(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alpha: float = Ridge.alpha,
) -> DataFrame:
    """Impute each city's missing statistics from its other statistics, so incomplete features need not be dropped.

    Returns the imputed values. They are written with the observed values to ``city_statistics``, flagged by
    ``is_estimate``. Statistics with no observed values are excluded and listed in ``empty_statistics``.
    """
    market = MarketStudy(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if (
        Folder(spark, outputs.folder).full_location
        == Folder(spark, market.tables.folder).full_location
    ):
        raise ValueError(
            "the completed statistics would replace the entered ones; choose another output folder"
        )
    imputed_stats, empty_stats = impute_missing_values(
        market.cities, materialize(market.profile), Ridge(alpha)
    )
    null_cols = "string(NULL) AS source_file", "int(NULL) AS survey_year"
    table = imputed_stats.selectExpr(
        "monotonically_increasing_id() AS row_ord", *null_cols, "*"
    )
    written = publish_all(
        spark,
        outputs.folder,
        **{"city_statistics.parquet": table},
        empty_statistics=empty_stats
    )
    estimates = written["city_statistics.parquet"].where("is_estimate")
    return estimates.selectExpr(
        "city", "statistic", "stat_value AS estimate", "n_known", "r2"
    )


def ridge_model(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    alpha: float = Ridge.alpha,
) -> DataFrame:
    """Return the coefficients and fit metrics of a ridge (L2) regression."""
    return studies.coefficients(
        MarketStudy(spark, data_dir, layout).training, Ridge(alpha)
    ).drop("objective")


def lasso_model(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    alpha: float = Lasso.alpha,
) -> DataFrame:
    """Return the coefficients and fit metrics of a lasso (L1) regression, which yields a sparse model."""
    return studies.coefficients(
        MarketStudy(spark, data_dir, layout).training, Lasso(alpha)
    )


def linear_svr_model(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    c: float = LinearSvr.c,
    epsilon: float = LinearSvr.epsilon,
) -> DataFrame:
    """Return the coefficients and fit metrics of a linear support vector regression (SVR)."""
    return studies.coefficients(
        MarketStudy(spark, data_dir, layout).training, LinearSvr(c, epsilon)
    )


def rbf_svr_model(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    c: float = LinearSvr.c,
    epsilon: float = LinearSvr.epsilon,
    gamma: float | None = None,
    landmarks: int | None = None,
) -> DataFrame:
    """Predict each training city's revenue using support vector regression with an RBF kernel.

    The kernel is approximated from ``landmarks`` cities; more are used if the approximation error is too high.
    """
    training = MarketStudy(spark, data_dir, layout).training
    return scoring.kernel_predictions(training, LinearSvr(c, epsilon), gamma, landmarks)


def ridge_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    n_features: int = N_SELECTED_FEATURES,
) -> DataFrame:
    """Select ``n_features`` statistics for the ridge model by recursive feature elimination."""
    ranked = studies.feature_elimination(
        MarketStudy(spark, data_dir, layout).training, Ridge(), n_features
    )
    return ranked.drop("n_selected", "objective")


def lasso_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    n_features: int = N_SELECTED_FEATURES,
) -> DataFrame:
    """Select ``n_features`` statistics for the lasso model by recursive feature elimination."""
    ranked = studies.feature_elimination(
        MarketStudy(spark, data_dir, layout).training, Lasso(), n_features
    )
    return ranked.drop("n_selected")


def svr_feature_elimination(
    spark: SparkSession,
    data_dir: str,
    layout: StoreLayout = STANDARD_LAYOUT,
    n_features: int = N_SELECTED_FEATURES,
) -> DataFrame:
    """Select ``n_features`` statistics for the linear SVR model by recursive feature elimination."""
    return studies.feature_elimination(
        MarketStudy(spark, data_dir, layout).training, LinearSvr(), n_features
    )


def ridge_feature_count_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Tune the feature count for the ridge model and write the selected features to ``selected_statistics``."""
    selection = studies.select_feature_count(
        MarketStudy(spark, data_dir, layout).training, {"ridge": Ridge()}
    )
    Outputs(spark, out_dir).write("selected_statistics", selection.statistics)
    return selection.scores.drop("model")


def lasso_svr_feature_count_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Tune the feature counts for the lasso and linear SVR models and write the selected features."""
    estimators = {"lasso": Lasso(), "linear_svr": LinearSvr()}
    selection = studies.select_feature_count(
        MarketStudy(spark, data_dir, layout).training, estimators
    )
    Outputs(spark, out_dir).write("selected_statistics", selection.statistics)
    return selection.scores


def penalty_search(
    spark: SparkSession, data_dir: str, layout: StoreLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Tune the ridge and lasso penalties by five-fold cross-validation."""
    return studies.penalty_search(MarketStudy(spark, data_dir, layout).training)


def held_out_residuals(
    spark: SparkSession, data_dir: str, layout: StoreLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Rank cities by how far their revenue falls below the ridge model's out-of-sample prediction."""
    return scoring.held_out_residuals(
        MarketStudy(spark, data_dir, layout).training, Ridge()
    )


def prospect_city_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layout: StoreLayout = STANDARD_LAYOUT,
    reuse_model: bool = False,
) -> DataFrame:
    """Rank cities without stores by the ridge model's predicted revenue.

    The model and its scaling parameters are saved as ``revenue_model`` and reloaded for scoring. With
    ``reuse_model``, a model saved by an earlier run is used without refitting.
    """
    market = MarketStudy(spark, data_dir, layout)
    model = Outputs(spark, out_dir).stage(
        "revenue_model",
        lambda: scoring.fit_scoring_model(market.training, Ridge()),
        reuse_model,
    )
    return scoring.rank_prospects(market.cities, market.measures, model)
