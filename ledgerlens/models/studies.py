"""Model selection and evaluation studies on a training table, with results returned as DataFrames.

A study returns no rows if the table has too few cities or no features.
"""

from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerlens.models.kernel import fit_kernel_svr
from ledgerlens.models.least_squares import Lasso, Ridge
from ledgerlens.models.selection import (
    compute_elimination_paths,
    fit_folds,
    rank_features,
)
from ledgerlens.models.svr import LinearSvr
from ledgerlens.models.training import NO_HOLDOUT, Estimator, TrainingData
from ledgerlens.operators.market.features import FOLDS, TrainingTable
from ledgerlens.session import run_concurrently

# Default number of features that recursive feature elimination selects.
N_SELECTED_FEATURES = 90


class FeatureCountSelection(NamedTuple):
    # Held-out scores for each model and number of features.
    scores: DataFrame
    # The statistics each model selects when elimination runs on all cities down to its chosen feature count.
    statistics: DataFrame


def build_training_data(table: TrainingTable, folds: int = FOLDS) -> TrainingData:
    return TrainingData.from_rows(table.in_folds(folds), len(table.scales))


def coefficients(table: TrainingTable, estimator: Estimator) -> DataFrame:
    """Fit on all cities and return one coefficient row per statistic, each with the fit summary."""
    rows = []
    if table.size and table.scales:
        with build_training_data(table).cached() as data:
            (fit,) = fit_folds(estimator, data)
            summary = (fit.intercept, table.size, fit.objective, data.r2(fit))
        rows = [
            (name, value, *summary)
            for name, value in zip(table.statistics, fit.coefficients.tolist())
        ]
    schema = "statistic STRING, coefficient DOUBLE, intercept DOUBLE, n_cities BIGINT, objective DOUBLE, r2 DOUBLE"
    return _create_result_df(table, rows, schema)


def feature_elimination(
    table: TrainingTable, estimator: Estimator, n_features: int = N_SELECTED_FEATURES
) -> DataFrame:
    """Run recursive feature elimination on all cities and return each statistic's rank with the final fit."""
    rows = []
    if table.size and table.scales:
        with build_training_data(table).cached() as data:
            (path,) = compute_elimination_paths(estimator, data, n_features)
            final_fit = path[-1]
            summary = (len(final_fit.features), final_fit.objective, data.r2(final_fit))
        selected_coefs = dict(zip(final_fit.features, final_fit.coefficients.tolist()))
        ranks = rank_features(path)
        rows = [
            (
                name,
                feature in selected_coefs,
                ranks[feature],
                selected_coefs.get(feature),
                *summary,
            )
            for feature, name in enumerate(table.statistics)
        ]
    schema = (
        "statistic STRING, selected BOOLEAN, ranking INT, coefficient DOUBLE, "
        "n_selected INT, objective DOUBLE, r2 DOUBLE"
    )
    return _create_result_df(table, rows, schema)


def select_feature_count(
    table: TrainingTable, estimators: Mapping[str, Estimator]
) -> FeatureCountSelection:
    """Choose each model's feature count by recursive feature elimination with two-fold cross-validation.

    The count with the highest mean R2 is chosen, with ties broken in favour of fewer features.
    """
    scores, statistics = [], []
    if table.size >= 4 and table.scales:
        with build_training_data(table, folds=2).cached() as data:
            for model, estimator in estimators.items():
                # Compute the full-data path in the same Spark passes as the two folds.
                full_path, *fold_paths = compute_elimination_paths(
                    estimator, data, 1, [NO_HOLDOUT, 1, 2]
                )
                r2_by_count = {
                    len(fits[0].features): [data.r2(fit) for fit in fits]
                    for fits in zip(*fold_paths)
                }
                means = {
                    count: fmean(pair)
                    for count, pair in r2_by_count.items()
                    if None not in pair
                }
                best_count = min(
                    ((-round(mean, 9), count) for count, mean in means.items()),
                    default=(0, 0),
                )[1]
                scores += [
                    (model, n, *pair, means.get(n), n == best_count)
                    for n, pair in r2_by_count.items()
                ]
                selected = next(
                    (
                        fit.features
                        for fit in full_path
                        if len(fit.features) == best_count
                    ),
                    (),
                )
                statistics += [
                    (model, table.scales[feature].statistic) for feature in selected
                ]
    schema = "model STRING, n_features INT, r2_first DOUBLE, r2_second DOUBLE, mean_r2 DOUBLE, chosen BOOLEAN"
    return FeatureCountSelection(
        _create_result_df(table, scores, schema),
        _create_result_df(table, statistics, "model STRING, statistic STRING"),
    )


def penalty_search(
    table: TrainingTable, powers: Sequence[int] = (-2, -1, 0, 1)
) -> DataFrame:
    """Cross-validate ridge and lasso with each power of ten as the penalty. Ties go to the larger penalty."""
    rows = []
    if table.size >= FOLDS and table.scales:
        data = build_training_data(table)
        for model, estimator_cls in {"ridge": Ridge, "lasso": Lasso}.items():
            results = {}
            for power in powers:
                fits = fit_folds(
                    estimator_cls(alpha=10.0**power), data, range(1, FOLDS + 1)
                )
                scores = [score for score in map(data.r2, fits) if score is not None]
                results[power] = (
                    len(scores),
                    fmean(scores) if scores else None,
                    min(scores, default=None),
                )
            candidates = [
                (mean, power) for power, (count, mean, _) in results.items() if count
            ]
            best_power = max(candidates)[1] if candidates else max(powers)
            rows += [
                (model, power, *result, power == best_power)
                for power, result in results.items()
            ]
    schema = "model STRING, alpha_power INT, n_folds INT, mean_r2 DOUBLE, worst_r2 DOUBLE, best BOOLEAN"
    return _create_result_df(table, rows, schema)


def compare_models(
    table: TrainingTable, n_features: int = N_SELECTED_FEATURES
) -> DataFrame:
    """Score four models in-sample (fold 0) and on each held-out fold, before and after feature elimination.

    The kernel model has no per-feature coefficients, so it skips elimination.
    """
    folds = range(NO_HOLDOUT, FOLDS + 1)
    svr = LinearSvr()

    def evaluate_linear(data: TrainingData) -> list[tuple]:
        return [
            (
                model,
                stage,
                fit.held_out,
                data.scored(fit.held_out).count,
                len(fit.features),
                data.r2(fit),
            )
            for model, estimator in {
                "ridge": Ridge(),
                "lasso": Lasso(),
                "linear_svr": svr,
            }.items()
            for path in compute_elimination_paths(estimator, data, n_features, folds)
            for stage, fit in {"full": path[0], "eliminated": path[-1]}.items()
        ]

    def evaluate_kernel(data: TrainingData) -> list[tuple]:
        return [
            (
                "rbf_svr",
                "full",
                fold,
                data.scored(fold).count,
                len(data.features),
                fit.r2,
            )
            for fold, fit in fit_kernel_svr(table, data, svr, folds).items()
        ]

    linear_rows, kernel_rows = [], []
    if table.size >= FOLDS and table.scales:
        with build_training_data(table).cached() as cached_data:
            spark = table.rows.sparkSession
            linear_rows, kernel_rows = run_concurrently(
                spark,
                lambda: evaluate_linear(cached_data),
                lambda: evaluate_kernel(cached_data),
            )
    schema = "model STRING, stage STRING, fold INT, n_scored BIGINT, n_features INT, r2 DOUBLE"
    return _create_result_df(table, linear_rows + kernel_rows, schema)


def _create_result_df(
    table: TrainingTable, rows: list[tuple], schema: str
) -> DataFrame:
    return table.rows.sparkSession.createDataFrame(rows, schema)
