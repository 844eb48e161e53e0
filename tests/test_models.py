"""Test distributed model fits and studies against brute-force reference implementations."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from ledgerlens.definitions import build_definition_sql
from ledgerlens.jobs import JOBS
from ledgerlens.models import kernel as kernel_models
from ledgerlens.models import scoring, studies
from ledgerlens.models.least_squares import Lasso, Ridge
from ledgerlens.models.screening import Origin, Screen
from ledgerlens.models.selection import compute_elimination_paths
from ledgerlens.models.svr import LinearSvr
from ledgerlens.models.training import Block, FitTask, Moments
from ledgerlens.operators.market.features import Scale, TrainingTable
from ledgerlens.plans import modelling
from ledgerlens.plans.market import MarketStudy
from ledgerlens.policy import StoreLayout
from ledgerlens.session import run_concurrently
from tests import brute_force
from tests.builders import make_city_statistics, make_store_measures, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql

MODELS = {
    "ridge": (Ridge(), brute_force.ridge),
    "lasso": (Lasso(), brute_force.lasso),
    "linear_svr": (LinearSvr(), brute_force.linear_svr),
}


class Cities(NamedTuple):
    table: TrainingTable
    names: list[str]
    features: np.ndarray
    revenue: np.ndarray
    folds: np.ndarray

    @classmethod
    def of(cls, table: TrainingTable) -> "Cities":
        names, folds, revenue, features = zip(*sorted(table.in_folds().collect()))
        return cls(
            table, list(names), np.array(features), np.array(revenue), np.array(folds)
        )

    def path_scores(self, solver, test_mask: np.ndarray, down_to: int) -> list[float]:
        """Return test R² at each elimination step, training on the remaining cities (or all if none remain)."""
        train_mask = test_mask if test_mask.all() else ~test_mask
        path = brute_force.eliminate_features(
            solver, self.features[train_mask], self.revenue[train_mask], down_to
        )
        return [
            brute_force.r2(
                self.revenue[test_mask],
                self.features[test_mask][:, columns] @ coefficients + intercept,
            )
            for columns, coefficients, intercept in path
        ]


@pytest.fixture(scope="module")
def few(spark, sample_dir):
    """Training data with fewer cities than features."""
    return Cities.of(MarketStudy(spark, sample_dir).training)


@pytest.fixture(scope="module")
def many(spark, larger_sample_dir):
    return Cities.of(MarketStudy(spark, larger_sample_dir).training)


@pytest.fixture(params=["few", "many"])
def cities(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def table_of(spark):
    def build_table(features, revenue, partitions: int = 3) -> TrainingTable:
        features = np.asarray(features, dtype=float)
        rows = [
            (f"{i:05}", x.tolist(), float(y), i + 1)
            for i, (x, y) in enumerate(zip(features, revenue))
        ]
        schema = "city STRING, features ARRAY<DOUBLE>, revenue DOUBLE, line BIGINT"
        scales = [Scale(f"s{j:02}", 0.0, 1.0) for j in range(features.shape[1])]
        return TrainingTable(
            scales, spark.createDataFrame(rows, schema).coalesce(partitions), len(rows)
        )

    return build_table


def fitted(table: TrainingTable, estimator):
    rows = sorted(studies.coefficients(table, estimator).collect())
    return np.array([row.coefficient for row in rows]), rows[0]


def test_ridge_matches_least_squares(as_on_a_cluster, cities):
    coefficients, fit = fitted(cities.table, Ridge())
    expected, intercept = brute_force.ridge(cities.features, cities.revenue)
    assert [*coefficients, fit.intercept] == pytest.approx(
        [*expected, intercept], abs=1e-9
    )
    assert fit.r2 == pytest.approx(
        brute_force.r2(cities.revenue, cities.features @ expected + intercept)
    )
    assert fit.n_cities == len(cities.revenue)


def test_lasso_converges_to_optimum_with_exact_zeros(cities):
    coefficients, fit = fitted(cities.table, Lasso())
    expected, intercept = brute_force.lasso(cities.features, cities.revenue)
    assert [*coefficients, fit.intercept] == pytest.approx(
        [*expected, intercept], abs=1e-6
    )
    assert list(coefficients == 0) == list(expected == 0)
    objective = brute_force.lasso_objective(
        cities.features, cities.revenue, coefficients, fit.intercept
    )
    assert fit.objective == pytest.approx(objective, rel=1e-10)


def test_ridge_and_lasso_match_mllib(many):
    training_df = many.table.rows.select(
        array_to_vector("features").alias("features"), "revenue"
    )
    penalties = {
        Ridge(): (0.0, many.revenue.std()),
        Lasso(): (1.0, 0.1 * np.sqrt(len(many.revenue))),
    }
    for estimator, (l1_ratio, reg_param) in penalties.items():
        regression = LinearRegression(
            labelCol="revenue", solver="normal", tol=1e-14, maxIter=5000
        )
        model = (
            regression.setElasticNetParam(l1_ratio)
            .setRegParam(reg_param)
            .fit(training_df)
        )
        assert fitted(many.table, estimator)[0] == pytest.approx(
            model.coefficients.toArray(), abs=1e-4
        )


def assert_svr_is_optimal(
    table: TrainingTable, features: np.ndarray, revenue: np.ndarray, **svr_params
):
    coefficients, fit = fitted(table, LinearSvr(**svr_params))
    expected, intercept = brute_force.linear_svr(features, revenue, **svr_params)
    objective = partial(brute_force.svr_objective, features, revenue, **svr_params)
    assert fit.objective == pytest.approx(
        objective(coefficients, fit.intercept), rel=1e-9, abs=1e-12
    )
    assert fit.objective <= objective(expected, intercept) * (1 + 1e-7)
    residuals = revenue - features @ coefficients
    epsilon = svr_params.get("epsilon", 0.2)
    assert fit.intercept == pytest.approx(
        np.median([residuals - epsilon, residuals + epsilon]), rel=1e-6, abs=1e-6
    )


def test_linear_svr_converges_to_optimum(as_on_a_cluster, cities):
    assert_svr_is_optimal(cities.table, cities.features, cities.revenue)


def _make_edge_case_datasets():
    rng = np.random.default_rng(3)
    features = rng.uniform(-0.5, 0.5, (60, 4))
    revenue = 100 + features @ [30, -20, 0, 5] + rng.normal(size=60)
    indices_with_duplicates = np.where(np.arange(60) < 20, 0, np.arange(60))
    return {
        "a third are one city": (
            features[indices_with_duplicates],
            revenue[indices_with_duplicates],
        ),
        "one absurd revenue": (features, np.append(revenue[1:], 1e9)),
        "revenue in millions": (features, revenue * 1e6),
        "an exact linear law": (features, features @ [3, 0, 0, 0]),
        "copied and constant features": (
            np.column_stack([features, features[:, 0], np.ones(60)]),
            revenue,
        ),
        "nearly equal revenues": (features, 7 + rng.uniform(0, 0.3, 60)),
        "two cities": (features[:2], revenue[:2]),
    }


@pytest.mark.parametrize("case", _make_edge_case_datasets())
def test_linear_fits_are_optimal_on_edge_cases(table_of, case):
    features, revenue = _make_edge_case_datasets()[case]
    table = table_of(features, revenue)
    assert_svr_is_optimal(table, features, revenue)
    expected, _ = brute_force.ridge(features, revenue)
    assert fitted(table, Ridge())[0] == pytest.approx(expected, rel=1e-12, abs=1e-9)
    coefficients, fit = fitted(table, Lasso())
    # KKT conditions: each feature's absolute gradient is at most its penalty, with equality for nonzero coefficients.
    neg_gradient = (
        (revenue - features @ coefficients - fit.intercept) @ features / len(revenue)
    )
    penalty = 0.1 * brute_force.centred_column_norms(features)
    tolerance = 1e-9 * np.abs(revenue).max()
    assert np.all(np.abs(neg_gradient) <= penalty + tolerance)
    assert (neg_gradient * np.sign(coefficients)) == pytest.approx(
        penalty * (coefficients != 0), abs=tolerance
    )


def test_svr_uses_custom_hyperparameters(table_of):
    features, revenue = _make_edge_case_datasets()["a third are one city"]
    assert_svr_is_optimal(
        table_of(features, revenue), features, revenue, c=25.0, epsilon=1.5
    )


@pytest.mark.parametrize("landmarks", [None, 120])
def test_kernel_predictions_approximate_exact_model(many, landmarks):
    rows = sorted(
        scoring.kernel_predictions(
            many.table, LinearSvr(), landmarks=landmarks
        ).collect()
    )
    predicted = np.array([row.predicted for row in rows])
    kernel = brute_force.gaussian_kernel(many.features)
    weights, intercept = brute_force.fit_kernel_svr(kernel, many.revenue)
    exact = kernel @ weights + intercept
    assert np.sqrt(np.mean((predicted - exact) ** 2)) <= 0.02 * exact.std()
    assert rows[0].r2 == pytest.approx(brute_force.r2(many.revenue, predicted))


def test_kernel_model_fits_nonlinear_target_with_far_more_cities_than_landmarks(
    table_of,
):
    features = np.random.default_rng(1).uniform(-0.5, 0.5, (1500, 2))
    revenue = 10 * (features**2).sum(axis=1)
    table = table_of(features, revenue)
    assert scoring.kernel_predictions(table, LinearSvr()).first().r2 > 0.95
    assert fitted(table, LinearSvr())[1].r2 < 0.05


def test_adds_landmarks_until_interaction_fit_matches_exact_model(
    table_of, monkeypatch
):
    features = np.random.default_rng(4).choice([-0.5, 0.5], (1500, 30))
    revenue = 100 + 40 * features[:, 0] * features[:, 1]
    table = table_of(features, revenue)
    kernel = brute_force.gaussian_kernel(features)
    weights, intercept = brute_force.fit_kernel_svr(kernel, revenue)
    exact = kernel @ weights + intercept
    rows = sorted(scoring.kernel_predictions(table, LinearSvr()).collect())
    assert (
        np.sqrt(np.mean(([row.predicted for row in rows] - exact) ** 2))
        <= 0.01 + 0.05 * exact.std()
    )
    assert rows[0].r2 == pytest.approx(brute_force.r2(revenue, exact), abs=0.02)

    monkeypatch.setattr(kernel_models, "MAX_LANDMARKS", 128)
    with pytest.raises(ArithmeticError, match="128 landmarks"):
        studies.compare_models(table)


def test_narrow_kernel_meets_error_bound_in_each_fold_above_dense_solver_limit(
    table_of, monkeypatch
):
    monkeypatch.setattr(kernel_models, "DENSE_LANDMARKS", 300)
    rng = np.random.default_rng(5)
    features = rng.uniform(-0.5, 0.5, (900, 4))
    features[::3] = features[0]
    cities = Cities.of(
        table_of(
            features, 3 * np.sin(15 * features).sum(axis=1) + rng.normal(0, 0.3, 900)
        )
    )
    with studies.build_training_data(cities.table).cached() as data:
        fits = kernel_models.fit_kernel_svr(
            cities.table, data, LinearSvr(), [0, 2], gamma=40, landmarks=300
        )
    kernel = brute_force.gaussian_kernel(features * (4 * 40) ** 0.5)
    for fold, fit in fits.items():
        train_mask = cities.folds != fold
        test_mask = (cities.folds == fold) | (fold == 0)
        weights, intercept = brute_force.fit_kernel_svr(
            kernel[train_mask][:, train_mask], cities.revenue[train_mask]
        )
        exact = kernel[:, train_mask] @ weights + intercept
        predicted = fit.predict(features)
        assert (
            len(fit.landmarks) > 300
            and np.sqrt(np.mean((predicted - exact) ** 2)) <= 0.01 * exact.std() + 0.005
        )
        assert fit.r2 == pytest.approx(
            brute_force.r2(cities.revenue[test_mask], predicted[test_mask])
        )


def test_kernel_fit_meets_error_bound_with_over_4096_landmarks(table_of):
    rng = np.random.default_rng(7)
    features = rng.uniform(-0.5, 0.5, (4500, 8))
    revenue = rng.normal(size=4500)
    table = table_of(features, revenue, partitions=8)
    with studies.build_training_data(table).cached() as data:
        (fit,) = kernel_models.fit_kernel_svr(
            table, data, LinearSvr(), gamma=30, landmarks=4096
        ).values()
    kernel = brute_force.gaussian_kernel(features * (8 * 30) ** 0.5)
    weights, intercept = brute_force.fit_kernel_svr(kernel, revenue)
    exact = kernel @ weights + intercept
    assert len(fit.landmarks) > 4096
    assert (
        np.sqrt(np.mean((fit.predict(features) - exact) ** 2))
        <= 0.005 + 0.025 * exact.std()
    )


@pytest.mark.parametrize(
    "case",
    [
        "a third are one city",
        "revenue in millions",
        "nearly equal revenues",
        "two cities",
    ],
)
def test_kernel_solvers_agree_on_edge_cases(table_of, monkeypatch, case):
    table = table_of(*_make_edge_case_datasets()[case], partitions=1)
    dense = np.array(
        [
            row.predicted
            for row in scoring.kernel_predictions(table, LinearSvr()).collect()
        ]
    )
    monkeypatch.setattr(kernel_models, "DENSE_LANDMARKS", 0)
    matrix_free = np.array(
        [
            row.predicted
            for row in scoring.kernel_predictions(table, LinearSvr()).collect()
        ]
    )
    assert np.sqrt(np.mean((matrix_free - dense) ** 2)) <= 0.005 + 0.025 * dense.std()


def run_elimination_and_count_passes(
    table: TrainingTable, near_cities: int, down_to: int
):
    calls = []
    with studies.build_training_data(table).cached() as data:
        original_summarize = data.summarize
        data.summarize = lambda *args: calls.append(args) or original_summarize(*args)
        (path,) = compute_elimination_paths(
            LinearSvr(near_cities=near_cities), data, down_to
        )
    return path, len(calls)


def test_screening_reduces_data_passes_without_changing_fits(many):
    (baseline, baseline_passes), (screened, passes) = (
        run_elimination_and_count_passes(many.table, n, 80) for n in (0, 64)
    )
    assert [fit.features for fit in screened] == [fit.features for fit in baseline]
    assert [fit.objective for fit in screened] == pytest.approx(
        [fit.objective for fit in baseline], rel=1e-8
    )
    assert (
        passes < baseline_passes / 3
        and max(len(fit.screen.margins) for fit in screened[1:]) == 64
    )


@pytest.mark.parametrize("case", _make_edge_case_datasets())
def test_refits_remain_optimal_with_aggressive_screening(table_of, case):
    features, revenue = _make_edge_case_datasets()[case]
    for fit in run_elimination_and_count_passes(
        table_of(features, revenue, partitions=1), 12, 1
    )[0]:
        subset = features[:, list(fit.features)]
        objective = partial(brute_force.svr_objective, subset, revenue)
        residuals = revenue - subset @ fit.coefficients
        assert fit.objective == pytest.approx(
            objective(fit.coefficients, fit.intercept), rel=1e-9, abs=1e-12
        )
        assert fit.objective <= objective(*brute_force.linear_svr(subset, revenue)) * (
            1 + 1e-7
        )
        assert fit.intercept == pytest.approx(
            np.median([residuals - 0.2, residuals + 0.2]), rel=1e-6, abs=1e-6
        )


def test_screened_loss_matches_full_loss_within_radius():
    rng = np.random.default_rng(6)
    features = rng.standard_t(2, (500, 3))
    revenue = rng.normal(size=500)
    moments = Moments.of(np.column_stack([features, revenue]))
    origin = Origin.at(
        np.zeros(4), FitTask(0, (0, 1, 2)), moments, epsilon=0.2, most_kept=100
    )
    blocks = (
        Block(np.ones(250), features[start::2], revenue[start::2]) for start in range(2)
    )
    screen = Screen.merge(*(Screen.of(origin, block) for block in blocks))

    def compute_loss(block: Block, weights: np.ndarray) -> float:
        residuals = (
            block.revenue
            - moments.mean[-1]
            - (block.features - moments.mean[:-1]) @ weights[:-1]
            - weights[-1]
        )
        return np.maximum(np.abs(residuals) - 0.2, 0).sum()

    for direction in rng.normal(size=(200, 4)):
        weights = direction * screen.radius / screen.distance((0, 1, 2), direction)
        screened_loss = (
            compute_loss(screen.near, weights) + screen.offset - screen.pull @ weights
        )
        assert screened_loss == pytest.approx(
            compute_loss(Block(None, features, revenue), weights), rel=1e-12
        )


@pytest.mark.parametrize("model", MODELS)
def test_elimination_drops_least_important_feature_at_each_step(cities, model):
    estimator, solver = MODELS[model]
    rows = sorted(studies.feature_elimination(cities.table, estimator).collect())
    path = list(
        brute_force.eliminate_features(
            solver, cities.features, cities.revenue, down_to=90
        )
    )
    ranks = [
        1 + sum(column not in columns for columns, _, _ in path)
        for column in range(len(rows))
    ]
    assert [(row.ranking, row.selected) for row in rows] == [
        (rank, rank == 1) for rank in ranks
    ]
    assert [row.coefficient for row in rows if row.selected] == pytest.approx(
        path[-1][1], abs=1e-3
    )
    assert {row.coefficient for row in rows if not row.selected} == {None}


def test_elimination_drops_first_of_duplicate_features(table_of):
    features, revenue = _make_edge_case_datasets()["a third are one city"]
    ranked_df = studies.feature_elimination(
        table_of(features[:, [0, 3, 3]], revenue), Ridge(), n_features=2
    )
    assert [row.selected for row in sorted(ranked_df.collect())] == [True, False, True]


def test_model_comparison_matches_brute_force_in_every_fold(cities):
    n_features = cities.features.shape[1]
    kernel = brute_force.gaussian_kernel(cities.features)
    expected = []
    for fold in range(6):
        test_mask = (cities.folds == fold) | (fold == 0)
        for model, (_, solver) in MODELS.items():
            scores = cities.path_scores(solver, test_mask, down_to=90)
            expected.append(
                (model, "full", fold, test_mask.sum(), n_features, scores[0])
            )
            expected.append(
                (model, "eliminated", fold, test_mask.sum(), 90, scores[-1])
            )
        train_mask = cities.folds != fold
        weights, intercept = brute_force.fit_kernel_svr(
            kernel[train_mask][:, train_mask], cities.revenue[train_mask]
        )
        score = brute_force.r2(
            cities.revenue[test_mask],
            kernel[test_mask][:, train_mask] @ weights + intercept,
        )
        expected.append(("rbf_svr", "full", fold, test_mask.sum(), n_features, score))
    assert_same_rows(studies.compare_models(cities.table), expected, tolerance=1e-3)


# SVR needs a looser tolerance: an objective accurate to eight digits only determines the coefficients to four.
@pytest.mark.parametrize(
    ("model", "tolerance"), [("ridge", 1e-7), ("lasso", 1e-7), ("linear_svr", 1e-4)]
)
def test_selects_feature_count_by_two_fold_cross_validation(many, model, tolerance):
    estimator, solver = MODELS[model]
    selection = studies.select_feature_count(many.table, {model: estimator})
    first_half = np.arange(len(many.revenue)) < (len(many.revenue) + 1) // 2
    r2_first, r2_second = (
        many.path_scores(solver, mask, down_to=1)[::-1]
        for mask in (first_half, ~first_half)
    )
    mean_r2 = np.mean([r2_first, r2_second], axis=0)
    best_count = int(mean_r2.round(9).argmax()) + 1
    expected = [
        (model, n, *scores, n == best_count)
        for n, scores in enumerate(zip(r2_first, r2_second, mean_r2), 1)
    ]
    assert_same_rows(selection.scores, expected, tolerance)
    *_, (selected, _, _) = brute_force.eliminate_features(
        solver, many.features, many.revenue, down_to=best_count
    )
    assert_same_rows(
        selection.statistics,
        [(model, many.table.statistics[column]) for column in selected],
    )


def test_feature_count_selection_recovers_informative_features(spark, tmp_path):
    rng = np.random.default_rng(2)
    features = rng.uniform(size=(400, 8))
    revenue = (
        20 * features[:, 1] - 15 * features[:, 6] + rng.normal(scale=0.3, size=400)
    )
    data_dir = write_tables(
        tmp_path / "tables",
        city_statistics=make_city_statistics(
            (i, f"s{j}", value) for (i, j), value in np.ndenumerate(features)
        ),
        store_measures=make_store_measures(
            (city, "Turnover", value) for city, value in enumerate(revenue)
        ),
    )
    layout = StoreLayout(block_size=1, revenue_measure="Turnover")
    scores_df = modelling.lasso_svr_feature_count_selection(
        spark, data_dir, str(tmp_path), layout
    )
    selected = spark.read.parquet(str(tmp_path / "selected_statistics")).collect()
    assert_same_rows(
        scores_df.where("chosen AND mean_r2 > 0.9").select("model"),
        [("lasso",), ("linear_svr",)],
    )
    assert {
        (model, name) for model in ("lasso", "linear_svr") for name in ("s1", "s6")
    } <= set(selected)
    assert sum(row.model == "lasso" for row in selected) == 2


def test_penalty_search_matches_brute_force(cities):
    expected = []
    n_features = cities.features.shape[1]
    for model in ("ridge", "lasso"):
        scores = {}
        for power in range(-2, 2):
            solver = partial(MODELS[model][1], alpha=10.0**power)
            scores[power] = [
                cities.path_scores(solver, cities.folds == k, n_features)[0]
                for k in range(1, 6)
            ]
        best_power = max(
            (np.mean(fold_r2), power) for power, fold_r2 in scores.items()
        )[1]
        expected += [
            (model, p, 5, np.mean(fold_r2), min(fold_r2), p == best_power)
            for p, fold_r2 in scores.items()
        ]
    assert_same_rows(studies.penalty_search(cities.table), expected, tolerance=1e-6)


def test_residuals_use_out_of_fold_predictions(as_on_a_cluster, many):
    predicted = np.empty(len(many.revenue))
    for fold in range(1, 6):
        test_mask = many.folds == fold
        coefficients, intercept = brute_force.ridge(
            many.features[~test_mask], many.revenue[~test_mask]
        )
        predicted[test_mask] = many.features[test_mask] @ coefficients + intercept
    residuals = many.revenue - predicted
    ranks = residuals.argsort().argsort() + 1
    expected = zip(many.names, many.folds, many.revenue, predicted, residuals, ranks)
    assert_same_rows(scoring.held_out_residuals(many.table, Ridge()), list(expected))


def test_no_features_yields_mean_predictions_and_empty_studies(table_of):
    table = table_of(np.empty((5, 0)), [0, 0, 0, 0, 20])
    rows = sorted(scoring.held_out_residuals(table, Ridge()).collect())
    assert [(row.predicted, row.shortfall_rank) for row in rows] == [
        (5, 1),
        (5, 2),
        (5, 3),
        (5, 4),
        (0, 5),
    ]
    assert (
        studies.compare_models(table).isEmpty()
        and studies.coefficients(table, Lasso()).isEmpty()
    )


def test_single_city_folds_have_null_scores(table_of):
    search_df = studies.penalty_search(table_of(np.eye(5), range(5)))
    assert_same_rows(
        search_df.where("best"),
        [(model, 1, 0, None, None, True) for model in ("ridge", "lasso")],
    )


def test_scores_prospects_with_saved_model(spark, many, larger_sample_dir, tmp_path):
    coefficients, intercept = brute_force.ridge(many.features, many.revenue)
    cities_with_stores = run_sql(
        build_definition_sql("store_measure_table"), larger_sample_dir
    )["city"].to_pylist()
    scaled = run_sql(
        build_definition_sql("normalized_features"), larger_sample_dir
    ).to_pandas()
    prospects = scaled[~scaled.city.isin(cities_with_stores)].pivot(
        index="city", columns="statistic"
    )
    ranked = (prospects @ coefficients + intercept).sort_values(ascending=False)
    expected = [(*prospect, rank) for rank, prospect in enumerate(ranked.items(), 1)]
    assert_same_rows(
        modelling.prospect_city_scores(spark, larger_sample_dir, str(tmp_path)),
        expected,
    )

    # Scaling cannot be fitted on a single city, so scoring must reuse the saved scaling parameters.
    feature_rows = run_sql(
        build_definition_sql("city_feature_table"), larger_sample_dir
    ).to_pylist()
    single_city_stats = make_city_statistics(
        row.values() for row in feature_rows if row["city"] == ranked.index[0]
    )
    data_dir = write_tables(tmp_path / "lone", city_statistics=single_city_stats)
    rescored_df = modelling.prospect_city_scores(
        spark, data_dir, str(tmp_path), reuse_model=True
    )
    assert_same_rows(rescored_df, expected[:1])


def test_each_job_matches_its_study_and_writes_side_outputs(
    spark, few, sample_dir, tmp_path
):
    fit_cols = "statistic coefficient intercept n_cities"
    rank_cols = "statistic selected ranking coefficient"
    table = few.table
    jobs = {
        "ridge_model": (
            f"{fit_cols} r2",
            partial(studies.coefficients, table, Ridge()),
        ),
        "lasso_model": (
            f"{fit_cols} objective r2",
            partial(studies.coefficients, table, Lasso()),
        ),
        "linear_svr_model": (
            f"{fit_cols} objective r2",
            partial(studies.coefficients, table, LinearSvr()),
        ),
        "rbf_svr_model": (
            "city revenue predicted r2",
            partial(scoring.kernel_predictions, table, LinearSvr()),
        ),
        "ridge_feature_elimination": (
            f"{rank_cols} r2",
            partial(studies.feature_elimination, table, Ridge()),
        ),
        "lasso_feature_elimination": (
            f"{rank_cols} objective r2",
            partial(studies.feature_elimination, table, Lasso()),
        ),
        "svr_feature_elimination": (
            f"{rank_cols} n_selected objective r2",
            partial(studies.feature_elimination, table, LinearSvr()),
        ),
        "ridge_feature_count_selection": (
            "n_features r2_first r2_second mean_r2 chosen",
            lambda: studies.select_feature_count(table, {"ridge": Ridge()}).scores,
        ),
        "compare_models": (
            "model stage fold n_scored n_features r2",
            partial(studies.compare_models, table),
        ),
        "penalty_search": (
            "model alpha_power n_folds mean_r2 worst_r2 best",
            partial(studies.penalty_search, table),
        ),
        "held_out_residuals": (
            "city fold revenue predicted residual shortfall_rank",
            partial(scoring.held_out_residuals, table, Ridge()),
        ),
    }

    def run_and_check_job(name: str):
        has_side_outputs = name in ("compare_models", "ridge_feature_count_selection")
        result, (columns, study) = (
            JOBS[name](spark, sample_dir, *[str(tmp_path)] * has_side_outputs),
            jobs[name],
        )
        assert result.columns == columns.split() and not result.isEmpty()
        assert_same_rows(result, study().select(*result.columns), tolerance=1e-4)
        return result

    results = dict(
        zip(
            jobs,
            run_concurrently(
                spark, *(partial(run_and_check_job, name) for name in jobs)
            ),
        )
    )
    excluded_df = spark.read.parquet(str(tmp_path / "excluded_statistics"))
    assert not excluded_df.isEmpty()
    assert_matches_sql(
        excluded_df, build_definition_sql("excluded_features"), sample_dir
    )
    best_count = (
        results["ridge_feature_count_selection"].where("chosen").first().n_features
    )
    assert (
        spark.read.parquet(str(tmp_path / "selected_statistics")).count() == best_count
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    jobs = [
        partial(job, spark, empty_dir)
        for job in JOBS.values()
        if job.__module__ == modelling.__name__
    ]
    assert all(result.isEmpty() for result in run_concurrently(spark, *jobs))
