"""Compare imputed city statistics with a reference least-squares fit for each statistic."""

import numpy as np
import pytest

from ledgerlens.definitions import build_definition_sql
from ledgerlens.models import gaps
from ledgerlens.plans import market, modelling
from tests import brute_force
from tests.builders import make_city_statistics, write_tables
from tests.comparison import assert_same_rows, run_sql


def brute_force_estimates(input_dir: str) -> list[tuple]:
    long_pdf = run_sql(
        build_definition_sql("city_feature_table"), input_dir
    ).to_pandas()
    wide_pdf = long_pdf.pivot(
        index="city", columns="statistic", values="stat_value"
    ).dropna(axis=1, how="all")
    filled_pdf = wide_pdf.fillna(wide_pdf.mean().clip(wide_pdf.min(), wide_pdf.max()))
    rows = []
    for name in wide_pdf.columns[wide_pdf.isna().any()]:
        known, target = wide_pdf[name].notna().to_numpy(), wide_pdf[name].dropna()
        features = filled_pdf.drop(columns=name).to_numpy()
        coefficients, intercept = brute_force.ridge(features[known], target.to_numpy())
        predicted = features @ coefficients + intercept
        r2 = (
            brute_force.r2(target.to_numpy(), predicted[known])
            if target.nunique() > 1
            else None
        )
        rows += [
            (city, name, value, len(target), r2)
            for city, value in zip(wide_pdf.index[~known], predicted[~known])
        ]
    return rows


def test_sample_estimates_match_brute_force(spark, larger_sample_dir):
    expected = brute_force_estimates(larger_sample_dir)
    assert expected
    assert_same_rows(
        modelling.statistic_gap_filling(spark, larger_sample_dir),
        expected,
        tolerance=1e-7,
    )


def test_imputes_nearly_all_statistics_in_multiple_passes(
    as_on_a_cluster, spark, rough_dir, monkeypatch
):
    monkeypatch.setattr(gaps, "_MATRIX_ENTRIES", 400_000)
    assert_same_rows(
        modelling.statistic_gap_filling(spark, rough_dir),
        brute_force_estimates(rough_dir),
        1e-7,
    )


def test_imputation_handles_constant_single_and_empty_statistics(spark, tmp_path):
    entries = [
        *zip("ABCD", "xxxx", (0, 1, 2, 5)),
        *zip("ABCD", "yyyy", (0, 2, 4, 9)),
        ("D", "y", "inf"),
    ]
    entries += [
        *((city, "constant", 0.1) for city in "ABD"),
        ("A", "empty", None),
        ("B", "empty", "nan"),
    ]
    input_dir = write_tables(
        tmp_path / "tables", city_statistics=make_city_statistics(entries)
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        estimates_df = modelling.statistic_gap_filling(spark, input_dir, output_dir)
        # The ridge penalty shrinks the slope from 2 to 1.
        assert_same_rows(
            estimates_df,
            [("D", "y", 2.0 + (5 - 1), 3, 0.75), ("C", "constant", 0.1, 3, None)],
        )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/empty_statistics"), [("empty", 4)]
    )
    statuses_df = market.feature_profile(spark, output_dir).select(
        "statistic", "status"
    )
    assert_same_rows(
        statuses_df, [("x", "used"), ("y", "used"), ("constant", "constant")]
    )

    single_statistic_dir = write_tables(
        tmp_path / "lone",
        city_statistics=make_city_statistics(zip("ABC", "xxx", (1, 4, None))),
    )
    assert_same_rows(
        modelling.statistic_gap_filling(spark, single_statistic_dir),
        [("C", "x", 2.5, 2, 0.0)],
    )


def test_shifting_and_scaling_a_statistic_changes_only_its_own_estimates(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((40, 4)) < 0.2,
        np.nan,
        rng.normal(size=(40, 4)) @ rng.normal(size=(4, 4)),
    )

    def compute_estimates(scale: float, shift: float):
        entries = (
            (i, f"s{j}", value * scale + shift if j == 0 else value)
            for (i, j), value in np.ndenumerate(values)
        )
        input_dir = write_tables(
            tmp_path / str(scale), city_statistics=make_city_statistics(entries)
        )
        inverse_expr = f"IF(statistic = 's0', (estimate - {shift}) / {scale}, estimate)"
        return modelling.statistic_gap_filling(spark, input_dir).selectExpr(
            "city", "statistic", inverse_expr, "r2"
        )

    assert_same_rows(
        compute_estimates(1000, 1e10), compute_estimates(1, 0), tolerance=1e-7
    )


def test_models_can_use_every_imputed_statistic(spark, sample_dir, tmp_path):
    modelling.statistic_gap_filling(spark, sample_dir, str(tmp_path))
    imputed_df = spark.read.parquet(str(tmp_path / "city_statistics.parquet"))
    observed_df = market.city_feature_table(spark, sample_dir).where(
        "stat_value IS NOT NULL"
    )
    assert_same_rows(
        imputed_df.where("NOT is_estimate").select(*observed_df.columns),
        observed_df,
        tolerance=0,
    )
    varying_df = market.feature_profile(spark, sample_dir).where(
        "min_value < max_value"
    )
    scores_df = modelling.compare_models(
        spark, sample_dir, statistics_dir=str(tmp_path)
    )
    assert (
        scores_df.where("stage = 'full'").first().n_features
        == varying_df.count()
        > varying_df.where("n_missing = 0").count()
    )


def test_input_statistics_are_never_overwritten(spark, tmp_path):
    with pytest.raises(ValueError, match="another output folder"):
        modelling.statistic_gap_filling(
            spark, write_tables(tmp_path), f"{tmp_path.as_uri()}/"
        )
