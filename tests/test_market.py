"""Test city tables, store blocks and correlations on small datasets with known results."""

import numpy as np
import pandas as pd
import pytest

from ledgerlens.definitions import build_definition_sql
from ledgerlens.plans import market
from ledgerlens.policy import StoreLayout
from tests.builders import (
    CLUSTER_SETTINGS,
    make_city_statistics,
    make_store_measures,
    write_tables,
)
from tests.comparison import assert_matches_sql, assert_same_rows

STATISTICS = make_city_statistics(
    [
        ("A", "pop", 9),
        *((city, "flat", 5) for city in "ABCD"),
        *zip("ABD", ["income"] * 3, [4, 3, 1]),
        *zip("ABCD", ["pop"] * 4, [1, 2, 3, 4]),
        ("Z", "remote", 1),
    ]
)
STORES = make_store_measures(
    row
    for city, revenue, store_count in zip("ABCDA", [2, 4, 6, 8, 99], [1, 3, 2, 4, 99])
    for row in [(city, "Faturamento", revenue), (city, "Lojas", store_count)]
)


def test_correlations_are_ranked_by_strength_and_written_as_matrix(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables", city_statistics=STATISTICS, store_measures=STORES
    )
    report_df = market.correlation_report(
        spark, input_dir, str(tmp_path), StoreLayout(block_size=2), "csv"
    )
    assert_same_rows(
        report_df.select("corr_rank", "label", "n_cities", "r"),
        [
            (1, "Faturamento vs. income", 3, -1),
            (2, "Faturamento vs. pop", 4, 1),
            (3, "Lojas vs. income", 3, -13 / 14),
            (4, "Lojas vs. pop", 4, 0.8),
            (5, "Faturamento vs. flat", 4, None),
            (6, "Faturamento vs. remote", 0, None),
            (7, "Lojas vs. flat", 4, None),
            (8, "Lojas vs. remote", 0, None),
        ],
    )
    matrix_pdf = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("correlation_matrix/*.csv")))
    )
    assert list(matrix_pdf.columns) == ["statistic", "Faturamento", "Lojas"]
    assert list(matrix_pdf.statistic) == ["flat", "income", "pop", "remote"]
    assert list(matrix_pdf.Lojas) == pytest.approx(
        [np.nan, -13 / 14, 0.8, np.nan], nan_ok=True
    )


def test_pivot_supports_arbitrary_statistic_names(as_on_a_cluster, spark, tmp_path):
    names = [
        "",
        "${env:HOME}",
        "City",
        "POP",
        "a.b, `c` (%)",
        "id",
        "it's \\",
        "pop",
        "￮",
        "😀",
    ]
    entries = [
        (city, name, value) for city in "CAB" for value, name in enumerate(names)
    ]
    input_dir = write_tables(
        tmp_path / "tables", city_statistics=make_city_statistics(entries)
    )
    assert_same_rows(
        market.city_feature_table(spark, input_dir, str(tmp_path)), entries
    )
    wide_pdf = pd.read_parquet(tmp_path / "city_features")
    assert wide_pdf.to_numpy().tolist() == [
        [city, *range(len(names))] for city in "ABC"
    ]
    assert {"City (2)", "POP", "pop (2)", "a.b, `c` (%)"} < set(wide_pdf.columns)
    schema = spark.read.parquet(str(tmp_path / "city_features")).schema
    assert [field.metadata.get("name", field.name) for field in schema[1:]] == names


def test_exceeding_pivot_limit_raises_instead_of_truncating(spark, settings, tmp_path):
    input_dir = write_tables(tmp_path, city_statistics=STATISTICS)
    with settings({"spark.sql.pivotMaxValues": "3"}), pytest.raises(
        ValueError, match="pivotMaxValues"
    ):
        market.city_feature_table(spark, input_dir)


def test_blocks_are_assigned_by_row_position_within_each_file(
    as_on_a_cluster, spark, tmp_path
):
    first_rows = [
        ("A", "x", 1),
        ("B", "y", 2),
        (None, "x", 3),
        (None, "x", 4),
        ("C", "y", 5),
        ("C", "x", 6),
    ]
    first_rows += [("D", "y", "inf"), ("D", "x", 8), ("D", "x", "nan"), ("E", "x", 10)]
    second_rows = [("D", None, 11), ("D", "z", 12), ("D", "y", None)]
    second_rows += [("F", None, 14), ("F", "z", 15), ("F", "y", 16)]
    interleaved = [
        row
        for a, b in zip(first_rows, second_rows)
        for row in ((*a, "one"), (*b, "two"))
    ]
    rows = make_store_measures(
        [*interleaved, *((*row, "one") for row in first_rows[6:])]
    )
    input_dir = write_tables(tmp_path, store_measures=rows[::-1])
    assert_same_rows(
        market.store_measure_table(spark, input_dir),
        [
            ("A", "x", 3),
            ("A", "y", 2),
            ("D", "z", 12),
            ("D", "y", None),
            ("F", "z", 15),
            ("F", "y", 16),
        ],
    )
    assert_same_rows(
        market.store_block_audit(spark, input_dir).select(
            "source_file", "city", "fault"
        ),
        [
            ("one", "A", "mixed_city"),
            ("one", None, "no_city"),
            ("one", "D", "measure_mismatch"),
            ("one", "D", "missing_value"),
            ("one", "D", "repeated_city"),
            ("one", "E", "short_block"),
            ("two", "D", "missing_value"),
        ],
    )


def test_statistic_revisions_with_skewed_key(as_on_a_cluster, spark, tmp_path):
    values = np.random.default_rng(0).choice([1, 1, 2, None, np.nan, -np.inf], 3000)
    entries = [
        ("hot" if i % 4 else f"c{i % 400}", "s", value)
        for i, value in enumerate(values)
    ]
    input_dir = write_tables(tmp_path, city_statistics=make_city_statistics(entries))
    assert_matches_sql(
        market.statistic_revisions(spark, input_dir),
        build_definition_sql("statistic_revisions"),
        input_dir,
    )


def test_collinearity_is_numerically_stable_and_uses_pairwise_complete_cities(
    spark, settings, tmp_path
):
    base = np.random.default_rng(4).integers(0, 100, (40, 3)).astype(float)
    features_pdf = pd.DataFrame(
        {"far": 1e9 + base[:, 0], "gappy": base[:, 1], "spiked": base.sum(axis=1) / 7}
    )
    features_pdf["steady"] = 0.1
    features_pdf.loc[:9, "gappy"], features_pdf.loc[0, ["spiked", "steady"]] = (
        np.nan,
        1e15,
    )
    entries = make_city_statistics(
        (*key, value) for key, value in features_pdf.stack().items()
    )
    expected = features_pdf.assign(far=base[:, 0]).corr()
    for overrides in ({}, CLUSTER_SETTINGS):
        with settings(overrides):
            pairs_df = market.feature_collinearity(
                spark, write_tables(tmp_path, city_statistics=entries)
            )
            actual = {row[:2]: row.r for row in pairs_df.collect()}
        assert actual.pop(("gappy", "steady")) is None
        assert actual == pytest.approx(
            {pair: expected.loc[pair] for pair in actual}, abs=1e-8
        )


def test_city_alignment_suggests_spelling_for_unmatched_store_city(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        city_statistics=make_city_statistics(
            (city, "pop", 1) for city in ("São Tomé", "são tomé", "Blank")
        ),
        store_measures=make_store_measures(
            [(" SÃO TOMÉ", "Faturamento", 1), ("Blank", "Faturamento", None)]
        ),
    )
    assert_same_rows(
        market.city_alignment_audit(spark, input_dir, StoreLayout(block_size=1)),
        [
            (" SÃO TOMÉ", "no_statistics", "São Tomé"),
            ("São Tomé", "no_stores", None),
            ("são tomé", "no_stores", None),
            ("Blank", "no_revenue", None),
        ],
    )
