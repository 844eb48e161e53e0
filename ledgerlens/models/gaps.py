"""Impute a city's missing statistics from its observed ones.

Each statistic with missing values gets its own ridge model, fitted on the cities where it is observed. Tasks compute
partial moments for all models in one pass, then one task per model merges them and solves for the coefficients. Only
the coefficients are collected to the driver; imputed values are computed on the executors.
"""

import pickle
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.functions.expressions import collection_literal
from ledgerlens.models.least_squares import Ridge
from ledgerlens.models.training import NO_HOLDOUT, FitTask, Moments, as_matrix
from ledgerlens.operators.market.wide import WideTable
from ledgerlens.session import ship_package

# Maximum total number of moment matrix entries for the models fitted in one pass.
_MATRIX_ENTRIES = 1 << 23
_MODEL_SCHEMA = (
    "slot INT, coefficients ARRAY<DOUBLE>, intercept DOUBLE, n_known BIGINT, r2 DOUBLE"
)

_Batches = Iterator[pa.RecordBatch]


class ImputationResult(NamedTuple):
    # One row per city and statistic, excluding all-null statistics: ``stat_value``, ``is_estimate`` and, for
    # imputed values, the model's training row count ``n_known`` and training ``r2``.
    values: DataFrame
    # Statistics excluded because they have no observed values.
    left_out: DataFrame


def impute_missing_values(
    cities: WideTable, profile: DataFrame, ridge: Ridge = Ridge()
) -> ImputationResult:
    """Impute missing values in ``cities`` using their feature ``profile``. Both inputs should be materialized.

    Missing predictors are filled with the observed mean, so no imputed value depends on another.
    """
    # Clamp the mean so that rounding error cannot shift it for a constant statistic.
    mean_expr = "least(greatest(mean_value, min_value), max_value)"
    stats = sorted(
        profile.where("n_present > 0")
        .selectExpr("statistic", mean_expr, "n_missing")
        .collect()
    )
    slots = {name: slot for slot, name in enumerate(cities.names)}
    terms = [{"slot": slots[name], "mean": mean} for name, mean, _ in stats]
    rows = cities.rows.withColumn(
        "terms", collection_literal(terms, "array<struct<slot: int, mean: double>>")
    ).selectExpr(
        "city",
        "terms",
        "transform(terms, t -> vector[t.slot]) AS vector",
        "transform(terms, t -> coalesce(vector[t.slot] - t.mean, double('nan'))) AS centred",
    )
    models = _fit(
        rows.select("centred"),
        len(stats),
        [slot for slot, row in enumerate(stats) if row.n_missing],
        ridge,
    )
    prediction_expr = """aggregate(zip_with(centred, model.coefficients, (x, w) -> nanvl(x, 0D) * w),
                            model.intercept, (total, term) -> total + term) + terms[slot].mean"""
    values = (
        rows.selectExpr("*", "posexplode(vector) AS (slot, value)")
        .withColumn(
            "statistic",
            WideTable([row.statistic for row in stats], rows).name_of("slot"),
        )
        .withColumn(
            "models",
            collection_literal(
                [models.get(slot) for slot in range(len(stats))],
                f"array<struct<{_MODEL_SCHEMA}>>",
            ),
        )
        .selectExpr(
            "* EXCEPT (models)", "IF(value IS NULL, models[slot], NULL) AS model"
        )
        .selectExpr(
            "city",
            "statistic",
            f"coalesce(value, {prediction_expr}) AS stat_value",
            "value IS NULL AS is_estimate",
            "model.n_known",
            "model.r2",
        )
    )
    return ImputationResult(
        values, profile.where("n_present = 0").select("statistic", "n_missing")
    )


def _fit(
    centred: DataFrame, width: int, slots: Sequence[int], ridge: Ridge
) -> dict[int, dict]:
    ship_package(centred.sparkSession)

    def fit_group(key: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
        partial_moments = (
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["moments"]
        )
        yield _fit_slot_model(key[0].as_py(), reduce(add, partial_moments), ridge)

    models_per_pass = max(1, _MATRIX_ENTRIES // max(width, 1) ** 2)
    models = {}
    for start in range(0, len(slots), models_per_pass):
        moments = centred.mapInArrow(
            partial(_compute_slot_moments, slots[start : start + models_per_pass]),
            "slot INT, moments BINARY",
        )
        models |= {
            row.slot: row.asDict()
            for row in moments.groupBy("slot")
            .applyInArrow(fit_group, _MODEL_SCHEMA)
            .collect()
        }
    return models


def _compute_slot_moments(slots: Sequence[int], batches: _Batches) -> _Batches:
    """Compute moments for each slot over the rows where it is observed, appending its value as the target column."""
    totals: dict[int, Moments] = {}
    for batch in batches:
        centred = as_matrix(batch["centred"])
        filled = np.where(np.isnan(centred), 0.0, centred)
        for slot in slots:
            if len(train_rows := filled[~np.isnan(centred[:, slot])]):
                batch_moments = Moments.of(
                    np.column_stack([train_rows, train_rows[:, slot]])
                )
                totals[slot] = (
                    totals[slot] + batch_moments if slot in totals else batch_moments
                )
    for slot, total in totals.items():
        yield pa.record_batch(
            {"slot": pa.array([slot], pa.int32()), "moments": [pickle.dumps(total)]}
        )


def _fit_slot_model(slot: int, moments: Moments, ridge: Ridge) -> pa.RecordBatch:
    predictors = tuple(
        feature for feature in range(len(moments.mean) - 1) if feature != slot
    )
    fit = ridge.fit_moments(moments, FitTask(NO_HOLDOUT, predictors))
    return pa.record_batch(
        {
            "slot": pa.array([slot], pa.int32()),
            "coefficients": [np.insert(fit.coefficients, slot, 0.0)],
            "intercept": [fit.intercept],
            "n_known": [moments.count],
            "r2": pa.array([moments.r2(fit)], pa.float64()),
        }
    )
