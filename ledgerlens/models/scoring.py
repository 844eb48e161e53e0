"""Per-city revenue predictions, and a persistable model for batch scoring."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, element_at, lit

from ledgerlens.functions.expressions import collection_literal
from ledgerlens.models.kernel import fit_kernel_svr
from ledgerlens.models.selection import fit_folds
from ledgerlens.models.studies import build_training_data
from ledgerlens.models.svr import LinearSvr
from ledgerlens.models.training import Estimator, as_matrix
from ledgerlens.operators.market.features import (
    FOLDS,
    Scale,
    TrainingTable,
    mean_normalize,
)
from ledgerlens.operators.market.wide import WideTable
from ledgerlens.operators.ordering import number_rows

# The terms are summed in a fixed order, so identical features give identical predictions.
_PREDICTION_EXPR = """aggregate(zip_with(features, model.coefficients, (x, w) -> x * w),
                          model.intercept, (total, term) -> total + term) AS predicted"""
_MODEL_TYPE = "struct<coefficients: array<double>, intercept: double>"


def held_out_residuals(table: TrainingTable, estimator: Estimator) -> DataFrame:
    """Return each city's out-of-fold residual, ranked with the largest revenue shortfall first."""
    cities_df, fits = table.in_folds(), []
    if table.size >= FOLDS:
        with build_training_data(table).cached() as data:
            fits = fit_folds(estimator, data, range(1, FOLDS + 1))
    else:
        cities_df = cities_df.where("false")
    models = [
        {"coefficients": fit.coefficients.tolist(), "intercept": fit.intercept}
        for fit in fits
    ]
    residuals_df = (
        cities_df.withColumn(
            "model",
            element_at(
                collection_literal(models, f"array<{_MODEL_TYPE}>"), col("fold")
            ),
        )
        .selectExpr("city", "fold", "revenue", _PREDICTION_EXPR)
        .selectExpr("*", "revenue - predicted AS residual")
    )
    return number_rows(residuals_df, "shortfall_rank", "residual", "city").rows


def kernel_predictions(
    table: TrainingTable,
    svr: LinearSvr,
    gamma: float | None = None,
    landmarks: int | None = None,
) -> DataFrame:
    """Predict each training city's revenue using support vector regression with a Gaussian kernel."""
    spark = table.rows.sparkSession
    schema = "city STRING, revenue DOUBLE, predicted DOUBLE"
    if not (table.size and table.scales):
        return spark.createDataFrame([], f"{schema}, r2 DOUBLE")
    with build_training_data(table).cached() as data:
        (fit,) = fit_kernel_svr(
            table, data, svr, gamma=gamma, landmarks=landmarks
        ).values()
    broadcast_fit = spark.sparkContext.broadcast(fit)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predicted = broadcast_fit.value.predict(as_matrix(batch["features"]))
            yield batch.select(["city", "revenue"]).append_column(
                "predicted", pa.array(predicted)
            )

    return table.rows.mapInArrow(predict_batches, schema).withColumn(
        "r2", lit(fit.r2).cast("double")
    )


def fit_scoring_model(table: TrainingTable, estimator: Estimator) -> DataFrame:
    """Fit on all cities and return the model with the scaling parameters needed to score raw statistics."""
    rows = []
    if table.size and table.scales:
        with build_training_data(table).cached() as data:
            (fit,) = fit_folds(estimator, data)
        terms = zip(table.scales, fit.coefficients.tolist())
        rows = [(*scale, coefficient, fit.intercept) for scale, coefficient in terms]
    schema = "statistic STRING, center DOUBLE, span DOUBLE, coefficient DOUBLE, intercept DOUBLE"
    return table.rows.sparkSession.createDataFrame(rows, schema)


def predict(cities: WideTable, model_df: DataFrame) -> DataFrame:
    """Apply a model from :func:`fit_scoring_model`. A city missing any of the model's statistics gets null."""
    terms = sorted(model_df.collect())
    scaled_df = mean_normalize(
        cities, [Scale(term.statistic, term.center, term.span) for term in terms]
    ).rows
    intercept = terms[0].intercept if terms else None
    model_col = collection_literal(
        {"coefficients": [t.coefficient for t in terms], "intercept": intercept},
        _MODEL_TYPE,
    )
    return (
        scaled_df.select(
            "city", col("vector").alias("features"), model_col.alias("model")
        )
        .where("model.intercept IS NOT NULL")
        .selectExpr("city", _PREDICTION_EXPR)
    )


def rank_prospects(
    cities: WideTable, measures_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Rank cities without stores by predicted revenue, highest first."""
    prospects = WideTable(
        cities.names, cities.rows.join(measures_df, "city", "left_anti")
    )
    return number_rows(
        predict(prospects, model_df), "prospect_rank", desc("predicted"), "city"
    ).rows
