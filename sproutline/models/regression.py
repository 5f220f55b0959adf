"""Regression pipelines that include their feature definitions, so that a saved model can score raw rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

log = logging.getLogger(__name__)


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""


def clamp_sql(expression: str, low: float, high: float) -> str:
    """Return SQL that clamps a value to limit the leverage of data entry errors. Nulls are preserved."""
    return f"CASE WHEN {expression} < {low} THEN {low} WHEN {expression} > {high} THEN {high} ELSE {expression} END"


def build_feature_stages(features: Mapping[str, str]) -> list[Transformer]:
    """Build stages that assemble named SQL expressions into the ``features`` vector, filling nulls with 0."""
    columns = ", ".join(
        f"coalesce(double({sql}), 0) AS feature_{name}"
        for name, sql in features.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"feature_{name}" for name in features], outputCol="features"
        ),
    ]


def build_fallback_model(formula: str, prediction: str) -> PipelineModel:
    """Build a model from a fixed SQL formula, for use when there is no training data."""
    log.warning("No examples from which to learn %s; using a rule of thumb", prediction)
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double({formula}) AS {prediction} FROM __THIS__"
            )
        ]
    )


def fit_log_linear(
    rows: DataFrame,
    features: Mapping[str, str],
    label: str,
    prediction: str,
    fallback: str,
    refits: int = 2,
) -> PipelineModel:
    """Fit a linear model to the log of a positive ``label``; the model adds ``prediction`` in the label's unit.

    Each refit downweights rows by their previous residual (Cauchy weights), which limits the influence
    of mistyped labels. Predictions are clamped to the range predicted for the training rows, so unseen
    feature combinations cannot produce extreme values. The fit uses no sampling and is deterministic.
    If no rows are labelled, return :func:`build_fallback_model` for the ``fallback`` formula.
    """
    stages = build_feature_stages(features)
    labelled = rows.filter(col(label) < float("inf"))
    if labelled.isEmpty():
        return build_fallback_model(fallback, prediction)
    training = (
        PipelineModel(stages)
        .transform(labelled)
        .select("features", F.log(label).alias("label"))
    )
    estimator = LinearRegression(
        solver="normal", regParam=1e-6, weightCol="weight", predictionCol="log_estimate"
    )
    model = estimator.fit(training.withColumn("weight", lit(1.0)))
    for _ in range(refits):
        scored = model.transform(training)
        residual = F.abs(col("label") - col("log_estimate"))
        scale = 2.5 * scored.agg(avg(residual)).first()[0] + 1e-9
        model = estimator.fit(
            scored.select(
                "features", "label", (1 / (1 + (residual / scale) ** 2)).alias("weight")
            )
        )

    log_bounds = (
        model.transform(training)
        .agg(F.min("log_estimate"), F.max("log_estimate"))
        .first()
    )
    estimate = f"exp({clamp_sql('log_estimate', *log_bounds)})"
    temp_columns = ", ".join(
        ["features", "log_estimate", *(f"feature_{name}" for name in features)]
    )
    output_stage = SQLTransformer(
        statement=f"SELECT * EXCEPT ({temp_columns}), {estimate} AS {prediction} FROM __THIS__"
    )
    return PipelineModel([*stages, model, output_stage])
