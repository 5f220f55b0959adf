"""Impute birth length and head circumference from weight, gestational age and sex.

Patients without a newborn exam have no valid birth row and would otherwise be excluded from the cohort.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, substring, when

from sproutline.functions.plausibility import MIN_AGE_DAYS, is_plausible
from sproutline.models.regression import fit_log_linear, clamp_sql
from sproutline.plans.records import flatten_documents
from sproutline.schemas import (
    BIRTH_WEIGHT,
    GESTATION_DAYS,
    PATIENT_ID,
    HEAD_MEASURE,
    WEIGHT_MEASURE,
    SEX,
    LENGTH_MEASURE,
)
from sproutline.storage import run_concurrently

EXAM_FIELDS = {LENGTH_MEASURE: "ERN_Talla", HEAD_MEASURE: "ERN_PC"}

# Documents whose ID ends in one of these digits are held out of training for evaluation.
HOLDOUT_DIGITS = ("0", "5", "a")

# Maximum plausible birth weight. Above it, the estimate ignores weight and relies on gestational age.
_MAX_GRAMS = 6000
_LOG_WEIGHT_EXPR = (
    f"if({BIRTH_WEIGHT} <= {_MAX_GRAMS}, ln({BIRTH_WEIGHT} / 2000), NULL)"
)
_LOG_GESTATION_EXPR = f"ln({clamp_sql(GESTATION_DAYS, MIN_AGE_DAYS, 300)} / 240)"
BIRTH_FEATURE_EXPRS = {
    "weight": _LOG_WEIGHT_EXPR,
    "weight_squared": f"pow({_LOG_WEIGHT_EXPR}, 2)",
    "maturity": _LOG_GESTATION_EXPR,
    "maturity_squared": f"pow({_LOG_GESTATION_EXPR}, 2)",
    "mistyped": f"{BIRTH_WEIGHT} > {_MAX_GRAMS}",
    "maturity_alone": f"if({BIRTH_WEIGHT} > {_MAX_GRAMS}, {_LOG_GESTATION_EXPR}, 0)",
    "boy": f"{SEX} = 1",
    "girl": f"{SEX} = 2",
}

# Fallback for collections with no usable exam: approximate measurements of a 2 kg newborn, scaled by weight.
FALLBACK_EXPRS = {
    LENGTH_MEASURE: f"44 * exp(0.3 * coalesce({_LOG_WEIGHT_EXPR}, 0))",
    HEAD_MEASURE: f"31 * exp(0.25 * coalesce({_LOG_WEIGHT_EXPR}, 0))",
}


def select_plausible_births(documents: DataFrame) -> DataFrame:
    """Select births with a plausible weight and gestational age, setting implausible exam measures to null."""
    observed = (
        when(is_plausible(field, measure), col(field)).alias(f"observed_{measure.name}")
        for measure, field in EXAM_FIELDS.items()
    )
    held_out = substring(PATIENT_ID, -1, 1).isin(*HOLDOUT_DIGITS).alias("held_out")
    return (
        flatten_documents(documents)
        .filter(
            is_plausible(BIRTH_WEIGHT, WEIGHT_MEASURE)
            & (col(GESTATION_DAYS) >= MIN_AGE_DAYS)
        )
        .select(PATIENT_ID, held_out, *observed, BIRTH_WEIGHT, GESTATION_DAYS, SEX)
    )


def estimate_birth_measures(births: DataFrame) -> DataFrame:
    """Fit on the output of :func:`select_plausible_births` and predict both measures, clamped to a plausible minimum."""
    fit_model = partial(
        fit_log_linear, births.filter(~col("held_out")), BIRTH_FEATURE_EXPRS
    )
    fit_tasks = (
        partial(
            fit_model, f"observed_{m.name}", f"estimated_{m.name}", FALLBACK_EXPRS[m]
        )
        for m in EXAM_FIELDS
    )
    estimated = births
    for measure, model in zip(
        EXAM_FIELDS, run_concurrently(births.sparkSession, *fit_tasks)
    ):
        name = f"estimated_{measure.name}"
        lower_bound = lit(measure.plausible_above + 0.1)
        estimated = model.transform(estimated).withColumn(
            name, greatest(name, lower_bound)
        )
    return estimated.drop(BIRTH_WEIGHT, GESTATION_DAYS, SEX)


def completed_birth_measures(estimates: DataFrame) -> DataFrame:
    """Fill missing newborn exam measures with estimates and flag each imputed value."""
    columns = []
    for measure, field in EXAM_FIELDS.items():
        observed = col(f"observed_{measure.name}")
        columns.append(coalesce(observed, f"estimated_{measure.name}").alias(field))
        columns.append(observed.isNull().alias(f"{field}_estimated"))
    return estimates.select(PATIENT_ID, *columns)
