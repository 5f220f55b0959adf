"""Estimate the effect of exclusive breastfeeding on size at six months of corrected age.

A crude comparison is biased by confounding between feeding groups and by loss to follow-up.
This estimator is doubly robust (Bang and Robins, Biometrics 2005). A propensity model gives each infant's
probability of being observed in each feeding group; weighting each infant by the probability of the opposite
group balances the two (overlap weights: Li, Morgan and Zaslavsky, JASA 2018). An outcome model is fitted on
the same covariates, and the groups are compared on its residuals. The effect applies to the overlap population:
infants who could have been fed either way. The study is observational, so unmeasured confounding remains.
"""

from __future__ import annotations

from functools import partial, reduce
from statistics import NormalDist

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from sproutline.analytics.individual import value_at_week
from sproutline.functions.bands import in_curve_unit, z_score
from sproutline.functions.plausibility import (
    IMPLAUSIBLE_DEVIATIONS,
    plausibility_weight,
)
from sproutline.functions.values import all_not_null
from sproutline.models.regression import build_feature_stages, clamp_sql
from sproutline.plans.series import (
    compute_cohort_means,
    interpolate_weeks,
    unpivot_measures,
)
from sproutline.plans.standards import join_sd_curves
from sproutline.schemas import (
    AGE_DAYS,
    BIRTH,
    FEEDING_ANSWERS,
    HOSPITAL_DAYS,
    MEASURES,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    SEX,
    SEX_NAMES,
    SITE,
    SIX_MONTHS,
    MEASURE_COLUMNS,
    WEEK,
)
from sproutline.storage import ScratchDir, materialise, run_concurrently

EXPOSURES = tuple(exclusive_field for exclusive_field, _ in FEEDING_ANSWERS.values())

_WEEKS_EARLY = f"(280 - {clamp_sql('gestation', 171, 300)}) / 7"
COVARIATES = {
    "weeks_early": _WEEKS_EARLY,
    "weeks_early_squared": f"pow({_WEEKS_EARLY} - 6, 2)",
    **{f"birth_{m.name}": f"tanh(birth_z_{m.name} / 10)" for m in MEASURES},
    "birth_uncharted": "birth_z_peso IS NULL",
    "boy": f"{SEX} = 1",
    "oxygen": "oxigenoalaentrada = 1",
    "no_oxygen": "oxigenoalaentrada = 0",
    "stay": f"sqrt({clamp_sql(HOSPITAL_DAYS, 0, 150)})",
    "stay_unknown": f"{HOSPITAL_DAYS} IS NULL",
}

# Use the maximum vector size so that every site gets its own indicator.
_ALL_SITES = 2**31 - 1

_NOT_EXCLUSIVE = 0.0
_EXCLUSIVE = 1.0
_UNSEEN = 2.0
_OUTCOME_COLUMNS = {measure: f"z_{measure.name}" for measure in MEASURES}
_MEASURE_NAMES = [measure.name for measure in MEASURES]


def build_study_subjects(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Return covariates, exposures, and z-scores at birth and six months for each cohort patient of known sex.

    The six-month scores ``z_<measure>`` are null for patients lost to follow-up before then.
    """
    sizes = struct(AGE_DAYS, *MEASURE_COLUMNS)
    birth = F.min(when(col(MEASUREMENT_NUMBER) == BIRTH, sizes)).alias("birth")
    patient_columns = [
        PATIENT_ID,
        SEX,
        SITE,
        HOSPITAL_DAYS,
        "oxigenoalaentrada",
        *EXPOSURES,
    ]
    timepoints = {"birth_z": F.min("birth"), "z": value_at_week(SIX_MONTHS, sizes)}
    timepoint_sizes = (
        interpolate_weeks(
            compute_cohort_means(
                measurements, patients.filter(col(SEX).isin(*SEX_NAMES)), WEEK, birth
            ),
            [SIX_MONTHS],
        )
        .groupBy(*patient_columns)
        .agg(
            *(
                sizes_expr.alias(timepoint)
                for timepoint, sizes_expr in timepoints.items()
            )
        )
        .unpivot(patient_columns, list(timepoints), "moment", "sizes")
        .select("*", "sizes.*")
    )
    scores = {
        measure.name: z_score(in_curve_unit(measure), col(measure.name))
        for measure in MEASURES
    }

    def value_at(timepoint: str, name: str) -> Column:
        return F.max(when(col("moment") == timepoint, col(name)))

    score_columns = (
        value_at(timepoint, name).alias(f"{timepoint}_{name}")
        for timepoint in timepoints
        for name in scores
    )
    scored = join_sd_curves(timepoint_sizes, sd_curves).withColumns(scores)
    return scored.groupBy(*patient_columns).agg(
        value_at("birth_z", AGE_DAYS).alias("gestation"), *score_columns
    )


def estimate_breastfeeding_effects(
    subjects: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Estimate the effect of exclusive breastfeeding on z-scores for each ``exposure`` and ``measure``.

    ``subjects`` is the materialised output of :func:`build_study_subjects`. Each result row has both group sizes,
    the crude difference, and the adjusted ``effect`` with its standard error and confidence interval. The
    exposure at term precedes all the growth it is compared with; later exposures may partly follow that growth.
    Outcomes are weighted by ``plausibility_weight``, and ``implausible`` counts those with a weight below 0.5.
    Estimates are null if either group is empty, and empty input returns no rows.
    """
    spark = subjects.sparkSession
    with ScratchDir(spark) as scratch:
        encoded = scratch.keep(
            subjects if subjects.isEmpty() else _with_covariates(subjects)
        )
        arm_stats = run_concurrently(
            spark,
            *(
                partial(_compute_adjusted_group_stats, encoded, exposure, scratch)
                for exposure in EXPOSURES
            ),
        )

    def get_stat(arm: float, name: str) -> Column:
        return F.max(when(col("arm") == arm, col(name)))

    margin = NormalDist().inv_cdf((1 + confidence) / 2) * col("std_error")
    return (
        reduce(DataFrame.unionByName, arm_stats)
        .groupBy("exposure", "measure")
        .agg(
            coalesce(get_stat(_EXCLUSIVE, "patients"), lit(0)).alias("exclusive"),
            coalesce(get_stat(_NOT_EXCLUSIVE, "patients"), lit(0)).alias(
                "not_exclusive"
            ),
            F.sum(when(col("arm") != _UNSEEN, col("implausible")).otherwise(0)).alias(
                "implausible"
            ),
            (get_stat(_EXCLUSIVE, "crude") - get_stat(_NOT_EXCLUSIVE, "crude")).alias(
                "crude_difference"
            ),
            (
                get_stat(_EXCLUSIVE, "adjusted") - get_stat(_NOT_EXCLUSIVE, "adjusted")
            ).alias("effect"),
            sqrt(
                get_stat(_EXCLUSIVE, "variance") + get_stat(_NOT_EXCLUSIVE, "variance")
            ).alias("std_error"),
        )
        .withColumns(
            {"ci_low": col("effect") - margin, "ci_high": col("effect") + margin}
        )
    )


def _with_covariates(subjects: DataFrame) -> DataFrame:
    """Return exposures and outcomes, with all covariates assembled into the ``background`` vector."""
    site_encoder = CountVectorizer(
        inputCol="site", outputCol="site_indicators", vocabSize=_ALL_SITES
    )
    assembler = VectorAssembler(
        inputCols=["features", "site_indicators"], outputCol="background"
    )
    with_site = subjects.withColumn("site", array(col(SITE).cast("string")))
    encoder = Pipeline(
        stages=[site_encoder, *build_feature_stages(COVARIATES), assembler]
    ).fit(with_site)
    return encoder.transform(with_site).select(
        "background", *EXPOSURES, *_OUTCOME_COLUMNS.values()
    )


def _compute_adjusted_group_stats(
    described: DataFrame, exposure: str, scratch: ScratchDir
) -> DataFrame:
    """Compute the crude mean, and the weighted mean residual with its variance, per feeding group and measure."""
    is_observed = col(exposure).isin(_NOT_EXCLUSIVE, _EXCLUSIVE) & all_not_null(
        _OUTCOME_COLUMNS.values()
    )
    infants = described.withColumn(
        "arm", when(is_observed, col(exposure)).otherwise(_UNSEEN)
    )
    if infants.filter(is_observed).select("arm").distinct().count() == 2:
        residuals, dof_correction = _compute_residuals(infants, scratch)
    else:
        residuals = infants.withColumns(
            dict.fromkeys(["overlap", *_MEASURE_NAMES], lit(None).cast("double"))
        )
        dof_correction = 1.0

    score, residual = col("score"), col("rest")
    plausibility = nullif(plausibility_weight(score), lit(0.0))
    weight = col("overlap") * plausibility
    mean = try_divide(F.sum(weight * residual), F.sum(weight))
    sum_of_squares = (
        F.sum((weight * residual) ** 2)
        - 2 * mean * F.sum(weight**2 * residual)
        + mean**2 * F.sum(weight**2)
    )
    outcomes = unpivot_measures(
        score=lambda m: col(_OUTCOME_COLUMNS[m]), rest=lambda m: col(m.name)
    )
    arm_stats = (
        residuals.select(lit(exposure).alias("exposure"), "arm", "overlap", outcomes)
        .groupBy("exposure", "arm", "measure")
        .agg(
            count("*").alias("patients"),
            count_if(F.abs(score) > IMPLAUSIBLE_DEVIATIONS).alias("implausible"),
            (F.sum(plausibility * score) / F.sum(plausibility)).alias("crude"),
            mean.alias("adjusted"),
            try_divide(dof_correction * sum_of_squares, F.sum(weight) ** 2).alias(
                "variance"
            ),
        )
    )
    return materialise(arm_stats)


def _compute_residuals(
    infants: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, float]:
    """Compute ``overlap`` weights and covariate-adjusted residuals per measure for the observed infants.

    Residuals underestimate the true errors because the regression consumes degrees of freedom, so the
    variance correction factor is also returned.
    """
    propensity_model = LogisticRegression(
        featuresCol="background", labelCol="arm", regParam=0.002, tol=1e-4
    ).fit(infants)
    propensities = vector_to_array(col("probability"))
    overlap = get(propensities, 1 - col("arm").cast("int")) / (
        propensities[0] + propensities[1]
    )
    weighted = propensity_model.transform(
        infants.filter(col("arm") != _UNSEEN)
    ).withColumn("overlap", overlap)
    assembler = VectorAssembler(inputCols=["arm", "background"], outputCol="causes")
    assembled = residuals = scratch.keep(
        assembler.transform(weighted).select(
            "arm", "overlap", "causes", *_OUTCOME_COLUMNS.values()
        )
    )
    for measure, outcome in _OUTCOME_COLUMNS.items():
        estimator = LinearRegression(
            featuresCol="causes",
            labelCol=outcome,
            predictionCol=measure.name,
            regParam=1e-4,
        )
        training_data = assembled.withColumn(
            "trust", plausibility_weight(col(outcome))
        ).filter("trust > 0")
        model = estimator.setWeightCol("trust").fit(training_data)
        baseline_prediction = col(measure.name) - float(model.coefficients[0]) * col(
            "arm"
        )
        residuals = model.transform(residuals).withColumn(
            measure.name, col(outcome) - baseline_prediction
        )
    return residuals, model.summary.numInstances / max(
        model.summary.degreesOfFreedom, 1
    )
