"""Per-infant prediction models. One fifth of the patients is held out for evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    col,
    collect_list,
    element_at,
    get,
    lit,
    log,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from sproutline.analytics.individual import value_at_week
from sproutline.models.regression import (
    build_feature_stages,
    fit_log_linear,
    build_fallback_model,
    clamp_sql,
)
from sproutline.plans.series import compute_cohort_means, interpolate_weeks
from sproutline.plans.standards import (
    build_restriction_flags,
    tenth_percentile,
    join_tenth_percentiles,
)
from sproutline.schemas import (
    AGE_DAYS,
    BIRTH,
    CODE,
    HOSPITAL_DAYS,
    MEASURES,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    HEAD_MEASURE,
    WEIGHT_MEASURE,
    SEX,
    SIX_MONTHS,
    MEASURE_COLUMNS,
    LENGTH_MEASURE,
    TERM_DAY,
    TERM_WEEK,
    WEEK,
    WEIGHT,
    Measure,
)

_HOSPITAL_STAY_EXPR = f"sqrt({clamp_sql(HOSPITAL_DAYS, 0, 150)})"
_BASE_FEATURES = {
    "boy": f"{SEX} = 1",
    "stay": _HOSPITAL_STAY_EXPR,
    "stay_unknown": f"{HOSPITAL_DAYS} IS NULL",
}

# Approximate value at term and relative daily growth before term for each measure. Used only to normalise
# measurements taken at different ages; the model's age features correct for the approximation.
TYPICAL_AT_TERM = {
    WEIGHT_MEASURE: (3200, 0.011),
    LENGTH_MEASURE: (49, 0.0032),
    HEAD_MEASURE: (34.5, 0.003),
}

# A weekly value further than this from the infant's median, on the log scale, is treated as a data entry error.
MAX_LOG_DEVIATION = 0.3

_SUMMARY_STATS = ("first", "last", "mean")
SIX_MONTH_FEATURES = {
    **{
        f"{stat}_{m.name}": clamp_sql(f"{stat}_{m.name}", -0.7, 0.5)
        for stat in _SUMMARY_STATS
        for m in MEASURES
    },
    **{
        f"{stat}_age_{power}": f"pow(({TERM_DAY} - {stat}_age) / 30, {power})"
        for stat in _SUMMARY_STATS
        for power in (1, 2)
    },
    **_BASE_FEATURES,
}

ARRIVAL_FEATURES = {
    "weight_margin": clamp_sql("ln(peso_over_p10)", -0.5, 0.7),
    "length_margin": clamp_sql("ln(talla_over_p10)", -0.2, 0.3),
    "head_margin": clamp_sql("ln(pc_over_p10)", -0.2, 0.3),
    "no_curve": "peso_over_p10 IS NULL",
    "uncharted_sex": f"{SEX} NOT IN (1, 2)",
    "gestation": clamp_sql("gestation", 171, 300),
    "oxygen": "oxigenoalaentrada = 1",
    "long_stay": clamp_sql(HOSPITAL_DAYS, 0, 150),
    **_BASE_FEATURES,
}

# Fallbacks for cohorts with no labelled data. A typical infant weighs about 7.3 kg at six months and retains about
# half of their deviation from the typical size at term; restriction on arrival mostly carries over from birth.
SIX_MONTH_FALLBACK = f"7300 * exp(0.5 * coalesce({SIX_MONTH_FEATURES['mean_peso']}, 0))"
ARRIVAL_FALLBACK = (
    f"coalesce(1 / (1 + exp(20 * {ARRIVAL_FEATURES['weight_margin']})), 0.1)"
)


def is_holdout() -> Column:
    """Flag the holdout set: patients whose code is divisible by five."""
    return (col(CODE) % 5 == 0).alias("held_out")


def build_term_features(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Build each cohort patient's features as of the end of the term week, labelled with the six-month weight.

    Each observed week's measurements are projected to term as log ratios to the typical size. The
    features are the first, last and mean of the plausible values, plus the same statistics for age.
    """
    means = compute_cohort_means(
        measurements, patients, WEEK, avg(AGE_DAYS).alias("age")
    )
    early_week = when(
        col("observed") & (col(WEEK) <= TERM_WEEK), struct("age", *MEASURE_COLUMNS)
    )
    profiles = (
        interpolate_weeks(means, [SIX_MONTHS])
        .groupBy(PATIENT_ID, CODE, SEX, HOSPITAL_DAYS)
        .agg(
            sort_array(collect_list(early_week)).alias("early"),
            value_at_week(SIX_MONTHS, col(WEIGHT)).alias("actual_peso"),
        )
    )
    series = {
        "age": col("early.age"),
        **{measure.name: _filter_plausible_at_term(measure) for measure in MEASURES},
    }
    summaries = []
    for name in series:
        mean = aggregate(name, lit(0.0), lambda acc, x: acc + x) / array_size(name)
        values = (element_at(name, 1), element_at(name, -1), mean)
        summaries += [
            value.alias(f"{stat}_{name}") for stat, value in zip(_SUMMARY_STATS, values)
        ]
    measured_early = profiles.filter(array_size("early") > 0).withColumns(series)
    return measured_early.select(
        PATIENT_ID, is_holdout(), "actual_peso", SEX, HOSPITAL_DAYS, *summaries
    )


def _filter_plausible_at_term(measure: Measure) -> Column:
    typical_size, daily_growth = TYPICAL_AT_TERM[measure]
    projected = transform(
        "early",
        lambda week: log(week[measure.column] / typical_size)
        + daily_growth * (TERM_DAY - week["age"]),
    )
    median = get(sort_array(projected), shiftright(array_size("early") - 1, 1))
    return F.filter(
        projected,
        lambda value: value.between(
            median - MAX_LOG_DEVIATION, median + MAX_LOG_DEVIATION
        ),
    )


def train_six_month_weight(features: DataFrame) -> PipelineModel:
    """Train a model that adds ``predicted_peso`` to the output of :func:`build_term_features`."""
    training = features.filter(~col("held_out"))
    return fit_log_linear(
        training,
        SIX_MONTH_FEATURES,
        "actual_peso",
        "predicted_peso",
        SIX_MONTH_FALLBACK,
    )


def score_six_month_weight(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each patient's predicted and actual weight at six months of corrected age."""
    return model.transform(features).select(
        PATIENT_ID, "held_out", "actual_peso", "predicted_peso"
    )


def build_birth_features(
    measurements: DataFrame, patients: DataFrame, percentile_curves: DataFrame
) -> DataFrame:
    """Build each cohort patient's pre-arrival features, labelled with whether they arrive underweight."""
    birth = F.min(
        when(col(MEASUREMENT_NUMBER) == BIRTH, struct(AGE_DAYS, *MEASURE_COLUMNS))
    )
    flagged = build_restriction_flags(
        measurements, patients, percentile_curves, birth=birth
    ).select("*", "birth.*")
    return join_tenth_percentiles(flagged, percentile_curves).select(
        PATIENT_ID,
        is_holdout(),
        "RCEU_Peso",
        SEX,
        HOSPITAL_DAYS,
        "oxigenoalaentrada",
        col(AGE_DAYS).alias("gestation"),
        *(
            try_divide(m.column, tenth_percentile(m)).alias(f"{m.name}_over_p10")
            for m in MEASURES
        ),
    )


def train_arrival_restriction(features: DataFrame) -> PipelineModel:
    """Train a logistic regression for weight restriction on arrival, using :func:`build_birth_features` output."""
    training = features.filter(~col("held_out"))
    if training.isEmpty():
        return build_fallback_model(ARRIVAL_FALLBACK, "risk")
    pipeline = Pipeline(
        stages=[
            *build_feature_stages(ARRIVAL_FEATURES),
            LogisticRegression(regParam=1e-3, tol=1e-7),
        ]
    )
    return pipeline.fit(training.withColumn("label", col("RCEU_Peso").cast("double")))


def score_arrival_restriction(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each patient's ``risk`` of arriving below the tenth weight percentile, and the actual outcome."""
    scored = model.transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("risk", 1 - vector_to_array(col("probability"))[0])
    return scored.select(PATIENT_ID, "held_out", "RCEU_Peso", "risk")
