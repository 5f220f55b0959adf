"""Patient-level analytics: follow-up, z-scores, growth velocity, milestones and low-weight episodes."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from sproutline.functions.bands import (
    INNER_DEVIATIONS,
    TOLERANCE,
    in_curve_unit,
    count_thresholds_reached,
    z_score,
)
from sproutline.functions.dates import completed_weeks
from sproutline.functions.plausibility import (
    IMPLAUSIBLE_DEVIATIONS,
    plausibility_weight,
    is_valid_measurement,
)
from sproutline.functions.values import first_true_key
from sproutline.plans.series import (
    compute_cohort_means,
    build_cohort_weeks,
    interpolate_weeks,
    compute_observed_means,
)
from sproutline.plans.standards import join_sd_curves
from sproutline.plans.validation import (
    filter_to_cohort,
    milestone_aggregates,
    filter_valid_measurements,
    validated_measurements,
)
from sproutline.schemas import (
    AGE_DAYS,
    ARRIVAL,
    HEAD_CIRCUMFERENCE,
    LENGTH,
    MEASURES,
    MILESTONE_WEEKS,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    WEIGHT_MEASURE,
    SEX,
    SITE,
    SIX_MONTHS,
    TERM_DAY,
    TERM_WEEK,
    WEEK,
    WEIGHT,
)
from sproutline.storage import materialise

EARLY_GAIN_LAST_DAY = TERM_DAY + 28


def followup_span(measurements: DataFrame) -> DataFrame:
    """Return each patient's follow-up span, with counts of observed and interpolated weeks."""
    valid_week = when(is_valid_measurement(), completed_weeks(col(AGE_DAYS))).alias(
        WEEK
    )
    gap = col(WEEK) - lag(WEEK).over(Window.partitionBy(PATIENT_ID).orderBy(WEEK)) - 1
    weekly_counts = (
        measurements.groupBy(PATIENT_ID, valid_week)
        .count()
        .withColumn("gap", coalesce(gap, lit(0)))
    )
    return weekly_counts.groupBy(PATIENT_ID).agg(
        F.sum("count").alias("measurements"),
        F.sum(when(isnull(WEEK), 0).otherwise(col("count"))).alias(
            "valid_measurements"
        ),
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        count(WEEK).alias("observed_weeks"),
        F.sum("gap").alias("filled_weeks"),
        F.max("gap").alias("longest_gap"),
    )


def measurement_z_scores(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Compute z-scores for each valid cohort measurement against the reference curve for its age in days."""
    joined_df = join_sd_curves(
        validated_measurements(measurements, patients, SEX), sd_curves
    )
    z_score_cols = (
        z_score(in_curve_unit(m), col(m.name)).alias(f"z_{m.name}") for m in MEASURES
    )
    return joined_df.select(PATIENT_ID, MEASUREMENT_NUMBER, AGE_DAYS, *z_score_cols)


def growth_velocity(measurements: DataFrame) -> DataFrame:
    """Compute growth rates between each patient's consecutive measurement days. Negative rates are kept."""
    patient_window = Window.partitionBy(PATIENT_ID).orderBy(AGE_DAYS)

    def previous(col_name: str) -> Column:
        return lag(col_name).over(patient_window)

    def daily_rate(col_name: str) -> Column:
        return (col(col_name) - previous(col_name)) / (
            col(AGE_DAYS) - previous(AGE_DAYS)
        )

    mean_kg = (col(WEIGHT) + previous(WEIGHT)) / 2000
    rates = compute_observed_means(measurements, AGE_DAYS).select(
        PATIENT_ID,
        previous(AGE_DAYS).alias("from_day"),
        col(AGE_DAYS).alias("to_day"),
        daily_rate(WEIGHT).alias("grams_per_day"),
        (daily_rate(WEIGHT) / mean_kg).alias("grams_per_kg_day"),
        (7 * daily_rate(LENGTH)).alias("talla_cm_per_week"),
        (7 * daily_rate(HEAD_CIRCUMFERENCE)).alias("pc_cm_per_week"),
    )
    return rates.filter(isnotnull("from_day"))


def value_at_week(week: int, value: Column) -> Column:
    """Return an aggregate expression that selects a patient's value for the given week."""
    return F.max(when(col(WEEK) == week, value))


def milestone_snapshots(
    measurements: DataFrame, patients: DataFrame, weeks: Sequence[int] = MILESTONE_WEEKS
) -> DataFrame:
    """Pivot to one row per cohort patient with ``<measure>_<week>`` columns, null outside the follow-up period."""
    pivot_cols = (
        value_at_week(week, col(m.column)).alias(f"{m.name}_{week}")
        for week in weeks
        for m in MEASURES
    )
    return (
        interpolate_weeks(compute_cohort_means(measurements, patients, WEEK), weeks)
        .groupBy(PATIENT_ID, SITE, SEX)
        .agg(*pivot_cols)
    )


def low_weight_episodes(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Return each run of consecutive weeks with weight below -2 SD, and the reason it ended."""
    patient_window = Window.partitionBy(PATIENT_ID).orderBy(WEEK)
    weight = in_curve_unit(WEIGHT_MEASURE)
    curve = col(WEIGHT_MEASURE.name)
    next_has_curve = lead(curve.isNotNull()).over(patient_window)
    end_reason = first_true_key(
        {"followup_ended": next_has_curve.isNull(), "recovered": next_has_curve}
    )
    weekly_df = join_sd_curves(
        build_cohort_weeks(measurements, patients), sd_curves
    ).select(
        PATIENT_ID,
        WEEK,
        (curve["des_2Neg"] - weight > TOLERANCE).alias("is_low"),
        try_divide(weight, curve["des_0"]).alias("ratio"),
        end_reason.otherwise("no_curve").alias("ending"),
    )
    # Gaps and islands: week minus row number is constant within a run of consecutive weeks.
    low_weeks = weekly_df.filter("is_low").withColumn(
        "stretch", col(WEEK) - row_number().over(patient_window)
    )
    episodes = low_weeks.groupBy(PATIENT_ID, "stretch").agg(
        F.min(WEEK).alias("first_week"),
        F.max(WEEK).alias("last_week"),
        count("*").alias("weeks"),
        F.min("ratio").alias("lowest_ratio"),
        max_by("ending", WEEK).alias("ending"),
    )
    return episodes.drop("stretch")


def weight_faltering(
    measurements: DataFrame,
    patients: DataFrame,
    sd_curves: DataFrame,
    min_band_drop: int = 2,
) -> DataFrame:
    """Return the first week each patient's weight is at least ``min_band_drop`` bands below its prior peak band."""
    band = count_thresholds_reached(
        in_curve_unit(WEIGHT_MEASURE) + TOLERANCE,
        col(WEIGHT_MEASURE.name),
        INNER_DEVIATIONS,
    )
    preceding_window = (
        Window.partitionBy(PATIENT_ID)
        .orderBy(WEEK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    peak = F.max(struct("band", WEEK)).over(preceding_window)
    faltering = (
        join_sd_curves(build_cohort_weeks(measurements, patients), sd_curves)
        .filter(isnotnull(WEIGHT_MEASURE.name))
        .select(PATIENT_ID, WEEK, band.alias("band"))
        .withColumns({"peak_week": peak[WEEK], "peak_band": peak["band"]})
        .filter(col("peak_band") - col("band") >= min_band_drop)
    )
    return faltering.groupBy(PATIENT_ID).agg(
        F.min(WEEK).alias(WEEK),
        *(
            min_by(name, WEEK).alias(name)
            for name in ("band", "peak_week", "peak_band")
        ),
        count("*").alias("faltering_weeks"),
    )


def conditional_weight_gain(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Score each infant's weight at six months, conditional on sex and weight at term.

    Because of regression to the mean, a change of band overstates gain in very light infants and raises
    false alarms for very heavy ones. ``gain_score`` is the standardised residual from a regression fitted
    on the cohort (Cole, Arch. Dis. Child. 1995); ``slow_gain`` flags scores below the fifth percentile of
    the standard normal. Outliers are down-weighted in the regression but still scored, and infants
    beyond 5 SD at either age are flagged ``implausible``.
    """
    score_weeks = {"z_term": TERM_WEEK, "z_six_months": SIX_MONTHS}
    z_term, z_six_months = map(col, score_weeks)
    scores = materialise(
        join_sd_curves(
            build_cohort_weeks(measurements, patients, score_weeks.values()), sd_curves
        )
        .withColumn(
            "z", z_score(in_curve_unit(WEIGHT_MEASURE), col(WEIGHT_MEASURE.name))
        )
        .groupBy(PATIENT_ID, SEX)
        .agg(
            *(
                value_at_week(week, col("z")).alias(name)
                for name, week in score_weeks.items()
            )
        )
        .dropna()
    )
    sample_weight = plausibility_weight(z_term) * plausibility_weight(z_six_months)

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            F.sum(when(sample_weight > 0, sample_weight * value)), F.sum(sample_weight)
        )

    def covariance(x: Column, y: Column) -> Column:
        return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)

    slope = covariance(z_term, z_six_months) / when(
        covariance(z_term, z_term) > TOLERANCE, covariance(z_term, z_term)
    )
    residual_variance = covariance(z_six_months, z_six_months) - slope * covariance(
        z_term, z_six_months
    )
    fits_by_sex = scores.groupBy(SEX).agg(
        slope.alias("slope"),
        (weighted_mean(z_six_months) - slope * weighted_mean(z_term)).alias(
            "intercept"
        ),
        sqrt(when(residual_variance > TOLERANCE, residual_variance)).alias("spread"),
    )
    gain_score = (z_six_months - col("intercept") - col("slope") * z_term) / col(
        "spread"
    )
    # Safe to broadcast: scores exist only for the two sexes that have reference curves.
    return scores.join(broadcast(fits_by_sex), SEX).select(
        PATIENT_ID,
        *score_weeks,
        gain_score.alias("gain_score"),
        (gain_score < NormalDist().inv_cdf(0.05)).alias("slow_gain"),
        (
            greatest(F.abs(z_term), F.abs(z_six_months))
            > IMPLAUSIBLE_DEVIATIONS + TOLERANCE
        ).alias("implausible"),
    )


def early_weight_gain_fits(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Fit a least-squares regression of weight on age per cohort patient, from arrival to one month after term."""
    is_early = (col(MEASUREMENT_NUMBER) >= ARRIVAL) & (
        col(AGE_DAYS) <= EARLY_GAIN_LAST_DAY
    )
    days_from_term = when(is_early, col(AGE_DAYS) - TERM_DAY)
    weight = when(is_early, col(WEIGHT))
    fits = (
        filter_valid_measurements(measurements)
        .filter(is_early | (col(MEASUREMENT_NUMBER) <= ARRIVAL))
        .groupBy(PATIENT_ID)
        .agg(
            *milestone_aggregates(),
            (F.min(days_from_term) < F.max(days_from_term)).alias("has_slope"),
            count(weight).alias("points"),
            regr_slope(weight, days_from_term).alias("grams_per_day"),
            regr_intercept(weight, days_from_term).alias("peso_at_term"),
            when(F.min(weight) < F.max(weight), regr_r2(weight, days_from_term)).alias(
                "r_squared"
            ),
        )
    )
    cohort_fits = filter_to_cohort(fits.filter("has_slope"), patients)
    return cohort_fits.select(
        PATIENT_ID, "points", "grams_per_day", "peso_at_term", "r_squared"
    )
