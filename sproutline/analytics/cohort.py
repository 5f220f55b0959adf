"""Cohort-level analytics: growth bands over time, growth restriction, catch-up growth and feeding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lead,
    lit,
    product,
    stddev_samp,
    when,
)

from sproutline.functions.bands import (
    INNER_DEVIATIONS,
    TOLERANCE,
    in_curve_unit,
    standard_name,
    count_thresholds_reached,
)
from sproutline.functions.values import first_true_key
from sproutline.plans.series import build_cohort_weeks, unpivot_measures
from sproutline.plans.standards import build_restriction_flags, join_sd_curves
from sproutline.schemas import (
    AGE_DAYS,
    BIRTH,
    FEEDING_ANSWERS,
    HEAD_CIRCUMFERENCE,
    LENGTH,
    MEASURES,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    WEIGHT_MEASURE,
    SEX,
    SITE,
    TERM_WEEK,
    WEEK,
    WEIGHT,
)

# Exclusive upper bound of each prematurity category, in gestational days (28, 32 and 37 weeks).
PREMATURITY_THRESHOLD_DAYS = {"extreme": 196, "very": 224, "moderate": 259}


def band_distribution(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Return the count and share of cohort patients in each growth band, by sex, week and measure."""
    bands = unpivot_measures(
        band=lambda m: count_thresholds_reached(
            in_curve_unit(m) + TOLERANCE, col(m.name)
        )
    )
    return (
        join_sd_curves(build_cohort_weeks(measurements, patients), sd_curves)
        .select(SEX, WEEK, bands)
        .filter(isnotnull("band"))
        .groupBy(SEX, WEEK, "measure", "band")
        .agg(
            standard_name(col(WEEK) * 7).alias("standard"),
            F.count("*").alias("patients"),
        )
        .withColumn("share", _share_within_group("patients", SEX, WEEK, "measure"))
    )


def band_transitions(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Count week-to-week band transitions. The Fenton-to-WHO switch at term is reported as a separate phase."""
    patient_window = Window.partitionBy(PATIENT_ID).orderBy(WEEK)
    bands = (
        count_thresholds_reached(
            in_curve_unit(m) + TOLERANCE, col(m.name), INNER_DEVIATIONS
        ).alias(m.name)
        for m in MEASURES
    )
    phase = first_true_key(
        {"fenton": col(WEEK) < TERM_WEEK, "switch": col(WEEK) == TERM_WEEK}
    )
    transitions = unpivot_measures(
        from_band=lambda m: col(m.name), to_band=lambda m: col(f"next_{m.name}")
    )
    return (
        join_sd_curves(build_cohort_weeks(measurements, patients), sd_curves)
        .select(PATIENT_ID, WEEK, *bands)
        .withColumns(
            {f"next_{m.name}": lead(m.name).over(patient_window) for m in MEASURES}
        )
        .select(phase.otherwise("who").alias("phase"), transitions)
        .dropna(subset=["from_band", "to_band"])
        .groupBy("measure", "phase", "from_band", "to_band")
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "share", _share_within_group("moves", "measure", "phase", "from_band")
        )
    )


def restriction_prevalence(
    measurements: DataFrame, patients: DataFrame, percentile_curves: DataFrame
) -> DataFrame:
    """Compute the prevalence of weight restriction at birth and on arrival by site, sex and prematurity.

    A null grouping key marks a subtotal. ``acquired`` counts infants restricted on arrival but not at birth.
    """
    gestation = F.min(when(col(MEASUREMENT_NUMBER) == BIRTH, col(AGE_DAYS)))
    prematurity = first_true_key(
        {
            name: col("gestation") < day
            for name, day in PREMATURITY_THRESHOLD_DAYS.items()
        }
    )
    restricted_at_birth = col("RCIU_Peso")
    restricted_on_arrival = col("RCEU_Peso")
    counts = {
        "patients": F.count("*"),
        "rciu": count_if(restricted_at_birth),
        "rceu": count_if(restricted_on_arrival),
        "acquired": count_if(restricted_on_arrival & ~restricted_at_birth),
    }
    group_cols = [SITE, SEX, "prematurity"]
    return (
        build_restriction_flags(
            measurements, patients, percentile_curves, gestation=gestation
        )
        .withColumn("prematurity", prematurity.otherwise("term"))
        .groupBy(*group_cols)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .cube(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .withColumns(
            {f"{name}_rate": col(name) / col("patients") for name in ("rciu", "rceu")}
        )
    )


def catch_up_survival(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Compute Kaplan-Meier curves, by sex, of weeks to catch-up for infants whose weight starts below -1 SD.

    Infants whose follow-up ends before catch-up are censored at their last week.
    """
    is_below = in_curve_unit(WEIGHT_MEASURE) < col(WEIGHT_MEASURE.name)["des_1Neg"]
    subjects = (
        join_sd_curves(build_cohort_weeks(measurements, patients), sd_curves)
        .groupBy(PATIENT_ID, SEX)
        .agg(
            bool_or(is_below & (col(MEASUREMENT_NUMBER) == 0)).alias("starts_below"),
            F.min(when(~is_below, col(MEASUREMENT_NUMBER))).alias("caught_up_after"),
            F.max(MEASUREMENT_NUMBER).alias("followed_for"),
        )
        .filter("starts_below")
    )
    event_counts = subjects.groupBy(
        SEX, coalesce("caught_up_after", "followed_for").alias("weeks")
    ).agg(
        F.count("caught_up_after").alias("caught_up"),
        count_if(isnull("caught_up_after")).alias("censored"),
    )
    sex_window = Window.partitionBy(SEX)
    at_risk = F.sum(col("caught_up") + col("censored")).over(
        sex_window.orderBy(desc("weeks"))
    )
    survival_prob = product(1 - col("caught_up") / col("at_risk")).over(
        sex_window.orderBy("weeks")
    )
    life_table = event_counts.select(
        SEX, "weeks", at_risk.alias("at_risk"), "caught_up", "censored"
    )
    return life_table.withColumn("still_below", survival_prob)


def growth_by_feeding(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute mean measurements by sex and breastfeeding category at term, three months and six months."""

    def classify_feeding(exclusive_col: str, any_breast_milk_col: str) -> Column:
        exclusive = col(exclusive_col)
        any_milk = col(any_breast_milk_col)
        return first_true_key(
            {
                "exclusive": exclusive == 1,
                "partial": (exclusive == 0) & (any_milk == 1),
                "none": any_milk == 0,
            }
        )

    feeding_by_week = (
        when(col(WEEK) == week, classify_feeding(*cols))
        for week, cols in FEEDING_ANSWERS.items()
    )
    return (
        build_cohort_weeks(measurements, patients, FEEDING_ANSWERS)
        .groupBy(WEEK, SEX, coalesce(*feeding_by_week, lit("unknown")).alias("feeding"))
        .agg(
            F.count("*").alias("patients"),
            avg(WEIGHT).alias("mean_peso"),
            stddev_samp(WEIGHT).alias("sd_peso"),
            avg(LENGTH).alias("mean_talla"),
            avg(HEAD_CIRCUMFERENCE).alias("mean_pc"),
        )
    )


def _share_within_group(count_col: str, *group_cols: str) -> Column:
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))
