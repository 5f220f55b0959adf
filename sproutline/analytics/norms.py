"""Weekly growth norms derived from the programme's own data.

A single (sex, week) group can contain most of the cohort, so no job collects a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from sproutline.functions.dates import completed_weeks
from sproutline.operators.clipping import clip_outliers
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.quantiles import compute_exact_percentiles
from sproutline.plans.series import (
    compute_cohort_means,
    interpolate_weeks,
    unpivot_measures,
)
from sproutline.plans.validation import filter_valid_measurements
from sproutline.schemas import AGE_DAYS, PATIENT_ID, SEX, SEX_NAMES, SITE, WEEK, WEIGHT

NORM_KEY = (SEX, WEEK, "measure")
CHART_PERCENTILES = (3, 10, 50, 90, 97)
SITE_PERCENTILES = (10, 50, 90)


def cohort_percentile_curves(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute exact percentiles of the cohort's weekly values, by sex, week and measure."""
    percentiles = {f"p{percent}": percent for percent in CHART_PERCENTILES}
    weekly_df = interpolate_weeks(
        compute_cohort_means(measurements, patients.select(PATIENT_ID, SEX), WEEK),
        reused=True,
    )
    curves = compute_exact_percentiles(
        _unpivot_measures(weekly_df), NORM_KEY, "value", percentiles
    )
    return curves.withColumnRenamed("n", "patients")


def clipped_weekly_norms(
    measurements: DataFrame, patients: DataFrame, deviations: float = 5
) -> DataFrame:
    """Compute the mean and standard deviation of the cohort's observed weekly means after sigma clipping."""
    norms = clip_outliers(
        _unpivot_measures(compute_cohort_means(measurements, patients, WEEK)),
        NORM_KEY,
        "value",
        deviations,
    )
    return norms.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_value", "sd": "sd_value"}
    )


def approx_site_percentiles(
    measurements: DataFrame, patients: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate weekly weight percentiles by site and sex with mergeable sketches. A null site means all sites.

    Each percentile is an observed weight whose rank is off by at most ``rank_error`` times the group size.
    """
    known_sex_patients = patients.filter(col(SEX).isin(*SEX_NAMES)).select(
        PATIENT_ID, SITE, SEX
    )
    weights = skew_safe_join(
        filter_valid_measurements(measurements), known_sex_patients, [PATIENT_ID]
    )
    sketch = percentile_approx(
        WEIGHT, [percent / 100 for percent in SITE_PERCENTILES], int(1 / rank_error)
    )
    aggregated_df = (
        weights.withColumn(WEEK, completed_weeks(col(AGE_DAYS)))
        .groupingSets([[SITE, SEX, WEEK], [SEX, WEEK]], SITE, SEX, WEEK)
        .agg(count("*").alias("measurements"), sketch.alias("sketch"))
    )
    percentile_cols = {
        f"p{percent}": col("sketch")[index]
        for index, percent in enumerate(SITE_PERCENTILES)
    }
    return aggregated_df.withColumns(percentile_cols).drop("sketch")


def _unpivot_measures(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.select(
        SEX, WEEK, unpivot_measures(value=lambda measure: col(measure.column))
    )
