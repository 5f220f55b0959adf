"""Resample each patient's measurements into a weekly or daily time series.

Rows are averaged per patient and week (or day) before window functions are applied. This limits skew:
even a catch-all patient record holding a third of all measurements is reduced to one row per week.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from sproutline.functions.dates import completed_weeks
from sproutline.operators.resample import interpolate_gaps, build_segments
from sproutline.operators.sizing import repartition_by_keys, estimate_num_partitions
from sproutline.plans.validation import (
    filter_to_cohort,
    milestone_aggregates,
    filter_valid_measurements,
)
from sproutline.schemas import (
    AGE_DAYS,
    MEASURES,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    MEASURE_COLUMNS,
    WEEK,
    WEEKLY_SERIES_SCHEMA,
    Measure,
)
from sproutline.storage import materialise

# Approximate ratio of the memory needed to sort interpolated weeks to the measurements' size on disk.
_SERIES_EXPANSION_FACTOR = 32


def estimate_series_partitions(measurements: DataFrame) -> int | None:
    """Estimate the partition count for the interpolated series, or return None if Spark's default is enough."""
    return estimate_num_partitions(measurements, _SERIES_EXPANSION_FACTOR)


def compute_observed_means(
    measurements: DataFrame, time_col: str, *aggregates: Column
) -> DataFrame:
    """Average valid measurements and count ``observations`` per patient and ``WEEK`` or ``AGE_DAYS``."""
    valid_measurements = filter_valid_measurements(measurements).withColumn(
        WEEK, completed_weeks(col(AGE_DAYS))
    )
    mean_cols = (avg(name).alias(name) for name in MEASURE_COLUMNS)
    grouped = repartition_by_keys(
        valid_measurements,
        estimate_series_partitions(measurements),
        PATIENT_ID,
        time_col,
    ).groupBy(PATIENT_ID, time_col)
    return grouped.agg(*mean_cols, count("*").alias("observations"), *aggregates)


def compute_cohort_means(
    measurements: DataFrame, patients: DataFrame, time_col: str, *aggregates: Column
) -> DataFrame:
    """Return :func:`compute_observed_means` for the cohort with patient columns, scanning measurements once."""
    patient_window = Window.partitionBy(PATIENT_ID)
    means = compute_observed_means(
        measurements, time_col, *milestone_aggregates(), *aggregates
    )
    milestone_flags = {
        name: bool_or(name).over(patient_window)
        for name in ("has_birth", "has_arrival")
    }
    return filter_to_cohort(
        repartition_by_keys(
            means, estimate_series_partitions(measurements), PATIENT_ID
        ).withColumns(milestone_flags),
        patients,
    )


def interpolate_weeks(
    means: DataFrame,
    target_weeks: Collection[int] | None = None,
    *,
    reused: bool = False,
) -> DataFrame:
    """Interpolate gaps in weekly means. Age becomes the week's first day and ``AC_Num`` a 0-based week index.

    ``target_weeks`` limits interpolation to a small set of missing weeks. Set ``reused`` to materialise
    the observed weeks so that each use of the result only recomputes the interpolation.
    """
    segments = build_segments(means, PATIENT_ID, WEEK, MEASURE_COLUMNS)
    return (
        interpolate_gaps(
            materialise(segments) if reused else segments,
            WEEK,
            MEASURE_COLUMNS,
            target_weeks,
        )
        .withColumnRenamed("step", MEASUREMENT_NUMBER)
        .withColumn(AGE_DAYS, col(WEEK) * 7)
        .withColumn(
            "observations", when(col("observed"), col("observations")).otherwise(0)
        )
    )


def build_cohort_weeks(
    measurements: DataFrame,
    patients: DataFrame,
    target_weeks: Collection[int] | None = None,
) -> DataFrame:
    """Build the cohort's weekly series with patient columns, limited to ``target_weeks`` if given. Used by most analyses."""
    weeks = interpolate_weeks(
        compute_cohort_means(measurements, patients, WEEK), target_weeks
    )
    return (
        weeks if target_weeks is None else weeks.filter(col(WEEK).isin(*target_weeks))
    )


def weekly_series(measurements: DataFrame) -> DataFrame:
    """Build a weekly series from each patient's first to last valid measurement, including non-cohort patients."""
    return interpolate_weeks(compute_observed_means(measurements, WEEK)).select(
        *WEEKLY_SERIES_SCHEMA.names, "observations"
    )


def daily_series(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Build a daily series from each cohort patient's first to last valid measurement."""
    days = interpolate_gaps(
        build_segments(
            compute_cohort_means(measurements, patients, AGE_DAYS),
            PATIENT_ID,
            AGE_DAYS,
            MEASURE_COLUMNS,
        ),
        AGE_DAYS,
        MEASURE_COLUMNS,
    )
    return days.select(PATIENT_ID, AGE_DAYS, *MEASURE_COLUMNS, "observed")


def unpivot_measures(**column_builders: Callable[[Measure], Column]) -> Column:
    """Return a generator column that emits one row per ``measure``, with one field per named builder."""

    def build_struct(measure: Measure) -> Column:
        fields = (
            builder(measure).alias(name) for name, builder in column_builders.items()
        )
        return struct(lit(measure.name).alias("measure"), *fields)

    return inline(array(*map(build_struct, MEASURES)))
