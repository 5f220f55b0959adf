"""Growth curve audits: file integrity, coverage and the impact of switching editions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    when,
)

from sproutline.functions.bands import (
    INNER_DEVIATIONS,
    TOLERANCE,
    in_curve_unit,
    sex_name,
    standard_name,
    count_thresholds_reached,
)
from sproutline.functions.values import all_of
from sproutline.plans.series import build_cohort_weeks, unpivot_measures
from sproutline.plans.standards import join_sd_curves
from sproutline.schemas import AGE_DAYS, PATIENT_ID, SEX, SEX_NAMES, Measure
from sproutline.sources.curves import CURVE_KEY, parse_curve_lines, build_expected_files

NO_BAND = -1


def curve_file_checks(files: DataFrame) -> DataFrame:
    """Report whether each of the eighteen expected files is present, with counts of line-level errors."""
    values = col("values")
    invalid_cell_count = array_size(values) - array_size(array_compact(values))
    is_unordered = (invalid_cell_count == 0) & (
        values != sort_array(array_distinct(values))
    )
    daily_counts = (
        parse_curve_lines(files)
        .groupBy("path", "days")
        .agg(
            count("*").alias("lines"),
            F.sum(invalid_cell_count).alias("bad"),
            count_if(is_unordered).alias("unordered"),
        )
    )
    has_valid_day = isnotnull("days")
    line_count = col("lines")
    file_stats = daily_counts.groupBy("path").agg(
        F.sum(line_count).alias("data_lines"),
        F.sum(when(~has_valid_day, line_count)).alias("bad_days"),
        F.min("days").alias("first_day"),
        F.max("days").alias("last_day"),
        count_if(has_valid_day & (line_count > 1)).alias("repeated_days"),
        (F.max("days") - F.min("days") - count("days") + 1).alias("missing_days"),
        F.sum(when(has_valid_day, col("bad"))).alias("bad_values"),
        F.sum(when(has_valid_day, col("unordered"))).alias("unordered_lines"),
    )
    count_columns = [
        name
        for name in file_stats.columns
        if name not in ("path", "first_day", "last_day")
    ]
    return (
        build_expected_files(files.sparkSession)
        .select("path")
        .join(files.select("path", lit(True).alias("present")), "path", "left")
        .join(file_stats, "path", "left")
        .fillna({"present": False, **dict.fromkeys(count_columns, 0)})
    )


def curve_coverage_gaps(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Find curve keys that the cohort's weeks need but ``sd_curves`` lacks, with affected patient counts.

    The chart table labels these weeks ``outlier_pos`` by default, regardless of the infant's size.
    """
    patient_counts = (
        build_cohort_weeks(measurements, patients.filter(col(SEX).isin(*SEX_NAMES)))
        .groupBy(SEX, AGE_DAYS)
        .agg(
            count("*").alias("patients"),
            count_if("observed").alias("measured_patients"),
        )
    )
    required_keys = patient_counts.select(
        standard_name(col(AGE_DAYS)).alias("standard"),
        sex_name(col(SEX)).alias("sex"),
        unpivot_measures(),
        col(AGE_DAYS).alias("days"),
        "patients",
        "measured_patients",
    )
    return required_keys.join(sd_curves, list(CURVE_KEY), "left_anti")


def curve_edition_impact(
    measurements: DataFrame,
    patients: DataFrame,
    old_curves: DataFrame,
    new_curves: DataFrame,
) -> DataFrame:
    """Count the cohort's weeks and patients for each pair of old and new bands.

    The band is ``NO_BAND`` when an edition is missing the day or any of its five inner thresholds.
    """

    def assign_band(prefix: str, measure: Measure) -> Column:
        curve = col(prefix + measure.name)
        band = count_thresholds_reached(
            in_curve_unit(measure) + TOLERANCE, curve, INNER_DEVIATIONS
        )
        return when(
            all_of(curve[name].isNotNull() for name in INNER_DEVIATIONS), band
        ).otherwise(NO_BAND)

    weeks = join_sd_curves(
        join_sd_curves(build_cohort_weeks(measurements, patients), old_curves, "old_"),
        new_curves,
        "new_",
    )
    bands = unpivot_measures(
        old_band=lambda m: assign_band("old_", m),
        new_band=lambda m: assign_band("new_", m),
    )
    group_keys = ["standard", "measure", "old_band", "new_band"]
    # The weeks are already partitioned by patient, so the first groupBy needs no shuffle.
    return (
        weeks.select(PATIENT_ID, standard_name(col(AGE_DAYS)).alias("standard"), bands)
        .groupBy(PATIENT_ID, *group_keys)
        .count()
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("weeks"), count("*").alias("patients"))
    )
