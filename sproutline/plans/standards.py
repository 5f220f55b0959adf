"""Compare measurements with the growth standards: curve lookups, band labels and growth restriction flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, first, struct, when

from sproutline.functions.bands import (
    STANDARDS,
    band_labels,
    band_number,
    deviation_scale,
    in_curve_unit,
    sex_code,
    standard_name,
)
from sproutline.functions.values import any_of, nan_to_null
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.sizing import broadcast_if_small, repartition_by_range
from sproutline.plans.series import (
    compute_cohort_means,
    interpolate_weeks,
    compute_observed_means,
    estimate_series_partitions,
)
from sproutline.plans.validation import (
    filter_to_cohort,
    filter_milestone_rows,
    milestone_aggregates,
    filter_valid_measurements,
)
from sproutline.schemas import (
    AGE_DAYS,
    ARRIVAL,
    BIRTH,
    SD_COLUMNS,
    BAND_LABEL_SUFFIXES,
    MEASURES,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    WEIGHT_MEASURE,
    SEX,
    SEX_NAMES,
    WEEK,
    WEEKLY_BANDS_SCHEMA,
    WEIGHT,
    Measure,
)

# Milestone used to assess growth restriction before birth (RCIU) and between birth and arrival (RCEU).
RESTRICTION_MILESTONES = {"RCIU": BIRTH, "RCEU": ARRIVAL}
_FLAG_SPECS = {
    f"{prefix}_{m.label}": (milestone, m)
    for prefix, milestone in RESTRICTION_MILESTONES.items()
    for m in MEASURES
}


def join_patient_sex(
    df: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the patient's sex to measurement rows."""
    return skew_safe_join(df, patients.select(PATIENT_ID, SEX), [PATIENT_ID], how)


def join_sd_curves(df: DataFrame, sd_curves: DataFrame, prefix: str = "") -> DataFrame:
    """Add the thresholds for each row's sex and exact age, as the structs ``peso``, ``talla`` and ``pc``.

    All twelve curves are pivoted into one lookup row per sex and day, keeping only the standard that
    applies on that day, so a single join covers every measure. A struct is null where its curve has
    no row, and a threshold is null if the standard does not use it.
    """

    def mask_threshold(name: str) -> Column:
        applicable_standards = [
            standard.name for standard in STANDARDS if name in standard.thresholds
        ]
        return when(col("standard").isin(applicable_standards), col(name)).alias(name)

    thresholds = struct(
        *map(mask_threshold, SD_COLUMNS), deviation_scale().alias("scale")
    )
    curves = {
        prefix + m.name: when(col("measure") == m.name, thresholds) for m in MEASURES
    }
    lookup = (
        sd_curves.filter(col("standard") == standard_name(col("days")))
        .groupBy(sex_code(col("sex")).alias(SEX), col("days").alias(AGE_DAYS))
        .agg(
            *(
                first(curve, ignorenulls=True).alias(name)
                for name, curve in curves.items()
            )
        )
    )
    return df.join(broadcast_if_small(lookup), [SEX, AGE_DAYS], "left")


def label_bands(
    df: DataFrame, sd_curves: DataFrame, *, uncovered_as_outlier: bool
) -> DataFrame:
    """Add ``_color``, ``_min`` and ``_max`` band columns per measure. Requires sex, age and measure columns.

    Labels are null for sexes without curves. They are also null for ages the curves do not cover, unless
    ``uncovered_as_outlier`` is set, in which case those rows are labelled ``outlier_pos``.
    """

    def build_labels(measure: Measure) -> Column:
        curve = col(measure.name)
        should_label = (
            col(SEX).isin(*SEX_NAMES) if uncovered_as_outlier else curve.isNotNull()
        )
        return band_labels(
            when(should_label, band_number(in_curve_unit(measure), curve)),
            col(AGE_DAYS),
        )

    labelled = join_sd_curves(df, sd_curves).withColumns(
        {measure.name: build_labels(measure) for measure in MEASURES}
    )
    label_cols = (
        col(m.name)[suffix].alias(f"{m.column}_{suffix}")
        for m in MEASURES
        for suffix in BAND_LABEL_SUFFIXES
    )
    return labelled.select(*df.columns, *label_cols)


def band_measurements(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Label each valid measurement with the bands for its exact age. Labels are null where no curve applies."""
    measurements_with_sex = join_patient_sex(
        filter_valid_measurements(measurements), patients, "left"
    )
    return label_bands(
        measurements_with_sex, sd_curves, uncovered_as_outlier=False
    ).drop(SEX)


def build_weekly_bands(
    measurements: DataFrame,
    patients: DataFrame,
    sd_curves: DataFrame,
    *,
    uncovered_as_outlier: bool = True,
    last_week: int | None = None,
    ordered: bool = False,
    validated: bool = False,
) -> DataFrame:
    """Build the growth chart table: one row per cohort patient and week, with weight in kg and each measure's band.

    A mistyped year can add hundreds of interpolated weeks to a series; ``last_week`` drops measurements
    after that week of age. ``ordered`` sorts by patient and age, shuffling only the observed weeks,
    before interpolation and labelling make the table several times larger. Set ``validated`` if
    ``patients`` is already filtered to the cohort.
    """
    sex_lookup = patients.select(PATIENT_ID, SEX)
    if validated:
        means = compute_observed_means(measurements, WEEK).join(sex_lookup, PATIENT_ID)
    else:
        means = compute_cohort_means(measurements, sex_lookup, WEEK)
    if last_week is not None:
        means = means.filter(col(WEEK) <= last_week)
    weeks = interpolate_weeks(
        repartition_by_range(
            means, estimate_series_partitions(measurements), PATIENT_ID
        )
        if ordered
        else means
    )
    labelled = label_bands(weeks, sd_curves, uncovered_as_outlier=uncovered_as_outlier)
    bands = labelled.withColumn(WEIGHT, in_curve_unit(WEIGHT_MEASURE)).select(
        *WEEKLY_BANDS_SCHEMA.names
    )
    return bands.sortWithinPartitions(PATIENT_ID, AGE_DAYS) if ordered else bands


def join_tenth_percentiles(df: DataFrame, percentile_curves: DataFrame) -> DataFrame:
    """Add the tenth percentiles at each row's exact age, as ``p10_<measure>_<sex code>`` for both sexes."""

    def pivot_p10(measure: Measure, code: int) -> Column:
        matches_curve = (col("measure") == measure.name) & (
            col("sex") == SEX_NAMES[code]
        )
        return F.max(when(matches_curve, col("p10"))).alias(
            f"p10_{measure.name}_{code}"
        )

    p10_cols = (pivot_p10(measure, code) for measure in MEASURES for code in SEX_NAMES)
    lookup = percentile_curves.groupBy(col("days").alias(AGE_DAYS)).agg(*p10_cols)
    return df.join(broadcast_if_small(lookup), AGE_DAYS, "left")


def tenth_percentile(measure: Measure) -> Column:
    """Select the :func:`join_tenth_percentiles` column for ``measure`` that matches the row's sex."""
    return coalesce(
        *(
            when(col(SEX) == code, col(f"p10_{measure.name}_{code}"))
            for code in SEX_NAMES
        )
    )


def build_restriction_flags(
    measurements: DataFrame,
    patients: DataFrame,
    percentile_curves: DataFrame,
    **aggregates: Column,
) -> DataFrame:
    """Flag cohort patients for each measure below the tenth percentile at birth or on arrival.

    Any valid row for the milestone can set a flag; rows with no curve for their age or sex never do.
    ``aggregates`` are additional columns to compute from each patient's birth and arrival rows.
    """
    return flag_cohort(
        summarize_milestones(measurements, percentile_curves, **aggregates),
        patients,
        *aggregates,
    )


def summarize_milestones(
    measurements: DataFrame, percentile_curves: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute each patient's ``milestone_aggregates`` and growth restriction flags for both sexes.

    This allows aggregating before the patient's sex is looked up, so measurement rows are never joined to patients.
    """
    below_p10_flags = [
        bool_or(
            (col(MEASUREMENT_NUMBER) == milestone)
            & (col(m.column) < col(f"p10_{m.name}_{code}"))
        ).alias(f"{flag}_{code}")
        for flag, (milestone, m) in _FLAG_SPECS.items()
        for code in SEX_NAMES
    ]
    milestone_rows = join_tenth_percentiles(
        filter_milestone_rows(measurements), percentile_curves
    )
    extra_aggregates = (column.alias(name) for name, column in aggregates.items())
    return milestone_rows.groupBy(PATIENT_ID).agg(
        *milestone_aggregates(), *below_p10_flags, *extra_aggregates
    )


def flag_cohort(
    summaries: DataFrame, patients: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return cohort patients with the :func:`summarize_milestones` flags that match their sex."""
    flags = (
        any_of((col(SEX) == code) & col(f"{flag}_{code}") for code in SEX_NAMES)
        .eqNullSafe(True)
        .alias(flag)
        for flag in _FLAG_SPECS
    )
    patient_cols = (
        nan_to_null(name).alias(name) if dtype == "double" else name
        for name, dtype in patients.dtypes
    )
    return filter_to_cohort(summaries, patients).select(
        *patient_cols, *flags, *extra_cols
    )
