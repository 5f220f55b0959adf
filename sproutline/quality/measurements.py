"""Audits for measurement errors that the validation rules miss or do not cover."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    isnan,
    lag,
    lead,
    length,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sproutline.functions.bands import TOLERANCE, in_curve_unit, outlier_fence
from sproutline.functions.values import first_true_key, interpolate_linear
from sproutline.operators.quantiles import compute_exact_percentiles
from sproutline.plans.series import compute_observed_means, unpivot_measures
from sproutline.plans.standards import join_sd_curves, join_patient_sex
from sproutline.schemas import (
    AGE_DAYS,
    DOUBLE,
    LONG,
    MEASURES,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    HEAD_MEASURE,
    WEIGHT_MEASURE,
    SEX,
    MEASURE_COLUMNS,
    STRING,
    LENGTH_MEASURE,
    WEEK,
    WEIGHT,
    Measure,
    build_schema,
)

WEANING_AGE = "edaddestete"
WEANING_WEIGHT = "pesodesteteoxigeno"

# Correction factors for unit and decimal point errors, and the measures that get swapped during data entry.
SCALE_CORRECTIONS = {
    WEIGHT_MEASURE: {"kilograms": 1000, "digit_missing": 10, "digit_too_many": 0.1},
    LENGTH_MEASURE: {"metres": 100, "millimetres": 0.1},
    HEAD_MEASURE: {"metres": 100, "millimetres": 0.1},
}
SWAPPABLE_MEASURES = {LENGTH_MEASURE: HEAD_MEASURE, HEAD_MEASURE: LENGTH_MEASURE}

REMOVED_POINTS_SCHEMA = build_schema(
    Paciente_ID=STRING,
    AC_EG_Dias=LONG,
    round_no=LONG,
    ratio=DOUBLE,
    expected=DOUBLE,
    factor=DOUBLE,
)


def outlier_fence_breaches(
    measurements: DataFrame,
    patients: DataFrame,
    sd_curves: DataFrame,
    deviations: float = 5,
) -> DataFrame:
    """Find values outside the outlier fences for their age, whether or not they pass plausibility checks.

    The growth bands do not extend as far as these fences.
    """
    unpivoted = unpivot_measures(
        value=in_curve_unit,
        outlier_neg=lambda measure: outlier_fence(col(measure.name), -deviations),
        outlier_pos=lambda measure: outlier_fence(col(measure.name), deviations),
    )
    value = col("value")
    side = first_true_key(
        {
            "low": col("outlier_neg") - value > TOLERANCE,
            "high": value - col("outlier_pos") > TOLERANCE,
        }
    )
    return (
        join_sd_curves(join_patient_sex(measurements, patients), sd_curves)
        .select(PATIENT_ID, MEASUREMENT_NUMBER, AGE_DAYS, unpivoted)
        .withColumn("side", side)
        .dropna(subset=["value", "side"])
    )


def measurement_repairs(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Suggest corrections for values outside the 5 SD fences that match a common data entry error (``slip``).

    An error matches if the corrected value is within 3 SD of the median. No data is modified; the
    suggestions are for each site to check against its paper records.
    """

    def is_within_fences(value: Column, deviations: float) -> Column:
        low, high = (outlier_fence(col("curve"), sign * deviations) for sign in (-1, 1))
        return (value / col("unit")).between(low - TOLERANCE, high + TOLERANCE)

    def build_corrections(measure: Measure) -> Column:
        corrections = {
            error_type: col(measure.column) * factor
            for error_type, factor in SCALE_CORRECTIONS[measure].items()
        }
        if measure in SWAPPABLE_MEASURES:
            corrections["swapped"] = col(SWAPPABLE_MEASURES[measure].column)
        return map_from_arrays(lit(list(corrections)), array(*corrections.values()))

    unpivoted = unpivot_measures(
        recorded=lambda measure: col(measure.column),
        unit=lambda measure: lit(measure.units_per_curve_unit),
        curve=lambda measure: col(measure.name),
    )
    candidates = coalesce(
        *(
            when(col("measure") == measure.name, build_corrections(measure))
            for measure in MEASURES
        )
    )
    return (
        join_sd_curves(join_patient_sex(measurements, patients), sd_curves)
        .select("*", unpivoted)
        .where(~isnan("recorded") & ~is_within_fences(col("recorded"), 5))
        .select("*", explode(candidates).alias("slip", "suggested"))
        .where(is_within_fences(col("suggested"), 3))
        .select(
            PATIENT_ID,
            MEASUREMENT_NUMBER,
            AGE_DAYS,
            "measure",
            "recorded",
            "slip",
            "suggested",
        )
    )


def interpolation_error(measurements: DataFrame) -> DataFrame:
    """Estimate interpolation error by measure and by the span in weeks between measurements.

    Uses leave-one-out validation: each observed week is held out and interpolated from its neighbours.
    Returns percentiles of the error, as a percentage of the observed value, for spans up to 2, 4, 8, ...
    weeks. Growth slows with age, so linear interpolation underestimates over long spans.
    """
    patient_window = Window.partitionBy(PATIENT_ID).orderBy(WEEK)
    prev_row, next_row = (
        {
            name: offset_fn(name).over(patient_window)
            for name in (WEEK, *MEASURE_COLUMNS)
        }
        for offset_fn in (lag, lead)
    )
    interpolated = {
        name: interpolate_linear(
            col(WEEK), prev_row[WEEK], prev_row[name], next_row[WEEK], next_row[name]
        )
        for name in MEASURE_COLUMNS
    }
    next_power_of_two = F.pow(
        2, length(F.bin(next_row[WEEK] - prev_row[WEEK] - 1))
    ).cast("long")
    errors = (
        compute_observed_means(measurements, WEEK)
        .withColumns(
            {
                "span_up_to": next_power_of_two,
                **{f"filled_{name}": interpolated[name] for name in MEASURE_COLUMNS},
            }
        )
        .select(
            "span_up_to",
            unpivot_measures(
                error=lambda m: 100 * (col(f"filled_{m.column}") / col(m.column) - 1)
            ),
        )
    )
    percentiles = {f"error_p{percentile}": percentile for percentile in (5, 50, 95)}
    return compute_exact_percentiles(
        errors, ["measure", "span_up_to"], "error", percentiles
    ).withColumnRenamed("n", "weeks")


def weaning_weight_check(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Compare each reported weight at oxygen weaning with the patient's interpolated weight at that age."""
    weaning_records = patients.select(PATIENT_ID, WEANING_AGE, WEANING_WEIGHT).dropna()
    day = col(AGE_DAYS)
    weaning_age = col(WEANING_AGE)
    day_on_or_before = when(day <= weaning_age, day)
    day_on_or_after = when(day >= weaning_age, day)
    prev_day = F.max(day_on_or_before)
    next_day = F.min(day_on_or_after)
    expected_weight = interpolate_linear(
        weaning_age,
        prev_day,
        max_by(WEIGHT, day_on_or_before),
        next_day,
        min_by(WEIGHT, day_on_or_after),
    )
    return (
        weaning_records.join(
            compute_observed_means(measurements, AGE_DAYS), PATIENT_ID, "left"
        )
        .groupBy(*weaning_records.columns)
        .agg(
            prev_day.alias("day_before"),
            next_day.alias("day_after"),
            expected_weight.alias("expected_peso"),
        )
        .withColumn("ratio", col(WEANING_WEIGHT) / col("expected_peso"))
    )


def detect_weight_spikes(
    measurements: DataFrame,
    patients: DataFrame,
    sd_curves: DataFrame,
    max_factor: float = 1.5,
) -> DataFrame:
    """Find the days whose weight is a data entry error, numbered in order of removal.

    Weights are compared as ratios to the curve median for their age. Each iteration removes the point
    that deviates most from the value predicted by its neighbours, if it does so by more than
    ``max_factor``. The remaining points are then re-evaluated, so valid neighbours of a spike are not
    flagged. A series has at most one point per curve day, and only series with a range wide enough to
    contain a spike are sent to Python.
    """
    daily_means = compute_observed_means(measurements, AGE_DAYS).join(
        patients.select(PATIENT_ID, SEX), PATIENT_ID
    )
    ratio = try_divide(in_curve_unit(WEIGHT_MEASURE), col(WEIGHT_MEASURE.name)["des_0"])
    candidate_series = (
        join_sd_curves(daily_means, sd_curves)
        .select(PATIENT_ID, AGE_DAYS, ratio.alias("ratio"))
        .dropna()
        .groupBy(PATIENT_ID)
        .agg(sort_array(collect_list(struct(AGE_DAYS, "ratio"))).alias("points"))
        .select(PATIENT_ID, f"points.{AGE_DAYS}", "points.ratio")
        .where(
            (array_size(AGE_DAYS) >= 3)
            & (array_max("ratio") + TOLERANCE > max_factor * array_min("ratio"))
        )
    )

    def detect_spikes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spike_rows = [
                dict(zip(REMOVED_POINTS_SCHEMA.names, (series[PATIENT_ID], *spike)))
                for series in batch.to_pylist()
                for spike in _iter_spikes(
                    np.array(series[AGE_DAYS]), np.array(series["ratio"]), max_factor
                )
            ]
            yield pa.RecordBatch.from_pylist(
                spike_rows, to_arrow_schema(REMOVED_POINTS_SCHEMA)
            )

    return candidate_series.mapInArrow(detect_spikes, REMOVED_POINTS_SCHEMA)


def _iter_spikes(
    days: np.ndarray, ratios: np.ndarray, max_factor: float
) -> Iterator[tuple]:
    for iteration in range(1, len(days) - 1):
        slopes = (ratios[2:] - ratios[:-2]) / (days[2:] - days[:-2])
        interpolated = ratios[:-2] + slopes * (days[1:-1] - days[:-2])
        expected = np.concatenate(
            (
                [(ratios[1] + ratios[2]) / 2],
                interpolated,
                [(ratios[-2] + ratios[-3]) / 2],
            )
        )
        factors = np.maximum(ratios / expected, expected / ratios)
        if not factors.max() > max_factor:
            return
        spike_index = np.argmax(factors >= factors.max() - TOLERANCE)
        yield days[spike_index], iteration, ratios[spike_index], expected[
            spike_index
        ], factors[spike_index]
        days = np.delete(days, spike_index)
        ratios = np.delete(ratios, spike_index)
