"""Build and export the per-patient documents used to render growth charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from sproutline.functions.bands import in_curve_unit
from sproutline.plans.series import build_cohort_weeks
from sproutline.plans.standards import join_sd_curves
from sproutline.schemas import (
    HEAD_CIRCUMFERENCE,
    LENGTH,
    PATIENT_ID,
    WEIGHT_MEASURE,
    SEX,
    SITE,
    WEEK,
)
from sproutline.storage import overwrite_writer


def build_chart_documents(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Return each cohort patient's measurements and reference median weight as weekly arrays from ``first_week``."""
    series_cols = {
        "peso_kg": in_curve_unit(WEIGHT_MEASURE),
        "talla": col(LENGTH),
        "pc": col(HEAD_CIRCUMFERENCE),
        "peso_median_kg": col(WEIGHT_MEASURE.name)["des_0"],
    }
    week_struct = struct(
        WEEK, *(value.alias(name) for name, value in series_cols.items())
    )
    charts = (
        join_sd_curves(build_cohort_weeks(measurements, patients), sd_curves)
        .groupBy(PATIENT_ID, SITE, SEX)
        .agg(
            F.min(WEEK).alias("first_week"),
            sort_array(collect_list(week_struct)).alias("weeks"),
        )
    )
    return charts.select(
        PATIENT_ID, SITE, SEX, "first_week", *(f"weeks.{name}" for name in series_cols)
    )


def export_charts(charts: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with the charts as JSON Lines, partitioned by site, and read them back.

    The rebalance hint coalesces a small site into one file and splits a large one across multiple tasks.
    """
    overwrite_writer(charts.hint("rebalance", SITE)).partitionBy(SITE).json(output_dir)
    return (
        charts.sparkSession.read.schema(charts.schema)
        .json(output_dir, mode="FAILFAST")
        .select(*charts.columns)
    )
