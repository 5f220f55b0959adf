"""Entry points that run each data quality audit on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.quality import (
    curves,
    documents,
    duplicates,
    export_profile,
    measurements,
)
from sproutline.sources.curves import (
    build_curve_catalogue,
    parse_curve_lines,
    extract_sd_curves,
)
from sproutline.sources.feeding import read_raw_tables
from sproutline.sources.tables import STAGE_TABLES, read_table, read_tables
from sproutline.storage import materialise, resolve_output_dir, write_table


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched records across patient documents, code documents and the feeding sheet."""
    return documents.source_reconciliation(*read_raw_tables(spark, data_dir))


def cohort_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-document attrition table and its funnel summary, and return the attrition table."""
    output_path = resolve_output_dir(spark, output_dir)
    attrition = write_table(
        documents.cohort_attrition(*read_raw_tables(spark, data_dir)),
        f"{output_path}/attrition",
    )
    write_table(documents.build_cohort_funnel(attrition), f"{output_path}/funnel")
    return attrition


def site_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by their share of incomplete or implausible visits."""
    return documents.site_data_quality(read_table(spark, data_dir, "patient_docs"))


def visit_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with inconsistent visit numbers and dates."""
    return documents.visit_sequence_audit(read_table(spark, data_dir, "patient_docs"))


def near_duplicate_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of documents that probably describe the same infant."""
    return duplicates.near_duplicate_births(read_table(spark, data_dir, "patient_docs"))


def duplicate_patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by shared codes or identical birth data so they can be reviewed as one case."""
    return duplicates.duplicate_patient_clusters(
        *read_tables(spark, data_dir, "patient_docs", "code_docs")
    )


def outlier_fence_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements more than five standard deviations from the median for their age."""
    return measurements.outlier_fence_breaches(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def measurement_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for outliers explained by a wrong unit, a missing or extra digit, or swapped fields."""
    return measurements.measurement_repairs(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def interpolation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error of interpolated weeks by measure and gap length."""
    return measurements.interpolation_error(
        read_table(spark, data_dir, "stage_measurements")
    )


def weaning_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported weights at oxygen weaning with the measured weight curve."""
    return measurements.weaning_weight_check(
        *read_tables(spark, data_dir, *STAGE_TABLES)
    )


def remove_weight_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mistyped weights to remove from each patient's series, largest deviation first."""
    return measurements.detect_weight_spikes(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def curve_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a delivery of curve files for missing or malformed data."""
    return curves.curve_file_checks(read_table(spark, data_dir, "curve_files"))


def curve_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days where the cohort's weekly values have no matching curve row."""
    return curves.curve_coverage_gaps(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def curve_edition_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how weekly bands would change if the delivered curve files replaced the current curves."""
    new_curves = extract_sd_curves(
        build_curve_catalogue(
            parse_curve_lines(read_table(spark, data_dir, "curve_files"))
        )
    )
    current_tables = read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    return curves.curve_edition_impact(*current_tables, materialise(new_curves))


def export_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every path and JSON type that occurs in the raw exports."""
    return export_profile.export_field_profile(
        read_table(spark, data_dir, "patient_exports")
    )
