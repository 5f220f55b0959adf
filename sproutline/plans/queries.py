"""Entry points that run individual steps of the two stages against a directory of tables.

Steps that write output accept an ``output_dir``, which defaults to a new directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline import outputs
from sproutline.plans import (
    cleaning,
    exports,
    patients,
    records,
    series,
    standards,
    validation,
)
from sproutline.schemas import PATIENT_ID, SEX, SITE_AND_CODE
from sproutline.sources.feeding import cast_feeding_sheet
from sproutline.sources.reports import write_report
from sproutline.sources.tables import STAGE_TABLES, read_table, read_tables
from sproutline.storage import (
    ScratchDir,
    resolve_output_dir,
    run_concurrently,
    write_table,
)


def birth_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identity, newborn exam, hospital stay and gestation; incomplete sections are null."""
    return records.birth_records(read_table(spark, data_dir, "patient_docs"))


def identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth time, birth weight, sex and site for patients who have all four."""
    return records.extract_complete_section(
        read_table(spark, data_dir, "patient_docs"), records.IDENTITY_FIELDS
    )


def newborn_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return length and head circumference at birth for patients who have both."""
    return records.extract_complete_section(
        read_table(spark, data_dir, "patient_docs"), records.NEWBORN_EXAM_FIELDS
    )


def hospital_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's length of hospital stay in days, where recorded."""
    return records.extract_complete_section(
        read_table(spark, data_dir, "patient_docs"), records.HOSPITAL_STAY_FIELDS
    )


def gestational_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gestational age at birth in days, and its selection method, for patients who have both."""
    return records.extract_complete_section(
        read_table(spark, data_dir, "patient_docs"), records.GESTATIONAL_AGE_FIELDS
    )


def complete_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete visits from the patient documents as a typed table."""
    return records.complete_visits(read_table(spark, data_dir, "patient_docs"))


def identity_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return site and code for patients who have both."""
    return records.identity_codes(read_table(spark, data_dir, "code_docs"))


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements from births and complete visits, indexed by age."""
    return records.measurements(read_table(spark, data_dir, "patient_docs"))


def scan_patient_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw exports as nested documents and quarantine malformed lines."""
    return exports.ingest_exports(
        read_table(spark, data_dir, "patient_exports"),
        resolve_output_dir(spark, output_dir),
    )


def patient_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patients with a unique (site, code) key."""
    patients_df = patients.patient_table(_load_candidates(spark, data_dir))
    return write_table(
        patients_df, f"{resolve_output_dir(spark, output_dir)}/{outputs.PATIENT_TABLE}"
    )


def enriched_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patients with their feeding and oxygen answers."""
    patients_df = patients.patient_table(_load_candidates(spark, data_dir))
    enriched_df = patients.enriched_patients(
        patients_df, _load_feeding_sheet(spark, data_dir)
    )
    return write_table(
        enriched_df,
        f"{resolve_output_dir(spark, output_dir)}/{outputs.ENRICHED_PATIENT_TABLE}",
    )


def null_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit of sections and visits dropped for a missing value."""
    audit = cleaning.null_audit(
        *read_tables(spark, data_dir, "patient_docs", "code_docs")
    )
    return write_table(
        audit, f"{resolve_output_dir(spark, output_dir)}/{outputs.NULL_AUDIT}"
    )


def duplicate_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit of patients and sheet rows dropped for a duplicate or null (site, code) key."""
    with ScratchDir(spark) as scratch:
        candidates = scratch.keep(_load_candidates(spark, data_dir))
        audit = cleaning.duplicate_audit(
            candidates,
            patients.patient_table(candidates),
            _load_feeding_sheet(spark, data_dir),
        )
        return write_table(
            audit, f"{resolve_output_dir(spark, output_dir)}/{outputs.DUPLICATE_AUDIT}"
        )


def cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both first-stage audits and their text report, and return the report lines."""
    report_dir = resolve_output_dir(spark, output_dir)
    audits = run_concurrently(
        spark,
        lambda: null_audit(spark, data_dir, report_dir),
        lambda: duplicate_audit(spark, data_dir, report_dir),
    )
    return write_report(
        cleaning.cleaning_report(*audits), f"{report_dir}/{outputs.CLEANING_REPORT}"
    )


def validated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort (patients of defined sex with valid birth and arrival measurements) with site and code."""
    cohort = validation.validated_patients(*read_tables(spark, data_dir, *STAGE_TABLES))
    return cohort.select(PATIENT_ID, SEX, *SITE_AND_CODE)


def validated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's measurements that pass the plausibility checks."""
    return validation.validated_measurements(
        *read_tables(spark, data_dir, *STAGE_TABLES)
    )


def validation_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patients and measurements rejected by validation, with one row per failed rule."""
    failures = validation.validation_failures(
        *read_tables(spark, data_dir, *STAGE_TABLES)
    )
    return write_table(
        failures,
        f"{resolve_output_dir(spark, output_dir)}/{outputs.VALIDATION_FAILURES}",
    )


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of checked and failed rows for each validation rule."""
    return validation.rule_failure_counts(*read_tables(spark, data_dir, *STAGE_TABLES))


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the validation failures and their text report, and return the report lines."""
    report_dir = resolve_output_dir(spark, output_dir)
    lines = validation.validation_report(
        validation_failures(spark, data_dir, report_dir)
    )
    return write_report(lines, f"{report_dir}/{outputs.VALIDATION_REPORT}")


def growth_restriction_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cohort's patients with their growth restriction flags at birth and arrival."""
    flagged = standards.build_restriction_flags(
        *read_tables(spark, data_dir, *STAGE_TABLES, "percentile_curves")
    )
    return write_table(
        flagged,
        f"{resolve_output_dir(spark, output_dir)}/{outputs.FLAGGED_PATIENT_TABLE}",
    )


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every patient's measurements to a weekly grid, filling any gaps."""
    return series.weekly_series(read_table(spark, data_dir, "stage_measurements"))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the cohort's measurements to a daily grid, filling any gaps."""
    return series.daily_series(*read_tables(spark, data_dir, *STAGE_TABLES))


def band_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each valid measurement with its growth bands for the day it was taken."""
    return standards.band_measurements(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def growth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's weekly growth bands directly from the input tables, without writing any output."""
    return standards.build_weekly_bands(
        *read_tables(spark, data_dir, *STAGE_TABLES, "sd_curves")
    )


def _load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return patients.build_patient_candidates(
        *read_tables(spark, data_dir, "patient_docs", "code_docs")
    )


def _load_feeding_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_feeding_sheet(read_table(spark, data_dir, "feeding_sheet"))
