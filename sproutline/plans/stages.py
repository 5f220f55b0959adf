"""The two stages as jobs from files to files, and the run that chains them."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sproutline.functions.json_values import JSON_SETTINGS
from sproutline.outputs import (
    APPLIED_DEVIATIONS,
    APPLIED_PERCENTILES,
    BAND_TABLE,
    CLEANING_REPORT,
    DUPLICATE_AUDIT,
    ENRICHED_PATIENT_TABLE,
    FLAGGED_PATIENT_TABLE,
    MEASUREMENT_TABLE,
    NULL_AUDIT,
    PATIENT_TABLE,
    REJECTED_CURVE_LINES,
    UNIDENTIFIED_DOCUMENTS,
    VALIDATION_FAILURES,
    VALIDATION_REPORT,
)
from sproutline.plans.cleaning import cleaning_report, duplicate_audit, null_audit
from sproutline.plans.patients import (
    enriched_patients,
    build_patient_candidates,
    patient_table,
)
from sproutline.plans.records import measurements
from sproutline.plans.standards import (
    flag_cohort,
    summarize_milestones,
    build_weekly_bands,
)
from sproutline.plans.validation import validation_failures, validation_report
from sproutline.schemas import (
    CODE_DOCUMENT_SCHEMA,
    ENRICHED_PATIENT_SCHEMA,
    MEASUREMENT_SCHEMA,
)
from sproutline.session import settings_applied
from sproutline.sources.curves import read_curves, require_curve_files
from sproutline.sources.documents import (
    filter_documents_with_id,
    read_documents,
    filter_documents_without_id,
)
from sproutline.sources.feeding import read_feeding_sheet
from sproutline.sources.files import fingerprint_files
from sproutline.sources.reports import write_report
from sproutline.storage import (
    StoragePath,
    ScratchDir,
    is_write_complete,
    run_concurrently,
    write_table,
)

log = logging.getLogger(__name__)

FIRST_STAGE_OUTPUTS = (
    MEASUREMENT_TABLE,
    PATIENT_TABLE,
    ENRICHED_PATIENT_TABLE,
    CLEANING_REPORT,
)

# Says whether the first stage's last run reached its end, and which inputs it had.
PROGRESS_FILE = "_first_stage.json"


class IncompleteStageError(RuntimeError):
    """The first stage's tables are missing, half written, or a mixture of two runs."""


def normalise(
    spark: SparkSession,
    documents_path: str,
    codes_path: str,
    sheet_path: str,
    output_dir: str,
    *,
    code_schema: StructType = CODE_DOCUMENT_SCHEMA,
    resume: bool = False,
) -> DataFrame:
    """First stage: write the measurement table, both patient tables, the audits and the cleaning report.

    Returns the written measurements. All earlier outputs are replaced, unless ``resume`` is set and
    they come from a finished run over the same, unchanged input files. Fields that a wider ``code_schema``
    declares beside site and code are required just like them, and are added to the patient table.
    Documents without an id are warned of and set aside in a table of their own.
    """
    paths = [documents_path, codes_path, sheet_path]
    inputs = {
        "paths": paths,
        "files": fingerprint_files(spark, *paths),
        "code_schema": code_schema.simpleString(),
    }
    done = {"finished": True, "inputs": inputs}
    outputs_finished = all(
        is_write_complete(spark, f"{output_dir}/{name}") for name in FIRST_STAGE_OUTPUTS
    )
    if resume and outputs_finished and _read_stage_status(spark, output_dir) == done:
        log.info(
            "Skipping the first stage: %s already holds its outputs for these inputs",
            output_dir,
        )
        return read_stage_tables(spark, output_dir)[0]

    progress = StoragePath(spark, f"{output_dir}/{PROGRESS_FILE}")
    progress.write_text(json.dumps({"finished": False, "inputs": inputs}))
    with ScratchDir(spark) as scratch, settings_applied(spark, JSON_SETTINGS):
        # Every input feeds several outputs, so each is parsed once, into columns that they can prune.
        all_documents, all_codes, sheet = run_concurrently(
            spark,
            lambda: scratch.keep(read_documents(spark, documents_path).drop("Notas")),
            lambda: scratch.keep(read_documents(spark, codes_path, code_schema)),
            lambda: scratch.keep(read_feeding_sheet(spark, sheet_path)),
        )
        documents = filter_documents_with_id(all_documents)
        codes = filter_documents_with_id(all_codes)
        _, candidates, written, nulls = run_concurrently(
            spark,
            lambda: _quarantine_documents(
                filter_documents_without_id(all_documents).union(
                    filter_documents_without_id(all_codes)
                ),
                output_dir,
            ),
            lambda: scratch.keep(build_patient_candidates(documents, codes)),
            lambda: write_table(
                measurements(documents), f"{output_dir}/{MEASUREMENT_TABLE}"
            ),
            lambda: write_table(
                null_audit(documents, codes), f"{output_dir}/{NULL_AUDIT}"
            ),
        )
        patients = write_table(
            patient_table(candidates), f"{output_dir}/{PATIENT_TABLE}"
        )
        duplicates, _ = run_concurrently(
            spark,
            lambda: write_table(
                duplicate_audit(candidates, patients, sheet),
                f"{output_dir}/{DUPLICATE_AUDIT}",
            ),
            lambda: write_table(
                enriched_patients(patients, sheet),
                f"{output_dir}/{ENRICHED_PATIENT_TABLE}",
            ),
        )
    code_fields = code_schema["Identificacion"].dataType.names
    write_report(
        cleaning_report(nulls, duplicates, code_fields),
        f"{output_dir}/{CLEANING_REPORT}",
    )
    progress.write_text(json.dumps(done))
    return written


def read_stage_tables(
    spark: SparkSession, stage_dir: str
) -> tuple[DataFrame, DataFrame]:
    """The measurements and enriched patients in a stage folder, provided that their writing finished."""
    tables = {
        MEASUREMENT_TABLE: MEASUREMENT_SCHEMA,
        ENRICHED_PATIENT_TABLE: ENRICHED_PATIENT_SCHEMA,
    }
    progress = _read_stage_status(spark, stage_dir)
    if progress is not None and not progress["finished"]:
        raise IncompleteStageError(
            f"The last run of the first stage into {stage_dir} did not finish"
        )
    if unfinished := [
        name for name in tables if not is_write_complete(spark, f"{stage_dir}/{name}")
    ]:
        raise IncompleteStageError(
            f"{stage_dir} holds no finished table {unfinished[0]}"
        )
    measured, patients = (
        spark.read.schema(tables[name]).parquet(f"{stage_dir}/{name}")
        for name in tables
    )
    return measured, patients


def annotate(
    spark: SparkSession,
    stage_dir: str,
    curve_dir: str,
    output_dir: str,
    *,
    uncovered_as_outlier: bool = True,
    last_week: int | None = None,
    deviation_unit: str = "kg",
    percentile_unit: str = "g",
) -> DataFrame:
    """Second stage: write the weekly bands, the flagged patients, the failures and the validation report.

    The curves that were applied are saved beside them. Returns the written bands. See ``weekly_bands``
    and ``read_curves`` for the options.
    """
    measured, patients = read_stage_tables(spark, stage_dir)
    units = {"deviation_unit": deviation_unit, "percentile_unit": percentile_unit}
    rejected_path = f"{output_dir}/{REJECTED_CURVE_LINES}"
    deviations, percentiles = read_curves(
        spark, curve_dir, rejected_path=rejected_path, **units
    )

    def write_cohort_and_bands(summaries: DataFrame) -> DataFrame:
        cohort = write_table(
            flag_cohort(summaries, patients), f"{output_dir}/{FLAGGED_PATIENT_TABLE}"
        )
        options = {"uncovered_as_outlier": uncovered_as_outlier, "last_week": last_week}
        bands = build_weekly_bands(
            measured, cohort, deviations, ordered=True, validated=True, **options
        )
        return write_table(bands, f"{output_dir}/{BAND_TABLE}")

    def write_failures(summaries: DataFrame) -> None:
        failures = validation_failures(measured, patients, summaries)
        failures = write_table(failures, f"{output_dir}/{VALIDATION_FAILURES}")
        write_report(validation_report(failures), f"{output_dir}/{VALIDATION_REPORT}")

    with ScratchDir(spark) as scratch:
        summaries, *_ = run_concurrently(
            spark,
            lambda: scratch.keep(summarize_milestones(measured, percentiles)),
            lambda: write_table(deviations, f"{output_dir}/{APPLIED_DEVIATIONS}"),
            lambda: write_table(percentiles, f"{output_dir}/{APPLIED_PERCENTILES}"),
        )
        return run_concurrently(
            spark,
            lambda: write_cohort_and_bands(summaries),
            lambda: write_failures(summaries),
        )[0]


def run_both_stages(
    spark: SparkSession,
    documents_path: str,
    codes_path: str,
    sheet_path: str,
    curve_dir: str,
    output_dir: str,
    **annotate_options: Any,
) -> DataFrame:
    """From raw documents to the written weekly bands. After a stop, a finished first stage is skipped."""
    require_curve_files(spark, curve_dir)
    normalise(spark, documents_path, codes_path, sheet_path, output_dir, resume=True)
    return annotate(spark, output_dir, curve_dir, output_dir, **annotate_options)


def _quarantine_documents(documents: DataFrame, output_dir: str) -> None:
    path = f"{output_dir}/{UNIDENTIFIED_DOCUMENTS}"
    if count := write_table(documents, path).count():
        log.warning("%d documents have no id, and are set aside in %s", count, path)


def _read_stage_status(spark: SparkSession, stage_dir: str) -> dict | None:
    """What the first stage last noted in a folder; None if it never ran there."""
    note = StoragePath(spark, f"{stage_dir}/{PROGRESS_FILE}")
    if not note.exists():
        return None
    try:
        return json.loads(note.read_text())
    except json.JSONDecodeError:
        return {"finished": False}
