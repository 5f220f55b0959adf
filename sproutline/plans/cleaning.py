"""Audit tables and a text report for the records dropped in the first stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    when,
)

from sproutline.functions.values import all_not_null, first_null_column
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.keys import filter_duplicate_keys
from sproutline.plans import records
from sproutline.plans.patients import aggregate_sheet_by_code
from sproutline.schemas import PATIENT_ID, SITE_AND_CODE, VISIT_FIELDS, VISITS
from sproutline.sources.reports import build_report_lines
from sproutline.summaries import create_small_dataframe

VISIT_CHECK = "Antropometria"
CODE_CHECK = "Identificacion_codigo"

# Required fields per section. Both sections and fields are listed in report order.
NULL_CHECKS = {
    "ExamenRecienNacido": records.NEWBORN_EXAM_FIELDS,
    "HospitalizacionDiagnostico": records.HOSPITAL_STAY_FIELDS,
    VISIT_CHECK: VISIT_FIELDS,
    "Identificacion": records.IDENTITY_FIELDS,
    CODE_CHECK: records.IDENTITY_CODE_FIELDS,
    "EIP_EG": records.GESTATIONAL_AGE_FIELDS,
}
PATIENT_CHECK = "datos_pacientes"
SHEET_CHECK = "tabla_pacientes_alim_ox"

# Fixed report titles and templates.
NULL_REPORT_TITLE = "Filas eliminadas por valores nulos:"
NULL_HEADING_TEMPLATE = "Para la tabla '{}', en la columna '{}', se eliminaron las siguientes filas debido a valores NaN:"
DUPLICATE_REPORT_TITLE = "Filas eliminadas por valores duplicados:"
DUPLICATE_HEADING_TEMPLATE = (
    "Para la tabla '{}' se eliminaron las siguientes filas debido a valores de "
    "'Iden_Sede','Iden_Codigo' duplicados "
)
ENTRY_TEMPLATE = "id: %s"


def null_audit(documents: DataFrame, code_documents: DataFrame) -> DataFrame:
    """Return one row per section or visit dropped for a missing value, with the name of its first null field.

    Section failures are emitted on a document's first visit row, so a single scan covers sections and visits.
    """

    def find_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
        results = df.select(
            PATIENT_ID, *(expr.alias(check) for check, expr in checks.items())
        )
        unpivoted = results.unpivot(
            PATIENT_ID, list(checks), "table_name", "column_name"
        )
        return unpivoted.filter(isnotnull("column_name")).select(
            "table_name", "column_name", PATIENT_ID
        )

    sections = [
        check for check in NULL_CHECKS if check not in (VISIT_CHECK, CODE_CHECK)
    ]
    null_exprs = {check: first_null_column(NULL_CHECKS[check]) for check in sections}
    visits = records.explode_visits(
        records.flatten_documents(documents, "_id", VISITS).withColumns(null_exprs),
        *sections,
    )
    is_first_visit = coalesce("position", lit(1)) == 1
    section_checks = {check: when(is_first_visit, col(check)) for check in sections}
    codes = records.flatten_code_documents(code_documents)
    return find_failures(
        visits, section_checks | {VISIT_CHECK: first_null_column(VISIT_FIELDS)}
    ).unionByName(
        find_failures(
            codes, {CODE_CHECK: first_null_column(codes.drop(PATIENT_ID).columns)}
        )
    )


def duplicate_audit(
    candidates: DataFrame, patients: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return one row per patient or sheet row dropped for a duplicate or null (site, code) key.

    ``patients`` holds the candidates retained in the patient table. A patient who matches multiple rows
    of the typed ``sheet`` is listed once per match.
    """
    sheet_keys = sheet.select(*SITE_AND_CODE)
    has_key = all_not_null(SITE_AND_CODE)
    sheet_duplicates = aggregate_sheet_by_code(sheet).filter(col("sheet_rows") > 1)
    ambiguous_patients = patients.join(
        sheet_duplicates, list(SITE_AND_CODE), "left_semi"
    )
    null_key_rows = patients.unionByName(sheet_keys, allowMissingColumns=True).filter(
        ~has_key
    )

    def to_audit_rows(df: DataFrame, check: str, reason: str) -> DataFrame:
        return df.select(
            lit(check).alias("table_name"),
            lit(reason).alias("reason"),
            PATIENT_ID,
            *SITE_AND_CODE,
        )

    ambiguous_matches = skew_safe_join(
        sheet_keys.filter(has_key), ambiguous_patients, SITE_AND_CODE
    )
    return (
        to_audit_rows(
            filter_duplicate_keys(candidates, SITE_AND_CODE), PATIENT_CHECK, "duplicate"
        )
        .unionByName(to_audit_rows(ambiguous_matches, SHEET_CHECK, "duplicate"))
        .unionByName(to_audit_rows(null_key_rows, SHEET_CHECK, "null_key"))
    )


def cleaning_report(
    null_audit: DataFrame,
    duplicate_audit: DataFrame,
    code_fields: Sequence[str] = records.IDENTITY_CODE_FIELDS,
) -> DataFrame:
    """Build numbered report lines listing the ids from :func:`null_audit` and :func:`duplicate_audit`."""
    null_headings = {
        f"{check}.{field}": NULL_HEADING_TEMPLATE.format(check, field)
        for check, fields in (NULL_CHECKS | {CODE_CHECK: code_fields}).items()
        for field in fields
    }
    outline = {
        "nulls": NULL_REPORT_TITLE,
        **null_headings,
        "duplicates": DUPLICATE_REPORT_TITLE,
        **{
            check: DUPLICATE_HEADING_TEMPLATE.format(check)
            for check in (PATIENT_CHECK, SHEET_CHECK)
        },
    }
    headings = create_small_dataframe(
        null_audit.sparkSession,
        section=list(range(1, len(outline) + 1)),
        heading=list(outline.values()),
        needs_entries=[section_key in null_headings for section_key in outline],
    )

    def build_entries(audit: DataFrame, section_key: Column) -> DataFrame:
        section = array_position(lit(list(outline)), section_key).alias("section")
        return audit.select(section, PATIENT_ID)

    null_entries = build_entries(
        null_audit, concat_ws(".", "table_name", "column_name")
    )
    duplicate_entries = build_entries(
        duplicate_audit.filter(col("reason") == "duplicate"), col("table_name")
    )
    null_counts = null_entries.groupBy("section").count()
    sections = headings.join(null_counts, "section", "left").filter(
        ~col("needs_entries") | isnotnull("count")
    )
    entries = null_entries.unionByName(duplicate_entries)
    return build_report_lines(
        sections.select("section", "heading"),
        entries,
        format_string(ENTRY_TEMPLATE, PATIENT_ID),
    )
