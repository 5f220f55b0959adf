"""Patient tables. The (site, code) pair is the join key to the feeding sheet, so it must be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, first, lit

from sproutline.functions.values import all_not_null
from sproutline.operators.keys import filter_unique_keys
from sproutline.plans.records import (
    IDENTITY_FIELDS,
    extract_complete_section,
    identity_codes,
)
from sproutline.schemas import (
    FEEDING_VARIABLES,
    HOSPITAL_DAYS,
    PATIENT_ID,
    SEX,
    SITE_AND_CODE,
)


def build_patient_candidates(
    documents: DataFrame, code_documents: DataFrame
) -> DataFrame:
    """Return patients with complete identity fields, left-joined to the site and code from their code document."""
    identities = extract_complete_section(
        documents, IDENTITY_FIELDS, HOSPITAL_DAYS
    ).select(PATIENT_ID, SEX, HOSPITAL_DAYS)
    return identities.join(identity_codes(code_documents), PATIENT_ID, "left")


def patient_table(candidates: DataFrame) -> DataFrame:
    """Return the candidates with a unique (site, code) key. Null keys compare as equal."""
    return filter_unique_keys(candidates, SITE_AND_CODE)


def aggregate_sheet_by_code(sheet: DataFrame) -> DataFrame:
    """Aggregate a typed sheet by site and code. The answers are only meaningful where ``sheet_rows`` is 1."""
    answer_exprs = (first(name).alias(name) for name in FEEDING_VARIABLES)
    keyed = sheet.filter(all_not_null(SITE_AND_CODE))
    return keyed.groupBy(*SITE_AND_CODE).agg(
        count("*").alias("sheet_rows"), *answer_exprs
    )


def enriched_patients(patients: DataFrame, sheet: DataFrame) -> DataFrame:
    """Join the feeding and oxygen answers from a typed sheet to patients with a non-null site and code.

    Unmatched patients get nulls. Patients with multiple sheet rows are dropped because the match is
    ambiguous. The sheet is aggregated before the join, so duplicate keys cannot cause fan-out.
    """
    keyed = patients.filter(all_not_null(SITE_AND_CODE))
    return (
        keyed.join(aggregate_sheet_by_code(sheet), list(SITE_AND_CODE), "left")
        .filter(coalesce("sheet_rows", lit(0)) <= 1)
        .select(SEX, HOSPITAL_DAYS, *SITE_AND_CODE, *FEEDING_VARIABLES, PATIENT_ID)
    )
