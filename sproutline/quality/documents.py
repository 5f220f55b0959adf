"""Raw document audits: source reconciliation, cohort attrition, site data quality and visit sequences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    rank,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from sproutline.functions.dates import parse_extended_json_date
from sproutline.functions.plausibility import has_defined_sex, is_plausible_visit
from sproutline.functions.values import (
    all_not_null,
    any_of,
    evaluate_once,
    first_true_key,
)
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.keys import filter_unique_keys
from sproutline.plans import records
from sproutline.plans.patients import build_patient_candidates, aggregate_sheet_by_code
from sproutline.plans.validation import compute_patient_milestones
from sproutline.schemas import (
    BIRTH_TIMESTAMP,
    CODE,
    PATIENT_ID,
    SITE,
    SITE_AND_CODE,
    VISIT_ID,
    VISIT_FIELDS,
    VISIT_TIMESTAMP,
    VISITS,
)

# Possible cohort selection outcomes for a document, in evaluation order.
OUTCOMES = (
    "incomplete_identity",
    "no_code",
    "shared_code",
    "repeated_sheet_rows",
    "undefined_sex",
    "no_valid_birth",
    "no_valid_arrival",
    "kept",
)


def source_reconciliation(
    documents: DataFrame, code_documents: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Find unmatched or conflicting records across patient documents, code documents and the feeding sheet."""
    codes = records.flatten_code_documents(code_documents)
    has_join_key = all_not_null(SITE_AND_CODE)
    document_sites = records.flatten_documents(documents).select(
        PATIENT_ID, struct(SITE).alias("document")
    )
    issue_conditions = {
        "doc_without_code": isnotnull("document") & ~has_join_key,
        "code_without_doc": isnull("document"),
        "site_mismatch": col("document")[SITE] != col(SITE),
    }
    detected_issue = explode(
        array(
            *(when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    output_keys = (
        when(col("issue") != "doc_without_code", col(key)).alias(key)
        for key in SITE_AND_CODE
    )
    document_issues = (
        document_sites.join(codes, PATIENT_ID, "full")
        .withColumn("issue", detected_issue)
        .dropna(subset="issue")
        .select("issue", PATIENT_ID, *output_keys)
    )

    def find_unmatched(issue: str, left: DataFrame, right: DataFrame) -> DataFrame:
        right_keys = right.filter(has_join_key).select(*SITE_AND_CODE).distinct()
        return skew_safe_join(
            left.filter(has_join_key), right_keys, SITE_AND_CODE, "left_anti"
        ).withColumn("issue", lit(issue))

    sheet_keys = sheet.select(*SITE_AND_CODE).distinct()
    return document_issues.unionByName(
        find_unmatched("code_without_sheet", codes, sheet)
    ).unionByName(
        find_unmatched("sheet_without_code", sheet_keys, codes),
        allowMissingColumns=True,
    )


def cohort_attrition(
    documents: DataFrame, code_documents: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Return the first ``step`` that excludes each document and its ``outcome`` (``kept`` if none does)."""
    candidate_codes = (
        build_patient_candidates(documents, code_documents)
        .select(PATIENT_ID, *SITE_AND_CODE)
        .dropna()
    )
    unique_code_patients = (
        filter_unique_keys(candidate_codes, SITE_AND_CODE)
        .join(aggregate_sheet_by_code(sheet), list(SITE_AND_CODE), "left")
        .select(PATIENT_ID, coalesce("sheet_rows", lit(0)).alias("sheet_rows"))
    )
    enriched_births = (
        records.birth_records(documents)
        .join(
            records.identity_codes(code_documents).select(PATIENT_ID, CODE),
            PATIENT_ID,
            "left",
        )
        .join(unique_code_patients, PATIENT_ID, "left")
        .join(
            compute_patient_milestones(records.measurements(documents)),
            PATIENT_ID,
            "left",
        )
    )
    outcome = first_true_key(
        {
            "incomplete_identity": isnull(BIRTH_TIMESTAMP),
            "no_code": isnull(CODE),
            "shared_code": isnull("sheet_rows"),
            "repeated_sheet_rows": col("sheet_rows") > 1,
            "undefined_sex": ~has_defined_sex(),
            "no_valid_birth": ~col("has_birth").eqNullSafe(True),
            "no_valid_arrival": ~col("has_arrival").eqNullSafe(True),
        }
    )
    step = array_position(lit(list(OUTCOMES)), col("outcome")).alias("step")
    return enriched_births.withColumn("outcome", outcome.otherwise("kept")).select(
        PATIENT_ID, step, "outcome"
    )


def build_cohort_funnel(attrition: DataFrame) -> DataFrame:
    """Count the documents ``lost`` at and ``remaining`` after each step of :func:`cohort_attrition`."""
    is_kept = col("step") == len(OUTCOMES)
    step_counts = (
        struct(
            lit(step).cast("long").alias("step"),
            lit(outcome).alias("outcome"),
            count_if((col("step") == step) & ~is_kept).alias("lost"),
            count_if((col("step") > step) | is_kept).alias("remaining"),
        )
        for step, outcome in enumerate(OUTCOMES, 1)
    )
    return attrition.agg(array(*step_counts).alias("steps")).select(inline("steps"))


def site_data_quality(documents: DataFrame) -> DataFrame:
    """Rank sites by their share of incomplete or implausible visits.

    ``rounded_share`` is the share of valid visits whose length is a multiple of 0.5 cm. A high share
    suggests that tape readings were rounded by eye.
    """
    is_complete = all_not_null(VISIT_FIELDS)
    is_valid = is_complete & is_plausible_visit()
    visit_count = count("position")
    valid_count = count_if(is_valid)
    site_stats = (
        records.explode_visits(documents, f"Identificacion.{SITE}")
        .groupBy(SITE)
        .agg(
            count_if(coalesce("position", lit(1)) == 1).alias("documents"),
            visit_count.alias("visits"),
            (visit_count - count_if(is_complete)).alias("incomplete"),
            (count_if(is_complete) - valid_count).alias("implausible"),
            try_divide(visit_count - valid_count, visit_count).alias("bad_share"),
            try_divide(
                count_if(is_valid & (col("AN_Talla") % 0.5 == 0)), valid_count
            ).alias("rounded_share"),
        )
    )
    is_ranked = isnotnull("bad_share")
    rank_window = Window.partitionBy(is_ranked).orderBy("bad_share")
    return site_stats.withColumn(
        "quality_rank", when(is_ranked, rank().over(rank_window).cast("long"))
    )


def visit_sequence_audit(documents: DataFrame) -> DataFrame:
    """Find patients whose visit numbers have duplicates or gaps, start at 0 or conflict with the dates.

    These errors cause the wrong visit to be treated as the birth or arrival. Each visit array is checked
    within its own document, so no shuffle is needed.
    """

    def parse_visit(visit: Column) -> Column:
        return struct(
            visit[VISIT_ID].alias("number"),
            parse_extended_json_date(visit[VISIT_TIMESTAMP]).alias("time"),
        )

    def has_number_and_time(visit: Column) -> Column:
        return visit["number"].isNotNull() & visit["time"].isNotNull()

    def accumulate_out_of_order(acc: Column, visit: Column) -> Column:
        is_out_of_order = (visit["time"] < acc["latest"]).eqNullSafe(True).cast("int")
        latest = greatest(acc["latest"], visit["time"])
        return struct(
            latest.alias("latest"), (acc["count"] + is_out_of_order).alias("count")
        )

    def count_matching(
        items: Column | str, condition: Callable[[Column], Column]
    ) -> Column:
        return array_size(F.filter(items, condition))

    # Sort by number and then time, so a visit can only be out of order relative to one with a smaller number.
    sorted_visits = sort_array(
        F.filter(transform(VISITS, parse_visit), has_number_and_time)
    )
    initial_state = struct(
        lit(None).cast("timestamp").alias("latest"), lit(0).alias("count")
    )
    distinct_numbers = array_distinct("dated.number")
    error_counts = {
        "repeated_numbers": array_size("dated") - array_size(distinct_numbers),
        "skipped_numbers": greatest(array_max(distinct_numbers), lit(0))
        - count_matching(distinct_numbers, lambda n: n > 0),
        "numbered_zero": count_matching("dated.number", lambda number: number == 0),
        "before_birth": count_matching(
            "dated.time", lambda time: time < col(BIRTH_TIMESTAMP)
        ),
        "out_of_order": aggregate("dated", initial_state, accumulate_out_of_order)[
            "count"
        ],
    }
    counts = {"visits": array_size("dated"), **error_counts}
    audit = struct(*(value.cast("long").alias(name) for name, value in counts.items()))
    return (
        records.flatten_documents(documents, sorted_visits.alias("dated"))
        .select(PATIENT_ID, evaluate_once(audit).alias("audit"))
        .select(PATIENT_ID, "audit.*")
        .filter(any_of(col(name) > 0 for name in error_counts))
    )
