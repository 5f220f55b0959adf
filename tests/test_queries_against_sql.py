"""Compare each exact-result query with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from sproutline.analytics import sql as analytics_sql
from sproutline.catalogue import QUERIES
from sproutline.incremental import sql as incremental_sql
from sproutline.plans import sql as plans_sql
from sproutline.quality import sql as quality_sql
from sproutline.streaming import sql as streaming_sql
from tests.comparing import assert_same_rows, run_sql
from tests.watching import before_each_write, get_executed_plan

# The edge-case dataset uses the cluster session to exercise the same code paths as large data.
SESSION_FIXTURE_BY_DATASET = {
    "sample_dir": "spark",
    "awkward_dir": "cluster",
    "empty_dir": "spark",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

SQL_BY_NAME = {
    "birth_records": plans_sql.BIRTH_RECORDS,
    "identity": plans_sql.IDENTITY,
    "newborn_exam": plans_sql.NEWBORN_EXAM,
    "hospital_stay": plans_sql.HOSPITAL_STAY,
    "gestational_age": plans_sql.GESTATIONAL_AGE,
    "complete_visits": plans_sql.COMPLETE_VISITS,
    "identity_codes": plans_sql.IDENTITY_CODES,
    "measurements": plans_sql.MEASUREMENTS,
    "scan_patient_exports": plans_sql.SCAN_PATIENT_EXPORTS,
    "patient_table": plans_sql.PATIENT_TABLE,
    "enriched_patients": plans_sql.ENRICHED_PATIENTS,
    "null_audit": plans_sql.NULL_AUDIT,
    "duplicate_audit": plans_sql.DUPLICATE_AUDIT,
    "cleaning_report": plans_sql.CLEANING_REPORT,
    "validated_patients": plans_sql.VALIDATED_PATIENTS,
    "validated_measurements": plans_sql.VALIDATED_MEASUREMENTS,
    "validation_failures": plans_sql.VALIDATION_FAILURES,
    "rule_failure_counts": plans_sql.RULE_FAILURE_COUNTS,
    "validation_report": plans_sql.VALIDATION_REPORT,
    "growth_restriction_flags": plans_sql.GROWTH_RESTRICTION_FLAGS,
    "weekly_series": plans_sql.WEEKLY_SERIES,
    "daily_series": plans_sql.DAILY_SERIES,
    "band_measurements": plans_sql.BAND_MEASUREMENTS,
    "growth_bands": plans_sql.GROWTH_BANDS,
    "followup_span": analytics_sql.FOLLOWUP_SPAN,
    "measurement_z_scores": analytics_sql.MEASUREMENT_Z_SCORES,
    "growth_velocity": analytics_sql.GROWTH_VELOCITY,
    "milestone_snapshots": analytics_sql.MILESTONE_SNAPSHOTS,
    "low_weight_episodes": analytics_sql.LOW_WEIGHT_EPISODES,
    "weight_faltering": analytics_sql.WEIGHT_FALTERING,
    "conditional_weight_gain": analytics_sql.CONDITIONAL_WEIGHT_GAIN,
    "early_weight_gain_fits": analytics_sql.EARLY_WEIGHT_GAIN_FITS,
    "patient_chart_export": analytics_sql.PATIENT_CHART_EXPORT,
    "band_distribution": analytics_sql.BAND_DISTRIBUTION,
    "band_transitions": analytics_sql.BAND_TRANSITIONS,
    "restriction_prevalence": analytics_sql.RESTRICTION_PREVALENCE,
    "catch_up_survival": analytics_sql.CATCH_UP_SURVIVAL,
    "growth_by_feeding": analytics_sql.GROWTH_BY_FEEDING,
    "cohort_percentile_curves": analytics_sql.COHORT_PERCENTILE_CURVES,
    "site_feeding_oxygen_summary": analytics_sql.SITE_FEEDING_OXYGEN_SUMMARY,
    "site_monthly_census": analytics_sql.SITE_MONTHLY_CENSUS,
    "source_reconciliation": quality_sql.SOURCE_RECONCILIATION,
    "cohort_attrition": quality_sql.COHORT_ATTRITION,
    "site_data_quality": quality_sql.SITE_DATA_QUALITY,
    "visit_sequence_audit": quality_sql.VISIT_SEQUENCE_AUDIT,
    "near_duplicate_births": quality_sql.NEAR_DUPLICATE_BIRTHS,
    "duplicate_patient_clusters": quality_sql.DUPLICATE_PATIENT_CLUSTERS,
    "outlier_fence_breaches": quality_sql.OUTLIER_FENCE_BREACHES,
    "measurement_repairs": quality_sql.MEASUREMENT_REPAIRS,
    "interpolation_error": quality_sql.INTERPOLATION_ERROR,
    "weaning_weight_check": quality_sql.WEANING_WEIGHT_CHECK,
    "curve_file_checks": quality_sql.CURVE_FILE_CHECKS,
    "curve_coverage_gaps": quality_sql.CURVE_COVERAGE_GAPS,
    "curve_edition_impact": quality_sql.CURVE_EDITION_IMPACT,
    "export_field_profile": quality_sql.EXPORT_FIELD_PROFILE,
    "upsert_patient_documents": incremental_sql.UPSERT_PATIENT_DOCUMENTS,
    "merge_visit_feed": incremental_sql.MERGE_VISIT_FEED,
    "refresh_growth_bands": incremental_sql.REFRESH_GROWTH_BANDS,
    "patient_identity_history": incremental_sql.PATIENT_IDENTITY_HISTORY,
    "export_visit_changes": incremental_sql.EXPORT_VISIT_CHANGES,
    "stream_visit_ingest": streaming_sql.STREAM_VISIT_INGEST,
    "stream_visit_bands": streaming_sql.STREAM_VISIT_BANDS,
    "stream_weekly_series": streaming_sql.STREAM_WEEKLY_SERIES,
    "stream_care_episodes": streaming_sql.STREAM_CARE_EPISODES,
    "stream_site_weekly_load": streaming_sql.STREAM_SITE_WEEKLY_LOAD,
    "stream_weight_loss_alerts": streaming_sql.STREAM_WEIGHT_LOSS_ALERTS,
    "stream_patient_status": streaming_sql.STREAM_PATIENT_STATUS,
    "stream_export_measurements": streaming_sql.STREAM_EXPORT_MEASUREMENTS,
    "stream_export_confirmation": streaming_sql.STREAM_EXPORT_CONFIRMATION,
}


def assert_scalable(frame) -> None:
    plan = get_executed_plan(frame)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def compare(session, name: str, folder: str) -> int:
    result_df = QUERIES[name](session, folder)
    expected = run_sql(SQL_BY_NAME[name], folder)
    assert_same_rows(result_df, expected)
    assert_scalable(result_df)
    return expected.num_rows


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since no single one saturates the machine.

    The physical plan of each intermediate output is checked before it is written.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    with before_each_write(assert_scalable):
        yield {
            (case["name"], case["tables"]): pool.submit(
                compare,
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
                case["name"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_NAME)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_query_matches_reference_sql(comparisons, name, tables):
    row_count = comparisons[name, tables].result()
    assert row_count > 0 or tables == "empty_dir"
