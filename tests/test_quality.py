"""Test data quality audits on inputs small enough to verify by hand. All data errors are synthetic."""

import pytest

from sproutline.catalogue import QUERIES
from sproutline.plans.sql import DOCUMENT_GROWTH_BANDS
from sproutline.quality import documents, duplicates, measurements
from tests.builders import (
    BIRTH_EPOCH_MILLIS,
    DAY,
    HOUR,
    make_code_document,
    document,
    make_flat_sd_curves,
    make_dataframe,
    make_measurement,
    patient,
    make_visit,
)
from tests.comparing import assert_same_rows, approx_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def infant(spark):
    """Return a factory that builds input tables for one infant from consecutive weekly measurements."""
    shared_tables = make_dataframe(
        spark, "stage_patients", [patient("a")]
    ), make_dataframe(spark, "sd_curves", make_flat_sd_curves())

    def make_tables(*weekly_values: tuple):
        rows = [
            make_measurement("a", week, 280 + 7 * week, *values)
            for week, values in enumerate(weekly_values)
        ]
        return make_dataframe(spark, "stage_measurements", rows), *shared_tables

    return make_tables


def test_attrition_funnel_reconciles_with_charted_patients(
    spark, awkward_dir, tmp_path
):
    attrition_df = QUERIES["cohort_attrition"](spark, awkward_dir, str(tmp_path))
    charted_patients = run_sql(
        f"SELECT DISTINCT Paciente_ID FROM ({DOCUMENT_GROWTH_BANDS})", awkward_dir
    )
    assert_same_rows(
        attrition_df.filter("outcome = 'kept'").select("Paciente_ID"), charted_patients
    )

    funnel = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/funnel"))
    expected_remaining = attrition_df.count()
    assert tuple(outcome for _, outcome, _, _ in funnel) == documents.OUTCOMES
    for _, _, excluded, remaining in funnel:
        expected_remaining -= excluded
        assert remaining == expected_remaining
    assert expected_remaining == charted_patients.num_rows


def test_visit_sequence_audit_counts_errors_by_type(spark):
    invalid_visits = [
        make_visit(5, 9),
        make_visit(0, -1),
        make_visit(2, 20),
        make_visit(2, 10),
        make_visit(6, 20),
        make_visit(None, 1),
    ]
    docs_df = make_dataframe(
        spark,
        "patient_docs",
        [
            document("muddled", invalid_visits),
            document("tidy", [make_visit(2, 9), make_visit(1, 9)]),
        ],
    )
    assert collect_sorted_rows(documents.visit_sequence_audit(docs_df)) == [
        ("muddled", 5, 1, 3, 1, 1, 1)
    ]


def test_near_duplicates_match_across_midnight_and_at_tolerance_boundaries(cluster):
    births = [
        document("a", born=BIRTH_EPOCH_MILLIS - HOUR // 2),
        document("b", born=BIRTH_EPOCH_MILLIS + HOUR // 2, weight=2010.0, site=None),
        document("too heavy", weight=2020.5),
        document("too late", born=BIRTH_EPOCH_MILLIS + 3 * HOUR // 2 + 1),
        document("twin brother", sex=1),
    ]
    result = duplicates.near_duplicate_births(
        make_dataframe(cluster, "patient_docs", births)
    )
    assert collect_sorted_rows(result) == [("a", "b", HOUR, 10.0, None)]


def test_duplicate_clusters_link_through_codes_and_births_but_not_unknown_patients(
    spark,
):
    births = [
        document(patient_id, born=BIRTH_EPOCH_MILLIS + day * DAY)
        for patient_id, day in zip("bcdef", [0, 1, 1, 2, 3])
    ]
    codes = [
        make_code_document(patient_id, 1, code)
        for patient_id, code in zip("abcdef", [9, 7, 7, 8, 8, 9])
    ]
    tables = make_dataframe(spark, "patient_docs", births), make_dataframe(
        spark, "code_docs", codes
    )
    result = duplicates.duplicate_patient_clusters(*tables)
    assert collect_sorted_rows(result) == [
        *((patient_id, "b", 4) for patient_id in "bcde"),
        ("f", "f", 1),
    ]


def test_spike_detection_does_not_flag_adjacent_measurements(infant):
    spikes_df = measurements.detect_weight_spikes(
        *infant((3000,), (3000,), (30_000,), (3000,), (3000,), (1500,))
    )
    assert collect_sorted_rows(spikes_df) == approx_rows(
        [("a", 294, 1, 10.0, 1.0, 10.0), ("a", 315, 2, 0.5, 1.0, 2.0)]
    )


def test_suggests_repairs_only_for_outliers_explained_by_data_entry_errors(infant):
    tables = infant(
        (3.1, 48, 34), (3000, 34, 48), (3000, 480, 34), (9000, 48, 34), (4200, 48, 34)
    )
    assert collect_sorted_rows(
        measurements.measurement_repairs(*tables),
        "AC_Num",
        "measure",
        "slip",
        "suggested",
    ) == approx_rows(
        [
            (0, "peso", "kilograms", 3100.0),
            (1, "pc", "swapped", 34.0),
            (1, "talla", "swapped", 48.0),
            (2, "talla", "millimetres", 48.0),
        ]
    )


def test_linear_interpolation_underestimates_decelerating_growth(infant):
    measurements_df, *_ = infant((2000,), (2500,), (None,), (2900,))
    errors_df = measurements.interpolation_error(measurements_df).filter(
        "measure = 'peso'"
    )
    assert collect_sorted_rows(
        errors_df, "span_up_to", "weeks", "error_p50"
    ) == approx_rows([(4, 1, -8.0)])
