"""Second-stage tests with hand-computed results, and property-based tests for the weekly series."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sproutline.functions.bands import outlier_fence, z_score
from sproutline.plans import series, standards, validation
from tests.builders import (
    NAN,
    make_flat_percentile_curves,
    make_flat_sd_curves,
    make_dataframe,
    make_measurement,
    patient,
)
from tests.comparing import collect_sorted_rows

WEIGHT_LABEL_COLUMNS = ("AC_Peso_color", "AC_Peso_min", "AC_Peso_max")


@pytest.fixture(scope="module")
def curves(spark):
    return make_dataframe(spark, "sd_curves", make_flat_sd_curves(without=[210]))


def make_stage_inputs(spark, measurements, patients):
    return make_dataframe(spark, "stage_measurements", measurements), make_dataframe(
        spark, "stage_patients", patients
    )


def test_size_limits_are_exclusive_and_age_limit_is_inclusive(spark):
    invalid_cases = [
        {"age": 170},
        {"weight": 500.0},
        {"head": 15.0},
        {"length": 25.0},
        {"weight": NAN},
        {"age": None},
    ]
    valid_cases = [{"age": 171}, {"weight": 501.0}, {"head": 15.1}, {"length": 25.1}]
    measurements = [
        make_measurement("a", visit_no, **{"age": 250} | case)
        for visit_no, case in enumerate(valid_cases + invalid_cases)
    ]
    tables = make_stage_inputs(spark, measurements, [patient("a")])
    assert collect_sorted_rows(
        validation.validated_measurements(*tables), "AC_Num"
    ) == [(0,), (1,), (2,), (3,)]
    failures = collect_sorted_rows(
        validation.validation_failures(*tables), "AC_Num", "rule_no"
    )
    assert failures == [
        (4, 4),
        (5, 9),
        (6, 10),
        (7, 11),
        (8, 6),
        (8, 9),
        (9, 4),
        (9, 5),
    ]


def test_cohort_requires_valid_birth_valid_first_visit_and_defined_sex(spark):
    sex_by_patient = {
        "kept": 1,
        "unknown sex": 0,
        "undefined sex": 3,
        "bad arrival": 1,
        "second birth row": 1,
    }
    measurements = [
        make_measurement(
            patient_id, 0, 250, 100.0 if patient_id == "second birth row" else 2000.0
        )
        for patient_id in sex_by_patient
    ]
    measurements += [
        make_measurement(
            patient_id, 1, 255, 100.0 if patient_id == "bad arrival" else 2100.0
        )
        for patient_id in sex_by_patient
    ]
    measurements += [
        make_measurement("second birth row", 0, 251),
        make_measurement("stray", 0, 250),
        make_measurement("stray", 1, 250),
    ]
    cohort_df = validation.validated_patients(
        *make_stage_inputs(
            spark, measurements, [patient(*item) for item in sex_by_patient.items()]
        )
    )
    assert collect_sorted_rows(cohort_df, "Paciente_ID") == [
        ("kept",),
        ("second birth row",),
        ("unknown sex",),
    ]


def test_assigns_band_colours_with_inclusive_lower_bounds(spark, curves):
    weights = [2249.0, 2250.0, 2500.0, 2750.0, 3000.0, 3250.0, 3500.0, 3750.0]
    measurements = [
        make_measurement("a", 0, age, weight)
        for age in (280, 281)
        for weight in weights
    ]
    labelled_df = standards.band_measurements(
        *make_stage_inputs(spark, measurements, [patient("a")]), curves
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            labelled_df, "AC_EG_Dias", "AC_Peso", *WEIGHT_LABEL_COLUMNS
        )
    ] == [
        ("#ff7402", "outlier_neg", None),
        ("#8310cc", "des_3Neg", "des_2Neg"),
        ("#0e7dc2", "des_2Neg", "des_1Neg"),
        ("#08c754", "des_1Neg", "des_0"),
        ("#08c754", "des_0", "des_1"),
        ("#0e7dc2", "des_1", "des_2"),
        ("#8310cc", "des_2", "des_3"),
        ("#ff7402", None, "outlier_pos"),
        ("#bd8f5d", "outlier_neg", None),
        ("#bd8f5d", "outlier_neg", None),
        ("#749eb8", "des_2Neg", "des_1Neg"),
        ("#73bc90", "des_1Neg", "des_0"),
        ("#73bc90", "des_0", "des_1"),
        ("#749eb8", "des_1", "des_2"),
        ("#bd8f5d", None, "outlier_pos"),
        ("#bd8f5d", None, "outlier_pos"),
    ]


def test_weekly_bands_use_first_day_of_week(spark, curves):
    age_by_patient = {"a": 171, "b": 286, "c": 287}
    measurements = [
        make_measurement(patient_id, visit_no, age, 3000.0)
        for patient_id, age in age_by_patient.items()
        for visit_no in (0, 1)
    ]
    bands_df = standards.build_weekly_bands(
        *make_stage_inputs(spark, measurements, map(patient, age_by_patient)), curves
    )
    assert collect_sorted_rows(bands_df, "AC_EG_Dias", "AC_Peso_color") == [
        (168, "#08c754"),
        (280, "#08c754"),
        (287, "#73bc90"),
    ]


@pytest.mark.parametrize(
    ("as_outlier", "labels"),
    [(True, ("#ff7402", None, "outlier_pos")), (False, (None,) * 3)],
)
def test_band_labels_when_week_or_sex_has_no_curve(spark, curves, as_outlier, labels):
    measurements = [
        make_measurement(patient_id, visit_no, 210)
        for patient_id in "ab"
        for visit_no in (0, 1)
    ]
    tables = make_stage_inputs(spark, measurements, [patient("a"), patient("b", sex=0)])
    bands_df = standards.build_weekly_bands(
        *tables, curves, uncovered_as_outlier=as_outlier
    )
    assert collect_sorted_rows(bands_df, "Paciente_ID", *WEIGHT_LABEL_COLUMNS) == [
        ("a", *labels),
        ("b", None, None, None),
    ]


def test_mistyped_year_interpolates_every_week_unless_last_week_is_set(spark, curves):
    measurements = [
        make_measurement("a", visit_no, age)
        for visit_no, age in enumerate([259, 273, 259 + 3654])
    ]
    tables = make_stage_inputs(spark, measurements, [patient("a")])
    assert standards.build_weekly_bands(*tables, curves).count() == 523
    assert collect_sorted_rows(
        standards.build_weekly_bands(*tables, curves, last_week=104), "Semana"
    ) == [(37,), (38,), (39,)]


def test_flags_growth_restriction_per_patient_strictly_below_p10(spark):
    below_p10 = (2199.0, 44.0, 31.0)
    at_p10 = (2200.0, 44.5, 31.5)
    measurements = [
        *(
            make_measurement("acquired", visit_no, 300, *sizes)
            for visit_no, sizes in enumerate([at_p10, below_p10])
        ),
        *(
            make_measurement("born light", visit_no, 250, weight)
            for visit_no, weight in [(0, 2100.0), (0, 2900.0), (1, 2900.0)]
        ),
        *(
            make_measurement("no curve", visit_no, 210, *below_p10)
            for visit_no in (0, 1)
        ),
        *(make_measurement("sex 0", visit_no, 250, *below_p10) for visit_no in (0, 1)),
    ]
    cohort = [
        patient("acquired"),
        patient("born light", sex=1),
        patient("no curve"),
        patient("sex 0", sex=0),
    ]
    percentiles_df = make_dataframe(
        spark, "percentile_curves", make_flat_percentile_curves(without=[210])
    )
    flagged_df = standards.build_restriction_flags(
        *make_stage_inputs(spark, measurements, cohort), percentiles_df
    )
    flags_by_patient = {
        row[0]: [name for name, value in row.asDict().items() if value is True]
        for row in flagged_df.collect()
    }
    assert flags_by_patient == {
        "acquired": ["RCEU_Peso", "RCEU_Talla", "RCEU_PC"],
        "born light": ["RCIU_Peso"],
        "no curve": [],
        "sex 0": [],
    }


def test_z_scores_extrapolate_beyond_outer_thresholds_and_fences_are_at_five_sd(
    spark, curves
):
    measurements = [(kg, 1, 300) for kg in (1.0, 2.75, 3.125, 4.0)]
    joined_df = standards.join_sd_curves(
        make_dataframe(
            spark, "kg double, Iden_Sexo long, AC_EG_Dias long", measurements
        ),
        curves,
    )
    scores_df = joined_df.select(z_score(col("kg"), col("peso")).alias("z"))
    assert collect_sorted_rows(scores_df) == [(-8.0,), (-1.0,), (0.5,), (4.0,)]
    assert joined_df.select(
        outlier_fence(col("peso"), -5), outlier_fence(col("peso"), 5)
    ).first() == (1.75, 4.25)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.integers(171, 420), st.floats(501, 9000)),
        min_size=1,
        max_size=30,
    ),
    st.integers(1, 5),
)
def test_weekly_series_linearly_interpolates_weekly_means(
    spark, measurements, num_partitions
):
    weights_by_patient = defaultdict(lambda: defaultdict(list))
    for patient_id, age, weight in sorted(measurements):
        weights_by_patient[patient_id][age // 7].append(weight)
    expected = [
        (
            patient_id,
            week,
            week - min(by_week),
            pytest.approx(
                np.interp(week, list(by_week), list(map(np.mean, by_week.values())))
            ),
        )
        for patient_id, by_week in weights_by_patient.items()
        for week in range(min(by_week), max(by_week) + 1)
    ]
    measurements_df = make_dataframe(
        spark,
        "stage_measurements",
        [
            make_measurement(patient_id, 2, *values)
            for patient_id, *values in measurements
        ],
    )
    weekly_df = series.weekly_series(measurements_df.repartition(num_partitions))
    assert (
        collect_sorted_rows(weekly_df, "Paciente_ID", "Semana", "AC_Num", "AC_Peso")
        == expected
    )
