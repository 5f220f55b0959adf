"""Tests for the first pipeline stage, with hand-computed expected results."""

from pyspark.sql.functions import current_timezone, to_utc_timestamp, unix_millis

from sproutline.plans import cleaning, patients, records
from sproutline.sources.feeding import cast_feeding_sheet
from sproutline.sources.tables import read_table
from tests.builders import (
    BIRTH_EPOCH_MILLIS,
    HOUR,
    NAN,
    make_code_document,
    document,
    make_dataframe,
    make_sheet_row,
    make_visit,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_dates_parse_only_from_in_range_integer_epoch_millis(cluster):
    raw_dates = [
        "1613148710000",
        "-9223372036854",
        "9223372036855",
        "99999999999999",
        "abc",
        "",
        "1.5",
        None,
    ]
    documents_df = make_dataframe(
        cluster,
        "patient_docs",
        [document(str(n), born=raw_date) for n, raw_date in enumerate(raw_dates)],
    )
    birth_time_utc = to_utc_timestamp("Iden_FechaParto", current_timezone()).cast(
        "string"
    )
    flattened_df = records.flatten_documents(documents_df).dropna(
        subset="Iden_FechaParto"
    )
    assert collect_sorted_rows(
        flattened_df.select(unix_millis("Iden_FechaParto").alias("ms"))
    ) == [(-9223372036854,), (1613148710000,)]
    assert (
        flattened_df.filter("Paciente_ID = '0'").select(birth_time_utc).first()[0]
        == "2021-02-12 16:51:50"
    )


def test_age_uses_whole_elapsed_days_not_calendar_days(spark):
    visits = [make_visit(1, 21 / 24), make_visit(2, 30 / 24), make_visit(3, 46 / 24)]
    documents_df = make_dataframe(
        spark,
        "patient_docs",
        [document("a", visits, born=BIRTH_EPOCH_MILLIS + 22 * HOUR, gestation=224)],
    )
    assert collect_sorted_rows(
        records.measurements(documents_df), "AC_Num", "AC_EG_Dias"
    ) == [(0, 224), (1, 223), (2, 224), (3, 225)]


def test_missing_field_invalidates_entire_section(spark):
    documents = [
        document("no head", head=NAN),
        document("no method", [make_visit(1, 3)], chosen=None),
        document(
            "no sex",
            [make_visit(1, 3), make_visit(1, 3), make_visit(2, 9, head=None), None],
            sex=None,
        ),
        document("no visits", None, chosen=""),
    ]
    assert collect_sorted_rows(
        records.measurements(make_dataframe(spark, "patient_docs", documents))
    ) == [
        ("no head", 0, None, 2000.0, None, 259),
        ("no method", 0, 44.0, 2000.0, 31.0, None),
        ("no method", 1, 46.0, 2500.0, 33.0, None),
        ("no sex", 1, 46.0, 2500.0, 33.0, None),
        ("no sex", 1, 46.0, 2500.0, 33.0, None),
        ("no visits", 0, 44.0, 2000.0, 31.0, 259),
    ]


def test_measurements_from_documents_and_visit_table_match(cluster, awkward_dir):
    documents_df = read_table(cluster, awkward_dir, "patient_docs")
    joined_df = records.build_measurements_from_visits(
        records.birth_records(documents_df), records.complete_visits(documents_df)
    )
    assert_same_rows(records.measurements(documents_df), joined_df)


def test_sections_are_extracted_independently(spark):
    documents_df = make_dataframe(
        spark,
        "patient_docs",
        [document("a", stay=None), document("b", length=None, site=None)],
    )
    actual = [
        collect_sorted_rows(
            records.extract_complete_section(documents_df, section), "Paciente_ID"
        )
        for section in records.SECTIONS
    ]
    assert actual == [[("a",)], [("a",)], [("b",)], [("a",), ("b",)]]


def test_null_audit_attributes_dropped_rows_to_first_null_field(spark):
    documents = [
        document("a", []),
        document("b", [make_visit(1, 3, None, None)] * 2, site=None),
    ]
    audit_df = cleaning.null_audit(
        make_dataframe(spark, "patient_docs", documents),
        make_dataframe(spark, "code_docs", [make_code_document("b", None, 5)]),
    )
    assert collect_sorted_rows(audit_df) == [
        ("Antropometria", "AN_Talla", "b"),
        ("Antropometria", "AN_Talla", "b"),
        ("Antropometria", "V_id", "a"),
        ("Identificacion", "Iden_Sede", "b"),
        ("Identificacion_codigo", "Iden_Sede", "b"),
    ]


def test_every_patient_is_either_enriched_or_audited(cluster):
    codes = {
        "twin 1": (1, 7),
        "twin 2": (1, 7),
        "answered": (2, 7),
        "silent": (2, 8),
        "answered twice": (2, 9),
    }
    sheet_rows = [
        make_sheet_row(2, " 7.9 ", LME40=1, LME3m="#NULL!"),
        make_sheet_row(2, 9),
        make_sheet_row(2, 9),
        make_sheet_row(3, "s/d"),
    ]
    sheet_df = cast_feeding_sheet(make_dataframe(cluster, "feeding_sheet", sheet_rows))
    candidates_df = patients.build_patient_candidates(
        make_dataframe(
            cluster, "patient_docs", [document(name) for name in [*codes, "codeless"]]
        ),
        make_dataframe(
            cluster,
            "code_docs",
            [make_code_document(name, *join_key) for name, join_key in codes.items()],
        ),
    )
    patients_df = patients.patient_table(candidates_df)

    assert collect_sorted_rows(patients_df, "Paciente_ID") == [
        ("answered",),
        ("answered twice",),
        ("codeless",),
        ("silent",),
    ]
    assert collect_sorted_rows(
        patients.enriched_patients(patients_df, sheet_df),
        "Paciente_ID",
        "LME40",
        "LME3m",
    ) == [
        ("answered", 1.0, None),
        ("silent", None, None),
    ]
    assert collect_sorted_rows(
        cleaning.duplicate_audit(candidates_df, patients_df, sheet_df)
    ) == [
        ("datos_pacientes", "duplicate", "twin 1", 1, 7),
        ("datos_pacientes", "duplicate", "twin 2", 1, 7),
        ("tabla_pacientes_alim_ox", "duplicate", "answered twice", 2, 9),
        ("tabla_pacientes_alim_ox", "duplicate", "answered twice", 2, 9),
        ("tabla_pacientes_alim_ox", "null_key", None, 3, None),
        ("tabla_pacientes_alim_ox", "null_key", "codeless", None, None),
    ]


def test_two_patients_without_a_code_count_as_duplicates(spark):
    documents_df = make_dataframe(spark, "patient_docs", [document("a"), document("b")])
    codes_df = make_dataframe(spark, "code_docs", [make_code_document("a", 1, None)])
    assert (
        collect_sorted_rows(
            patients.patient_table(
                patients.build_patient_candidates(documents_df, codes_df)
            )
        )
        == []
    )
