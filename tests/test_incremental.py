"""Tests that merges produce the same result regardless of batching, input order, replays or interruptions."""

from collections import Counter, defaultdict

import pytest

from sproutline.catalogue import QUERIES
from sproutline.incremental import sql
from sproutline.incremental.bands import BandStore
from sproutline.incremental.documents import DocumentStore
from sproutline.incremental.feeding import FeedingStore
from sproutline.incremental.visits import VisitStore
from sproutline.schemas import FEEDING_VARIABLES, SITE_AND_CODE
from sproutline.sources.feeding import decode_workbooks, cast_feeding_sheet
from sproutline.sources.tables import read_table
from tests.builders import (
    NAN,
    document,
    make_feed_entry,
    make_export,
    make_flat_sd_curves,
    make_dataframe,
    timestamp_at_day,
    patient,
    make_sheet_row,
    make_visit,
    make_workbook,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.deliveries import crash_after_first_write, run_incrementally


@pytest.mark.parametrize(
    "name", ["upsert_patient_documents", "merge_visit_feed", "refresh_growth_bands"]
)
def test_interrupted_incremental_merge_matches_full_merge(
    spark, awkward_dir, tmp_path, name
):
    assert_same_rows(
        run_incrementally(spark, name, tmp_path),
        run_sql(getattr(sql, name.upper()), awkward_dir),
    )


def test_late_arriving_export_does_not_overwrite_newer_record(cluster, tmp_path):
    store = DocumentStore(cluster, str(tmp_path))
    store.seed(
        make_dataframe(
            cluster,
            "patient_docs",
            [document("known", [make_visit(1, 3)]), document("untouched")],
        )
    )
    newer = [
        make_export(1, 9, document("known", [make_visit(7, 3)], stay=None)),
        make_export(2, 1, document("new")),
    ]
    older = [
        make_export(4, 8, document("known", [make_visit(8, 3)])),
        make_export(5, 1, document("new", stay=5)),
    ]
    for delivery in (newer, older):
        store.merge(
            make_dataframe(
                cluster, "patient_exports", [*delivery, make_export(3, 1, "?")]
            )
        )
    hospital_days_col = "HospitalizacionDiagnostico.HD_TotalDiasHospital"
    assert collect_sorted_rows(
        store.documents.read(),
        "_id",
        "change",
        "export_id",
        hospital_days_col,
        "Antropometria.V_id",
    ) == [
        ("known", "updated", 1, None, [7]),
        ("new", "inserted", 5, 5, []),
        ("untouched", "kept", None, 2, []),
    ]
    assert collect_sorted_rows(
        store.quarantine.read(), "export_id", "line", "status"
    ) == [(3, "?", "malformed")]


def test_visit_merge_replaces_all_duplicates_and_ignores_stale_corrections(
    cluster, tmp_path
):
    documents_df = make_dataframe(
        cluster,
        "patient_docs",
        [document("a", [make_visit(1, 3)] * 2 + [make_visit(2, 9)] * 2)],
    )
    store = VisitStore(cluster, str(tmp_path), documents_df)
    store.seed()
    invalid_entries = [
        make_feed_entry(2, "b", 1, 5),
        make_feed_entry(3, "a", 2, 9, NAN),
    ]
    store.merge(
        make_dataframe(
            cluster,
            "visit_feed",
            [make_feed_entry(1, "a", 1, 5, 2600.0), *invalid_entries],
        )
    )
    store.merge(
        make_dataframe(
            cluster,
            "visit_feed",
            [
                make_feed_entry(4, "a", 1, 4, 9999.0),
                make_feed_entry(5, "a", 3, 20, 1.0),
            ],
        )
    )
    assert collect_sorted_rows(
        store.visits.read(), "V_id", "AN_Peso", "change", "feed_id"
    ) == [
        (1, 2600.0, "updated", 1),
        (2, 2500.0, "kept", None),
        (2, 2500.0, "kept", None),
        (3, 1.0, "inserted", 5),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "feed_id", "reason") == [
        (2, "unknown_patient"),
        (3, "null_AN_Peso"),
    ]


def test_refresh_rewrites_only_affected_patients_and_removes_stale_weeks(
    spark, tmp_path
):
    names = ["leaves", "shortened", "untouched"]
    documents = [
        document(name, [make_visit(1, 3), make_visit(2, 21)]) for name in names
    ] + [document("joins")]
    curves_df = make_dataframe(spark, "sd_curves", make_flat_sd_curves())
    store = BandStore(
        spark,
        str(tmp_path),
        make_dataframe(spark, "patient_docs", documents),
        curves_df,
    )
    store.seed(make_dataframe(spark, "stage_patients", map(patient, [*names, "joins"])))
    feed = [
        make_feed_entry(1, "leaves", 1, 3, 25.0),
        make_feed_entry(2, "shortened", 2, 7),
        make_feed_entry(3, "joins", 1, 1),
    ]
    store.refresh(make_dataframe(spark, "visit_feed", feed))
    week_counts_df = store.bands.read().groupBy("Paciente_ID", "refreshed").count()
    assert collect_sorted_rows(week_counts_df) == [
        ("joins", True, 1),
        ("shortened", True, 2),
        ("untouched", False, 4),
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/bands/*-from-1")
        .filter("Paciente_ID = 'untouched'")
        .isEmpty()
    )


def test_workbook_merge_is_order_independent_and_idempotent(spark, tmp_path):
    def make_delivery(path, day, *rows):
        content = (
            make_workbook([[*SITE_AND_CODE, "LME40"], *rows])
            if rows
            else b"not a workbook"
        )
        return decode_workbooks(
            make_dataframe(
                spark, "feeding_workbooks", [(path, timestamp_at_day(day), content)]
            )
        )

    store = FeedingStore(spark, str(tmp_path))
    first_workbook_rows = [[1, 1, 5], [1, 2, 5], [1, 3, 5], [1, 3, 5], [None, 4, 5]]
    store.merge(
        make_delivery("b.xlsx", 1, [1, 1, "#NULL!"]), make_delivery("broken.xlsx", 2)
    )
    sheet_df = cast_feeding_sheet(
        make_dataframe(
            spark,
            "feeding_sheet",
            [make_sheet_row(1, code, LME40=0) for code in (1, 2, 3)],
        )
    )
    with crash_after_first_write():
        store.merge(make_delivery("a.xlsx", 1, *first_workbook_rows), sheet_df)
    store.merge(make_delivery("a.xlsx", 1, *first_workbook_rows), sheet_df)
    store.merge(make_delivery("a.xlsx", 99, *first_workbook_rows))

    assert collect_sorted_rows(
        store.current.read(), "Iden_Codigo", "LME40", "path", "deliveries"
    ) == [
        (1, None, "b.xlsx", 3),
        (2, 5.0, "a.xlsx", 2),
        (3, 0.0, None, 1),
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            store.quarantine.read(), "row_no", "reason"
        )
    ]
    assert reasons == [
        "not a complete workbook (BadZipFile)",
        "repeated_key",
        "repeated_key",
        "null_key",
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_feeding_merge_matches_sequential_upserts(cluster, request, tables):
    data_dir = request.getfixturevalue(tables)
    workbooks = defaultdict(list)
    for row in decode_workbooks(
        read_table(cluster, data_dir, "feeding_workbooks")
    ).collect():
        workbooks[row["delivered_at"], row["path"]].append(row)
    initial_records = cast_feeding_sheet(
        read_table(cluster, data_dir, "feeding_sheet")
    ).collect()

    expected_by_key, delivery_counts = {}, Counter()
    for (_, path), records in [
        ((None, None), initial_records),
        *sorted(workbooks.items()),
    ]:
        keys = [tuple(record[column] for column in SITE_AND_CODE) for record in records]
        for key, record in zip(keys, records):
            if None not in key and keys.count(key) == 1:
                delivery_counts[key] += 1
                expected_by_key[key] = (
                    *key,
                    *(record[column] for column in FEEDING_VARIABLES),
                    path,
                    delivery_counts[key],
                )
    assert collect_sorted_rows(
        QUERIES["merge_feeding_deliveries"](cluster, data_dir)
    ) == sorted(expected_by_key.values())
