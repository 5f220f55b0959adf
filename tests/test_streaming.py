"""Test that streaming results are independent of batch boundaries, input order, duplicates and restarts."""

import dataclasses
import shutil

import pytest

from sproutline.catalogue import QUERIES
from sproutline.sources.tables import stream_table
from sproutline.streaming import sql
from sproutline.streaming.job import STATE_STORE_DEFAULTS, LostCheckpointError
from sproutline.streaming.series import CareEpisodesJob
from tests.awkward_tables import awkward_tables
from tests.builders import (
    document,
    make_feed_entry,
    make_export,
    timestamp_at_day,
    make_visit,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.deliveries import run_incrementally


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and runs the named streaming query on all available data."""
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **tables), str(tmp_path / "out")
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_matches_batch_query_after_crash_between_batches(
    spark, awkward_dir, tmp_path, name
):
    assert_same_rows(
        run_incrementally(spark, name, tmp_path),
        run_sql(getattr(sql, name.upper()), awkward_dir),
    )


def test_partially_deduplicates_input_before_shuffle(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        visit_feed=[make_feed_entry(1, "a", 1, 0), make_feed_entry(2, "a", 2, 9)]
        * 15_000,
    )
    job = CareEpisodesJob(spark, str(tmp_path / "out"))
    query = job.start(stream_table(spark, input_dir, "visit_feed"))
    query.awaitTermination()
    assert collect_sorted_rows(job.result(), "entries") == [(2,)]
    assert (
        query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_backlog_of_small_micro_batches_matches_batch_query(
    spark, awkward_dir, tmp_path
):
    for shard in range(9):
        write_tables(tmp_path, visit_feed=awkward_tables()["visit_feed"][shard::9])
    job = CareEpisodesJob(spark, str(tmp_path / "out"))
    job.episodes = dataclasses.replace(job.episodes, max_folders=3)
    result_df = job.catch_up(
        stream_table(spark, str(tmp_path), "visit_feed", bytes_per_batch=1)
    )
    assert_same_rows(result_df, run_sql(sql.STREAM_CARE_EPISODES, awkward_dir))
    assert job.episodes.superseded_folders()


def test_weight_loss_alerts_are_created_updated_and_retracted(deliver):
    def ingest_and_collect(*entries):
        return collect_sorted_rows(
            deliver("stream_weight_loss_alerts", visit_feed=entries),
            "V_id",
            "previous_V_id",
            "loss_grams",
        )

    assert ingest_and_collect(
        make_feed_entry(1, "a", 1, 0, 3000.0), make_feed_entry(2, "a", 3, 20, 2900.0)
    ) == [(3, 1, 100.0)]
    assert ingest_and_collect(
        make_feed_entry(3, "a", 2, 10, 3200.0, received_at=timestamp_at_day(200))
    ) == [(3, 2, 300.0)]
    assert ingest_and_collect(make_feed_entry(4, "a", 3, 20, 3200.0)) == []


def test_patient_becomes_overdue_as_other_entries_advance_stream_time(deliver):
    def ingest_and_collect(*entries):
        return collect_sorted_rows(
            deliver("stream_patient_status", visit_feed=entries), "overdue"
        )

    assert ingest_and_collect(
        make_feed_entry(1, "a", 1, 0), make_feed_entry(2, None, 1, 90)
    ) == [(False,)]
    assert ingest_and_collect(make_feed_entry(3, None, 1, 90.001)) == [(True,)]
    assert ingest_and_collect(make_feed_entry(4, "a", 2, 1)) == [(False,)]


def test_empty_export_deletes_patient_rows_and_supersedes_older_versions(deliver):
    def ingest_and_count(*exports):
        return deliver("stream_export_measurements", patient_exports=exports).count()

    assert ingest_and_count(make_export(1, 1, document("a", [make_visit(1, 3)]))) == 2
    assert ingest_and_count(make_export(2, 3, {"_id": "a"})) == 0
    assert ingest_and_count(make_export(3, 2, document("a", [make_visit(1, 3)]))) == 0


def test_matches_feed_entry_to_export_regardless_of_arrival_order(deliver):
    def ingest_and_collect(**tables):
        return collect_sorted_rows(
            deliver("stream_export_confirmation", **tables), "feed_id", "export_id"
        )

    patient_doc = document("a", [make_visit(1, 0)])
    assert (
        ingest_and_collect(
            visit_feed=[], patient_exports=[make_export(9, 30, patient_doc)]
        )
        == []
    )
    assert ingest_and_collect(
        visit_feed=[make_feed_entry(1, "a", 1, 0), make_feed_entry(2, "a", 1, -0.001)]
    ) == [(1, 9), (2, None)]
    assert ingest_and_collect(patient_exports=[make_export(8, 0, patient_doc)]) == [
        (1, 8),
        (2, 8),
    ]


def test_redelivering_old_export_preserves_later_confirmation(deliver):
    def ingest_and_collect(**tables):
        return collect_sorted_rows(
            deliver("stream_export_confirmation", **tables), "feed_id", "export_id"
        )

    old_export, confirming_export = (
        make_export(export_id, day, document("a", [make_visit(1, 0)]))
        for export_id, day in ((8, 0), (9, 40))
    )
    assert ingest_and_collect(
        visit_feed=[make_feed_entry(1, "a", 1, 25)],
        patient_exports=[old_export, confirming_export],
    ) == [(1, 9)]
    assert ingest_and_collect(patient_exports=[old_export]) == [(1, 9)]


def test_stream_fails_on_missing_or_stale_checkpoint(spark, tmp_path):
    def run_stream(dir_name, *entries):
        return QUERIES["stream_care_episodes"](
            spark, write_tables(tmp_path, visit_feed=entries), str(tmp_path / dir_name)
        )

    run_stream("out", make_feed_entry(1, "a", 1, 0))
    shutil.copytree(tmp_path / "out/checkpoint", tmp_path / "restored/checkpoint")
    run_stream("out", make_feed_entry(2, "b", 1, 0))
    assert run_stream("out", make_feed_entry(3, "c", 1, 0)).count() == 3
    for dir_name in ("lost", "restored"):
        ignore_checkpoint = shutil.ignore_patterns("checkpoint")
        shutil.copytree(
            tmp_path / "out",
            tmp_path / dir_name,
            ignore=ignore_checkpoint,
            dirs_exist_ok=True,
        )
    with pytest.raises(LostCheckpointError):
        run_stream("lost")
    with pytest.raises(Exception, match="ahead of batch 1"):
        run_stream("restored")


def test_running_stream_merges_episodes_when_late_visit_closes_gap(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        visit_feed=[
            make_feed_entry(1, "a", 1, 0),
            make_feed_entry(2, "a", 3, 180, Iden_Sede=7),
        ],
    )
    job = CareEpisodesJob(spark, str(tmp_path / "out"))
    query = job.start(
        stream_table(spark, input_dir, "visit_feed"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "entries", "last_site") == [
            (1, 1),
            (1, 7),
        ]
        write_tables(
            tmp_path,
            visit_feed=[
                make_feed_entry(3, "a", 2, 90, received_at=timestamp_at_day(400))
            ],
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "entries", "last_site") == [(3, 7)]
    finally:
        query.stop()
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS)
