"""Merges and streams over successive deliveries: in any order, and at the cost of what each one touches."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sproutline.catalogue import QUERIES
from sproutline.sources.stored import VersionedTable
from sproutline.sources.tables import SCHEMAS
from tests.awkward_tables import awkward_tables
from tests.builders import (
    document,
    make_feed_entry,
    make_export,
    timestamp_at_day,
    make_visit,
    make_workbook,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.deliveries import INCREMENTAL_TABLES
from tests.test_queries_against_sql import SQL_BY_NAME

STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]
MERGE_QUERIES = [
    "upsert_patient_documents",
    "merge_visit_feed",
    "merge_feeding_deliveries",
    "refresh_growth_bands",
]


def run_checks_concurrently(names, check):
    """Check several jobs at a time, since none of them can fill the machine."""
    with ThreadPoolExecutor(5) as pool:
        checks = {name: pool.submit(check, name) for name in names}
    failures = {
        name: done.exception() for name, done in checks.items() if done.exception()
    }
    if failures:
        raise ExceptionGroup(", ".join(failures), list(failures.values()))


@pytest.mark.parametrize(
    "halves",
    [(0, 1, 0), (1, 0)],
    ids=["in time order, then the old rows again", "in reverse"],
)
def test_every_stream_ends_the_same_in_any_order_of_time(
    spark, awkward_dir, tmp_path, halves
):
    tables = awkward_tables()
    feed = sorted(tables["visit_feed"], key=lambda row: row["received_at"])
    exports = sorted(tables["patient_exports"], key=lambda row: row[1])

    def check(name):
        data = tmp_path / name
        write_tables(
            data,
            **{
                table: rows
                for table, rows in tables.items()
                if table not in INCREMENTAL_TABLES
            },
        )
        for half in halves:
            parts = (
                rows[len(rows) // 2 :] if half else rows[: len(rows) // 2]
                for rows in (feed, exports)
            )
            result = QUERIES[name](
                spark,
                write_tables(data, **dict(zip(INCREMENTAL_TABLES, parts))),
                str(data / "out"),
            )
        assert_same_rows(result, run_sql(SQL_BY_NAME[name], awkward_dir))

    run_checks_concurrently(STREAM_QUERIES, check)


def test_a_small_delivery_opens_a_small_share_of_a_large_store(
    spark, sample_dir, tmp_path, monkeypatch
):
    read, opened = VersionedTable.read, []

    def watched_read(table, only=None):
        opened.extend((rows := read(table, only)).inputFiles())
        return rows

    # Tiny buckets make the sample a large store. The feeding records are far smaller than the other tables.
    feeding_session = spark.newSession()
    bucket_bytes = {spark: 5000, feeding_session: 700}
    for module in ("sources.stored", "incremental.births"):
        monkeypatch.setattr(f"sproutline.{module}.split_bytes", bucket_bytes.get)
    monkeypatch.setattr(VersionedTable, "read", watched_read)
    patient = pq.read_table(f"{sample_dir}/patient_docs.parquet")["_id"][7].as_py()
    delivery = {
        "visit_feed": [make_feed_entry(10**9, patient, 2, 1400)],
        "patient_exports": [
            make_export(10**9, 1401, document(patient, [make_visit(2, 9)]))
        ],
        "feeding_workbooks": [
            (
                "late.xlsx",
                timestamp_at_day(9999),
                make_workbook([["Iden_Sede", "Iden_Codigo"], [7, 1]]),
            )
        ],
    }

    def check(name):
        session = feeding_session if "feeding" in name else spark
        data = tmp_path / name
        for table in SCHEMAS:
            (data / f"{table}.parquet").mkdir(parents=True)
            shutil.copyfile(
                f"{sample_dir}/{table}.parquet",
                data / f"{table}.parquet/part-0.parquet",
            )
        QUERIES[name](session, str(data), str(data / "out"))
        earlier = {
            f"file://{file}": file.stat().st_size
            for file in data.glob("out/**/*.parquet")
        }
        seen = len(opened)

        # A stream finds its new files by itself, while a merge is given only the new ones.
        write_tables(data, **delivery)
        if name in MERGE_QUERIES:
            write_tables(data / "new", **delivery)
            for table in SCHEMAS.keys() - delivery.keys():
                Path(data, "new", f"{table}.parquet").symlink_to(
                    data / f"{table}.parquet"
                )
        result = QUERIES[name](
            session,
            str(data / "new" if name in MERGE_QUERIES else data),
            str(data / "out"),
        )
        reads = [file for file in opened[seen:] if file in earlier]
        for file in earlier.keys() & result.inputFiles():
            reads.remove(file)
        in_buckets = sum(size for file, size in earlier.items() if "_bucket" in file)
        assert 0 < sum(earlier[file] for file in set(reads)) < 0.2 * in_buckets
        if name in SQL_BY_NAME:
            assert_same_rows(result, run_sql(SQL_BY_NAME[name], data))

    run_checks_concurrently(
        [
            name
            for name in (*MERGE_QUERIES, *STREAM_QUERIES)
            if name != "stream_site_weekly_load"
        ],
        check,
    )
