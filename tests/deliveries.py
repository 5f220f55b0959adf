"""Helpers for running a job incrementally with out-of-order, duplicated input and a simulated crash."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from sproutline.catalogue import QUERIES
from sproutline.sources.stored import VersionedTable
from tests.awkward_tables import awkward_tables
from tests.builders import write_tables

INCREMENTAL_TABLES = ("visit_feed", "patient_exports")


@contextmanager
def crash_after_first_write() -> Iterator[None]:
    """Inject a failure after the first versioned table update and assert that the job raises it."""
    original_write = VersionedTable.write
    call_counter = itertools.count()

    def write_then_crash(table: VersionedTable, *args, **kwargs) -> None:
        if table.pinned_version == 0:
            return original_write(table, *args, **kwargs)
        if next(call_counter) == 0:
            original_write(table, *args, **kwargs)
        raise ConnectionError("the cluster went away")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="the cluster went away"
    ):
        patch.setattr(VersionedTable, "write", write_then_crash)
        yield


def run_incrementally(
    spark: SparkSession, query_name: str, base_dir: Path
) -> DataFrame:
    """Run a query on three overlapping batches of the edge-case tables, crashing the second run."""
    tables = awkward_tables()
    data_dir = base_dir / "data"
    write_tables(
        data_dir,
        **{
            table: rows
            for table, rows in tables.items()
            if table not in INCREMENTAL_TABLES
        },
    )
    for batch in range(3):
        write_tables(
            data_dir,
            **{
                table: tables[table][batch::3] + tables[table][: 4 * batch]
                for table in INCREMENTAL_TABLES
            },
        )
        if batch == 1:
            with crash_after_first_write():
                QUERIES[query_name](spark, str(data_dir), str(base_dir / "out"))
        else:
            result = QUERIES[query_name](spark, str(data_dir), str(base_dir / "out"))
    return result
