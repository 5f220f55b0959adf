"""Incrementally update the stored visit table from the visit feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from sproutline.incremental.births import BirthIndex
from sproutline.incremental.feed import ENTRY_ORDER, VISIT_KEY, add_rejection_reason
from sproutline.incremental.merge import seed, upsert
from sproutline.plans.records import complete_visits
from sproutline.schemas import (
    LONG,
    PATIENT_VISIT_SCHEMA,
    STRING,
    TIMESTAMP,
    VISIT_FEED_SCHEMA,
    build_schema,
)
from sproutline.sources.stored import VersionedTable
from sproutline.storage import ScratchDir, run_concurrently

STORED_VISITS_SCHEMA = build_schema(
    PATIENT_VISIT_SCHEMA, change=STRING, feed_id=LONG, received_at=TIMESTAMP
)
REJECTED_ENTRIES_SCHEMA = build_schema(VISIT_FEED_SCHEMA, reason=STRING)


class VisitStore:
    """Manages the ``visits`` and ``quarantine`` tables in one directory. All operations are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        documents: DataFrame,
        lookup: Sequence[str] = VISIT_KEY,
    ):
        self.spark = spark
        self.documents = documents
        self.births = BirthIndex(documents, folder)
        self.visits = VersionedTable(
            spark, f"{folder}/visits", STORED_VISITS_SCHEMA, VISIT_KEY, lookup
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", REJECTED_ENTRIES_SCHEMA, ["feed_id"]
        )

    def seed(self) -> None:
        """Initialize the visit table with the complete visits from the documents."""
        seed(self.visits, complete_visits(self.documents))

    def merge(self, feed_df: DataFrame) -> None:
        """Upsert visits from the feed. A correction replaces all rows with the same patient and visit number.

        Incomplete entries and entries with no matching patient document are quarantined.
        """
        with ScratchDir(self.spark) as scratch:
            flagged_df = scratch.keep(add_rejection_reason(feed_df, self.births))
            run_concurrently(
                self.spark,
                lambda: upsert(
                    self.visits, flagged_df.filter(isnull("reason")), ENTRY_ORDER
                ),
                lambda: self.quarantine.write(
                    flagged_df.filter(isnotnull("reason")).distinct()
                ),
            )
