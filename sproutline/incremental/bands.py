"""The stored weekly bands table, refreshed incrementally per patient as visits are added or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sproutline.incremental.feed import filter_complete_entries
from sproutline.incremental.visits import VisitStore
from sproutline.plans.records import measurements, build_measurements_from_visits
from sproutline.plans.series import estimate_series_partitions
from sproutline.plans.standards import build_weekly_bands
from sproutline.schemas import (
    BOOLEAN,
    ENRICHED_PATIENT_SCHEMA,
    PATIENT_ID,
    WEEKLY_BANDS_SCHEMA,
    build_schema,
)
from sproutline.sources.stored import VersionedTable
from sproutline.storage import ScratchDir, run_concurrently


class BandStore:
    """Stores the weekly ``bands`` table and its source patient and visit tables in one directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        documents: DataFrame,
        sd_curves: DataFrame,
    ):
        self.spark = spark
        self.documents = documents
        self.sd_curves = sd_curves
        self.visit_store = VisitStore(spark, folder, documents, lookup=[PATIENT_ID])
        self.patients = VersionedTable(
            spark, f"{folder}/patients", ENRICHED_PATIENT_SCHEMA, [PATIENT_ID]
        )
        self.bands = VersionedTable(
            spark,
            f"{folder}/bands",
            build_schema(WEEKLY_BANDS_SCHEMA, refreshed=BOOLEAN),
            [PATIENT_ID],
        )

    def seed(self, enriched_patients: DataFrame) -> None:
        """Load the initial bands from the documents, skipping tables that are already seeded."""

        def seed_bands() -> None:
            self.patients.at(0).write(enriched_patients)
            measurements_df = measurements(self.documents)
            bands = build_weekly_bands(
                measurements_df, self.patients.read(), self.sd_curves
            )
            self.bands.at(0).write(
                bands.withColumn("refreshed", lit(False)),
                partitions=estimate_series_partitions(measurements_df),
            )

        run_concurrently(self.spark, seed_bands, self.visit_store.seed)

    def refresh(self, feed: DataFrame) -> None:
        """Merge feed entries and recompute the full series for the affected patients only.

        A correction can change neighbouring weeks, shorten a series or remove a patient from the
        cohort, so all of an affected patient's rows are replaced. The affected patients depend only on
        the feed, so retrying a refresh that failed between the two table writes completes it.
        """
        feed_patient_ids = filter_complete_entries(feed).select(PATIENT_ID).distinct()
        candidate_births = self.visit_store.births.covering(feed_patient_ids)
        with ScratchDir(self.spark) as scratch:
            births, _ = run_concurrently(
                self.spark,
                lambda: scratch.keep(
                    candidate_births.join(feed_patient_ids, PATIENT_ID, "left_semi")
                ),
                lambda: self.visit_store.merge(feed),
            )
            affected_ids = births.select(PATIENT_ID)
            measurements_df = build_measurements_from_visits(
                births, self.visit_store.visits.read(only=affected_ids)
            )
            bands = build_weekly_bands(
                measurements_df, self.patients.read(only=affected_ids), self.sd_curves
            )
            refreshed = bands.withColumn("refreshed", lit(True))
            self.bands.write(
                refreshed,
                remove=affected_ids,
                partitions=estimate_series_partitions(measurements_df),
            )
