"""Streaming jobs that process each feed entry independently and append it to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from sproutline.functions.bands import count_thresholds_reached
from sproutline.functions.plausibility import is_plausible_visit
from sproutline.incremental.births import BirthIndex
from sproutline.incremental.feed import (
    enrich_with_sex_and_age,
    add_rejection_reason,
    filter_valid_entries,
)
from sproutline.incremental.visits import REJECTED_ENTRIES_SCHEMA
from sproutline.plans.standards import (
    tenth_percentile,
    join_sd_curves,
    join_tenth_percentiles,
)
from sproutline.schemas import (
    ARRIVAL,
    BOOLEAN,
    DOUBLE,
    LONG,
    PATIENT_ID,
    WEIGHT_MEASURE,
    STRING,
    VISIT_ID,
    VISIT_FEED_SCHEMA,
    VISIT_FIELDS,
    VISIT_TIMESTAMP,
    build_schema,
)
from sproutline.storage import ScratchDir, run_concurrently
from sproutline.streaming.job import StreamJob, deduplicate_feed

LABELLED_VISIT_SCHEMA = build_schema(
    feed_id=LONG,
    Paciente_ID=STRING,
    V_id=LONG,
    AC_EG_Dias=LONG,
    AN_Peso=DOUBLE,
    band=LONG,
    arrival_restricted=BOOLEAN,
)


class VisitIngestJob(StreamJob):
    """Writes each feed entry exactly once, either to ``accepted`` or to ``quarantine`` with a rejection reason."""

    def __init__(self, spark: SparkSession, folder: str, documents: DataFrame):
        super().__init__(spark, folder)
        self.births = BirthIndex(documents, folder)
        self.accepted = self.table("accepted", VISIT_FEED_SCHEMA)
        self.quarantine = self.table("quarantine", REJECTED_ENTRIES_SCHEMA)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_feed(feed_df)

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        rejection_rules = {
            "implausible": ~is_plausible_visit(),
            "future_date": col(VISIT_TIMESTAMP) > col("received_at"),
        }
        validated_df = scratch.keep(
            add_rejection_reason(batch_df, self.births, **rejection_rules)
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.at(batch_id).write(
                validated_df.filter(isnull("reason"))
            ),
            lambda: self.quarantine.at(batch_id).write(
                validated_df.filter(isnotnull("reason"))
            ),
        )

    def result(self) -> DataFrame:
        ingested_df = self.accepted.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return ingested_df.select(
            "feed_id",
            PATIENT_ID,
            *VISIT_FIELDS,
            isnull("reason").alias("accepted"),
            "reason",
        )


class VisitBandsJob(StreamJob):
    """Labels each valid entry with its weight band, and flags arrival visits below the tenth percentile."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        documents: DataFrame,
        sd_curves: DataFrame,
        percentile_curves: DataFrame,
    ):
        super().__init__(spark, folder)
        self.births = BirthIndex(documents, folder)
        self.sd_curves = sd_curves
        self.percentile_curves = percentile_curves
        self.labelled = self.table("labelled_visits", LABELLED_VISIT_SCHEMA)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return deduplicate_feed(filter_valid_entries(feed_df))

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        weight_grams = col(WEIGHT_MEASURE.visit_column)
        is_growth_restricted = (col(VISIT_ID) == ARRIVAL) & (
            weight_grams < tenth_percentile(WEIGHT_MEASURE)
        )
        label_cols = {
            "band": count_thresholds_reached(
                weight_grams / WEIGHT_MEASURE.units_per_curve_unit,
                col(WEIGHT_MEASURE.name),
            ),
            "arrival_restricted": is_growth_restricted.eqNullSafe(True),
        }
        with_curves_df = join_sd_curves(
            enrich_with_sex_and_age(batch_df, self.births), self.sd_curves
        )
        labelled_df = join_tenth_percentiles(
            with_curves_df, self.percentile_curves
        ).withColumns(label_cols)
        self.labelled.at(batch_id).write(labelled_df)

    def result(self) -> DataFrame:
        return self.labelled.read()
