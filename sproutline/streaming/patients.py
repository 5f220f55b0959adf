"""Streaming jobs that track each patient's visits and apply corrections to them.

Visits are stored by patient and day, with one summary row per patient-day. A batch reads the visits for the
days it changes and only the summaries for the other days. This avoids fully reading or sorting a skewed key,
such as a catch-all patient record that holds a third of all visits and appears in every batch.
"""

from __future__ import annotations

from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    struct,
    unix_micros,
)

from sproutline.functions.dates import MICROS_PER_DAY
from sproutline.incremental.feed import ENTRY_ORDER, VISIT_KEY, filter_valid_entries
from sproutline.incremental.merge import get_newer_rows
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.ordering import add_window_columns
from sproutline.schemas import (
    DOUBLE,
    LONG,
    PATIENT_ID,
    PATIENT_VISIT_SCHEMA,
    STRING,
    TIMESTAMP,
    VISIT_ID,
    VISIT_FIELDS,
    VISIT_MEASURES,
    VISIT_TIMESTAMP,
    VISIT_VALUES_SCHEMA,
    build_schema,
)
from sproutline.storage import ScratchDir, run_concurrently
from sproutline.streaming.job import StreamJob

VISIT_VERSION_SCHEMA = build_schema(
    Paciente_ID=STRING, V_id=LONG, received_at=TIMESTAMP, feed_id=LONG, filed_day=LONG
)
DAY_SUMMARY_SCHEMA = build_schema(
    Paciente_ID=STRING,
    day=LONG,
    visits=LONG,
    first=VISIT_VALUES_SCHEMA,
    last=VISIT_VALUES_SCHEMA,
)
ALERT_SCHEMA = build_schema(
    Paciente_ID=STRING,
    V_id=LONG,
    AN_timestamp=TIMESTAMP,
    AN_Peso=DOUBLE,
    previous_V_id=LONG,
    loss_grams=DOUBLE,
    loss_share=DOUBLE,
)
STATUS_SCHEMA = build_schema(
    build_schema(Paciente_ID=STRING, visits=LONG), VISIT_VALUES_SCHEMA
)

VISIT_ORDER = (VISIT_TIMESTAMP, VISIT_ID)
PATIENT_DAY_KEYS = (PATIENT_ID, "day")


class _BatchChanges(NamedTuple):
    """A micro-batch, the patient-days it affects, their current visits, and all daily summaries for those patients."""

    batch: DataFrame
    touched: DataFrame
    visits: DataFrame
    days: DataFrame


class _VisitTrackingJob(StreamJob):
    """Maintains the latest valid entry for each visit. Duplicates are never newer, so no deduplication state is needed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.table("versions", VISIT_VERSION_SCHEMA, VISIT_KEY)
        self.visits = self.table(
            "visits",
            build_schema(PATIENT_VISIT_SCHEMA, day=LONG),
            [*PATIENT_DAY_KEYS, VISIT_ID],
            PATIENT_DAY_KEYS,
        )
        self.days = self.table(
            "days", DAY_SUMMARY_SCHEMA, PATIENT_DAY_KEYS, lookup=[PATIENT_ID]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.select(*PATIENT_VISIT_SCHEMA.names, *ENTRY_ORDER)

    @abstractmethod
    def follow(self, changes: _BatchChanges, batch_id: int) -> None:
        """Apply the batch's changes to the subclass's output tables."""

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        versions, visits, days = (
            table.at(batch_id) for table in (self.versions, self.visits, self.days)
        )
        entries = filter_valid_entries(batch).withColumn(
            "day", floor(unix_micros(VISIT_TIMESTAMP) / MICROS_PER_DAY)
        )
        upserts = scratch.keep(
            get_newer_rows(versions, entries, ENTRY_ORDER, "filed_day")
        )
        replaced_keys = upserts.select(
            PATIENT_ID, col("filed_day").alias("day"), VISIT_ID
        ).dropna()
        affected_days = (
            upserts.select(*PATIENT_DAY_KEYS)
            .union(replaced_keys.select(*PATIENT_DAY_KEYS))
            .distinct()
        )

        unchanged_visits = visits.read(only=affected_days).join(
            replaced_keys, replaced_keys.columns, "left_anti"
        )
        current_visits = scratch.keep(
            unchanged_visits.to(visits.schema).union(upserts.to(visits.schema))
        )
        summaries = scratch.keep(_summarise_days(current_visits))
        unaffected_days = days.read(only=upserts).join(
            affected_days, list(PATIENT_DAY_KEYS), "left_anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.follow(
                _BatchChanges(
                    batch,
                    affected_days,
                    current_visits,
                    summaries.unionByName(unaffected_days),
                ),
                batch_id,
            ),
            lambda: versions.write(upserts.withColumn("filed_day", col("day"))),
            lambda: visits.write(upserts, remove=replaced_keys),
            lambda: days.write(summaries, remove=replaced_keys),
        )


class WeightLossAlertsJob(_VisitTrackingJob):
    """Emits an alert for each weight loss, and updates or retracts it when later entries change the result.

    An alert comparing two visits on the same day is keyed by that day. Cross-day alerts have a null ``day``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self.table(
            "alerts", build_schema(ALERT_SCHEMA, day=LONG), PATIENT_DAY_KEYS
        )

    def follow(self, changes: _BatchChanges, batch_id: int) -> None:
        multi_visit_days = changes.days.filter("visits > 1").select(*PATIENT_DAY_KEYS)
        same_day_visits = skew_safe_join(
            changes.visits, multi_visit_days, PATIENT_DAY_KEYS, "left_semi"
        )
        visits = same_day_visits.select(
            *PATIENT_DAY_KEYS, struct(*VISIT_FIELDS).alias("visit"), *VISIT_ORDER
        )
        same_day_pairs = add_window_columns(
            visits, PATIENT_DAY_KEYS, VISIT_ORDER, previous={"previous": "visit"}
        )

        null_day = lit(None).cast("long")
        previous_visit = lag("last").over(Window.partitionBy(PATIENT_ID).orderBy("day"))
        cross_day_pairs = changes.days.withColumns(
            {"visit": col("first"), "previous": previous_visit, "day": null_day}
        )
        recomputed_keys = changes.touched.union(
            changes.touched.withColumn("day", null_day).distinct()
        )
        self.alerts.at(batch_id).write(
            _detect_weight_losses(same_day_pairs).union(
                _detect_weight_losses(cross_day_pairs)
            ),
            remove=recomputed_keys,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day")


class PatientStatusJob(_VisitTrackingJob):
    """Maintains each patient's latest visit and flags patients not seen for more than ``overdue_days``.

    The reference time is the feed's latest ``received_at``, so a replay gives the same result as the live run.
    It is stored once and applied at read time, so advancing it does not rewrite any patient rows.
    """

    def __init__(self, spark: SparkSession, folder: str, overdue_days: int = 90):
        super().__init__(spark, folder)
        self.patience = overdue_days * MICROS_PER_DAY
        self.statuses = self.table("statuses", STATUS_SCHEMA, [PATIENT_ID])
        self.clock = self.table("clock", build_schema(micros=LONG))

    def follow(self, changes: _BatchChanges, batch_id: int) -> None:
        visit_count = F.sum("visits").alias("visits")
        latest_visit = max_by("last", "day").alias("latest")
        patient_summaries = changes.days.groupBy(PATIENT_ID).agg(
            visit_count, latest_visit
        )
        self.statuses.at(batch_id).write(
            patient_summaries.select(PATIENT_ID, "visits", "latest.*")
        )
        self.clock.at(batch_id).write(
            changes.batch.agg(unix_micros(F.max("received_at")).alias("micros"))
        )

    def result(self) -> DataFrame:
        as_of_micros = lit(self.clock.read().agg(F.max("micros")).first()[0]).cast(
            "long"
        )
        return self.statuses.read().withColumn(
            "overdue", unix_micros(VISIT_TIMESTAMP) < as_of_micros - self.patience
        )


def _summarise_days(visits: DataFrame) -> DataFrame:
    # Timestamp and visit ID come first in the struct, so they determine the ordering. Together they never tie.
    sortable_visit = struct(*VISIT_ORDER, *VISIT_MEASURES)

    def reorder_fields(visit: Column) -> Column:
        return struct(*(visit[name].alias(name) for name in VISIT_FIELDS))

    return visits.groupBy(*PATIENT_DAY_KEYS).agg(
        count("*").alias("visits"),
        reorder_fields(F.min(sortable_visit)).alias("first"),
        reorder_fields(F.max(sortable_visit)).alias("last"),
    )


def _detect_weight_losses(visit_pairs: DataFrame) -> DataFrame:
    """Return an alert for each row where the ``visit`` weight is lower than the ``previous`` weight."""
    loss = col("previous.AN_Peso") - col("visit.AN_Peso")
    return visit_pairs.filter("visit.AN_Peso < previous.AN_Peso").select(
        *PATIENT_DAY_KEYS,
        "visit.*",
        col("previous")[VISIT_ID].alias("previous_V_id"),
        loss.alias("loss_grams"),
        (loss / col("previous.AN_Peso")).alias("loss_share"),
    )
