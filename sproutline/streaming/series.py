"""Streaming jobs that incrementally aggregate feed entries, including late-arriving ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from sproutline.functions.dates import MICROS_PER_DAY, micros_between, utc_week_start
from sproutline.incremental.births import BirthIndex
from sproutline.incremental.feed import enrich_with_sex_and_age, filter_valid_entries
from sproutline.incremental.merge import get_changed_rows
from sproutline.plans.series import interpolate_weeks, compute_observed_means
from sproutline.schemas import (
    ARRIVAL,
    DOUBLE,
    LONG,
    MEASURES,
    PATIENT_ID,
    SITE,
    MEASURE_COLUMNS,
    STRING,
    TIMESTAMP,
    VISIT_ID,
    VISIT_TIMESTAMP,
    WEEK,
    build_schema,
)
from sproutline.storage import ScratchDir
from sproutline.streaming.job import StreamJob, deduplicate_feed, deduplicate_stream

FEED_WEEK_SCHEMA = build_schema(
    Paciente_ID=STRING,
    Semana=LONG,
    **dict.fromkeys(MEASURE_COLUMNS, DOUBLE),
    observations=LONG,
)
EPISODE_SCHEMA = build_schema(
    Paciente_ID=STRING,
    first_visit=TIMESTAMP,
    last_visit=TIMESTAMP,
    entries=LONG,
    last_site=LONG,
    last_feed_id=LONG,
)
SITE_WEEK_SCHEMA = build_schema(
    Iden_Sede=LONG,
    week_start=TIMESTAMP,
    entries=LONG,
    patients=LONG,
    arrivals=LONG,
    late_entries=LONG,
    last_received=TIMESTAMP,
)


class WeeklySeriesJob(StreamJob):
    """Maintains a gap-filled weekly series for each patient, using only feed measurements.

    The stored means and counts are the only aggregation state needed. Each batch is merged with the
    observed weeks of the affected patients, and only the weeks that changed are written.
    """

    def __init__(self, spark: SparkSession, folder: str, documents: DataFrame):
        super().__init__(spark, folder)
        self.births = BirthIndex(documents, folder)
        self.weeks = self.table(
            "weeks", FEED_WEEK_SCHEMA, [PATIENT_ID, WEEK], lookup=[PATIENT_ID]
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_feed(filter_valid_entries(feed))

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        def combine_means(column: str) -> Column:
            weighted_mean = F.sum(col(column) * col("observations")) / F.sum(
                "observations"
            )
            return (
                when(count("*") == 1, F.max(column))
                .otherwise(weighted_mean)
                .alias(column)
            )

        weeks = self.weeks.at(batch_id)
        entries = enrich_with_sex_and_age(batch, self.births)
        batch_means = compute_observed_means(
            entries.withColumnsRenamed({m.visit_column: m.column for m in MEASURES}),
            WEEK,
        )
        stored_weeks = scratch.keep(weeks.read(only=batch))
        means = (
            batch_means.unionByName(stored_weeks.filter(col("observations") > 0))
            .groupBy(PATIENT_ID, WEEK)
            .agg(
                *map(combine_means, MEASURE_COLUMNS),
                F.sum("observations").alias("observations"),
            )
        )
        weeks.write(get_changed_rows(interpolate_weeks(means), stored_weeks))

    def result(self) -> DataFrame:
        return self.weeks.read()


class CareEpisodesJob(StreamJob):
    """Sessionises each patient's entries into care episodes, split at gaps longer than ``gap_days``.

    Entries in the same ``gap_days``-wide time bucket always share an episode, so they are pre-aggregated into
    one span before any window function runs. Spans are then merged with each other and the stored episodes.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_days: int = 90):
        super().__init__(spark, folder)
        self.gap = gap_days * MICROS_PER_DAY
        self.episodes = self.table("episodes", EPISODE_SCHEMA, [PATIENT_ID])

    def prepare(self, feed: DataFrame) -> DataFrame:
        dated_entries = feed.dropna(subset=[PATIENT_ID, VISIT_TIMESTAMP])
        entries = deduplicate_feed(
            dated_entries.select("feed_id", PATIENT_ID, SITE, VISIT_TIMESTAMP)
        )
        spans = entries.select(
            PATIENT_ID,
            VISIT_TIMESTAMP,
            VISIT_TIMESTAMP,
            lit(1).cast("long"),
            SITE,
            "feed_id",
        )
        return spans.toDF(*EPISODE_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        episodes = self.episodes.at(batch_id)
        time_bucket = floor(unix_micros("first_visit") / self.gap)
        spans = _merge_spans(batch, time_bucket).unionByName(episodes.read(only=batch))
        patient_window = Window.partitionBy(PATIENT_ID).orderBy("first_visit")
        max_previous_end = F.max("last_visit").over(
            patient_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = spans.withColumn(
            "after_absence", micros_between(max_previous_end, "first_visit") > self.gap
        )
        episodes.write(
            _merge_spans(spans, count_if("after_absence").over(patient_window))
        )

    def result(self) -> DataFrame:
        return self.episodes.read().drop("last_feed_id")


class SiteWeeklyLoadJob(StreamJob):
    """Counts each site's entries, patients, arrivals and late entries per calendar week.

    Distinct patients are counted by deduplicating the stream on site, week and patient, so the busiest
    site's state is distributed across all partitions rather than held in a single set.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.weeks = self.table("site_weeks", SITE_WEEK_SCHEMA, [SITE, "week_start"])

    def prepare(self, feed: DataFrame) -> DataFrame:
        dated_entries = feed.dropna(subset=VISIT_TIMESTAMP).withColumn(
            "week_start", utc_week_start(VISIT_TIMESTAMP)
        )
        dedup_keys = [*self.weeks.keys, PATIENT_ID]
        distinct_patients = deduplicate_stream(
            dated_entries.select(*dedup_keys).dropna(subset=PATIENT_ID), dedup_keys
        )
        return (
            deduplicate_feed(
                dated_entries.select(
                    "feed_id",
                    *self.weeks.keys,
                    VISIT_ID,
                    VISIT_TIMESTAMP,
                    "received_at",
                )
            )
            .unionByName(distinct_patients, allowMissingColumns=True)
            .groupBy(*self.weeks.keys)
            .agg(
                count("feed_id").alias("entries"),
                count(PATIENT_ID).alias("patients"),
                count_if(col(VISIT_ID) == ARRIVAL).alias("arrivals"),
                count_if(
                    micros_between(VISIT_TIMESTAMP, "received_at") > MICROS_PER_DAY
                ).alias("late_entries"),
                F.max("received_at").alias("last_received"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        self.weeks.at(batch_id).write(batch)

    def result(self) -> DataFrame:
        return self.weeks.read()


def _merge_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    """Merge spans into one per patient and ``group_key`` value."""
    order_key = struct("last_visit", "last_feed_id")
    grouped = spans.withColumn("_group", group_key).groupBy(PATIENT_ID, "_group")
    return grouped.agg(
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        F.sum("entries").alias("entries"),
        max_by("last_site", order_key).alias("last_site"),
        max_by("last_feed_id", order_key).alias("last_feed_id"),
    ).drop("_group")
