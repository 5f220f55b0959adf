"""Streaming jobs over the raw document exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    isnotnull,
    least,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from sproutline.functions.dates import MICROS_PER_DAY, micros_between
from sproutline.incremental.feed import VISIT_KEY
from sproutline.incremental.merge import get_changed_rows, get_newer_rows
from sproutline.operators.ordering import add_window_columns
from sproutline.operators.sizing import repartition_by_keys, estimate_num_partitions
from sproutline.plans.records import measurements
from sproutline.schemas import (
    LONG,
    MEASUREMENT_SCHEMA,
    PATIENT_ID,
    STRING,
    TIMESTAMP,
    VISIT_ID,
    VISITS,
    build_schema,
)
from sproutline.sources.documents import (
    REJECTED_EXPORT_SCHEMA,
    VERSION_ORDER,
    extract_document_versions,
    parse_exports,
    extract_rejected_exports,
)
from sproutline.storage import ScratchDir, run_concurrently
from sproutline.streaming.job import StreamJob, deduplicate_feed

_EXPORT_VERSION_SCHEMA = build_schema(export_id=LONG, exported_at=TIMESTAMP)
_ENTRY_SCHEMA = build_schema(
    feed_id=LONG, Paciente_ID=STRING, V_id=LONG, received_at=TIMESTAMP
)
_VISIT_ID_SCHEMA = build_schema(
    _id=STRING, Antropometria=ArrayType(build_schema(V_id=LONG))
)
LISTING_SCHEMA = build_schema(
    build_schema(Paciente_ID=STRING, V_id=LONG), _EXPORT_VERSION_SCHEMA, period=LONG
)
CONFIRMATION_SCHEMA = build_schema(_ENTRY_SCHEMA, _EXPORT_VERSION_SCHEMA, period=LONG)

# Approximate ratio of in-memory size (in sorts and hash tables) to on-disk size for entries and listings.
_EXPANSION_FACTOR = 16


class ExportMeasurementsJob(StreamJob):
    """Streaming version of the first stage: maintains measurements from each patient's latest exported document.

    The current version is stored separately from the measurements, because a document that yields no rows
    must still supersede older versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = self.table(
            "versions", build_schema(_EXPORT_VERSION_SCHEMA, _id=STRING), ["_id"]
        )
        self.measurements = self.table(
            "measurements",
            build_schema(MEASUREMENT_SCHEMA, export_id=LONG),
            [PATIENT_ID],
        )
        self.quarantine = self.table(
            "quarantine", REJECTED_EXPORT_SCHEMA, ["export_id"]
        )

    def prepare(self, exports_df: DataFrame) -> DataFrame:
        return parse_exports(exports_df).drop("Notas")

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        versions_table = self.versions.at(batch_id)
        newer_df = scratch.keep(
            get_newer_rows(
                versions_table, extract_document_versions(batch_df), VERSION_ORDER
            )
        )
        updated_ids_df = newer_df.select(col("_id").alias(PATIENT_ID))
        run_concurrently(
            self.spark,
            lambda: self.measurements.at(batch_id).write(
                measurements(newer_df, "export_id"), remove=updated_ids_df
            ),
            lambda: versions_table.write(newer_df),
            lambda: self.quarantine.at(batch_id).write(
                extract_rejected_exports(batch_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.measurements.read()


class ExportConfirmationJob(StreamJob):
    """Matches each feed entry to the first export that lists its visit within ``window_days`` after receipt.

    Either side may arrive arbitrarily late. A stream-stream join would pair every entry of a
    catch-all record with each of its exports. Instead, both sides are unioned and ordered by time per visit,
    and each entry is compared only with the next export. Both are stored by visit and ``window_days`` period,
    so a batch reads back only the rows for its own visits in the same and adjacent periods.
    """

    def __init__(self, spark: SparkSession, folder: str, window_days: int = 30):
        super().__init__(spark, folder)
        self.window = window_days * MICROS_PER_DAY
        self.listings = self.table(
            "listings", LISTING_SCHEMA, lookup=[*VISIT_KEY, "period"]
        )
        self.confirmations = self.table(
            "confirmations",
            CONFIRMATION_SCHEMA,
            ["feed_id"],
            lookup=[*VISIT_KEY, "period"],
        )

    def prepare(self, feed_df: DataFrame, exports_df: DataFrame) -> DataFrame:
        entries_df = deduplicate_feed(feed_df.select(*_ENTRY_SCHEMA.names).dropna())
        visit_id = explode_outer(array_distinct(f"{VISITS}.{VISIT_ID}")).alias(VISIT_ID)
        versions_df = extract_document_versions(
            parse_exports(exports_df, _VISIT_ID_SCHEMA)
        )
        listings_df = versions_df.select(
            col("_id").alias(PATIENT_ID), visit_id, *VERSION_ORDER
        ).dropna()
        return entries_df.unionByName(listings_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        event_time_micros = unix_micros(coalesce("received_at", "exported_at"))
        events_df = batch_df.withColumn(
            "period", floor(event_time_micros / self.window)
        )
        new_entries_df = events_df.dropna(subset="feed_id")
        new_listings_df = events_df.dropna(subset="export_id").to(LISTING_SCHEMA)
        listings_table = self.listings.at(batch_id)
        confirmations_table = self.confirmations.at(batch_id)

        existing_df = scratch.keep(
            confirmations_table.read(only=_explode_adjacent_period(new_listings_df, -1))
        )
        candidates_df = new_listings_df.union(
            listings_table.read(only=_explode_adjacent_period(new_entries_df, 1))
        )
        matched_df = join_next_listing(
            new_entries_df.unionByName(existing_df), candidates_df, self.window
        )
        distinct_listings_df = repartition_by_keys(
            new_listings_df,
            estimate_num_partitions(batch_df, _EXPANSION_FACTOR),
            *LISTING_SCHEMA.names,
        ).distinct()
        run_concurrently(
            self.spark,
            lambda: confirmations_table.write(
                get_changed_rows(matched_df, existing_df)
            ),
            lambda: listings_table.write(distinct_listings_df),
        )

    def result(self) -> DataFrame:
        return self.confirmations.read().drop("received_at", "period")


def join_next_listing(
    entries_df: DataFrame, listings_df: DataFrame, window_micros: int
) -> DataFrame:
    """Match each entry to the next listing of its visit within ``window_micros`` (a forward as-of join).

    An entry already matched to an export keeps that match, unless one of these listings is earlier.
    """
    events_df = entries_df.withColumn("moment", col("received_at")).unionByName(
        listings_df.select(
            *VISIT_KEY,
            col("exported_at").alias("moment"),
            struct(*VERSION_ORDER).alias("listing"),
        ),
        allowMissingColumns=True,
    )
    num_partitions = estimate_num_partitions(events_df, _EXPANSION_FACTOR)
    # Entries have a null listing and nulls sort first, so they precede exports with the same timestamp.
    with_next_df = add_window_columns(
        events_df,
        VISIT_KEY,
        ["moment", "listing"],
        following={"next": "listing"},
        partitions=num_partitions,
    )
    next_in_window = when(
        micros_between("received_at", "next.exported_at") <= window_micros, col("next")
    )
    earliest = least(
        next_in_window, when(isnotnull("export_id"), struct(*VERSION_ORDER))
    )
    matched_df = with_next_df.dropna(subset="feed_id").withColumns(
        {name: earliest[name] for name in VERSION_ORDER}
    )
    return matched_df.select(*entries_df.columns)


def _explode_adjacent_period(df: DataFrame, offset: int) -> DataFrame:
    return df.withColumn("period", explode(array("period", col("period") + offset)))
