"""Entry points that run the incremental merge jobs on a directory of input tables.

Each job stores its tables in ``output_dir`` and can be rerun against it. If ``output_dir`` is omitted,
the job starts from scratch in a new directory on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.json_values import JSON_SETTINGS
from sproutline.incremental.bands import BandStore
from sproutline.incremental.documents import DocumentStore
from sproutline.incremental.feeding import FeedingStore
from sproutline.incremental.history import build_identity_history, detect_visit_changes
from sproutline.incremental.visits import VisitStore
from sproutline.operators.sizing import repartition_if_small
from sproutline.plans.patients import (
    enriched_patients,
    build_patient_candidates,
    patient_table,
)
from sproutline.session import settings_applied
from sproutline.sources.documents import extract_document_versions, parse_exports
from sproutline.sources.feeding import (
    decode_workbooks,
    read_raw_tables,
    cast_feeding_sheet,
)
from sproutline.sources.tables import read_table, read_tables
from sproutline.storage import resolve_output_dir, write_table


def upsert_patient_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newer exports into the document store and return a summary of each patient's latest document."""
    store = DocumentStore(spark, resolve_output_dir(spark, output_dir))
    store.seed(read_table(spark, data_dir, "patient_docs"))
    store.merge(read_table(spark, data_dir, "patient_exports"))
    return store.summary()


def merge_visit_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new and corrected visits from the feed and return the updated visit table."""
    store = VisitStore(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "patient_docs"),
    )
    store.seed()
    store.merge(read_table(spark, data_dir, "visit_feed"))
    return store.visits.read().drop("received_at")


def merge_feeding_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the original sheet and later workbooks, and return the current record for each site and code."""
    sheet_df, workbooks_df = read_tables(
        spark, data_dir, "feeding_sheet", "feeding_workbooks"
    )
    store = FeedingStore(spark, resolve_output_dir(spark, output_dir))
    initial_deliveries = [cast_feeding_sheet(sheet_df)] if store.is_new() else []
    store.merge(
        *initial_deliveries, decode_workbooks(repartition_if_small(workbooks_df))
    )
    return store.current.read()


def refresh_growth_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the weekly growth bands from the documents, then refresh them for patients affected by the feed."""
    documents_df, codes_df, sheet_df = read_raw_tables(spark, data_dir)
    curves_df, feed_df = read_tables(spark, data_dir, "sd_curves", "visit_feed")
    store = BandStore(
        spark, resolve_output_dir(spark, output_dir), documents_df, curves_df
    )
    store.seed(
        enriched_patients(
            patient_table(build_patient_candidates(documents_df, codes_df)), sheet_df
        )
    )
    store.refresh(feed_df)
    return store.bands.read()


def patient_identity_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each patient's sex, site and birth weight."""
    with settings_applied(spark, JSON_SETTINGS):
        history_df = build_identity_history(_load_document_versions(spark, data_dir))
    return write_table(
        history_df, f"{resolve_output_dir(spark, output_dir)}/identity_history"
    )


def export_visit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of visits added, removed or corrected between consecutive exports."""
    with settings_applied(spark, JSON_SETTINGS):
        return detect_visit_changes(_load_document_versions(spark, data_dir))


def _load_document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_document_versions(
        parse_exports(
            repartition_if_small(read_table(spark, data_dir, "patient_exports"))
        )
    )
