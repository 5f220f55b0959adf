"""Entry points that run each streaming job until it has processed all available data in ``data_dir``.

Each job stores its checkpoint and tables in ``output_dir``. Rerunning with the same ``output_dir`` reads only
newly added files. If it is omitted, the job starts from scratch in a new directory in shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.sources.tables import read_table, read_tables, stream_table
from sproutline.storage import resolve_output_dir
from sproutline.streaming.entries import VisitBandsJob, VisitIngestJob
from sproutline.streaming.exports import ExportConfirmationJob, ExportMeasurementsJob
from sproutline.streaming.patients import PatientStatusJob, WeightLossAlertsJob
from sproutline.streaming.series import (
    CareEpisodesJob,
    SiteWeeklyLoadJob,
    WeeklySeriesJob,
)


def stream_visit_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each feed entry exactly once and return both accepted and quarantined rows."""
    job = VisitIngestJob(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "patient_docs"),
    )
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_visit_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each incoming visit with its weight band and a flag for growth restriction on arrival."""
    lookups = read_tables(
        spark, data_dir, "patient_docs", "sd_curves", "percentile_curves"
    )
    job = VisitBandsJob(spark, resolve_output_dir(spark, output_dir), *lookups)
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_weekly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each patient's interpolated weekly series as visits arrive."""
    job = WeeklySeriesJob(
        spark,
        resolve_output_dir(spark, output_dir),
        read_table(spark, data_dir, "patient_docs"),
    )
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_care_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's episodes of continuous care, which late-arriving visits may extend or merge."""
    job = CareEpisodesJob(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_site_weekly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly counts of visits and late entries for each site."""
    job = SiteWeeklyLoadJob(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_weight_loss_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the active alerts for infants who weigh less than at their previous visit."""
    job = WeightLossAlertsJob(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_patient_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each patient's latest measurements and flag patients who are overdue for a visit."""
    job = PatientStatusJob(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "visit_feed"))


def stream_export_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the measurement table as new versions of raw documents arrive."""
    job = ExportMeasurementsJob(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(stream_table(spark, data_dir, "patient_exports"))


def stream_export_confirmation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which feed visits appear in the patient's exported record within 30 days."""
    job = ExportConfirmationJob(spark, resolve_output_dir(spark, output_dir))
    return job.catch_up(
        *(
            stream_table(spark, data_dir, name)
            for name in ("visit_feed", "patient_exports")
        )
    )
