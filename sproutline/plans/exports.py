"""Ingestion of raw JSON exports into a table of nested documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sproutline.functions.json_values import JSON_SETTINGS
from sproutline.operators.keys import deduplicate_by_key
from sproutline.operators.sizing import repartition_if_small
from sproutline.plans.records import flatten_documents, is_complete_visit, visit_count
from sproutline.schemas import VISITS
from sproutline.session import settings_applied
from sproutline.sources.documents import (
    extract_document_versions,
    parse_exports,
    extract_rejected_exports,
)
from sproutline.storage import ScratchDir, run_concurrently, write_table


def ingest_exports(exports: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate exports, writing valid ones to ``documents`` and rejected ones, with raw text, to ``quarantine``.

    Returns one row per export with its status. Rows with status ``ok`` include the main fields and visit counts.
    """
    spark = exports.sparkSession
    with ScratchDir(spark) as scratch, settings_applied(spark, JSON_SETTINGS):
        parsed = scratch.keep(
            parse_exports(
                repartition_if_small(deduplicate_by_key(exports, "export_id"))
            )
        )
        documents, rejected = run_concurrently(
            spark,
            lambda: write_table(
                extract_document_versions(parsed), f"{output_dir}/documents"
            ),
            lambda: write_table(
                extract_rejected_exports(parsed), f"{output_dir}/quarantine"
            ),
        )
    summaries = flatten_documents(
        documents,
        visit_count().alias("visits"),
        visit_count(F.filter(VISITS, is_complete_visit)).alias("complete_visits"),
        "export_id",
        lit("ok").alias("status"),
    ).drop("EIP_EG_Selecciono")
    return rejected.select("export_id", "status").unionByName(
        summaries, allowMissingColumns=True
    )
