"""Document store that holds the latest export for each patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline.functions.json_values import JSON_SETTINGS
from sproutline.incremental.merge import seed, upsert
from sproutline.operators.sizing import repartition_if_small
from sproutline.plans.records import flatten_documents, visit_count
from sproutline.schemas import (
    BIRTH_WEIGHT,
    HOSPITAL_DAYS,
    LONG,
    PATIENT_ID,
    PATIENT_DOCUMENT_SCHEMA,
    SEX,
    SITE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from sproutline.session import settings_applied
from sproutline.sources.documents import (
    REJECTED_EXPORT_SCHEMA,
    VERSION_ORDER,
    extract_document_versions,
    parse_exports,
    extract_rejected_exports,
)
from sproutline.sources.stored import VersionedTable
from sproutline.storage import ScratchDir, run_concurrently

STORED_DOCUMENTS_SCHEMA = build_schema(
    PATIENT_DOCUMENT_SCHEMA, exported_at=TIMESTAMP, export_id=LONG, change=STRING
)


class DocumentStore:
    """Stores the ``documents`` and ``quarantine`` tables in one directory. All operations are idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.documents = VersionedTable(
            spark, f"{folder}/documents", STORED_DOCUMENTS_SCHEMA, ["_id"]
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", REJECTED_EXPORT_SCHEMA, ["export_id"]
        )

    def seed(self, documents: DataFrame) -> None:
        """Load the initial documents, which are treated as older than any export."""
        seed(self.documents, documents)

    def merge(self, exports: DataFrame) -> None:
        """Upsert whole documents from newer exports and quarantine lines that are not valid documents."""
        with ScratchDir(self.spark) as scratch, settings_applied(
            self.spark, JSON_SETTINGS
        ):
            parsed = scratch.keep(parse_exports(repartition_if_small(exports)))
            run_concurrently(
                self.spark,
                lambda: upsert(
                    self.documents, extract_document_versions(parsed), VERSION_ORDER
                ),
                lambda: self.quarantine.write(extract_rejected_exports(parsed)),
            )

    def summary(self) -> DataFrame:
        """Return each patient's main fields, visit count and source export."""
        flattened = flatten_documents(
            self.documents.read(), "change", "export_id", visit_count().alias("visits")
        )
        return flattened.select(
            PATIENT_ID,
            "change",
            "export_id",
            SEX,
            SITE,
            BIRTH_WEIGHT,
            HOSPITAL_DAYS,
            "visits",
        )
