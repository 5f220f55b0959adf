"""Read the programme's Parquet tables by name, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sproutline import outputs, schemas
from sproutline.storage import StoragePath, is_write_complete

SCHEMAS = {
    "patient_docs": schemas.PATIENT_DOCUMENT_SCHEMA,
    "code_docs": schemas.CODE_DOCUMENT_SCHEMA,
    "feeding_sheet": schemas.RAW_FEEDING_SCHEMA,
    "feeding_workbooks": schemas.WORKBOOK_FILE_SCHEMA,
    "patient_exports": schemas.PATIENT_EXPORT_SCHEMA,
    "visit_feed": schemas.VISIT_FEED_SCHEMA,
    "stage_measurements": schemas.MEASUREMENT_SCHEMA,
    "stage_patients": schemas.ENRICHED_PATIENT_SCHEMA,
    "sd_curves": schemas.SD_CURVE_SCHEMA,
    "percentile_curves": schemas.PERCENTILE_CURVE_SCHEMA,
    "curve_files": schemas.CURVE_FILE_SCHEMA,
}

STAGE_TABLES = ("stage_measurements", "stage_patients")

# The names the two stages write these tables under, so that analyses can read their output directory directly.
STAGE_OUTPUT_TABLES = {
    "stage_measurements": outputs.MEASUREMENT_TABLE,
    "stage_patients": outputs.ENRICHED_PATIENT_TABLE,
    "sd_curves": outputs.APPLIED_DEVIATIONS,
    "percentile_curves": outputs.APPLIED_PERCENTILES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, falling back to the committed stage output."""
    path = f"{data_dir}/{name}.parquet"
    if name in STAGE_OUTPUT_TABLES and not StoragePath(spark, path).exists():
        stage_output_path = f"{data_dir}/{STAGE_OUTPUT_TABLES[name]}"
        path = (
            stage_output_path if is_write_complete(spark, stage_output_path) else path
        )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream. Any backlog is processed in micro-batches of bounded size."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The file stream source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
