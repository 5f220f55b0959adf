"""Parse Extended JSON patient and code documents from files or from a column of exported lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from sproutline.functions.json_values import (
    parse_json_array,
    parse_json_object,
    cast_structure,
    cast_leaf_values,
)
from sproutline.functions.values import evaluate_once, first_true_key
from sproutline.schemas import (
    PATIENT_DOCUMENT_SCHEMA,
    PATIENT_EXPORT_SCHEMA,
    STRING,
    build_schema,
)
from sproutline.sources.files import require_no_hidden_files

# Sort keys that order a patient's exported versions from oldest to latest.
VERSION_ORDER = ("exported_at", "export_id")

REJECTED_EXPORT_SCHEMA = build_schema(PATIENT_EXPORT_SCHEMA, status=STRING)

# Whitespace, plus the byte order mark (BOM) that some editors prepend to files.
_WHITESPACE_CHARS = " \t\r\n\ufeff"


def read_documents(
    spark: SparkSession, path: str, schema: StructType = PATIENT_DOCUMENT_SCHEMA
) -> DataFrame:
    """Read JSON documents from a file, or recursively from a folder, into ``schema``, unwrapping ``_id.$oid``.

    Each file must be a single JSON array or JSON Lines. An array is read by one task, so large
    collections should be split across files or use JSON Lines. Invalid values become null, but a
    malformed file fails the job to avoid silently dropping patients. The extra ``unidentified`` column
    holds the source ``file`` and ``text`` of documents without an id, and is null otherwise.
    """
    require_no_hidden_files(spark, path, "json")
    format_error = raise_error(
        concat("file", lit(" holds neither one JSON array nor one document per line"))
    )
    elements = _read_as_json_arrays(spark, path).select(
        "file", explode(coalesce(parse_json_array(col("text")), format_error))
    )
    documents = elements.withColumn(
        "_document",
        evaluate_once(cast_structure(col("col"), _to_extended_json_schema(schema))),
    )
    unidentified = when(
        _extract_patient_id().isNull(), struct("file", to_json("col").alias("text"))
    )
    return documents.select(
        *_build_section_columns(schema), unidentified.alias("unidentified")
    )


def filter_documents_with_id(documents: DataFrame) -> DataFrame:
    """Return the rows from :func:`read_documents` that have an id."""
    return documents.filter(isnull("unidentified")).drop("unidentified")


def filter_documents_without_id(documents: DataFrame) -> DataFrame:
    """Return the ``file`` and ``text`` of the rows from :func:`read_documents` that have no id."""
    return documents.filter(isnotnull("unidentified")).select("unidentified.*")


def parse_exports(
    exports: DataFrame, schema: StructType = PATIENT_DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse each row's JSON ``line`` into the columns of ``schema`` and add a ``status``.

    The status is ``malformed`` if the line is not one complete JSON object, ``no_id`` if it has no
    patient id, and ``ok`` otherwise. Raw text is retained only for rejected rows. As in
    :func:`read_documents`, duplicate JSON keys are accepted only when the result is evaluated under
    ``JSON_SETTINGS``, which all jobs apply.
    """
    documents = exports.withColumn(
        "_document",
        evaluate_once(parse_json_object(col("line"), _to_extended_json_schema(schema))),
    )
    status = first_true_key(
        {"malformed": isnull("_document"), "no_id": _extract_patient_id().isNull()}
    )
    parsed = documents.select(
        *exports.columns,
        status.otherwise("ok").alias("status"),
        *_build_section_columns(schema),
    )
    return parsed.withColumn("line", when(col("status") != "ok", col("line")))


def extract_document_versions(parsed: DataFrame) -> DataFrame:
    """Return the valid patient documents from :func:`parse_exports`, with their export id and timestamp."""
    return parsed.filter(col("status") == "ok").drop("status", "line")


def extract_rejected_exports(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated rejected rows from :func:`parse_exports`, with their raw text and status."""
    return (
        parsed.filter(col("status") != "ok")
        .select(*REJECTED_EXPORT_SCHEMA.names)
        .distinct()
    )


def _read_as_json_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file`` and JSON array ``text``, reading array files whole and wrapping other files' lines in brackets."""
    file_path = col("_metadata.file_path")
    content = btrim("value", lit(_WHITESPACE_CHARS))
    lines, whole_files = (
        spark.read.text(path, wholetext=is_array, recursiveFileLookup=True)
        for is_array in (False, True)
    )
    lines = lines.filter(content != "")
    line_order = struct("_metadata.file_block_start", monotonically_increasing_id())
    line_flags = lines.select(
        file_path.alias("file"),
        content.startswith("[").alias("opens_array"),
        line_order.alias("place"),
    )
    file_formats = line_flags.groupBy("file").agg(
        min_by("opens_array", "place").alias("is_array")
    )

    # Collect file paths only when formats are mixed, and then only for the minority format.
    format_counts = dict(file_formats.groupBy("is_array").count().collect()) or {
        False: 0
    }
    majority_is_array = max(format_counts, key=format_counts.get)
    minority_paths = (
        [
            row["file"]
            for row in file_formats.filter(
                col("is_array") != majority_is_array
            ).collect()
        ]
        if len(format_counts) > 1
        else []
    )

    def read_format(is_array: bool) -> DataFrame:
        rows, text = (
            (whole_files, content)
            if is_array
            else (lines, concat(lit("["), content, lit("]")))
        )
        matching_rows = rows.filter(
            ~file_path.isin(minority_paths)
            if is_array == majority_is_array
            else file_path.isin(minority_paths)
        )
        return matching_rows.select(file_path.alias("file"), text.alias("text")).filter(
            col("text") != ""
        )

    return reduce(DataFrame.union, map(read_format, format_counts))


def _to_extended_json_schema(schema: StructType) -> StructType:
    wrapped_id = StructField("_id", build_schema(**{"$oid": STRING}))
    return StructType(
        [wrapped_id if field.name == "_id" else field for field in schema]
    )


def _extract_patient_id() -> Column:
    return cast_leaf_values(col("_document._id")["$oid"], STRING)


def _build_section_columns(schema: StructType) -> list[Column]:
    return [
        (
            _extract_patient_id()
            if f.name == "_id"
            else cast_leaf_values(col("_document")[f.name], f.dataType)
        ).alias(f.name)
        for f in schema
    ]
