"""Read the feeding and oxygen sheet from XLSX workbooks, CSV or Parquet."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    lower,
    substring_index,
    trim,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sproutline.functions.values import parse_integer, parse_decimal
from sproutline.schemas import (
    CODE,
    RAW_FEEDING_SCHEMA,
    FEEDING_VARIABLES,
    LONG,
    SITE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from sproutline.sources.files import list_files, read_files, require_no_hidden_files
from sproutline.sources.tables import read_tables
from sproutline.sources.xlsx import read_first_sheet_rows
from sproutline.storage import StoragePath, ScratchDir, run_concurrently, write_table

log = logging.getLogger(__name__)

SHEET_FORMATS = ("xlsx", "csv", "parquet")

_DECODED_ROW_SCHEMA = build_schema(
    build_schema(path=STRING, delivered_at=TIMESTAMP, row_no=LONG),
    RAW_FEEDING_SCHEMA,
    reason=STRING,
)
_ROWS_PER_BATCH = 10_000


def cast_feeding_sheet(raw_sheet: DataFrame) -> DataFrame:
    """Cast string cells to numbers, truncating keys to integers. Non-numeric text such as ``#NULL!`` becomes null."""
    key_columns = {name: parse_integer(trim(name)) for name in (CODE, SITE)}
    return raw_sheet.withColumns(
        key_columns | {name: parse_decimal(trim(name)) for name in FEEDING_VARIABLES}
    )


def read_raw_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the patient documents, code documents and typed feeding sheet from the tables in ``data_dir``."""
    documents, codes, raw_sheet = read_tables(
        spark, data_dir, "patient_docs", "code_docs", "feeding_sheet"
    )
    return documents, codes, cast_feeding_sheet(raw_sheet)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into typed rows with ``path``, ``delivered_at`` and ``row_no``.

    An invalid file produces a single row with a rejection ``reason``, which is null for all other rows.
    """
    return cast_feeding_sheet(
        files.select("path", "delivered_at", "content").mapInArrow(
            _decode_batches, _DECODED_ROW_SCHEMA
        )
    )


def ingest_workbooks(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Load every file under ``folder`` into the ``feeding_rows`` table and return it.

    Invalid workbooks are recorded in ``refused_workbooks`` instead of failing the job.
    """
    with ScratchDir(spark) as scratch:
        decoded = scratch.keep(decode_workbooks(read_files(spark, folder)))
        valid_rows = decoded.where(isnull("reason")).drop("delivered_at", "reason")
        rejected_files = decoded.where(isnotnull("reason")).select("path", "reason")
        feeding_rows, _ = run_concurrently(
            spark,
            lambda: write_table(
                valid_rows.hint("rebalance"), f"{output_dir}/feeding_rows"
            ),
            lambda: write_table(
                rejected_files.hint("rebalance"), f"{output_dir}/refused_workbooks"
            ),
        )
    return feeding_rows


def read_feeding_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read and cast the sheet from a file or from a folder of files in one format: XLSX, CSV or Parquet.

    An invalid workbook fails the job, since skipping it would silently drop its patients' feeding data.
    """
    file_format = _detect_sheet_format(spark, path)
    if file_format == "xlsx":
        decoded = decode_workbooks(read_files(spark, path, r"(?i)\.xlsx$"))
        validity_check = assert_true(
            isnull("reason"), concat_ws(": ", "path", "reason")
        ).isNull()
        return decoded.where(validity_check).select(*RAW_FEEDING_SCHEMA.names)
    require_no_hidden_files(spark, path, file_format)
    extension_glob = "".join(f"[{letter}{letter.upper()}]" for letter in file_format)
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{extension_glob}"
    )
    if file_format == "csv":
        raw_sheet = reader.csv(
            path, header=True, enforceSchema=False, multiLine=True, escape='"'
        )
        missing_columns = {
            name: lit(None).cast("string")
            for name in FEEDING_VARIABLES
            if name not in raw_sheet.columns
        }
        return cast_feeding_sheet(
            raw_sheet.withColumns(missing_columns).select(*RAW_FEEDING_SCHEMA.names)
        )
    return cast_feeding_sheet(reader.schema(RAW_FEEDING_SCHEMA).parquet(path))


def _detect_sheet_format(spark: SparkSession, path: str) -> str:
    """Detect the sheet format from the same listing used for reading. Raise unless there is exactly one."""
    path_suffix = path.rpartition(".")[2].lower()
    if path_suffix in SHEET_FORMATS:
        is_folder, is_table = (
            StoragePath(spark, f"{path}/{pattern}").has_matches()
            for pattern in ("*", f"part-*.{path_suffix}")
        )
        if is_table or not is_folder:
            return path_suffix
    extension = lower(substring_index("path", ".", -1))
    files_by_format = list_files(spark, path).groupBy(
        when(extension.isin(*SHEET_FORMATS), extension)
    )
    example_paths = dict(files_by_format.agg(F.min("path")).collect())
    if unsupported_path := example_paths.pop(None, None):
        log.warning(
            "Ignoring files below %s that are no sheets, such as %s",
            path,
            unsupported_path,
        )
    if not example_paths:
        raise FileNotFoundError(f"{path} holds no XLSX, CSV or Parquet file")
    if len(example_paths) > 1:
        raise ValueError(
            f"{path} mixes formats: {' and '.join(sorted(example_paths.values()))}"
        )
    return next(iter(example_paths))


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_DECODED_ROW_SCHEMA)
    buffer = []
    for batch in batches:
        for file in batch.to_pylist():
            buffer.extend(
                {**file, **row} for row in _parse_workbook_rows(file.pop("content"))
            )
            if len(buffer) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer = []
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_workbook_rows(content: bytes) -> list[dict]:
    try:
        rows = dict(read_first_sheet_rows(content))
    except (
        Exception
    ) as error:  # Corrupt files can raise zip, decompression, XML, lookup or number parsing errors.
        return [{"reason": f"not a complete workbook ({type(error).__name__})"}]
    header = {
        name: column for column, name in sorted(rows.pop(1, {}).items(), reverse=True)
    }
    if missing := [name for name in (CODE, SITE) if name not in header]:
        return [{"reason": f"the header lacks {' and '.join(missing)}"}]
    return [
        {
            "row_no": row_no,
            **{name: cells.get(header.get(name)) for name in RAW_FEEDING_SCHEMA.names},
        }
        for row_no, cells in rows.items()
        if cells
    ]
