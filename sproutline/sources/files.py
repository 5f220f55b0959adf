"""List and read whole files as DataFrames.

Spark's built-in file sources skip empty files and names that start with an underscore or a dot.
Uploads can have any name, so this module lists and opens them on the executors using Arrow file systems.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from sproutline.schemas import (
    BOOLEAN,
    STRING,
    TIMESTAMP,
    WORKBOOK_FILE_SCHEMA,
    build_schema,
)
from sproutline.storage import StoragePath

_FILE_LISTING_SCHEMA = build_schema(
    path=STRING, delivered_at=TIMESTAMP, stored_as=STRING, is_folder=BOOLEAN
)

# Checksums, success markers and internal folders that Hadoop and Spark write alongside data files.
_METADATA_FILE_PATTERN = r"(^|/)(\.[^/]*\.crc$|_SUCCESS$|_temporary/|_spark_metadata/)"

_BYTES_PER_BATCH = 16 << 20


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the relative ``path``, ``delivered_at`` and ``stored_as`` of a file or of all files under a folder."""
    if not StoragePath(spark, location).exists():
        raise FileNotFoundError(f"{location} does not exist")
    file_system, root = _resolve_file_system(spark, location)

    def to_record_batch(infos: list[fs.FileInfo]) -> pa.RecordBatch:
        paths = [
            info.path.removeprefix(root).lstrip("/") or info.base_name for info in infos
        ]
        metadata = (
            [info.mtime for info in infos],
            [info.path for info in infos],
            [not info.is_file for info in infos],
        )
        return pa.record_batch(
            [paths, *metadata], schema=to_arrow_schema(_FILE_LISTING_SCHEMA)
        )

    def list_top_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            root_info = file_system.get_file_info(root)
            yield to_record_batch(
                [root_info]
                if root_info.is_file
                else file_system.get_file_info(fs.FileSelector(root))
            )

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.cast(to_arrow_schema(_FILE_LISTING_SCHEMA))
            for folder in batch["stored_as"].filter(batch["is_folder"]).to_pylist():
                yield to_record_batch(
                    file_system.get_file_info(fs.FileSelector(folder, recursive=True))
                )

    top_level_entries = (
        spark.range(0, 1, 1, 1)
        .mapInArrow(list_top_level, _FILE_LISTING_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism)
    )
    all_entries = top_level_entries.mapInArrow(expand_subfolders, _FILE_LISTING_SCHEMA)
    return all_entries.where(
        ~col("is_folder") & ~col("path").rlike(_METADATA_FILE_PATTERN)
    ).drop("is_folder")


def read_files(spark: SparkSession, location: str, pattern: str = "") -> DataFrame:
    """Read the ``path``, ``delivered_at`` and ``content`` of files whose relative path matches the regex ``pattern``."""
    file_system, _ = _resolve_file_system(spark, location)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            with file_system.open_input_stream(
                file["stored_as"], compression=None
            ) as stream:
                buffer.append({**file, "content": stream.read()})
            buffered_bytes += len(buffer[-1]["content"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(
                    buffer, to_arrow_schema(WORKBOOK_FILE_SCHEMA)
                )
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, to_arrow_schema(WORKBOOK_FILE_SCHEMA))

    files = list_files(spark, location).where(col("path").rlike(pattern))
    return files.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        read_contents, WORKBOOK_FILE_SCHEMA
    )


def require_no_hidden_files(spark: SparkSession, folder: str, extension: str) -> None:
    """Raise if Spark would skip a file with this extension because it is hidden or in a hidden subfolder."""
    for level_glob in _iter_glob_patterns(spark, folder):
        hidden_glob = f"{level_glob}/[_.]*"
        for pattern in (
            hidden_glob,
            *(
                f"{nested_glob}/*"
                for nested_glob in _iter_glob_patterns(spark, hidden_glob)
            ),
        ):
            for path in StoragePath(spark, pattern).matches():
                if re.search(rf"(?i)\.{extension}[^/]*$", path) and not re.search(
                    _METADATA_FILE_PATTERN, path
                ):
                    raise ValueError(
                        f"Spark would skip {path}: no name in its path may begin with '_' or '.'"
                    )


def scan_visible_files(
    spark: SparkSession, locations: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Scan ``locations`` recursively with Spark's ``binaryFile`` source (``path``, ``length``, ``content``, etc.)."""
    return spark.read.load(
        locations, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )


def fingerprint_files(spark: SparkSession, *locations: str) -> str:
    """Compute a fingerprint from file paths, sizes and modification times without reading file contents."""
    file_hash = xxhash64("path", "length", "modificationTime")
    file_count, digest = (
        scan_visible_files(spark, list(locations))
        .agg(count("*"), bit_xor(file_hash))
        .first()
    )
    sizes = [
        StoragePath(spark, match).size()
        for location in locations
        for match in StoragePath(spark, location).matches()
    ]
    return (
        f"{file_count} files, digest {digest}, {sum(sizes)} bytes with the hidden ones"
    )


def _iter_glob_patterns(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield one glob pattern per depth, starting at ``folder`` and stopping at the first empty level."""
    level_globs = (folder + "/*" * depth for depth in itertools.count())
    return itertools.takewhile(
        lambda level_glob: StoragePath(spark, f"{level_glob}/*").has_matches(),
        level_globs,
    )


def _resolve_file_system(
    spark: SparkSession, location: str
) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = StoragePath(spark, location).qualified().partition(":")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
    )
