"""Shared storage for intermediate results, and file system helpers used by the jobs.

Intermediate results are written to ``spark.checkpoint.dir``, which every executor can access,
so that they survive executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


class StoragePath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the absolute path including its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._path).toString()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        )

    def has_matches(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file to ``target``, overwriting any existing file."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        hadoop.FileUtil.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="sproutline-")
        )
    return configured_dir or context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in shared storage."""
    return output_dir or new_shared_path(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions and their order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites all output and writes a success marker, regardless of session defaults."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    return df.write.mode("overwrite").options(**options)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    overwrite_writer(df).parquet(path)
    log.info("Wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a success marker."""
    return StoragePath(spark, f"{path}/{SUCCESS_MARKER}").exists()


class ScratchDir(StoragePath):
    """A temporary directory for intermediate tables in shared storage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = new_shared_path(spark, "scratch")
        super().__init__(spark, self._folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame as Parquet, truncating its lineage and giving later plans accurate size statistics."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)


def materialise(df: DataFrame) -> DataFrame:
    """Like :meth:`ScratchDir.keep`, but retain the table for the whole session so lazy results can still read it."""
    scratch = ScratchDir(df.sparkSession)
    materialised_df = scratch.keep(df)
    scratch.remove_at_exit()
    return materialised_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent writes concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
