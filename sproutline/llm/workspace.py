"""Intermediate tables for multi-step jobs in which each step shuffles roughly the size of the corpus."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sproutline.operators.sizing import broadcast_if_small
from sproutline.session import settings_applied
from sproutline.storage import ScratchDir

# Without this, Spark retains a finished query's shuffle files until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Keep row groups small: rows can hold long arrays, and readers decode thousands of rows, or a whole row group, at once.
_TABLE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}

# These keys compress so well that their in-memory hash table is about ten times their size on disk.
_BROADCAST_FILE_BYTES = 4 << 20


def as_lookup(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a workspace table if its files are small. Larger tables use a shuffle join."""
    return broadcast_if_small(table, _BROADCAST_FILE_BYTES)


class Workspace(ScratchDir):
    """Scratch tables in shared storage that keep disk usage from accumulating across steps."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._names: dict[DataFrame, str] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet, clean up its shuffle files, and read it back."""
        name = uuid.uuid4().hex
        with settings_applied(self._spark, _SHUFFLE_CLEANUP_CONFIG):
            df.write.options(**_TABLE_OPTIONS).parquet(f"{self._folder}/{name}")
        table = self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")
        self._names[table] = name
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`keep`. They must not be read by any later step."""
        for table in tables:
            self._files.delete(self._path.suffix(f"/{self._names.pop(table)}"), True)
