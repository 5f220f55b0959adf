"""Base class and helpers for checkpointed streaming jobs that apply each micro-batch exactly once."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sproutline.functions.json_values import JSON_SETTINGS
from sproutline.session import settings_applied
from sproutline.sources.stored import VersionedTable
from sproutline.storage import StoragePath, ScratchDir

# Entries can arrive or be redelivered months late and must still count once, so no watermark may expire
# state. RocksDB keeps state off-heap, and changelog checkpointing keeps each checkpoint proportional to its batch.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark stores the query ID in the first file. The second is a copy that records which query wrote the tables.
_QUERY_ID = "checkpoint/metadata"
_OWNER = "_written_by"

# Without this lock, streams starting concurrently on one session would restore and leak each other's config overrides.
_START_LOCK = threading.Lock()


class LostCheckpointError(RuntimeError):
    """Raised when a stream's tables are ahead of its checkpoint, so new batches would be mistaken for replays."""


class StreamJob(ABC):
    """A streaming job that maintains versioned tables in one folder, alongside its checkpoint.

    Each micro-batch reads and writes the tables pinned (with ``at``) to its batch ID. If the job stops between
    two table writes, Spark replays the batch, which sees the same prior state and completes the missing writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming plan, including any stateful operators."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int, scratch: ScratchDir) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with ``every`` as the trigger interval, or with ``availableNow`` if unset."""
        if self._note(_OWNER) not in ("", self._note(_QUERY_ID)):
            raise LostCheckpointError(
                f"The tables in {self.folder} were written under another checkpoint"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _START_LOCK:
            state_store_conf = {
                key: self.spark.conf.get(key, None) or default
                for key, default in STATE_STORE_DEFAULTS.items()
            }
            with settings_applied(self.spark, state_store_conf | JSON_SETTINGS):
                return writer.foreachBatch(self._on_batch).start(
                    checkpointLocation=f"{self.folder}/checkpoint"
                )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str] = (),
        lookup: Sequence[str] = (),
    ) -> VersionedTable:
        """Register and return a versioned table in the job's folder."""
        self._tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys, lookup)
        )
        return self._tables[-1]

    def _note(self, relative_path: str) -> str:
        file = StoragePath(self.spark, f"{self.folder}/{relative_path}")
        return file.read_text() if file.exists() else ""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if any(table.next_version() > batch_id + 1 for table in self._tables):
            raise LostCheckpointError(
                f"The tables in {self.folder} are ahead of batch {batch_id} of their checkpoint"
            )
        if not self._note(_OWNER):
            StoragePath(self.spark, f"{self.folder}/{_OWNER}").write_text(
                self._note(_QUERY_ID)
            )
        # Materialise the batch so its stateful plan runs only once and downstream joins get accurate size statistics.
        with ScratchDir(self.spark) as scratch:
            self.apply(scratch.keep(batch_df), batch_id, scratch)


def deduplicate_feed(feed_df: DataFrame) -> DataFrame:
    """Deduplicate a stream of feed entries by ``feed_id``."""
    return deduplicate_stream(feed_df, ["feed_id"])


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by ``keys`` across all micro-batches. Only the keys are kept as state.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles every duplicate, so a producer stuck in a
    retry loop would overload one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )
