"""Versioned Parquet tables with appends and upserts that are safe across crashes and replays."""

from __future__ import annotations

import dataclasses
import logging
import posixpath
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from sproutline.operators.joins import skew_safe_join
from sproutline.operators.sizing import repartition_by_keys, split_bytes
from sproutline.schemas import BOOLEAN, LONG, build_schema
from sproutline.storage import SUCCESS_MARKER, StoragePath, overwrite_writer

log = logging.getLogger(__name__)

# A segment is compacted only once the newer segments total this fraction of its size. This keeps write
# amplification logarithmic, however small the writes are relative to the table.
_COMPACTION_GROWTH_THRESHOLD = 0.5


class _Segment(NamedTuple):
    """A folder holding the merged changes of versions ``first`` to ``version``, in ``buckets`` buckets.

    Bucketing uses Spark's shuffle hash if ``as_shuffled`` is set, and ``xxhash64`` otherwise.
    """

    version: int
    first: int
    buckets: int
    path: str
    as_shuffled: bool


@dataclasses.dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a series of versioned Parquet folders (segments).

    Each write adds one segment containing only the changed rows, and is committed once Spark writes its
    success marker, so a crash leaves the table unchanged. Readers resolve each key from the latest segment
    that contains it. Writes periodically compact small recent segments into the new one, so that readers
    never open more than ``max_folders``. Concurrent writers are not supported.

    A segment larger than one task's input is hash-partitioned on the ``lookup`` columns into buckets of
    about that size. These columns default to the keys, and must never change for a key. A lookup reads only
    the matching buckets, so the cost of a batch depends on the data it touches rather than on table size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    lookup: Sequence[str] = ()
    max_folders: int = 24
    pinned_version: int | None = None

    def at(self, version: int) -> VersionedTable:
        """Return a view pinned to ``version``, for a replayable step such as a micro-batch.

        Reads see only earlier versions, and this version is written at most once.
        """
        return dataclasses.replace(self, pinned_version=version)

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 for a new table."""
        return max(
            (segment.version + 1 for segment in self._finished_folders()), default=0
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to those matching ``only`` on the lookup columns."""
        latest_df = self._latest(self._live(self._finished_folders()), only)
        return latest_df.filter(~col("_removed")).select(*self.schema.names)

    def write(
        self,
        df: DataFrame,
        remove: DataFrame | None = None,
        partitions: int | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows whose keys appear in ``df`` or ``remove``.

        If the table has no keys, the rows are appended. Columns are matched by name; missing ones are null.

        If ``df`` is already repartitioned by the lookup columns, pass the count as ``partitions`` (a power of
        two) to write it in one pass, one bucket per partition. Other large writes are shuffled and rewritten.
        """
        if partitions and (partitions.bit_count() != 1 or not self._lookup):
            raise ValueError(
                "Only a power of two of partitions by the lookup columns can serve as buckets"
            )
        next_version = self.next_version()
        version = next_version if self.pinned_version is None else self.pinned_version
        if version < next_version:
            log.info("Version %d of %s is already stored", version, self.path)
        else:
            self._add_folder(version, df, remove, partitions)
        self._bucket_if_large(self._finished_folders()[-1])

    def superseded_folders(self) -> list[str]:
        """Return the folders no longer needed for reads or replays, which a retention job can delete."""
        committed = self._finished_folders()
        retained = {
            *self._live(committed),
            *self.at(self.next_version() - 1)._live(committed),
        }
        return [segment.path for segment in committed if segment not in retained]

    @property
    def _lookup(self) -> list[str]:
        return list(self.lookup or self.keys)

    def _add_folder(
        self,
        version: int,
        df: DataFrame,
        remove: DataFrame | None,
        partitions: int | None,
    ) -> None:
        live_segments = self._live(self._finished_folders())
        changes_df = df.to(self.schema).withColumn("_removed", lit(False))
        if remove is not None:
            tombstones_df = repartition_by_keys(remove, partitions, *self.keys).select(
                *self.keys, lit(True).alias("_removed")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)

        to_compact = self._due_for_folding(live_segments)
        if to_compact:
            existing_df = self._latest(to_compact)
            if self.keys:
                existing_df = self._keyed(existing_df).join(
                    self._keyed(changes_df), "_key", "left_anti"
                )
            changes_df = changes_df.unionByName(existing_df.select(*changes_df.columns))
        if to_compact == live_segments:
            changes_df = changes_df.filter(~col("_removed"))

        segment_path = f"{self.path}/{version:010d}-from-{to_compact[0].first if to_compact else version}"
        changes_df = changes_df.withColumn("_version", lit(version).cast("long"))
        if partitions and not to_compact:
            segment_path = f"{segment_path}-by-{partitions}"
            bucket = self._bucket(partitions, as_shuffled=True)
            sorted_df = changes_df.withColumn("_bucket", bucket).sortWithinPartitions(
                "_bucket", *self._lookup
            )
            overwrite_writer(sorted_df).partitionBy("_bucket").parquet(
                segment_path, compression="zstd"
            )
        else:
            overwrite_writer(changes_df).parquet(segment_path)
        log.info("Wrote %s", segment_path)

    def _bucket_if_large(self, segment: _Segment) -> None:
        """Rewrite a large unbucketed segment into buckets. Once committed, the copy supersedes the original."""
        if self._lookup and segment.buckets == 1:
            num_buckets = (
                1
                << (
                    StoragePath(self.spark, segment.path).size()
                    // split_bytes(self.spark)
                ).bit_length()
            )
            if num_buckets > 1:
                bucketed_df = self._scan([segment.path]).withColumn(
                    "_bucket", self._bucket(num_buckets)
                )
                sorted_df = bucketed_df.hint(
                    "rebalance", "_bucket"
                ).sortWithinPartitions("_bucket", *self._lookup)
                overwrite_writer(sorted_df).partitionBy("_bucket").parquet(
                    f"{segment.path}-in-{num_buckets}"
                )

    def _bucket(self, num_buckets: int, as_shuffled: bool = False) -> Column:
        """Return the bucket ID. Bucket counts are powers of two, so a modulo gives the ID for a smaller count."""
        lookup_cols = (
            col(name).cast(self.schema[name].dataType) for name in self._lookup
        )
        return pmod(
            F.hash(*lookup_cols) if as_shuffled else xxhash64(*lookup_cols),
            lit(num_buckets),
        )

    def _due_for_folding(self, live_segments: list[_Segment]) -> list[_Segment]:
        """Return the trailing segments that the next write should compact."""
        if len(live_segments) < self.max_folders:
            return []
        sizes = [
            StoragePath(self.spark, segment.path).size() for segment in live_segments
        ]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _COMPACTION_GROWTH_THRESHOLD * size
        )
        return live_segments[next(eligible_indices, len(live_segments) - 1) :]

    def _latest(
        self, segments: Sequence[_Segment], only: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest segment that contains it, including tombstones."""
        paths = self._paths_to_read(segments, only)

        def scan_matching(scan_paths: Sequence[str]) -> DataFrame:
            if only is None:
                return self._scan(scan_paths)
            return skew_safe_join(
                self._scan(scan_paths),
                only.select(*self._lookup).distinct(),
                self._lookup,
                "left_semi",
            )

        if not self.keys or len(paths) < 2:
            return scan_matching(paths)
        max_versions_df = (
            self._keyed(scan_matching(paths[1:]))
            .groupBy("_key")
            .agg(F.max("_version").alias("_latest"))
        )
        joined_df = skew_safe_join(
            self._keyed(scan_matching(paths[:-1])), max_versions_df, ["_key"], "left"
        )
        current_df = joined_df.filter(
            col("_version") == coalesce("_latest", "_version")
        )
        # Nothing supersedes the last segment, so its rows skip the join.
        return current_df.drop("_key", "_latest").unionByName(scan_matching(paths[-1:]))

    def _paths_to_read(
        self, segments: Sequence[_Segment], only: DataFrame | None
    ) -> list[str]:
        """Return a path or glob for each segment to scan, pruning buckets that cannot match ``only``."""
        max_buckets = max((segment.buckets for segment in segments), default=1)
        if only is None or max_buckets == 1:
            return [segment.path for segment in segments]
        hash_modes = {
            segment.as_shuffled for segment in segments if segment.buckets > 1
        }
        buckets_by_mode = {
            mode: only.select(self._bucket(max_buckets, mode)).distinct().collect()
            for mode in hash_modes
        }

        def build_glob(segment: _Segment) -> str:
            bucket_ids = ",".join(
                {
                    str(bucket % segment.buckets)
                    for (bucket,) in buckets_by_mode.get(segment.as_shuffled, ())
                }
            )
            return (
                segment.path
                if segment.buckets == 1
                else f"{segment.path}/_bucket={{{bucket_ids}}}"
            )

        return [
            path
            for path in map(build_glob, segments)
            if StoragePath(self.spark, path).has_matches()
        ]

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add the key columns as a ``_key`` struct, which makes joins on them null-safe."""
        return df.withColumn("_key", struct(*self.keys))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = build_schema(self.schema, _removed=BOOLEAN, _version=LONG)
        if not paths:
            return self.spark.range(0).to(schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _finished_folders(self) -> list[_Segment]:
        markers = StoragePath(
            self.spark, f"{self.path}/*-from-*/{SUCCESS_MARKER}"
        ).matches()
        matches = (
            re.search(
                r"(\d+)-from-(\d+)(?:-(?:in|by)-(\d+))?$", posixpath.dirname(path)
            )
            for path in markers
        )
        return sorted(
            _Segment(
                *map(int, match.groups(default=1)), match.string, "-by-" in match[0]
            )
            for match in matches
        )

    def _live(self, committed: Sequence[_Segment]) -> list[_Segment]:
        """Return the segments visible to this view that no later visible segment supersedes."""
        live_segments: list[_Segment] = []
        for segment in committed:
            if self.pinned_version is None or segment.version < self.pinned_version:
                live_segments = [
                    *(
                        earlier
                        for earlier in live_segments
                        if earlier.version < segment.first
                    ),
                    segment,
                ]
        return live_segments
