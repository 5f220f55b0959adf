"""DataFrame size estimates for broadcast and partitioning decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

LOOKUP_BROADCAST_BYTES = 32 << 20

# Below this input size per core, Spark creates too few file splits to use every core.
SMALL_PARTITION_BYTES = 16 << 20

_MAX_PARTITIONS = 1 << 16
_UNKNOWN_BYTES = (1 << 63) - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for a DataFrame, which is based on its source file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def split_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes``: how much of a table one task reads."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_num_partitions(df: DataFrame, expansion_factor: int) -> int | None:
    """Estimate a partition count for work that needs ``expansion_factor`` times the source file size in memory.

    Targets at most ``maxPartitionBytes`` per partition. Spark sizes partitions by compressed shuffle bytes,
    which is a poor guide when rows are exploded afterwards. Returns a power of two, or None if one partition
    per core is enough or the size is unknown.
    """
    if df.isStreaming:
        return None
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    size_bytes = sum(
        int(node.computeStats().sizeInBytes())
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
    partitions = min(
        math.ceil(size_bytes * expansion_factor / split_bytes(spark)), _MAX_PARTITIONS
    )
    is_large = (
        partitions > spark.sparkContext.defaultParallelism
        and size_bytes < _UNKNOWN_BYTES
    )
    return 1 << (partitions - 1).bit_length() if is_large else None


def repartition_by_keys(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``. If ``partitions`` is None, return ``df`` as is and leave any shuffle to Spark."""
    return df.repartition(partitions, *keys) if partitions else df


def repartition_by_range(
    df: DataFrame, partitions: int | None, *order_by: str
) -> DataFrame:
    """Range-partition by ``order_by``. If ``partitions`` is None, Spark chooses the partition count."""
    return (
        df.repartitionByRange(partitions, *order_by)
        if partitions
        else df.repartitionByRange(*order_by)
    )


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = LOOKUP_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the lookup table fits in ``max_bytes``; larger tables use a shuffle join."""
    return (
        broadcast(lookup_df)
        if estimate_size_bytes(lookup_df) <= max_bytes
        else lookup_df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores for expensive per-row work. Large inputs have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming
        and estimate_size_bytes(df) < num_cores * SMALL_PARTITION_BYTES
    )
    return df.repartition(num_cores) if is_small else df
