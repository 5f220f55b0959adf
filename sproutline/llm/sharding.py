"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Slot counts differ by at most one between shards, and adding or removing a shard moves few rows between
the other shards. The lookup table size is a parameter, so the broadcast does not grow with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, pmod, xxhash64

from sproutline.llm.frames import pack_rows, unpack_rows, utf8_bytes
from sproutline.summaries import create_small_dataframe

DEFAULT_SLOTS = 65_537


def build_lookup_table(
    shards: Iterable[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Build the slot-to-shard table, assigning each shard its next preferred free slot in round-robin order.

    Use at least 100 slots per shard, and keep ``n_slots`` fixed when adding or removing shards.
    """
    shards = sorted(set(shards))
    if n_slots < 2 or any(
        n_slots % divisor == 0 for divisor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be prime, and {n_slots} is not")
    if not 0 < len(shards) <= n_slots:
        raise ValueError(f"There must be from 1 to {n_slots} shards")
    preferences = {shard: _preferences(shard, n_slots) for shard in shards}
    shard_by_slot: dict[int, int] = {}
    for shard in islice(cycle(shards), n_slots):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(n_slots)]


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, without a shuffle.

    Assignment depends only on the key, so texts may be null or of any length. Equal keys share a shard, as
    do all null keys. Duplicate rows are preserved, and empty input produces empty output.
    """
    lookup_table = create_small_dataframe(
        docs.sparkSession,
        slot=range(n_slots),
        shard=build_lookup_table(shards, n_slots),
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(n_slots))
    return unpack_rows(
        pack_rows(docs, slot=slot).join(broadcast(lookup_table), "slot"),
        "slot",
        "shard",
    )


def moves(
    sharded: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Return the rows that move from ``old_shard`` to a different ``shard`` under a new set of shards."""
    reassigned = assign_shards(
        sharded.withColumn("old_shard", col("shard")), shards, key, n_slots
    )
    return reassigned.filter("shard != old_shard")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet directory partitioned by shard, and read them back.

    Spark splits a large shard across multiple tasks and files.
    """
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def build_manifest(sharded: DataFrame) -> DataFrame:
    """Compute ``n_docs``, ``n_bytes`` and an order-independent ``checksum`` for each non-empty shard."""
    row_hash = xxhash64("doc_id", "text").cast("decimal(28, 0)")
    return sharded.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.sum(length(utf8_bytes())).alias("n_bytes"),
        pmod(F.sum(row_hash), lit(1 << 62)).cast("long").alias("checksum"),
    )


def _preferences(shard: int, n_slots: int) -> Iterator[int]:
    """Generate a shard's preferred slots from a hashed offset and stride. ``n_slots`` is prime, so all are visited."""
    offset, stride = (
        xxhash.xxh64_intdigest(str(shard).encode(), seed) for seed in range(2)
    )
    return (
        slot % n_slots for slot in count(offset % n_slots, stride % (n_slots - 1) + 1)
    )
