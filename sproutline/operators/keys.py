"""Deduplication by key. These operators aggregate before the shuffle, which keeps hot keys cheap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, first, max_by, struct

from sproutline.operators.joins import skew_safe_join
from sproutline.operators.sizing import LOOKUP_BROADCAST_BYTES, estimate_size_bytes
from sproutline.storage import materialise


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key occurs once, dropping every row of a duplicated key. Null keys compare as equal."""
    groups = df.groupBy(*keys).agg(
        count("*").alias("_rows"), first(_non_key_struct(df, keys)).alias("_rest")
    )
    return groups.filter(col("_rows") == 1).select(*keys, "_rest.*").select(*df.columns)


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicated key, i.e. those that :func:`filter_unique_keys` drops."""
    keyed = df.withColumn("_key", struct(*keys))
    duplicate_keys = (
        keyed.groupBy("_key").count().filter(col("count") > 1).select("_key")
    )
    return skew_safe_join(keyed, duplicate_keys, ["_key"], "left_semi").drop("_key")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per value of ``key``, which must not be null.

    If the duplicated keys are small enough to broadcast, full rows are shuffled only for those keys.
    """
    duplicate_keys = materialise(
        df.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    if estimate_size_bytes(duplicate_keys) > LOOKUP_BROADCAST_BYTES:
        return df.dropDuplicates([key])
    unique_df, duplicate_df = (
        df.join(broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(duplicate_df.dropDuplicates([key])).select(*df.columns)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key when sorted ascending by ``order_by``, with nulls first."""
    latest = max_by(_non_key_struct(df, keys), struct(*order_by)).alias("_rest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_rest.*").select(*df.columns)


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))
