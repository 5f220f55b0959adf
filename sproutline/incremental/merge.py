"""Upsert and change detection helpers for versioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from sproutline.operators.keys import get_latest_records
from sproutline.sources.stored import VersionedTable

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_newer_rows(
    table: VersionedTable,
    incoming_df: DataFrame,
    order_cols: Sequence[str],
    *stored_cols: str,
) -> DataFrame:
    """Return the latest incoming row per key by ``order_cols``, if it is strictly newer than the stored row.

    Stale and duplicate deliveries therefore have no effect. The result includes ``stored_cols`` from the
    superseded row; these are null for new keys.
    """
    keys = list(table.keys)
    version = struct(*order_cols)
    stored_df = table.read(only=incoming_df).select(
        *keys, version.alias("_held"), *stored_cols
    )
    candidates_df = get_latest_records(incoming_df, keys, order_cols).join(
        stored_df.distinct(), keys, "left"
    )
    return candidates_df.filter(isnull("_held") | (version > col("_held"))).drop(
        "_held"
    )


def seed(table: VersionedTable, initial_df: DataFrame) -> None:
    """Write the initial rows unless the table is already seeded. They are treated as older than any delivery."""
    table.at(0).write(initial_df.withColumn("change", lit(KEPT)))


def upsert(
    table: VersionedTable, incoming_df: DataFrame, order_cols: Sequence[str]
) -> None:
    """Upsert the rows from :func:`get_newer_rows`. ``change`` is relative to the seed, regardless of batching."""
    change_type = when(col("change").isin(KEPT, UPDATED), UPDATED).otherwise(INSERTED)
    table.write(
        get_newer_rows(table, incoming_df, order_cols, "change").withColumn(
            "change", change_type
        )
    )


def get_changed_rows(updated_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows of ``updated_df`` that are not in ``stored_df``, comparing all columns of ``stored_df``."""
    row_struct = struct(*stored_df.columns).alias("_row")
    return (
        updated_df.select(row_struct)
        .join(stored_df.select(row_struct), "_row", "left_anti")
        .select("_row.*")
    )
