"""Incrementally maintain the current feeding and oxygen record for each site and code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by, struct

from sproutline.functions.values import all_not_null
from sproutline.operators.keys import filter_duplicate_keys, filter_unique_keys
from sproutline.schemas import (
    FEEDING_VALUES_SCHEMA,
    FEEDING_VARIABLES,
    LONG,
    SITE_AND_CODE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from sproutline.sources.stored import VersionedTable
from sproutline.storage import ScratchDir, run_concurrently

_ANSWERS_SCHEMA = build_schema(
    build_schema(Iden_Sede=LONG, Iden_Codigo=LONG), FEEDING_VALUES_SCHEMA, path=STRING
)
CURRENT_RECORDS_SCHEMA = build_schema(_ANSWERS_SCHEMA, deliveries=LONG)
DELIVERED_ROWS_SCHEMA = build_schema(
    _ANSWERS_SCHEMA, delivered_at=TIMESTAMP, row_no=LONG
)
REJECTED_ROWS_SCHEMA = build_schema(DELIVERED_ROWS_SCHEMA, reason=STRING)

_ROW_KEY = (*SITE_AND_CODE, "path")


class FeedingStore:
    """Manages the ``current``, ``history`` and ``quarantine`` tables in one directory.

    Deliveries are identified by ``path``. The original sheet has a null path and is treated as older than any workbook.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.current = VersionedTable(
            spark, f"{folder}/current", CURRENT_RECORDS_SCHEMA, SITE_AND_CODE
        )
        self.history = VersionedTable(
            spark, f"{folder}/history", DELIVERED_ROWS_SCHEMA, lookup=SITE_AND_CODE
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            build_schema(REJECTED_ROWS_SCHEMA, copies=LONG),
            [*_ANSWERS_SCHEMA.names, "row_no"],
        )

    def is_new(self) -> bool:
        """Return True if no merge has completed yet."""
        return not (self.current.next_version() and self.quarantine.next_version())

    def merge(self, *deliveries: DataFrame) -> None:
        """Merge complete deliveries (a typed sheet or decoded workbooks). Idempotent and order-independent.

        The latest delivery overwrites the entire record, including with nulls. Unreadable files, rows with
        a null key and rows with duplicate keys within a delivery are quarantined.
        """
        with ScratchDir(self.spark) as scratch:
            incoming_df = scratch.keep(
                reduce(
                    DataFrame.union,
                    (delivery.to(REJECTED_ROWS_SCHEMA) for delivery in deliveries),
                )
            )
            has_key = all_not_null(SITE_AND_CODE)
            null_key_df = incoming_df.filter(~has_key).fillna({"reason": "null_key"})
            duplicate_key_df = filter_duplicate_keys(
                incoming_df.filter(has_key), _ROW_KEY
            ).withColumn("reason", lit("repeated_key"))
            rejected_df = (
                null_key_df.unionByName(duplicate_key_df)
                .groupBy(*incoming_df.columns)
                .agg(count("*").alias("copies"))
            )
            run_concurrently(
                self.spark,
                lambda: self._accept(
                    scratch.keep(
                        filter_unique_keys(
                            incoming_df.filter(has_key).drop("reason"), _ROW_KEY
                        )
                    )
                ),
                lambda: self.quarantine.write(rejected_df),
            )

    def _accept(self, valid_df: DataFrame) -> None:
        """Append new rows to the history, then recompute the current record for each affected site and code."""
        affected_keys_df = valid_df.select(*SITE_AND_CODE)
        row_key = struct(*_ROW_KEY).alias("_row")
        existing_keys_df = self.history.read(only=affected_keys_df).select(row_key)
        self.history.write(
            valid_df.select("*", row_key).join(existing_keys_df, "_row", "left_anti")
        )
        latest = max_by(
            struct(*FEEDING_VARIABLES, "path"), struct("delivered_at", "path")
        )
        current_df = (
            self.history.read(only=affected_keys_df)
            .groupBy(*SITE_AND_CODE)
            .agg(latest.alias("latest"), count("*").alias("deliveries"))
        )
        self.current.write(current_df.select(*SITE_AND_CODE, "latest.*", "deliveries"))
