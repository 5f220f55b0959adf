"""Shared DataFrame helpers and conventions for the corpus operators.

Documents have an integer ``doc_id`` and a ``text`` column. Null text is treated as empty. Other columns pass
through unchanged, except that a result column replaces an input column of the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = (1 << 63) - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/documents.parquet``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD so Python can decode the text."""
    return make_valid_utf8(null_to_empty(text))


def utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a sort and join key that orders null IDs last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns. Downstream filters do not re-evaluate the struct."""
    fields = inline(array(struct_col))
    passthrough_cols = _exclude_columns(df.columns, df.select(fields).columns)
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_cols), fields
    )


def pack_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``keys`` to avoid column name collisions in joins."""
    return df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_rows`, followed by ``result_cols``."""
    passthrough_cols = _exclude_columns(
        packed_df.schema["row"].dataType.names, result_cols
    )
    return packed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def _exclude_columns(columns: Iterable[str], excluded_cols: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded_cols}
    return [name for name in columns if name.lower() not in excluded_lower]
