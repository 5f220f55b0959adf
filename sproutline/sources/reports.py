"""Build and write text reports of any size. Each numbered section is a heading followed by sorted entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull

from sproutline.operators.ordering import add_row_numbers
from sproutline.storage import overwrite_writer


def build_report_lines(
    headings: DataFrame, entries: DataFrame, entry_text: Column
) -> DataFrame:
    """Combine headings and entries into report rows of ``line_no`` and ``line``.

    ``headings`` has ``section`` and ``heading`` columns. ``entries`` must have ``section`` as its first
    column. Entries are sorted by all columns before ``entry_text`` formats them, to keep the shuffle small.
    """
    sort_columns = ["section", "is_entry", *entries.columns[1:]]
    rows = entries.unionByName(headings, allowMissingColumns=True).withColumn(
        "is_entry", isnull("heading")
    )
    return add_row_numbers(rows, sort_columns, "line_no").select(
        "line_no", coalesce("heading", entry_text).alias("line")
    )


def write_report(lines: DataFrame, path: str) -> DataFrame:
    """Write :func:`build_report_lines` output as UTF-8 part files that form the report when read in name order."""
    overwrite_writer(lines.select("line")).text(path)
    return lines
