"""Detect tandem repeats: a short string repeated consecutively, as in separator lines, padding and spam.

They are the worst case for prefix doubling, which would carry one row per repetition through every pass.
However, a window inside a tandem repeat also occurs one period earlier, so it is a known duplicate and is never
a first occurrence that another window refers to.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from sproutline.llm.portions import batch_by_size

_MAX_BATCH_BYTES = 1 << 20
_RUN_TYPE = pa.struct({"position": pa.int64(), "length": pa.int64()})
_PARTS_SCHEMA = pa.schema(
    {"position": pa.int64(), "bytes": pa.binary(), "tandem": _RUN_TYPE}
)


def split_at_tandem_repeats(segments: DataFrame, width: int) -> DataFrame:
    """Split segments (``position``, ``bytes``) into parts, each with the ``tandem`` repeat that follows it or null.

    Every window of ``width`` bytes belongs to either one part or one tandem run (``position``, ``length``).
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["position"], batch["bytes"])
        )
        parts = (
            part
            for position, data in rows
            for part in split_segment(position.as_py(), data.as_py(), width)
        )
        for part_batch in batch_by_size(
            parts, lambda part: len(part["bytes"]), _MAX_BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(part_batch, _PARTS_SCHEMA)

    return segments.mapInArrow(split_batches, from_arrow_schema(_PARTS_SCHEMA))


def split_segment(position: int, data: bytes, width: int) -> Iterator[dict]:
    """Yield the parts of one segment. Only repeats longer than ``width`` windows are removed, so parts never touch."""
    part_start = cursor = 0
    while cursor + 2 * width < len(data):
        start = data.find(
            data[cursor : cursor + 2 * width], cursor + 1, cursor + 3 * width
        )
        if start < 0:
            cursor += width
            continue
        period, end = start - cursor, start + 2 * width
        while (
            start - period > part_start and data[start - 1] == data[start - 1 - period]
        ):
            start -= 1
        for step in (width, 1):
            while data.startswith(data[end - period : end - period + step], end):
                end += step
        tandem = {"position": position + start, "length": end - width + 1 - start}
        yield {
            "position": position + part_start,
            "bytes": data[part_start : start + width - 1],
            "tandem": tandem,
        }
        part_start = cursor = end - width + 1
    yield {
        "position": position + part_start,
        "bytes": data[part_start:],
        "tandem": None,
    }
