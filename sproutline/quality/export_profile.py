"""Field profiling for the raw exports, independent of the declared schema."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sproutline.operators.keys import deduplicate_by_key
from sproutline.operators.sizing import repartition_if_small
from sproutline.schemas import LONG, STRING, build_schema

PROFILE_SCHEMA = build_schema(
    path=STRING, json_type=STRING, occurrences=LONG, exports=LONG
)

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]|\\.)*+"|[^"\[\]{}]+|.', re.DOTALL)
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")


def export_field_profile(exports: DataFrame) -> DataFrame:
    """Count occurrences and exports for each path and JSON type in the deduplicated exports.

    Paths use dots between keys and ``[]`` for array elements. The nesting depth is unknown, so documents
    are traversed in Python, producing partial counts per batch that Spark then sums. Unpaired surrogate
    escapes in keys are replaced with U+FFFD.
    """
    partial_counts = (
        repartition_if_small(deduplicate_by_key(exports, "export_id"))
        .select("line")
        .dropna()
        .mapInArrow(_profile_batches, PROFILE_SCHEMA)
    )
    totals = (F.sum(name).alias(name) for name in ("occurrences", "exports"))
    return partial_counts.groupBy("path", "json_type").agg(*totals)


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    for batch in batches:
        occurrence_counts, export_counts = Counter(), Counter()
        for line in batch["line"].to_pylist():
            fields = _fields(decoder, line)
            occurrence_counts.update(fields)
            export_counts.update(set(fields))
        rows = [
            dict(zip(PROFILE_SCHEMA.names, (*field, count, export_counts[field])))
            for field, count in occurrence_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(PROFILE_SCHEMA))


def _fields(decoder: json.JSONDecoder, line: str) -> list[tuple[str, str]]:
    """Return the path and type of each value below the root, or ``[]`` if the line is not a single JSON object."""
    try:
        try:
            root = decoder.decode(line)
        except RecursionError:
            root = _decode_json_iteratively(line)
    except ValueError:
        return []
    fields = []
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        fields.append(
            (
                path if path.isascii() else _SURROGATE_PATTERN.sub("\ufffd", path),
                _JSON_TYPES[type(value)],
            )
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return fields


def _decode_json_iteratively(line: str) -> object:
    """Decode JSON of any depth one container at a time, using NaN as a placeholder for nested containers."""
    stack: list[tuple[list[str], list]] = [([], [])]

    def pop_and_decode() -> object:
        tokens, children = stack.pop()
        children.reverse()

        def resolve_placeholder(constant: str) -> object:
            return children.pop() if children else _reject_json_constant(constant)

        return json.loads(
            "".join(tokens), parse_int=float, parse_constant=resolve_placeholder
        )

    for token in _JSON_TOKEN_PATTERN.findall(line):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}"):
            container = pop_and_decode()
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(container)
    return pop_and_decode()


def _reject_json_constant(token: str) -> NoReturn:
    raise ValueError(f"{token} is not JSON")
