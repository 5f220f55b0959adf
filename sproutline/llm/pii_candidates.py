"""Regex-based generation of candidate PII spans. The patterns favour recall, and spans may overlap."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from sproutline.llm.frames import sanitize_utf8

# Matches are treated as PII whenever they pass validation. The lookbehinds only skip start positions
# that cannot match, which keeps the search linear on very long words.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Obfuscated forms of "@" and "." used to hide email addresses from scrapers.
_AT = r" ?[\[(]at[\])] ?| at "
_DOT = r" ?[\[(]dot[\])] ?| dot |\."

# These patterns also match non-PII text, so their matches must be scored by a model.
LOW_CONFIDENCE_PATTERNS = {
    "email": rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_AT})[\w-]{{1,63}}+(?:(?:{_DOT})\w{{2,63}}+){{1,4}}",
    "ip": r"(?<![\w:])[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}\b",
    "card": r"\b\d{4}(?:[ .-]?\d{4}){2}[ .-]?\d{3,4}\b",
    "phone": r"(?<![\w(])(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}\b",
    "national_id": r"\b\d{3}[ -]?\d{2}[ -]?\d{4}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?\b",
    "birth_date": r"\b(?:\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}-\d{2}-\d{2})\b",
    "address": r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
    "name": r"\b(?:(?:Mr|Mrs|Ms|Dr)\.?|Dear|name is) \K[A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30})?\b",
}

PII_KINDS = list({**HIGH_CONFIDENCE_PATTERNS, **LOW_CONFIDENCE_PATTERNS})

# Prefilter: skip a kind's patterns unless the text contains one of these substrings. Other kinds require a digit.
_REQUIRED_SUBSTRINGS = {
    "email": ("@", "at]", "at)", "dot"),
    "name": ("Mr", "Ms", "Dr", "Dear", "name is"),
}

_CONTEXT_CHARS = 32
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            **dict.fromkeys(("start", "end", "start_byte", "end_byte"), pa.int32()),
            **dict.fromkeys(("kind", "value", "before", "after"), pa.string()),
            "certain": pa.bool_(),
        }
    )
)


def find_candidates(text: Column | str = "text") -> Column:
    """Return a text's candidate spans sorted by position, with code point offsets, byte offsets and context."""
    compiled_patterns = [
        (kind, regex.compile(pattern, regex.ASCII), is_high_confidence)
        for patterns, is_high_confidence in (
            (HIGH_CONFIDENCE_PATTERNS, True),
            (LOW_CONFIDENCE_PATTERNS, False),
        )
        for kind, pattern in patterns.items()
    ]

    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def find_candidates_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_iter_candidates(text.as_py(), compiled_patterns)) for text in texts],
            _CANDIDATES_TYPE,
        )

    return find_candidates_udf(sanitize_utf8(text))


def _iter_candidates(text: str, compiled_patterns: list) -> Iterator[tuple]:
    prev_start = start_byte = 0
    for start, end, kind, is_high_confidence in sorted(
        _find_spans(text, compiled_patterns)
    ):
        value = text[start:end]
        start_byte = start_byte + len(text[prev_start:start].encode())
        prev_start = start
        before = text[max(start - _CONTEXT_CHARS, 0) : start]
        after = text[end : end + _CONTEXT_CHARS]
        yield start, end, start_byte, start_byte + len(
            value.encode()
        ), kind, value, before, after, is_high_confidence


def _find_spans(
    text: str, compiled_patterns: list
) -> Iterator[tuple[int, int, str, bool]]:
    """Yield valid high-confidence spans, then any low-confidence spans they do not fully cover."""
    has_digit = any(digit in text for digit in "0123456789")
    should_search = {
        kind: (
            any(substring in text for substring in _REQUIRED_SUBSTRINGS[kind])
            if kind in _REQUIRED_SUBSTRINGS
            else has_digit
        )
        for kind in PII_KINDS
    }
    covered = bytearray(len(text))
    for kind, pattern, is_high_confidence in compiled_patterns:
        for match in pattern.finditer(text) if should_search[kind] else ():
            start, end = match.span()
            if is_high_confidence and _is_valid_match(kind, match[0]):
                covered[start:end] = b"\1" * (end - start)
                yield start, end, kind, True
            elif not is_high_confidence and not all(covered[start:end]):
                yield start, end, kind, False


def _is_valid_match(kind: str, value: str) -> bool:
    digits = [int(character) for character in value if character.isdigit()]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
