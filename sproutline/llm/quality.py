"""Rule-based quality filtering: evaluate each text once, then apply and compare policies using bitmasks.

The metrics table holds each document's metrics and ``failed_bits``, with one bit per rule. A policy is two
masks over those bits, so applying a new policy or measuring a rule's impact never rereads the text.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from sproutline.llm.frames import add_struct_fields, utf8_bytes

# Failure condition for each rule. Only append new rules: order sets the bit positions, and stored metrics rely on them.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_WHITESPACE = string.whitespace.encode()
_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BULLETS = (b"- ", b"* ", "•".encode())
_ELLIPSES = (b"...", "…".encode())


class QualityMetrics(NamedTuple):
    """Counts for a single text. Blank lines are ignored, and every non-ASCII character counts as a letter."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_letters: int
    n_capitals: int
    n_bullet_lines: int
    n_ellipsis_lines: int


def mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        n_warnings = bit_count(failed_bits.bitwiseAND(mask(self.warnings)))
        return (failed_bits.bitwiseAND(mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


MINIMAL_POLICY = QualityPolicy("1-minimal", ("too_short", "repetitive"))
STANDARD_POLICY = QualityPolicy(
    "2-standard",
    fatal=(*MINIMAL_POLICY.fatal, "symbols", "shouting", "few_letters"),
    warnings=(
        "duplicate_lines",
        "odd_word_length",
        "some_symbols",
        "bullet_list",
        "trailing_off",
    ),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy("3-strict", tuple(RULES))
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add :class:`QualityMetrics` columns and ``failed_bits`` for each full text, without a shuffle.

    A null or empty text has all-zero metrics and fails only ``too_short``. Rows are evaluated
    independently, so ids may be null or duplicated. Empty input produces empty output.
    """

    @arrow_udf(", ".join(f"{name} long" for name in QualityMetrics._fields))
    def compute_metrics_udf(texts: pa.Array) -> pa.Array:
        metrics_type = pa.struct(
            [(name, pa.int64()) for name in QualityMetrics._fields]
        )
        return pa.array(
            [_compute_metrics(text.as_py()) for text in texts], metrics_type
        )

    failed_bits = sum(
        when(expr(condition), mask([name])).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    return add_struct_fields(docs, compute_metrics_udf(utf8_bytes())).withColumn(
        "failed_bits", failed_bits
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the metrics table, without the text, to a new Parquet directory and read it back."""
    metrics = with_quality_metrics(docs.select("doc_id", "text")).drop("text")
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add a ``kept`` flag for each document and the ``policy`` version that produced it."""
    return metrics.withColumns(
        {"kept": policy.keeps(col("failed_bits")), "policy": lit(policy.version)}
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with only their original columns."""
    metrics = with_quality_metrics(docs.select(struct("*").alias("row"), "text"))
    return apply_policy(metrics, policy).filter("kept").select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count, per policy and rule, the documents ``kept``, ``failing`` the rule, and ``regained`` by disabling it.

    The metrics are first aggregated to one row per ``failed_bits`` value. Empty input produces no rows.
    """
    counts_by_mask = metrics.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failed_bits = col("failed_bits")
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            policy.keeps(failed_bits).alias("kept"),
            (failed_bits.bitwiseAND(mask([rule])) != 0).alias("failing"),
            (
                policy.keeps(failed_bits.bitwiseAND(~mask([rule])))
                & ~policy.keeps(failed_bits)
            ).alias("regained"),
        )
        for policy in policies
        for rule in RULES
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(col(value_col) * col(condition_col).cast("long"))

    return (
        counts_by_mask.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            *(
                sum_if("documents", outcome).alias(outcome)
                for outcome in ("kept", "failing", "regained")
            ),
            sum_if("words", "regained").alias("regained_words"),
        )
    )


def _compute_metrics(text: bytes) -> QualityMetrics:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    characters = text.translate(None, _WHITESPACE + _CONTINUATION_BYTES)
    return QualityMetrics(
        n_words=len(words),
        word_chars=len(characters),
        n_symbols=len(characters) - len(characters.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_lines=len(lines),
        n_letters=len(characters.translate(None, _ASCII_NON_LETTERS)),
        n_capitals=len(characters) - len(characters.translate(None, _CAPITALS)),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once in the text."""
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    if not repeated:
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram in repeated
            for offset in range(3)
        }
    )
