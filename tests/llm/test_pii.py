"""Tests for the PII scanner. All names, addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sproutline.llm import pii, queries
from sproutline.llm.frames import read_documents
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sha256,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", match[0])
            luhn_digits = "".join(
                str(int(digit) << i % 2) for i, digit in enumerate(reversed(digits))
            )
            if {
                "email": lambda: True,
                "ip": lambda: max(map(int, match[0].split("."))) <= 255,
                "card": lambda: 13 <= len(digits) <= 19
                and sum(map(int, luhn_digits)) % 10 == 0,
                "phone": lambda: 9 <= len(digits) <= 15,
            }[kind]():
                yield kind, *match.span()


@pytest.fixture(scope="module")
def detector(spark):
    return pii.train(pii.generate_seed_examples(spark))


def test_rule_based_spans_match_reference_patterns_on_random_texts(spark, detector):
    fragments = [
        *"a@._- +(1",
        "a@b.c",
        "255",
        "256",
        "1.2.3.4",
        "4111111111111111",
        "+1 555 0100 22",
        "é😀",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)]
    for text, spans in (
        pii.scan(documents(spark, texts), detector).select("text", "spans").collect()
    ):
        assert sorted(span[:3] for span in spans if span.certain) == sorted(
            find_reference_spans(text)
        )


def test_recall_and_false_positive_rate_on_held_out_examples(spark, detector):
    examples = pii.generate_seed_examples(spark, 2000, seed=99).withColumnRenamed(
        "spans", "planted"
    )
    results = pii.scan(examples, detector).select("planted", "spans").collect()
    true_positives = [
        tuple(expected[0]) in [span[1:3] for span in spans]
        for expected, spans in results
        if expected
    ]
    false_positives = [
        any(not span.certain for span in spans)
        for expected, spans in results
        if not expected
    ]
    assert sum(true_positives) > 0.95 * len(true_positives) and sum(
        false_positives
    ) < 0.02 * len(false_positives)


def test_redaction_uses_context_and_merges_overlapping_spans(spark, detector):
    clean_texts = [
        "your order 202-555-0143 is late",
        "published 1984-03-12",
        "Dear Customer, hello",
        generate_text(1),
    ]
    expected_redactions = {
        "é😀 please call 202-555-0143 soon": "é😀 please call [PHONE] soon",
        "they were born 1984-03-12.": "they were born [BIRTH_DATE].",
        "ask kim [at] example [dot] com or kim@example.com": "ask [EMAIL] or [EMAIL]",
        "ü root@192.0.2.1, +1 (202) 555-0143": "ü [EMAIL], [PHONE]",
        "Dr. Kim Example, 12 Sample Street": "Dr. [NAME], [ADDRESS]",
    }
    scanned = pii.scan(documents(spark, [*clean_texts, *expected_redactions]), detector)
    assert (
        dict(collect_sorted_rows(scanned, "text", "redacted"))
        == dict(zip(clean_texts, clean_texts)) | expected_redactions
    )


def test_calibrates_thresholds_to_target_probability(spark):
    labels_by_score = {0.9: [1, 1, 1, 1], 0.7: [1, 1, 1, 0], 0.3: [1, 0, 0, 0]}
    held_out = [
        ("a", score, label)
        for score, labels in labels_by_score.items()
        for label in labels
    ] + [("b", 0.99, 0)]
    scored = make_dataframe(spark, "kind string, score double, label double", held_out)
    assert pii.calibrate_thresholds(scored, 0.5) == {"a": 0.5, "b": float("inf")}
    assert (
        pii.calibrate_thresholds(scored, 0.9)["a"] == 0.8
        and pii.calibrate_thresholds(scored, 0.2)["a"] == 0.15
    )


def test_handles_edge_case_rows_and_long_texts(spark, detector):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 500_000 + " @",
        "1" * 200_000,
        "9" * 5000 + ".1.1.1",
        *["é kim@example.com " * 5000] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "spans", "candidates", "chosen"
    )
    expected = documents(
        spark, [text and text.replace("kim@example.com", "[EMAIL]") for text in texts]
    ).select("text")
    assert collect_sorted_rows(
        pii.scan(docs, detector), "redacted"
    ) == collect_sorted_rows(expected)
    assert pii.scan(documents(spark, []), detector).collect() == []


def test_report_matches_reference_without_false_positives_on_sample_data(
    spark, sample_dir
):
    texts = dict(
        collect_sorted_rows(read_documents(spark, sample_dir), "doc_id", "text")
    )
    for doc_id, *counts, digest, spans, _ in collect_sorted_rows(
        queries.personal_data(spark, sample_dir)
    ):
        expected = list(find_reference_spans(texts.pop(doc_id)))
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert counts == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert (digest, spans) == (sha256(serialised_spans), serialised_spans)
    assert not texts
