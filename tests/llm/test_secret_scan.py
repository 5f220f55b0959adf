"""Tests for the secret scanner. All credentials are fake and grant no access."""

import re

import pytest
from pyspark.sql.functions import avg, expr, lit, signum, size

from sproutline.llm import queries, secret_scan
from sproutline.llm.examples import SECRETS_GRAMMAR, generate_synthetic_examples
from sproutline.llm.frames import read_documents
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    sha256,
    with_conflicting_columns,
)

HIGH_ENTROPY_TOKEN = sha256("made up")[:40]


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train(secret_scan.generate_seed_findings(spark))


def test_recall_and_false_positive_rate_on_held_out_examples(spark, forest):
    scanned = secret_scan.scan(
        generate_synthetic_examples(spark, SECRETS_GRAMMAR, 1500, seed=99), forest
    )
    rates = scanned.groupBy(size("spans").alias("planted")).agg(
        avg(signum("n_candidates")).alias("proposed"),
        avg(signum("n_secrets")).alias("redacted"),
    )
    (_, candidate_fpr, model_fpr), (_, _, recall) = collect_sorted_rows(rates)
    assert candidate_fpr > 0.7 and model_fpr < 0.02 and recall > 0.97


def test_classifies_same_value_by_context(spark, forest):
    clean_texts = [
        f"commit {HIGH_ENTROPY_TOKEN}",
        f'sha256 = "{HIGH_ENTROPY_TOKEN}"',
        'api_key = "insert_your_key_here"',
        "note: whatever",
    ]
    clean_texts.append(generate_text(1))
    expected_redactions = {
        f'é😀 token = "{HIGH_ENTROPY_TOKEN}" and commit {HIGH_ENTROPY_TOKEN}': f'é😀 token = "[SECRET]" and commit {HIGH_ENTROPY_TOKEN}',
        "DB_PASSWORD=q7Rz2Kp9xW4m": "DB_PASSWORD=[SECRET]",
        "see mysql://app:h4Tq9Zr2Lm8v@db.example.org": "see mysql://app:[SECRET]@db.example.org",
    }
    scanned = secret_scan.scan(
        documents(spark, [*clean_texts, *expected_redactions]), forest
    )
    assert (
        dict(collect_sorted_rows(scanned, "text", "redacted"))
        == dict(zip(clean_texts, clean_texts)) | expected_redactions
    )


def test_retraining_on_reviewed_findings_suppresses_false_positives_by_path(
    spark, forest
):
    rows = [
        (
            n,
            f'😀 id=abcdefg token = "{sha256(str(n))}"',
            "tests/a.py" if n % 2 else "prod.env",
        )
        for n in range(200)
    ]
    docs = make_dataframe(spark, "doc_id long, text string, file string", rows)
    findings = secret_scan.extract_findings(docs, forest, path="file")
    assert collect_sorted_rows(
        findings.filter("doc_id = 0"), "start", "end", "value"
    ) == [(5, 12, "abcdefg"), (22, 86, sha256("0"))]
    retrained_model = secret_scan.train(
        findings.withColumn("is_secret", expr("path = 'prod.env' AND score > 0.5"))
    )
    counts = (
        secret_scan.scan(docs, retrained_model, path="file")
        .groupBy("file")
        .sum("n_secrets")
    )
    assert collect_sorted_rows(counts) == [("prod.env", 100), ("tests/a.py", 0)]
    with pytest.raises(ValueError, match="both true and false"):
        secret_scan.train(findings.withColumn("is_secret", lit(True)))


def test_handles_edge_case_rows_and_long_texts_without_python_udfs(spark, forest):
    clean_texts = [*EDGE_CASE_TEXTS, "a" * 1_000_000 + " 1", "=" * 100_000]
    texts = [
        *clean_texts,
        *[f'{generate_text(1, 20)} token = "{HIGH_ENTROPY_TOKEN}"\n' * 2000] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "redacted", "gaps", "path"
    )
    result = secret_scan.redact(docs.withColumn("path", lit(None)), forest, path="path")
    assert "Python" not in get_physical_plan(result) and result.columns == docs.columns
    expected = documents(
        spark, [text and text.replace(HIGH_ENTROPY_TOKEN, "[SECRET]") for text in texts]
    )
    assert collect_sorted_rows(result, "text") == collect_sorted_rows(expected, "text")
    assert secret_scan.scan(documents(spark, []), forest).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, count, sha256(redacted))
        for doc_id, text in collect_sorted_rows(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
        for redacted, count in [re.subn(r'(?i)(?<=token = ")\w{40}', "[SECRET]", text)]
    ]
    assert (
        collect_sorted_rows(
            queries.secret_report(spark, sample_dir),
            "doc_id",
            "n_secrets",
            "redacted_sha256",
        )
        == expected
    )
    assert any(count for _, count, _ in expected)
