"""Queries that run the corpus operators with production settings on a directory's ``documents`` table.

Each query returns a report with one row per document, with digests in place of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from sproutline.llm import (
    jaccard,
    mixing,
    pieces,
    pii,
    quality,
    repeats,
    secret_scan,
    sharding,
)
from sproutline.llm.frames import null_to_empty, read_documents
from sproutline.llm.pii_candidates import HIGH_CONFIDENCE_PATTERNS, PII_KINDS
from sproutline.storage import new_shared_path

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 64


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and its results under the minimal and standard policies."""
    metrics = quality.write_quality_metrics(
        read_documents(spark, data_dir), new_shared_path(spark, "ledger")
    )
    return quality.apply_policy(
        metrics.withColumn(
            "base_failed", ~quality.MINIMAL_POLICY.keeps(col("failed_bits"))
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words taken from each document for a corpus-sized mix, capped at three epochs."""
    config = mixing.MixConfig(mixing.cycling_weights(SOURCE_WEIGHTS))
    mix = mixing.plan_mix(read_documents(spark, data_dir), config)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards in shared storage, and report each written document's shard and slot."""
    sharded = sharding.assign_shards(read_documents(spark, data_dir), range(N_SHARDS))
    written = sharding.write_shards(sharded, new_shared_path(spark, "shards"))
    return written.select(
        "doc_id", "shard", "slot", _sha256("text").alias("text_sha256")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's candidates and secrets with a forest trained on seed data, using ``source`` as the path."""
    forest = secret_scan.train(secret_scan.generate_seed_findings(spark))
    scanned = secret_scan.scan(read_documents(spark, data_dir), forest, path="source")
    return scanned.select(
        "doc_id",
        "n_candidates",
        "n_secrets",
        _sha256("redacted").alias("redacted_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those detected by format alone."""
    scanned = pii.scan(
        read_documents(spark, data_dir).select("doc_id", "text"),
        pii.train(pii.generate_seed_examples(spark)),
    )
    high_confidence_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(high_confidence_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_PATTERNS),
        _sha256(_format_spans(high_confidence_spans)).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        _sha256("redacted").alias("redacted_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, at 85% Jaccard similarity over four-word shingles."""
    clusters = jaccard.cluster_near_duplicates(
        read_documents(spark, data_dir), words=4, min_percent=85
    )
    return clusters.members.select("doc_id", "n_shingles", "component_id")


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded text."""
    encoded = pieces.encode_documents(
        read_documents(spark, data_dir), pieces.BpeTokenizer(), decode_again=True
    )
    return encoded.select(
        "doc_id", "n_tokens", "ids_sha256", _sha256("decoded").alias("decoded_sha256")
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document result of removing 100-byte substrings that occur earlier in the corpus."""
    return repeats.remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _sha256(text: Column | str) -> Column:
    return sha2(null_to_empty(text), 256)


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            array_position(lit(PII_KINDS), span["kind"]),
            span["start"],
            formatted.alias("written"),
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["written"], ",")
