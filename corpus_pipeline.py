"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All but the last preserve their input columns, including extra ones. The first stage drops null and empty
texts and the second drops duplicate rows. Null ids and sources pass through, long texts are not
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sproutline.llm import jaccard, mixing, pieces, quality, secret_scan
from sproutline.llm.frames import null_to_empty, read_documents
from sproutline.llm.queries import SOURCE_WEIGHTS
from sproutline.storage import new_shared_path, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including those with null or empty text."""
    return quality.filter_by_quality(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 80% on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, words=5, min_percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a tag and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = secret_scan.redact(
        docs,
        secret_scan.train(secret_scan.generate_seed_findings(spark)),
        path="source",
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times."""
    return mixing.mix_documents(
        docs, mixing.MixConfig(mixing.cycling_weights(SOURCE_WEIGHTS))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and flag whether they decode back to the original."""
    encoded = pieces.encode_documents(docs, pieces.BpeTokenizer(), decode_again=True)
    return encoded.withColumn("round_trips", col("decoded") == null_to_empty()).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes Parquet to shared storage for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    output_dir = new_shared_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
