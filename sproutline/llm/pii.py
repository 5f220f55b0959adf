"""PII detection and redaction, using gradient-boosted trees to classify candidate spans.

Email addresses, IPv4 addresses, valid card numbers and international phone numbers are always redacted.
Every other candidate is scored on its format and context, and redacted if it meets the threshold for
its kind. Thresholds are calibrated on held-out examples.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    exists,
    explode,
    lead,
    length,
    lit,
    map_from_arrays,
    regexp_count,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from sproutline.functions.values import evaluate_once, let
from sproutline.llm.examples import PII_GRAMMAR, generate_synthetic_examples
from sproutline.llm.frames import pack_rows, unpack_rows, sanitize_utf8
from sproutline.llm.pii_candidates import PII_KINDS, find_candidates
from sproutline.llm.trees import (
    TreeEnsemble,
    assemble_features,
    contains_keyword,
    match_ratio,
    load_model_fields,
    sample_training_data,
)

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "contact email mail write".split(),
    "card": "amex card credit debit mastercard visa".split(),
    "phone": "call cell fax mobile phone tel telephone".split(),
    "national_id": "insurance passport security ssn taxpayer".split(),
    "iban": "account bank iban transfer".split(),
    "birth_date": "birth birthday born dob".split(),
    "address": "address home lives".split(),
    "name": "dr mr mrs ms name".split(),
}

# Words before, inside and after a span that suggest a false positive: an object, a generic addressee or a quantity.
NON_PII_KEYWORDS = "due invoice isbn order part published ref serial sku ticket tracking updated version".split()
GENERIC_ADDRESSEES = "all colleagues customer friends madam reader sir team the".split()
UNIT_WORDS = "bytes dollars euros items km people units".split()


@dataclass(frozen=True)
class PiiDetector:
    """A gradient-boosted tree model with a redaction threshold for each PII kind."""

    trees: TreeEnsemble
    thresholds: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        """Load a detector saved with ``trees.save_model``."""
        fields = load_model_fields(spark, path)
        return cls(TreeEnsemble(**fields["trees"]), fields["thresholds"])


def generate_seed_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate synthetic labelled sentences for training before annotated data is available."""
    return generate_synthetic_examples(spark, PII_GRAMMAR, count, seed)


def train(
    labelled: DataFrame,
    min_probability: float = 0.5,
    max_candidates: int = 100_000,
    seed: int = 0,
) -> PiiDetector:
    """Fit a detector on texts whose ``spans`` list the ``start`` and ``end`` of every PII occurrence.

    At most ``max_candidates`` candidates are used. Candidates from a quarter of the texts are held out to
    calibrate each kind's threshold: the score at which a span is PII with probability ``min_probability``.
    """
    candidate = col("found")
    is_pii = exists(
        "spans",
        lambda span: (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    candidates = labelled.select(
        "text", "spans", explode(find_candidates()).alias("found")
    ).filter("NOT found.certain")
    features = _extract_features(candidate).alias("x")
    label = is_pii.alias("label")
    text_hash = F.hash("text").alias("lot")
    examples = candidates.select(features, label, "found.kind", text_hash)
    sample = sample_training_data(examples, max_candidates, seed)
    is_holdout = col("lot") % 4 == 0
    classifier = GBTClassifier(maxIter=16, maxDepth=5, stepSize=0.3, seed=seed)
    trees = TreeEnsemble.of_boosting(classifier.fit(sample.filter(~is_holdout)))
    scored = sample.filter(is_holdout).select(
        "kind", "label", trees.scores("array(x)")[0].alias("score")
    )
    return PiiDetector(
        trees,
        dict.fromkeys(PII_KINDS, min_probability)
        | calibrate_thresholds(scored, min_probability),
    )


def calibrate_thresholds(scored: DataFrame, min_probability: float) -> dict[str, float]:
    """Find, per ``kind``, where the isotonic regression of ``label`` on ``score`` reaches ``min_probability``.

    This is the threshold that maximises the sum of ``label - min_probability`` over the rows above it. It is
    set midway between the two adjacent scores, or to infinity if no threshold gives a positive sum.
    """
    gains = scored.groupBy("kind", "score").agg(
        F.sum(col("label") - min_probability).alias("gain")
    )
    score_desc_window = Window.partitionBy("kind").orderBy(desc("score"))
    midpoint = (col("score") + lead("score", default=0.0).over(score_desc_window)) / 2
    thresholds = gains.select(
        "kind",
        struct(
            F.sum("gain").over(score_desc_window).alias("gain"), midpoint.alias("at")
        ).alias("cut"),
    )
    best = F.max("cut")
    return dict(
        thresholds.groupBy("kind")
        .agg(when(best["gain"] > 0, best["at"]).otherwise(float("inf")))
        .collect()
    )


def scan(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Scan each full text and add its PII ``spans`` and ``redacted`` text, without a shuffle.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``score``, and a ``certain``
    flag that is set if it was detected by format alone. Thresholds are inclusive. Overlapping spans are all
    listed, but are replaced by a single placeholder for the first span's kind. Null and empty texts have no
    spans and are unchanged. Rows are scanned independently in linear time, so ids may be null or duplicated.
    Empty input produces empty output.
    """
    threshold_by_kind = map_from_arrays(
        lit(list(detector.thresholds)), lit(list(detector.thresholds.values()))
    )
    scored = zip_with(
        "candidates",
        detector.trees.scores("described"),
        lambda candidate, score: candidate.withField(
            "score", when(candidate["certain"], 1.0).otherwise(score)
        ),
    )
    pii_spans = F.filter(
        scored,
        lambda candidate: candidate["certain"]
        | (candidate["score"] >= threshold_by_kind[candidate["kind"]]),
    )
    text = col("row.text")
    fields = ("kind", "start", "end", "score", "certain")
    output_columns = {
        "spans": transform(
            "chosen", lambda span: struct(*(span[name].alias(name) for name in fields))
        ),
        "redacted": when(
            size("chosen") > 0, _redact_spans(sanitize_utf8(text), col("chosen"))
        ).otherwise(text),
    }
    classified = (
        pack_rows(docs)
        .withColumn("candidates", evaluate_once(find_candidates(text)))
        .withColumn(
            "described",
            transform("candidates", lambda candidate: _extract_features(candidate)),
        )
        .withColumn("chosen", evaluate_once(pii_spans))
    )
    return unpack_rows(classified.withColumns(output_columns), *output_columns)


def _extract_features(candidate: Column) -> Column:
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    return assemble_features(
        *(kind == name for name in PII_KINDS),
        length(value),
        regexp_count(value, lit(r"\d")),
        regexp_count(value, lit(r"\w+")),
        match_ratio(value, "[A-Za-z]"),
        value.rlike(r"[\[(]"),
        value.contains("-"),
        value.rlike(r"\b(?:com|edu|gov|net|org)$"),
        before.rlike(r"\d[ .-]?$") | after.rlike(r"^[ .-]?\d"),
        coalesce(
            *(
                when(kind == name, contains_keyword(before, keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        contains_keyword(before, NON_PII_KEYWORDS),
        contains_keyword(value, GENERIC_ADDRESSEES),
        contains_keyword(after, UNIT_WORDS),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping spans with one placeholder. ``spans`` must be sorted by start.

    End offsets are sorted independently, so a span begins a new group if it starts at or after the previous end.
    """

    def build_redacted_text(inputs: Column) -> Column:
        text_bytes, ends = inputs["data"], inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return substring(text_bytes, start + 1, end - start).cast("string")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                ends[index] <= span["start_byte"],
                concat(slice_text(ends[index], span["start_byte"]), placeholder),
            )

        return concat(
            array_join(transform(spans, render_segment), ""),
            slice_text(element_at(ends, -1), length(text_bytes)),
        )

    ends = array_prepend(sort_array(spans["end_byte"]), 0)
    return let(
        struct(text.cast("binary").alias("data"), ends.alias("ends")),
        build_redacted_text,
    )
