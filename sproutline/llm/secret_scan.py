"""Secret detection and redaction, using a random forest to filter out false positives.

A broad regex extracts candidates. The forest scores each on its length, character class transitions,
dictionary word coverage, file path and surrounding words. Everything runs as row-level SQL expressions,
with no shuffle and no Python on the executors.

:func:`extract_findings` lists candidates for review, and :func:`train` accepts them with an ``is_secret`` label.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    contains,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from sproutline.functions.values import evaluate_once
from sproutline.llm.examples import SECRETS_GRAMMAR, generate_synthetic_examples
from sproutline.llm.frames import pack_rows, null_to_empty, unpack_rows
from sproutline.llm.trees import (
    TreeEnsemble,
    assemble_features,
    contains_keyword,
    match_ratio,
    sample_training_data,
)

REDACTION_PLACEHOLDER = "[SECRET]"

# Matches a private key block, a quoted or unquoted value after = or :, or a long alphanumeric token.
CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        r"""(?<=["'])(?<=[=:] ?.)[^\s"']{6,}+""",
        r"""(?<=[=:] ?)[^\s"'/:@,;=][^\s"'@,;&]{5,}+""",
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++(?:\.[\w-]{10,}+){0,2}={0,2}",
    )
)

# Credential prefixes used by well-known services.
ISSUER_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[sr]k_live_|sk-|eyJ|-----BEGIN)"

# Words common in identifiers and placeholders, but not in randomly generated credentials.
COMMON_WORDS = """
    access account admin api application auth base beta build change class client code config data database default
    demo dummy enter environment error example fake file final get handler here hidden http index insert item key
    list local main manager message model name none null number object optional parse password path placeholder
    private public read redacted release replace report request required response result sample secret server
    service set source string system test text this todo token type update user value version write your
""".split()

# Keywords before a value or in a file path that make a credential more or less likely.
SECRET_KEYWORDS = "auth authorization bearer credential credentials key pass passwd password pwd secret token".split()
NON_SECRET_KEYWORDS = "checksum commit digest etag hash id integrity md public revision sha uuid version".split()
HIGH_RISK_PATH_KEYWORDS = (
    "conf config credentials deploy env prod secrets settings".split()
)
LOW_RISK_PATH_KEYWORDS = (
    "doc docs example examples fixtures lock readme sum test tests".split()
)

_CONTEXT_CHARS = 32
_SEED_PATHS = ["", "web", "src/app.py", "config/prod.env", "docs/setup.md"]


def train(
    labelled: DataFrame, max_findings: int = 100_000, n_trees: int = 30, seed: int = 0
) -> TreeEnsemble:
    """Fit the forest on at most ``max_findings`` rows from :func:`extract_findings` with a boolean ``is_secret``."""
    candidate = struct("value", "before", "after")
    examples = labelled.select(
        _extract_features(candidate, col("path")).alias("x"),
        col("is_secret").alias("label"),
        "value",
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=8, featureSubsetStrategy="onethird", seed=seed
    )
    return TreeEnsemble.of_forest(
        classifier.fit(sample_training_data(examples, max_findings, seed))
    )


def generate_seed_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate labelled findings from synthetic sentences for training before reviewed data is available."""
    span = get("spans", 0)
    secret = substring("text", span["start"] + 1, span["end"] - span["start"])
    # Secrets are slightly more common in configuration and false positives in documentation, but both occur everywhere.
    paths = array_append(
        lit(_SEED_PATHS),
        when(span.isNull(), "tests/yarn.lock").otherwise("deploy/settings"),
    )
    path = paths[pmod(F.hash("doc_id", lit(seed)), size(paths))]
    examples = generate_synthetic_examples(spark, SECRETS_GRAMMAR, count, seed).select(
        "text", path.alias("path"), secret.alias("secret")
    )
    candidates = _with_candidates(examples, "path").select(
        "path", "row.secret", inline("candidates")
    )
    overlaps_secret = contains("secret", "value") | contains("value", "secret")
    return candidates.select(
        "path",
        "value",
        "before",
        "after",
        coalesce(overlaps_secret, lit(False)).alias("is_secret"),
    )


def scan(
    docs: DataFrame,
    forest: TreeEnsemble,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each full text and add ``n_candidates``, ``n_secrets`` and the ``redacted`` text.

    ``path`` names an optional column holding each text's source path; a null or missing path gives no signal.
    The threshold is inclusive. Null and empty texts are unchanged. Rows are scanned independently
    in linear time, so ids may be null or duplicated. Empty input produces empty output.
    """
    placeholders = transform(
        "scores", lambda score: when(score >= threshold, REDACTION_PLACEHOLDER)
    )
    values = zip_with(
        placeholders, "values", lambda placeholder, value: coalesce(placeholder, value)
    )
    redacted_text = array_join(
        zip_with("gaps", values, lambda gap, value: concat_ws("", gap, value)), ""
    )
    n_secrets = size(F.filter("scores", lambda score: score >= threshold))
    output_columns = {
        "n_candidates": size("scores").cast("long"),
        "n_secrets": n_secrets.cast("long"),
        "redacted": when(n_secrets > 0, redacted_text).otherwise(col("row.text")),
    }
    return unpack_rows(
        _with_scores(_with_candidates(docs, path), forest).withColumns(output_columns),
        *output_columns,
    )


def redact(
    docs: DataFrame,
    forest: TreeEnsemble,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace ``text`` with the redacted text from :func:`scan`, keeping only the original columns."""
    scanned = scan(
        pack_rows(docs, text=col("text"), path=col(path) if path else lit("")),
        forest,
        "path",
        threshold,
    )
    return unpack_rows(
        scanned.withColumn("row", col("row").withField("text", col("redacted")))
    )


def extract_findings(
    docs: DataFrame, forest: TreeEnsemble, path: str | None = None
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start`` and ``end`` in code points, context and ``score``."""
    scored = _with_scores(_with_candidates(docs, path), forest).withColumn(
        "row_id", monotonically_increasing_id()
    )
    exploded_candidates = posexplode(arrays_zip("candidates", "scores")).alias(
        "place", "found"
    )
    candidates = scored.select(
        "row.doc_id", "path", "row_id", exploded_candidates
    ).select("*", "found.candidates.*")
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("row_id").orderBy("place")
    )
    findings = candidates.withColumns(
        {"start": end - length("value"), "end": end, "score": col("found.scores")}
    )
    return findings.select(
        "doc_id", "path", "start", "end", "value", "before", "after", "score"
    )


def _with_candidates(docs: DataFrame, path: str | None) -> DataFrame:
    """Pack each row and add its ``candidates`` and the ``gaps`` of text before, between and after them."""
    text = null_to_empty("row.text")
    gaps = col("gaps")
    empty_array = array().cast("array<string>")
    # Prefilter: every match requires one of these characters, and checking for them is much faster than the full regex.
    values = when(
        text.rlike("[0-9=:-]"), regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)
    ).otherwise(empty_array)

    def build_candidate(value: Column, index: Column) -> Column:
        # The preceding word may itself be a candidate, as in "Authorization: Bearer ...".
        preceding_text = concat_ws("", get("values", index - 1), gaps[index])
        before = substring_index(right(preceding_text, lit(_CONTEXT_CHARS)), "\n", -1)
        after = substring_index(left(gaps[index + 1], lit(_CONTEXT_CHARS)), "\n", 1)
        gap_length = length(gaps[index]).alias("gap")
        return struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            gap_length,
        )

    return (
        pack_rows(docs, path=col(path).cast("string") if path else lit(""))
        .withColumn("values", evaluate_once(values))
        .withColumn(
            "gaps",
            evaluate_once(
                when(size("values") > 0, split(text, CANDIDATE_PATTERN)).otherwise(
                    empty_array
                )
            ),
        )
        .withColumn("candidates", evaluate_once(transform("values", build_candidate)))
    )


def _with_scores(df: DataFrame, forest: TreeEnsemble) -> DataFrame:
    with_features = df.withColumn(
        "described",
        transform(
            "candidates", lambda candidate: _extract_features(candidate, col("path"))
        ),
    )
    return with_features.withColumn("scores", evaluate_once(forest.scores("described")))


def _extract_features(candidate: Column, path: Column) -> Column:
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    common_words_pattern = "|".join(sorted(COMMON_WORDS, key=len, reverse=True))
    preceding_word = regexp_extract(before, r"(\w*)\W*$", 1)
    return assemble_features(
        length(value),
        match_ratio(value, r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
        match_ratio(value, "[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(value, "[A-Za-z0-9](?=[^A-Za-z0-9])"),
        match_ratio(value, "[aeiou](?=[b-z&&[^eiou]])|[b-z&&[^eiou]](?=[aeiou])"),
        match_ratio(value, r"(.)(?=\1)"),
        match_ratio(value, r"\d"),
        value.rlike(ISSUER_PREFIX_PATTERN),
        1
        - try_divide(
            length(regexp_replace(value, f"(?i){common_words_pattern}", "")),
            length(value),
        ),
        contains_keyword(path, HIGH_RISK_PATH_KEYWORDS),
        contains_keyword(path, LOW_RISK_PATH_KEYWORDS),
        contains_keyword(preceding_word, SECRET_KEYWORDS),
        contains_keyword(preceding_word, NON_SECRET_KEYWORDS),
        before.rlike("""[=:] ?["']?$"""),
        after.startswith("@"),
    )
