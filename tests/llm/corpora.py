"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 語 😀\x00\x1c\x85 x",
    "a\n\nb\r\na\n",
    "x" * 3000,
    "ab " * 900,
)


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate lines of random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if i % 15 == 14 else " ") for i, word in enumerate(words)
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame from texts, with IDs starting at 0 unless provided."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return make_dataframe(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's column names, plus one whose name needs quoting."""
    return docs.withColumns({name: lit("extra") for name in (*names, "row", "a.b")})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()
