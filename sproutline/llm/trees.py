"""Tree ensembles trained with MLlib and compiled to SQL to score the candidates within each row."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    try_divide,
    xxhash64,
)

from sproutline.storage import StoragePath, checkpoint

# Formulas run as SQL and may be loaded from a file, so allow only arithmetic on the features to prevent injection.
_FORMULA_PATTERN = re.compile(
    r"(?:if\(|exp\(|x\[\d+\]|\d[\d.]*(?:E-?\d+)?D?|<=|[-+*/(), ])++"
)


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted model as a SQL formula that maps the feature array ``x`` to a score between 0 and 1."""

    formula: str

    def __post_init__(self) -> None:
        if not _FORMULA_PATTERN.fullmatch(self.formula):
            raise ValueError("This is not the formula of a tree ensemble")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        """Load an ensemble saved by :func:`save_model`."""
        return cls(**load_model_fields(spark, path))

    @classmethod
    def of_forest(cls, model: RandomForestClassificationModel) -> TreeEnsemble:
        """Convert a random forest. The score is the fraction of trees that predict the positive class."""
        return cls(
            f"({_ensemble_to_sql(model.trees, model.treeWeights)}) / {sum(model.treeWeights)}D"
        )

    @classmethod
    def of_boosting(cls, model: GBTClassificationModel) -> TreeEnsemble:
        """Convert a gradient-boosted model. The score is the probability implied by the logistic loss."""
        return cls(
            f"1 / (1 + exp(-2 * ({_ensemble_to_sql(model.trees, model.treeWeights)})))"
        )

    def scores(self, column: str) -> Column:
        """Score each element of ``column``, an array of feature arrays."""
        return expr(f"transform({column}, x -> {self.formula})")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Save a scanner's fitted model to a new JSON file, so that later runs score consistently without retraining."""
    file = StoragePath(spark, path)
    if file.exists():
        raise FileExistsError(path)
    file.write_text(json.dumps(asdict(model)))


def load_model_fields(spark: SparkSession, path: str) -> dict:
    """Load the fields of a model saved by :func:`save_model`."""
    return json.loads(StoragePath(spark, path).read_text())


def sample_training_data(examples: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with a feature array ``x`` and a boolean ``label``, and prepare them for MLlib.

    Rows are selected and ordered by a hash of all their columns, so the fit does not depend on input
    partitioning. Rows with a null label are dropped.
    """
    labelled = examples.filter("label IS NOT NULL")
    selected = (
        labelled.orderBy(xxhash64(lit(seed), *labelled.columns))
        .limit(max_rows)
        .coalesce(1)
    )
    sample = checkpoint(
        selected.withColumns(
            {"features": array_to_vector("x"), "label": col("label").cast("double")}
        )
    )
    if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise ValueError("Training needs both true and false examples")
    return sample


def assemble_features(*values: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles, replacing nulls with 0."""
    return array(*(coalesce(value.cast("double"), lit(0.0)) for value in values))


def match_ratio(text: Column, pattern: str) -> Column:
    """Return the number of regex matches divided by the text length."""
    return try_divide(regexp_count(text, lit(pattern)), length(text))


def contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the lowercased text contains a keyword, as a whole word or part of a name like ``apiKey``."""
    normalised = lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
    return normalised.rlike(rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})")


def _ensemble_to_sql(trees: Sequence, weights: Sequence[float]) -> str:
    formulas = (
        _subtree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in trees
    )
    return " + ".join(
        f"{weight}D * {formula}" for weight, formula in zip(weights, formulas)
    )


def _subtree_to_sql(lines: Iterator[str]) -> str:
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return f"{line.removeprefix('Predict: ')}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _subtree_to_sql(lines)
    _ = next(lines)
    right_sql = _subtree_to_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
