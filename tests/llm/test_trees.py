"""Tests for SQL scoring of tree ensembles against MLlib predictions, and for model persistence."""

import json

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from sproutline.llm.pii import PiiDetector
from sproutline.llm.trees import (
    TreeEnsemble,
    assemble_features,
    save_model,
    sample_training_data,
)


@pytest.fixture(scope="module")
def sample(spark):
    small_feature = F.hash("id") / 1e15
    large_feature = xxhash64("id")
    label = ((small_feature > 0) & (large_feature < 0)) | (col("id") % 9 == 0)
    return sample_training_data(
        spark.range(60).select(
            assemble_features(small_feature, large_feature).alias("x"),
            label.alias("label"),
        ),
        60,
        seed=0,
    )


def score_sample(sample, ensemble):
    return zip(*sample.select("features", ensemble.scores("array(x)")[0]).collect())


def test_random_forest_score_equals_vote_fraction(sample):
    model = RandomForestClassifier(numTrees=3, seed=0).fit(sample)
    feature_vectors, scores = score_sample(sample, TreeEnsemble.of_forest(model))
    trees = model.trees
    assert scores == pytest.approx(
        [sum(tree.predict(vector) for tree in trees) / 3 for vector in feature_vectors]
    )


def test_gbt_score_equals_predicted_probability(sample):
    model = GBTClassifier(maxIter=3, maxDepth=2, seed=0).fit(sample)
    feature_vectors, scores = score_sample(sample, TreeEnsemble.of_boosting(model))
    assert scores == pytest.approx(
        [model.predictProbability(vector)[1] for vector in feature_vectors]
    )


def test_save_model_round_trips_and_does_not_overwrite(spark, tmp_path):
    ensemble = TreeEnsemble("0.5D * if(x[0] <= -1.0E-7D, 0.0D, 1.0D)")
    for name, model in (
        ("forest", ensemble),
        ("detector", PiiDetector(ensemble, {"phone": 0.1 + 0.2, "name": float("inf")})),
    ):
        save_model(spark, model, f"{tmp_path}/{name}.json")
        assert type(model).load(spark, f"{tmp_path}/{name}.json") == model
    with pytest.raises(FileExistsError):
        save_model(spark, ensemble, f"{tmp_path}/detector.json")


def test_load_rejects_arbitrary_sql(spark, tmp_path):
    (tmp_path / "forest.json").write_text(
        json.dumps({"formula": "length(current_user())"})
    )
    with pytest.raises(ValueError, match="not the formula"):
        TreeEnsemble.load(spark, f"{tmp_path}/forest.json")
