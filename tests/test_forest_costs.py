"""Tests that random forest optimizations match the unoptimized results."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from riskloom.models.pipelines import fit_pipeline, score
from riskloom.models.preparation import Roles

FEATURE_ROLES = Roles(["x", "y"], ["code"])


def make_synthetic_df(spark, num_rows):
    """Generate rows with two numeric features, one categorical feature and a noisy label."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "id",
        "double(pmod(hash(id, 1), 64)) AS x",
        "double(pmod(hash(id, 2), 64)) AS y",
        "double(pmod(hash(id, 3), 9)) AS code",
        "int(x + 4 * code + pmod(hash(id, 4), 64) > 80) AS label",
    )


@pytest.fixture
def fits(monkeypatch):
    """Record each RandomForestClassifier fit during the test as an (estimator, DataFrame) pair."""
    fit_calls = []
    original_fit = RandomForestClassifier._fit

    def record_fit(estimator, df):
        fit_calls.append((estimator, df))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", record_fit)
    return fit_calls


def get_mllib_scores(model, df):
    scores_df = (
        model.transform(df).orderBy("id").select(vector_to_array("probability")[1])
    )
    return [row[0] for row in scores_df.collect()]


def test_forest_with_categorical_splits_matches_mllib_scores(spark):
    df = make_synthetic_df(spark, 300)
    model = fit_pipeline(df, RandomForestClassifier(numTrees=3, seed=1), FEATURE_ROLES)
    scored_df = score(model, df).orderBy("id")
    assert [row.score for row in scored_df.collect()] == get_mllib_scores(model, df)
