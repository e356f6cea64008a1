"""Training job tests: validate logistic models against Newton's method and forests on holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from riskloom.models.pipelines import score
from riskloom.models.preparation import Preparation, Roles
from riskloom.operators.frames import create_small_df
from riskloom.operators.sampling import stratified_split
from riskloom.plans import train
from riskloom.queries.cleaning_sql import TYPED_EXAMS
from tests import by_hand
from tests.support import read_csv_folder, read_pandas

CANDIDATE_MODELS = [
    "logistic_regression",
    "random_forest_pre_tuning",
    "random_forest_tuned",
]


def join_exams(scored_df, data_dir):
    exams = read_pandas(data_dir, "exams")
    joined = scored_df.toPandas().merge(exams, on="exam_id", validate="1:1")
    assert len(joined) == len(exams) and (joined.label == (joined.target > 0)).all()
    return joined


def load_training_exams(spark, data_dir):
    return train.read_training_exams(spark, f"{data_dir}/exams.parquet")


def test_holdout_and_fold_metrics_are_written(spark, sample_dir, tmp_path):
    exams = load_training_exams(spark, sample_dir)
    classifier = DecisionTreeClassifier(maxDepth=2)
    holdout = (
        train.score_holdout(exams, classifier, str(tmp_path))
        .where("split = 'test'")
        .toPandas()
    )
    saved_metrics = read_csv_folder(tmp_path / "metrics").roc_auc.item()
    assert saved_metrics == pytest.approx(by_hand.roc_auc(holdout.label, holdout.score))

    folds = (
        train.cross_validate(exams, classifier, str(tmp_path))
        .toPandas()
        .groupby("fold")
    )
    fold_aucs = [by_hand.roc_auc(rows.label, rows.score) for _, rows in folds]
    saved_metrics = read_csv_folder(tmp_path / "fold_metrics").sort_values("fold")
    np.testing.assert_allclose(saved_metrics.roc_auc, fold_aucs)
    summary = read_csv_folder(tmp_path / "summary").set_index("metric")
    assert summary.loc["roc_auc"].tolist() == pytest.approx(
        [5, np.mean(fold_aucs), np.std(fold_aucs)]
    )


def test_string_and_boolean_features_are_one_hot_encoded(spark):
    schema = "x DOUBLE, ward STRING, urgent BOOLEAN"
    train_rows = [(float(x), "__THIS__" if x % 3 else "it's", x > 8) for x in range(11)]
    train_df = create_small_df(spark, train_rows, schema)
    preprocessor = Preparation.learn(train_df, Roles.infer(train_df))
    feature_names = [slot.name for slot in preprocessor.slots]
    assert feature_names == [
        "x",
        "urgent_False",
        "urgent_True",
        "ward___THIS__",
        "ward_it's",
    ]
    test_df = create_small_df(
        spark, [(None, None, None), (5.0, "unseen", True)], schema
    )
    vectors = (
        preprocessor.transform(test_df).select(vector_to_array("features")).collect()
    )
    assert [row[0] for row in vectors] == [[0, 1, 0, 1, 0], [0, 0, 1, 0, 0]]
