"""Pipelines that combine feature preparation and a classifier to fit and score raw data."""

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.numbers import confidence, predicted_class
from riskloom.functions.sql_text import quoted
from riskloom.models.forest import ForestClassifier
from riskloom.models.forest_scores import nodes_of
from riskloom.models.preparation import EXAM_ROLES, Preparation, Roles
from riskloom.operators.frames import create_small_df

TOP_FEATURES = 20


def fit_pipeline(
    train_df: DataFrame, classifier: Estimator, roles: Roles = EXAM_ROLES
) -> PipelineModel:
    """Fit the feature preparation, then fit any ``pyspark.ml`` classifier to predict ``label``."""
    return fit_prepared(train_df, classifier, Preparation.learn(train_df, roles))


def fit_prepared(
    train_df: DataFrame, classifier: Estimator, preparation: Preparation
) -> PipelineModel:
    """Fit the classifier using feature preparation that was already fitted on the same data."""
    stages = preparation.stages()

    def prepare_features(df: DataFrame) -> DataFrame:
        return (
            PipelineModel(stages)
            .transform(df)
            .select(*map(quoted, df.columns), "features")
        )

    if isinstance(classifier, ForestClassifier):
        model = classifier.fit_behind(prepare_features, train_df)
    else:
        model = classifier.fit(prepare_features(train_df))
    return PipelineModel([*stages, _drop_training_summary(model)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``score``, ``prediction`` and ``confidence`` to raw rows.

    The score is the probability of label 1. For a classifier without probabilities, the score is
    the margin (or null if there is none) and the confidence is 0.
    """
    *feature_stages, classifier = model.stages
    output_cols = {
        "prediction": predicted_class("score"),
        "confidence": confidence("score"),
    }
    if nodes := nodes_of(df.sparkSession, classifier):
        features_df = PipelineModel(feature_stages).transform(df)
        scored_df = features_df.withColumn(
            "score", nodes.scores(classifier.getFeaturesCol())[0]
        )
    elif "probability" in (scored_df := model.transform(df)).columns:
        scored_df = scored_df.withColumn("score", vector_to_array("probability")[1])
    else:
        has_margin = "rawPrediction" in scored_df.columns
        margin = vector_to_array("rawPrediction")[1] if has_margin else lit(None)
        scored_df = scored_df.withColumn("score", margin.cast("double"))
        output_cols = {
            "prediction": col("prediction").cast("int"),
            "confidence": lit(0.0),
        }
    return scored_df.withColumns(output_cols).select(
        *map(quoted, df.columns), "score", *output_cols
    )


def top_features(
    spark: SparkSession,
    model: PipelineModel,
    preparation: Preparation,
    top_n: int = TOP_FEATURES,
) -> DataFrame:
    """Return the top features of a tree-based model, ranked by importance and then by name."""
    names = [slot.name for slot in preparation.slots]
    importances = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(names, importances), key=lambda pair: (-pair[1], pair[0]))
    return create_small_df(
        spark,
        [(rank, *pair) for rank, pair in enumerate(ranked[:top_n], start=1)],
        "importance_rank INT, slot_name STRING, importance DOUBLE",
    )


def _drop_training_summary(model: Model) -> Model:
    """Drop a built-in model's training summary to avoid shipping it to every scoring task.

    The summary also references the session, which Spark 4.1 cannot serialize once any
    ``Observation`` has been used.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model
