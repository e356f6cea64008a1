"""Queries that score exams and stored requests with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from riskloom.models.saved import SavedModel, score_with_every_model
from riskloom.operators import requests
from riskloom.operators.cleaning import with_label
from riskloom.operators.metrics import CONFUSION_CELLS, evaluate, mark_best
from riskloom.plans import predict
from riskloom.schema import FEATURES
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table, repartition_small_scan, table_path


def score_new_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest model's prediction for every unlabelled exam."""
    models_path = table_path(data_dir, "saved_models")
    exams_path = table_path(data_dir, "new_exams")
    return predict.score_exams(
        spark, models_path, exams_path, new_scratch_path(spark, "predictions")
    )


def unseen_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories in new exams that are unseen by the latest model and encoded as zeros."""
    model = SavedModel.newest(read_table(spark, data_dir, "saved_models"))
    return model.unseen_levels(read_table(spark, data_dir, "new_exams"))


def saved_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on all labelled exams and flag the best by ROC AUC."""
    exams = read_table(spark, data_dir, "exams")
    models = read_table(spark, data_dir, "saved_models")
    scored = score_with_every_model(with_label(repartition_small_scan(exams)), models)
    return mark_best(
        evaluate(scored, ["model_id"]).drop(*CONFUSION_CELLS), "roc_auc", "model_id"
    )


def json_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored JSON payloads into a typed feature table, matching fields by name."""
    return requests.parse_records(
        _read_requests(spark, data_dir), ["request_id"]
    ).distinct()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected requests separately, and return each validation result."""
    requests_path = table_path(data_dir, "predict_requests")
    return predict.validate_stored_requests(
        spark, requests_path, new_scratch_path(spark, "validated")
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build responses to all stored requests in one batch to clear a backlog without streaming."""
    model = SavedModel.newest(read_table(spark, data_dir, "saved_models"))
    return requests.build_responses(
        _read_requests(spark, data_dir), model.score
    ).distinct()


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay valid requests against each saved model and compare with the latest model."""
    models = read_table(spark, data_dir, "saved_models")
    valid_requests = requests.accepted(
        requests.validate_payloads(_read_requests(spark, data_dir))
    )
    baseline = SavedModel.newest(models).score(
        valid_requests.select("request_id", *FEATURES).distinct()
    )
    model_stats = (
        score_with_every_model(
            baseline.selectExpr(*FEATURES, "prediction AS served"), models
        )
        .groupBy("model_id")
        .agg(
            count("*").alias("requests"),
            F.sum("prediction").alias("positives"),
            expr("count_if(prediction != served) AS changed"),
            avg("confidence").alias("mean_confidence"),
        )
    )
    all_model_stats = models.select("model_id").join(model_stats, "model_id", "left")
    return all_model_stats.fillna(0, ["requests", "positives", "changed"])


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "predict_requests").select("request_id", "payload")
    )
