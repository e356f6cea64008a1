"""Batch scoring of exams, and bulk validation of stored requests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.models.store import load_scorer
from riskloom.operators import requests
from riskloom.schema import FEATURES
from riskloom.sources.json_files import records_to_dataframe
from riskloom.sources.scratch import materialize
from riskloom.sources.sinks import write_parquet
from riskloom.sources.tables import read_with_schema, repartition_small_scan


def score_exams(
    spark: SparkSession, model_path: str, input_path: str, output_dir: str
) -> DataFrame:
    """Score unlabelled exams with a saved model, and write and return the ``predictions``."""
    scorer = load_scorer(spark, model_path)
    records = read_with_schema(spark, input_path, "new_exams").select(
        "record_id", *FEATURES
    )
    return write_parquet(scorer(records).drop(*FEATURES), f"{output_dir}/predictions")


def predict_records(
    spark: SparkSession, model_path: str, records: Mapping | Sequence[Mapping]
) -> list[int]:
    """Return predicted classes for a single record or a small batch, for ad hoc model checks."""
    scored = load_scorer(spark, model_path)(records_to_dataframe(spark, records))
    return [row.prediction for row in scored.orderBy("item_no").collect()]


def validate_stored_requests(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Validate stored requests for scoring and split them into accepted and rejected tables.

    Writes ``accepted``, a typed feature table, and ``rejected``, with payload and reason. Returns
    each request's outcome. Payloads are parsed before redeliveries are deduplicated, so only
    rejected payloads are shuffled as raw text.
    """
    is_rejected = col("outcome") != requests.ACCEPTED
    validated = materialize(
        requests.validate_payloads(
            repartition_small_scan(
                read_with_schema(spark, input_path, "predict_requests")
            )
        )
        .withColumn("payload", when(is_rejected, col("payload")))
        .distinct()
    )
    write_parquet(
        requests.accepted(validated).drop("payload"), f"{output_dir}/accepted"
    )
    write_parquet(
        validated.filter(is_rejected).drop(*FEATURES), f"{output_dir}/rejected"
    )
    return validated.select("request_id", "outcome", "field")
