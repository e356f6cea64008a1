"""Model serving for a stream of scoring requests."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskloom.models.forest import ForestSettings
from riskloom.models.logistic import PenalisedLogistic
from riskloom.models.pipelines import fit_pipeline
from riskloom.models.store import (
    Scorer,
    load_or_restore,
    load_or_train,
    load_scorer,
    scorer_of,
)
from riskloom.models.validation import FOREST_GRID
from riskloom.operators import requests
from riskloom.operators.cleaning import with_label
from riskloom.plans.ingest import ingest_files
from riskloom.plans.selection import train_from_files
from riskloom.schema import TABLE_SCHEMAS
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    deduplicate_stream,
    read_stream,
)
from riskloom.streaming.stored_tables import maintain_tables, build_aggregate_table


def serve_requests(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
    exam_dir: str | None = None,
    grid: Sequence[ForestSettings] = FOREST_GRID,
) -> DataFrame:
    """Validate and score each incoming request with a saved model, loaded once.

    Appends one response per request, including rejections, to ``replies`` and returns that table.

    If ``exam_dir`` points to raw exam files, the service starts even if the model is missing or
    corrupt. It logs the cause, reruns model selection, saves the best model to ``model_path``, and
    writes ``reports`` under ``output_dir``.
    """
    if exam_dir is None:
        return _serve(
            spark, load_scorer(spark, model_path), input_path, output_dir, pace
        )
    retrain = partial(
        train_from_files, spark, exam_dir, model_path, f"{output_dir}/reports", grid
    )
    model, _ = load_or_restore(model_path, retrain)
    return _serve(spark, scorer_of(model), input_path, output_dir, pace)


def train_then_serve(
    spark: SparkSession,
    exam_dir: str,
    input_path: str,
    output_dir: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest raw exam files, train and save a logistic regression model, then serve requests.

    On restart, loads the saved ``model`` and resumes with the unprocessed requests.
    """

    def train() -> PipelineModel:
        exams = ingest_files(spark, exam_dir, output_dir)
        return fit_pipeline(with_label(exams), PenalisedLogistic())

    model, _ = load_or_train(f"{output_dir}/model", train)
    return _serve(spark, scorer_of(model), input_path, output_dir, pace)


def count_rejections(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain counts of accepted and rejected requests per site and reason in ``outcomes``."""

    def count_outcomes(outcomes: DataFrame) -> DataFrame:
        return outcomes.groupBy("site_id", "outcome").agg(
            count("*").alias("requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )

    validated = requests.validate_payloads(
        _read_request_stream(spark, input_path, pace)
    )
    agg_overrides = {"first_ts": "min", "last_ts": "max"}
    table = build_aggregate_table(
        "outcomes", count_outcomes, ["site_id", "outcome"], agg_overrides
    )
    return maintain_tables(
        validated.select("site_id", "outcome", "ts"), [table], output_dir, pace
    )


def _serve(
    spark: SparkSession, scorer: Scorer, input_path: str, output_dir: str, pace: Pace
) -> DataFrame:
    responses = requests.build_responses(
        _read_request_stream(spark, input_path, pace), scorer
    )
    return append_stream(responses, output_dir, "replies", pace)


def _read_request_stream(spark: SparkSession, path: str, pace: Pace) -> DataFrame:
    """Read the request stream, deduplicated by ``request_id``.

    Parsing a payload costs far more than shuffling it, so deduplication runs first: its shuffle
    distributes even a single-file batch across all cores.
    """
    raw_requests = read_stream(spark, path, TABLE_SCHEMAS["predict_requests"], pace)
    return deduplicate_stream(raw_requests, ["request_id"], pace)
