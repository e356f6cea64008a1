"""Queries that run the streaming jobs until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.exam_lines import EXAM, of_kind
from riskloom.operators.monitoring import histogram_rows
from riskloom.queries.cleaning import restore_exam_files
from riskloom.schema import RAW_COLUMNS
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import table_path
from riskloom.streaming import exams, monitoring, serving


def refresh_exam_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed exams from each file's latest download."""
    lines = _run_streaming_job(spark, exams.refresh_exam_files, data_dir, "exam_lines")
    return of_kind(lines, EXAM).select("file_id", "line_no", "fetched_at", *RAW_COLUMNS)


def exam_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, missing count, mean and standard deviation per feature and class."""
    return _run_streaming_job(spark, exams.profile_exams, data_dir, "exams")


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per scoring request, using the latest saved model."""
    return _run_streaming_job(
        spark, serving.serve_requests, data_dir, "saved_models", "predict_requests"
    )


def train_then_serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model on the raw exam files and return one response per scoring request."""
    exam_files = restore_exam_files(spark, data_dir)
    requests_path = table_path(data_dir, "predict_requests")
    responses = serving.train_then_serve(
        spark, exam_files, requests_path, new_scratch_path(spark, "service")
    )
    return responses.drop("detail")


def rejection_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected requests per calling site and reason."""
    return _run_streaming_job(
        spark, serving.count_rejections, data_dir, "predict_requests"
    )


def ingest_service_logs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request events from the service's text logs."""
    return _run_streaming_job(spark, monitoring.ingest_logs, data_dir, "service_logs")


def request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method, endpoint and status."""
    return _run_streaming_job(
        spark, monitoring.count_requests, data_dir, "request_events"
    )


def latency_histogram_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per endpoint, including its count and sum."""
    return histogram_rows(
        _run_streaming_job(
            spark, monitoring.track_latencies, data_dir, "request_events"
        )
    )


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by method, endpoint and status in one-minute sliding windows."""
    return _run_streaming_job(
        spark, monitoring.track_request_rates, data_dir, "request_events"
    )


def dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate and p95 latency per endpoint in one-minute sliding windows."""
    latencies = _run_streaming_job(
        spark, monitoring.run_dashboard, data_dir, "request_events"
    )
    return latencies.select("window_end", "endpoint", "requests", "rate", "p95_s")


def _run_streaming_job(
    spark: SparkSession, job: Callable, data_dir: str, *tables: str
) -> DataFrame:
    input_paths = [table_path(data_dir, name) for name in tables]
    return job(spark, *input_paths, new_scratch_path(spark, job.__name__))
