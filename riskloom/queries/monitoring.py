"""Monitoring queries over the scoring service's stored events, counter samples and logs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import monitoring, scrapes, service_logs
from riskloom.operators.monitoring import REQUEST_LABELS
from riskloom.plans.backfill import backfill_dashboard
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table, repartition_small_scan, table_path


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests per method, endpoint and status."""
    return monitoring.request_counts(
        _read_distinct_events(spark, data_dir, *REQUEST_LABELS)
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per endpoint from the stored requests."""
    events = _read_distinct_events(spark, data_dir, "endpoint", "latency_s")
    return monitoring.histogram_rows(monitoring.latency_buckets(events))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by method, endpoint and status in one-minute sliding windows."""
    events = _read_distinct_events(spark, data_dir, "ts", *REQUEST_LABELS)
    return monitoring.with_rate(monitoring.request_windows(events))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate and p95 latency per endpoint in one-minute sliding windows."""
    events = _read_distinct_events(
        spark, data_dir, "ts", "endpoint", "http_status", "latency_s"
    )
    windows = monitoring.with_rate_and_p95(monitoring.latency_windows(events))
    return windows.select("window_end", "endpoint", "requests", "rate", "p95_s")


def request_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate request events from the archived text logs."""
    lines = repartition_small_scan(read_table(spark, data_dir, "service_logs"))
    return service_logs.request_events(lines).distinct()


def counter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each instance's cumulative counters at a 15-second scrape interval."""
    events = _read_distinct_events(
        spark, data_dir, "ts", "instance_id", *REQUEST_LABELS
    )
    return monitoring.counter_snapshots(events)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and p95 latency per instance, more precisely than buckets allow."""
    events = _read_distinct_events(spark, data_dir, "ts", "instance_id", "latency_s")
    return monitoring.hourly_latency_quantiles(events)


def scraped_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rates from counter samples, handling counter resets and missed scrapes."""
    return scrapes.request_rates(read_table(spark, data_dir, "metric_samples"))


def scraped_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 latency per endpoint from histogram bucket samples across all instances."""
    return scrapes.latency_p95(read_table(spark, data_dir, "metric_samples"))


def log_dashboard_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and store request rates, server errors and latency from archived logs."""
    logs_path = table_path(data_dir, "service_logs")
    return backfill_dashboard(
        spark, logs_path, new_scratch_path(spark, "dashboard-history")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed request in the logs with the error type from its traceback."""
    return service_logs.failure_causes(
        repartition_small_scan(read_table(spark, data_dir, "service_logs"))
    )


def logged_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the positive count and confidence of logged predictions per hour and instance."""
    return service_logs.prediction_mix(read_table(spark, data_dir, "service_logs"))


def _read_distinct_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated events. Redeliveries are exact duplicates, so ``distinct`` is enough."""
    return (
        read_table(spark, data_dir, "request_events")
        .select("event_id", *columns)
        .distinct()
    )
