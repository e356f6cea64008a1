"""Live monitoring of the scoring service from its request events and logs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import monitoring, service_logs
from riskloom.operators.monitoring import REQUEST_LABELS, with_rate, with_rate_and_p95
from riskloom.schema import TABLE_SCHEMAS
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_stream,
    deduplicate_stream,
    read_stream,
)
from riskloom.streaming.stored_tables import (
    IncrementalTable,
    maintain_tables,
    build_aggregate_table,
)


def ingest_logs(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Parse incoming log lines into request events.

    Appends to and returns the ``events`` table, which the other monitoring jobs can use as input.
    Non-event lines are filtered out before deduplication, so they never enter the state store.
    """
    lines = read_stream(spark, input_path, TABLE_SCHEMAS["service_logs"], pace)
    events = deduplicate_stream(
        service_logs.request_events(lines), service_logs.LINE_KEY, pace
    )
    return append_stream(events, output_dir, "events", pace)


def count_requests(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain request counts per method, endpoint and status in ``request_counts``."""
    table = build_aggregate_table(
        "request_counts", monitoring.request_counts, REQUEST_LABELS
    )
    return maintain_tables(
        _read_event_stream(spark, input_path, pace, *REQUEST_LABELS),
        [table],
        output_dir,
        pace,
    )


def track_latencies(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each endpoint's cumulative latency histogram in ``latency_buckets``."""
    table = build_aggregate_table(
        "latency_buckets", monitoring.latency_buckets, ["endpoint"]
    )
    events = _read_event_stream(spark, input_path, pace, "endpoint", "latency_s")
    return maintain_tables(events, [table], output_dir, pace)


def track_request_rates(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain requests per second over a one-minute sliding window in ``request_rates``."""
    events = _read_event_stream(spark, input_path, pace, "ts", *REQUEST_LABELS)
    return maintain_tables(events, [_request_rates_table()], output_dir, pace)


def run_dashboard(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update the tables behind both dashboard panels: request rate and p95 latency.

    Maintains ``request_rates`` (by method, endpoint and status) and ``latencies`` (by endpoint),
    and returns ``latencies``.
    """
    latencies_table = build_aggregate_table(
        "latencies",
        monitoring.latency_windows,
        ["window_end", "endpoint"],
        finish=with_rate_and_p95,
    )
    events = _read_event_stream(
        spark, input_path, pace, "ts", *REQUEST_LABELS, "latency_s"
    )
    return maintain_tables(
        events, [latencies_table, _request_rates_table()], output_dir, pace
    )


def _request_rates_table() -> IncrementalTable:
    keys = ["window_end", *REQUEST_LABELS]
    return build_aggregate_table(
        "request_rates", monitoring.request_windows, keys, finish=with_rate
    )


def _read_event_stream(
    spark: SparkSession, path: str, pace: Pace, *columns: str
) -> DataFrame:
    """Read a deduplicated stream of request events with the given columns.

    Events are keyed by ``event_id``, or by source log line if produced by :func:`ingest_logs`.
    """
    dedup_keys = ["event_id", *service_logs.LINE_KEY]
    schema = TABLE_SCHEMAS["request_events"] + ", log_id BIGINT, line_no BIGINT"
    events = read_stream(spark, path, schema, pace).select(*dedup_keys, *columns)
    return deduplicate_stream(events, dedup_keys, pace).drop(*dedup_keys)
