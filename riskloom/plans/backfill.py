"""Backfill the dashboard history from archived text logs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.latency import BUCKET_COLUMNS
from riskloom.functions.times import hour_partition_key
from riskloom.operators import monitoring, service_logs
from riskloom.sources.scratch import materialize
from riskloom.sources.sinks import replace_partitions, read_affected_partitions
from riskloom.sources.tables import (
    exists,
    read_with_schema,
    read_or_empty,
    repartition_small_scan,
)


def backfill_dashboard(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Rebuild historical request rates, server errors and p95 latency from log lines.

    Upserts the time windows covered by the logs into ``history``, preserving all other windows.
    Only the affected hourly partitions are rewritten. Returns the full table.
    """
    path = f"{output_dir}/history"
    lines = repartition_small_scan(read_with_schema(spark, input_path, "service_logs"))
    windows = (
        monitoring.latency_windows(service_logs.request_events(lines).distinct())
        .transform(monitoring.with_rate_and_p95)
        .drop(*BUCKET_COLUMNS.values())
        .withColumn("hour", hour_partition_key("window_end"))
    )
    if exists(spark, path):
        windows = materialize(windows)
        existing = read_affected_partitions(windows, path, "hour", windows.schema)
        windows = windows.unionByName(
            existing.join(windows, ["window_end", "endpoint"], "left_anti")
        )
    replace_partitions(windows, path, "hour")
    return read_or_empty(spark, path, windows.schema).drop("hour")
