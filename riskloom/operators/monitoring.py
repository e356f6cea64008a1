"""Request counts, rates and latencies computed from deduplicated request events.

All aggregates are additive, with rates and percentiles derived from the sums afterwards. The
streaming jobs rely on this: they run these operators on each micro-batch and sum the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from riskloom.functions.latency import (
    TOTAL_COUNT_COLUMN,
    BUCKET_COLUMNS,
    bucket_counts,
    bucket_percentile,
)
from riskloom.functions.numbers import finite
from riskloom.functions.times import WINDOW_SECONDS, hour_start, next_tick, window_ends
from riskloom.operators.distributions import approximate_quantiles
from riskloom.operators.frames import sum_columns

REQUEST_LABELS = ("http_method", "endpoint", "http_status")


def request_counts(events: DataFrame) -> DataFrame:
    """Count ``requests`` per method, endpoint and status."""
    return events.groupBy(*REQUEST_LABELS).agg(_request_count())


def latency_buckets(events: DataFrame) -> DataFrame:
    """Aggregate finite latencies into cumulative buckets and ``total_seconds`` per endpoint."""
    return (
        events.filter(finite("latency_s").isNotNull())
        .groupBy("endpoint")
        .agg(*bucket_counts("latency_s"), F.sum("latency_s").alias("total_seconds"))
    )


def histogram_rows(buckets_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`latency_buckets` to one row per endpoint and bucket bound."""
    stack_args = ", ".join(
        f"'{bound}', {bucket}" for bound, bucket in BUCKET_COLUMNS.items()
    )
    return buckets_df.selectExpr(
        "endpoint",
        f"stack({len(BUCKET_COLUMNS)}, {stack_args}) AS (le, bucket_count)",
        f"{TOTAL_COUNT_COLUMN} AS total_count",
        "total_seconds",
    )


def request_windows(events: DataFrame) -> DataFrame:
    """Count ``requests`` per trailing window, method, endpoint and status."""
    return _aggregate_trailing_windows(events, REQUEST_LABELS, [_request_count()])


def latency_windows(events: DataFrame) -> DataFrame:
    """Compute ``requests``, ``server_errors`` and latency buckets per trailing window and endpoint."""
    error_count = expr("count_if(http_status >= 500) AS server_errors")
    return _aggregate_trailing_windows(
        events.withColumn("latency_s", finite("latency_s")),
        ["endpoint"],
        [_request_count(), error_count, *bucket_counts("latency_s")],
    )


def with_rate(windows: DataFrame) -> DataFrame:
    """Add ``rate``, the window's requests per second."""
    return windows.withColumn("rate", expr(f"requests / {WINDOW_SECONDS}"))


def with_rate_and_p95(windows: DataFrame) -> DataFrame:
    """Add ``rate`` and ``p95_s`` to the output of :func:`latency_windows`."""
    return with_rate(windows).withColumn("p95_s", bucket_percentile(95))


def counter_snapshots(events: DataFrame) -> DataFrame:
    """Return each instance's cumulative request counters at every tick where they changed.

    The running sum is over ticks rather than events, so a high-traffic counter has no more rows
    than any other counter that is active all day.
    """
    counter_keys = ["instance_id", *REQUEST_LABELS]
    running_window = (
        Window.partitionBy(*counter_keys)
        .orderBy("tick")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.filter("instance_id IS NOT NULL")
        .withColumn("tick", next_tick("ts"))
        .groupBy(*counter_keys, "tick")
        .agg(count("*").alias("new_requests"))
        .withColumn("total_requests", F.sum("new_requests").over(running_window))
    )


def hourly_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate each instance's hourly median and 95th percentile from raw latencies."""
    latencies_df = events.select(
        "instance_id",
        hour_start("ts").alias("hour_start"),
        finite("latency_s").alias("value"),
    ).dropna()
    probabilities = {"p50_s": 0.5, "p95_s": 0.95}
    quantiles_df = approximate_quantiles(
        latencies_df, ["instance_id", "hour_start"], probabilities
    )
    return quantiles_df.withColumnRenamed("max_value", "max_s")


def _request_count() -> Column:
    return expr("count(*) AS requests")


def _aggregate_trailing_windows(
    events: DataFrame, group_keys: Sequence[str], count_exprs: list[Column]
) -> DataFrame:
    """Pre-aggregate per tick so only the counts are exploded into overlapping windows."""
    per_tick_df = (
        events.withColumn("tick", next_tick("ts"))
        .groupBy("tick", *group_keys)
        .agg(*count_exprs)
    )
    return (
        per_tick_df.withColumn("window_end", explode(window_ends("tick")))
        .groupBy("window_end", *group_keys)
        .agg(*sum_columns(per_tick_df.columns[-len(count_exprs) :]))
    )
