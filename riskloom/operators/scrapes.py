"""Dashboard rates and latencies computed from stored scrapes of the service's counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, array_distinct, col, explode, expr, isnull, lag

from riskloom.functions.latency import (
    TOTAL_COUNT_COLUMN,
    BUCKET_BOUNDS,
    BUCKET_COLUMNS,
    bucket_percentile,
)
from riskloom.functions.numbers import TOLERANCE, finite
from riskloom.functions.times import (
    TICK_SECONDS,
    WINDOW_SECONDS,
    hour_start,
    next_tick,
    seconds,
    window_ends,
)

# Metric names exported by the service.
REQUEST_COUNTER = "api_request_count_total"
LATENCY_BUCKET = "api_request_latency_seconds_bucket"

# Label columns that uniquely identify a time series within a metric.
SERIES_KEY = ("instance_id", "http_method", "endpoint", "http_status", "le")


def request_rates(samples_df: DataFrame) -> DataFrame:
    """Compute the increase and rate of each request counter per trailing window."""
    counters_df = samples_df.filter((col("metric") == REQUEST_COUNTER) & isnull("le"))
    return counter_rates(counters_df).drop("le")


def latency_p95(samples_df: DataFrame) -> DataFrame:
    """Compute request rate and p95 latency per window and endpoint across all instances."""
    buckets_df = samples_df.filter(
        (col("metric") == LATENCY_BUCKET) & col("le").isin(*BUCKET_BOUNDS)
    )
    return (
        counter_rates(buckets_df)
        .groupBy("window_end", "endpoint")
        .agg(
            *[
                expr(f"sum(IF(le = '{le}', rate, 0D)) AS {name}")
                for le, name in BUCKET_COLUMNS.items()
            ]
        )
        .filter(f"{TOTAL_COUNT_COLUMN} > 0")
        .withColumn("p95_s", bucket_percentile(95, slack=TOLERANCE))
        .selectExpr("window_end", "endpoint", f"{TOTAL_COUNT_COLUMN} AS rate", "p95_s")
    )


def counter_rates(samples_df: DataFrame) -> DataFrame:
    """Compute one metric's ``n_samples``, ``increase`` and ``rate`` per series and trailing window.

    Windows are end-inclusive and need at least two samples. A decrease is treated as a counter
    reset to zero. Series are partitioned by hour so none has to fit in one task; samples whose
    windows span an hour boundary are replicated to both partitions.
    """
    last_window_end = col("first_end") + seconds(WINDOW_SECONDS - TICK_SECONDS)
    hours = array_distinct(array(hour_start("first_end"), hour_start(last_window_end)))
    series_window = Window.partitionBy(*SERIES_KEY, "hour").orderBy("scraped_at")
    increase = "IF(reading < last_reading, reading, reading - last_reading)"
    previous_in_window = f"last_at > window_end - INTERVAL {WINDOW_SECONDS} SECONDS"
    return (
        samples_df.filter(finite("reading").isNotNull())
        .select(*SERIES_KEY, "scraped_at", "reading")
        .distinct()
        .withColumn("first_end", next_tick(col("scraped_at") - seconds(1e-6)))
        .withColumn("hour", explode(hours))
        .withColumns(
            {
                "last_at": lag("scraped_at").over(series_window),
                "last_reading": lag("reading").over(series_window),
            }
        )
        .withColumn("window_end", explode(window_ends("first_end")))
        .filter("window_end >= hour AND window_end < hour + INTERVAL 1 HOUR")
        .groupBy("window_end", *SERIES_KEY, "hour")
        .agg(
            expr("int(count(*)) AS n_samples"),
            expr(f"sum(IF({previous_in_window}, {increase}, 0D)) AS increase"),
            expr(
                "double(CAST(max(scraped_at) - min(scraped_at) AS DECIMAL(8, 6))) AS elapsed"
            ),
        )
        .filter("n_samples > 1")
        .withColumn("rate", expr("increase / elapsed"))
        .drop("hour", "elapsed")
    )
