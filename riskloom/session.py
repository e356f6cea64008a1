"""Spark session setup, library configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.riskloom.rowsPerTask"
CONCURRENT_JOBS = "spark.riskloom.concurrentJobs"
FOREST_ROWS = "spark.riskloom.forestRows"
SEARCH_ROWS = "spark.riskloom.searchRows"


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session; settings not specified here come from ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def concurrent_jobs(spark: SparkSession) -> int:
    """Return the number of independent jobs to submit concurrently."""
    return int(spark.conf.get(CONCURRENT_JOBS, "6"))


def max_forest_rows(spark: SparkSession) -> int:
    """Return the maximum number of labelled rows used to fit a tree of unlimited depth."""
    return int(spark.conf.get(FOREST_ROWS, "30000"))


def max_search_rows(spark: SparkSession) -> int:
    """Return the maximum number of labelled rows used to fit a grid search candidate."""
    return int(spark.conf.get(SEARCH_ROWS, "10000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict) -> Iterator[None]:
    """Override session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently(
    spark: SparkSession,
    action: Callable,
    items: Iterable,
    max_workers: int | None = None,
) -> list:
    """Run a Spark action per item concurrently, so short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers or concurrent_jobs(spark)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
