"""Helpers for reading file streams and running streaming queries."""

import re
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from riskloom.session import temporary_settings
from riskloom.sources.tables import resolve_hadoop_path, read_or_empty

# Deduplication state is large, so use RocksDB to keep it on disk and off the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on startup, so only one may start at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state retention settings for a file stream.

    By default the query processes all available files and stops. With an ``interval`` such as
    "15 seconds" it keeps running. Each batch is limited to ``max_files`` files if set, and
    otherwise to ``max_bytes``.

    Deduplication keys are retained indefinitely, so duplicates are dropped however late they are.
    If they always arrive within a known delay, e.g. "2 days", set ``forget_after`` to bound state.
    """

    interval: str | None = None
    max_files: int | None = None
    forget_after: str | None = None
    max_bytes: int = 64 * 2**30


AVAILABLE_NOW = Pace()


def read_stream(spark: SparkSession, path: str, schema: str, config: Pace) -> DataFrame:
    """Read a Parquet directory or single file as a stream with a fixed schema."""
    # By default Spark skips files over a week older than the newest one, which would drop late data.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if config.max_files:
        reader = reader.option("maxFilesPerTrigger", config.max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", config.max_bytes)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory unless the path is a glob pattern.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return reader.parquet(path)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], config: Pace
) -> DataFrame:
    """Deduplicate on ``keys``. State expires by processing time, so late records are not dropped."""
    if config.forget_after is None:
        return stream.dropDuplicates(list(keys))
    return (
        stream.withColumn("_arrived", current_timestamp())
        .withWatermark("_arrived", config.forget_after)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_arrived")
    )


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, config: Pace
) -> None:
    """Run a query until it terminates, resuming from the checkpoint under ``output_dir``."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        **trigger
    )
    with _query_start_lock:
        state_conf = {
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_STATE_CONF.items()
        }
        with temporary_settings(spark, state_conf):
            query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream: DataFrame, output_dir: str, table_name: str, config: Pace
) -> DataFrame:
    """Append a stream's rows to a Parquet table exactly once, and return the table."""
    spark = stream.sparkSession
    path = f"{output_dir}/{table_name}"
    run_stream(
        spark,
        stream.writeStream.format("parquet").option("path", path),
        output_dir,
        config,
    )
    return read_or_empty(spark, path, stream.schema)
