"""Parquet tables updated incrementally from a stream, with each batch applied exactly once.

Aggregates are stored in the table rather than the state store. A late record always updates its
partition, regardless of the delay, and unaffected partitions are neither read nor rewritten.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from riskloom.functions.times import hour_partition_key
from riskloom.session import map_concurrently, temporary_settings
from riskloom.sources.sinks import replace_partitions, read_affected_partitions
from riskloom.sources.tables import exists, list_directory, read_or_empty
from riskloom.streaming.runner import Pace, run_stream

Transform = Callable[[DataFrame], DataFrame]

_PARTITION_COLUMN = "part"
_BATCHES_PER_COMPACTION = 16


@dataclass(frozen=True)
class IncrementalTable:
    """A partitioned table built incrementally from a stream's micro-batches.

    ``changes`` transforms a batch into table rows. ``combine`` merges them with the existing rows
    in the same ``partition``, and ``finish`` adds derived columns.
    """

    name: str
    changes: Transform
    partition: Column
    combine: Transform
    finish: Transform = lambda rows: rows

    def apply(self, batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Merge one batch into the table. Replaying the latest batch is idempotent.

        Updated partitions are fully written to a staging directory before any are overwritten.
        If the job stops in between, Spark replays the batch, which reuses the staged data.
        """
        path = f"{output_dir}/{self.name}"
        changes = self.changes(batch_df).withColumn(_PARTITION_COLUMN, self.partition)
        rows = self.finish(changes)
        if batch_id > 0:
            spark = batch_df.sparkSession
            staging_dir = f"{path}.staged"
            commit_markers = (
                f"{staging_dir}/batch={batch_id}",
                f"{staging_dir}/_SUCCESS",
            )
            if all(exists(spark, marker) for marker in commit_markers):
                # The batch must still be consumed for Spark to commit the streaming state.
                batch_df.count()
            else:
                self._stage(changes, path, staging_dir, batch_id)
            rows = (
                spark.read.schema(rows.schema)
                .parquet(staging_dir)
                .select(*rows.columns)
            )
        replace_partitions(rows, path, _PARTITION_COLUMN)

    def read(self, stream: DataFrame, output_dir: str) -> DataFrame:
        """Read the table. The schema is derived from ``stream``, so the table may be empty."""
        schema = self.finish(self.changes(stream)).schema
        table_df = read_or_empty(
            stream.sparkSession, f"{output_dir}/{self.name}", schema
        )
        return table_df.drop(_PARTITION_COLUMN)

    def _stage(
        self, changes: DataFrame, path: str, staging_dir: str, batch_id: int
    ) -> None:
        with _cached(changes):
            existing = read_affected_partitions(
                changes, path, _PARTITION_COLUMN, changes.schema
            )
            merged = self.finish(
                self.combine(existing.unionByName(changes).drop(_PARTITION_COLUMN))
            )
            _write_batch(
                merged.withColumn(_PARTITION_COLUMN, self.partition),
                batch_id,
                staging_dir,
            )


@dataclass(frozen=True)
class RunningTotals:
    """Running totals for keys that any batch may update, so partitioning would not avoid rewrites.

    Each batch writes a delta or, periodically, a compacted snapshot. Reads merge the latest
    snapshot with later deltas. Batches rotate through a ring buffer of directories spanning two
    compaction intervals, which bounds the file count without overwriting data still in use.
    """

    name: str
    changes: Transform
    combine: Transform
    finish: Transform

    def apply(self, batch_df: DataFrame, batch_id: int, output_dir: str) -> None:
        """Write one batch. Replaying the latest batch is idempotent."""
        rows = self.changes(batch_df)
        if batch_id > 0 and batch_id % _BATCHES_PER_COMPACTION == 0:
            rows = self.combine(
                self._stored(rows, output_dir, batch_id).unionByName(rows)
            )
        slot = batch_id % (2 * _BATCHES_PER_COMPACTION)
        _write_batch(rows, batch_id, f"{output_dir}/{self.name}/turn={slot}")

    def read(self, stream: DataFrame, output_dir: str) -> DataFrame:
        """Read the totals. The schema is derived from ``stream``, so the table may be empty."""
        return self.finish(
            self.combine(self._stored(self.changes(stream), output_dir, math.inf))
        )

    def _stored(self, like: DataFrame, output_dir: str, before_id: float) -> DataFrame:
        spark = like.sparkSession
        path = f"{output_dir}/{self.name}"
        batch_dirs = {}
        for slot in list_directory(spark, path):
            entries = list_directory(spark, f"{path}/{slot}")
            for entry in entries if "_SUCCESS" in entries else ():
                if (
                    entry.startswith("batch=")
                    and (batch_id := int(entry.partition("=")[2])) < before_id
                ):
                    batch_dirs[batch_id] = f"{path}/{slot}/{entry}"
        latest_id = max(batch_dirs, default=0)
        snapshot_id = latest_id - latest_id % _BATCHES_PER_COMPACTION
        active_dirs = [
            batch_dir
            for batch_id, batch_dir in batch_dirs.items()
            if batch_id >= snapshot_id
        ]
        return spark.read.schema(like.schema).parquet(*active_dirs)


def build_aggregate_table(
    name: str,
    aggregate: Transform,
    keys: Sequence[str],
    agg_overrides: Mapping[str, str] | None = None,
    finish: Transform = lambda rows: rows,
) -> IncrementalTable | RunningTotals:
    """Build a table that accumulates the results of ``aggregate`` across all batches.

    Non-key columns are summed unless ``agg_overrides`` maps them to another SQL aggregate
    function. Windowed aggregates are partitioned by hour.
    """

    def merge_aggregates(rows: DataFrame) -> DataFrame:
        agg_funcs = {column: "sum" for column in rows.columns if column not in keys} | (
            agg_overrides or {}
        )
        agg_exprs = [
            expr(f"{func}({column}) AS {column}") for column, func in agg_funcs.items()
        ]
        return rows.groupBy(*keys).agg(*agg_exprs)

    if "window_end" in keys:
        return IncrementalTable(
            name, aggregate, hour_partition_key("window_end"), merge_aggregates, finish
        )
    return RunningTotals(name, aggregate, merge_aggregates, finish)


def maintain_tables(
    stream: DataFrame,
    tables: Sequence[IncrementalTable | RunningTotals],
    output_dir: str,
    config: Pace,
) -> DataFrame:
    """Update all tables in a single pass over the stream, and return the first table."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Stateful streams disable adaptive query execution, but the merge is a regular batch job.
        aqe_enabled = temporary_settings(spark, {"spark.sql.adaptive.enabled": "true"})
        with aqe_enabled, _cached(batch_df) if len(tables) > 1 else nullcontext():
            map_concurrently(
                spark, lambda table: table.apply(batch_df, batch_id, output_dir), tables
            )

    run_stream(
        stream.sparkSession,
        stream.writeStream.foreachBatch(apply_batch),
        output_dir,
        config,
    )
    return tables[0].read(stream, output_dir)


def _write_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Overwrite ``folder`` with a ``batch=N`` partition, adding a ``_SUCCESS`` marker on commit."""
    (
        rows.withColumn("batch", lit(batch_id))
        .write.partitionBy("batch")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(folder, mode="overwrite")
    )


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
