"""Streaming jobs that incrementally update the exam table and its profile."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from riskloom.operators.cleaning import with_label
from riskloom.operators.exam_lines import QUARANTINED, parse_lines
from riskloom.operators.profiling import column_moments
from riskloom.schema import FEATURES, TABLE_SCHEMAS
from riskloom.sources.sinks import write_parquet
from riskloom.sources.tables import read_or_empty
from riskloom.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream
from riskloom.streaming.stored_tables import IncrementalTable, maintain_tables

# Consecutive file IDs share a partition, so directories stay few and new files don't rewrite old ones.
FILES_PER_PARTITION = 32

# Partition keys wrap around, bounding the partitions a batch touches even when IDs are sparse.
PARTITIONS = 4096


def refresh_exam_files(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the parsed lines of each file's latest download into ``lines`` and return that table.

    ``kind`` marks each line as an exam, quarantined (raw text retained) or blank. Blank lines are
    stored because an all-blank download must still supersede earlier downloads.
    """

    def parse_batch(batch_df: DataFrame) -> DataFrame:
        quarantined_text = when(col("kind") == QUARANTINED, col("line"))
        return parse_lines(_get_latest_downloads(batch_df)).withColumn(
            "line", quarantined_text
        )

    partition_key = expr(f"pmod(file_id DIV {FILES_PER_PARTITION}, {PARTITIONS})")
    table = IncrementalTable("lines", parse_batch, partition_key, _get_latest_downloads)
    lines = read_stream(spark, input_path, TABLE_SCHEMAS["exam_lines"], pace)
    return maintain_tables(lines, [table], output_dir, pace)


def profile_exams(
    spark: SparkSession, input_path: str, output_dir: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain counts, mean, standard deviation, min and max per feature and class in ``profile``.

    The state is only one row per feature and class, so every batch overwrites the table.
    """
    path = f"{output_dir}/profile"
    exams = with_label(read_stream(spark, input_path, TABLE_SCHEMAS["exams"], pace))
    profile = column_moments(exams, FEATURES, by=["label"])

    def write_profile(batch_df: DataFrame, _batch_id: int) -> None:
        write_parquet(batch_df, path)

    writer = profile.writeStream.outputMode("complete").foreachBatch(write_profile)
    run_stream(spark, writer, output_dir, pace)
    return read_or_empty(spark, path, profile.schema)


def _get_latest_downloads(lines: DataFrame) -> DataFrame:
    """Return each file's latest download, deduplicated. Unlike a window, a join can split large files."""
    latest_downloads = lines.groupBy("file_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return lines.join(
        latest_downloads, ["file_id", "fetched_at"], "left_semi"
    ).distinct()
