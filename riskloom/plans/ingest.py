"""Ingest raw exam files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.operators.exam_lines import BLANK, EXAM, QUARANTINED, parse_lines
from riskloom.schema import RAW_COLUMNS
from riskloom.sources.csv_files import read_lines
from riskloom.sources.tables import read_or_empty


def ingest_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read raw exam files into a typed table, quarantining malformed lines.

    Writes both partitions of the ``lines`` table in one pass: ``kind=exam``, which is returned, and
    ``kind=quarantined``, which holds lines with too many fields and their source files. Blank lines
    are skipped.
    """
    kind = col("kind")
    quarantine_columns = {
        name: when(kind == QUARANTINED, col(name)) for name in ("source_file", "line")
    }
    lines = (
        parse_lines(read_lines(spark, input_dir))
        .filter(kind != BLANK)
        .withColumns(quarantine_columns)
    )
    writer = lines.write.partitionBy("kind").option("partitionOverwriteMode", "static")
    writer.parquet(f"{output_dir}/lines", mode="overwrite")
    schema = lines.select(*RAW_COLUMNS).schema
    return read_or_empty(spark, f"{output_dir}/lines/kind={EXAM}", schema)
