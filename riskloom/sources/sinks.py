"""Table writers. The ``write_*`` functions overwrite existing output, then read it back."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.sources.tables import exists

# By default Parquet buffers 100 rows before checking the page size, too many for large text values.
_PARQUET_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table."""
    rows.write.mode("overwrite").options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Append to a Parquet table, creating it if needed, and return the full table."""
    rows.write.mode("append").options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files, each with a header. Empty strings are read back as null."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    has_string_columns = any(dtype == "string" for _, dtype in rows.dtypes)
    reader = rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=has_string_columns)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per line, including null fields."""
    rows.write.mode("overwrite").options(**_TIMESTAMP_OPTIONS).json(
        path, ignoreNullFields=False
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**_TIMESTAMP_OPTIONS)
        .json(path)
    )


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.hint("rebalance", partition).write.partitionBy(partition)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_affected_partitions(
    changes: DataFrame, path: str, partition: str, schema: StructType
) -> DataFrame:
    """Read the existing partitions affected by ``changes``, without listing any other files.

    Collects one value per affected partition to the driver, as the write commit will also do.
    """
    spark = changes.sparkSession
    affected_partitions = changes.select(partition).distinct().collect()
    partition_dirs = [f"{path}/{partition}={row[0]}" for row in affected_partitions]
    existing_dirs = [
        directory for directory in partition_dirs if exists(spark, directory)
    ]
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path).parquet(*existing_dirs)
        if existing_dirs
        else reader.parquet()
    )
