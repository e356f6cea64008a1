"""Readers for JSON exam records from files or Python objects."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import create_small_df
from riskloom.operators.requests import parse_records


def read_record_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read features from JSON Lines files with one record or one array of records per line."""
    lines = spark.read.text(input_dir)
    return parse_records(
        lines.selectExpr("_metadata.file_path AS source_file", "value AS payload"),
        ["source_file"],
    )


def records_to_dataframe(
    spark: SparkSession, records: Mapping | Sequence[Mapping]
) -> DataFrame:
    """Parse one or a few records by the same rules as files; ``item_no`` is the input position."""
    payload = json.dumps(records, allow_nan=False)
    return parse_records(create_small_df(spark, [(payload,)], "payload STRING"), [])
