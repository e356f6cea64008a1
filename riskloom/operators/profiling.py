"""Data profiling: shape, missing values, class distribution and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    stddev_samp,
    when,
)

from riskloom.functions.numbers import binary_label
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.distributions import Distribution, above_fence, below_fence
from riskloom.operators.frames import missing_as_null, snap_zeros, stack_numbers


def head_rows(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest keys. Only the key column is fully scanned."""
    key_col = col(quoted(key))
    lowest_keys = [row[0] for row in df.select(key_col).orderBy(key_col).take(num_rows)]
    return (
        missing_as_null(df.filter(key_col.isin(lowest_keys)))
        .orderBy(key_col)
        .limit(num_rows)
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``column_count``."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def column_overview(df: DataFrame) -> DataFrame:
    """Profile each column's ordinal, type and missing count in one scan, most missing first."""
    column_structs = ", ".join(
        f"struct(count({quoted(name)}) AS present, {ordinal} AS ordinal,"
        f" {literal(name)} AS column_name, {literal(dtype)} AS data_type)"
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return (
        missing_as_null(df)
        .selectExpr(
            "count(*) AS row_count", f"sort_array(array({column_structs})) AS ranked"
        )
        .selectExpr("row_count", "posexplode(ranked) AS (place, entry)")
        .selectExpr(
            "entry.column_name",
            "entry.ordinal",
            "entry.data_type",
            "row_count",
            "entry.present",
            "row_count - entry.present AS missing",
            "try_divide(100 * (row_count - entry.present), row_count) AS missing_percent",
            "place + 1 AS missing_rank",
        )
    )


def class_distribution(df: DataFrame, grade_col: str) -> DataFrame:
    """Return the row count and share per observed label; ``ungraded`` rows count as label 0."""
    return (
        df.agg(
            count("*").alias("total"),
            F.sum(binary_label(grade_col)).alias("positives"),
            count_if(isnull(quoted(grade_col))).alias("gaps"),
        )
        .selectExpr(
            "total",
            "stack(2, 0, total - positives, gaps, 1, positives, 0L) AS (label, n, ungraded)",
        )
        .filter("n > 0")
        .selectExpr("label", "n", "n / total AS share", "ungraded")
    )


def column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample stddev, min and max per column. Supports streaming input."""
    return (
        stack_numbers(df, columns, by)
        .groupBy("feature", *by)
        .agg(
            count("value").alias("n"),
            count_if(isnull("value")).alias("missing"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .transform(snap_zeros)
    )


def outliers(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each value outside its column's outlier fences, with the side and fence crossed."""
    summary_df = Distribution.of_columns(df, columns).summary()
    fences_df = summary_df.select("feature", "lower_fence", "upper_fence")
    is_low = below_fence()
    return (
        stack_numbers(df, columns, [key])
        .join(broadcast(fences_df), "feature")
        .filter(is_low | above_fence())
        .select(
            quoted(key),
            "feature",
            col("value").alias("reading"),
            when(is_low, "low").otherwise("high").alias("side"),
            when(is_low, col("lower_fence"))
            .otherwise(col("upper_fence"))
            .alias("fence"),
        )
    )
