"""Clean raw exam files: impute, deduplicate, cap outliers, encode and standardise.

Step order matters: imputation statistics include duplicate rows, deduplication uses the raw target
grade rather than the binary label, and scaling is applied after capping.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.functions.numbers import binary_label
from riskloom.operators import cleaning
from riskloom.operators.exam_lines import BLANK, EXAM, QUARANTINED, of_kind, parse_lines
from riskloom.operators.frames import sum_columns
from riskloom.operators.levels import sorted_levels
from riskloom.schema import (
    DOCUMENTED_LEVELS,
    FEATURES,
    CONTINUOUS_FEATURES,
    RAW_COLUMNS,
    TARGET,
)
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import read_lines
from riskloom.sources.scratch import materialize
from riskloom.sources.sinks import write_csv, write_json

# Columns that often have missing values, grouped by imputation strategy.
MEDIAN_IMPUTED_COLUMNS = ("ca",)
MODE_IMPUTED_COLUMNS = ("thal",)


def clean_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Clean raw exam files for exploratory analysis.

    Writes ``cleaned``, a CSV with a header, dummy-encoded on the observed levels (dropping each
    column's lowest), and ``audit``, a JSON record of the shape before and after, duplicates removed
    and remaining nulls. Returns the same rows encoded on the documented levels, so the returned
    schema does not depend on the input data.
    """
    line_counts = materialize(parse_and_count_lines(read_lines(spark, input_dir)))
    exams = label_and_scale(of_kind(line_counts, EXAM).select(*RAW_COLUMNS))
    cleaned = encode_observed_levels(exams)
    column_counts = {
        "columns_before": len(RAW_COLUMNS),
        "columns_after": len(cleaned.columns),
    }
    report = build_audit_report(line_counts).withColumns(
        {name: lit(count) for name, count in column_counts.items()}
    )
    run_concurrently(
        spark,
        lambda: write_json(report, f"{output_dir}/audit"),
        lambda: write_csv(cleaned, f"{output_dir}/cleaned"),
    )
    return cleaning.dummy_encode(exams, DOCUMENTED_LEVELS)


def impute_exams(exams: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Impute the frequently missing columns, flagging imputed values in ``<column>_filled``."""
    fill_values = cleaning.compute_fill_values(
        exams, MEDIAN_IMPUTED_COLUMNS, MODE_IMPUTED_COLUMNS, weight_col
    )
    return cleaning.fill_missing(
        exams, fill_values, flag=(*MEDIAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS)
    )


def parse_and_count_lines(lines: DataFrame) -> DataFrame:
    """Parse, impute and deduplicate lines, counting source lines and imputed values per row.

    The text is parsed only once: fill values are computed from the parsed line counts.
    """
    flag_columns = [
        f"{name}_filled" for name in (*MEDIAN_IMPUTED_COLUMNS, *MODE_IMPUTED_COLUMNS)
    ]
    grouped = parse_lines(lines.select("line")).groupBy("kind", *RAW_COLUMNS)
    return (
        impute_exams(materialize(grouped.agg(F.count("*").alias("lines"))), "lines")
        .groupBy("kind", *RAW_COLUMNS)
        .agg(
            *sum_columns(["lines"]),
            *[F.expr(f"sum(int({flag}) * lines) AS {flag}") for flag in flag_columns],
        )
    )


def label_and_scale(exams: DataFrame) -> DataFrame:
    """Binarise the target, cap outliers and standardise. Expects imputed, deduplicated exams."""
    return (
        exams.withColumn(TARGET, binary_label(TARGET))
        .transform(cleaning.cap_outliers, CONTINUOUS_FEATURES)
        .transform(cleaning.standardize, CONTINUOUS_FEATURES)
    )


def encode_observed_levels(exams: DataFrame) -> DataFrame:
    """Dummy-encode the multi-level categorical columns using the levels observed in ``exams``."""
    return cleaning.dummy_encode(exams, sorted_levels(exams, list(DOCUMENTED_LEVELS)))


def build_audit_report(line_counts: DataFrame) -> DataFrame:
    """Build a one-row audit of all lines; it passes if exams remain with no null unencoded features."""

    def sum_for_kind_sql(expr: str, kind: str) -> str:
        return f"coalesce(sum({expr}) FILTER (WHERE kind = '{kind}'), 0)"

    null_count_sql = " + ".join(
        f"int({name} IS NULL)" for name in FEATURES if name not in DOCUMENTED_LEVELS
    )
    return line_counts.selectExpr(
        "coalesce(sum(lines), 0) AS lines_read",
        f"{sum_for_kind_sql('lines', BLANK)} AS lines_blank",
        f"{sum_for_kind_sql('lines', QUARANTINED)} AS lines_quarantined",
        f"{sum_for_kind_sql('lines', EXAM)} AS rows_before",
        f"{sum_for_kind_sql('ca_filled', EXAM)} AS ca_filled",
        f"{sum_for_kind_sql('thal_filled', EXAM)} AS thal_filled",
        f"{sum_for_kind_sql('lines - 1', EXAM)} AS duplicates_removed",
        f"{sum_for_kind_sql('1', EXAM)} AS rows_after",
        f"{sum_for_kind_sql(null_count_sql, EXAM)} AS nulls_left",
    ).withColumn("passed", F.expr("rows_after > 0 AND nulls_left = 0"))
