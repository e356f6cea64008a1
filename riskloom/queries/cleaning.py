"""Exam ingestion and cleaning queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from riskloom.functions.sql_text import literal, quoted
from riskloom.operators import cleaning, exam_lines
from riskloom.operators.distributions import (
    QUARTILES,
    Distribution,
    approximate_quantiles,
    with_fences,
)
from riskloom.operators.frames import (
    missing_as_null,
    numeric_columns,
    snap_zeros,
    stack_numbers,
    pad_features,
)
from riskloom.plans import clean, ingest
from riskloom.schema import CONTINUOUS_FEATURES, RAW_COLUMNS, TARGET
from riskloom.sources.csv_files import write_lines
from riskloom.sources.scratch import materialize, new_scratch_path
from riskloom.sources.sinks import write_parquet
from riskloom.sources.tables import read_table, repartition_small_scan


def restore_exam_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines of all downloads as raw files and return the output directory."""
    output_dir = new_scratch_path(spark, "exam-files")
    write_lines(_read_archived_lines(spark, data_dir), output_dir)
    return output_dir


def ingest_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw exam files into a typed table, excluding blank and malformed lines."""
    input_dir = restore_exam_files(spark, data_dir)
    return ingest.ingest_files(spark, input_dir, new_scratch_path(spark, "ingested"))


def clean_exam_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, deduplicate, cap, encode and standardise the exams in the raw files."""
    input_dir = restore_exam_files(spark, data_dir)
    return clean.clean_files(spark, input_dir, new_scratch_path(spark, "cleaned"))


def clean_exam_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed exams like the raw files, but keep IDs and encode undocumented levels too."""
    exams = clean.impute_exams(read_table(spark, data_dir, "exams"))
    deduplicated = materialize(
        cleaning.drop_duplicate_rows(exams, RAW_COLUMNS, "exam_id")
    )
    return clean.encode_observed_levels(
        clean.label_and_scale(deduplicated.drop("copies"))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaning statistics for the raw lines and the result of the completeness check."""
    return clean.build_audit_report(
        clean.parse_and_count_lines(_read_archived_lines(spark, data_dir))
    )


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each raw column that parse as numbers and those coerced to null."""
    return exam_lines.coercion_report(_read_archived_lines(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``ca`` with its median and ``thal`` with its mode, flagging imputed values."""
    exams = read_table(spark, data_dir, "exams")
    return clean.impute_exams(
        exams.select(
            "exam_id", *clean.MEDIAN_IMPUTED_COLUMNS, *clean.MODE_IMPUTED_COLUMNS
        )
    )


def drop_duplicate_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate exams on all features and the target grade, keeping the lowest ``exam_id``."""
    exams = read_table(spark, data_dir, "exams")
    return cleaning.drop_duplicate_rows(exams, RAW_COLUMNS, key="exam_id")


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and IQR fences for each continuous feature."""
    summary = Distribution.of_columns(
        read_table(spark, data_dir, "exams"), CONTINUOUS_FEATURES
    ).summary()
    fences = summary.select(
        "feature", "n", "q1", "q3", "iqr", "lower_fence", "upper_fence"
    )
    return snap_zeros(fences)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and IQR fences per feature, using a sketch to avoid shuffling values."""
    values = stack_numbers(read_table(spark, data_dir, "exams"), CONTINUOUS_FEATURES)
    quartiles = approximate_quantiles(
        pad_features(values, CONTINUOUS_FEATURES), ["feature"], QUARTILES
    )
    return with_fences(quartiles).drop("max_value", "iqr")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each exam's continuous features at their IQR fences."""
    return cleaning.cap_outliers(_read_measures(spark, data_dir), CONTINUOUS_FEATURES)


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each exam's continuous features to z-scores over the whole table."""
    return snap_zeros(
        cleaning.standardize(_read_measures(spark, data_dir), CONTINUOUS_FEATURES)
    )


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write exams dummy-encoded on the observed levels and return each exam's active indicators."""
    exams = read_table(spark, data_dir, "exams")
    encoded = clean.encode_observed_levels(exams)
    input_columns = set(exams.columns)
    indicators = [name for name in encoded.columns if name not in input_columns]
    active_indicators_sql = "".join(
        f", IF({quoted(name)} = 1, {literal(name)}, NULL)" for name in indicators
    )
    return write_parquet(encoded, new_scratch_path(spark, "encoded")).select(
        "exam_id",
        lit(len(indicators)).alias("n_indicators"),
        expr(f"concat_ws(','{active_indicators_sql})").alias("ones"),
    )


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling table with the key, numeric features and binary label."""
    exams = read_table(spark, data_dir, "exams")
    features = numeric_columns(exams.drop("exam_id", "site_id", TARGET))
    return missing_as_null(
        cleaning.with_label(exams).select("exam_id", *features, "label")
    )


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "exam_lines").select("line")
    )


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams").select("exam_id", *CONTINUOUS_FEATURES)
