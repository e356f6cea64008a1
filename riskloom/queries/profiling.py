"""Exam profiling queries: summary statistics, correlations and chart data."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import charts, correlation, levels, profiling
from riskloom.operators.cleaning import with_label
from riskloom.operators.distributions import STATISTICS, Distribution
from riskloom.operators.frames import snap_zeros
from riskloom.plans.clean import clean_files
from riskloom.plans.explore import explore_table
from riskloom.queries.cleaning import restore_exam_files
from riskloom.schema import (
    FEATURES,
    KEY_CONTINUOUS_FEATURES,
    CONTINUOUS_FEATURES,
    RAW_COLUMNS,
    TARGET,
)
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.sinks import write_csv
from riskloom.sources.tables import read_table


def profile_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files, profile the resulting CSV, and return its column profile."""
    scratch_dir = new_scratch_path(spark, "exploration")
    cleaned = clean_files(spark, restore_exam_files(spark, data_dir), scratch_dir)
    write_csv(cleaned, f"{scratch_dir}/documented")
    return explore_table(spark, f"{scratch_dir}/documented", f"{scratch_dir}/reports")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam table's row and column counts without reading any column data."""
    return profiling.table_shape(_read_exams(spark, data_dir))


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type and percentage of missing values, most missing first."""
    return profiling.column_overview(_read_exams(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five exams ordered by ID."""
    return profiling.head_rows(_read_exams(spark, data_dir), "exam_id")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each feature and the target."""
    summary = Distribution.of_columns(
        _read_exams(spark, data_dir), RAW_COLUMNS
    ).summary()
    return summary.selectExpr("feature AS column_name", "n", *STATISTICS)


def describe_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise continuous features per source site to help identify sites with anomalous data."""
    exams = _read_exams(spark, data_dir).filter("site_id IS NOT NULL")
    summary = Distribution.of_columns(
        exams, CONTINUOUS_FEATURES, by=["site_id"]
    ).summary()
    return snap_zeros(summary.select("site_id", "feature", "n", "missing", *STATISTICS))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of exams in each class."""
    return profiling.class_distribution(_read_exams(spark, data_dir), TARGET)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the features and the label."""
    return correlation.correlation_matrix(
        _read_labelled_exams(spark, data_dir), [*FEATURES, "label"]
    )


def label_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their signed correlation with the label."""
    correlations = correlation.correlation_with(
        _read_labelled_exams(spark, data_dir), [*FEATURES, "label"], "label"
    )
    return correlation.rank_correlations(correlations)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width histogram per feature, choosing the bin count from the data."""
    return charts.histograms(
        Distribution.of_columns(_read_exams(spark, data_dir), FEATURES)
    )


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate to overlay on each feature's histogram."""
    return charts.density_curves(
        Distribution.of_columns(_read_exams(spark, data_dir), FEATURES)
    )


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key continuous feature's density per class, weighted by class proportion."""
    by_class = Distribution.of_columns(
        _read_labelled_exams(spark, data_dir), KEY_CONTINUOUS_FEATURES, by=["label"]
    )
    return charts.class_density_curves(by_class)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's quartiles, whiskers and outlier counts."""
    return Distribution.of_columns(_read_exams(spark, data_dir), FEATURES).boxes()


def box_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per continuous feature and class."""
    box_stats = Distribution.of_columns(
        _read_labelled_exams(spark, data_dir), CONTINUOUS_FEATURES, by=["label"]
    ).boxes()
    return box_stats.select("feature", *box_stats.drop("feature").columns)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers of each continuous feature with their exam IDs."""
    return profiling.outliers(
        _read_exams(spark, data_dir), "exam_id", CONTINUOUS_FEATURES
    )


def pair_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram per class for each pair of key continuous features."""
    return charts.pair_distribution(
        _read_labelled_exams(spark, data_dir), KEY_CONTINUOUS_FEATURES, "label"
    )


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count, treating missing as one distinct value."""
    exams = _read_exams(spark, data_dir)
    return levels.cardinality(exams, exams.columns).withColumnRenamed(
        "feature", "column_name"
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count cheaply; exact for low-cardinality columns."""
    exams = _read_exams(spark, data_dir)
    return levels.approximate_cardinality(exams, exams.columns).selectExpr(
        "feature AS column_name",
        "n_distinct AS approx_distinct",
        f"n_distinct <= {levels.LOW_CARDINALITY} AS low_cardinality",
    )


def _read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams")


def _read_labelled_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(_read_exams(spark, data_dir))
