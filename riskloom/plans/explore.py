"""Aggregate the cleaned table into one small summary table per exploratory chart."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import charts, correlation, profiling
from riskloom.operators.distributions import STATISTICS, Distribution
from riskloom.operators.frames import (
    numeric_columns,
    snap_zeros,
    sum_columns,
    pad_features,
)
from riskloom.schema import KEY_CONTINUOUS_FEATURES, CONTINUOUS_FEATURES, TARGET
from riskloom.session import map_concurrently
from riskloom.sources.csv_files import first_rows, read_csv_with_header
from riskloom.sources.scratch import frees_scratch, materialize
from riskloom.sources.sinks import write_csv


@frees_scratch
def explore_table(spark: SparkSession, input_dir: str, report_dir: str) -> DataFrame:
    """Profile the cleaned CSV files and write each chart's data as CSV.

    Returns ``column_profile``. The input is parsed once into a columnar copy, and all quantiles,
    histograms, densities and box plots are derived from a single value-count aggregation.
    """
    source_df = read_csv_with_header(spark, input_dir)
    df = materialize(source_df)
    columns = numeric_columns(df)
    labelled = df.withColumn("label", df[TARGET])

    by_class = Distribution.of_columns(labelled, columns, by=["label"])
    pooled_counts = by_class.counts.groupBy("feature", "value").agg(
        *sum_columns(["copies"])
    )
    overall = Distribution.of_counts(
        pad_features(pooled_counts, columns, copies=0), ["feature"]
    )
    features = overall.only([name for name in columns if name != TARGET])
    target_correlations = materialize(correlation.correlation_with(df, columns, TARGET))

    reports = {
        "column_profile": lambda: _column_profile(overall, target_correlations),
        "correlation_matrix": lambda: correlation.correlation_matrix(df, columns),
        "label_correlation": lambda: correlation.rank_correlations(target_correlations),
        "histograms": lambda: charts.histograms(features),
        "densities": lambda: charts.density_curves(features),
        "densities_by_class": lambda: charts.class_density_curves(
            by_class.only(KEY_CONTINUOUS_FEATURES)
        ),
        "boxes": features.boxes,
        "boxes_by_class": by_class.only(CONTINUOUS_FEATURES).boxes,
        "pairs_by_class": lambda: charts.pair_distribution(
            labelled, KEY_CONTINUOUS_FEATURES, "label"
        ),
        "column_overview": lambda: profiling.column_overview(df),
        "class_counts": lambda: profiling.class_distribution(df, TARGET),
        "shape": lambda: profiling.table_shape(df),
        "first_rows": lambda: first_rows(source_df, 5),
    }
    report_dfs = map_concurrently(
        spark, lambda name: write_csv(reports[name](), f"{report_dir}/{name}"), reports
    )
    return dict(zip(reports, report_dfs))["column_profile"]


def _column_profile(
    distribution: Distribution, target_correlations: DataFrame
) -> DataFrame:
    return snap_zeros(
        distribution.summary()
        .join(target_correlations, "feature", "left")
        .selectExpr(
            "feature AS column_name",
            "n AS non_null",
            "missing",
            *STATISTICS,
            "r AS target_corr",
        )
    )
