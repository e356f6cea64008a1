"""Cardinality, distinct levels, modes and one-hot encoding for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from riskloom.operators.distributions import count_values
from riskloom.operators.frames import stack_by_type, union_all, pad_features
from riskloom.operators.joins import salted_lookup_join
from riskloom.operators.ordering import Ordering
from riskloom.sources.scratch import materialize

# A numeric column with at most this many distinct values is treated as categorical.
LOW_CARDINALITY = 10

# 2^15 registers give the HyperLogLog sketch a standard error near 0.5%.
_SKETCH_BITS = 15


def cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact ``(feature, n_distinct, has_missing)``; all missing values count as one."""
    distinct_df = union_all(
        stacked_df.distinct().selectExpr(
            "feature", "1L AS n_distinct", "value IS NULL AS has_missing"
        )
        for stacked_df in stack_by_type(df, columns)
    )
    return (
        pad_features(distinct_df, columns, n_distinct=0, has_missing=False)
        .groupBy("feature")
        .agg(
            F.sum("n_distinct").alias("n_distinct"),
            F.max("has_missing").alias("has_missing"),
        )
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], exact_threshold: int = LOW_CARDINALITY
) -> DataFrame:
    """Estimate ``(feature, n_distinct)``, with exact counts for low-cardinality columns.

    A HyperLogLog sketch screens all columns without shuffling values. It cannot overestimate a
    small count by much, so only columns with low estimates are counted exactly, in a small shuffle.
    """
    hashes_df = union_all(
        stacked_df.select("feature", xxhash64("value").alias("hash"))
        for stacked_df in stack_by_type(df, columns)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("hash", _SKETCH_BITS))
    estimates_df = hashes_df.groupBy("feature").agg(estimate.alias("n_distinct"))
    approx_df = materialize(
        estimates_df.filter(col("n_distinct") > 2 * exact_threshold)
    )
    approx_columns = {row.feature for row in approx_df.collect()}
    exact_columns = [name for name in columns if name not in approx_columns]
    return (
        approx_df.unionByName(cardinality(df, exact_columns).drop("has_missing"))
        if exact_columns
        else approx_df
    )


def most_frequent_values(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> dict:
    """Return each column's mode (the smallest on ties), omitting columns with no values."""
    return {
        row.feature: row.commonest
        for stacked_df in stack_by_type(df, columns, [weight_col] if weight_col else [])
        for row in _summarize_levels(
            count_values(stacked_df.dropna(), ["feature"], weight_col)
        ).collect()
    }


def sorted_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return each column's distinct non-missing values in ascending order."""
    levels = {name: [] for name in columns}
    for stacked_df in stack_by_type(df, columns):
        for row in stacked_df.dropna().distinct().collect():
            levels[row.feature].append(row.value)
    return {name: sorted(values) for name, values in levels.items()}


def one_hot_indices(
    train_df: DataFrame, df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """One-hot encode via joins, at any cardinality, to ``(key, feature, n_levels, hot_level)``.

    ``hot_level`` is the 1-based index of the record's value in the sorted training levels.
    Missing values are imputed with the mode, and unseen values map to 0.
    """
    return union_all(
        _one_hot_indices_for_type(stacked_train_df, stacked_df, key)
        for stacked_train_df, stacked_df in zip(
            stack_by_type(train_df, columns),
            stack_by_type(df, columns, [key]),
            strict=True,
        )
    )


def _one_hot_indices_for_type(
    stacked_train_df: DataFrame, stacked_df: DataFrame, key: str
) -> DataFrame:
    counts_df = materialize(count_values(stacked_train_df.dropna(), ["feature"]))
    ordering = Ordering.plan(counts_df, ["feature"], ["value"])
    indices_df = ordering.running_totals(
        counts_df.withColumn("level", lit(1)), ["level"]
    )
    indices_df = materialize(indices_df.select("feature", "value", "level_upto"))
    stacked_df = stacked_df.join(broadcast(_summarize_levels(counts_df)), "feature")
    imputed_df = stacked_df.withColumn("value", coalesce("value", "commonest"))
    return salted_lookup_join(imputed_df, indices_df, ["feature", "value"], key).select(
        key, "feature", "n_levels", expr("int(coalesce(level_upto, 0)) AS hot_level")
    )


def _summarize_levels(counts_df: DataFrame) -> DataFrame:
    """Return the number of levels and the mode for each feature."""
    return counts_df.groupBy("feature").agg(
        expr("int(count(*)) AS n_levels"),
        expr("min(struct(-copies, value)).value AS commonest"),
    )
