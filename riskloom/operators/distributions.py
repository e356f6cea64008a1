"""Exact quantiles, moments and box plots from value counts.

Spark's built-in exact ``percentile`` keeps all distinct values of a group in one buffer. Counting
the values first and ranking the counts within value ranges needs one scan and bounded memory,
regardless of column cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct, when

from riskloom.functions.numbers import TOLERANCE
from riskloom.operators.frames import stack_numbers, pad_features
from riskloom.operators.ordering import Ordering
from riskloom.sources.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")

# Outliers lie more than this many interquartile ranges below Q1 or above Q3.
IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class Distribution:
    """Value counts per group as ``(*groups, value, copies)``; missing values appear as null."""

    counts: DataFrame
    groups: Sequence[str]
    ordering: Ordering

    @classmethod
    def of_columns(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        weight: str | None = None,
    ) -> "Distribution":
        """Count the values of numeric columns in one scan, grouped by ``by`` and ``feature``."""
        group_cols = [*by, "feature"]
        passthrough_cols = [*by, weight] if weight else by
        counts = count_values(
            stack_numbers(df, columns, passthrough_cols), group_cols, weight
        )
        if not by:
            counts = pad_features(counts, columns, copies=0)
        return cls.of_counts(counts, group_cols)

    @classmethod
    def of_values(cls, df: DataFrame, group_cols: Sequence[str]) -> "Distribution":
        """Build a distribution from a ``value`` column of finite numbers and nulls."""
        return cls.of_counts(count_values(df, group_cols), group_cols)

    @classmethod
    def of_counts(cls, counts: DataFrame, group_cols: Sequence[str]) -> "Distribution":
        """Materialize existing value counts so that all statistics share one source scan."""
        counts = materialize(counts)
        return cls(counts, group_cols, Ordering.plan(counts, group_cols, ["value"]))

    def only(self, features: Sequence[str]) -> "Distribution":
        """Filter a distribution of columns to the given features."""
        return replace(self, counts=self.counts.filter(col("feature").isin(*features)))

    def summary(self) -> DataFrame:
        """Return one row per group with counts, moments, min, max, quartiles, fences and mode.

        ``std`` is the sample standard deviation and ``squares`` the sum of squared deviations from
        the mean. Quartiles interpolate linearly, and ties for ``mode`` go to the smallest value.
        """
        weighted = self.counts.selectExpr(
            "*", "IF(value IS NULL, 0, copies) AS present", "value * copies AS mass"
        )
        is_constant_sql = "min(value) = max(value)"
        deviation_sql = "value - try_divide(mass_total, present_total)"
        return (
            self.ordering.running_totals(weighted, ["present", "mass"])
            .groupBy(*self.groups)
            .agg(
                expr("sum(present) AS n"),
                expr("sum(copies - present) AS missing"),
                expr("count(value) AS n_distinct"),
                expr(
                    f"IF({is_constant_sql}, min(value), try_divide(sum(mass), sum(present))) AS mean"
                ),
                expr(
                    f"IF({is_constant_sql}, 0D, sum(copies * pow({deviation_sql}, 2))) AS squares"
                ),
                expr("min(value) AS min_value"),
                expr("max(value) AS max_value"),
                expr("min(struct(-present, value)).value AS mode"),
                *[
                    _quantile(probability).alias(name)
                    for name, probability in QUARTILES.items()
                ],
            )
            .withColumn("std", expr("sqrt(try_divide(squares, n - 1))"))
            .transform(with_fences)
        )

    def boxes(self) -> DataFrame:
        """Compute box plot statistics for each group that has values.

        Whiskers end at the most extreme values within the fences. The fences are materialized
        first so that Spark knows their size and can broadcast them when there are few groups,
        instead of shuffling all values of a group to one task.
        """
        join_key = struct(*self.groups).alias("_group")
        box_cols = ["n", *QUARTILES]
        fences = self.summary().select(
            join_key, *self.groups, *box_cols, "lower_fence", "upper_fence"
        )
        is_low_outlier = below_fence()
        is_high_outlier = above_fence()
        inlier_value = when(~is_low_outlier & ~is_high_outlier, col("value"))
        return (
            self.counts.filter("value IS NOT NULL")
            .select(join_key, "value", "copies")
            .join(materialize(fences), "_group")
            .groupBy(*self.groups, *box_cols)
            .agg(
                F.min(inlier_value).alias("whisker_low"),
                F.max(inlier_value).alias("whisker_high"),
                F.sum(is_low_outlier.cast("int") * col("copies")).alias("outliers_low"),
                F.sum(is_high_outlier.cast("int") * col("copies")).alias(
                    "outliers_high"
                ),
            )
        )


def count_values(
    df: DataFrame, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return ``(*group_cols, value, copies)``; hot keys are pre-aggregated before the shuffle.

    Rows are weighted by the ``weight`` column if given, and otherwise count once.
    """
    count_expr = F.sum(weight) if weight else count("*")
    return df.groupBy(*group_cols, "value").agg(count_expr.alias("copies"))


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add ``iqr``, ``lower_fence`` and ``upper_fence`` to a DataFrame with ``q1`` and ``q3``."""
    return quartiles.selectExpr(
        "*",
        "q3 - q1 AS iqr",
        f"q1 - {IQR_MULTIPLIER}D * (q3 - q1) AS lower_fence",
        f"q3 + {IQR_MULTIPLIER}D * (q3 - q1) AS upper_fence",
    )


def below_fence() -> Column:
    """Return a predicate for whether ``value`` is an outlier below ``lower_fence``."""
    return expr(f"value < lower_fence - {TOLERANCE}")


def above_fence() -> Column:
    """Return a predicate for whether ``value`` is an outlier above ``upper_fence``."""
    return expr(f"value > upper_fence + {TOLERANCE}")


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    probabilities: dict[str, float],
    relative_error: float = 2e-4,
) -> DataFrame:
    """Estimate named quantiles of ``value`` with a sketch; ``n`` and ``max_value`` are exact."""
    sketch = percentile_approx(
        "value", list(probabilities.values()), round(1 / relative_error)
    )
    return (
        df.groupBy(*group_cols)
        .agg(
            count("value").alias("n"),
            sketch.alias("found"),
            F.max("value").alias("max_value"),
        )
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(probabilities)}
        )
        .select(*group_cols, "n", *probabilities, "max_value")
    )


def _quantile(probability: float) -> Column:
    """Build an aggregate that interpolates the value at rank ``probability * (n - 1)``."""
    lower = f"min(IF(present_upto > floor({probability}D * (present_total - 1)), value, NULL))"
    upper = f"min(IF(present_upto > ceil({probability}D * (present_total - 1)), value, NULL))"
    return expr(
        f"{lower} + ({upper} - {lower}) * ({probability}D * (sum(present) - 1) % 1)"
    )
