"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from riskloom.functions.numbers import finite
from riskloom.operators.frames import snap_zeros, stack_numbers, pad_features

# ``spread`` sums the squared deviations from the mean; ``product`` sums their cross products.
_PEARSON_SQL = """IF(varies, greatest(-1D, least(1D, product / (sqrt(spread_a) * sqrt(spread_b)))),
                 NULL)"""
_PAIR_FIELDS = ("n", "product")
_SIDE_FIELDS = ("mean", "spread", "low", "high")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, n, r)`` per ordered pair; ``r`` is null if either is constant.

    Each partition is reduced to one set of moments per pair with a few matrix products, which is
    far cheaper than several aggregate expressions for each pair.
    """
    fields = [
        *_PAIR_FIELDS,
        *[f"{name}_{side}" for side in "ab" for name in _SIDE_FIELDS],
    ]
    schema = "column_a STRING, column_b STRING, " + ", ".join(
        f"{name} DOUBLE" for name in fields
    )
    numeric_df = df.select(*map(finite, columns)).toDF(
        *[f"c{index}" for index in range(len(columns))]
    )
    pair_window = Window.partitionBy("column_a", "column_b")
    offset_exprs = {
        f"offset_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(expr(f"n * mean_{side}")).over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    return (
        numeric_df.mapInArrow(
            lambda batches: _partition_moments(batches, columns), schema
        )
        .withColumns(offset_exprs)
        .groupBy("column_a", "column_b")
        .agg(
            expr("bigint(sum(n)) AS n"),
            expr("sum(product + n * offset_a * offset_b) AS product"),
            expr("sum(spread_a + n * offset_a * offset_a) AS spread_a"),
            expr("sum(spread_b + n * offset_b * offset_b) AS spread_b"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
        )
        .selectExpr("column_a", "column_b", "n", f"{_PEARSON_SQL} AS r")
        .transform(snap_zeros)
    )


def correlation_with(
    df: DataFrame, columns: Sequence[str], target_col: str
) -> DataFrame:
    """Return each column's correlation with ``target_col`` as ``(feature, r)``."""
    long_df = stack_numbers(
        df.withColumn("_other", finite(target_col)), columns, ["_other"]
    )
    return (
        pad_features(long_df, columns)
        .groupBy("feature")
        .agg(
            expr("regr_sxy(_other, value) AS product"),
            expr("regr_sxx(_other, value) AS spread_a"),
            expr("regr_syy(_other, value) AS spread_b"),
        )
        .withColumn("varies", expr("spread_a > 0 AND spread_b > 0"))
        .selectExpr("feature", f"{_PEARSON_SQL} AS r")
        .transform(snap_zeros)
    )


def rank_correlations(correlations: DataFrame) -> DataFrame:
    """Rank the output of :func:`correlation_with` by signed ``r`` descending, then by name."""
    entry_sql = (
        "struct(r IS NULL AS undefined, 0 - round(r, 9) AS weakness, feature, r)"
    )
    return (
        correlations.selectExpr(f"sort_array(collect_list({entry_sql})) AS ranked")
        .selectExpr("posexplode(ranked) AS (place, entry)")
        .selectExpr("entry.feature AS column_name", "entry.r", "place + 1 AS corr_rank")
    )


def _partition_moments(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments per column pair.

    Matrix entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also non-null.
    """
    n_columns = len(columns)
    moments = _block_moments(np.empty((n_columns, 0)))
    for batch in batches:
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        moments = _merge_moments(moments, _block_moments(values))
    yield pa.record_batch(
        {
            "column_a": np.repeat(columns, n_columns),
            "column_b": np.tile(columns, n_columns),
        }
        | {name: moments[name].ravel() for name in _PAIR_FIELDS}
        | {f"{name}_a": moments[name].ravel() for name in _SIDE_FIELDS}
        | {f"{name}_b": moments[name].T.ravel() for name in _SIDE_FIELDS}
    )


def _block_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute pairwise moments for a block of shape ``(columns, rows)``.

    Values are centred on their medians to avoid catastrophic cancellation.
    """
    present = ~np.isnan(values)
    medians = np.array(
        [[np.median(v[p]) if p.any() else 0.0] for v, p in zip(values, present)]
    )
    centred = np.where(present, values - medians, 0.0)
    weights = present.astype(float)
    n = weights @ weights.T
    mean_offset = centred @ weights.T / np.maximum(n, 1)
    subsets = [values.compress(mask, axis=1) for mask in present]
    return {
        "n": n,
        "mean": medians + mean_offset,
        "spread": centred**2 @ weights.T - n * mean_offset**2,
        "product": centred @ centred.T - n * mean_offset * mean_offset.T,
        "low": np.stack(
            [np.fmin.reduce(subset, 1, initial=np.inf) for subset in subsets], axis=1
        ),
        "high": np.stack(
            [np.fmax.reduce(subset, 1, initial=-np.inf) for subset in subsets], axis=1
        ),
    }


def _merge_moments(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge the moments of two blocks (Chan, Golub and LeVeque, 1979)."""
    n = left["n"] + right["n"]
    right_weight = right["n"] / np.maximum(n, 1)
    delta = right["mean"] - left["mean"]
    return {
        "n": n,
        "mean": left["mean"] + delta * right_weight,
        "spread": left["spread"]
        + right["spread"]
        + left["n"] * right_weight * delta**2,
        "product": left["product"]
        + right["product"]
        + left["n"] * right_weight * delta * delta.T,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }
