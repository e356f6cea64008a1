"""Tests comparing running totals and exact quantiles with pandas, for split and unsplit groups."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.operators.distributions import Distribution
from riskloom.operators.ordering import Ordering
from tests.support import limit_rows_per_task


@pytest.fixture(scope="module")
def skewed():
    """Generate data with a hot group key, a null key and clustered values with extreme outliers."""
    rng = np.random.default_rng(5)
    return pd.DataFrame(
        {
            "group": rng.choice(["hot", "hot", "hot", "cold", None], 900),
            "value": np.append(1 + rng.random(890) * 1e-9, rng.normal(0, 1e9, 10)),
            "weight": rng.integers(0, 5, 900),
        }
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("task_rows", [10_000, 40, 1])
def test_running_totals_and_lead_values_match_pandas(
    spark, skewed, descending, task_rows
):
    df = spark.createDataFrame(pa.table(skewed))
    with limit_rows_per_task(spark, task_rows):
        ordering = Ordering.plan(df, ["group"], ["value"], descending)
    actual = ordering.running_totals(df, ["weight"], look_ahead=True).toPandas()
    actual = actual.sort_values("value", ascending=not descending)

    grouped = skewed.sort_values("value", ascending=not descending).groupby(
        "group", dropna=False
    )
    np.testing.assert_array_equal(actual.weight_upto, grouped.weight.cumsum())
    np.testing.assert_array_equal(actual.weight_total, grouped.weight.transform("sum"))
    np.testing.assert_array_equal(actual.weight_next, grouped.weight.shift(-1))


def test_range_partitions_are_balanced_for_skewed_values(spark, skewed):
    with limit_rows_per_task(spark, 100):
        ordering = Ordering.plan(
            spark.createDataFrame(pa.table(skewed)), ["group"], ["value"]
        )
    assert np.bincount(np.searchsorted(ordering.cuts, skewed.value)).max() < 200


@pytest.mark.parametrize("task_rows", [10_000, 25])
def test_summary_statistics_match_pandas(spark, skewed, task_rows):
    with limit_rows_per_task(spark, task_rows):
        df = spark.createDataFrame(pa.table(skewed))
        summary_df = Distribution.of_columns(
            df, ["value", "weight"], by=["group"]
        ).summary()
    assert summary_df.count() == 6
    for row in summary_df.collect():
        values = skewed[row.feature][skewed.group.fillna("") == (row.group or "")]
        stats = [
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.q1,
            row.median,
            row.q3,
            row.max_value,
        ]
        assert stats == pytest.approx(values.describe().tolist(), rel=1e-12)
        assert row.mode == values.mode().min()


def test_quartiles_use_linear_interpolation(spark):
    df = spark.sql("SELECT explode(array(1, 2, 3, 4, NULL)) AS x")
    row = Distribution.of_columns(df, ["x"]).summary().first()
    assert (row.n, row.missing, row.q1, row.median, row.q3) == (4, 1, 1.75, 2.5, 3.25)
    assert (row.lower_fence, row.upper_fence) == (-0.5, 5.5)
