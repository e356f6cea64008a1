"""Tests that sketch-based estimates stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import levels
from riskloom.operators.distributions import QUARTILES
from riskloom.queries import (
    cleaning,
    evaluation,
    evaluation_sql,
    monitoring,
    profiling,
    profiling_sql,
)
from riskloom.schema import CONTINUOUS_FEATURES
from tests import by_hand
from tests.support import read_pandas, run_sql

RUN_AND_STAGE = ["run_id", "stage"]


def assert_near_quantile(estimate, values, quantile):
    values, last_index = np.sort(values), len(values) - 1
    assert values[math.floor((quantile - 0.001) * last_index)] <= estimate
    assert estimate <= values[math.ceil((quantile + 0.001) * last_index)]


def assert_near_auc(estimates, scored_pdf):
    estimates = {(row.run_id, row.stage): row for row in estimates.collect()}
    assert len(estimates) == scored_pdf.groupby(RUN_AND_STAGE).ngroups
    for key, group in scored_pdf.groupby(RUN_AND_STAGE):
        actual = estimates[key]
        positives = group.label.sum()
        assert (actual.positives, actual.negatives) == (
            positives,
            len(group) - positives,
        )
        if actual.positives and actual.negatives:
            u_stat = (
                group.score.rank()[group.label == 1].sum()
                - positives * (positives + 1) / 2
            )
            assert actual.approx_auc == pytest.approx(
                u_stat / positives / actual.negatives, abs=0.0014
            )
        else:
            assert actual.approx_auc is None


def assert_points_near_exact_curve(points, scored_pdf):
    points = dict(
        list(points.toPandas().sort_values("point_no").groupby(RUN_AND_STAGE))
    )
    for key, group in scored_pdf.groupby(RUN_AND_STAGE):
        if group.label.nunique() < 2:
            assert key not in points
            continue
        cum_counts = pd.crosstab(-group.score, group.label).cumsum()
        fpr, tpr = (
            np.append(0, cum_counts[label] / cum_counts[label].max())
            for label in (0, 1)
        )
        curve = points[key]
        assert curve.fpr.tolist() == [step / 100 for step in range(101)]
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        for grid_fpr, approx_tpr in zip(curve.fpr, curve.tpr):
            assert tpr[fpr <= grid_fpr - 0.001].max(initial=0) - 0.001 <= approx_tpr
            assert approx_tpr <= tpr[fpr <= grid_fpr + 0.001].max() + 0.001


@pytest.fixture(scope="module")
def many_scores():
    """Build dispersed, clustered, tied and imbalanced runs, large enough for sketch compaction."""
    rng = np.random.default_rng(1)
    transforms = [
        lambda x: x,
        lambda x: 0.5 + x * 1e-9,
        np.round,
        lambda x: by_hand.sigmoid(9 * x),
    ]
    runs = []
    for run_id, (transform, positive_rate) in enumerate(
        zip(transforms, [0.5, 0.4, 0.5, 0.001])
    ):
        label = (rng.random(60_000) < positive_rate).astype(int)
        score = transform(rng.normal(label))
        runs.append(
            pd.DataFrame(
                {"run_id": run_id, "stage": "cv", "label": label, "score": score}
            )
        )
    return pd.concat(runs, ignore_index=True)


def test_approx_iqr_fences_within_tolerance(spark, data_dir):
    exams = read_pandas(data_dir, "exams")
    fences_df = cleaning.approx_iqr_fences(spark, data_dir)
    assert sorted(row.feature for row in fences_df.collect()) == sorted(
        CONTINUOUS_FEATURES
    )
    for row in fences_df.collect():
        values = exams[row.feature].dropna()
        assert row.n == len(values)
        if values.empty:
            assert row[2:] == (None,) * 5
            continue
        for name, quantile in QUARTILES.items():
            assert_near_quantile(row[name], values, quantile)
        assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)


def test_hourly_latency_quantiles_within_tolerance(spark, data_dir):
    events = read_pandas(data_dir, "request_events").drop_duplicates("event_id")
    events = events.dropna(subset=["instance_id", "latency_s"])
    latencies = dict(
        list(events.groupby(["instance_id", events.ts.dt.floor("h")]).latency_s)
    )
    actual = monitoring.approx_latency_quantiles(spark, data_dir).collect()
    assert len(actual) == len(latencies)
    for row in actual:
        values = latencies[row.instance_id, row.hour_start]
        assert (row.n, row.max_s) == (len(values), values.max())
        assert_near_quantile(row.p50_s, values, 0.5)
        assert_near_quantile(row.p95_s, values, 0.95)


def test_approx_cardinality_within_tolerance(spark, data_dir):
    exact = (
        run_sql(profiling_sql.DISTINCT_COUNTS, data_dir)
        .to_pandas()
        .set_index("column_name")
    )
    actual = profiling.approx_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(exact.index)
    for name, estimate, is_low_cardinality in actual:
        n_distinct = exact.n_distinct[name]
        assert is_low_cardinality == (n_distinct <= 10)
        assert abs(estimate - n_distinct) <= (
            0 if is_low_cardinality else math.ceil(0.05 * n_distinct)
        )


def test_approx_cardinality_with_many_distinct_values(spark):
    df = spark.range(300_000).selectExpr(
        "id", "string(id % 70000) AS text", "id % 11 AS few"
    )
    actual = dict(levels.approximate_cardinality(df, df.columns).collect())
    assert actual == pytest.approx({"id": 300_000, "text": 70_000, "few": 11}, rel=0.03)


def test_stored_run_auc_and_roc_curve_within_tolerance(spark, data_dir):
    scored_pdf = run_sql(evaluation_sql.SCORED_ROWS, data_dir).to_pandas()
    assert_near_auc(evaluation.approx_roc_auc(spark, data_dir), scored_pdf)
    assert_points_near_exact_curve(
        evaluation.thinned_roc_curve(spark, data_dir), scored_pdf
    )
