"""Tests for stratified splits and folds: exact sizes, determinism and independence of key order."""

import pandas as pd
import pytest
from pyspark.sql.functions import expr, rand

from riskloom.operators.sampling import stratified_folds, stratified_split
from riskloom.queries import features
from tests.support import read_pandas, collect_sorted_rows, limit_rows_per_task


def make_labelled_df(spark, negatives, positives):
    return spark.range(negatives + positives).withColumn(
        "label", expr(f"int(id < {positives})")
    )


@pytest.mark.parametrize(
    ("classes", "tested"),
    [
        ((164, 139), (33, 28)),
        ((2, 2), (1, 0)),
        ((1, 2), (0, 1)),
        ((15, 0), (3, 0)),
        ((0, 1), (0, 1)),
        ((0, 0), (0, 0)),
        ((30_002, 9), (6001, 2)),
    ],
)
def test_split_allocates_test_rows_by_largest_remainder(spark, classes, tested):
    split_df = stratified_split(make_labelled_df(spark, *classes), "id")
    counts = dict(split_df.where("split = 'test'").groupBy("label").count().collect())
    assert (counts.get(0, 0), counts.get(1, 0)) == tested


@pytest.mark.parametrize(
    "classes", [(131, 111), (3, 3), (0, 7), (1, 0), (20_004, 10_003)]
)
def test_fold_sizes_differ_by_at_most_one_row(spark, classes):
    folds = stratified_folds(make_labelled_df(spark, *classes), "id").toPandas()
    sizes = pd.crosstab(folds.fold, folds.label).reindex(range(1, 6), fill_value=0)
    sizes["both"] = sizes.sum(axis=1)
    assert sizes.both.sum() == sum(classes)
    assert (sizes.max() - sizes.min()).max() <= 1


@pytest.mark.parametrize("deal", [stratified_split, stratified_folds])
def test_assignment_is_deterministic_given_keys_and_seed(spark, deal):
    df = make_labelled_df(spark, 9000, 6000).withColumn(
        "id", expr("concat('exam ', id)")
    )
    baseline = collect_sorted_rows(deal(df, "id"))
    with limit_rows_per_task(spark, 3):
        assert (
            collect_sorted_rows(deal(df.orderBy(rand(1)).repartition(5), "id"))
            == baseline
        )
    assert collect_sorted_rows(deal(df, "id", seed=7)) != baseline


def test_split_is_uncorrelated_with_keys_and_folds(spark):
    assignments = stratified_folds(
        stratified_split(make_labelled_df(spark, 30_000, 20_000), "id"), "id"
    )
    assignments = assignments.toPandas()
    for group_key in (assignments.id // 5000, assignments.id % 5, assignments.fold):
        assert (
            (assignments.split == "test")
            .groupby(group_key)
            .mean()
            .between(0.18, 0.22)
            .all()
        )


def test_each_exam_is_assigned_exactly_once(spark, data_dir):
    exams = read_pandas(data_dir, "exams")
    expected = sorted(zip(exams.exam_id, exams.target > 0))
    split_rows = collect_sorted_rows(features.stratified_split(spark, data_dir))
    fold_rows = collect_sorted_rows(features.stratified_folds(spark, data_dir))
    assert [row[:2] for row in split_rows] == [row[:2] for row in fold_rows] == expected
    assert sum(row[2] == "test" for row in split_rows) == -(-len(exams) // 5)
    assert {row[2] for row in fold_rows} == {1, 2, 3, 4, 5}
