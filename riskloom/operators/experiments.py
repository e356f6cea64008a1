"""Compare, rank and summarise training runs.

``runs`` has one row per run, with its session, model name, settings and artifacts. ``results``
has one row of metrics per run and fold, as returned by :func:`evaluate_runs`.
"""

import platform
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    isnotnull,
    lit,
    row_number,
    struct,
    to_json,
)

from riskloom.functions.numbers import binary_label, finite, predicted_class
from riskloom.operators.frames import stack
from riskloom.operators.metrics import METRICS, evaluate, fold_averages, summarize_folds
from riskloom.schema import TARGET

HOLDOUT_FOLD = 0
HYPERPARAMETERS = ("n_trees", "max_depth", "min_split", "min_leaf")

# Values of ``model_name`` for the runs in a session.
LOGISTIC = "logistic_regression"
DEFAULT_FOREST = "random_forest_pre_tuning"
TUNED_FOREST = "random_forest_tuned"
GRID_CELL = "grid_cell"


def to_scored_table(run_scores: DataFrame) -> DataFrame:
    """Add ``stage``, ``label`` and ``prediction``, dropping rows without a finite score."""
    return run_scores.filter(
        finite("score").isNotNull() & isnotnull("score")
    ).withColumns(
        {
            "stage": expr(f"IF(fold = {HOLDOUT_FOLD}, 'holdout', 'cv')"),
            "label": binary_label(TARGET),
            "prediction": predicted_class("score"),
        }
    )


def held_out(df: DataFrame) -> DataFrame:
    """Return the rows in the holdout test set."""
    return df.filter(f"fold = {HOLDOUT_FOLD}")


def filter_cv_rows(df: DataFrame) -> DataFrame:
    """Return the rows in the cross-validation folds."""
    return df.filter(f"fold != {HOLDOUT_FOLD}")


def evaluate_runs(scored: DataFrame) -> DataFrame:
    """Compute metrics for each run and fold."""
    return evaluate(scored, ["run_id", "fold"])


def rank_grid_cells(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each session's grid search runs with mean CV metrics and ``cell_rank`` by ROC AUC."""
    cv_means = fold_averages(filter_cv_rows(results), ["run_id"])
    return (
        runs.filter(col("model_name") == GRID_CELL)
        .join(cv_means, "run_id", "left")
        .select(
            "run_id", "session_id", *HYPERPARAMETERS, "mean_accuracy", "mean_roc_auc"
        )
        .withColumn("cell_rank", _rank_in_session("mean_roc_auc"))
    )


def compare_candidates(
    runs: DataFrame, results: DataFrame, param_cols: Sequence[str] = HYPERPARAMETERS
) -> DataFrame:
    """Return runs outside the grid search, with their holdout metrics and a ``settings`` struct.

    The run with the highest ROC AUC in each session is marked ``selected``.
    """
    return (
        runs.filter(col("model_name") != GRID_CELL)
        .withColumn("settings", struct(*param_cols))
        .join(held_out(results).drop("fold"), "run_id", "left")
        .fillna(0, ["n"])
        .withColumn("selected", _is_best_in_session("roc_auc"))
    )


def compare_by_folds(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Like :func:`compare_candidates`, but set ``selected`` by mean cross-validation ROC AUC.

    The holdout set is not used for selection, so the selected model's test metrics are unbiased.
    """
    return (
        compare_candidates(runs, results)
        .join(fold_averages(filter_cv_rows(results), ["run_id"]), "run_id", "left")
        .withColumn("selected", _is_best_in_session("mean_roc_auc"))
    )


def build_best_model_metadata(
    comparison: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Build a nested record per session describing the selected model and how it was trained."""
    algorithm_sql = (
        f"IF(model_name = '{LOGISTIC}', 'Logistic Regression', 'Random Forest')"
    )
    return comparison.filter("selected").select(
        "session_id",
        "run_id",
        "model_name",
        expr(algorithm_sql).alias("algorithm"),
        col("started_at").alias("training_date"),
        lit(comparison.sparkSession.version).alias("spark_version"),
        lit(platform.python_version()).alias("python_version"),
        "settings",
        struct(*METRICS).alias("metrics"),
        lit(list(features)).alias("feature_names"),
        lit(TARGET).alias("label_column"),
        col("artifacts").alias("files"),
    )


def build_run_records(comparison: DataFrame, results: DataFrame) -> DataFrame:
    """Build one log record per candidate.

    Settings and metrics are stored as maps, so the log schema works for any model type.
    """
    holdout_metrics = stack(held_out(results), METRICS, ["run_id"]).withColumnRenamed(
        "feature", "metric"
    )
    cv_metrics = summarize_folds(filter_cv_rows(results), ["run_id"]).selectExpr(
        "run_id",
        "n_folds",
        "stack(2, 'mean_cv_' || metric, mean, 'std_cv_' || metric, std) AS (metric, value)",
    )
    entries_sql = "sort_array(collect_list(nvl2(value, struct(metric, value), NULL)))"
    run_metrics = (
        cv_metrics.unionByName(holdout_metrics, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.max("n_folds").alias("cv_folds"),
            expr(f"map_from_entries({entries_sql}) AS metrics"),
        )
    )
    return (
        comparison.join(run_metrics, "run_id", "left")
        .fillna(0, ["cv_folds"])
        .select(
            "run_id",
            "session_id",
            "model_name",
            "started_at",
            from_json(to_json("settings"), "MAP<STRING, STRING>").alias("settings"),
            "cv_folds",
            "metrics",
            "selected",
            "artifacts",
        )
    )


def _is_best_in_session(metric: str) -> Column:
    return isnotnull(metric) & (_rank_in_session(metric) == 1)


def _rank_in_session(metric: str) -> Column:
    """Rank runs within a session by ``metric`` descending, breaking ties by lowest ``run_id``.

    The metric is rounded so that floating-point differences from summation order count as ties.
    """
    sort_keys = [F.round(metric, 12).desc_nulls_last(), "run_id"]
    return row_number().over(Window.partitionBy("session_id").orderBy(*sort_keys))
