"""Queries that evaluate and compare training runs using their out-of-sample scores."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import curves, experiments, metrics
from riskloom.operators.distributions import Distribution
from riskloom.operators.experiments import filter_cv_rows, held_out, evaluate_runs
from riskloom.operators.metrics import CONFUSION_CELLS
from riskloom.plans import report
from riskloom.sources.scratch import materialize, new_scratch_path
from riskloom.sources.tables import read_table

_RUN_AND_STAGE = ("run_id", "stage")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each run and stage."""
    return metrics.confusion_matrix(_read_run_scores(spark, data_dir), _RUN_AND_STAGE)


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and exact ROC AUC on each run's holdout set."""
    return metrics.evaluate(
        held_out(_read_run_scores(spark, data_dir)), ["run_id"]
    ).drop(*CONFUSION_CELLS)


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for each run and cross-validation fold."""
    return evaluate_runs(filter_cv_rows(_read_run_scores(spark, data_dir))).drop(
        *CONFUSION_CELLS
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each metric across a run's folds."""
    return metrics.summarize_folds(fold_metrics(spark, data_dir), ["run_id"])


def metrics_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by source site to identify where a model underperforms."""
    scored = _read_run_scores(spark, data_dir)
    group_columns = ["run_id", "site_id"]
    sites = read_table(spark, data_dir, "exams").select("exam_id", "site_id").dropna()
    return metrics.evaluate(scored.join(sites, "exam_id"), group_columns).drop(
        *CONFUSION_CELLS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each run's precision, recall, F1 and support per class, with averages."""
    return report.write_class_reports(
        _read_run_scores(spark, data_dir), new_scratch_path(spark, "reports")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping redundant points."""
    return curves.roc_curve(_read_run_scores(spark, data_dir), _RUN_AND_STAGE)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact precision-recall curve."""
    return curves.precision_recall_curve(
        _read_run_scores(spark, data_dir), _RUN_AND_STAGE
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC from sketches, for tables too large to rank."""
    return curves.approximate_roc_auc(_read_run_scores(spark, data_dir), _RUN_AND_STAGE)


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ROC curve downsampled to 101 points for plotting."""
    return curves.thinned_roc_curve(_read_run_scores(spark, data_dir), _RUN_AND_STAGE)


def score_box_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of scores by run and class to show class separation."""
    scores = _read_run_scores(spark, data_dir).withColumnRenamed("score", "value")
    box_stats = Distribution.of_values(scores, ["run_id", "label"]).boxes()
    with_outlier_total = box_stats.selectExpr(
        "*", "outliers_low + outliers_high AS outliers"
    )
    return with_outlier_total.drop("outliers_low", "outliers_high")


def grid_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tuning session's hyperparameter combinations by mean cross-validated ROC AUC."""
    return experiments.rank_grid_cells(
        _read_runs(spark, data_dir), fold_metrics(spark, data_dir)
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each session's candidates with test metrics, flagging the best model."""
    return report.write_comparison(
        _build_model_comparison(spark, data_dir), new_scratch_path(spark, "reports")
    )


def select_by_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's candidates, selecting the best by CV to keep its test score unbiased."""
    results = materialize(evaluate_runs(_read_run_scores(spark, data_dir)))
    return experiments.compare_by_folds(
        _read_runs(spark, data_dir), results
    ).selectExpr(
        "run_id",
        "session_id",
        "model_name",
        "mean_roc_auc AS cv_roc_auc",
        "roc_auc",
        "selected",
    )


def best_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write JSON metadata for each session's best model, then read it back and flatten it."""
    records = report.write_metadata(
        _build_model_comparison(spark, data_dir), new_scratch_path(spark, "reports")
    )
    return records.selectExpr(
        "session_id",
        "run_id",
        "algorithm",
        "training_date",
        "settings.*",
        "metrics.*",
        "coalesce(array_size(files), 0) AS n_files",
    )


def run_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every candidate run, and return the log with one row per run and metric."""
    results = materialize(evaluate_runs(_read_run_scores(spark, data_dir)))
    comparison = experiments.compare_candidates(_read_runs(spark, data_dir), results)
    return (
        report.log_runs(comparison, results, new_scratch_path(spark, "reports"))
        .selectExpr("*", "explode(metrics) AS (metric, metric_value)")
        .select("run_id", "metric", "session_id", "model_name", "metric_value")
    )


def _read_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.to_scored_table(read_table(spark, data_dir, "run_scores"))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _build_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    results = evaluate_runs(held_out(_read_run_scores(spark, data_dir)))
    return experiments.compare_candidates(_read_runs(spark, data_dir), results)
