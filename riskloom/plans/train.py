"""Training jobs for one classifier type: holdout evaluation, cross-validation and grid search."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from riskloom.models.forest import ForestClassifier, ForestSettings
from riskloom.models.pipelines import fit_pipeline, score
from riskloom.models.store import save_pipeline
from riskloom.models.validation import FOREST_GRID, Folds, rank_cells
from riskloom.operators import metrics
from riskloom.operators.cleaning import with_label, with_row_key
from riskloom.operators.sampling import stratified_split
from riskloom.schema import FEATURES, RAW_COLUMNS
from riskloom.sources.scratch import frees_scratch, materialize
from riskloom.sources.sinks import write_csv

KEY = "exam_id"


def read_training_exams(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a Parquet table and apply :func:`training_exams`. Expects raw, uncleaned exams."""
    return training_exams(spark.read.parquet(input_path))


def training_exams(exams: DataFrame) -> DataFrame:
    """Select the key, features and label, generating the key if it is missing, as in raw files."""
    if KEY not in exams.columns:
        exams = materialize(with_row_key(exams.select(*RAW_COLUMNS), KEY))
    return with_label(exams).select(KEY, *FEATURES, "label")


def score_holdout(
    exams: DataFrame, classifier: Estimator, report_dir: str
) -> DataFrame:
    """Train on a stratified split, write the test set ``metrics``, and return all scores."""
    split = stratified_split(exams, KEY)
    model = fit_pipeline(split.filter("split = 'train'"), classifier)
    scored = materialize(
        score(model, split).select(KEY, "label", "split", "score", "prediction")
    )
    write_csv(
        metrics.evaluate(scored.filter("split = 'test'"), ["split"]),
        f"{report_dir}/metrics",
    )
    return scored


def cross_validate(
    exams: DataFrame, classifier: Estimator, report_dir: str
) -> DataFrame:
    """Write ``fold_metrics`` and their ``summary``, and return each row's out-of-fold score."""
    scored = Folds.deal(exams, KEY).cross_validate(classifier)
    fold_metrics = write_csv(
        metrics.evaluate(scored, ["fold"]), f"{report_dir}/fold_metrics"
    )
    write_csv(metrics.summarize_folds(fold_metrics), f"{report_dir}/summary")
    return scored


@frees_scratch
def tune_forest(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    grid: Sequence[ForestSettings] = FOREST_GRID,
) -> DataFrame:
    """Run a random forest grid search, then refit the best model on all exams and save it.

    Returns each hyperparameter combination with its mean cross-validation metrics.
    """
    folds = Folds.deal(read_training_exams(spark, input_path), KEY)
    grid_results, best_params = rank_cells(grid, folds.search_forests(grid))
    save_pipeline(folds.fit(ForestClassifier(best_params)), model_dir)
    return grid_results
