"""Queries that split exams and preprocess new records using training set statistics."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from riskloom.models.preparation import Preparation, Roles
from riskloom.operators import cleaning, sampling
from riskloom.operators.frames import create_small_df, snap_zeros
from riskloom.operators.levels import one_hot_indices
from riskloom.schema import CATEGORICAL_FEATURES, FEATURES, CONTINUOUS_FEATURES, TARGET
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.sinks import write_parquet
from riskloom.sources.tables import read_table

_CATEGORICAL_COLUMNS = (*CATEGORICAL_FEATURES, "referral")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 split with exact stratification by class."""
    return sampling.stratified_split(_read_labels(spark, data_dir), "exam_id")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exams to five reproducible random folds of equal size, stratified by class."""
    return sampling.stratified_folds(_read_labels(spark, data_dir), "exam_id")


def infer_feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature as numeric or categorical, in feature vector order."""
    roles = Roles.infer(
        _read_training_exams(spark, data_dir).drop("exam_id", "site_id", TARGET)
    )
    rows = [
        (name, "numeric" if name in roles.numeric else "categorical", ordinal)
        for ordinal, name in enumerate(roles.features, start=1)
    ]
    return create_small_df(
        spark, rows, "feature STRING, feature_role STRING, ordinal INT"
    )


def fitted_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in new records with the training set medians and modes."""
    fill_values = cleaning.compute_fill_values(
        _read_training_exams(spark, data_dir), CONTINUOUS_FEATURES, _CATEGORICAL_COLUMNS
    )
    return cleaning.fill_missing(
        _read_new_exams(spark, data_dir).drop("site_id"), fill_values
    )


def fitted_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the continuous features of new records using training statistics."""
    preprocessor = Preparation.learn(
        _read_training_exams(spark, data_dir), Roles(numeric=CONTINUOUS_FEATURES)
    )
    scaling_exprs = {slot.feature: slot.sql for slot in preprocessor.slots}
    columns = [
        f"{scaling_exprs.get(name, 'double(NULL)')} AS {name}"
        for name in CONTINUOUS_FEATURES
    ]
    return snap_zeros(
        _read_new_exams(spark, data_dir).selectExpr("record_id", *columns)
    )


def fitted_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index of each categorical value in new records; unseen levels get none."""
    training = _read_training_exams(spark, data_dir)
    records = _read_new_exams(spark, data_dir)
    return one_hot_indices(training, records, "record_id", _CATEGORICAL_COLUMNS)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature vector per new record and return its numeric slots and active indicators."""
    preprocessor = _fit_inferred_preprocessor(spark, data_dir)
    vectors = preprocessor.transform(_read_new_exams(spark, data_dir)).select(
        "record_id", "features"
    )
    num_numeric_slots = sum(slot.level is None for slot in preprocessor.slots)
    return (
        write_parquet(vectors, new_scratch_path(spark, "feature-matrix"))
        .select(
            "record_id",
            posexplode(vector_to_array("features")).alias("slot", "slot_value"),
        )
        .filter(f"slot < {num_numeric_slots} OR slot_value != 0")
        .transform(snap_zeros)
    )


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature vector slots with their names and fitted statistics."""
    rows = [
        (index, slot.name, slot.feature, slot.fill, slot.mean, slot.std)
        for index, slot in enumerate(_fit_inferred_preprocessor(spark, data_dir).slots)
    ]
    schema = "slot INT, slot_name STRING, feature STRING, fill DOUBLE, mean DOUBLE, std DOUBLE"
    return create_small_df(spark, rows, schema)


def _read_training_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exams")


def _read_new_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "new_exams")


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_label(_read_training_exams(spark, data_dir)).select(
        "exam_id", "label"
    )


def _fit_inferred_preprocessor(spark: SparkSession, data_dir: str) -> Preparation:
    features = _read_training_exams(spark, data_dir).select(*FEATURES)
    return Preparation.learn(features, Roles.infer(features))
