"""Feature preprocessing that is fitted on training data and can be applied to any DataFrame.

Numeric features are imputed with the median and standardised. Categorical features are imputed
with the mode and one-hot encoded on the training levels, so an unseen level encodes as all zeros.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_remove, col, explode, lit

from riskloom.functions.numbers import finite_sql, indicator_name
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.distributions import Distribution, count_values
from riskloom.operators.frames import (
    numeric_columns,
    stack_by_type,
    stack_numbers,
    sum_columns,
    text_columns,
)
from riskloom.operators.levels import LOW_CARDINALITY, approximate_cardinality
from riskloom.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES
from riskloom.session import run_concurrently

# Sentinel fold number used when no fold is held out.
NO_HELD_OUT_FOLD = 0

Level = float | str | bool


@dataclass(frozen=True)
class Roles:
    """Numeric and categorical feature columns, in feature vector order."""

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()

    @classmethod
    def infer(cls, features: DataFrame, threshold: int = LOW_CARDINALITY) -> "Roles":
        """Treat strings, booleans and numerics with cardinality <= ``threshold`` as categorical."""
        numeric_cols = numeric_columns(features)
        counts = (
            approximate_cardinality(features, numeric_cols, threshold).collect()
            if numeric_cols
            else []
        )
        low_cardinality_cols = [
            row.feature for row in counts if row.n_distinct <= threshold
        ]
        return cls(
            tuple(name for name in numeric_cols if name not in low_cardinality_cols),
            tuple(sorted(low_cardinality_cols + text_columns(features))),
        )

    @property
    def features(self) -> list[str]:
        """All feature names, numeric features first."""
        return [*self.numeric, *self.categorical]


EXAM_ROLES = Roles(CONTINUOUS_FEATURES, tuple(sorted(CATEGORICAL_FEATURES)))


@dataclass(frozen=True)
class FeatureSlot:
    """One element of the feature vector: a scaled numeric value or the indicator for ``level``.

    Levels of any type are looked up as strings; ``spelling`` holds the string Spark produces.
    """

    feature: str
    fill: Level
    mean: float | None = None
    std: float | None = None
    level: Level | None = None
    spelling: str | None = None

    @property
    def name(self) -> str:
        """The feature name, suffixed with the level for an indicator."""
        return (
            self.feature
            if self.level is None
            else indicator_name(self.feature, self.level)
        )

    @property
    def sql(self) -> str:
        """SQL that imputes the raw feature, then scales it or converts its level to a string."""
        value = quoted(self.feature)
        if not isinstance(self.fill, (str, bool)):
            # Adding zero normalises -0.0 to 0.0, so both map to the same level.
            value = f"{finite_sql(f'double({value})')} + 0D"
        imputed = f"coalesce({value}, {literal(self.fill)})"
        if self.level is None:
            return f"({imputed} - {literal(self.mean)}) / {literal(self.std)}"
        return _level_string_sql(imputed)


@dataclass(frozen=True)
class Preparation:
    """Fitted feature vector slots. Features with no training values are omitted."""

    slots: Sequence[FeatureSlot]

    @classmethod
    def learn(cls, train_df: DataFrame, roles: Roles) -> "Preparation":
        """Fit imputation values, scaling parameters and levels on all the given rows."""
        return cls.learn_for_folds(train_df.withColumn("fold", lit(1)), roles, [])[
            NO_HELD_OUT_FOLD
        ]

    @classmethod
    def learn_for_folds(
        cls, train_df: DataFrame, roles: Roles, folds: Sequence[int]
    ) -> dict[int, "Preparation"]:
        """Fit once with each ``fold`` held out, and once on all rows under ``NO_HELD_OUT_FOLD``.

        Values are counted once per fold, and those counts are summed for each training set.
        """
        held_out_folds = [NO_HELD_OUT_FOLD, *folds]
        scaled_slots, indicator_slots = run_concurrently(
            train_df.sparkSession,
            lambda: _fit_scaled_slots(train_df, roles, held_out_folds),
            lambda: _fit_indicator_slots(train_df, roles, held_out_folds),
        )
        fitted_slots = scaled_slots | indicator_slots
        return {
            fold: cls(
                [
                    slot
                    for name in roles.features
                    for slot in fitted_slots.get((fold, name), [])
                ]
            )
            for fold in held_out_folds
        }

    def stages(self) -> list[Transformer]:
        """Return pipeline stages that add ``features``.

        All stages are built in, so they load in any Spark installation. Encoding uses a hash
        lookup and a sparse vector, so the cost per row doesn't grow with the number of levels.
        """
        feature_slots = {slot.feature: slot for slot in self.slots}.values()
        inputs = {f"_input_{index}": slot for index, slot in enumerate(feature_slots)}
        labels_by_column = {
            name: [
                slot.spelling
                for slot in self.slots
                if slot.feature == input_slot.feature
            ]
            for name, input_slot in inputs.items()
            if input_slot.level is not None
        }
        inputs_sql = "".join(f", {slot.sql} AS {name}" for name, slot in inputs.items())
        assembler_cols = [
            f"{name}_hot" if name in labels_by_column else name for name in inputs
        ]
        return [
            SQLTransformer(statement=f"SELECT *{inputs_sql} FROM __THIS__"),
            *(_one_hot_stages(labels_by_column) if labels_by_column else ()),
            VectorAssembler(inputCols=assembler_cols, outputCol="features"),
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector."""
        prepared = PipelineModel(self.stages()).transform(df)
        return prepared.select(*map(quoted, df.columns), "features")


def _level_string_sql(level: str) -> str:
    """Return SQL casting a level to a string, prefixed because Spark rejects empty labels."""
    return f"concat('=', string({level}))"


def _one_hot_stages(labels_by_column: dict[str, list[str]]) -> list[Transformer]:
    """Build stages that add ``<column>_hot``. Unseen levels get the last index, which is dropped."""
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in labels_by_column] for suffix in ("index", "hot")
    )
    spark = SparkSession.active()
    indexer = _indexer(spark, list(labels_by_column.values())).setHandleInvalid("keep")
    indexer.setInputCols(list(labels_by_column)).setOutputCols(index_cols)
    empty_df = spark.range(0).selectExpr(
        *[f"'' AS {name}" for name in labels_by_column]
    )
    encoder = OneHotEncoder(inputCols=index_cols, outputCols=vector_cols, dropLast=True)
    return [indexer, encoder.fit(indexer.transform(empty_df))]


def _indexer(spark: SparkSession, labels: list[list[str]]) -> StringIndexerModel:
    """Build an indexer without ``from_arrays_of_labels``, which pads ragged lists with nulls."""
    new_string_array = partial(
        spark.sparkContext._gateway.new_array, spark._jvm.java.lang.String
    )
    arrays = new_string_array(len(labels), 0)
    for column_index, column_labels in enumerate(labels):
        arrays[column_index] = array = new_string_array(len(column_labels))
        for label_index, label in enumerate(column_labels):
            array[label_index] = label
    return StringIndexerModel(
        spark._jvm.org.apache.spark.ml.feature.StringIndexerModel(arrays)
    )


def _training_counts(long_df: DataFrame, held_out_folds: list[int]) -> DataFrame:
    """Count values in the training set that remains after holding out each fold in turn."""
    if held_out_folds == [NO_HELD_OUT_FOLD]:
        return count_values(
            long_df.withColumn("held_out", lit(NO_HELD_OUT_FOLD)),
            ["held_out", "feature"],
        )
    return (
        count_values(long_df, ["fold", "feature"])
        .withColumn("held_out", explode(array_remove(lit(held_out_folds), col("fold"))))
        .groupBy("held_out", "feature", "value")
        .agg(*sum_columns(["copies"]))
    )


def _fit_scaled_slots(
    train_df: DataFrame, roles: Roles, held_out_folds: list[int]
) -> dict:
    if not roles.numeric:
        return {}
    counts = _training_counts(
        stack_numbers(train_df, roles.numeric, ["fold"]), held_out_folds
    )
    summary = (
        Distribution.of_counts(counts, ["held_out", "feature"])
        .summary()
        .filter("n > 0")
    )
    stats = summary.select(
        "held_out", "feature", "n", "missing", "mean", "squares", "median"
    )
    return {
        (row.held_out, row.feature): [_build_scaled_slot(row)]
        for row in stats.collect()
    }


def _build_scaled_slot(stats: Row) -> FeatureSlot:
    """Build a slot, deriving post-imputation moments from ``stats`` to avoid a second scan."""
    row_count = stats.n + stats.missing
    delta = stats.median - stats.mean
    sum_of_squares = stats.squares + delta**2 * stats.n * stats.missing / row_count
    mean = stats.mean + delta * stats.missing / row_count
    return FeatureSlot(
        stats.feature, stats.median, mean, math.sqrt(sum_of_squares / row_count) or 1.0
    )


def _fit_indicator_slots(
    train_df: DataFrame, roles: Roles, held_out_folds: list[int]
) -> dict:
    level_counts = defaultdict(dict)
    for long_df in stack_by_type(train_df, roles.categorical, ["fold"]):
        counts_df = _training_counts(long_df.dropna(), held_out_folds)
        for row in counts_df.selectExpr(
            "*", f"{_level_string_sql('value')} AS spelling"
        ).collect():
            level_counts[row.held_out, row.feature][
                row.value, row.spelling
            ] = row.copies
    slots = {}
    for (fold, feature), counts in level_counts.items():
        levels = sorted(counts)
        mode, _ = max(levels, key=counts.get)
        slots[fold, feature] = [
            FeatureSlot(feature, mode, None, None, *level) for level in levels
        ]
    return slots
