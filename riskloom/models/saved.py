"""Logistic regression models stored as table rows, with their preprocessing and weights.

A model is inlined in the query plan as a literal, so scoring is a projection that needs no join,
shuffle or Python UDF, in both batch and streaming queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_distinct, desc, expr, when

from riskloom.functions.numbers import confidence, predicted_class
from riskloom.functions.sql_text import literal
from riskloom.operators.frames import missing_as_null, stack_numbers, union_all
from riskloom.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES

# The log odds of label 1 under ``model``. Missing features are imputed; unseen codes contribute 0.
_IMPUTED_SQL = "coalesce({x}, model.{x}.fill)"
_NUMERIC_TERM_SQL = (
    "model.{x}.weight * (" + _IMPUTED_SQL + " - model.{x}.mean) / model.{x}.std"
)
_CATEGORICAL_TERM_SQL = "coalesce(model.{x}.weights[" + _IMPUTED_SQL + "], 0D)"
_MARGIN_SQL = " + ".join(
    ["model.intercept"]
    + [_NUMERIC_TERM_SQL.format(x=name) for name in CONTINUOUS_FEATURES]
    + [_CATEGORICAL_TERM_SQL.format(x=name) for name in sorted(CATEGORICAL_FEATURES)]
)

# Maximum number of models fetched together and scored in one pass over the records.
MODELS_PER_PASS = 32


@dataclass(frozen=True)
class SavedModel:
    """One row of the model table."""

    row: Row

    @classmethod
    def newest(cls, models: DataFrame) -> "SavedModel":
        """Return the model with the highest ``model_id``."""
        row = models.orderBy(desc("model_id")).first()
        if row is None:
            raise LookupError("The model table is empty")
        return cls(row)

    @property
    def sql(self) -> str:
        """The model as a SQL struct literal, with a field for each feature."""
        terms = {
            term.feature: term for term in self.row.measure_terms + self.row.code_terms
        }
        fields = [
            f"{self.row.model_id}L AS model_id",
            _literals_sql(self.row, "intercept"),
        ]
        for name in CONTINUOUS_FEATURES:
            params_sql = _literals_sql(terms[name], "fill", "mean", "std", "weight")
            fields.append(f"struct({params_sql}) AS {name}")
        for name in CATEGORICAL_FEATURES:
            entries_sql = ", ".join(
                literal(value) for level in terms[name].levels for value in level
            )
            weights_sql = f"CAST(map({entries_sql}) AS MAP<DOUBLE, DOUBLE>) AS weights"
            fields.append(
                f"struct({_literals_sql(terms[name], 'fill')}, {weights_sql}) AS {name}"
            )
        return f"struct({', '.join(fields)})"

    def score(self, records: DataFrame) -> DataFrame:
        """Add ``model_id``, ``margin``, ``score``, ``prediction`` and ``confidence``."""
        return _score(records, self.sql)

    def unseen_levels(self, records: DataFrame) -> DataFrame:
        """Count records and sites per unseen code, which the model silently encodes as zeros."""
        known_levels = {term.feature: term.levels for term in self.row.code_terms}
        unseen_exprs = {
            name: when(
                ~col(name).isin([level.code for level in known_levels[name]]), col(name)
            )
            for name in CATEGORICAL_FEATURES
        }
        return (
            stack_numbers(
                records.withColumns(unseen_exprs), CATEGORICAL_FEATURES, ["site_id"]
            )
            .filter("value IS NOT NULL")
            .groupBy("feature", col("value").alias("code"))
            .agg(
                count("*").alias("n_records"),
                (count("*") / records.count()).alias("share"),
                count_distinct("site_id").alias("n_sites"),
            )
        )


def score_with_every_model(records: DataFrame, models: DataFrame) -> DataFrame:
    """Like :meth:`SavedModel.score`, but return one row per record and model."""
    return union_all(
        _score(records, f"explode(array({', '.join(model.sql for model in page)}))")
        for page in _paginate_models(models)
    )


def _paginate_models(models: DataFrame) -> Iterator[list[SavedModel]]:
    remaining = models
    while rows := remaining.orderBy("model_id").take(MODELS_PER_PASS):
        yield [SavedModel(row) for row in rows]
        if len(rows) < MODELS_PER_PASS:
            return
        remaining = models.filter(col("model_id") > rows[-1].model_id)


def _literals_sql(row: Row, *names: str) -> str:
    return ", ".join(f"{literal(row[name])} AS {name}" for name in names)


def _score(records: DataFrame, model_sql: str) -> DataFrame:
    return (
        missing_as_null(records)
        .withColumn("model", expr(model_sql))
        .selectExpr("*", "model.model_id", f"{_MARGIN_SQL} AS margin")
        .withColumn("score", expr("1 / (1 + exp(-margin))"))
        .withColumns(
            {"prediction": predicted_class("score"), "confidence": confidence("score")}
        )
        .drop("model")
    )
