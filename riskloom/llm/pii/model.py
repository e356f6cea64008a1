"""A gradient-boosted tree classifier for spans, compiled to SQL, with per-kind thresholds."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from riskloom.functions.sql_text import literal
from riskloom.llm.batches import text_or_empty
from riskloom.llm.pii.candidates import KINDS, find_candidates
from riskloom.llm.pii.features import features
from riskloom.sources.scratch import materialize

_THRESHOLD_STEPS = 50
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SpanModel:
    """The ensemble's margin as SQL over a feature array ``x``, and a score threshold per kind."""

    margin_sql: str
    thresholds: Mapping[str, float]

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        false_negative_cost: float = 2.0,
        trees: int = 12,
        depth: int = 6,
        seed: int = 0,
    ) -> "SpanModel":
        """Train on rows of ``text`` and ground-truth ``spans``, each with a kind, start and end.

        A candidate is labelled positive if it exactly matches a ground-truth span. The trees are
        fitted on 75% of the texts. The holdout set calibrates each kind's threshold to minimize
        cost, where a false negative costs ``false_negative_cost`` and a false positive costs 1.
        """
        candidate = col("found")
        candidate_span = struct(candidate.kind, candidate.start, candidate.end)
        labelled_df = materialize(
            examples.withColumn(
                "found", explode(find_candidates(text_or_empty()))
            ).select(
                candidate.kind.alias("kind"),
                features(candidate).alias("x"),
                array_contains("spans", candidate_span)
                .eqNullSafe(True)
                .cast("int")
                .alias("label"),
                (pmod(xxhash64("text", lit(seed)), lit(4)) == 0).alias("is_held_out"),
            )
        )
        train_df = labelled_df.filter("NOT is_held_out").withColumn(
            "features", array_to_vector("x")
        )
        booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.5, seed=seed)
        model = cls(_margin_sql(booster.fit(train_df)), dict.fromkeys(KINDS, 0.5))
        holdout_df = labelled_df.filter("is_held_out").withColumn(
            "score", model.score(col("x"))
        )
        return replace(
            model,
            thresholds=model.thresholds
            | _calibrate_thresholds(holdout_df, false_negative_cost),
        )

    def score(self, feature_vector: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""
        probability_fn = expr(f"x -> 1 / (1 + exp(-2 * ({self.margin_sql})))")
        return call_function("transform", array(feature_vector), probability_fn)[0]

    def threshold(self, kind: Column) -> Column:
        """Return the minimum score at which a candidate of this kind is selected."""
        return create_map(*map(lit, chain(*self.thresholds.items())))[kind]


def _margin_sql(booster: GBTClassificationModel) -> str:
    def node_to_sql(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if split := _TREE_SPLIT_PATTERN.fullmatch(line):
            left_sql = node_to_sql(lines)
            _ = next(lines)
            right_sql = node_to_sql(lines)
            return f"if(x[{split[1]}] <= {literal(float(split[2]))}, {left_sql}, {right_sql})"
        return literal(float(line.removeprefix("Predict: ")))

    return " + ".join(
        f"{literal(weight)} * {node_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(booster.trees, booster.treeWeights)
    )


def _calibrate_thresholds(
    scored_df: DataFrame, false_negative_cost: float
) -> dict[str, float]:
    """Grid-search each kind's lowest-cost threshold, breaking ties by proximity to 0.5."""
    grid = lit([step / _THRESHOLD_STEPS for step in range(1, _THRESHOLD_STEPS)])
    cost = expr(
        f"if(score >= threshold, 1 - label, {literal(false_negative_cost)} * label)"
    )
    grouped = scored_df.withColumn("threshold", explode(grid)).groupBy(
        "kind", "threshold"
    )
    best_threshold = expr(
        "min_by(threshold, struct(cost, abs(threshold - 0.5D), threshold))"
    )
    return dict(
        grouped.agg(F.sum(cost).alias("cost"))
        .groupBy("kind")
        .agg(best_threshold)
        .collect()
    )
