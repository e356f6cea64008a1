"""Classification metrics for a scored DataFrame, with arbitrary grouping.

A scored DataFrame has a 0/1 ``label``, a 0/1 ``prediction`` and a ``score`` that ranks the rows.
Groups are usually runs, folds or sites; all groups are evaluated in one job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.operators.frames import snap_zeros, stack, sum_columns
from riskloom.operators.ordering import Ordering
from riskloom.sources.scratch import materialize

METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# Maps each confusion matrix cell to its (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_counts(scored_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return scored_df.groupBy(*group_keys).agg(
        *[
            F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
            for name, (label, prediction) in CONFUSION_CELLS.items()
        ]
    )


def confusion_matrix(scored_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return each group's confusion matrix as two rows, one per ``actual`` label."""
    return confusion_counts(scored_df, group_keys).selectExpr(
        *group_keys,
        "stack(2, 0, tn, fp, 1, fn, tp) AS (actual, predicted_0, predicted_1)",
    )


def evaluate(scored_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, confusion counts and the five metrics per group, with class 1 as positive.

    Precision, recall and F1 are 0 where undefined. ``roc_auc`` is the exact fraction of
    concordant positive-negative pairs, with ties counting half, computed from a running count of
    negatives over the distinct scores. It is null if there is only one class or no scores.
    ``scored_df`` is scanned once; later steps use the materialized per-score counts.
    """
    counts_df = materialize(confusion_counts(scored_df, [*group_keys, "score"]))
    ordering = Ordering.plan(counts_df, group_keys, ["score"])
    per_score_df = counts_df.selectExpr("*", "tn + fp AS negatives")
    concordant_pairs = "nvl2(score, (tp + fn) * (negatives_upto - negatives / 2), NULL)"
    return (
        ordering.running_totals(per_score_df, ["negatives"])
        .groupBy(*group_keys)
        .agg(
            *sum_columns(CONFUSION_CELLS),
            F.expr(f"sum({concordant_pairs}) AS ordered_pairs"),
        )
        .selectExpr(
            *group_keys,
            "tn + fp + fn + tp AS n",
            *CONFUSION_CELLS,
            "(tp + tn) / (tn + fp + fn + tp) AS accuracy",
            *[
                f"{sql} AS {name}"
                for name, sql in _class_metrics_sql("tp", "fp", "fn").items()
            ],
            "try_divide(ordered_pairs, double(tp + fn) * (tn + fp)) AS roc_auc",
        )
    )


def classification_report(
    scored_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus accuracy and averages."""
    negative_metrics = _class_metrics_sql("tn", "fn", "fp")
    positive_metrics = _class_metrics_sql("tp", "fp", "fn")
    metric_pairs = list(zip(negative_metrics.values(), positive_metrics.values()))
    num_rows = "(tn + fp + fn + tp)"
    num_classes = f"(int(tp < {num_rows}) + int(tn < {num_rows}))"
    entries = [
        ["'0'", *negative_metrics.values(), "tn + fp", f"tp < {num_rows}"],
        ["'1'", *positive_metrics.values(), "tp + fn", f"tn < {num_rows}"],
        ["'accuracy'", *[f"(tp + tn) / {num_rows}"] * 3, num_rows, "true"],
        [
            "'macro avg'",
            *[f"({neg} + {pos}) / {num_classes}" for neg, pos in metric_pairs],
            num_rows,
            "true",
        ],
        [
            "'weighted avg'",
            *[
                f"({neg} * (tn + fp) + {pos} * (tp + fn)) / {num_rows}"
                for neg, pos in metric_pairs
            ],
            num_rows,
            "true",
        ],
    ]
    stack_args = ", ".join(expr for entry in entries for expr in entry)
    return (
        confusion_counts(scored_df, group_keys)
        .filter(f"{num_rows} > 0")
        .selectExpr(
            *group_keys,
            f"stack({len(entries)}, {stack_args}) AS (entry, precision, recall, f1, support, occurs)",
        )
        .filter("occurs")
        .drop("occurs")
    )


def summarize_folds(
    fold_metrics_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each metric's unweighted ``mean`` and population ``std`` across folds.

    Both are null if the metric is null in any fold.
    """
    has_no_nulls = "count(value) = count(*)"
    return (
        stack(fold_metrics_df, METRICS, group_keys)
        .groupBy(*group_keys, col("feature").alias("metric"))
        .agg(
            F.expr("int(count(*)) AS n_folds"),
            F.expr(f"IF({has_no_nulls}, avg(value), NULL) AS mean"),
            F.expr(f"IF({has_no_nulls}, stddev_pop(value), NULL) AS std"),
        )
        .transform(snap_zeros, ["std"])
    )


def fold_averages(fold_metrics_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute tuning metrics per group: mean accuracy, and ROC AUC mean and standard deviation."""
    has_no_nulls = "count(roc_auc) = count(*)"
    return fold_metrics_df.groupBy(*group_keys).agg(
        F.expr("avg(accuracy) AS mean_accuracy"),
        F.expr(f"IF({has_no_nulls}, avg(roc_auc), NULL) AS mean_roc_auc"),
        F.expr(f"IF({has_no_nulls}, stddev_pop(roc_auc), NULL) AS std_roc_auc"),
    )


def mark_best(results_df: DataFrame, metric_col: str, key: str) -> DataFrame:
    """Flag the row with the highest non-null metric as ``best``, breaking ties by lowest key."""
    results_df = materialize(results_df)
    best_rows = (
        results_df.dropna(subset=[metric_col]).orderBy(desc(metric_col), key).take(1)
    )
    return results_df.withColumn("best", col(key).isin([row[key] for row in best_rows]))


def _class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
    def build_ratio_sql(numerator: str, errors: str) -> str:
        return f"coalesce(try_divide({numerator}, {numerator} + {errors}), 0D)"

    return {
        "precision": build_ratio_sql(tp, fp),
        "recall": build_ratio_sql(tp, fn),
        "f1": build_ratio_sql(f"2 * {tp}", f"{fp} + {fn}"),
    }
