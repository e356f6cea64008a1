"""DuckDB reference SQL for the evaluation queries."""

from riskloom.queries.shared_sql import box_plot_sql, grouped_metrics_sql, snap_zero_sql

_METRICS = 'accuracy, "precision", recall, f1, roc_auc'
_HYPERPARAMETERS = "n_trees, max_depth, min_split, min_leaf"

SCORED_ROWS = """
SELECT *, if(fold = 0, 'holdout', 'cv') AS stage, if(target > 0, 1, 0) AS label,
    (score > 0.5)::INT AS prediction
FROM run_scores WHERE isfinite(score)"""

_SCORED = f"scored AS ({SCORED_ROWS})"

_THRESHOLDS = f"""{_SCORED},
thresholds AS (
    SELECT DISTINCT run_id, stage, score AS threshold,
        (sum(1 - label) OVER at_or_above)::BIGINT AS fp,
        (sum(label) OVER at_or_above)::BIGINT AS tp,
        sum(1 - label) OVER curve AS negatives, sum(label) OVER curve AS positives
    FROM scored
    WINDOW curve AS (PARTITION BY run_id, stage), at_or_above AS (curve ORDER BY score DESC))"""

_THRESHOLD_WINDOW = "(PARTITION BY run_id, stage ORDER BY threshold DESC)"

CONFUSION_MATRICES = f"""
WITH {_SCORED}
SELECT run_id, stage, actual, count(*) FILTER (label = actual AND prediction = 0) AS predicted_0,
    count(*) FILTER (label = actual AND prediction = 1) AS predicted_1
FROM (SELECT *, unnest([0, 1]) AS actual FROM scored) GROUP BY ALL"""

HOLDOUT_METRICS = (
    f"WITH {_SCORED} FROM {grouped_metrics_sql('run_id', 'scored WHERE fold = 0')}"
)

FOLD_METRICS = f"WITH {_SCORED} FROM {grouped_metrics_sql('run_id, fold', 'scored WHERE fold <> 0')}"

SITE_METRICS = f"""
WITH {_SCORED},
located AS (SELECT scored.*, site_id FROM scored JOIN exams USING (exam_id))
FROM {grouped_metrics_sql("run_id, site_id", "located WHERE site_id IS NOT NULL")}"""

FOLD_SUMMARIES = f"""
SELECT run_id, metric, count(*)::INT AS n_folds, if(count(v) = count(*), avg(v), NULL) AS mean,
    if(count(v) = count(*), {snap_zero_sql("stddev_pop(v)")}, NULL) AS std
FROM ({FOLD_METRICS}) UNPIVOT INCLUDE NULLS (v FOR metric IN ({_METRICS}))
GROUP BY run_id, metric"""

CLASS_REPORTS = f"""
WITH {_SCORED},
classes AS (
    SELECT run_id, stage, class::VARCHAR AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS "precision",
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        2 * count(*) FILTER (label = prediction) / (count(*) + count(*) FILTER (label = prediction))
            AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM scored)
    GROUP BY run_id, stage, class)
FROM classes
UNION ALL
SELECT run_id, stage, 'accuracy', avg((label = prediction)::INT) AS hits, hits, hits, count(*)
FROM scored GROUP BY run_id, stage
UNION ALL
SELECT run_id, stage, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_id, stage
UNION ALL
SELECT run_id, stage, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
FROM classes GROUP BY run_id, stage"""

ROC_POINTS = f"""
WITH {_THRESHOLDS},
kept AS (
    FROM thresholds WINDOW down AS {_THRESHOLD_WINDOW}
    QUALIFY (2 * fp = lag(fp) OVER down + lead(fp) OVER down
         AND 2 * tp = lag(tp) OVER down + lead(tp) OVER down) IS NOT TRUE)
SELECT run_id, stage, point_no, threshold, fp, tp, fp / nullif(negatives, 0) AS fpr,
    tp / nullif(positives, 0) AS tpr
FROM (
    SELECT *, row_number() OVER {_THRESHOLD_WINDOW} AS point_no FROM kept
    UNION ALL
    SELECT DISTINCT run_id, stage, NULL, 0, 0, negatives, positives, 0 FROM kept)"""

PRECISION_RECALL_POINTS = f"""
WITH {_THRESHOLDS}
SELECT run_id, stage, row_number() OVER {_THRESHOLD_WINDOW} AS point_no, threshold,
    tp / (tp + fp) AS "precision", if(positives = 0, 1, tp / positives) AS recall
FROM thresholds
UNION ALL
SELECT DISTINCT run_id, stage, 0, NULL, 1, 0 FROM thresholds"""

SCORE_BOX_PLOTS = f"""
WITH {_SCORED}, vals AS (SELECT run_id, label, score AS v FROM scored)
SELECT * EXCLUDE (outliers_low, outliers_high), outliers_low + outliers_high AS outliers
FROM {box_plot_sql("run_id, label", "vals")}"""

_FOLD_AVERAGES = f"""averages AS (
    SELECT run_id, avg(accuracy) AS mean_accuracy,
        if(count(roc_auc) = count(*), avg(roc_auc), NULL) AS mean_roc_auc
    FROM ({FOLD_METRICS}) GROUP BY run_id)"""

RANKED_GRID_CELLS = f"""
WITH {_FOLD_AVERAGES}
SELECT run_id, session_id, {_HYPERPARAMETERS}, mean_accuracy, mean_roc_auc,
    row_number() OVER (PARTITION BY session_id
        ORDER BY round(mean_roc_auc, 12) DESC NULLS LAST, run_id)::INT AS cell_rank
FROM model_runs LEFT JOIN averages USING (run_id) WHERE model_name = 'grid_cell'"""

COMPARED_CANDIDATES = f"""
SELECT run_id, session_id, model_name, coalesce(n, 0) AS n, {_METRICS},
    roc_auc IS NOT NULL AND row_number() OVER (PARTITION BY session_id
        ORDER BY round(roc_auc, 12) DESC NULLS LAST, run_id) = 1 AS selected
FROM model_runs LEFT JOIN ({HOLDOUT_METRICS}) USING (run_id) WHERE model_name <> 'grid_cell'"""

CANDIDATES_BY_CV = f"""
WITH {_FOLD_AVERAGES}
SELECT run_id, session_id, model_name, mean_roc_auc AS cv_roc_auc, roc_auc,
    cv_roc_auc IS NOT NULL AND row_number() OVER (PARTITION BY session_id
        ORDER BY round(cv_roc_auc, 12) DESC NULLS LAST, run_id) = 1 AS selected
FROM ({COMPARED_CANDIDATES}) LEFT JOIN averages USING (run_id)"""

BEST_MODEL_METADATA = f"""
SELECT session_id, run_id,
    if(model_name = 'logistic_regression', 'Logistic Regression', 'Random Forest') AS algorithm,
    started_at AS training_date, {_HYPERPARAMETERS}, {_METRICS},
    coalesce(len(artifacts), 0)::INT AS n_files
FROM ({COMPARED_CANDIDATES}) JOIN model_runs USING (run_id, session_id, model_name)
WHERE selected"""

LOGGED_METRICS = f"""
WITH summaries AS ({FOLD_SUMMARIES}),
measured AS (
    SELECT run_id, metric, metric_value
    FROM ({HOLDOUT_METRICS}) UNPIVOT (metric_value FOR metric IN ({_METRICS}))
    UNION ALL SELECT run_id, 'mean_cv_' || metric, mean FROM summaries
    UNION ALL SELECT run_id, 'std_cv_' || metric, std FROM summaries)
SELECT run_id, metric, session_id, model_name, metric_value
FROM measured JOIN model_runs USING (run_id)
WHERE model_name <> 'grid_cell' AND metric_value IS NOT NULL"""
