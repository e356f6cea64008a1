"""DuckDB reference SQL for scoring exams with saved models.

DuckDB accepts text that isn't strict JSON, so the queries on request payloads have no SQL here.
"""

from riskloom.queries.shared_sql import (
    LABELLED_EXAMS,
    NEW_RECORDS,
    unpivot_sql,
    grouped_metrics_sql,
)
from riskloom.schema import CATEGORICAL_FEATURES, FEATURES

_MODEL_TERMS = """measures AS (SELECT model_id, unnest(measure_terms, max_depth := 2) FROM saved_models),
codes AS (SELECT model_id, unnest(code_terms, max_depth := 2) FROM saved_models),
levels AS (SELECT model_id, feature, fill, unnest(levels, max_depth := 2) FROM codes)"""

_LATEST_MODEL_FILTER = "model_id = (SELECT max(model_id) FROM saved_models)"


def _scores_sql(table: str, key: str) -> str:
    return f"""{_MODEL_TERMS}, vals AS {unpivot_sql(table, FEATURES, key + ",")},
    terms AS (
        SELECT {key}, model_id, feature, weight * (coalesce(v, fill) - mean) / std AS term
        FROM vals JOIN measures USING (feature)
        UNION ALL
        SELECT {key}, model_id, feature, weight
        FROM vals JOIN levels USING (feature) WHERE code = coalesce(v, fill)),
    scores AS (
        SELECT {key}, model_id, intercept + sum(term ORDER BY feature) AS margin,
            1 / (1 + exp(-margin)) AS score, (score > 0.5)::INT AS prediction
        FROM terms JOIN saved_models USING (model_id) GROUP BY {key}, model_id, intercept)"""


NEW_EXAM_SCORES = f"""
WITH {NEW_RECORDS}, {_scores_sql("records", "record_id")}
SELECT *, round_even(greatest(score, 1 - score), 4) AS confidence FROM scores WHERE {_LATEST_MODEL_FILTER}"""

SAVED_MODEL_METRICS = f"""
WITH {LABELLED_EXAMS}, {_scores_sql("labelled", "exam_id")}
SELECT *, roc_auc IS NOT NULL
    AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_id) = 1 AS best
FROM {grouped_metrics_sql("model_id", "scores JOIN labelled USING (exam_id)")}"""

UNSEEN_LEVELS = f"""
WITH {NEW_RECORDS}, {_MODEL_TERMS}
SELECT feature, v AS code, count(*) AS n_records,
    n_records / (SELECT count(*) FROM new_exams) AS share, count(DISTINCT site_id) AS n_sites
FROM {unpivot_sql("records", CATEGORICAL_FEATURES, "site_id,")}
ANTI JOIN (SELECT feature, code AS v FROM levels WHERE {_LATEST_MODEL_FILTER}) USING (feature, v)
WHERE v IS NOT NULL GROUP BY feature, v"""
