"""DuckDB reference SQL for the cleaning queries."""

from riskloom.queries.shared_sql import (
    CELL_AS_NUMBER,
    LABELLED_EXAMS,
    QUARTILES,
    TYPED_LINES,
    unpivot_sql,
    format_columns,
    pad_empty_sql,
    snap_zero_sql,
)
from riskloom.schema import (
    DOCUMENTED_LEVELS,
    FEATURES,
    CONTINUOUS_FEATURES,
    RAW_COLUMNS,
)

_Q1 = "quantile_cont({c}, 0.25) OVER ()"
_Q3 = "quantile_cont({c}, 0.75) OVER ()"
_CAPPED = f"""if({{c}} IS NULL, NULL, least(
    greatest({{c}}, {_Q1} - 1.5 * ({_Q3} - {_Q1})), {_Q3} + 1.5 * ({_Q3} - {_Q1}))) AS {{c}}"""
_Z_SCORE = """if(min({c}) OVER () = max({c}) OVER (), {c} - {c},
    ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER ())"""
_INDICATORS = ", ".join(
    f"if({name} = {level}, 1, 0) AS {name}_{level}"
    for name, levels in DOCUMENTED_LEVELS.items()
    for level in levels[1:]
)
_UNENCODED_FEATURES = [name for name in FEATURES if name not in DOCUMENTED_LEVELS]


def _impute_sql(table: str) -> str:
    return f"""coalesce(ca, (SELECT quantile_cont(ca, 0.5) FROM {table})) AS ca,
        coalesce(thal, (SELECT thal FROM {table} WHERE thal IS NOT NULL
                        GROUP BY thal ORDER BY count(*) DESC, thal LIMIT 1)) AS thal"""


_DISTINCT_ROWS = f"""{TYPED_LINES},
kept AS (
    SELECT DISTINCT * EXCLUDE (file_id, line_no, fetched_at) REPLACE ({_impute_sql("typed")})
    FROM typed)"""

TYPED_EXAMS = (
    f"WITH {TYPED_LINES} SELECT {format_columns('{c}', RAW_COLUMNS)} FROM typed"
)

CLEANED_EXAMS = f"""
WITH {_DISTINCT_ROWS},
capped AS (SELECT * REPLACE ({format_columns(_CAPPED, CONTINUOUS_FEATURES)}) FROM kept)
SELECT * EXCLUDE ({format_columns("{c}", DOCUMENTED_LEVELS)})
    REPLACE ({format_columns(_Z_SCORE + " AS {c}", CONTINUOUS_FEATURES)}, if(target > 0, 1, 0) AS target),
    {_INDICATORS}
FROM capped"""

CLEANING_AUDIT = f"""
WITH {_DISTINCT_ROWS}
SELECT (SELECT count(*) FROM exam_lines) AS lines_read,
    (SELECT count(*) FROM exam_lines WHERE trim(line, ' ') = '') AS lines_blank,
    (SELECT count(*) FROM exam_lines WHERE len(string_split(line, ',')) > 14) AS lines_quarantined,
    count(*) AS rows_before,
    if(count(ca) > 0, count(*) - count(ca), 0) AS ca_filled,
    if(count(thal) > 0, count(*) - count(thal), 0) AS thal_filled,
    count(*) - (SELECT count(*) FROM kept) AS duplicates_removed,
    (SELECT count(*) FROM kept) AS rows_after,
    (SELECT {format_columns("count(*) - count({c})", _UNENCODED_FEATURES, " + ")} FROM kept) AS nulls_left,
    (SELECT count(*) > 0 AND {format_columns("count(*) = count({c})", _UNENCODED_FEATURES, " AND ")} FROM kept)
        AS passed
FROM typed"""

COERCION_COUNTS = f"""
WITH {TYPED_LINES},
judged AS (
    SELECT feature, trim(v, ' ') AS cell, CASE
        WHEN {CELL_AS_NUMBER.format(c="v")} IS NOT NULL THEN 'numbers'
        WHEN cell = '?' THEN 'marked'
        WHEN cell <> '' THEN 'unreadable'
        WHEN real = 1 THEN 'blank' END AS outcome
    FROM {unpivot_sql(pad_empty_sql("split_lines"), RAW_COLUMNS, "real,")}),
counted AS (SELECT *, count(*) AS copies FROM judged GROUP BY ALL)
SELECT feature AS column_name,
    {format_columns("sum(if(outcome = '{c}', copies, 0))::BIGINT AS {c}",
          ["numbers", "marked", "blank", "unreadable"])},
    first(cell ORDER BY copies DESC, cell) FILTER (outcome = 'unreadable') AS top_unreadable
FROM counted GROUP BY feature"""

IMPUTED_EXAMS = f"""
WITH {LABELLED_EXAMS},
filled AS (SELECT exam_id, {_impute_sql("labelled")} FROM labelled)
SELECT filled.*, labelled.ca IS DISTINCT FROM filled.ca AS ca_filled,
    labelled.thal IS DISTINCT FROM filled.thal AS thal_filled
FROM filled JOIN labelled USING (exam_id)"""

DISTINCT_EXAMS = f"""
WITH {LABELLED_EXAMS}
SELECT min(exam_id) AS exam_id, {format_columns("{c}", RAW_COLUMNS)}, count(*) AS copies
FROM labelled GROUP BY ALL"""

OUTLIER_FENCES = f"""
WITH {LABELLED_EXAMS}
SELECT feature, n, q1, q3, q3 - q1 AS iqr, {snap_zero_sql("q1 - 1.5 * iqr")} AS lower_fence,
    {snap_zero_sql("q3 + 1.5 * iqr")} AS upper_fence
FROM (
    SELECT feature, count(v) AS n, {QUARTILES}
    FROM {unpivot_sql(pad_empty_sql("labelled"), CONTINUOUS_FEATURES)} GROUP BY feature)"""

CAPPED_MEASURES = f"WITH {LABELLED_EXAMS} SELECT exam_id, {format_columns(_CAPPED, CONTINUOUS_FEATURES)} FROM labelled"

STANDARDIZED_MEASURES = f"""
WITH {LABELLED_EXAMS}
SELECT exam_id, {format_columns(snap_zero_sql(_Z_SCORE) + " AS {c}", CONTINUOUS_FEATURES)} FROM labelled"""

ACTIVE_INDICATORS = rf"""
WITH {LABELLED_EXAMS},
coded AS {unpivot_sql("labelled", DOCUMENTED_LEVELS, "exam_id,")},
indicators AS (
    SELECT DISTINCT feature, v,
        feature || '_' || regexp_replace(if(v = 0, 0, v)::VARCHAR, '\.0$', '') AS name
    FROM coded QUALIFY v > min(v) OVER (PARTITION BY feature))
SELECT exam_id, (SELECT count(*) FROM indicators)::INT AS n_indicators,
    coalesce(string_agg(name, ',' ORDER BY feature), '') AS ones
FROM coded LEFT JOIN indicators USING (feature, v) GROUP BY exam_id"""

FEATURES_AND_LABEL = f"""
WITH {LABELLED_EXAMS} SELECT exam_id, {format_columns("{c}", FEATURES)}, label FROM labelled"""
