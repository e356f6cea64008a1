"""DuckDB reference SQL for the feature preparation queries."""

from riskloom.queries.profiling_sql import DISTINCT_COUNTS
from riskloom.queries.shared_sql import (
    LABELLED_EXAMS,
    NEW_RECORDS,
    unpivot_sql,
    format_columns,
    snap_zero_sql,
)
from riskloom.schema import CATEGORICAL_FEATURES, FEATURES, CONTINUOUS_FEATURES

_IMPUTE_MEDIAN = "coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM labelled)) AS {c}"
_IMPUTE_MODE = """coalesce({c}, (SELECT {c} FROM labelled WHERE {c} IS NOT NULL
    GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"""

_SCALER_STATS = f"""known AS {unpivot_sql("labelled", FEATURES)},
scales AS (
    SELECT feature, fill, avg(coalesce(v, fill)) AS mean,
        if(min(v) = max(v), 1, stddev_pop(coalesce(v, fill))) AS std
    FROM (SELECT *, quantile_cont(v, 0.5) OVER (PARTITION BY feature) AS fill FROM known)
    GROUP BY feature, fill)"""


def _one_hot_sql(columns: tuple[str, ...]) -> str:
    return f"""(
    WITH levels AS (
        SELECT feature, v, count(*) AS copies,
            row_number() OVER (PARTITION BY feature ORDER BY v) AS place
        FROM {unpivot_sql("labelled", columns)} WHERE v IS NOT NULL GROUP BY feature, v),
    overall AS (
        SELECT feature, count(*)::INT AS n_levels, first(place ORDER BY copies DESC, place) AS usual
        FROM levels GROUP BY feature)
    SELECT record_id, feature, n_levels, if(v IS NULL, usual, coalesce(place, 0))::INT AS hot_level
    FROM {unpivot_sql("records", columns, "record_id,")}
    JOIN overall USING (feature) LEFT JOIN levels USING (feature, v))"""


FEATURE_ROLES = f"""
SELECT column_name AS feature,
    if(feature = 'referral' OR n_distinct <= 10, 'categorical', 'numeric') AS feature_role,
    row_number() OVER (ORDER BY
        if(feature_role = 'numeric', list_position({list(FEATURES)}, feature), NULL) NULLS LAST,
        feature)::INT AS ordinal
FROM ({DISTINCT_COUNTS}) WHERE column_name NOT IN ('exam_id', 'site_id', 'target')"""

_SLOTS = f"""{LABELLED_EXAMS}, {_SCALER_STATS}, roles AS ({FEATURE_ROLES}),
levels AS (
    SELECT feature, if(v = 0, 0, v) AS level,
        first(v) OVER (PARTITION BY feature ORDER BY count(*) DESC, v) AS fill
    FROM known WHERE v IS NOT NULL GROUP BY feature, v),
slots AS (
    SELECT *, (row_number() OVER (ORDER BY ordinal, level) - 1)::INT AS slot FROM (
        FROM scales JOIN roles USING (feature) WHERE feature_role = 'numeric'
        UNION ALL BY NAME
        FROM levels JOIN roles USING (feature) WHERE feature_role = 'categorical'))"""

IMPUTED_RECORDS = f"""
WITH {LABELLED_EXAMS}, {NEW_RECORDS}
SELECT * EXCLUDE (site_id)
    REPLACE ({format_columns(_IMPUTE_MEDIAN, CONTINUOUS_FEATURES)}, {format_columns(_IMPUTE_MODE, [*CATEGORICAL_FEATURES, "referral"])})
FROM records"""

SCALED_RECORDS = f"""
WITH {LABELLED_EXAMS}, {NEW_RECORDS}, {_SCALER_STATS},
scaled AS (
    SELECT record_id, feature, {snap_zero_sql("(coalesce(v, fill) - mean) / std")} AS z
    FROM {unpivot_sql("records", CONTINUOUS_FEATURES, "record_id,")} JOIN scales USING (feature))
SELECT record_id, {format_columns("min(z) FILTER (feature = '{c}') AS {c}", CONTINUOUS_FEATURES)}
FROM scaled GROUP BY record_id"""

ONE_HOT_LEVELS = f"""
WITH {LABELLED_EXAMS}, {NEW_RECORDS}
FROM {_one_hot_sql(CATEGORICAL_FEATURES)} UNION ALL FROM {_one_hot_sql(("referral",))}"""

FEATURE_SLOTS = rf"""
WITH {_SLOTS}
SELECT slot, concat_ws('_', feature, regexp_replace(level::VARCHAR, '\.0$', '')) AS slot_name,
    feature, fill, mean, std
FROM slots"""

FEATURE_MATRIX = f"""
WITH {_SLOTS}, {NEW_RECORDS}
SELECT record_id, slot,
    if(level IS NULL, {snap_zero_sql("(coalesce(v, fill) - mean) / std")}, 1) AS slot_value
FROM {unpivot_sql("records", FEATURES, "record_id,")} JOIN slots USING (feature)
WHERE level IS NULL OR level = coalesce(v, fill)"""
