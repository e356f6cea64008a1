"""DuckDB reference SQL for the profiling queries."""

from riskloom.queries.cleaning_sql import CLEANED_EXAMS
from riskloom.queries.shared_sql import (
    LABELLED_EXAMS,
    QUARTILES,
    STATISTICS,
    box_plot_sql,
    unpivot_sql,
    format_columns,
    pad_empty_sql,
    snap_zero_sql,
)
from riskloom.schema import (
    FEATURES,
    KEY_CONTINUOUS_FEATURES,
    CONTINUOUS_FEATURES,
    RAW_COLUMNS,
)

_ALL_COLUMNS = ("exam_id", "site_id", "referral", *RAW_COLUMNS)
_STATISTIC_NAMES = ("mean", "std", "min_value", "q1", "median", "q3", "max_value")
_SNAPPED_STATISTICS = format_columns(snap_zero_sql("{c}") + " AS {c}", _STATISTIC_NAMES)
_NORMAL_DENSITY = "exp(-0.5 * ((x - v) / h) ** 2) / (h * sqrt(2 * pi()))"


def _non_null_values_sql(columns: tuple[str, ...]) -> str:
    return f"""{LABELLED_EXAMS},
    vals AS (FROM {unpivot_sql("labelled", columns, "exam_id, label,")} WHERE v IS NOT NULL)"""


def _pearson_sql(a: str, b: str) -> str:
    return snap_zero_sql(f"nullif(corr({a}, {b}), 'NaN')")


_BIN_SPECS = """layouts AS (
    SELECT feature, count(*) AS n, min(v) AS low, max(v) - min(v) AS span,
        stddev_samp(v) * n ** -0.2 AS h,
        nullif(quantile_cont(v, 0.75) - quantile_cont(v, 0.25), 0) AS iqr,
        if(span = 0, 1, ceil(greatest(log2(n) + 1, span / (2 * iqr * n ** (-1 / 3))) - 1e-9))::INT
            AS k
    FROM vals GROUP BY feature)"""

CLEANED_PROFILE = f"""
WITH cleaned AS ({CLEANED_EXAMS}),
vals AS (
    FROM (SELECT COLUMNS(*)::DOUBLE, target AS label FROM {pad_empty_sql("cleaned")})
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (label, real, range)))))
SELECT * REPLACE ({_SNAPPED_STATISTICS}) FROM (
    SELECT column_name, count(v) AS non_null, count(real) - count(v) AS missing, {STATISTICS},
        {_pearson_sql("v", "label")} AS target_corr
    FROM vals GROUP BY column_name)"""

TABLE_SHAPE = """
SELECT count(*) AS row_count, (SELECT count(*)::INT FROM (DESCRIBE exams)) AS column_count
FROM exams"""

_COLUMN_OVERVIEW_TEMPLATE = """SELECT '{c}' AS column_name, {i} AS ordinal, typeof(min({c})) AS stored_as,
    count(*) AS row_count, count({c}) AS present FROM labelled"""

COLUMN_OVERVIEW = f"""
WITH {LABELLED_EXAMS}
SELECT column_name, ordinal,
    CASE stored_as WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(stored_as) END
        AS data_type,
    row_count, present, row_count - present AS missing,
    100 * missing / nullif(row_count, 0) AS missing_percent,
    row_number() OVER (ORDER BY present, ordinal)::INT AS missing_rank
FROM ({format_columns(_COLUMN_OVERVIEW_TEMPLATE, _ALL_COLUMNS, " UNION ALL ")})"""

FIRST_EXAMS = f"""
WITH {LABELLED_EXAMS} SELECT * EXCLUDE (label) FROM labelled ORDER BY exam_id LIMIT 5"""

COLUMN_STATISTICS = f"""
WITH {LABELLED_EXAMS}
SELECT feature AS column_name, count(v) AS n, {STATISTICS}
FROM {unpivot_sql(pad_empty_sql("labelled"), RAW_COLUMNS)} GROUP BY feature"""

SITE_STATISTICS = f"""
WITH {LABELLED_EXAMS}
SELECT * REPLACE ({_SNAPPED_STATISTICS}) FROM (
    SELECT site_id, feature, count(v) AS n, count(*) - count(v) AS missing, {STATISTICS}
    FROM {unpivot_sql("labelled", CONTINUOUS_FEATURES, "site_id,")} WHERE site_id IS NOT NULL GROUP BY ALL)"""

CLASS_COUNTS = f"""
WITH {LABELLED_EXAMS}
SELECT label, count(*) AS n, n / (SELECT count(*) FROM exams) AS share,
    n - count(target) AS ungraded
FROM labelled GROUP BY label"""

PAIRWISE_CORRELATIONS = f"""
WITH {LABELLED_EXAMS}, vals AS {unpivot_sql(pad_empty_sql("labelled"), [*FEATURES, "label"], "exam_id,")}
SELECT a.feature AS column_a, b.feature AS column_b, count(a.v + b.v) AS n,
    {_pearson_sql("a.v", "b.v")} AS r
FROM vals a JOIN vals b ON a.exam_id IS NOT DISTINCT FROM b.exam_id
GROUP BY a.feature, b.feature"""

LABEL_CORRELATIONS = f"""
SELECT column_a AS column_name, r,
    row_number() OVER (ORDER BY round(r, 9) DESC NULLS LAST, column_a)::INT AS corr_rank
FROM ({PAIRWISE_CORRELATIONS}) WHERE column_b = 'label'"""

HISTOGRAMS = f"""
WITH {_non_null_values_sql(FEATURES)}, {_BIN_SPECS},
sized AS (
    SELECT feature, k, if(span = 0, low - 0.5, low) AS low, if(span = 0, 1, span / k) AS width
    FROM layouts),
counted AS (
    SELECT feature, least(floor((v - low) / width + 1e-9), k - 1)::INT AS bin, count(*) AS found
    FROM vals JOIN sized USING (feature) GROUP BY ALL)
SELECT feature, bin, {snap_zero_sql("low + bin * width")} AS left_edge,
    {snap_zero_sql("low + (bin + 1) * width")} AS right_edge, coalesce(found, 0) AS n_values
FROM (SELECT *, unnest(range(k))::INT AS bin FROM sized) LEFT JOIN counted USING (feature, bin)"""

DENSITY_CURVES = f"""
WITH {_non_null_values_sql(FEATURES)}, {_BIN_SPECS},
points AS (
    SELECT *, low + point_no * span / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM layouts WHERE span > 0)),
curves AS (
    SELECT feature, point_no, x, n * span / k AS scale, avg({_NORMAL_DENSITY}) AS height
    FROM points JOIN vals USING (feature) GROUP BY ALL)
SELECT feature, point_no, {snap_zero_sql("x")} AS x, {snap_zero_sql("height")} AS density,
    {snap_zero_sql("height * scale")} AS curve_count
FROM curves"""

CLASS_DENSITY_CURVES = f"""
WITH {_non_null_values_sql(KEY_CONTINUOUS_FEATURES)},
classes AS (
    SELECT feature, label, min(v) AS low, max(v) AS high, stddev_samp(v) * count(*) ** -0.2 AS h,
        sum(count(*)) OVER (PARTITION BY feature) AS n
    FROM vals GROUP BY feature, label),
points AS (
    SELECT *, low - 3 * h + point_no * (high - low + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM classes WHERE high > low))
SELECT feature, label, point_no, {snap_zero_sql("min(x)")} AS x,
    {snap_zero_sql(f"sum({_NORMAL_DENSITY}) / min(n)")} AS density
FROM points JOIN vals USING (feature, label) GROUP BY feature, label, point_no"""

BOX_PLOTS = (
    f"WITH {_non_null_values_sql(FEATURES)} FROM {box_plot_sql('feature', 'vals')}"
)

CLASS_BOX_PLOTS = f"WITH {_non_null_values_sql(CONTINUOUS_FEATURES)} FROM {box_plot_sql('feature, label', 'vals')}"

OUTLIERS = f"""
WITH {_non_null_values_sql(CONTINUOUS_FEATURES)},
fences AS (
    SELECT feature, {QUARTILES}, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM vals GROUP BY feature)
SELECT exam_id, feature, v AS reading, if(v < low, 'low', 'high') AS side,
    if(v < low, low, high) AS fence
FROM vals JOIN fences USING (feature) WHERE v < low - 1e-9 OR v > high + 1e-9"""

PAIR_COUNTS = f"""
WITH {_non_null_values_sql(KEY_CONTINUOUS_FEATURES)},
binned AS (
    SELECT *, list_position({list(KEY_CONTINUOUS_FEATURES)}, feature) AS place,
        min(v) OVER same AS low, max(v) OVER same AS high,
        if(low = high, 0, least(floor(32 * (v - low) / (high - low) + 1e-9), 31))::INT AS bin
    FROM vals WINDOW same AS (PARTITION BY feature))
SELECT x.feature AS feature_x, y.feature AS feature_y, x.label, x.bin AS bin_x, y.bin AS bin_y,
    count(*) AS n
FROM binned x JOIN binned y ON x.exam_id = y.exam_id AND x.place < y.place GROUP BY ALL"""

_DISTINCT_VALUES = """SELECT '{c}' AS column_name, count(*) AS n_distinct,
    count(*) > count({c}) AS has_missing FROM (SELECT DISTINCT {c} FROM labelled)"""

DISTINCT_COUNTS = f"WITH {LABELLED_EXAMS} {format_columns(_DISTINCT_VALUES, _ALL_COLUMNS, ' UNION ALL ')}"
