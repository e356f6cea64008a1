"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Iterable

from riskloom.schema import FEATURES, RAW_COLUMNS


def format_columns(template: str, columns: Iterable[str], separator: str = ", ") -> str:
    """Render and join the template per column; ``{c}`` is its name, ``{i}`` its 1-based index."""
    return separator.join(
        template.format(c=name, i=i) for i, name in enumerate(columns, start=1)
    )


def snap_zero_sql(expr: str) -> str:
    """Build an expression that replaces values within 1e-9 of zero with 0."""
    return f"if(abs({expr}) <= 1e-9, 0, {expr})"


def pad_empty_sql(table: str) -> str:
    """Build a subquery that pads an empty table with a null row; only that row has null ``real``."""
    return f"(FROM (SELECT *, 1 AS real FROM {table}) POSITIONAL JOIN range(1))"


def unpivot_sql(table: str, columns: Iterable[str], id_columns_sql: str = "") -> str:
    """Build a subquery that unpivots the columns into ``(feature, v)`` rows."""
    select_template = (
        "SELECT " + id_columns_sql + " '{c}' AS feature, {c} AS v FROM " + table
    )
    return f"({format_columns(select_template, columns, ' UNION ALL ')})"


def grouped_metrics_sql(group_by: str, table: str) -> str:
    """Build a subquery for ``n`` and classification metrics per group, with rank-sum ROC AUC."""
    return f"""(
        SELECT {group_by}, count(*) AS n, avg((label = prediction)::INT) AS accuracy,
            coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
            coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
            coalesce(2 * sum(label * prediction) / nullif(sum(label + prediction), 0), 0) AS f1,
            (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                / nullif(sum(label) * sum(1 - label), 0) AS roc_auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
            FROM {table})
        GROUP BY {group_by})"""


def box_plot_sql(group_by: str, table: str) -> str:
    """Build a subquery for the box plot statistics of ``v`` per group."""
    return f"""(
        SELECT {group_by}, count(*) AS n, q1, median, q3,
            min(v) FILTER (NOT low AND NOT high) AS whisker_low,
            max(v) FILTER (NOT low AND NOT high) AS whisker_high,
            count(*) FILTER (low) AS outliers_low, count(*) FILTER (high) AS outliers_high
        FROM (
            SELECT *, v < q1 - 1.5 * (q3 - q1) - 1e-9 AS low,
                v > q3 + 1.5 * (q3 - q1) + 1e-9 AS high
            FROM {table}
            JOIN (SELECT {group_by}, {QUARTILES} FROM {table} GROUP BY ALL) USING ({group_by})
            WHERE v IS NOT NULL)
        GROUP BY ALL)"""


QUARTILES = """quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    quantile_cont(v, 0.75) AS q3"""

STATISTICS = f"""avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, {QUARTILES},
    max(v) AS max_value"""

_FINITE_FEATURES = format_columns("if(isfinite({c}), {c}, NULL) AS {c}", FEATURES)

LABELLED_EXAMS = f"""labelled AS (
    SELECT * REPLACE ({_FINITE_FEATURES}), if(target > 0, 1, 0) AS label FROM exams)"""

NEW_RECORDS = f"records AS (SELECT * REPLACE ({_FINITE_FEATURES}) FROM new_exams)"

CELL_AS_NUMBER = r"""if(
    regexp_full_match({c}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast({c} AS DOUBLE)), try_cast({c} AS DOUBLE), NULL)"""

TYPED_LINES = f"""split_lines AS (
    SELECT file_id, line_no, fetched_at, {format_columns("string_split(line, ',')[{i}] AS {c}", RAW_COLUMNS)}
    FROM exam_lines WHERE trim(line, ' ') <> '' AND len(string_split(line, ',')) <= 14),
typed AS (SELECT * REPLACE ({format_columns(CELL_AS_NUMBER + " AS {c}", RAW_COLUMNS)}) FROM split_lines)"""
