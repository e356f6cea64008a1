"""Data cleaning. Statistics are computed in one scan and applied as literals, without a join."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, struct, to_json, xxhash64

from riskloom.functions.numbers import (
    binary_label,
    finite,
    indicator_name,
    parse_number_sql,
)
from riskloom.functions.sql_text import literal, quoted
from riskloom.operators.distributions import Distribution
from riskloom.operators.frames import missing_as_null, numeric_columns, repeat_rows
from riskloom.operators.levels import most_frequent_values
from riskloom.schema import TARGET


def coerce_numeric(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as doubles; values that aren't finite decimal numbers become null."""
    parsed = rows.withColumns(
        {name: expr(parse_number_sql(quoted(name))) for name in columns}
    )
    return parsed.withColumns({name: finite(name) for name in columns})


def with_label(rows: DataFrame, target_col: str = TARGET) -> DataFrame:
    """Add a binary ``label`` derived from the target column."""
    return rows.withColumn("label", binary_label(target_col))


def compute_fill_values(
    rows: DataFrame,
    medians: Sequence[str] = (),
    modes: Sequence[str] = (),
    weight: str | None = None,
) -> dict:
    """Compute each column's imputation value: its exact median or its mode.

    Columns with no values are omitted, so they are not imputed. If the input is already
    deduplicated, ``weight`` names the column holding each row's occurrence count.
    """
    numeric_cols = [
        name for name in numeric_columns(rows) if name in (*medians, *modes)
    ]
    fill_values = most_frequent_values(
        rows, [name for name in modes if name not in numeric_cols], weight
    )
    if numeric_cols:
        summary = (
            Distribution.of_columns(rows, numeric_cols, weight=weight)
            .summary()
            .filter("n > 0")
        )
        for row in summary.select("feature", "median", "mode").collect():
            fill_values[row.feature] = (
                row.median if row.feature in medians else row.mode
            )
    return fill_values


def fill_missing(
    rows: DataFrame, fill_values: Mapping, flag: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values, adding a ``<column>_filled`` indicator for each column in ``flag``."""
    flag_exprs = {
        f"{name}_filled": isnull(quoted(name)) & lit(name in fill_values)
        for name in flag
    }
    fill_exprs = {
        name: expr(f"coalesce({quoted(name)}, {literal(value)})")
        for name, value in fill_values.items()
    }
    return missing_as_null(rows).withColumns(fill_exprs | flag_exprs)


def drop_duplicate_rows(rows: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the lowest key and counting occurrences in ``copies``."""
    return (
        missing_as_null(rows)
        .groupBy(*map(quoted, columns))
        .agg(F.min(quoted(key)).alias(key), F.count("*").alias("copies"))
        .select(*map(quoted, [key, *columns]), "copies")
    )


def with_row_key(rows: DataFrame, key: str) -> DataFrame:
    """Add a 64-bit surrogate key that distinguishes duplicates, independent of storage layout."""
    row_counts = rows.select(struct("*").alias("row")).groupBy("row").count()
    numbered = repeat_rows(row_counts, "count", "copy")
    return numbered.select(xxhash64(to_json("row"), "copy").alias(key), "row.*")


def compute_outlier_fences(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Compute the exact lower and upper Tukey fences for each column that has values."""
    summary = Distribution.of_columns(rows, columns).summary().filter("n > 0")
    fences = summary.select("feature", "lower_fence", "upper_fence").collect()
    return {name: (lower, upper) for name, lower, upper in fences}


def cap_outliers(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clamp each column to its outlier fences, preserving missing values."""
    clamp_exprs = {
        name: expr(
            f"nvl2({quoted(name)},"
            f" least(greatest({quoted(name)}, {literal(lower)}), {literal(upper)}), NULL)"
        )
        for name, (lower, upper) in compute_outlier_fences(rows, columns).items()
    }
    return missing_as_null(rows).withColumns(clamp_exprs)


def standardize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute z-scores using the population standard deviation; constant columns become 0."""
    rows = missing_as_null(rows)
    moments = rows.selectExpr(
        *[f"struct(avg({name}), stddev_pop({name}))" for name in map(quoted, columns)]
    ).first()
    z_score_exprs = {
        name: expr(
            f"({quoted(name)} - {literal(mean)}) / {literal(std)}"
            if std
            else f"nvl2({quoted(name)}, 0D, NULL)"
        )
        for name, (mean, std) in zip(columns, moments)
    }
    return rows.withColumns(z_score_exprs)


def dummy_encode(rows: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """Replace columns with 0/1 indicators, dropping the first level; nulls encode as all zeros."""
    indicators = [
        (indicator_name(name, level), f"int({quoted(name)} <=> {literal(level)})")
        for name, values in levels.items()
        for level in values[1:]
    ]
    name_counts = Counter(
        name.lower() for name in [*rows.columns, *(name for name, _ in indicators)]
    )
    if collisions := sorted(name for name, count in name_counts.items() if count > 1):
        raise ValueError(
            f"Indicator columns would share their names with others: {collisions}"
        )
    passthrough_cols = [quoted(name) for name in rows.columns if name not in levels]
    return rows.selectExpr(
        *passthrough_cols, *[f"{sql} AS {quoted(name)}" for name, sql in indicators]
    )
