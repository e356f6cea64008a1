"""DataFrame reshaping helpers shared by the other operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.numbers import finite, finite_sql, snap_to_zero
from riskloom.functions.sql_text import literal, quoted
from riskloom.session import shuffle_partitions

_REPEATS_PER_BLOCK = 1 << 16


def _columns_of_type(rows: DataFrame, *types: type) -> list[str]:
    return [field.name for field in rows.schema if isinstance(field.dataType, types)]


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the numeric column names in schema order."""
    return _columns_of_type(rows, NumericType)


def text_columns(rows: DataFrame) -> list[str]:
    """Return the string and boolean column names in schema order."""
    return _columns_of_type(rows, StringType, BooleanType)


def missing_as_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null so missing values have a single representation."""
    float_columns = _columns_of_type(rows, DoubleType, FloatType)
    return rows.withColumns({name: finite(name) for name in float_columns})


def snap_zeros(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Round near-zero values to zero in ``columns`` (default: all double columns)."""
    names = _columns_of_type(rows, DoubleType) if columns is None else columns
    return rows.withColumns({name: snap_to_zero(name) for name in names})


def stack(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns``, which must share a type, to ``(*id_columns, feature, value)``."""
    return rows.unpivot(
        list(map(quoted, id_columns)), list(map(quoted, columns)), "feature", "value"
    )


def stack_numbers(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`stack`, casting each value to a finite double or null."""
    cast_exprs = [
        f"{finite_sql(f'double({name})')} AS {name}" for name in map(quoted, columns)
    ]
    return stack(
        rows.selectExpr(*map(quoted, id_columns), *cast_exprs), columns, id_columns
    )


def stack_by_type(
    rows: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> list[DataFrame]:
    """Unpivot ``columns`` into one DataFrame per data type to avoid type coercion."""
    rows = missing_as_null(rows.select(*map(quoted, [*id_columns, *columns])))
    columns_by_type: dict[DataType, list[str]] = {}
    for name in columns:
        columns_by_type.setdefault(rows.schema[name].dataType, []).append(name)
    return [stack(rows, names, id_columns) for names in columns_by_type.values()]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted values, using Arrow to avoid a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pad_features(
    stacked_df: DataFrame, columns: Sequence[str], **defaults
) -> DataFrame:
    """Append a row of nulls and ``defaults`` per feature so each appears even for empty input."""
    names_sql = ", ".join(map(literal, columns))
    padding_df = stacked_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(CAST(array({names_sql}) AS ARRAY<STRING>)) AS feature",
        *[f"{default} AS {name}" for name, default in defaults.items()],
    )
    return stacked_df.unionByName(padding_df, allowMissingColumns=True)


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), adding a 0-based ``index_col``.

    Copies are repartitioned in blocks so no single task has to generate all copies of a row.
    """
    block_size = _REPEATS_PER_BLOCK
    blocks_df = rows.withColumn(
        index_col, expr(f"explode(sequence(0, {count_col} - 1, {block_size}))")
    )
    indices_sql = f"sequence({index_col}, {index_col} + least({block_size}, {count_col} - {index_col}) - 1)"
    repartitioned_df = blocks_df.repartition(
        shuffle_partitions(rows.sparkSession), *map(quoted, blocks_df.columns)
    )
    return repartitioned_df.withColumn(index_col, explode(expr(indices_sql)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_column_once(rows: DataFrame, name: str, costly: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Spark inlines a column's expression into every filter on it, but never through a generator.
    """
    return rows.withColumn(name, explode(array(costly)))


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [expr(f"sum({name}) AS {name}") for name in map(quoted, columns)]
