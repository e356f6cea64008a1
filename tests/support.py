"""Test helpers for reading data, comparing results and inspecting query plans."""

import json
import re
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.session import ROWS_PER_TASK, temporary_settings


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def read_pandas(data_dir, table_name: str) -> pd.DataFrame:
    """Read a Parquet table, replacing infinities with NaN so pandas treats them as missing."""
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf.assign(**pdf.select_dtypes(float).replace([np.inf, -np.inf], np.nan))


def read_csv_folder(folder) -> pd.DataFrame:
    """Read all CSV files in a folder into a pandas DataFrame without using Spark."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(folder).glob("*.csv"))), ignore_index=True
    )


def read_json_folder(folder) -> list[dict]:
    """Read the records from all JSON Lines files in a folder without using Spark."""
    files = sorted(Path(folder).glob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert _schema_fields(actual) == _schema_fields(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sorted(actual), _sorted(expected)
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df_or_plan) -> None:
    """Assert no Cartesian or nested loop joins, unpartitioned windows or row-wise Python UDFs."""
    plan = df_or_plan if isinstance(df_or_plan, str) else get_physical_plan(df_or_plan)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@contextmanager
def watching_plans(spark):
    """Yield a function that runs a query and returns its result and all its physical plans.

    A result that is written and read back loses its upstream plan, so each DataFrame's plan is
    captured just before it is written or collected.
    """
    plans = ContextVar("plans")
    df_class = type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.get([]).append(get_physical_plan(df)) or action(df)

    def run_query(query, *args):
        plans.set(captured_plans := [])
        result = query(*args)
        return result, [*captured_plans, get_physical_plan(result)]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        patch.setattr(df_class, "collect", with_plan_capture(df_class.collect))
        yield run_query


def limit_rows_per_task(spark, max_rows: int):
    """Temporarily lower the per-task row limit so small data exercises the large-group path."""
    return temporary_settings(spark, {ROWS_PER_TASK: max_rows})


def simulate_cluster_planning(spark):
    """Temporarily disable auto-broadcast and AQE coalescing to simulate large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings)


def _schema_fields(table: pa.Table) -> list:
    return [(field.name, field.type) for field in table.schema]


def _sorted(table: pa.Table) -> list[pa.ChunkedArray]:
    sort_keys = table.to_pandas().round(7)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_indices = sort_keys.sort_values([field.name for field in sort_fields]).index
    return table.take(pa.array(sort_indices, pa.int64())).columns
