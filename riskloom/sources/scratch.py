"""Scratch storage shared by all executors, for intermediate results that are reused."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.sinks import write_parquet
from riskloom.sources.tables import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_OWN_FOLDER = f"riskloom-{uuid.uuid4().hex}"

# Paths of the intermediate tables written by the current @frees_scratch operator, if any.
_interim_tables: ContextVar[list[str]] = ContextVar("interim_tables")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this process's scratch directory."""
    return f"{_process_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that survives executor loss.

    Unlike a checkpoint, a table supports column pruning and gives the planner accurate size stats.
    """
    path = new_scratch_path(df.sparkSession, "table")
    _interim_tables.get([]).append(path)
    return write_parquet(df, path)


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _interim_tables.set(interim_paths := [])
        try:
            lazy_df = operator(*args, **kwargs)
        finally:
            _interim_tables.reset(token)
        result = materialize(lazy_df)
        for path in interim_paths:
            fs, hadoop_path = resolve_hadoop_path(result.sparkSession, path)
            fs.delete(hadoop_path, True)
        return result

    return wrapper


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only when its results are no longer in use."""
    fs, hadoop_path = resolve_hadoop_path(spark, _process_scratch_dir(spark))
    fs.delete(hadoop_path, True)


def _process_scratch_dir(spark: SparkSession) -> str:
    """Return this process's scratch directory. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir and not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"{(shared_dir or _local_scratch_dir()).rstrip('/')}/{_OWN_FOLDER}"


@cache
def _local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
