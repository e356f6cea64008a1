"""Streaming binary file I/O for tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import resolve_hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default scheme and directory, so it is the same on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its qualified URI. Raise if it is not empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, output_dir)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{output_dir} is not empty")
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, output_dir)


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each matching file, partitioned by file size. No content is read."""
    return (
        spark.read.format("binaryFile")
        .load(directory, pathGlobFilter=pattern)
        .select("path")
    )


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(address)
    return fs.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, and rename it to ``address`` on success.

    Readers never see a partial file, and a task that is run twice writes the same bytes to the
    same path. The temporary file is deleted if the write fails.
    """
    fs, path = _resolve_filesystem(address)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.unfinished"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
