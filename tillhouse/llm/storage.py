"""Helpers for materializing intermediate DataFrames and for custom-format file I/O from tasks on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files immediately.

    Shuffle files can be as large as the corpus and would otherwise stay on disk until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def require_empty_folder(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute URI. Raise FileExistsError if it is not empty, to avoid overwriting data."""
    if files.list_names(spark, location):
        raise FileExistsError(f"{location} is not empty")
    return files.qualify_path(spark, location)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop prints local URIs without percent-encoding.
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


@contextmanager
def publishing(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task. A retried task overwrites its earlier output."""
    filesystem, path = _resolve_filesystem(location)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_for_range_reads(location: str) -> pa.NativeFile:
    """Open a file from a task for byte-range reads with `read_at(length, offset)`."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)
