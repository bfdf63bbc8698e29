"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


def join(location: str, *names: str) -> str:
    """Join the path segments in `names` onto `location`."""
    return "/".join([str(location).rstrip("/"), *names])


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    return read_bytes(spark, location).decode()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    write_bytes_atomically(spark, location, text.encode())


def write_bytes_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    file_system, path = _get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was already published by another run")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    location = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location
