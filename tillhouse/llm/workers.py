"""Helpers for running vectorized code on executors over Arrow batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import tillhouse
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

# Bounds worker memory, since vectorized code needs tens of bytes per byte of text.
SLICE_BYTES = 2 * 2**20

# Hash mixing constant: the odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    with _ship_lock:
        # If the package isn't a directory, it was loaded from an archive already submitted with the job.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for path in package_dir.rglob("*.py"):
                archive.write(path, path.relative_to(package_dir.parent))
        zip_path = files.join(
            create_scratch_folder(spark, "code"), "tillhouse-code.zip"
        )
        files.write_bytes_atomically(spark, zip_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def rows_in(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the batches as a dict."""
    for batch in batches:
        yield from batch.to_pylist()


def rebatch_by_size(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches at row boundaries into slices of about SLICE_BYTES bytes of text, or as many token IDs."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_fn(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(np.cumsum(lengths) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    bounds = find_run_boundaries(sorted_values)
    return sorted_values[bounds[:-1]], bounds[1:] - bounds[:-1]


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert the lengths of contiguous segments to their start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
