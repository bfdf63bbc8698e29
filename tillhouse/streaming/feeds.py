"""Parquet streaming sources: read live from an input folder, or replay a stored table for backfills."""

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.parquet import Schema, schema_to_ddl, read_table
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import STORE_SALES
from tillhouse.sources.scratch import create_scratch_folder

MIN_REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 2000


def read_file_stream(
    spark: SparkSession,
    input_path: str,
    schema: Schema = STORE_SALES,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from `input_path`, oldest file first."""
    return (
        spark.readStream.schema(schema_to_ddl(schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_path)
    )


def replay_sales_stream(
    raw: RawLayer, columns: Iterable[str] = STORE_SALES
) -> DataFrame:
    """Replay the selected columns of the raw sales extract as a stream of multiple micro-batches.

    A table with enough files is read in place. Micro-batches consume whole files, so a table with too
    few is first split into smaller files in a scratch folder.
    """
    schema = {name: STORE_SALES[name] for name in columns}
    input_path = raw.path("store_sales")
    file_count = len(raw.sales.inputFiles())
    if file_count < MIN_REPLAY_BATCHES:
        input_path = create_scratch_folder(raw.spark, "inbox")
        records_per_file = ceil(raw.sales.count() / MIN_REPLAY_BATCHES)
        raw.sales.select(*schema).write.mode("append").option(
            "maxRecordsPerFile", records_per_file
        ).parquet(input_path)
        file_count = len(read_table(raw.spark, input_path, schema).inputFiles())
    return read_file_stream(
        raw.spark,
        input_path,
        schema,
        min(ceil(file_count / MIN_REPLAY_BATCHES), MAX_FILES_PER_BATCH),
    )
