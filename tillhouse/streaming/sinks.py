"""Exactly-once table sinks and a helper for running streaming queries.

Spark may replay the last micro-batch after a restart. To keep writes idempotent, each table records its
last committed batch ID, and batches that are already committed are skipped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources import files
from tillhouse.sources.patched import StoredTable
from tillhouse.sources.versioned import VersionedTable

# Takes a micro-batch and its ID, and commits to each of the job's tables with that ID as `progress`.
BatchHandler = Callable[[DataFrame, int], None]


def _checkpointed_writer(stream: DataFrame, table: StoredTable) -> DataStreamWriter:
    return stream.writeStream.option(
        "checkpointLocation", files.join(table.location, "checkpoint")
    )


def foreach_batch_writer(
    stream: DataFrame, tables: Sequence[StoredTable], handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that calls `handler` on each micro-batch, unless all `tables` have already committed it.

    Spark reads all of the stream's columns each time a batch is used, so select the required columns first.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not all(table.reflects(batch_id) for table in tables):
            handler(batch_df, batch_id)

    return _checkpointed_writer(stream, tables[0]).foreachBatch(process_batch)


def upsert_writer(
    aggregated_stream: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregation's updated rows into `table` by `keys`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Force evaluation even if the upsert is skipped: Spark only saves aggregation state when the batch is computed.
            batch_df.count()
            if not table.reflects(batch_id):
                table.upsert(batch_df, keys, batch_id)
        finally:
            batch_df.unpersist()

    return (
        _checkpointed_writer(aggregated_stream, table)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data in micro-batches, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
