"""Registry of the streaming jobs that can be run on an input folder."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql.streaming import DataStreamWriter

from tillhouse.sources.parquet import Schema
from tillhouse.sources.partitioning import Layout
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.raw_schemas import STORE_SALES
from tillhouse.streaming.feeds import read_file_stream
from tillhouse.streaming.ingest import dedup_writer, fact_writer
from tillhouse.streaming.lateness import DELIVERED_SCHEMA, late_lines_writer
from tillhouse.streaming.monitors import (
    hourly_sales_writer,
    leaderboard_writer,
    orphan_keys_writer,
)
from tillhouse.streaming.rollup import store_rollup_writer


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: its writer factory, its input schema and whether it accepts a `layout`."""

    writer: Callable[..., DataStreamWriter]
    schema: Schema = field(default_factory=STORE_SALES.copy)
    takes_layout: bool = False

    def watch(
        self, input_path: str, raw: RawLayer, folder: str, layout: Layout = Layout()
    ) -> DataStreamWriter:
        """Build a writer that streams files from `input_path` into the job's tables under `folder`."""
        options = {"layout": layout} if self.takes_layout else {}
        return self.writer(
            read_file_stream(raw.spark, input_path, self.schema), raw, folder, **options
        )


STREAM_JOBS = {
    "fact": StreamJob(fact_writer),
    "dedup": StreamJob(
        lambda lines, _, folder, layout: dedup_writer(lines, folder, layout),
        takes_layout=True,
    ),
    "store-rollup": StreamJob(store_rollup_writer, takes_layout=True),
    "hourly-sales": StreamJob(hourly_sales_writer),
    "orphan-keys": StreamJob(orphan_keys_writer),
    "leaderboard": StreamJob(leaderboard_writer),
    "late-lines": StreamJob(late_lines_writer, DELIVERED_SCHEMA),
}
