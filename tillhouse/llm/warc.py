"""Write web pages to WARC archives and read them back with full scans or per-record range reads."""

import zlib
from collections.abc import Iterable
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.storage import (
    open_for_range_reads,
    publishing,
    stored,
    require_empty_folder,
)
from tillhouse.llm.warc_records import (
    GZIP_WBITS,
    iter_gzip_members,
    pack_record,
    parse_record,
    target_uri,
)
from tillhouse.llm.workers import (
    SLICE_BYTES,
    Batches,
    map_batches,
    rows_in,
    rebatch_by_size,
)
from tillhouse.operators.frames import spread
from tillhouse.operators.lookup import lookup
from tillhouse.sources import files

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Records that start in the same chunk of a file are fetched by the same task.
CHUNK_BYTES = 2**18

CAPTURE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    [
        *CAPTURE_SCHEMA,
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    location: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page to a new directory; return (`file`, `offset`, `length`, `url`, `date`) for each.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest `page_id` (nulls last) becomes the response record and the others
    become revisit records. Duplicate rows produce duplicate records. A missing `url` is written as `about:blank`.
    """
    output_dir = require_empty_folder(pages.sparkSession, location)
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload).withColumn(
        "content", F.sha2("payload", 256)
    )
    originals = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    original = F.when(
        ~F.col("original.page_id").eqNullSafe(F.col("page_id")), F.col("original")
    ).alias("original")
    # Sort so that every task attempt writes identical bytes and the offsets are valid whichever file is committed.
    sorted_df = lookup(pages, stored(originals), "content").sortWithinPartitions(
        "page_id", "url", "content"
    )

    def write_partition(batches: Batches) -> Batches:
        sized_batches = rebatch_by_size(batches, "payload")
        if (first_batch := next(sized_batches, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        offset = 0
        with publishing(files.join(output_dir, name)) as stream:
            for batch in chain([first_batch], sized_batches):
                captures = []
                for page in batch.to_pylist():
                    length = stream.write(pack_record(date=date, **page))
                    captures.append(
                        (name, offset, length, target_uri(page["url"]), date)
                    )
                    offset += length
                yield pa.record_batch(list(zip(*captures)), schema=CAPTURE_SCHEMA)

    return stored(
        map_batches(
            sorted_df.select("page_id", "url", "payload", original),
            write_partition,
            CAPTURE_SCHEMA,
        )
    )


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read every record in a directory's `.warc.gz` files, with its file, byte range, header fields and payload.

    A revisit record has no payload, only the size and digest of the payload it refers to. Page ids are null
    in archives written by other tools. A corrupt record fails the job.
    """
    input_dir = files.qualify_path(spark, location)
    names = pa.array(
        [
            name
            for name in files.list_names(spark, input_dir)
            if name.endswith(".warc.gz")
        ],
        pa.string(),
    )

    def iter_records(batches: Batches) -> Iterable[dict]:
        for row in rows_in(batches):
            with open_for_range_reads(files.join(input_dir, row["file"])) as stream:
                for offset, length, record in iter_gzip_members(stream):
                    yield {
                        **row,
                        "offset": offset,
                        "length": length,
                        **parse_record(record),
                    }

    files_df = spread(spark.createDataFrame(pa.table({"file": names})), "file")
    return map_batches(
        files_df,
        lambda batches: _to_record_batches(iter_records(batches)),
        RECORD_SCHEMA,
    )


def fetch_records(captures: DataFrame, location: str) -> DataFrame:
    """Like `read_archives`, but range-read only the records at each row's `file`, `offset` and `length`."""
    input_dir = files.qualify_path(captures.sparkSession, location)

    def iter_records(batches: Batches) -> Iterable[dict]:
        for name, byte_ranges in groupby(rows_in(batches), itemgetter("file")):
            with open_for_range_reads(files.join(input_dir, name)) as file:
                for byte_range in byte_ranges:
                    gzip_member = file.read_at(
                        byte_range["length"], byte_range["offset"]
                    )
                    yield {
                        **byte_range,
                        **parse_record(zlib.decompress(gzip_member, GZIP_WBITS)),
                    }

    ranges_df = captures.select(
        "file",
        "offset",
        "length",
        F.floor(F.col("offset") / CHUNK_BYTES).alias("stretch"),
    )
    sorted_df = spread(ranges_df, "file", "stretch").sortWithinPartitions(
        "file", "offset"
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(iter_records(batches)),
        RECORD_SCHEMA,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return (`page_id`, `url`, `html`) for responses and revisits; `html` is null for unmatched revisits."""
    responses = records.filter(F.col("record_type") == "response")
    payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    revisits = lookup(
        records.filter(F.col("record_type") == "revisit").drop("payload"),
        payloads,
        "payload_digest",
    )
    html = F.make_valid_utf8(F.col("payload").cast("string")).alias("html")
    return responses.unionByName(revisits).select("page_id", "url", html)


def _to_record_batches(records: Iterable[dict]) -> Batches:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(record)
        batch_bytes += record["length"] + len(record["payload"] or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
