"""A two-level index from URLs to the archive records that captured them.

Captures are sorted by a SURT-style key with the host reversed, such as `com,example,shop)/tills?page=2`,
so that a site's pages are contiguous. Each range partition becomes a shard: `.cdx.gz` stores its lines in
independently compressed blocks, and `.idx` is a sparse index of each block's first key, offset and length.
A lookup binary-searches the sparse index, fetches only the candidate blocks and binary-searches those. The
`shards.json` manifest lists each shard's first and last key; it is written last and marks the index as complete.
"""

import json
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.storage import (
    open_for_range_reads,
    publishing,
    stored,
    require_empty_folder,
)
from tillhouse.llm.warc_records import GZIP_WBITS, NO_URL
from tillhouse.llm.workers import Batches, map_batches, rows_in
from tillhouse.sources import files

BLOCK_LINES = 3000
SHARDS_FILE = "shards.json"

# Capture groups: host, port, path and query.
URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(:\d+)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)

SCOPES = ("exact", "prefix", "host", "domain")
MAX_UNICODE_CHAR = "\U0010ffff"


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a lowercase sort key with host labels reversed and query parameters sorted.

    Strips the scheme, user info, leading `www`, default ports, trailing slash and fragment, as well as
    whitespace and control characters, whether literal or percent-encoded.
    """
    strip_re = r"(?U)[\s\x00-\x1f\x7f]|%([01][0-9a-f]|20|7f|c2%(85|a0)|e1%9a%80|e2%80%(8[0-9a]|a[89f])|e2%81%9f|e3%80%80)"
    url = F.regexp_replace(
        F.lower(F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL))), strip_re, ""
    )
    host, port, path, query = (
        F.regexp_extract(url, URL_PARTS, group) for group in range(1, 5)
    )
    reversed_host = F.when(host.rlike(r"^[0-9.]+$"), host).otherwise(
        F.array_join(F.reverse(F.split(host, r"\.")), ",")
    )
    sorted_query = F.when(
        query != "",
        F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&")),
    )
    path = F.regexp_replace(path, r"^/|/\z", "")
    return F.concat_ws(
        "",
        reversed_host,
        F.when(~port.isin(":80", ":443"), port),
        F.lit(")/"),
        path,
        sorted_query,
    )


def write_capture_index(
    captures: DataFrame, location: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of (`file`, `offset`, `length`, `url`, `date`) rows to a new directory.

    Shards are range-partitioned by key, date, file and offset, so a heavily captured URL spans several shards.
    """
    spark = captures.sparkSession
    index_dir = require_empty_folder(spark, location)

    def write_partition(batches: Batches) -> Batches:
        lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        blocks = iter(lambda: list(islice(lines, block_lines)), [])
        if first_block := next(blocks, None):
            name = f"part-{TaskContext.get().partitionId():08d}"
            last_key = _write_shard(
                files.join(index_dir, name), chain([first_block], blocks)
            )
            yield pa.record_batch(
                {
                    "name": [name],
                    "first": [_parse_line_key(first_block[0])],
                    "last": [last_key],
                }
            )

    timestamp = F.regexp_replace(F.coalesce("date", F.lit("0")), r"\D", "")
    line = F.concat_ws(
        " ", "key", timestamp, F.to_json(F.struct("url", "file", "offset", "length"))
    ).alias("line")
    keyed_df = stored(
        captures.select(
            url_key(F.col("url")).alias("key"),
            "date",
            "url",
            "file",
            "offset",
            "length",
        )
    )
    sort_columns = "key", "date", "file", "offset"
    lines_df = (
        keyed_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(line)
    )
    # Safe to collect: each task returns at most one row.
    shards = map_batches(
        lines_df, write_partition, "name string, first string, last string"
    ).collect()
    files.publish_text(
        spark,
        files.join(index_dir, SHARDS_FILE),
        json.dumps([row.asDict() for row in sorted(shards)]),
    )


def find_captures(urls: DataFrame, location: str, scope: str = "exact") -> DataFrame:
    """Return one (`url`, `file`, `offset`, `length`) row per capture that matches any input `url`.

    `scope` selects matching by `exact` URL, URL `prefix`, `host`, or `domain` including all subdomains.
    """
    if scope not in SCOPES:
        raise ValueError(f"The scope is one of {SCOPES}, not '{scope}'")
    spark = urls.sparkSession
    index_dir = files.qualify_path(spark, location)
    shards = json.loads(files.read_text(spark, files.join(index_dir, SHARDS_FILE)))
    lookup_schema = pa.schema(dict.fromkeys(["shard", "low", "high"], pa.string()))

    def route_to_shards(batches: Batches) -> Batches:
        first_keys, last_keys = (
            [shard[bound] for shard in shards] for bound in ("first", "last")
        )
        for batch in batches:
            lookups = [
                {"shard": shard["name"], **bounds}
                for bounds in batch.to_pylist()
                for shard in shards[
                    bisect_left(last_keys, bounds["low"]) : bisect_left(
                        first_keys, bounds["high"]
                    )
                ]
            ]
            yield pa.RecordBatch.from_pylist(lookups, lookup_schema)

    def search_shards(batches: Batches) -> Batches:
        open_shard = lru_cache(maxsize=1)(
            lambda name: Shard(files.join(index_dir, name))
        )
        lines = (
            line
            for row in rows_in(batches)
            for line in open_shard(row["shard"]).between(row["low"], row["high"])
        )
        while matches := list(islice(lines, BLOCK_LINES)):
            yield pa.record_batch(
                {"fields": [line.split(" ", 2)[2] for line in matches]}
            )

    ranges_df = _key_ranges(
        urls.select(url_key(F.col("url")).alias("key")), scope
    ).distinct()
    lookups_df = stored(map_batches(ranges_df, route_to_shards, lookup_schema))
    sorted_df = lookups_df.repartitionByRange("shard", "low").sortWithinPartitions(
        "shard", "low"
    )
    capture = F.from_json(
        "fields", "url string, file string, offset long, length long"
    ).alias("capture")
    return (
        map_batches(sorted_df, search_shards, "fields string")
        .distinct()
        .select(capture)
        .select("capture.*")
    )


def _key_ranges(keys: DataFrame, scope: str) -> DataFrame:
    """Return the half-open ranges [`low`, `high`) that contain the matches for each `key`."""
    prefix = (
        F.col("key")
        if scope in ("exact", "prefix")
        else F.substring_index("key", ")", 1)
    )
    suffixes = {"host": [")"], "domain": [")", ",", ":"]}.get(scope, [""])
    bounds_df = keys.select(
        F.explode(
            F.array(*(F.concat(prefix, F.lit(suffix)) for suffix in suffixes))
        ).alias("low")
    )
    return bounds_df.withColumn(
        "high", F.concat("low", F.lit(" " if scope == "exact" else MAX_UNICODE_CHAR))
    )


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _write_shard(path_prefix: str, blocks: Iterator[list[str]]) -> str:
    index_entries, offset = [], 0
    with publishing(f"{path_prefix}.cdx.gz") as stream:
        for lines in blocks:
            length = stream.write(
                zlib.compress("\n".join([*lines, ""]).encode(), wbits=GZIP_WBITS)
            )
            index_entries.append(f"{_parse_line_key(lines[0])} {offset} {length}\n")
            offset += length
    with publishing(f"{path_prefix}.idx") as stream:
        stream.write("".join(index_entries).encode())
    return _parse_line_key(lines[-1])


class Shard:
    """Reader for one index shard. Loads the sparse block index and caches the two most recently used blocks."""

    def __init__(self, path_prefix: str):
        with open_for_range_reads(f"{path_prefix}.idx") as file:
            self._directory = [
                line.split(" ") for line in file.read().decode().split("\n")[:-1]
            ]
        self._stem, self.block = path_prefix, lru_cache(maxsize=2)(self._fetch_block)

    def _fetch_block(self, block_number: int) -> list[str]:
        _, offset, length = self._directory[block_number]
        with open_for_range_reads(f"{self._stem}.cdx.gz") as file:
            return (
                zlib.decompress(file.read_at(int(length), int(offset)), GZIP_WBITS)
                .decode()
                .split("\n")[:-1]
            )

    def between(self, low: str, high: str) -> Iterator[str]:
        """Yield the lines whose key is in the half-open range [`low`, `high`)."""
        start, end = (
            bisect_left(self._directory, key, key=itemgetter(0)) for key in (low, high)
        )
        # Start one block early: the preceding block begins below `low` but may contain keys in the range.
        for lines in map(self.block, range(max(start - 1, 0), end)):
            yield from lines[
                bisect_left(lines, low, key=_parse_line_key) : bisect_left(
                    lines, high, key=_parse_line_key
                )
            ]
