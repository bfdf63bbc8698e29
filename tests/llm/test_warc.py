"""Tests for lossless WARC round trips and capture index lookups against reference filters. All pages are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparison import to_sorted_rows
from tests.llm.corpora import sort_rows, random_text, make_dataframe
from tillhouse.llm.capture_index import (
    Shard,
    find_captures,
    url_key,
    write_capture_index,
)
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import (
    fetch_records,
    read_archives,
    restore_pages,
    write_archives,
)
from tillhouse.llm.warc_records import pack_record, parse_record

pytestmark = pytest.mark.usefixtures("side_by_side")

HOSTS = ["example.com", "shop.example.com", "example.org", "example.community"]
HOT_URL = "https://example.org/hot"
PAGES = [
    *(
        (n, f"https://{HOSTS[n % 4]}/{n % 7}/{n}", f"<p>{n % 150}</p>")
        for n in range(200)
    ),
    *((n, HOT_URL, "<p>hot</p>") for n in range(200, 300)),
    (300, None, None),
    (301, "", ""),
    (302, "http://example.net/a b\r\nWARC-Type: x é", "\r\n\r\nWARC/1.1\r\n\r\n😀\x00"),
    (-303, "not a url", random_text(0, 40_000)),
    (None, "http://example.net/anonymous", "<p>hot</p>"),
    *[(304, "http://example.net/twice", "twice")] * 2,
]
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def make_pages(spark, rows):
    return make_dataframe(spark, rows, page_id="int64", url="string", html="string")


def expected_records(pages):
    def build_record(page_id, payload):
        canonical_id = min(
            n for n, _, html in pages if n is not None and (html or "") == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        return (
            page_id,
            len(payload.encode()),
            digest,
            *(
                ("response", None)
                if canonical_id == page_id
                else ("revisit", canonical_id)
            ),
        )

    return sort_rows(build_record(page_id, html or "") for page_id, _, html in pages)


@pytest.fixture(scope="module")
def folders(shuffling_spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    index_dir = tmp_path_factory.mktemp("index")
    write_capture_index(
        write_archives(make_pages(shuffling_spark, PAGES), str(archive_dir)),
        str(index_dir),
        block_lines=4,
    )
    return archive_dir, index_dir


def test_full_scan_and_index_lookup_return_all_records(spark, folders):
    archive_dir, index_dir = map(str, folders)
    scanned = read_archives(spark, archive_dir)
    assert to_sorted_rows(scanned, *COLUMNS) == expected_records(PAGES)
    assert to_sorted_rows(
        fetch_records(find_captures(make_pages(spark, PAGES), index_dir), archive_dir)
    ) == to_sorted_rows(scanned)
    assert to_sorted_rows(restore_pages(scanned), "page_id", "html") == sort_rows(
        (n, html or "") for n, _, html in PAGES
    )


def test_record_serialization_format():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest()).decode()
    assert gzip.decompress(
        pack_record(5, "http://example.com/", b"hi", "2001-02-03T04:05:06Z", None)
    ).decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:5:{digest}>\r\n"
        "WARC-Date: 2001-02-03T04:05:06Z\r\nWARC-Target-URI: http://example.com/\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://me@WWW.Shop.Example.com:80/A/?b=2&a=1#top": "com,example,shop)/a?a=1&b=2",
        "https://example.com": "com,example)/",
        "example.com:8080/x": "com,example:8080)/x",
        "http://192.0.2.1/x": "192.0.2.1)/x",
    }
    urls = make_dataframe(spark, [(url,) for url in expected_keys], url="string")
    assert dict(urls.select("url", url_key(F.col("url"))).collect()) == expected_keys


@pytest.mark.parametrize(
    "scope, url, beginnings",
    [
        ("exact", HOT_URL, HOT_URL),
        ("exact", "https://example.com/missing", ()),
        ("prefix", "example.com/3", "https://example.com/3"),
        ("host", "http://www.example.com/any", "https://example.com/"),
        (
            "domain",
            "example.com",
            ("https://example.com/", "https://shop.example.com/"),
        ),
    ],
)
def test_finds_captures_by_scope(spark, folders, scope, url, beginnings):
    captures = find_captures(
        make_dataframe(spark, [(url,), (url,)], url="string"), str(folders[1]), scope
    )
    assert to_sorted_rows(captures, "url") == sorted(
        (url,) for _, url, _ in PAGES if (url or "").startswith(beginnings)
    )


def test_hot_url_spans_shards_and_lookup_reads_at_most_two_blocks(folders):
    shards = json.loads((folders[1] / "shards.json").read_text())
    assert (
        sum(shard["first"] <= "org,example)/hot" <= shard["last"] for shard in shards)
        > 1
    )
    shard = Shard(f"file:{folders[1]}/{shards[0]['name']}")
    key = shards[0]["last"]
    assert len(list(shard.between(key, key + " "))) == 1
    assert shard.block.cache_info().misses <= 2


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = make_pages(
        spark, [(1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")]
    )
    write_archives(pages, str(tmp_path), min_revisit_bytes=2)
    records = read_archives(spark, str(tmp_path))
    assert to_sorted_rows(records, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_detects_corruption(spark, tmp_path):
    # Simulate corruption by modifying the payload and by truncating the record.
    gzip_member = pack_record(1, "a", b"original", "2001-02-03T04:05:06Z", None)
    with pytest.raises(ValueError, match="digest"):
        parse_record(gzip.decompress(gzip_member).replace(b"original", b"tampered"))
    (tmp_path / "cut.warc.gz").write_bytes(gzip_member + gzip_member[:-9])
    with pytest.raises(PythonException, match="ends inside"):
        read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, folders):
    archive_dir = str(tmp_path / "archives")
    index_dir = str(tmp_path / "index")
    pages = make_pages(spark, [])
    write_capture_index(write_archives(pages, archive_dir), index_dir)
    assert (
        fetch_records(
            find_captures(make_pages(spark, PAGES[:1]), index_dir), archive_dir
        ).count()
        == 0
    )
    assert read_archives(spark, archive_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(pages, str(folders[0]))


def test_corpus_records_match_reference(spark, corpus_dir):
    pages = to_sorted_rows(spark.read.parquet(f"{corpus_dir}/pages.parquet"))
    assert to_sorted_rows(archived_pages(spark, corpus_dir)) == expected_records(pages)
