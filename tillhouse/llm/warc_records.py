"""WARC 1.1 record serialization. Each record is a separate gzip member to allow random access."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
PAGE_URN = re.compile(r"<urn:page:(-?[0-9]+):\w+>")
INVALID_URI_CHARACTERS = re.compile(r"[\s\x00-\x1f\x7f]")

GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
READ_BYTES = 2**16


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the convention for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters in the URL, or return `about:blank` if it is missing."""
    return INVALID_URI_CHARACTERS.sub(lambda match: quote(match[0]), url or NO_URL)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def pack_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Serialize a page as a gzip-compressed WARC response record.

    If `original` (a dict with `page_id` and `url`) is given, build a revisit record that refers to it
    and omits the payload instead.
    """
    digest = payload_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original["page_id"], digest)
        headers["WARC-Refers-To-Target-URI"] = target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in headers.items()),
            "\r\n",
        ]
    )
    return zlib.compress(
        header_text.encode() + block + b"\r\n\r\n", COMPRESSION_LEVEL, GZIP_WBITS
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def _page_id(record_id: str | None) -> int | None:
    match = PAGE_URN.fullmatch(record_id or "")
    return int(match[1]) if match else None


def parse_record(record: bytes) -> dict:
    """Parse an uncompressed WARC record. Raises ValueError on truncation or a digest mismatch."""
    headers, body = _split_headers(record)
    length = int(headers.get("content-length", -1))
    if not record.startswith(b"WARC/") or body[length:] != b"\r\n\r\n":
        raise ValueError("Expected one whole WARC record in each gzip member")
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )

    if headers.get("warc-type") == "revisit":
        size = http_headers.get("content-length", "")
        payload = None
        size = int(size) if size.isdecimal() else None
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest
        ):
            raise ValueError(
                f"The payload of {headers.get('warc-record-id')} doesn't match its digest"
            )
    return {
        "page_id": _page_id(headers.get("warc-record-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_type": headers.get("warc-type"),
        "refers_to": _page_id(headers.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a stream."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(READ_BYTES)):
                raise ValueError(f"The archive ends inside the record at byte {offset}")
            length += len(buffer)
            chunks.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), b"".join(chunks)
        offset += length - len(buffer)
