"""Serialization and parsing of WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import string
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_HEADER = "X-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A response with its payload, or a revisit that references the original response."""

    page_id: int | None
    url: str | None
    record_id: str
    record_type: str
    payload_digest: str | None
    original_id: str | None
    payload: bytes | None


def serialise(record: Record, payload_bytes: int, date: str) -> bytes:
    """Encode a record with generated WARC and HTTP headers; a revisit has no HTTP body."""
    http_lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    block = (
        "\r\n".join([*http_lines, f"Content-Length: {payload_bytes}"]).encode()
        + _BLANK_LINE
    )
    block += record.payload or b""
    is_revisit = record.record_type == "revisit"
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": record.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(record.url or "about:blank", safe=string.punctuation),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": record.original_id,
        "WARC-Refers-To-Date": date if is_revisit else None,
        "WARC-Payload-Digest": _format_digest(bytes.fromhex(record.payload_digest)),
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        _PAGE_ID_HEADER: record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def parse(archive: bytes) -> Iterator[Record]:
    """Yield the response and revisit records of a plain or gzipped archive.

    A response's digest is recomputed from its payload. Corrupt records raise `ValueError`.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for headers, block in _read_blocks(stream):
        kind = headers.get("warc-type")
        record_id = headers.get("warc-record-id")
        if kind not in ("response", "revisit"):
            continue
        payload = None
        digest = _parse_digest(headers.get("warc-payload-digest", ""))
        if kind == "response":
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(_BLANK_LINE)[2] if is_http else block
            expected_digest = digest
            digest = hashlib.sha1(payload).hexdigest()
            if expected_digest not in (None, digest):
                raise ValueError(
                    f"The payload of {record_id} does not match its digest"
                )
        page_id = headers.get(_PAGE_ID_HEADER.lower())
        url = headers.get("warc-target-uri")
        original_id = headers.get("warc-refers-to")
        yield Record(
            page_id and int(page_id), url, record_id, kind, digest, original_id, payload
        )


def _read_blocks(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    for version in stream:
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot begin with {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"The record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _parse_digest(header_value: str) -> str | None:
    """Parse a base32 or hex SHA-1 digest to bare lower-case hex, or None for other algorithms."""
    algorithm, _, value = header_value.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )
