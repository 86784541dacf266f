"""Test WARC write/read round trips. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import zlib
from datetime import UTC, datetime

import pytest

from cardiflow.llm.warc import read_archives, resolve_revisits, write_archives
from cardiflow.llm.warc_records import Record, parse, serialise
from cardiflow.session import create_local_dataframe
from tests.llm.support import sorted_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
URL = "https://example.org/"


def split_archive_members(archive: bytes) -> list[bytes]:
    members = []
    while archive:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(archive))
        archive = decompressor.unused_data
    return [member for member in members if member]


def test_round_trip_preserves_payloads_and_deduplicates_storage(
    spark, tmp_path, any_limits
):
    shared_payload = "é" * 500
    small_payload = "x" * 999
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\0" * 40
    cases = [
        *((n, URL, shared_payload, 50) for n in range(50)),
        *((50, URL, shared_payload, None), (None, None, shared_payload, 50)),
        *((60, URL, small_payload, None), (61, URL, small_payload, None)),
        *((62, URL, None, None), (63, "", "", None)),
        *(
            (70, URL, warc_like_payload, None),
            (70, URL, warc_like_payload, 70),
            (71, f"{URL}a b\r\nX: y", "z", None),
        ),
        (80, URL, "long " * 3_500_000, None),
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    archive_dir = tmp_path / "archives"
    write_archives(
        pages, str(archive_dir), captured_at=datetime(2025, 1, 6, tzinfo=UTC)
    )
    records = resolve_revisits(read_archives(spark, str(archive_dir))).collect()

    assert sorted_rows(
        (r.page_id, r.payload.decode(), r.refers_to) for r in records
    ) == sorted_rows(
        (page_id, html or "", refers_to) for page_id, _, html, refers_to in cases
    )
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(cases)
    for record in records:
        assert record.payload_digest == hashlib.sha1(record.payload).hexdigest()
        assert record.payload_bytes == len(record.payload)
        assert record.record_type == (
            "response" if record.refers_to is None else "revisit"
        )
        assert (
            records_by_id[record.original_id or record.record_id].record_type
            == "response"
        )
    assert {"about:blank", f"{URL}a%20b%0D%0AX:%20y"} < {
        record.url for record in records
    }
    members = [
        member
        for path in archive_dir.glob("*.warc.gz")
        for member in split_archive_members(path.read_bytes())
    ]
    assert len(members) == len(cases)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert all(b"WARC-Date: 2025-01-06T00:00:00Z\r\n" in member for member in members)
    assert sum(shared_payload.encode() in member for member in members) == 1


def test_empty_input_returns_no_records(spark, tmp_path):
    write_archives(
        create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "archives")
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).isEmpty()


def test_revisit_with_missing_original_stays_unresolved(spark, tmp_path):
    revisit = Record(1, URL, "<urn:a>", "revisit", "ab" * 20, "<urn:b>", None)
    (tmp_path / "plain.warc").write_bytes(serialise(revisit, 5, "2025-01-06T00:00:00Z"))
    [record] = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert (record.payload_digest, record.refers_to, record.payload) == (
        "ab" * 20,
        None,
        None,
    )


def test_parse_rejects_corrupt_records():
    record = Record(
        0, URL, "<urn:a>", "response", hashlib.sha1(b"body").hexdigest(), None, b"body"
    )
    serialised = serialise(record, 4, "2025-01-06T00:00:00Z")
    assert list(parse(gzip.compress(serialised * 2))) == [record] * 2
    for corrupted in (
        serialised[:-6],
        serialised.replace(b"body", b"b0dy"),
        b"junk\r\n" + serialised,
    ):
        with pytest.raises(ValueError):
            list(parse(corrupted))
