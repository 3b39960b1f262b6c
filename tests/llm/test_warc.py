import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from rampline.llm.warc import index_pages, read_warc, write_warc
from rampline.llm.warc_records import (
    WarcError,
    format_digest,
    serialize_record,
    read_records,
)
from tests.llm.support import row_multiset, prose, table

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = prose("page", 200_000)
ROWS = [
    (5, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/x y\r\nWARC-Type: forged", "<p>é</p>"),
    *[(9, None, "<p>é</p>")] * 2,
    (None, "http://c.example/", "<p>é</p>"),
    (10, "http://d.example/", None),
    (11, "", ""),
    *[(12, "http://é.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n")] * 2,
    (13, "http://f.example/", LONG_TEXT),
    (None, None, "nameless"),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read(data: bytes, **limits) -> list:
    return list(read_records(io.BufferedReader(io.BytesIO(data)), **limits))


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    output_dir = tmp_path / "my archives"
    manifest = write_warc(table(spark, PAGES_SCHEMA, ROWS), str(output_dir))
    assert sum(row.n_records for row in manifest.collect()) == len(ROWS)
    assert len(list(output_dir.iterdir())) == manifest.count()

    records = read_warc(spark, str(output_dir))
    original_ids = {"<p>é</p>": 3, "": 10}
    expected = Counter()
    for page_id, _, html in ROWS:
        refers_to = (
            original_ids.get(html or "")
            if page_id not in original_ids.values()
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        expected[
            page_id,
            len((html or "").encode()),
            digest(html),
            record_type,
            refers_to,
            None,
        ] += 1
    index = index_pages(records)
    assert row_multiset(index, *index.columns) == expected

    by_id = {row.page_id: row for row in records.collect()}
    assert by_id[13].payload == LONG_TEXT.encode() and by_id[5].payload == b""
    assert by_id[3].url == "http://b.example/x%20y%0D%0AWARC-Type:%20forged"
    assert by_id[9].url == "urn:page:9"
    for row in by_id.values():
        member = (output_dir / row.path.rpartition("/")[2]).read_bytes()[row.offset :][
            : row.length
        ]
        assert gzip.decompress(member).endswith(row.payload + b"\r\n\r\n")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA, ROWS), str(tmp_path), min_revisit_bytes=9)
    revisits = read_warc(spark, str(tmp_path)).where("record_type = 'revisit'")
    assert row_multiset(revisits, "page_id") == {(5,): 1, (9,): 2, (None,): 1}
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGES_SCHEMA, ROWS), str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path)).count() == 0
    assert index_pages(read_warc(spark, str(tmp_path))).count() == 0


RANDOM_BYTES = random.Random(1).randbytes(50_000)
VALID_RECORD = serialize_record({"WARC-Type": "resource"}, RANDOM_BYTES)
SHORT_RECORD = serialize_record({"WARC-Type": "resource"}, b"twelve bytes")
# Deliberately corrupted records, keyed by a substring of the expected error message.
CORRUPT_RECORDS = {
    "block digest": replace_in_gzip_member(SHORT_RECORD, b"twelve", b"eleven"),
    "payload digest": serialize_record(
        {"WARC-Payload-Digest": format_digest(bytes(20))}, b"x"
    ),
    "where Content-Length says": replace_in_gzip_member(
        SHORT_RECORD, b"Length: 12", b"Length: 11"
    ),
    "does not end where": replace_in_gzip_member(
        SHORT_RECORD, b"Length: 12", b"Length: 99"
    ),
    "no valid Content-Length": replace_in_gzip_member(
        SHORT_RECORD, b"Length: 12", b"Length: -1"
    ),
    "has over": replace_in_gzip_member(
        SHORT_RECORD, b"Length: 12", b"Length: 99999999999"
    ),
    "version line": gzip.compress(b"something else"),
    "data check": VALID_RECORD[:-8] + bytes(8),
    "header check": RANDOM_BYTES + b"\x1f\x8b\x08 a false start",
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_corrupt_record_does_not_affect_adjacent_records(complaint):
    before, corrupt, after = read(
        VALID_RECORD + CORRUPT_RECORDS[complaint] + VALID_RECORD
    )
    assert (
        (before.payload, before.error)
        == (after.payload, after.error)
        == (RANDOM_BYTES, None)
    )
    assert complaint in corrupt.error
    assert (corrupt.offset, corrupt.length) == (
        len(VALID_RECORD),
        len(CORRUPT_RECORDS[complaint]),
    )


def test_handles_truncated_and_empty_archives():
    assert [record.error for record in read(VALID_RECORD + VALID_RECORD[:900])] == [
        None,
        "the archive ends inside a record",
    ]
    assert read(b"") == []


def test_parses_folded_headers_and_sha256_digests():
    sha256 = hashlib.sha256(b"x").hexdigest()
    header = f"WARC/1.0\r\nNote: one\r\n\ttwo\r\nWARC-Block-Digest: SHA-256:{sha256}"
    (record,) = read(
        gzip.compress(header.encode() + b"\r\ncontent-length: 1\r\n\r\nx\r\n\r\n")
    )
    assert (record.headers["note"], record.payload, record.error) == (
        "one two",
        b"x",
        None,
    )


def test_serialize_rejects_record_too_large_to_read_back():
    with pytest.raises(WarcError, match="http://a.example/x+ is too large"):
        serialize_record({"WARC-Target-URI": "http://a.example/" + "x" * 2**24}, b"")
