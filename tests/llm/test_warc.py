"""Test lossless WARC round trips and the reader's recovery from corrupt records."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from leadwise.errors import InputError
from leadwise.llm import queries, tables, warc, warc_records
from leadwise.llm.warc_records import encode_record, read_records, sha1_digest
from leadwise.session import create_local_df
from tests.llm.support import sample_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_round_trip_preserves_pages(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    large_html = random.Random(6).randbytes(10**6).hex()
    rows = [
        (7, "http://a/", warc_like_html),
        (3, "http://b/\r\nWARC-Type: x", warc_like_html),
        (9, None, warc_like_html),
        (9, None, warc_like_html),
        (4, "http://c/", None),
        (5, "http://d/", ""),
        (6, "http://e/", large_html),
        (None, "http://f/", warc_like_html),
    ]
    archive_dir = str(tmp_path / "my archives")
    warc.write_archives(
        with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA)),
        archive_dir,
    )
    records_df = warc.read_archives(warc.list_archives(spark, archive_dir))
    revisit_targets = {7: 3, 9: 3, 5: 4}
    assert collect_sorted_tuples(warc.index_pages(records_df)) == [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
            "ok",
        )
        for page_id, _, html in sorted(rows, key=lambda row: row[0] or 99)
    ]
    payloads = dict(
        collect_sorted_tuples(
            records_df.filter("record_type = 'response'"), "url", "payload"
        )
    )
    assert payloads["http://e/"] == large_html.encode()
    assert payloads["http://b/%0D%0AWARC-Type:%20x"] == warc_like_html.encode()
    for path, offset, size in collect_sorted_tuples(
        records_df, "path", "offset", "stored_bytes"
    ):
        member = Path(path.removeprefix("file:")).read_bytes()[offset : offset + size]
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\n")


def test_small_payloads_can_skip_deduplication_and_non_empty_directory_is_rejected(
    spark, tmp_path
):
    pages_df = create_local_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGES_SCHEMA,
    )
    archives = warc.write_archives(pages_df, str(tmp_path), revisit_from_bytes=3)
    index_df = warc.index_pages(warc.read_archives(archives))
    assert collect_sorted_tuples(index_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]
    revisits_df = warc.read_archives(archives).filter("record_type = 'revisit'")
    assert collect_sorted_tuples(warc.index_pages(revisits_df), "status") == [
        ("unresolved",)
    ]
    with pytest.raises(InputError, match="not empty"):
        warc.write_archives(pages_df, str(tmp_path))
    empty_archives = warc.write_archives(pages_df.limit(0), str(tmp_path / "none"))
    assert warc.index_pages(warc.read_archives(empty_archives)).isEmpty()


def test_reader_reports_each_corruption_type_and_continues():
    valid_member = encode_record({"WARC-Type": "resource"}, b"content", 6)
    decompressed = gzip.decompress(valid_member)
    # These gzip members are intentionally corrupted.
    corrupt_members = {
        "bad_gzip": valid_member[:-6] + b"\xff" + valid_member[-5:],
        "bad_header": gzip.compress(b"not a record"),
        "bad_length": gzip.compress(decompressed.replace(b"Length: 7", b"Length: 8")),
        "bad_block_digest": gzip.compress(
            decompressed.replace(b"\ncontent", b"\nCONTENT")
        ),
        "bad_payload_digest": encode_record(
            {"WARC-Payload-Digest": sha1_digest(b"x")}, b"y", 6
        ),
        "too_large": encode_record({}, bytes(100_000), 6),
    }
    archive = (
        b"".join(member + valid_member for member in corrupt_members.values())
        + valid_member[:-20]
    )
    records = list(read_records(io.BytesIO(archive), most_bytes=50_000))
    expected = [status for error in corrupt_members for status in (error, "ok")]
    assert [record["status"] for record in records] == [*expected, "truncated"]
    assert sum(record["stored_bytes"] for record in records) == len(archive)
    assert list(read_records(io.BytesIO(b""), 1)) == []


def test_oversized_page_and_its_revisit_are_verified_and_indexed(spark, tmp_path):
    large_html = random.Random(3).randbytes(100_000).hex()
    pages_df = create_local_df(
        spark,
        [(1, "u", large_html), (2, "u", large_html), (3, "u", "small")],
        PAGES_SCHEMA,
    )
    records_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path)), max_record_bytes=5000
    )
    assert collect_sorted_tuples(warc.index_pages(records_df)) == [
        (1, len(large_html), digest(large_html), "response", None, "ok"),
        (2, len(large_html), digest(large_html), "revisit", 1, "ok"),
        (3, 5, digest("small"), "response", None, "ok"),
    ]


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 14])
def test_reader_reports_corruption_in_oversized_records(monkeypatch, read_bytes):
    monkeypatch.setattr(warc_records, "READ_BYTES", read_bytes)
    body = b"x" * 981
    headers = {"Content-Type": "application/http"}
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    valid_member = encode_record(
        headers | {"WARC-Payload-Digest": sha1_digest(body)}, block, 0
    )
    decompressed = gzip.decompress(valid_member)
    # These gzip members are synthetic and intentionally corrupted.
    corrupt_members = [
        ("bad_header", gzip.compress(body)),
        ("bad_length", gzip.compress(decompressed + b"x")),
        ("bad_length", gzip.compress(decompressed[:-9])),
        ("bad_block_digest", gzip.compress(decompressed.replace(b"xx\r", b"xy\r"))),
        (
            "bad_payload_digest",
            encode_record({"WARC-Payload-Digest": sha1_digest(b"")}, body, 6),
        ),
    ]
    archive = b"".join(member + valid_member for _, member in corrupt_members)
    records = list(read_records(io.BytesIO(archive), most_bytes=100))
    assert [record["status"] for record in records[::2]] == [
        error for error, _ in corrupt_members
    ]
    for record in records[1::2]:
        assert (record["status"], record["payload_bytes"]) == ("too_large", len(body))
        assert record["http_head"] == "HTTP/1.1 200 OK" and "payload" not in record


def test_reads_records_from_other_warc_writers():
    block_digest = f"SHA-256:{hashlib.sha256(b'body').hexdigest()}"
    header = f"WARC/1.0\r\nwarc-block-digest: {block_digest}\r\nNote: one\r\n two\r\ncontent-length:4"
    [record] = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nbody\r\n\r\n".encode())), 999
    )
    assert (record["status"], record["payload"]) == ("ok", b"body")
    assert dict(record["headers"])["note"] == "one two"


def test_round_trip_preserves_sample_page_digests(spark, small_dir):
    assert collect_sorted_tuples(
        queries.warc_round_trip(spark, small_dir), "page_id", "payload_digest"
    ) == sorted(
        (page["page_id"], digest(page["html"]))
        for page in sample_rows(small_dir, "pages")
    )
