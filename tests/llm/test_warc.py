"""Tests for WARC I/O: lossless round trips, revisit records and deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import tracemalloc
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import coalesce, col

from cupel.llm import warc
from cupel.llm.warc import PAGE_ID_HEADER, header, read_warc, with_originals, write_warc
from cupel.llm.warc_format import encode_record, read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset, frame

PAGES_SCHEMA = "page_id long, url string, html string"
RESOURCE_HEADERS = {"WARC-Type": "resource"}


def read(archive: bytes) -> list:
    return list(read_records(io.BytesIO(archive)))


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    """Replace bytes in a gzip member's content, keeping its gzip checksum valid."""
    return gzip.compress(gzip.decompress(member).replace(old, new))


def with_page_id(records_df):
    return records_df.withColumn("page_id", header(PAGE_ID_HEADER).cast("long"))


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    html_bodies = [
        *EDGE_CASE_TEXTS,
        warc_like_text,
        Random(1).randbytes(3_000_000).hex(),
    ]
    rows = [(n, f"http://site.test/{n}", html) for n, html in enumerate(html_bodies)]
    pages_df = frame(spark, rows, PAGES_SCHEMA)
    output_dir = tmp_path / "100% odd name"
    manifest_df = write_warc(
        with_conflicting_columns(pages_df, "payload"),
        str(output_dir),
        archive_bytes=600,
    )

    records_df = with_page_id(read_warc(spark, str(output_dir)))
    assert to_multiset(records_df.select("page_id", "url", "payload")) == {
        (n, f"http://site.test/{n}", (html or "").encode()): 1
        for n, html in enumerate(html_bodies)
    }
    assert to_multiset(records_df.groupBy("archive").count()) == to_multiset(
        manifest_df.select("archive", "records")
    )
    assert sorted(row.bytes for row in manifest_df.collect()) == sorted(
        path.stat().st_size for path in output_dir.glob("*.warc.gz")
    )
    assert [path.name for path in output_dir.glob("_*")] == ["_SUCCESS"]


def test_offsets_point_to_gzip_member_starts(spark, tmp_path):
    pages_df = frame(
        spark, [(n, "http://site.test/", f"page {n}") for n in range(5)], PAGES_SCHEMA
    )
    write_warc(
        pages_df.coalesce(1),
        str(tmp_path),
        captured_at=datetime(2025, 6, 2, tzinfo=UTC),
    )
    [archive] = tmp_path.glob("*.warc.gz")
    for row in with_page_id(read_warc(spark, str(archive))).collect():
        tail = gzip.decompress(archive.read_bytes()[row.offset :])
        assert (
            tail.startswith(b"WARC/1.1\r\n")
            and tail.count(b"WARC/1.1") == 5 - row.page_id
        )
        assert row.headers["warc-date"] == "2025-06-02T00:00:00Z"


def test_duplicates_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 50, "x" * 99
    rows = [
        (7, "c", large_html),
        (3, "a", large_html),
        (3, "a", large_html),
        (None, None, large_html),
    ]
    rows += [(1, "a b\r\nWARC-Type: x", small_html), (2, "e", small_html)]
    write_warc(frame(spark, rows, PAGES_SCHEMA), str(tmp_path))
    records_df = with_originals(
        with_page_id(read_warc(spark, str(tmp_path))), "page_id", "payload"
    )
    payload = coalesce("original.payload", "payload").cast("string")
    columns = (
        "page_id",
        "url",
        "record_type",
        col("original.page_id").alias("first"),
        payload,
    )
    assert to_multiset(records_df.select(*columns)) == {
        (3, "a", "response", None, large_html): 2,
        (7, "c", "revisit", 3, large_html): 1,
        (None, "about:blank", "revisit", 3, large_html): 1,
        (1, "a%20b%0D%0AWARC-Type:%20x", "response", None, small_html): 1,
        (2, "e", "response", None, small_html): 1,
    }


def test_write_task_retry_does_not_lose_or_duplicate_pages(
    spark, tmp_path, monkeypatch
):
    writer_name = warc._write_archives.__name__

    def write_and_crash_on_first_attempt(*args):
        for index, archive in enumerate(getattr(warc, writer_name)(*args)):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield archive

    monkeypatch.setattr(warc, writer_name, write_and_crash_on_first_attempt)
    pages_df = frame(
        spark, [(n, "http://site.test/", f"page {n}") for n in range(60)], PAGES_SCHEMA
    )
    write_warc(pages_df.repartition(2), str(tmp_path), archive_bytes=2_000)
    page_ids_df = with_page_id(read_warc(spark, str(tmp_path))).select("page_id")
    assert to_multiset(page_ids_df) == {(n,): 1 for n in range(60)}


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    assert write_warc(frame(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(frame(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nX-Note: one\r\n  two\r\n"
        b"Content-Type: application/http; msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 21\r\n\r\n"
        b"HTTP/1.0 200 OK\n\nbody\r\n\r\n" % digest
    )
    [parsed] = read(gzip.compress(record))
    assert (parsed.error, parsed.payload, parsed.headers["x-note"]) == (
        None,
        b"body",
        "one two",
    )
    [parsed] = read(gzip.compress(record.replace(b"body", b"bodY")))
    assert parsed.error == "warc-payload-digest does not match"


@pytest.mark.parametrize(
    ("damage", "error"),
    [
        (
            lambda member: replace_in_gzip_member(member, b"second", b"sekond"),
            "block-digest",
        ),
        (
            lambda member: replace_in_gzip_member(member, b"Length: 6", b"Length: 5"),
            "Content-Length",
        ),
        (
            lambda member: replace_in_gzip_member(member, b"Length: 6", b"Length: 7"),
            "Content-Length",
        ),
        (
            lambda member: replace_in_gzip_member(member, b"Length: 6", b"Length: -6"),
            "Content-Length",
        ),
        (
            lambda member: replace_in_gzip_member(member, b"WARC/1.1", b"HTTP/1.1"),
            "no WARC record",
        ),
        (lambda member: member[:-8] + bytes(8), "incorrect data check"),
        (lambda member: member[: len(member) // 2], ""),
        (lambda member: b"junk" * 40_000, "header check"),
    ],
)
def test_corrupt_record_is_reported_without_affecting_adjacent_records(damage, error):
    first, second, third = (
        encode_record(RESOURCE_HEADERS, payload, 6)
        for payload in (b"1", b"second", b"3")
    )
    before, corrupt, after = read(first + damage(second) + third)
    assert (before.payload, corrupt.offset, after.payload) == (b"1", len(first), b"3")
    assert error in corrupt.error


def test_detects_truncation_at_any_byte():
    member = encode_record(RESOURCE_HEADERS, b"payload", 6)
    assert all(
        read(member + member[:length])[-1].error for length in range(1, len(member))
    )


def test_reader_streams_records_with_bounded_memory():
    archive = io.BytesIO(encode_record(RESOURCE_HEADERS, bytes(200_000), 1) * 500)
    tracemalloc.start()
    total_bytes = sum(len(record.payload) for record in read_records(archive))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total_bytes == 100_000_000 and peak_bytes < 3_000_000


def test_strict_read_fails_on_corrupt_record(spark, tmp_path):
    member = encode_record(RESOURCE_HEADERS, b"payload", 6)
    (tmp_path / "cut.warc.gz").write_bytes(member + member[:-3])
    with pytest.raises(Exception, match=f"cut.warc.gz, byte {len(member)}"):
        read_warc(spark, str(tmp_path)).collect()
    rows = read_warc(spark, str(tmp_path), strict=False).collect()
    assert [(row.payload, bool(row.error)) for row in rows] == [
        (b"payload", False),
        (None, True),
    ]
