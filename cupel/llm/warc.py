"""Write web pages to WARC archives and read archives into a DataFrame.

Tasks stream archives through Arrow file systems (a shared mount, HDFS, S3 or GCS), so memory use
depends on record size rather than archive size. Archives are read in parallel, and each one is
scanned sequentially.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    first,
    length,
    lit,
    sha2,
    struct,
    try_element_at,
    try_to_timestamp,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.llm.columns import named
from cupel.llm.warc_format import CorruptRecordError, encode_record, read_records
from cupel.operators.joins import lookup_join
from cupel.sources.files import FileSystemClient
from cupel.sources.in_tasks import resolve_arrow_file_system, distribute_library
from cupel.sources.scratch import materialize

PAGE_ID_HEADER = "WARC-Page-ID"

_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 2_000

_MANIFEST_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "bytes": pa.int64()}
)
_RAW_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_Batches = Iterator[pa.RecordBatch]


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per page and return a manifest (archive, records, bytes).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is a
    `response`, and the rest are `revisit` records that refer to it. Rows tied on that id are all
    responses, and null ids sort last. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and whitespace in URLs is percent-encoded. Other columns are ignored.

    `folder` must be new or empty. Archives are written to temporary files and renamed once
    complete, and task retries are idempotent. A `_SUCCESS` file marks the output as complete.
    Empty input produces no archives.
    """
    spark = pages.sparkSession
    fs = FileSystemClient(pages.sparkSession, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty.")
    payload = coalesce(named(html_column).cast("binary"), lit(b""))
    pages = pages.select(
        named(id_column).alias("id"),
        coalesce(named(url_column), lit("about:blank")).alias("url"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    originals = _find_revisit_originals(
        pages.where(length("payload") >= min_revisit_bytes)
    )
    records = lookup_join(pages, originals, ["id", "digest"], nulls_match=True)

    distribute_library(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archives, fs.qualified(folder), date, archive_bytes, compression_level
    )
    sorted_records = records.sortWithinPartitions("id", "digest", "url")
    manifest = materialize(
        sorted_records.mapInArrow(write_partition, from_arrow_schema(_MANIFEST_SCHEMA))
    )
    fs.create(f"{folder}/_SUCCESS")
    return manifest


def read_warc(spark: SparkSession, path: str, *, strict: bool = True) -> DataFrame:
    """Read the `*.warc.gz` archives at or under `path`, returning one row per record.

    The columns are archive, offset (of the gzip member), record_type, record_id, url, captured_at,
    refers_to (a record id), payload_digest (as declared), headers (keyed by lowercase name),
    http_head, payload (as stored; empty for revisits) and error.

    Each record's gzip checksum, Content-Length and declared digests are verified. Corrupt data
    fails the job if `strict` is set, and otherwise yields a row with only archive, offset and error.
    """
    distribute_library(spark)
    options = {"pathGlobFilter": f"*{_SUFFIX}", "recursiveFileLookup": "true"}
    archives = (
        spark.read.format("binaryFile").options(**options).load(path).select("path")
    )
    raw_df = archives.mapInArrow(
        partial(_read_archives, strict), from_arrow_schema(_RAW_RECORDS_SCHEMA)
    )
    return raw_df.select(
        "archive",
        "offset",
        header("WARC-Type").alias("record_type"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"),
        try_to_timestamp(header("WARC-Date")).alias("captured_at"),
        header("WARC-Refers-To").alias("refers_to"),
        header("WARC-Payload-Digest").alias("payload_digest"),
        "headers",
        decode("http_head", "ISO-8859-1").alias("http_head"),
        "payload",
        "error",
    )


def header(name: str) -> Column:
    """Return a header value from `read_warc` output, or null if the header is missing."""
    return try_element_at("headers", lit(name.lower()))


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the response that each record refers to."""
    responses = records.where(col("record_type") == "response")
    responses_by_id = responses.groupBy(col("record_id").alias("refers_to"))
    originals = responses_by_id.agg(first(struct(*columns)).alias("original"))
    # Exclude null join keys to avoid skew: they would all be shuffled to the same task.
    revisits = lookup_join(
        records.where(col("refers_to").isNotNull()), originals, ["refers_to"]
    )
    null_key_records = records.where(col("refers_to").isNull())
    return null_key_records.unionByName(revisits, allowMissingColumns=True)


def _find_revisit_originals(pages: DataFrame) -> DataFrame:
    """Map each revisit's id and digest to the id and URL of the page that stores its payload."""
    digests = materialize(pages.select("id", "url", "digest"))
    first_page = F.min(when(col("id").isNotNull(), struct("id", "url")))
    groups = digests.groupBy("digest").agg(
        first_page.alias("original"), count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests, groups.where(col("pages") > 1), ["digest"], "inner"
    )
    revisits = duplicates.where(~col("id").eqNullSafe(col("original.id")))
    return materialize(revisits.select("id", "digest", "original").distinct())


def _write_archives(
    folder: str, date: str, limit: int, level: int, batches: _Batches
) -> _Batches:
    fs, root = resolve_arrow_file_system(folder)
    pages = (page for batch in batches for page in _rows(batch))
    members = (
        encode_record(*_build_record_headers(page, date), level) for page in pages
    )
    for archive_index, first_member in enumerate(members):
        name = (
            f"pages-{TaskContext.get().partitionId():07d}-{archive_index:05d}{_SUFFIX}"
        )
        temp_path = f"{root}/_{uuid.uuid4().hex}.open"
        num_records = 0
        size = 0
        fs.create_dir(root)
        with fs.open_output_stream(temp_path, None, _BATCH_BYTES) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                num_records, size = num_records + 1, size + len(member)
                if size >= limit:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(
            [[f"{folder}/{name}"], [num_records], [size]], schema=_MANIFEST_SCHEMA
        )


def _rows(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    for start in range(0, len(batch), _BATCH_RECORDS):
        yield from batch.slice(start, _BATCH_RECORDS).to_pylist()


def _build_record_headers(
    page: dict[str, Any], date: str
) -> tuple[dict[str, str], bytes]:
    digest = page["digest"].hex()
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["id"] is not None:
        headers[PAGE_ID_HEADER] = _escape_header_value(page["id"])
    http_head = _HTTP_HEAD % len(page["payload"])
    if not original:
        return headers, http_head + page["payload"]
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = _record_id(original, digest, date)
    headers["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
    headers["WARC-Refers-To-Date"] = date
    return headers, http_head


def _record_id(page: dict[str, Any], digest: str, date: str) -> str:
    """Build a deterministic id so a revisit can reference a record written by another task."""
    capture_key = f"{page['url']} {date} {page['id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _escape_header_value(value: object) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))


def _read_archives(strict: bool, batches: _Batches) -> _Batches:
    rows, size = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = resolve_arrow_file_system(path)
        with fs.open_input_file(fs_path) as archive:
            for record in read_records(archive):
                if record.error and strict:
                    raise CorruptRecordError(
                        f"{path}, byte {record.offset}: {record.error}"
                    )
                rows.append({"archive": path, **vars(record)})
                size += len(record.payload or b"")
                if size >= _BATCH_BYTES or len(rows) >= _BATCH_RECORDS:
                    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORDS_SCHEMA)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORDS_SCHEMA)
