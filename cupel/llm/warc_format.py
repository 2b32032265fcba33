"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_CHUNK_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class Record:
    """A parsed record or read error at `offset`. Header names are lowercase."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    http_head: bytes | None = None
    payload: bytes | None = None
    error: str | None = None


def labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a gzip member, adding headers for the block's length and digest."""
    block_headers = {
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**headers, **block_headers}.items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding one in memory at a time.

    Each corrupt region yields one record with `error` set. Reading resumes at the next valid record.
    """
    reader = _GzipMemberReader(archive)
    is_recovering = False
    while reader.open_next():
        try:
            record, is_recovering = _read_record(reader), False
            yield record
        except (CorruptRecordError, zlib.error) as exc:
            if not is_recovering:
                yield Record(reader.offset, error=str(exc))
            reader.skip_damage()
            is_recovering = True


class _GzipMemberReader:
    """Sequential reader that decompresses gzip members on demand."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._unread = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = 0

    def open_next(self) -> bool:
        self._unread = self._unread or self._archive.read(_CHUNK_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = self._archive.tell() - len(self._unread)
        return bool(self._unread)

    def read(self) -> bytes:
        """Return the next chunk, or empty bytes once the member ends with a valid checksum."""
        while not self._inflater.eof:
            compressed = self._unread or self._archive.read(_CHUNK_BYTES)
            decompressed = self._inflater.decompress(compressed, _CHUNK_BYTES)
            self._unread = self._inflater.unused_data or self._inflater.unconsumed_tail
            if decompressed:
                return decompressed
            if not compressed and not self._inflater.eof:
                raise CorruptRecordError("the archive ends inside a gzip member")
        return b""

    def skip_damage(self) -> None:
        """Advance to the next gzip magic number after the start of the current member."""
        self._archive.seek(self.offset + 1)
        self._unread = buffer = b""
        while chunk := self._archive.read(_CHUNK_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (start := buffer.find(_GZIP_MAGIC)) >= 0:
                self._unread = buffer[start:]
                return


def _read_record(reader: _GzipMemberReader) -> Record:
    content = bytearray()
    while (header_end := content.find(_BLANK_LINE)) < 0:
        if len(content) > _MAX_HEADER_BYTES or not (chunk := reader.read()):
            raise CorruptRecordError("the record's header does not end")
        content += chunk
    headers = _parse_headers(content[:header_end].decode(errors="replace"))
    start = header_end + len(_BLANK_LINE)
    end = start + int(headers["content-length"])
    while len(content) <= end + len(_BLANK_LINE) and (chunk := reader.read()):
        content += chunk
    if content[end:] != _BLANK_LINE:
        raise CorruptRecordError(
            "the gzip member does not end where Content-Length says"
        )

    block = bytes(memoryview(content)[start:end])
    http_head, payload = _split_block(headers, block)
    _verify(headers, "warc-block-digest", block)
    # Truncated, segmented and revisit records lack the full payload needed to verify its digest.
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        _verify(headers, "warc-payload-digest", payload)
    return Record(reader.offset, headers, http_head, payload)


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = _FOLDED_LINE.sub(" ", header_text).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptRecordError("the gzip member holds no WARC record")
    parts = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t") for name, _, value in parts}
    if not re.fullmatch(r"[0-9]{1,18}", headers.get("content-length", "")):
        raise CorruptRecordError("the record has no readable Content-Length")
    return headers


def _split_block(
    headers: Mapping[str, str], block: bytes
) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP head (None if it is not an HTTP message) and payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    separator = _HTTP_HEAD_END.search(block)
    return (
        (block[: separator.start()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _verify(headers: Mapping[str, str], header_name: str, data: bytes) -> None:
    """Verify `data` against a hex or base32 digest header, if present."""
    if header_name not in headers:
        return
    algorithm, _, expected = headers[header_name].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError(f"{header_name} uses an unknown algorithm")
    digest = hashlib.new(algorithm, data).digest()
    if expected == digest.hex():
        return
    if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip("="):
        raise CorruptRecordError(f"{header_name} does not match")
