"""Serialize and parse WARC records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class CorruptArchiveError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


class Record(NamedTuple):
    """A verified record. ``offset`` is the start of its gzip member; header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def parse_digest(digest: str) -> tuple[str, bytes]:
    """Parse a base32 or hex ``algorithm:value`` digest into its algorithm and raw bytes."""
    algorithm, _, value = digest.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a complete gzip member.

    Adds the block's length and digest headers, and omits headers whose value is None.
    """
    framing = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in (headers | framing).items()
        if value is not None
    )
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(head + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records in order, keeping only one in memory at a time."""
    reader = _GzipMemberReader(stream)
    while reader.advance():
        try:
            yield _read_record(reader)
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"record at byte {reader.offset}: {error}"
            ) from error


class _GzipMemberReader:
    """Decompresses gzip members sequentially, with bounded read-ahead."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._compressed = b""
        self._bytes_read = 0

    def advance(self) -> bool:
        """Start the next member, or return False at the end of the stream."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._plain = bytearray()
        self.offset = self._bytes_read - len(self._compressed)
        return self._refill()

    def read_head(self) -> bytes:
        search_start = 0
        while (end := self._plain.find(_BLANK_LINE, search_start)) < 0:
            search_start = max(0, len(self._plain) - len(_BLANK_LINE))
            if search_start > _MAX_HEADER_BYTES or not self._inflate():
                raise ValueError("the header has no end")
        return self.read(end + len(_BLANK_LINE))

    def read(self, size: int) -> bytes:
        """Read the next ``size`` bytes, or fewer at the end of the member."""
        while len(self._plain) < size and self._inflate():
            pass
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def _inflate(self) -> bool:
        if self._inflater.eof:
            return False
        has_input = self._refill()
        decompressed = self._inflater.decompress(self._compressed, 4 * _CHUNK_BYTES)
        if not (has_input or decompressed or self._inflater.eof):
            raise ValueError("the file ends within the record")
        self._plain += decompressed
        at_eof = self._inflater.eof
        self._compressed = (
            self._inflater.unused_data if at_eof else self._inflater.unconsumed_tail
        )
        return True

    def _refill(self) -> bool:
        if not self._compressed:
            self._compressed = self._stream.read(_CHUNK_BYTES)
            self._bytes_read += len(self._compressed)
        return bool(self._compressed)


def _read_record(reader: _GzipMemberReader) -> Record:
    head = reader.read_head()
    headers = _parse_headers(head)
    if (
        not head.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC header with a Content-Length")
    block = reader.read(int(headers["content-length"]))
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise ValueError("the gzip member does not end where Content-Length says")
    _verify_digest(headers, "warc-block-digest", block)

    http_head, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return Record(reader.offset, headers, _parse_headers(http_head), payload)


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding continuation lines."""
    text = head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in text.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    if name in headers:
        algorithm, expected = parse_digest(headers[name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise ValueError(f"{name} does not match")
