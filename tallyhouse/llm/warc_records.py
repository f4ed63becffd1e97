"""Encode and parse WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when a WARC archive is corrupt."""


@dataclass(frozen=True)
class Record:
    """A WARC record and the file offset of its gzip member. Header names are lowercase.

    For an HTTP message, the payload is the body as archived; otherwise it is the entire block.
    """

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def compute_warc_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding headers for the block's length and digest."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        b"WARC/1.1",
        *(f"{name}: {value}".encode() for name, value in fields.items()),
    ]
    return zlib.compress(
        _LINE_END.join(lines) + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_FORMAT
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read records sequentially, holding one in memory at a time.

    A record that fails digest verification has ``error`` set. Each unreadable byte range yields a
    single error-only record, and reading resumes at the next valid gzip member.
    """
    reader = _GzipMemberReader(stream)
    is_recovering = False
    while (offset := reader.open_next()) is not None:
        try:
            record = _read_record(reader, offset)
        except (WarcError, zlib.error) as error:
            if not is_recovering:
                yield Record(offset, error=str(error))
            reader.skip_to_magic(offset + 1)
            is_recovering = True
        else:
            is_recovering = False
            yield record


class _GzipMemberReader:
    """A sequential reader that decompresses the gzip members of a stream on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._compressed = b""
        self._plain = bytearray()
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def open_next(self) -> int | None:
        """Open the next member and return its offset, or None at the end of the stream."""
        self._compressed = self._compressed or self._stream.read(_CHUNK_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)
        self._plain.clear()
        return self._stream.tell() - len(self._compressed) if self._compressed else None

    def skip_to_magic(self, offset: int) -> None:
        """Seek to the first gzip magic number at or after ``offset``."""
        self._stream.seek(offset)
        self._compressed = buffer = b""
        while not self._compressed and (chunk := self._stream.read(_CHUNK_BYTES)):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
                self._compressed = buffer[magic_index:]

    def _inflate(self) -> bool:
        inflater = self._inflater
        if inflater.eof:
            return False
        compressed = self._compressed or self._stream.read(_CHUNK_BYTES)
        if not compressed:
            raise WarcError("the file ends inside a gzip member")
        self._plain += inflater.decompress(compressed, _CHUNK_BYTES)
        self._compressed = (
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        return True

    def read(self, size: int) -> bytes:
        """Read ``size`` decompressed bytes, or fewer if the member ends first."""
        while len(self._plain) < size and self._inflate():
            pass
        data = bytes(self._plain[:size])
        del self._plain[:size]
        return data

    def read_header(self) -> bytes:
        """Read up to and including the next blank line."""
        while (end := self._plain.find(_BLANK_LINE)) < 0:
            if len(self._plain) > _MAX_HEADER_BYTES or not self._inflate():
                raise WarcError("the header doesn't end")
        return self.read(end + len(_BLANK_LINE))


def _read_record(reader: _GzipMemberReader, offset: int) -> Record:
    raw_headers = reader.read_header()
    headers = _parse_fields(raw_headers)
    length = headers.get("content-length", "")
    if not raw_headers.startswith(b"WARC/1.") or not length.isdecimal():
        raise WarcError("the member holds no WARC record")
    block = reader.read(int(length))
    # Request one extra byte to reach the end of the member, where zlib verifies the CRC.
    if reader.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("the member doesn't end where Content-Length says")

    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
    error = _digest_error(headers, "warc-block-digest", block)
    # Revisit and segmented records don't contain the full payload, so its digest can't be verified.
    if headers.get("warc-type") != "revisit" and "warc-segment-number" not in headers:
        error = error or _digest_error(headers, "warc-payload-digest", payload)
    return Record(offset, headers, _parse_fields(raw_http_headers), payload, error)


def _parse_fields(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip(" \t")
        for name, colon, value in fields
        if colon
    }


def _digest_error(headers: Mapping[str, str], name: str, data: bytes) -> str | None:
    if name not in headers:
        return None
    label, _, expected = headers[name].lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return f"{name} has the unknown algorithm {label!r}"
    digest = hashlib.new(algorithm, data).digest()
    encoded_digests = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    return None if expected.rstrip("=") in encoded_digests else f"{name} doesn't match"
