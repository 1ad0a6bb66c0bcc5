"""The WARC record format (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 26
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed gzip member: its byte offset, header fields keyed by lowercase name, and content.

    An HTTP message is split into ``http_headers`` and ``payload``; any other block is all payload.
    ``error`` is ``None``, ``bad_gzip``, ``truncated``, ``bad_header``, ``bad_length`` or
    ``bad_digest``. Among records with an error, only ``bad_digest`` records include content.
    """

    offset: int
    fields: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


def format_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize and gzip one record, adding its length and block digest and omitting null fields."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in header_fields.items() if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Read an archive sequentially, keeping one record in memory at a time.

    A corrupt member yields one error record, and reading resumes at the next valid member.
    """
    member = _GzipMember(stream, 0, b"")
    is_recovering = False
    while member.exists():
        try:
            record = _read_record(member)
        except _CorruptRecordError as error:
            if not is_recovering:
                yield Record(member.offset, {}, {}, None, str(error))
            member, is_recovering = _find_member(stream, member.offset + 1), True
        else:
            yield record
            member, is_recovering = member.successor(), False


class _CorruptRecordError(Exception):
    """The current gzip member cannot be parsed as a WARC record."""


class _GzipMember:
    """One gzip member of a stream, decompressed incrementally on demand."""

    def __init__(self, stream: BinaryIO, offset: int, read_ahead: bytes) -> None:
        self.offset = offset
        self._stream = stream
        self._input = read_ahead
        self._inflater = zlib.decompressobj(_GZIP)

    def exists(self) -> bool:
        self._input = self._input or self._stream.read(_CHUNK_BYTES)
        return bool(self._input)

    def read(self, size: int) -> bytes:
        """Return ``size`` more bytes, or fewer once the member and its checksum have been read."""
        parts = []
        while size > 0 and not self._inflater.eof:
            if not self.exists():
                raise _CorruptRecordError("truncated")
            try:
                parts.append(self._inflater.decompress(self._input, size))
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            self._input = self._inflater.unconsumed_tail
            size -= len(parts[-1])
        return b"".join(parts)

    def successor(self) -> _GzipMember:
        unused_data = self._inflater.unused_data
        return _GzipMember(
            self._stream, self._stream.tell() - len(unused_data), unused_data
        )


def _find_member(stream: BinaryIO, offset: int) -> _GzipMember:
    """Scan from ``offset`` for the gzip magic bytes; return that member, or an empty one at EOF."""
    while True:
        stream.seek(offset)
        chunk = stream.read(_CHUNK_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return _GzipMember(stream, offset + magic_index, chunk[magic_index:])
        if len(chunk) < len(_GZIP_MAGIC):
            return _GzipMember(stream, offset, b"")
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _read_record(member: _GzipMember) -> Record:
    buffer = member.read(_CHUNK_BYTES)
    while _BLANK_LINE not in buffer:
        if len(buffer) > _MAX_HEADER_BYTES or not (chunk := member.read(len(buffer))):
            raise _CorruptRecordError("bad_header")
        buffer += chunk
    header, _, body = buffer.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    raw_length = fields.get("content-length", "")
    if (
        not header.startswith(b"WARC/")
        or not raw_length.isdecimal()
        or len(raw_length) > 18
    ):
        raise _CorruptRecordError("bad_header")
    length = int(raw_length)
    # Request one extra byte to verify that the member ends where the record does.
    body += member.read(length + len(_BLANK_LINE) + 1 - len(body))
    if body[length:] != _BLANK_LINE:
        raise _CorruptRecordError("bad_length")

    block = payload = body[:length]
    http_header = b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = block.partition(_BLANK_LINE)
    # The payload digest of a revisit or truncated record covers bytes not stored in the record.
    is_partial = fields.get("warc-type") == "revisit" or "warc-truncated" in fields
    digests_match = _matches_digest(block, fields.get("warc-block-digest")) and (
        is_partial or _matches_digest(payload, fields.get("warc-payload-digest"))
    )
    error = None if digests_match else "bad_digest"
    return Record(member.offset, fields, _parse_fields(http_header), payload, error)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the ``name: value`` lines after the start line, unfolding continuation lines."""
    text = (
        header.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _matches_digest(content: bytes, expected_digest: str | None) -> bool:
    """Verify a hex or base32 ``algorithm:value`` digest. Missing or unsupported digests pass."""
    label, _, value = (expected_digest or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.lower() == digest.hex() or (
        value.upper().rstrip("=") == base64.b32encode(digest).decode().rstrip("=")
    )
