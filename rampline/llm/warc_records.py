"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

MAX_RECORD_BYTES = 2**30

_GZIP = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """Raised when a record has invalid framing or exceeds a size limit."""


@dataclass(frozen=True)
class Record:
    """A WARC record with the offset and length of its gzip member. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the content length and block digest.

    Null headers are omitted. Raises ``WarcError`` if the record would be too large to read back.
    """
    framing_headers = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {**headers, **framing_headers}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    header_bytes = "\r\n".join(lines).encode()
    if len(header_bytes) > _MAX_HEADER_BYTES or len(block) > MAX_RECORD_BYTES:
        raise WarcError(
            f"the record of {headers.get('WARC-Target-URI')!s:.200} is too large"
        )
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP
    )


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses the archive's next gzip member."""

    def __init__(self, archive: io.BufferedIOBase):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read(
                _READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise WarcError("the archive ends inside a record")
        buffer[: len(data)] = data
        return len(data)


def _read_headers(member: io.BufferedReader) -> dict[str, str]:
    if not member.readline(16).startswith(b"WARC/"):
        raise WarcError("no WARC version line")
    headers = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) != b"\r\n":
        if not line.endswith(b"\n"):
            raise WarcError("the headers do not end")
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name is not None and text[0] in " \t":
            headers[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_block(
    member: io.BufferedReader, content_length: str, max_bytes: int
) -> bytes:
    if not content_length.isdecimal() or len(content_length) > 20:
        raise WarcError("no valid Content-Length")
    if int(content_length) > max_bytes:
        raise WarcError(f"the record has over {max_bytes} bytes")
    block = member.read(int(content_length))
    if member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise WarcError("the gzip member does not end where Content-Length says")
    return block


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in _ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value in (base32, base32.rstrip("="), digest.hex())


def _read_record(archive: io.BufferedReader, max_bytes: int) -> Record:
    offset = archive.tell()
    member = io.BufferedReader(_GzipMemberReader(archive))
    headers = _read_headers(member)
    payload = block = _read_block(member, headers.get("content-length", ""), max_bytes)
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    # Skip payload validation for revisits: their digest describes the referenced record.
    is_revisit = headers.get("warc-type") == "revisit"
    payload_digest = None if is_revisit else headers.get("warc-payload-digest")
    error = None
    if not _matches_digest(block, headers.get("warc-block-digest")):
        error = "the block digest does not match"
    elif not _matches_digest(payload, payload_digest):
        error = "the payload digest does not match"
    return Record(offset, archive.tell() - offset, headers, payload, error)


def _seek_member(archive: io.BufferedReader, start: int) -> None:
    """Seek to the first gzip signature at or after ``start``, or to EOF if there is none."""
    while True:
        archive.seek(start)
        data = archive.read(_READ_BYTES + len(_GZIP_MAGIC))
        if (magic_offset := data.find(_GZIP_MAGIC)) >= 0:
            archive.seek(start + magic_offset)
        if magic_offset >= 0 or len(data) <= _READ_BYTES:
            return
        start += _READ_BYTES


def read_records(
    archive: io.BufferedReader, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record]:
    """Yield an archive's records in order, keeping one in memory at a time.

    A record with a digest mismatch is returned in full with ``error`` set. A byte range that cannot
    be parsed is returned as a single error record with no headers or payload, and reading resumes
    at the next valid gzip member.
    """
    pending_error: tuple[int, str] | None = None
    while archive.peek(1):
        offset = archive.tell()
        try:
            record = _read_record(archive, max_bytes)
        except (WarcError, zlib.error) as error:
            pending_error = pending_error or (offset, str(error))
            _seek_member(archive, offset + 1)
            continue
        if pending_error:
            yield Record(
                pending_error[0], offset - pending_error[0], error=pending_error[1]
            )
            pending_error = None
        yield record
    if pending_error:
        yield Record(
            pending_error[0], archive.tell() - pending_error[0], error=pending_error[1]
        )
