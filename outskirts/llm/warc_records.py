"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# The profile of a revisit record whose payload is identical to that of the record it refers to.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_GZIP_WBITS = 31
_READ_BYTES = 2**16
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes | None:
        """The HTTP body of a response record, or ``None`` for other record types."""
        return (
            self.block.partition(_BLANK_LINE)[2]
            if self.fields["warc-type"] == "response"
            else None
        )


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def new_record_id() -> str:
    """Generate a unique record id."""
    return f"<{uuid.uuid4().urn}>"


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII text so that the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def http_head(payload_bytes: int) -> bytes:
    """Build the status line and headers of an HTTP 200 response with an HTML body of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def encode(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member. Fields set to ``None`` are omitted."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WBITS
    )


def decode(member: bytes) -> Record:
    """Decode the record in a gzip member. Raises ``ValueError`` if its checksum, length or payload digest is invalid."""
    try:
        return _parse(zlib.decompress(member, _GZIP_WBITS))
    except zlib.error as error:
        raise ValueError(f"not a whole gzip member: {error}") from error


def scan(file: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield the offset, compressed length and content of each record in a file, validated as in :func:`decode`."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        length = 0
        while not decompressor.eof:
            chunk = buffer or file.read(_READ_BYTES)
            if not chunk:
                raise ValueError(f"the file ends inside the record at offset {offset}")
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise ValueError(
                    f"no whole gzip member at offset {offset}: {error}"
                ) from error
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, _parse(b"".join(parts))
        offset += length


def _parse(data: bytes) -> Record:
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(fields.get("content-length", -1)) :] != _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    record = Record(fields, rest[: -len(_BLANK_LINE)])
    payload = record.payload
    expected_digest = fields.get("warc-payload-digest", "")
    if (
        payload is not None
        and expected_digest.startswith("sha1:")
        and expected_digest[5:] != sha1_base32(payload)
    ):
        raise ValueError("the payload does not match its digest")
    return record
