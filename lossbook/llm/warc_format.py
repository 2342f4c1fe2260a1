"""Serialization and parsing of WARC 1.1 records and the HTTP messages they contain."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from uuid import NAMESPACE_URL, uuid5

_CRLF = b"\r\n"
_CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\r\n]*\bchunked[ \t\r]*$")
_READ_BYTES = 2**20

Headers = Mapping[str, object]


class FormatError(ValueError):
    """Raised when a WARC record or HTTP message is malformed."""


def sha1_base32(content: bytes) -> str:
    """Return the SHA-1 digest in Base32, the encoding used by web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response with an HTML body in chunked transfer encoding."""
    head = (
        b"HTTP/1.1 200 OK\r\n"
        b"Content-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n"
    )
    chunks = (payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes))
    return b"".join(
        [head, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"]
    )


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, stripping chunked framing, chunk extensions and trailers."""
    separator = _BLANK_LINE.search(message)
    if not separator:
        raise FormatError("HTTP headers do not end")
    if not _IS_CHUNKED.search(message, 0, separator.start()):
        return message[separator.end() :]
    chunks, position = [], separator.end()
    while chunk_header := _CHUNK_START.match(message, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        terminator = _LINE_END.match(
            message, min(chunk_header.end() + size, len(message))
        )
        if not terminator:
            break
        chunks.append(message[chunk_header.end() : terminator.start()])
        position = terminator.end()
    raise FormatError("broken chunked framing")


def serialize_record(headers: Headers, block: bytes) -> bytes:
    """Serialize a single record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    return _CRLF.join([b"WARC/1.1", *lines, b"", block, b"", b""])


def segment_record(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a single record if the block fits, otherwise a first segment and its continuations."""
    if len(block) <= segment_bytes:
        yield serialize_record(headers, block)
        return
    yield serialize_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}{segment_number}').urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield serialize_record(continuation_headers, block[start:end])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record in an archive, with lowercase header names."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise FormatError("not the start of a record")
        headers = _parse_headers(stream)
        length = headers.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length):
            raise FormatError("no valid Content-Length")
        yield headers, _read_exactly(stream, int(length))


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate beyond the file size."""
    parts = []
    while length:
        parts.append(stream.read(min(length, _READ_BYTES)))
        if not parts[-1]:
            raise FormatError("the archive ends inside a record")
        length -= len(parts[-1])
    return b"".join(parts)
