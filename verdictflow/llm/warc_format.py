"""Encode and parse WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
END_OF_RECORD = 2 * CRLF

_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_SHA1 = re.compile("SHA-?1:(?:([0-9A-F]{40})|([A-Z2-7]{32}))")
_STATUS = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_MAX_LINE_BYTES = 2**23
# zlib wbits values: write gzip, and auto-detect gzip or zlib when reading.
_GZIP, _GZIP_OR_ZLIB = 31, 47


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded. The message is the error code."""


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a header and its terminating blank line, omitting fields that are ``None``."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join((start_line, *lines, "", "")).encode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a standalone gzip member."""
    header = encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + END_OF_RECORD, level, _GZIP)


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def iter_records(
    chunks: Iterable[bytes], max_bytes: int
) -> Iterator[tuple[dict, bytes, str | None]]:
    """Yield (fields, block, problem) for each record of a file streamed in arbitrary chunks.

    After an incorrect Content-Length, parsing resumes at the next record start after that header,
    which recovers any records the length overran. This is not possible for a length over
    ``max_bytes``, because those bytes are skipped without being buffered.
    """
    source = _ConcatenatedStream(iter(chunks))
    stream = io.BufferedReader(source, 2**16)
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.startswith(b"WARC/"):
            continue
        fields = _read_header_fields(stream)
        length = fields.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length):
            yield fields, b"", "bad_length"
        elif (remaining := int(length)) > max_bytes:
            while remaining and (
                skipped := stream.read(min(remaining, _MAX_LINE_BYTES))
            ):
                remaining -= len(skipped)
            is_terminated = stream.read(len(END_OF_RECORD)) == END_OF_RECORD
            yield fields, b"", "too_large" if is_terminated else "bad_length"
        else:
            block = stream.read(remaining)
            terminator = stream.read(len(END_OF_RECORD))
            if terminator == END_OF_RECORD:
                yield fields, block, None
            else:
                buffered = stream.read(len(stream.peek()))
                source.put_back(block + terminator + buffered)
                yield fields, b"", "bad_length"


def parse_http_response(block: bytes, max_bytes: int) -> tuple[int, bytes]:
    """Return the status code and transfer-decoded body of an HTTP response."""
    stream = io.BytesIO(block)
    if not (status_match := _STATUS.match(stream.readline())):
        raise CorruptBlockError("bad_http")
    transfer_encoding = _read_header_fields(stream).get("transfer-encoding", "").lower()
    body = stream.read()
    if "chunked" in transfer_encoding:
        body = _decode_chunked(body)
    if "gzip" in transfer_encoding or "deflate" in transfer_encoding:
        body = _decompress(body, max_bytes)
    return int(status_match[1]), body


def sha1_hex(labelled_digest: str) -> str | None:
    """Convert a labelled base16 or base32 SHA-1 digest to lowercase hex, else return ``None``."""
    if not (match := _SHA1.fullmatch(labelled_digest.upper())):
        return None
    return match[1].lower() if match[1] else base64.b32decode(match[2]).hex()


def _decode_chunked(body: bytes) -> bytes:
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[size_match.end() : end])
        pos = line_end.end()
    raise CorruptBlockError("bad_chunks")


def _decompress(body: bytes, max_bytes: int) -> bytes:
    decompressor = zlib.decompressobj(_GZIP_OR_ZLIB)
    try:
        decompressed = decompressor.decompress(body, max_bytes + 1)
    except zlib.error as error:
        raise CorruptBlockError("bad_coding") from error
    if len(decompressed) > max_bytes or not decompressor.eof:
        raise CorruptBlockError(
            "too_large" if len(decompressed) > max_bytes else "bad_coding"
        )
    return decompressed


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the blank line, lowercasing names and joining folded lines."""
    fields, name = {}, None
    while (
        line := stream.readline(_MAX_LINE_BYTES).rstrip(CRLF).decode(errors="replace")
    ):
        if line[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over an iterator of non-empty byte chunks."""

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._pieces, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def put_back(self, data: bytes) -> None:
        self._rest = memoryview(data + self._rest)

    def readinto(self, buffer: memoryview) -> int:
        pending = self._rest or memoryview(next(self._pieces, b""))
        count = min(len(buffer), len(pending))
        buffer[:count], self._rest = pending[:count], pending[count:]
        return count
