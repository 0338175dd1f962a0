"""Encode and parse WARC records (ISO 28500), either uncompressed or with one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

# A record's headers, keyed by lowercase name, and a function that lazily reads its block. The function is
# valid only until the iterator advances to the next record. Unread blocks are skipped.
Record = tuple[dict[str, str], Callable[[], bytes]]

_GZIP_MAGIC = b"\x1f\x8b"
# Header prefix of a gzip member with the extra field `sl`, where crawlers store the member's compressed and
# uncompressed lengths so that readers can skip it.
_SIZED_MEMBER_PREFIX = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_MEMBER_HEAD_BYTES = len(_SIZED_MEMBER_PREFIX) + 8
_MEMBER_TAIL_BYTES = 8

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNKED = re.compile(rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+)[^\n]*\n")


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None and percent-encoding control characters in the rest."""
    lines = [
        f"{name}: {value}"
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *map(_escape_control_chars, lines),
            f"Content-Length: {len(block)}",
            "",
            "",
        ]
    )
    return b"".join([header_text.encode(), block, b"\r\n\r\n"])


def record_type(headers: Iterable[tuple[str, str | None]]) -> str | None:
    """Return the `WARC-Type` a reader would parse after these headers are serialized by `encode_record`."""
    values = [
        value
        for name, value in headers
        if value is not None and name.lower() == "warc-type"
    ]
    return _escape_control_chars(values[-1]).strip(" ") if values else None


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its length in the header."""
    compressed = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack(
        "<II", _MEMBER_HEAD_BYTES + len(compressed) + _MEMBER_TAIL_BYTES, len(record)
    )
    return b"".join(
        [
            _SIZED_MEMBER_PREFIX,
            lengths,
            compressed,
            struct.pack("<II", zlib.crc32(record), len(record)),
        ]
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file. Blocks are decompressed lazily for gzip members that store their length."""
    while (header := file.read(_MEMBER_HEAD_BYTES)).startswith(
        _SIZED_MEMBER_PREFIX
    ) and len(header) == _MEMBER_HEAD_BYTES:
        compressed_length, _ = struct.unpack_from(
            "<II", header, len(_SIZED_MEMBER_PREFIX)
        )
        yield _open_member(
            header + _read_exactly(file, compressed_length - len(header))
        )
    file.seek(-len(header), io.SEEK_CUR)
    yield from _scan_stream(
        gzip.GzipFile(fileobj=file, mode="rb")
        if header.startswith(_GZIP_MAGIC)
        else file
    )


def extract_payload(headers: dict[str, str], block: bytes) -> bytes:
    """Return the body of an HTTP block, decoding chunked transfer encoding. Other blocks are returned unchanged."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    http_header, *body = _BLANK_LINE.split(block, maxsplit=1)
    body = b"".join(body)
    if not _CHUNKED.search(http_header):
        return body
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        offset = min(chunk_header.end() + int(chunk_header[1], 16), len(body))
        if not int(chunk_header[1], 16):
            return b"".join(chunks)
        chunks.append(body[chunk_header.end() : offset])
    # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
    return body


def _escape_control_chars(text: str) -> str:
    return _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", text)


def _open_member(member: bytes) -> Record:
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    buffer = decompressor.decompress(member, 512)
    while not (separator := _BLANK_LINE.search(buffer)):
        if not (
            chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
        ):
            raise ValueError("a record ends inside its headers")
        buffer += chunk
    headers = _parse_headers(buffer[: separator.start()])

    def read_block() -> bytes:
        remaining = buffer[separator.end() :] + decompressor.decompress(
            decompressor.unconsumed_tail
        )
        return _read_exactly(io.BytesIO(remaining), int(headers["content-length"]))

    return headers, read_block


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        header_lines = []
        while line.strip(b"\r\n"):
            header_lines.append(line)
            line = stream.readline()
        if header_lines:
            headers = _parse_headers(b"".join(header_lines))
            length = int(headers["content-length"])
            block_end = stream.tell() + length
            yield headers, partial(_read_exactly, stream, length)
            if stream.tell() < block_end:
                # Read the last byte of a skipped block to detect truncation.
                stream.seek(block_end - 1)
                _read_exactly(stream, 1)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines if line)
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"no WARC record starts with {raw_headers[:40]!r}")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(content := stream.read(length)) != length:
        raise ValueError("a record is cut short")
    return content
