"""Read and write individual WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member per record."""

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WINDOW = 31
_READ_BYTES = 8192


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    sha1: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record referring to page `original_id` if `payload` is None."""
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _BLANK_LINE
    )
    block = http_headers + (payload or b"")
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, sha1),
    }
    headers = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        **(revisit_headers if payload is None else {}),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return _VERSIONS[1] + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def compress(record: bytes) -> bytes:
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def next_record_offset(file: BinaryIO, offset: int, compressed: bool) -> int:
    """Return the offset of the next record. Raise `InvalidRecordError` if no record starts at `offset`."""
    file.seek(offset)
    if compressed:
        chunks = _inflate(file)
        if not next(filter(None, chunks), b"").startswith(_VERSIONS):
            raise InvalidRecordError
        for _ in chunks:
            pass
        return file.tell()
    content_length = int(_read_headers(file)["content-length"])
    return file.tell() + content_length + len(_BLANK_LINE)


def read_record(file: BinaryIO, offset: int, compressed: bool) -> Record:
    """Read the record at `offset`, lowercasing its header names.

    The payload is the raw body for an HTTP message, and the whole content block otherwise.
    """
    file.seek(offset)
    source = BytesIO(b"".join(_inflate(file))) if compressed else file
    headers = _read_headers(source)
    block = source.read(int(headers["content-length"]))
    if source.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise InvalidRecordError
    is_http = headers.get("content-type", "").startswith("application/http")
    return Record(headers, block.partition(_BLANK_LINE)[2] if is_http else block)


def _record_id(page_id: int | None, sha1: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha1.hex()}').urn}>"


def _read_headers(file: BinaryIO) -> dict[str, str]:
    if file.read(len(_VERSIONS[0])) not in _VERSIONS:
        raise InvalidRecordError
    headers, name = {}, None
    while (line := file.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip(" \t\r\n")
        elif ":" in line and line.endswith("\r\n"):
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t\r\n")
        else:
            raise InvalidRecordError
    if not re.fullmatch("[0-9]{1,18}", headers.get("content-length", "")):
        raise InvalidRecordError
    return headers


def _inflate(file: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed chunks of one gzip member, then seek to the end of that member."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (compressed_chunk := file.read(_READ_BYTES)):
            raise InvalidRecordError
        try:
            yield decompressor.decompress(compressed_chunk)
        except zlib.error as error:
            raise InvalidRecordError from error
    file.seek(file.tell() - len(decompressor.unused_data))
