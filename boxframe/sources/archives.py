"""List ZIP archives of any size as a table of members, which any task can then fetch with a ranged read.

The central directory is streamed rather than loaded into memory, so it may list any number of members. Record layouts
follow the ZIP specification (APPNOTE.TXT), including the ZIP64 extensions.
"""

import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from boxframe.frames import materialize, spread_by
from boxframe.operators.joins import union_all
from boxframe.operators.rowwise import map_rows
from boxframe.sources.folders import locate_files
from boxframe.storage import CHUNK_BYTES, CorruptFileError, Folder

# Signatures: local file header, central directory entry, end of central directory (EOCD), ZIP64 EOCD and its locator.
_HEADER = b"PK\3\4"
_ENTRY = b"PK\1\2"
_END = b"PK\5\6"
_END_64 = b"PK\6\6"
_LOCATOR_64 = b"PK\6\7"

# Signature, lengths of name and extra field.
_LOCAL_HEADER_FORMAT = "<4s22xHH"
# Signature, flags, method, CRC-32, compressed and uncompressed sizes, lengths of name, extra field and comment, offset.
_DIRECTORY_ENTRY_FORMAT = "<4s4xHH4xIIIHHH8xI"
# Size and offset of the central directory, length of the comment.
_EOCD_FORMAT = "<12xIIH"
# Signature, size and offset of the central directory, signature of the locator that follows.
_ZIP64_EOCD_FORMAT = "<4s36xQQ4s16x"

_HEADER_BYTES, _ENTRY_BYTES, _END_BYTES, _END_64_BYTES = map(
    struct.calcsize,
    (_LOCAL_HEADER_FORMAT, _DIRECTORY_ENTRY_FORMAT, _EOCD_FORMAT, _ZIP64_EOCD_FORMAT),
)
_ENCRYPTED_FLAG = 1
_ZIP64_FIELD = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF

_MEMBER_SCHEMA = """bundle STRING, origin STRING, reason STRING, file_path STRING, n_bytes BIGINT, n_packed BIGINT,
    offset BIGINT, method INT, checksum BIGINT"""


def list_members(spark: SparkSession, bundles: Mapping[str, str]) -> DataFrame:
    """List the members of each bundle (one archive or a folder of archives), with the archive path as `origin`.

    An archive whose central directory cannot be fully read gets a row with the `reason` 'archive_damaged'.
    """
    archives = []
    for bundle, location in bundles.items():
        root, files = locate_files(spark, location)
        archives.append(
            files.select(lit(bundle), concat(lit(f"{root}/"), "file_path")).toDF(
                "bundle", "origin"
            )
        )

    def read_directories(rows: Iterator[tuple]) -> Iterator[tuple]:
        for bundle, origin in rows:
            try:
                with Folder(origin).open() as archive:
                    yield from (
                        (bundle, origin, *entry)
                        for entry in _iter_directory_entries(archive)
                    )
            except (struct.error, zipfile.BadZipFile):
                yield bundle, origin, "archive_damaged", *[None] * 6

    return materialize(
        map_rows(
            spread_by(union_all(*archives), "origin"), read_directories, _MEMBER_SCHEMA
        )
    )


def _iter_directory_entries(archive: pa.NativeFile) -> Iterator[tuple]:
    start, remaining_bytes, prefix_bytes = _find_central_directory(archive)
    directory = pa.BufferedInputStream(
        archive.get_stream(start, remaining_bytes), CHUNK_BYTES
    )
    while remaining_bytes > 0:
        fields = struct.unpack(_DIRECTORY_ENTRY_FORMAT, directory.read(_ENTRY_BYTES))
        (
            signature,
            flags,
            method,
            checksum,
            compressed_size,
            file_size,
            *lengths,
            offset,
        ) = fields
        if signature != _ENTRY:
            raise zipfile.BadZipFile("The directory is damaged")
        name, extra, _ = map(directory.read, lengths)
        remaining_bytes -= _ENTRY_BYTES + sum(lengths)
        file_size, compressed_size, offset = _resolve_zip64_values(
            [file_size, compressed_size, offset], extra
        )
        if not name.endswith(b"/"):
            reason = "member_encrypted" if flags & _ENCRYPTED_FLAG else None
            yield reason, _decode_name(
                name
            ), file_size, compressed_size, prefix_bytes + offset, method, checksum


def _find_central_directory(archive: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's offset and size, and the number of bytes prepended to the archive."""
    tail_start = max(archive.size() - _LONGEST_COMMENT - _END_BYTES - _END_64_BYTES, 0)
    tail = archive.read_at(archive.size() - tail_start, tail_start)
    eocd_offsets = [
        match.start()
        for match in re.finditer(_END, tail)
        if match.start() + _END_BYTES <= len(tail)
    ]
    for eocd_offset in reversed(eocd_offsets):
        length, offset, comment_length = struct.unpack_from(
            _EOCD_FORMAT, tail, eocd_offset
        )
        if eocd_offset + _END_BYTES + comment_length > len(tail):
            continue
        if eocd_offset >= _END_64_BYTES:
            signature, *zip64_values, locator = struct.unpack_from(
                _ZIP64_EOCD_FORMAT, tail, eocd_offset - _END_64_BYTES
            )
            if (signature, locator) == (_END_64, _LOCATOR_64):
                eocd_offset, (length, offset) = (
                    eocd_offset - _END_64_BYTES,
                    zip64_values,
                )
        if (start := tail_start + eocd_offset - length) >= offset:
            return start, length, start - offset
    raise zipfile.BadZipFile("The archive has no end record")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflow 32 bits with their counterparts from the ZIP64 extra field."""
    if _SEE_ZIP64 not in values:
        return values
    offset = 0
    while (field_header := struct.unpack_from("<HH", extra, offset))[0] != _ZIP64_FIELD:
        offset += 4 + field_header[1]
    zip64_values = iter(
        struct.unpack_from(f"<{values.count(_SEE_ZIP64)}q", extra, offset + 4)
    )
    return [next(zip64_values) if value == _SEE_ZIP64 else value for value in values]


def _decode_name(name: bytes) -> str:
    """Decode as UTF-8, which many tools write without setting the flag, falling back to the ZIP default of CP437."""
    try:
        return name.decode()
    except UnicodeDecodeError:
        return name.decode("cp437")


class MemberReader:
    """Yields the decompressed bytes of a listed member in chunks, keeping the last archive open for reuse."""

    def __init__(self):
        self._origin = self._archive = None

    def __call__(self, member: dict) -> Iterator[bytes]:
        if member["origin"] != self._origin:
            self._origin, self._archive = (
                member["origin"],
                Folder(member["origin"]).open(),
            )
        info = zipfile.ZipInfo()
        info.compress_type, info.CRC = member["method"], member["checksum"]
        info.compress_size, info.file_size = member["n_packed"], member["n_bytes"]
        # Only bzip2 raises OSError for corrupt data. Otherwise it is a file system error and the task should be retried.
        decompression_errors = (
            EOFError,
            zlib.error,
            lzma.LZMAError,
            *[OSError] * (info.compress_type == zipfile.ZIP_BZIP2),
        )
        bytes_read = 0
        try:
            with zipfile.ZipExtFile(
                self._packed_bytes(member["offset"], info.compress_size), "r", info
            ) as stream:
                while chunk := stream.read(CHUNK_BYTES):
                    bytes_read += len(chunk)
                    yield chunk
        except zipfile.BadZipFile as error:
            raise CorruptFileError("checksum_mismatch") from error
        except NotImplementedError as error:
            raise CorruptFileError("compression_unknown") from error
        except decompression_errors as error:
            raise CorruptFileError("member_damaged") from error
        if bytes_read != info.file_size:
            raise CorruptFileError("member_damaged")

    def _packed_bytes(self, offset: int, compressed_size: int) -> pa.NativeFile:
        if (
            min(offset, compressed_size) >= 0
            and offset + _HEADER_BYTES + compressed_size <= self._archive.size()
        ):
            signature, *lengths = struct.unpack(
                _LOCAL_HEADER_FORMAT, self._archive.read_at(_HEADER_BYTES, offset)
            )
            if signature == _HEADER:
                return self._archive.get_stream(
                    offset + _HEADER_BYTES + sum(lengths), compressed_size
                )
        raise CorruptFileError("member_damaged")
