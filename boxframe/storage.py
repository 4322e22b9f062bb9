"""File-level access to shared storage from both the driver and executors."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:/")

# Suffix of a file that is still being written.
PARTIAL_SUFFIX = ".boxframe-partial"

# Chunk size in bytes for streaming large files.
CHUNK_BYTES = 1 << 20

# Entries per page when streaming large directory listings.
_PAGE_ENTRIES = 256


class CorruptFileError(Exception):
    """Non-retryable error for a corrupt file. The message is the short reason used to report it."""


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` to a fully qualified URI as Spark would, so that all tasks refer to the same location."""
    if _SCHEME.match(path):
        return re.sub("^file:/+", "file:/", path)
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        return f"file:{os.path.abspath(path)}"
    if not path.startswith("/"):
        raise ValueError(
            f"Give an absolute path or a full address on {default_fs}, not {path!r}"
        )
    return default_fs.rstrip("/") + path


class Folder:
    """A folder on any file system that Arrow supports, identified by its fully qualified URI."""

    def __init__(self, address: str):
        if address.startswith("file:"):
            self._fs = fs.LocalFileSystem()
            root = address.removeprefix("file:")
        else:
            self._fs, root = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))
        self._root = posixpath.normpath(root)
        self._known_folders: set[str] = set()

    def _locate(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError(f"The path {path!r} leaves the folder {self._root}")
        return posixpath.normpath(f"{self._root}/{path}")

    def exists(self, path: str = "") -> bool:
        return self._fs.get_file_info(self._locate(path)).type != fs.FileType.NotFound

    def is_file(self, path: str = "") -> bool:
        return self._fs.get_file_info(self._locate(path)).is_file

    def size(self, path: str = "") -> int:
        return self._fs.get_file_info(self._locate(path)).size

    def entries(self, path: str = "") -> list[fs.FileInfo]:
        """List the files and folders directly under `path`. Return an empty list if it doesn't exist."""
        return self._fs.get_file_info(
            fs.FileSelector(self._locate(path), allow_not_found=True)
        )

    def stream_entries(self, path: str = "") -> Iterator[fs.FileInfo]:
        """Like `entries`, but paginated for local or mounted folders. Arrow lists other file systems in full."""
        if not isinstance(self._fs, fs.LocalFileSystem):
            yield from self.entries(path)
            return
        with suppress(FileNotFoundError), os.scandir(self._locate(path)) as dir_entries:
            while page := [entry.path for entry in islice(dir_entries, _PAGE_ENTRIES)]:
                yield from (
                    entry
                    for entry in self._fs.get_file_info(page)
                    if entry.type != fs.FileType.NotFound
                )

    def open(self, path: str = "") -> pa.NativeFile:
        return self._fs.open_input_file(self._locate(path))

    def read(
        self, path: str = "", offset: int = 0, n_bytes: int | None = None
    ) -> bytes:
        with self.open(path) as file:
            file.seek(offset)
            return file.read(n_bytes)

    def chunks(self, path: str = "") -> Iterator[bytes]:
        with self.open(path) as file:
            while chunk := file.read(CHUNK_BYTES):
                yield chunk

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing and rename it to `path` on success. Create missing parent folders."""
        target = self._locate(path)
        parent = posixpath.dirname(target)
        if parent not in self._known_folders:
            self._fs.create_dir(parent)
            self._known_folders.add(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}{PARTIAL_SUFFIX}"
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._fs.move(temp_path, target)

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as stream:
            stream.write(content)

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._fs.create_dir(self._locate(name))
        try:
            yield name
        finally:
            self._fs.delete_dir(self._locate(name))
