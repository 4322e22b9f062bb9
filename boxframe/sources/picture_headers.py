"""A Spark data source that gets the format and dimensions of the images in a folder by reading only their headers.

JPEG dimensions are found by seeking between segments with ranged reads, skipping thumbnails and comments, so only a
few hundred bytes of a multi-megabyte photo are read. Filters on `file_path`, `image_id` and `n_bytes` are pushed down:
non-matching files are not opened, folders are pruned by path prefix, and exact paths are looked up without listing.

By default, the source lists the top folders during planning, and each task that shares a flat folder lists it again.
For large folders, pass a *listing*: a table of files, such as the distributed output of `list_files` or an object
store inventory. The source then skips file discovery and distributes the files evenly regardless of folder layout.
"""

import operator
import posixpath
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.types import StructType

from boxframe.frames import materialize, spread_by
from boxframe.functions.picture_bytes import (
    END_MARKER,
    FRAME_MARKERS,
    JPEG_SIGNATURE,
    NEXT_MARKER,
    SCAN_MARKER,
    read_header,
)
from boxframe.session import defaults_for_now, new_work_folder, shuffle_partitions
from boxframe.storage import PARTIAL_SUFFIX, Folder, qualify_path

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"

# Bytes per ranged read, and bytes in a JPEG frame segment from its marker through the image dimensions.
READ_BYTES, _FRAME_BYTES = 512, 9

# Maximum number of files from a listing that one task opens.
_FILES_PER_TASK = 20_000

# Columns available from a file listing, and the filters on them that support pushdown.
_LISTED = ("file_path", "image_id", "n_bytes")
_TESTS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def scan_picture_headers(
    spark: SparkSession,
    folder: str,
    condition: Column | str = "true",
    listing: DataFrame | None = None,
) -> DataFrame:
    """Scan a folder recursively and return a materialized catalogue of the files that match `condition`.

    The result has the columns of `catalog_pictures` plus `n_bytes_read` per file. If a `listing` (`file_path`,
    `n_bytes`) is given, only those files are scanned. Files that no longer exist are skipped.
    """
    address = qualify_path(spark, folder)
    if not Folder(address).exists():
        raise FileNotFoundError(f"No such folder: {folder}")
    options = (
        {"tasks": shuffle_partitions(spark)}
        if listing is None
        else {"listing": _write_partitioned_listing(listing)}
    )
    spark.dataSource.register(PictureHeadersDataSource)
    with defaults_for_now(spark, {PUSHDOWN_SETTING: "true"}):
        return materialize(
            spark.read.load(address, PictureHeadersDataSource.name(), **options).where(
                condition
            )
        )


def _write_partitioned_listing(listing: DataFrame) -> str:
    """Write a listing to the shared folder as one Parquet file per scan task, and return its URI."""
    address = qualify_path(
        listing.sparkSession, new_work_folder(listing.sparkSession, "listing")
    )
    repartitioned = spread_by(listing.select("file_path", "n_bytes"), "file_path")
    repartitioned.write.option("maxRecordsPerFile", _FILES_PER_TASK).parquet(address)
    return address


class PictureHeadersDataSource(DataSource):
    """Data source for `spark.read.format("picture_headers").load(address)`. Requires `PUSHDOWN_SETTING` to be enabled.

    Options: `tasks` (the number of tasks) or `listing` (the URI of a folder with one Parquet file per task).
    """

    @classmethod
    def name(cls) -> str:
        return "picture_headers"

    def schema(self) -> str:
        return """file_path STRING, image_id STRING, n_bytes BIGINT, image_format STRING, width INT, height INT,
            n_bytes_read BIGINT"""

    def reader(self, schema: StructType) -> DataSourceReader:
        return HeaderReader(
            self.options["path"],
            int(self.options.get("tasks", 64)),
            self.options.get("listing"),
        )


@dataclass
class PathListPartition(InputPartition):
    """Files selected by exact path."""

    paths: list[str]


@dataclass
class ListingPartition(InputPartition):
    """Files referenced by one Parquet file of the listing."""

    name: str


@dataclass
class SubtreePartition(InputPartition):
    """Folders that one task scans recursively."""

    folders: list[str]


@dataclass
class HashBucketPartition(InputPartition):
    """One bucket of the files directly in a folder, assigned by path hash."""

    folder: str
    number: int
    n_stripes: int


class HeaderReader(DataSourceReader):
    def __init__(self, address: str, n_tasks: int, listing: str | None = None):
        self._address = address
        self._n_tasks = n_tasks
        self._listing = listing
        self._filters = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self._filters = [
            f for f in filters if type(f) in _TESTS and f.attribute[0] in _LISTED
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[InputPartition]:
        """Plan partitions from the listing, exact paths or top folders. Listed file names never enter the plan."""
        if self._listing:
            names = (entry.base_name for entry in Folder(self._listing).entries())
            return [
                ListingPartition(name)
                for name in sorted(names)
                if name.endswith(".parquet")
            ] or [PathListPartition([])]
        for f in self._on_path(datasource.EqualTo, datasource.In):
            paths = sorted(
                {f.value}
                if isinstance(f, datasource.EqualTo)
                else set(f.value) - {None}
            )
            return [
                PathListPartition(paths[n :: self._n_tasks])
                for n in range(min(len(paths), self._n_tasks))
            ] or [PathListPartition([])]

        root, queue, file_counts = Folder(self._address), deque([""]), {}
        while queue and len(queue) + len(file_counts) <= self._n_tasks:
            folder = queue.popleft()
            files, subfolders = self._list(root, folder)
            file_counts |= {folder: len(files)} if files else {}
            queue += subfolders
        total = sum(file_counts.values())
        subtrees = list(queue)
        bucket_counts = {
            folder: -(-n * min(self._n_tasks, total) // total)
            for folder, n in file_counts.items()
        }
        bucket_partitions = [
            HashBucketPartition(folder, bucket, n)
            for folder, n in bucket_counts.items()
            for bucket in range(n)
        ]
        subtree_partitions = [
            SubtreePartition(subtrees[n :: self._n_tasks])
            for n in range(min(len(subtrees), self._n_tasks))
        ]
        return [*bucket_partitions, *subtree_partitions] or [PathListPartition([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        root = Folder(self._address)
        for path, n_bytes in self._files(root, partition):
            with suppress(FileNotFoundError), root.open(path) as file:
                reader = _RangeReader(file)
                header = _find_header(reader) or (None, None, None)
                yield path, posixpath.basename(
                    path
                ), n_bytes, *header, reader.n_bytes_read

    def _files(
        self, root: Folder, partition: InputPartition
    ) -> Iterator[tuple[str, int]]:
        match partition:
            case PathListPartition(paths):
                valid_paths = (
                    path for path in paths if not {"", ".", ".."} & set(path.split("/"))
                )
                candidates = (
                    (path, root.size(path))
                    for path in valid_paths
                    if root.is_file(path)
                )
                yield from (file for file in candidates if self._is_wanted(*file))
            case ListingPartition(name):
                with Folder(self._listing).open(name) as listing_file:
                    for batch in pq.ParquetFile(listing_file).iter_batches(
                        columns=["file_path", "n_bytes"]
                    ):
                        candidates = zip(
                            batch["file_path"].to_pylist(), batch["n_bytes"].to_pylist()
                        )
                        yield from (
                            file for file in candidates if self._is_wanted(*file)
                        )
            case HashBucketPartition(folder, bucket, n_buckets):
                files, _ = self._list(root, folder)
                yield from (
                    file
                    for file in files
                    if zlib.crc32(file[0].encode()) % n_buckets == bucket
                )
            case SubtreePartition(folders):
                for files, subfolders in (
                    self._list(root, folder) for folder in folders
                ):
                    yield from files
                    yield from self._files(root, SubtreePartition(subfolders))

    def _list(
        self, root: Folder, folder: str
    ) -> tuple[list[tuple[str, int]], list[str]]:
        """List a folder's matching files with their sizes, and the subfolders not pruned by prefix filters."""
        prefixes = [f.value for f in self._on_path(datasource.StringStartsWith)]
        files = []
        subfolders = []
        for entry in root.entries(folder):
            path = posixpath.join(folder, entry.base_name)
            if entry.type == FileType.Directory:
                if all(
                    f"{path}/".startswith(prefix) or prefix.startswith(f"{path}/")
                    for prefix in prefixes
                ):
                    subfolders.append(path)
            elif entry.is_file and self._is_wanted(path, entry.size):
                files.append((path, entry.size))
        return files, sorted(subfolders)

    def _is_wanted(self, path: str, n_bytes: int) -> bool:
        metadata = dict(zip(_LISTED, (path, posixpath.basename(path), n_bytes)))
        filter_results = (
            _TESTS[type(f)](metadata[f.attribute[0]], f.value) for f in self._filters
        )
        return not path.endswith(PARTIAL_SUFFIX) and all(filter_results)

    def _on_path(self, *filter_types: type) -> list[Filter]:
        return [
            f
            for f in self._filters
            if isinstance(f, filter_types) and f.attribute == ("file_path",)
        ]


class _RangeReader:
    """Buffered reader that fetches one small byte range at a time."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._start = 0
        self._held = b""
        self.n_bytes_read = 0

    def at(self, position: int) -> bytes:
        """Return at least `_FRAME_BYTES` bytes from `position`, or fewer at EOF. Only forward seeks are supported."""
        if position + _FRAME_BYTES > self._start + len(self._held):
            self._start = position
            self._held = (
                self._file.read_at(READ_BYTES, position)
                if position < self._file.size()
                else b""
            )
            self.n_bytes_read += len(self._held)
        return self._held[position - self._start :]


def _find_header(reader: _RangeReader) -> tuple[str, int, int] | None:
    """Return the same result as `read_header` on the whole file, using only ranged reads."""
    if not (head := reader.at(0)).startswith(JPEG_SIGNATURE):
        return read_header(head)
    position = 2
    while len(chunk := reader.at(position)) >= _FRAME_BYTES:
        marker_match = NEXT_MARKER.search(chunk)
        if marker_match is None or marker_match.start():
            position += marker_match.start() if marker_match else len(chunk) - 1
        elif chunk[1] in FRAME_MARKERS or chunk[1] in (SCAN_MARKER, END_MARKER):
            return read_header(head[:2] + chunk)
        else:
            position += 2 + int.from_bytes(chunk[2:4], "big")
    return None
