"""Read folders as *file tables*: one row per file, with its `file_path` and its text or bytes.

Every parser takes a file table, so it supports both real folders and files packed into Parquet. Folders are
listed on the executors, because Spark's built-in file sources collect the whole listing on the driver and
silently skip names such as `_DSC0001.txt`.

A *location* is a folder, a single file, a `.parquet` file table, or a path within a `PackedFiles` table.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length

from boxframe.frames import (
    inline_or_materialize,
    materialize,
    create_local_dataframe,
    spread_by,
)
from boxframe.limits import JSON_PART_BYTES, LARGE_FILE_BYTES
from boxframe.operators.annotations import filter_split
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.rowwise import map_rows
from boxframe.session import new_work_folder
from boxframe.sinks.packed_files import PackedFolder
from boxframe.sinks.tables import VersionedFolder
from boxframe.sources.tables import read_parquet, repartition_to_cores
from boxframe.storage import PARTIAL_SUFFIX, Folder, qualify_path

_LISTING_SCHEMA = "file_path STRING, n_bytes BIGINT"
_LISTING_WITH_MTIME_SCHEMA = f"{_LISTING_SCHEMA}, modified_ns BIGINT"

FileSplitter = Callable[[DataFrame, str], DataFrame]
"""Takes a listing of large files and their root folder, and returns their parts, each with its `file_path`."""


def list_files(spark: SparkSession, root: str, subfolder: str = "") -> DataFrame:
    """Recursively list the files in `subfolder`, with their `file_path` relative to `root` and their `n_bytes`."""
    return list_files_with_mtime(spark, root, subfolder).drop("modified_ns")


def list_files_with_mtime(
    spark: SparkSession, root: str, subfolder: str = ""
) -> DataFrame:
    """Like `list_files`, plus the modification time as `modified_ns` (null if the file system doesn't report it)."""
    qualified_root = qualify_path(spark, root)
    if not Folder(qualified_root).exists(subfolder):
        return create_local_dataframe(spark, [], _LISTING_WITH_MTIME_SCHEMA)

    def list_folders(paths: Iterator[tuple]) -> Iterator[tuple]:
        folder = Folder(qualified_root)
        for (path,) in paths:
            for entry in folder.stream_entries(path):
                if not entry.base_name.endswith(PARTIAL_SUFFIX):
                    is_folder = entry.type == FileType.Directory
                    yield posixpath.join(
                        path, entry.base_name
                    ), entry.size, entry.mtime_ns, is_folder

    levels = []
    folders = create_local_dataframe(spark, [(subfolder,)], "file_path STRING")
    while not folders.isEmpty():
        levels.append(
            materialize(
                map_rows(
                    folders,
                    list_folders,
                    f"{_LISTING_WITH_MTIME_SCHEMA}, is_folder BOOLEAN",
                )
            )
        )
        folders = spread_by(
            levels[-1].where("is_folder").select("file_path"), "file_path"
        )
    return union_all(*levels).where("NOT is_folder").drop("is_folder")


def read_extents(byte_ranges: DataFrame, root: str) -> DataFrame:
    """Add a `content` column by reading `n_bytes` at `offset` from each row's `file_path` under `root`."""
    qualified_root = qualify_path(byte_ranges.sparkSession, root)
    path_idx, offset_idx, size_idx = map(
        byte_ranges.columns.index, ("file_path", "offset", "n_bytes")
    )

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        folder = Folder(qualified_root)
        return (
            (*row, folder.read(row[path_idx], row[offset_idx], row[size_idx]))
            for row in rows
        )

    repartitioned = spread_by(byte_ranges, "file_path", "offset")
    return map_rows(
        repartitioned,
        read_partition,
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*byte_ranges.dtypes, ("content", "binary")]
        ),
    )


def is_packed(location: str) -> bool:
    """Return whether a location is a Parquet file table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def has_subfolder(spark: SparkSession, root: str, subfolder: str) -> bool:
    """Return whether a real or packed folder contains `subfolder`."""
    return (PackedFolder.at(spark, root) or Folder(qualify_path(spark, root))).exists(
        subfolder
    )


def locate_files(
    spark: SparkSession, location: str, subfolder: str = ""
) -> tuple[str, DataFrame]:
    """Return the root path and file listing of a folder or single file, which must exist.

    A `VersionedFolder` resolves to its current version.
    """
    if (versioned_folder := VersionedFolder(spark, location)).exists():
        current_path, *other_paths = versioned_folder.locations()
        if other_paths:
            raise ValueError(
                f"The runs in {location} have different versions; read the one that `location_of` gives"
            )
        return current_path, list_files(spark, current_path, subfolder)
    qualified_path = qualify_path(spark, location)
    folder = Folder(qualified_path)
    _require_exists(folder, location, subfolder)
    if not folder.is_file():
        return qualified_path, list_files(spark, qualified_path, subfolder)
    root, name = posixpath.split(qualified_path)
    with folder.open() as file:
        return root, create_local_dataframe(
            spark, [(name, file.size())], _LISTING_SCHEMA
        )


def _require_exists(
    folder: Folder | PackedFolder, location: str, subfolder: str = ""
) -> None:
    if not folder.exists(subfolder):
        raise FileNotFoundError(
            f"No such file or folder: {posixpath.join(location, subfolder)}"
        )


def read_binary_files(
    spark: SparkSession, location: str, subfolder: str = ""
) -> DataFrame:
    """Read a location as a file table with binary `content`."""
    if is_packed(location):
        return repartition_to_cores(read_parquet(spark, location))
    if packed_folder := PackedFolder.at(spark, location):
        _require_exists(packed_folder, location, subfolder)
        return repartition_to_cores(packed_folder.read(subfolder))
    root, files = locate_files(spark, location, subfolder)
    return read_extents(files.selectExpr("*", "0L AS offset"), root).select(
        "file_path", "content"
    )


def read_text_files(
    spark: SparkSession, location: str, subfolder: str = ""
) -> DataFrame:
    """Like `read_binary_files`, with UTF-8 text as `body`. A packed flat folder may use `file_name` for `file_path`."""
    files = read_binary_files(spark, location, subfolder).withColumnRenamed(
        "file_name", "file_path"
    )
    return files if "body" in files.columns else _decode_content(files)


def read_in_parts(
    spark: SparkSession, location: str, splitter: FileSplitter
) -> tuple[DataFrame, DataFrame | None]:
    """Return the text files small enough for one task, and the parts of the larger files (None if there are none).

    Files stored inline in a row are never split. Files that `PackedFiles` stores externally are split without copying.
    """
    if is_packed(location):
        return read_text_files(spark, location), None
    if packed_folder := PackedFolder.at(spark, location):
        _require_exists(packed_folder, location)
        return _decode_content(
            repartition_to_cores(packed_folder.read(condition="kept_at IS NULL"))
        ), _split_packed_files(packed_folder, splitter)
    root, files = locate_files(spark, location)
    is_large = col("n_bytes") > JSON_PART_BYTES.of(files)
    small_files = read_extents(
        files.where(~is_large).withColumn("offset", lit(0)), root
    ).select("file_path", "content")
    return _decode_content(small_files), (
        None
        if files.where(is_large).isEmpty()
        else splitter(files.where(is_large), root)
    )


def split_large_rows(
    files: DataFrame, splitter: FileSplitter
) -> tuple[DataFrame, DataFrame | None]:
    """Like `read_in_parts`, for any table with a `body`. Parts keep the `file_path` and `split` of their source row.

    Finding large bodies requires an extra scan. The scanning task only copies each one to the shared work folder,
    where it is split, so a large body is never parsed whole or shuffled.
    """
    is_large = coalesce(octet_length("body"), lit(0)) > LARGE_FILE_BYTES.of(files)
    if files.where(is_large).isEmpty():
        return files, None
    root = new_work_folder(files.sparkSession, "long-bodies")
    metadata_columns = [
        name for name in ("file_path", "split") if name in files.columns
    ]

    def stage_bodies(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, content in rows:
            Folder(root).write(staged_name := uuid.uuid4().hex, content)
            yield *metadata, staged_name, len(content)

    large_bodies = files.where(is_large).select(
        *metadata_columns, col("body").cast("binary")
    )
    schema = f"{files.select(*metadata_columns).schema.toDDL()}, kept_as STRING, n_bytes BIGINT"
    return files.where(~is_large), _split_external_files(
        materialize(map_rows(large_bodies, stage_bodies, schema)), root, splitter
    )


def _split_packed_files(
    packed_folder: PackedFolder, splitter: FileSplitter
) -> DataFrame | None:
    root, large_files = packed_folder.long_files()
    return (
        None
        if (large_files := inline_or_materialize(large_files)).isEmpty()
        else _split_external_files(large_files, root, splitter)
    )


def _split_external_files(
    large_files: DataFrame, root: str, splitter: FileSplitter
) -> DataFrame:
    """Split the files stored in `root` under their `kept_as` names, and join each part to its file's metadata."""
    parts = splitter(
        large_files.selectExpr("kept_as AS file_path", "n_bytes"), root
    ).withColumnRenamed("file_path", "kept_as")
    return join_lookup(parts, large_files.drop("n_bytes"), ["kept_as"], "inner").drop(
        "kept_as"
    )


def _decode_content(files: DataFrame) -> DataFrame:
    return files.selectExpr("* EXCEPT (content)", "string(content) AS body")


def select_split_files(files: DataFrame, split: str) -> DataFrame:
    """Filter on the `split` column if present. Otherwise assign all files to `split` and prefix their paths with it."""
    if "split" in files.columns:
        return filter_split(files, split)
    return files.withColumns(
        {"split": lit(split), "file_path": concat(lit(f"{split}/"), "file_path")}
    )
