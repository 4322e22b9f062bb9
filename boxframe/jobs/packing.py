"""Pack a dataset's archives, folders or file tables into tables that support file lookup by name.

Each job is idempotent and publishes a new version of `output`, so an interrupted run leaves the previous one intact.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from boxframe.schemas import require_columns
from boxframe.sinks.packed_files import DEFAULT_ROW_GROUP_BYTES, PackedFiles
from boxframe.sources.archives import MemberReader, list_members
from boxframe.sources.folders import locate_files
from boxframe.storage import Folder


def unpack_archives(
    spark: SparkSession,
    bundles: Mapping[str, str],
    output: str,
    row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES,
) -> PackedFiles:
    """Store every member of each bundle's ZIP archives byte for byte. Large archives are split across tasks.

    Corrupt archives and members that fail their checksum or cannot be extracted are reported by `problems()`.
    """
    packed = PackedFiles(spark, output)
    packed.replace(list_members(spark, bundles), MemberReader(), row_group_bytes)
    return packed


def pack_folder(
    spark: SparkSession,
    location: str,
    output: str,
    row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES,
) -> PackedFiles:
    """Recursively pack all files in a folder."""
    packed, (root, files) = PackedFiles(spark, output), locate_files(spark, location)
    packed.replace(
        _as_listing(files, root),
        lambda file: Folder(root).chunks(file["file_path"]),
        row_group_bytes,
    )
    return packed


def pack_table(
    files: DataFrame, output: str, row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES
) -> PackedFiles:
    """Pack an unsorted file table. Its `content` (or UTF-8 encoded `body` as a fallback) is shuffled once."""
    if "content" not in files.columns and "body" in files.columns:
        files = files.withColumn("content", col("body").cast("binary"))
    require_columns(files, ["file_path", "content"], "files")
    packed = PackedFiles(files.sparkSession, output)
    files_with_size = files.withColumn("n_bytes", length("content"))
    listing = _as_listing(
        files_with_size.select("file_path", "n_bytes", "content"), None
    )
    packed.replace(listing, lambda file: [file["content"]], row_group_bytes)
    return packed


def _as_listing(files: DataFrame, origin: str | None) -> DataFrame:
    metadata = {"bundle": None, "origin": origin, "reason": None}
    return files.withColumns(
        {name: lit(value).cast("string") for name, value in metadata.items()}
    )
