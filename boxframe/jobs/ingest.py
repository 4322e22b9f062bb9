"""Ingest and upsert labels into the flat annotation table."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from boxframe.limits import TABLE_PARTITION_ROWS
from boxframe.operators.documents import merge_documents
from boxframe.operators.joins import union_all
from boxframe.operators.ranking import with_position
from boxframe.settings import DatasetSettings
from boxframe.sinks.tables import (
    MAX_PARTS,
    ValidationResult,
    ValidatedTable,
    StoredTable,
)
from boxframe.sources.folders import select_split_files, has_subfolder
from boxframe.sources.json_arrays import read_json_arrays
from boxframe.sources.json_lines import is_json_lines, read_json_lines
from boxframe.sources.label_json import (
    DOCUMENT_TYPE,
    parse_label_exports,
    parse_label_lines,
)

# Upper bound on a merged table's default shard count. Every shard is listed in its `_current.json`.
_MAX_SHARDS = 1 << 14


def read_labels(spark: SparkSession, settings: DatasetSettings) -> DataFrame:
    """Read and flatten the train and val labels, setting `reason` on rejected rows. Fails if a location doesn't exist.

    Locations ending in '.jsonl' or '.ndjson' are read as one document per line, all others as JSON arrays of documents.
    """
    tables, array_locations = [], {}
    for split, location in {
        "train": settings.train_label,
        "val": settings.val_label,
    }.items():
        if is_json_lines(location):
            tables.append(
                parse_label_lines(
                    select_split_files(
                        read_json_lines(spark, location, DOCUMENT_TYPE), split
                    )
                )
            )
        else:
            array_locations[split] = location
    if array_locations:
        tables.append(parse_label_exports(_read_json_arrays(spark, array_locations)))
    return union_all(*tables)


def _read_json_arrays(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    tables = {
        location: read_json_arrays(spark, location)
        for location in set(locations.values())
    }
    if len(tables) < len(locations) and "split" in tables[locations["train"]].columns:
        return tables[locations["train"]]
    return union_all(
        *(
            select_split_files(tables[location], split)
            for split, location in locations.items()
        )
    )


def ingest_labels(
    spark: SparkSession, settings: DatasetSettings, output: str, force: bool = False
) -> ValidationResult:
    """Flatten the label files into `<output>/annotations`, partitioned by split, and quarantine rejected rows.

    A complete table built with the same settings is reused unless `force` is set. Partial writes are never visible.
    """
    if settings.root:
        folders = settings.image_folders.values()
        if missing := [
            folder
            for folder in folders
            if not has_subfolder(spark, settings.root, folder)
        ]:
            raise FileNotFoundError(
                f"No such image folder under {settings.root}: {', '.join(missing)}"
            )
    table = ValidatedTable(spark, f"{output}/annotations")
    provenance = vars(settings) | {"frame": list(settings.frame)}
    if table.was_made_from(provenance) and not force:
        return table.read()
    image_columns = {
        "image_path": when(col("split") == "train", settings.train_images).otherwise(
            settings.val_images
        ),
        "img_width": lit(settings.frame.width),
        "img_height": lit(settings.frame.height),
    }
    return table.replace(
        read_labels(spark, settings).withColumns(image_columns), ["split"], provenance
    )


def assign_annotation_ids(annotations: DataFrame) -> DataFrame:
    """Add an `annotation_id` that increases in input order, as required by order-sensitive operators."""
    return with_position(
        annotations, [], ["file_path", "doc_no", "object_no"], "annotation_id"
    )


def upsert_annotations(
    annotations: DataFrame, documents: DataFrame, output: str, min_shards: int = 1
) -> DataFrame:
    """Upsert incoming documents into the table at `output`, initialising it from `annotations` if it doesn't exist.

    The table is hash-sharded by image ID, and an upsert reads and rewrites only the affected shards and any due for
    compaction. The shard count is derived from the initial table size; a larger `min_shards` triggers one full rewrite.
    The upsert is atomic and idempotent.
    """
    table = StoredTable(annotations.sparkSession, output)
    current = table.read() if table.exists() else annotations
    n_stored_shards = table.note("n_shards") or 0
    n_shards = max(
        min_shards,
        n_stored_shards
        or min(1 + current.count() // TABLE_PARTITION_ROWS.of(current), _MAX_SHARDS),
    )
    shards = [str(i) for i in range(n_shards)]
    if n_shards == n_stored_shards:
        affected_shards = {
            shard
            for (shard,) in documents.select(_shard_id("name", n_shards))
            .distinct()
            .collect()
        }
        shards = sorted(affected_shards | _find_shards_to_compact(table))
        current = current.where(col("shard").isin(shards))
    if shards:
        merged = merge_documents(current, documents).withColumn(
            "shard", _shard_id("image_id", n_shards)
        )
        table.replace_runs(
            merged.hint("rebalance", "shard", "split"),
            shards,
            ["shard", "split"],
            n_shards=n_shards,
        )
    return table.read().drop("shard")


def _shard_id(image: str, n_shards: int) -> Column:
    return pmod(xxhash64(image), lit(n_shards)).cast("string")


def _find_shards_to_compact(table: StoredTable) -> set[str]:
    """Return the smallest versions' shards once `MAX_PARTS` is reached. Compaction limits the versions readers open."""
    version_by_shard = table.note("runs")
    excess_versions = {
        version
        for version, _ in Counter(version_by_shard.values()).most_common()[
            MAX_PARTS - 1 :
        ]
    }
    return {
        shard
        for shard, version in version_by_shard.items()
        if version in excess_versions
    }
