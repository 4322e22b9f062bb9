"""Streaming sources and a helper for starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from boxframe.session import defaults_for_now, new_work_folder, shuffle_partitions
from boxframe.storage import qualify_path

LABEL_DOCUMENT_SCHEMA = """
    doc_id BIGINT, name STRING, split STRING, labelled_at TIMESTAMP, timestamp_ms BIGINT,
    attributes STRUCT<weather: STRING, timeofday: STRING, scene: STRING>,
    labels ARRAY<STRUCT<
        category: STRING,
        attributes: STRUCT<traffic_light_color: STRING, occluded: BOOLEAN, truncated: BOOLEAN>,
        box2d: STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>>>
"""
PREDICTION_FILE_SCHEMA = "file_name STRING, modified_at TIMESTAMP, body STRING"
PICTURE_FILE_SCHEMA = "file_path STRING, modified_at TIMESTAMP, content BINARY"

# One state key per document would exhaust the heap, so use the RocksDB state store unless the session overrides it.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def watch_folder(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def watch_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream image or prediction files arriving under a folder, with binary `content` and string `body` columns.

    Uses Spark's built-in file source, which skips names that start with '_' or '.'.
    """
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": files_per_batch}
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    file_stream = spark.readStream.load(folder, "binaryFile", schema, **options)
    relative_path = substr(
        "path", lit(len(qualify_path(spark, folder).rstrip("/")) + 2)
    )
    body = col("content").cast("string")
    return file_stream.select(
        relative_path.alias("file_path"),
        relative_path.alias("file_name"),
        "content",
        body.alias("body"),
    )


def replay_table(
    spark: SparkSession, location: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay an archived Parquet table as about `n_batches` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise, it is first repartitioned into the shared folder.
    """
    table = spark.read.schema(schema).parquet(location)
    n_files = len(table.inputFiles())
    if n_files < n_batches:
        location = new_work_folder(spark, "replay")
        n_files = n_batches * max(table.rdd.getNumPartitions(), 1)
        table.repartition(n_files).write.parquet(location)
    return watch_folder(spark, location, schema, -(-n_files // n_batches))


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to `<output>/progress`, so it can resume after a restart.

    With a trigger `interval` such as '1 minute', the query keeps running. Otherwise, it processes all available data
    and this function blocks until it terminates.
    """
    writer = writer.option("checkpointLocation", f"{output}/progress")
    with defaults_for_now(
        spark,
        {
            **_ROCKSDB_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
        },
    ):
        query = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()
    if not interval:
        query.awaitTermination()
    return query
