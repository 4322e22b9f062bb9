"""Streaming jobs that process the labelling tool's document feed.

Documents can be duplicated and arrive arbitrarily late, so these jobs use no watermark and never drop late
data. Each `keep_*` function starts a job (see `feeds.start`), and the matching `read_*` reads its output table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxframe.frames import create_local_dataframe
from boxframe.operators.documents import (
    VERSION_ORDER,
    daily_category_counts,
    deduplicate_documents,
    flatten_documents,
)
from boxframe.sinks.tables import MAX_PARTS, StoredTable
from boxframe.streaming.feeds import LABEL_DOCUMENT_SCHEMA, start


def keep_flat_labels(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each new document's flattened rows, exactly once, to a table partitioned by split."""
    flattened_df = flatten_documents(deduplicate_documents(feed))
    writer = (
        flattened_df.writeStream.format("parquet")
        .partitionBy("split")
        .option("path", f"{output}/table")
    )
    return start(feed.sparkSession, writer, output, interval)


def read_flat_labels(spark: SparkSession, output: str) -> DataFrame:
    schema = flatten_documents(
        create_local_dataframe(spark, [], LABEL_DOCUMENT_SCHEMA)
    ).schema
    return spark.read.schema(schema).parquet(f"{output}/table").select(*schema.names)


def keep_current_documents(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    compact_every: int = MAX_PARTS,
) -> StreamingQuery:
    """Upsert the latest document for each name.

    Each batch appends only its own latest versions, so write cost doesn't grow with the table. The table is
    merge-on-read: it returns the latest version per name regardless of arrival order. Periodic compaction
    removes superseded versions.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = StoredTable(batch_df.sparkSession, f"{output}/table")
        if not table.has_batch(batch_id):
            table.upsert(
                batch_df,
                "name",
                VERSION_ORDER,
                max_parts=compact_every,
                batch_id=batch_id,
            )

    return start(
        feed.sparkSession, feed.writeStream.foreachBatch(upsert_batch), output, interval
    )


def read_current_documents(spark: SparkSession, output: str) -> DataFrame:
    return StoredTable(spark, f"{output}/table").read()


def keep_daily_counts(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain object and document counts per day, split and category.

    The counts are held in streaming state and each batch overwrites the whole table, so replays are idempotent.
    """

    def overwrite_counts(counts: DataFrame, batch_id: int) -> None:
        StoredTable(counts.sparkSession, f"{output}/table").replace(
            counts.hint("rebalance"), batch_id=batch_id
        )

    writer = (
        daily_category_counts(feed)
        .writeStream.outputMode("complete")
        .foreachBatch(overwrite_counts)
    )
    return start(feed.sparkSession, writer, output, interval)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    return StoredTable(spark, f"{output}/table").read()
