"""Process nested label documents, one per image, and flatten them into annotation table rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from boxframe.frames import inline_or_materialize, materialize
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.ranking import latest_per_key, top_rows, top_rows_per_group
from boxframe.schemas import (
    CONDITIONS,
    FLAT_COLUMNS,
    OBJECT_ATTRIBUTES,
    require_columns,
)

DOCUMENT_COLUMNS = ("name", "split", "timestamp_ms", "attributes", "labels")

# Sort order for documents with the same name. The last one is the current version.
VERSION_ORDER = ("labelled_at", "doc_id")

# Expressions that select the flat columns from a document and one exploded `label`.
FLAT_FIELDS = (
    "name AS image_id",
    *(f"attributes.{name}" for name in CONDITIONS),
    "timestamp_ms",
    "label.category",
    *(f"label.attributes.{name}" for name in OBJECT_ATTRIBUTES),
    *(f"label.box2d.{corner} AS bbox_{corner}" for corner in ("x1", "y1", "x2", "y2")),
    "split",
)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id`. In a streaming query, the state holds one key per document."""
    return documents.dropDuplicates(["doc_id"])


def explode_labels(documents: DataFrame) -> DataFrame:
    """Explode `labels` into one row per object, with `label` and `object_no` columns.

    Null `labels` mark an unlabelled image and produce one row with a null label. An empty array marks an
    image with no objects and produces no rows.
    """
    filtered = documents.where("labels IS NULL OR size(labels) > 0")
    return filtered.selectExpr(
        "* EXCEPT (labels)", "posexplode_outer(labels) AS (object_no, label)"
    )


def flatten_documents(
    documents: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Flatten documents into annotation rows, with `passthrough_cols` and `object_no` first. Supports streaming."""
    require_columns(
        documents, [*passthrough_cols, *DOCUMENT_COLUMNS], "label documents"
    )
    return explode_labels(documents).selectExpr(
        *passthrough_cols, "object_no", *FLAT_FIELDS
    )


def first_documents(documents: DataFrame, n: int) -> DataFrame:
    """Return the `n` documents with the lowest `doc_id` per split. Ranking reads only `split` and `doc_id`."""
    ids = top_rows_per_group(
        documents.select("split", "doc_id").distinct(), n, ["split"], ["doc_id"]
    )
    return deduplicate_documents(
        join_lookup(
            documents,
            inline_or_materialize(ids.select("doc_id")),
            ["doc_id"],
            "left_semi",
        )
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document for each name, breaking ties by highest `doc_id`."""
    require_columns(documents, ["doc_id", "name", "labelled_at"], "label documents")
    return latest_per_key(documents, "name", VERSION_ORDER)


def merge_documents(annotations: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert documents into the annotation table, replacing each incoming image's rows with its latest version."""
    latest_versions = latest_documents(documents)
    incoming_ids = materialize(documents.selectExpr("name AS image_id").distinct())
    unchanged = join_lookup(annotations, incoming_ids, ["image_id"], "left_anti")
    merged = union_all(unchanged, flatten_documents(latest_versions))
    return merged.select("annotation_id", "doc_id", "object_no", *FLAT_COLUMNS)


def most_frequent_classes(documents: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` categories by object count, computed directly from the nested label arrays."""
    categories = deduplicate_documents(
        documents.selectExpr("doc_id", "labels.category AS categories")
    )
    objects = categories.selectExpr("explode(categories) AS category").where(
        "category IS NOT NULL"
    )
    return top_rows(
        objects.groupBy("category").agg(count("*").alias("n")),
        k,
        [desc("n"), "category"],
    )


def daily_category_counts(documents: DataFrame) -> DataFrame:
    """Count objects and the documents containing them per UTC date, split and category. Supports streaming."""
    objects = deduplicate_documents(
        documents.selectExpr(
            "doc_id",
            "date_from_unix_date(int(floor(unix_seconds(labelled_at) / 86400))) AS label_date",
            "split",
            "sort_array(labels.category) AS categories",
        )
    ).selectExpr("*", "posexplode(categories) AS (i, category)")
    # Streaming does not support distinct counts, so count each document at its first object of each category.
    return (
        objects.where("category IS NOT NULL")
        .groupBy("label_date", "split", "category")
        .agg(
            expr("count(*) AS n_objects"),
            expr("count_if(NOT get(categories, i - 1) <=> category) AS n_docs"),
        )
    )
