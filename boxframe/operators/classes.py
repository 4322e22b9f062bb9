"""Mappings between class names and class ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from boxframe.frames import (
    inline_or_materialize,
    collect_if_small,
    create_local_dataframe,
)
from boxframe.operators.annotations import filter_split
from boxframe.operators.joins import join_lookup
from boxframe.operators.ranking import OrderedScan
from boxframe.schemas import UNKNOWN_CLASS, require_columns


def build_class_map(annotations: DataFrame) -> DataFrame:
    """Return each category with its `category_idx` and its train and val row counts.

    Train categories are indexed from 0 in code point order. Categories found only in val get a null index.
    """
    require_columns(annotations, ["category", "split"], "annotations")
    counts = (
        annotations.where("category IS NOT NULL")
        .groupBy("category")
        .agg(
            expr("count_if(split = 'train') AS n_train"),
            expr("count_if(split = 'val') AS n_val"),
        )
    )
    category_scan = OrderedScan.of(
        inline_or_materialize(counts), group_by=[], order_by=["category"]
    )
    return category_scan.sum_so_far(n_classes=expr("int(n_train > 0)")).rows.selectExpr(
        "category",
        "if(n_train > 0, int(n_classes - 1), NULL) AS category_idx",
        "n_train",
        "n_val",
    )


def train_class_ids(annotations: DataFrame) -> DataFrame:
    """Return each category in the train split with its `category_idx`."""
    train_df = filter_split(annotations, "train")
    category_rows = collect_if_small(train_df.select("category").dropna().distinct())
    if category_rows is None:
        return build_class_map(train_df).select("category", "category_idx")
    indexed_rows = [(name, idx) for idx, (name,) in enumerate(category_rows)]
    return create_local_dataframe(
        train_df.sparkSession, indexed_rows, "category STRING, category_idx INT"
    )


def encode_classes(df: DataFrame, class_ids: DataFrame) -> DataFrame:
    """Add `category_idx` by looking up each row's category. Unmapped categories get null."""
    return join_lookup(df, class_ids, ["category"]).select(*df.columns, "category_idx")


def decode_classes(
    df: DataFrame, class_names: DataFrame, unlisted: str | None = UNKNOWN_CLASS
) -> DataFrame:
    """Add `category` by looking up `category_id` in the detector's class list, defaulting to `unlisted`."""
    joined = df.join(
        class_names.select("category_id", "category"), "category_id", "left"
    )
    return joined.select(
        *df.columns, coalesce("category", lit(unlisted)).alias("category")
    )
