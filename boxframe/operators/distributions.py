"""Frequency distributions and co-occurrence statistics for categorical columns.

Rows are counted first using partial aggregation, so window functions only process one row per distinct value.
Nulls are excluded unless otherwise noted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    first,
    hll_sketch_agg,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from boxframe.frames import inline_or_materialize, materialize
from boxframe.functions.numbers import (
    format_count_with_percentage,
    safe_divide,
    rounded_percentage,
)
from boxframe.operators.joins import sum_by_key
from boxframe.operators.ranking import with_position
from boxframe.schemas import require_columns

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def _total(column: str, within: Sequence[str]) -> Column:
    return F.sum(column).over(Window.partitionBy(*within))


def distribution(
    df: DataFrame,
    value_cols: Sequence[str],
    within: Sequence[str] = ("split",),
    distinct: str | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Count each combination of `value_cols` per `within` group, adding a `percentage` and a `display` label.

    `n` is the row count, or the distinct count of the `distinct` column if given. Percentages sum to 100 per group.
    """
    keys = [*within, *value_cols]
    require_columns(df, [*keys, distinct] if distinct else keys)
    count_expr = count_distinct(distinct) if distinct else count("*")
    counts = (
        (df if keep_nulls else df.dropna(subset=keys))
        .groupBy(*keys)
        .agg(count_expr.alias("n"))
    )
    return counts.withColumn("total", _total("n", within)).select(
        *counts.columns,
        expr("100 * n / total AS percentage"),
        format_count_with_percentage(col("n"), col("total")).alias("display"),
    )


def unpivot_attributes(
    df: DataFrame, attributes: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot the attribute columns into `attribute` and `value` rows, casting the values to strings."""
    require_columns(df, [*id_cols, *attributes])
    string_cols = [col(name).cast("string").alias(name) for name in attributes]
    return df.unpivot(list(id_cols), string_cols, "attribute", "value")


def attribute_distributions(
    df: DataFrame, attributes: Sequence[str], distinct: str | None = None
) -> DataFrame:
    """Compute the per-split `distribution` of each attribute column in a single scan."""
    id_cols = ["split", distinct] if distinct else ["split"]
    return distribution(
        unpivot_attributes(df, attributes, id_cols),
        ["value"],
        ["attribute", "split"],
        distinct,
    )


def rank_values(df: DataFrame, column: str = "category") -> DataFrame:
    """Rank a column's values by descending count. Percentages are relative to all rows, including nulls."""
    require_columns(df, [column])
    counts = inline_or_materialize(
        df.groupBy(column).agg(count("*").alias("n"), (-count(column)).alias("rarity"))
    )
    ranked = with_position(counts, [], ["rarity", column]).dropna(subset=column)
    return ranked.withColumn("n_rows", counts.agg(F.sum("n")).scalar()).select(
        col("position").cast("int"),
        column,
        col("n").alias("number_of_samples"),
        rounded_percentage(col("n"), col("n_rows"), 3).alias("percentage_of_samples"),
    )


def cooccurrence(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute a co-occurrence matrix per column pair in a single scan, with one row per cell, including zeros.

    `row_percentage` is relative to all rows with `value1`, including those where the second column is null.
    `overall_percentage` is relative to the matrix total.
    """
    columns = list(dict.fromkeys(name for pair in column_pairs for name in pair))
    require_columns(df, columns)
    pair_structs = [
        struct(
            lit(col1).alias("col1"),
            lit(col2).alias("col2"),
            col(col1).cast("string").alias("value1"),
            col(col2).cast("string").alias("value2"),
        )
        for col1, col2 in column_pairs
    ]
    pair_keys = ["col1", "col2"]
    row_keys = ["col1", "col2", "value1"]
    cells = materialize(
        df.groupBy(*columns)
        .agg(count("*").alias("n"))
        .select("n", inline(array(*pair_structs)))
        .groupBy(*row_keys, "value2")
        .agg(F.sum("n").alias("n"))
        .withColumn("row_total", _total("n", row_keys))
        .dropna()
    )
    grid = (
        cells.select(*row_keys, "row_total")
        .distinct()
        .join(cells.select(*pair_keys, "value2").distinct(), pair_keys)
    )
    return sum_by_key([*row_keys, "value2", "row_total"], cells, grid).select(
        *row_keys,
        "value2",
        "n",
        expr("100 * n / row_total AS row_percentage"),
        (100 * col("n") / _total("n", pair_keys)).alias("overall_percentage"),
    )


def cooccurrence_matrix(
    df: DataFrame, row_col: str, pivot_col: str, measure: str = "n"
) -> DataFrame:
    """Pivot one `cooccurrence` measure into a heatmap matrix, with one column per value of `pivot_col`."""
    cells = cooccurrence(df, [(row_col, pivot_col)])
    return (
        cells.groupBy(col("value1").alias(row_col)).pivot("value2").agg(first(measure))
    )


def shift_between_splits(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute each value's share of train and val, and the total variation `distance` for each attribute."""
    counts = (
        unpivot_attributes(df, attributes, ["split"])
        .where("value IS NOT NULL")
        .groupBy("attribute", "value")
        .agg(
            expr("count_if(split = 'train') AS train"),
            expr("count_if(split = 'val') AS val"),
        )
    )
    shares = [
        safe_divide(split, _total(split, ["attribute"])).alias(f"{split}_share")
        for split in ("train", "val")
    ]
    return (
        counts.select("attribute", "value", *shares)
        .withColumn("distance", expr("abs(train_share - val_share) / 2"))
        .withColumn("distance", _total("distance", ["attribute"]))
    )


def class_cooccurrence(annotations: DataFrame) -> DataFrame:
    """Count the images containing each pair of classes per split, and compute the pair's `lift`.

    Images are first aggregated by their set of classes, so pairs are generated once per distinct set rather
    than between individual boxes.
    """
    class_sets = materialize(
        annotations.where("category IS NOT NULL")
        .groupBy("split", "image_id")
        .agg(sort_array(collect_set("category")).alias("classes"))
        .groupBy("split", "classes")
        .count()
    )
    exploded = class_sets.selectExpr("*", "posexplode(classes) AS (i, category_a)")
    class_counts = exploded.groupBy("split", "category_a").agg(
        F.sum("count").alias("n_a")
    )
    return (
        exploded.selectExpr(
            "*", "explode(slice(classes, i + 2, size(classes))) AS category_b"
        )
        .groupBy("split", "category_a", "category_b")
        .agg(F.sum("count").alias("n_both"))
        .join(class_counts, ["split", "category_a"])
        .join(class_counts.toDF("split", "category_b", "n_b"), ["split", "category_b"])
        .join(
            class_sets.groupBy("split").agg(F.sum("count").alias("n_images")), "split"
        )
        .selectExpr(
            "split",
            "category_a",
            "category_b",
            "n_both",
            "n_a",
            "n_b",
            "double(n_both) * n_images / (double(n_a) * n_b) AS lift",
        )
    )


def estimate_image_counts(annotations: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct image counts per category and split, with totals as split 'all'.

    Only fixed-size HyperLogLog sketches are shuffled. Totals are computed by merging the per-split sketches.
    """
    sketch = hll_sketch_agg(xxhash64("image_id"), SKETCH_PRECISION)
    return (
        annotations.where("category IS NOT NULL")
        .groupBy("split", "category")
        .agg(count("*").alias("n_rows"), sketch.alias("images"))
        .withColumn("split", explode(array("split", lit("all"))))
        .groupBy("split", "category")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(images)) AS approx_images"),
        )
    )
