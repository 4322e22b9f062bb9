"""Random sampling for visual review.

Rows are sampled by a seeded hash of their key, so results are deterministic regardless of input partitioning
or task retries.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, count, lit, sort_array, struct, xxhash64

from boxframe.frames import inline_or_materialize
from boxframe.operators.annotations import where_equal
from boxframe.operators.joins import join_lookup
from boxframe.operators.ranking import top_rows
from boxframe.schemas import CORNERS

DEFAULT_SEED = 42


def random_order(key: str, seed: int) -> Column:
    """Return a pseudo-random sort key that depends only on `key` and `seed`."""
    return xxhash64(lit(seed), key)


def sample_rows(
    df: DataFrame, n: int, key: str = "annotation_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `n` rows without replacement, numbered by `sample_no`. `key` must be unique."""
    return top_rows(df, n, [random_order(key, seed), key], "sample_no")


def sample_matching_rows(
    annotations: DataFrame,
    conditions: Mapping[str, object],
    n: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly `n` rows with the given column values, adding the total match count as `n_matching`."""
    matching = where_equal(annotations, conditions)
    n_matching = matching.count()
    if n_matching < n:
        raise ValueError(
            f"Cannot draw {n} rows: only {n_matching} match {dict(conditions)}"
        )
    return sample_rows(matching, n, seed=seed).withColumn(
        "n_matching", lit(n_matching).cast("bigint")
    )


def draw_images(
    annotations: DataFrame, n: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n` images uniformly, regardless of box count, and return all their rows with the image's `sample_no`."""
    sampled_images = sample_rows(
        annotations.select("image_id").distinct(), n, "image_id", seed
    )
    return join_lookup(
        annotations, inline_or_materialize(sampled_images), ["image_id"], "inner"
    )


def nest_sampled_images(df: DataFrame) -> DataFrame:
    """Aggregate the output of `draw_images` into one row per image with a `boxes` array, for use in a viewer.

    Each array must fit in a single row. Use the flat rows instead if an image ID can have millions of them.
    """
    boxes = sort_array(collect_list(struct("annotation_id", "category", *CORNERS)))
    return df.groupBy("sample_no", "image_id").agg(
        count("*").alias("n_rows"), boxes.alias("boxes")
    )
