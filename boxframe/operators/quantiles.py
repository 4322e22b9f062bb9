"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from boxframe.frames import inline_or_materialize
from boxframe.operators.joins import join_lookup
from boxframe.operators.ranking import SLICE_COLUMN, assign_range_slices


def describe_exactly(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n`, `mean`, `min`, `max` and each named quantile of `column` per group, skipping null keys and values.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values. Spark's built-in
    `percentile` holds all of a group's values in one task. Here a first pass counts the values in each range
    slice, and only the slices that contain a quantile position are shuffled and sorted.
    """
    values = df.select(*group_by, col(column).cast("double").alias("value"))
    values = values.where(
        " AND ".join(f"{name} IS NOT NULL" for name in values.columns)
    )
    sliced, _ = assign_range_slices(values, [*group_by, "value"])
    slice_keys = [*group_by, SLICE_COLUMN]
    summary_columns = ["n", "mean", "min", "max"]
    positions = {name: f"({float(q)}D * (n - 1))" for name, q in quantiles.items()}

    group_window = Window.partitionBy(*group_by)
    contains_quantile = " OR ".join(
        f"(ceil({p}) >= start AND floor({p}) < start + size)"
        for p in positions.values()
    )
    quantile_slices = (
        sliced.groupBy(*slice_keys)
        .agg(
            *map(
                expr,
                [
                    "count(*) size",
                    "sum(value) total",
                    "min(value) low",
                    "max(value) high",
                ],
            )
        )
        .select(
            *slice_keys,
            "size",
            (
                F.sum("size").over(group_window.orderBy(SLICE_COLUMN)) - col("size")
            ).alias("start"),
            F.sum("size").over(group_window).alias("n"),
            (
                F.sum("total").over(group_window) / F.sum("size").over(group_window)
            ).alias("mean"),
            F.min("low").over(group_window).alias("min"),
            F.max("high").over(group_window).alias("max"),
        )
        .where(contains_quantile)
        .drop("size")
    )

    candidate_values = join_lookup(
        sliced, inline_or_materialize(quantile_slices), slice_keys, "inner"
    )
    value_counts = candidate_values.groupBy(*quantile_slices.columns, "value").count()
    slice_window = Window.partitionBy(*slice_keys).orderBy("value")
    ranked = value_counts.withColumn(
        "last", col("start") + F.sum("count").over(slice_window) - 1
    )

    def interpolate(position: str) -> str:
        lower, upper = (
            f"min(value) FILTER (WHERE last >= {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"

    return ranked.groupBy(*group_by, *summary_columns).agg(
        *(
            expr(interpolate(position)).alias(name)
            for name, position in positions.items()
        )
    )
