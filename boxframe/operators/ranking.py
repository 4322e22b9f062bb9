"""Row numbers and running aggregates within groups of any size.

A window partitioned by split or class would sort a large share of the table in one task. Instead, rows are
range-partitioned into slices, each slice is scanned independently, and the result is combined with the aggregate
of the group's preceding slices. The input is read several times, so materialize it first if it is expensive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from boxframe.limits import SLICE_ROWS
from boxframe.session import shuffle_partitions

SLICE_COLUMN = "slice_no"

_SLICES_PER_PARTITION = 16
_MAX_SLICES = 1 << 14
_SAMPLES_PER_SLICE = 16


def assign_range_slices(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add `slice_no`, non-decreasing in `order_by` order, and return the DataFrame and the number of slices.

    Range boundaries come from a bounded sample and are embedded in the plan as literals, so a retried task
    assigns each row to the same slice. They only affect load balancing.
    """
    n_rows = 0 if df.isLocal() else df.count()
    max_slices = min(
        _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), _MAX_SLICES
    )
    depth = max(min(n_rows // SLICE_ROWS.of(df), max_slices), 1).bit_length() - 1
    if depth == 0:
        return df.withColumn(SLICE_COLUMN, lit(0)), 1

    n_slices = 1 << depth
    n_samples = _SAMPLES_PER_SLICE << depth
    key_type = df.select(*order_by).schema.toNullable()
    keyed = df.withColumns(
        {"sort_key": struct(*order_by).cast(key_type), SLICE_COLUMN: lit(0)}
    )
    sample = keyed.select("sort_key").sample(min(n_samples / n_rows, 1.0), seed=0)
    sampled_keys = [
        key
        for (key,) in sample.sort("sort_key")
        .limit(2 * n_samples)
        .select(to_json("sort_key"))
        .collect()
    ]

    # Binary search in generated code: each step splits every current slice at its median key. The result
    # must not be nullable, or an inferred null check would inline all steps into one huge expression.
    for level in range(depth):
        boundaries = [
            sampled_keys[len(sampled_keys) * (2 * n + 1) >> (level + 1)]
            for n in range(1 << level)
        ]
        boundary = get(
            from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(key_type)),
            SLICE_COLUMN,
        )
        keyed = keyed.withColumn(
            SLICE_COLUMN,
            col(SLICE_COLUMN) * 2 + when(col("sort_key") >= boundary, 1).otherwise(0),
        )
    return keyed.drop("sort_key"), n_slices


@dataclass(frozen=True)
class OrderedScan:
    """A DataFrame sliced for running aggregates within each group, in `order_by` order (ascending, no ties)."""

    sliced: DataFrame
    n_slices: int
    group_by: Sequence[str]
    order_by: Sequence[str]
    is_dealt: bool = False
    """Whether a previous scan has already repartitioned the rows by slice."""

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedScan:
        return cls(*assign_range_slices(df, [*group_by, *order_by]), group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN)

    def sum_so_far(self, **values: Column) -> OrderedScan:
        """Add a column per named value with its cumulative sum, including the current row."""
        return self._scan(values, F.sum, add, asc)

    def max_from_here(self, **values: Column) -> OrderedScan:
        """Add a column per named value with its maximum over the current and all following rows."""
        return self._scan(values, F.max, greatest, desc)

    def _scan(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> OrderedScan:
        slice_window = (
            Window.partitionBy(SLICE_COLUMN, *self.group_by)
            .orderBy(*map(direction, self.order_by))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local_aggs = {
            name: aggregate(value).over(slice_window) for name, value in values.items()
        }
        if self.n_slices == 1:
            return replace(self, sliced=self.sliced.withColumns(local_aggs))

        # Only one group can span each slice boundary, so at most one row per slice is broadcast.
        group_key = struct(lit(0), *self.group_by)
        group_window = Window.partitionBy(*self.group_by).orderBy(
            direction(SLICE_COLUMN)
        )
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = (
            self.sliced.groupBy(SLICE_COLUMN, *self.group_by)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                when(F.row_number().over(group_window) > 1, col(SLICE_COLUMN)).alias(
                    "carried_into"
                ),
                group_key.alias("carried_for"),
                *(
                    aggregate(name).over(preceding_window).alias(f"carried_{name}")
                    for name in values
                ),
            )
            .dropna(subset="carried_into")
        )
        join_condition = (col(SLICE_COLUMN) == col("carried_into")) & (
            group_key == col("carried_for")
        )
        combined_aggs = {
            name: coalesce(combine(col(name), col(f"carried_{name}")), name)
            for name in values
        }
        n_partitions = min(self.n_slices, shuffle_partitions(self.sliced.sparkSession))
        partitioned = (
            self.sliced
            if self.is_dealt
            else self.sliced.repartitionById(n_partitions, SLICE_COLUMN)
        )
        scanned = partitioned.withColumns(local_aggs).join(
            broadcast(prefix_aggs), join_condition, "left"
        )
        return replace(
            self,
            sliced=scanned.withColumns(combined_aggs).drop(*prefix_aggs.columns),
            is_dealt=True,
        )


def with_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    rank_column: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, in `order_by` order."""
    return (
        OrderedScan.of(df, group_by, order_by).sum_so_far(**{rank_column: lit(1)}).rows
    )


def top_rows(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    rank_column: str = "position",
) -> DataFrame:
    """Return the global top `k` rows, numbered from 1. Each task emits at most `k` rows."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_column), "*"
    )


def top_rows_per_group(
    df: DataFrame,
    k: int,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_column: str = "position",
) -> DataFrame:
    """Return the top `k` rows per group, numbered from 1, without shuffling a whole group to one task."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark only applies the group limit before the shuffle up to this threshold, so pre-filter with a salt.
        salt = pmod(xxhash64(*df.columns), lit(shuffle_partitions(df.sparkSession)))
        salted_row_number = F.row_number().over(
            Window.partitionBy(*group_by, salt).orderBy(*order_by)
        )
        df = df.withColumn(rank_column, salted_row_number).where(col(rank_column) <= k)
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= k)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, ordered by `order_by`."""
    return (
        df.groupBy(key)
        .agg(max_by(struct(*df.columns), struct(*order_by)).alias("row"))
        .select("row.*")
    )
