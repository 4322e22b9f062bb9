"""Find overlapping boxes within an image.

Nearly all images have a few dozen boxes, which an equi-join on the image key compares cheaply. But a single
key can have millions of boxes, for instance when cameras save every frame under the same name. `JoinStats`
detects these hot keys ("crowded" images) up front, and `join_on_grid` distributes their boxes across many
tasks by size and location.

Throughout, `boxes` holds its corners in `bbox_*` and `others` in `other_*` (see `with_other_corners`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from boxframe.frames import collect_if_small, materialize, spread_by
from boxframe.functions.geometry import Box, iou, may_intersect
from boxframe.limits import HOT_KEY_ROWS
from boxframe.operators.joins import sum_by_key, join_lookup, union_all
from boxframe.schemas import CORNERS
from boxframe.session import shuffle_partitions

OTHER_CORNERS = ("other_x1", "other_y1", "other_x2", "other_y2")

# Grid level n holds boxes of up to 2**n pixels, in cells of that size or half of it. The first level also
# holds all smaller boxes, and the last level is a single cell for all larger ones.
_FIRST_LEVEL, _LAST_LEVEL = 4, 11

# Cell indices wrap around, which bounds the number of cells a box probes regardless of its coordinates.
_CELLS_PER_AXIS = 64

# Approximate overhead of processing one row, measured in box comparisons.
_ROW_COST = 8

# Maximum number of boxes in a single task's hash table.
_MAX_HASH_JOIN_ROWS = 500_000

PairPlan = Callable[[DataFrame, DataFrame], DataFrame]


def with_other_corners(boxes: DataFrame) -> DataFrame:
    """Rename the corner columns to `other_*` for use as the right side of an overlap join."""
    return boxes.withColumnsRenamed(dict(zip(CORNERS, OTHER_CORNERS)))


@dataclass(frozen=True)
class JoinStats:
    """Statistics for planning a join of `boxes` with `others`, gathered in one scan of the key columns."""

    key: str
    crowded: list | DataFrame
    """Keys of the images with too many box pairs for one task: a list if there are few, otherwise a DataFrame."""
    most_boxes: int = 0
    """Maximum number of `boxes` per run in a crowded image."""
    most_matches: int = 0
    """Maximum row count of a crowded image's smaller side, an upper bound on its one-to-one matches."""
    n_others: int | None = None
    """Row count of `others`, if known."""
    runs: list[str] | None = None
    """Run names, if known."""
    is_bucketed: bool = False
    """Whether both sides are bucketed identically by `key`."""

    @classmethod
    def of(cls, boxes: DataFrame, others: DataFrame) -> JoinStats:
        """Compute statistics for joining each run's `boxes` with `others` on `image_id`."""
        box_counts = boxes.selectExpr(
            "image_id", "run_name", "1 AS n_boxes", "0 AS n_others"
        )
        counts = (
            sum_by_key(
                ["image_id", "run_name"],
                box_counts,
                others.selectExpr("image_id", "1 AS n_others"),
            )
            .groupingSets([["image_id"], ["run_name"]], "image_id", "run_name")
            .agg(expr("max(n_boxes) AS n_boxes"), expr("sum(n_others) AS n_others"))
        )
        is_total = col("image_id").isNull()
        collected = collect_if_small(counts.where(is_total | _is_crowded(counts)))
        if collected is None:
            return cls._from_counts("image_id", counts.where(~is_total))
        totals = [row for row in collected if row.image_id is None]
        return replace(
            cls._from_list(
                "image_id", [row for row in collected if row.image_id is not None]
            ),
            n_others=sum(row.n_others for row in totals),
            runs=[row.run_name for row in totals if row.n_boxes],
        )

    @classmethod
    def within(
        cls, boxes: DataFrame, group_by: Sequence[str], key: str = "image_id"
    ) -> JoinStats:
        """Compute statistics for a self-join of `boxes` on `group_by`."""
        counts = (
            boxes.groupBy(*group_by)
            .count()
            .selectExpr(key, "count AS n_boxes", "count AS n_others")
        )
        return cls._from_counts(key, counts)

    @classmethod
    def _from_list(cls, key: str, crowded: list[Row]) -> JoinStats:
        max_boxes = max((row.n_boxes for row in crowded), default=0)
        max_matches = max(
            (min(row.n_boxes, row.n_others) for row in crowded), default=0
        )
        return cls(key, sorted({row[key] for row in crowded}), max_boxes, max_matches)

    @classmethod
    def _from_counts(cls, key: str, counts: DataFrame) -> JoinStats:
        crowded = counts.where(_is_crowded(counts))
        if (collected := collect_if_small(crowded)) is not None:
            return cls._from_list(key, collected)
        crowded = materialize(crowded)
        max_counts = crowded.selectExpr(
            "coalesce(max(n_boxes), 0)", "coalesce(max(least(n_boxes, n_others)), 0)"
        )
        return cls(
            key, materialize(crowded.select(key).distinct()), *max_counts.first()
        )

    @property
    def has_crowds(self) -> bool:
        return self.crowded != []

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows of ordinary images and rows of crowded images."""
        if isinstance(self.crowded, list):
            is_crowded = col(self.key).isin(self.crowded)
            return df.where(~is_crowded), df.where(is_crowded)
        ordinary, crowded = (
            join_lookup(df, self.crowded, [self.key], how)
            for how in ("left_anti", "left_semi")
        )
        return ordinary, crowded

    def route(
        self, boxes: DataFrame, others: DataFrame, ordinary: PairPlan, crowded: PairPlan
    ) -> DataFrame:
        """Apply separate plans to ordinary and crowded images, then union the results."""
        if not self.has_crowds:
            return ordinary(boxes, self._hashed_if_small(others))
        (ordinary_boxes, crowded_boxes), (ordinary_others, crowded_others) = self.split(
            boxes
        ), self.split(others)
        if self.most_boxes > HOT_KEY_ROWS.of(boxes):
            crowded_boxes = spread_by(crowded_boxes)
        return ordinary(
            ordinary_boxes, self._hashed_if_small(ordinary_others)
        ).unionByName(crowded(crowded_boxes, crowded_others))

    def join_ordinary(
        self,
        boxes: DataFrame,
        others: DataFrame,
        on: Sequence[str],
        min_iou: float = 0.0,
        how: str = "inner",
    ) -> DataFrame:
        """Join like `join_by_image`, but without a shuffle when both sides are bucketed."""
        if not self.is_bucketed:
            return join_by_image(boxes, others, on, min_iou, how)
        return _join(boxes, others.hint("merge"), on, min_iou, how, keys=[self.key])

    def _hashed_if_small(self, others: DataFrame) -> DataFrame:
        """Hint a shuffle hash join to avoid two sorts if each partition fits in memory.

        Partitions are evenly sized once crowded images are excluded.
        """
        fits_in_memory = (
            self.n_others is not None
            and self.n_others
            <= _MAX_HASH_JOIN_ROWS * shuffle_partitions(others.sparkSession)
        )
        return others.hint("shuffle_hash") if fits_in_memory else others


def _is_crowded(counts: DataFrame) -> Column:
    join_cost = f"(n_boxes + {_ROW_COST}D) * (n_others + {_ROW_COST}D)"
    return expr(f"{join_cost} > {(HOT_KEY_ROWS.of(counts) + _ROW_COST) ** 2}")


def join_by_image(
    boxes: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    min_iou: float = 0.0,
    how: str = "inner",
) -> DataFrame:
    """Join boxes with equal `on` columns and an `iou` above 0 and at least `min_iou`. Group sizes must be bounded.

    The result is partitioned by `on`, so grouping by a superset of these columns needs no shuffle.
    """
    return _join(spread_by(boxes, *on), others, on, min_iou, how)


def _join(
    boxes: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    min_iou: float,
    how: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join overlapping boxes and add their `iou`.

    Spark partitions by every equi-join key, so if `keys` is given, the other `on` columns use range predicates.
    """
    box, other = Box.of(), Box.of("other_")
    pair_iou = iou(box, other)
    right_names = {name: f"other_{name}" for name in on}
    conditions = [
        (
            col(name) == col(right_name)
            if name in (keys or on)
            else col(name).between(col(right_name), col(right_name))
        )
        for name, right_name in right_names.items()
    ]
    conditions += [
        may_intersect(box, other),
        pair_iou >= min_iou if min_iou > 0 else pair_iou > 0,
    ]
    pairs = boxes.join(others.withColumnsRenamed(right_names), conditions, how)
    return pairs.drop(*right_names.values()).withColumn("iou", pair_iou)


def join_on_grid(
    boxes: DataFrame, others: DataFrame, on: Sequence[str], min_iou: float = 0.0
) -> DataFrame:
    """Return the same pairs as `join_by_image`, using a spatial grid to handle groups of any size.

    Each row of `others` is assigned to one cell by size and centre, so it is never replicated and no duplicate
    pairs are produced. Each row of `boxes` probes the cells that could contain an overlapping box's centre.
    """
    # A high IoU threshold confines the other box's centre to the probing box, so smaller cells are more efficient.
    cell_size = "shiftleft(1, level - 1)" if min_iou >= 0.5 else "shiftleft(1, level)"

    def cell_index(coordinate: str) -> str:
        return f"if(level = {_LAST_LEVEL}, 0, floor(least(greatest({coordinate}, -1e15), 1e15) / {cell_size}))"

    indexed_others = others.where(Box.of("other_").is_proper).selectExpr(
        "*",
        f"{_grid_level('greatest(other_x2 - other_x1, other_y2 - other_y1)')} AS level",
        f"pmod({cell_index('(other_x1 + other_x2) / 2')}, {_CELLS_PER_AXIS}) AS cell_x",
        f"pmod({cell_index('(other_y1 + other_y2) / 2')}, {_CELLS_PER_AXIS}) AS cell_y",
    )

    # At an IoU of t, the side lengths of two boxes differ by a factor of at most 1/t, and each centre is within
    # (0.5 - t) times its own side length of the other box. A slightly smaller t allows for rounding errors.
    t = min_iou - 0.001
    longest_side = "greatest(bbox_x2 - bbox_x1, bbox_y2 - bbox_y1)"
    min_level, max_level = (
        (_grid_level(f"{longest_side} * {t}"), _grid_level(f"{longest_side} / {t}"))
        if t > 0
        else (_FIRST_LEVEL, _LAST_LEVEL)
    )
    search_margin = f"{max(0.5 - t, 0.0)}D * shiftleft(1, level)"

    probes = boxes.where(Box.of().is_proper).selectExpr(
        "*", f"explode(sequence({min_level}, {max_level})) AS level"
    )
    for axis in "xy":
        first_cell = cell_index(f"bbox_{axis}1 - {search_margin}")
        last_cell = cell_index(f"bbox_{axis}2 + {search_margin}")
        cells = f"sequence({first_cell}, least({last_cell}, {first_cell} + {_CELLS_PER_AXIS - 1}))"
        probes = probes.selectExpr("*", f"explode({cells}) AS cell_{axis}")
    probes = probes.withColumns(
        {
            name: expr(f"pmod({name}, {_CELLS_PER_AXIS})")
            for name in ("cell_x", "cell_y")
        }
    )

    cell_keys = ["level", "cell_x", "cell_y"]
    return _join(probes, indexed_others, [*on, *cell_keys], min_iou, "inner").drop(
        *cell_keys
    )


def _grid_level(side_length: str) -> str:
    return f"int(least(greatest(ceil(log2({side_length})), {_FIRST_LEVEL}), {_LAST_LEVEL}))"


def overlapping_pairs(
    boxes: DataFrame, others: DataFrame, on: Sequence[str], stats: JoinStats
) -> DataFrame:
    """Return all pairs with equal `on` columns and an `iou` above 0."""
    return stats.route(
        boxes,
        others,
        ordinary=lambda left, right: stats.join_ordinary(left, right, on),
        crowded=lambda left, right: join_on_grid(left, right, on),
    )


def best_overlaps(
    boxes: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    stats: JoinStats,
    **conditions: Column,
) -> DataFrame:
    """Add a column per named condition with each box's maximum IoU over the `others` that satisfy it, or 0.

    The corner columns are dropped from the result, so `boxes` must be unique on the remaining columns.
    """
    group_keys = [name for name in boxes.columns if name not in CORNERS]
    max_iou_exprs = [
        coalesce(F.max(when(condition, col("iou"))), lit(0.0)).alias(name)
        for name, condition in conditions.items()
    ]

    def aggregate_ordinary(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            stats.join_ordinary(left, right, on, how="left")
            .groupBy(*group_keys)
            .agg(*max_iou_exprs)
        )

    def aggregate_crowded(left: DataFrame, right: DataFrame) -> DataFrame:
        pairs = join_on_grid(left, right.distinct(), on)
        return union_all(pairs, left).groupBy(*group_keys).agg(*max_iou_exprs)

    return stats.route(boxes, others, aggregate_ordinary, aggregate_crowded)
