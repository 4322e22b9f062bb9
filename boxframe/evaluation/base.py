"""Shared inputs for all metrics: predictions, ground-truth validation rows, and an IoU threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from boxframe.frames import inline_or_materialize
from boxframe.operators.annotations import filter_split, labelled_boxes
from boxframe.operators.joins import cross_join_distinct
from boxframe.operators.matching import (
    DEFAULT_IOU,
    PREDICTION_COLUMNS,
    TRUTH_COLUMNS,
    match_by_confidence,
    match_in_input_order,
)
from boxframe.operators.overlap import JoinStats
from boxframe.schemas import require_columns


@dataclass(frozen=True)
class Evaluation:
    """Predictions from any number of runs, evaluated against one set of annotations."""

    predictions: DataFrame
    rows: DataFrame
    """The annotation rows to evaluate against, including unlabelled images."""
    iou_threshold: float = DEFAULT_IOU
    only_run: str | None = None
    """The run name for a single-run evaluation, so that the run is reported even if it has no predictions."""
    known_census: JoinStats | None = None
    """Precomputed join statistics, if already known from the tables' storage layout."""

    def __post_init__(self) -> None:
        require_columns(self.predictions, PREDICTION_COLUMNS, "predictions")
        require_columns(self.rows, TRUTH_COLUMNS, "annotations")

    @classmethod
    def on_val(
        cls,
        predictions: DataFrame,
        annotations: DataFrame,
        iou_threshold: float = DEFAULT_IOU,
    ) -> Evaluation:
        return cls(predictions, filter_split(annotations, "val"), iou_threshold)

    @cached_property
    def truth(self) -> DataFrame:
        """The ground-truth boxes that a prediction can match: rows with a category and all four corner coordinates."""
        return labelled_boxes(self.rows)

    @cached_property
    def census(self) -> JoinStats:
        return self.known_census or JoinStats.of(self.predictions, self.truth)

    def matches(
        self,
        keep: Sequence[str] = (),
        keep_truth: Sequence[str] = (),
        by_class: bool = True,
    ) -> DataFrame:
        """Return every prediction with its match result, matching greedily by descending confidence."""
        return match_by_confidence(
            self.predictions,
            self.truth,
            self.iou_threshold,
            by_class,
            keep,
            keep_truth,
            self.census,
        )

    def matches_in_input_order(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return every prediction with its match result, matching in input order with no fallback to another box."""
        return match_in_input_order(
            self.predictions, self.truth, self.iou_threshold, keep, self.census
        )

    def count_truth(self, *group_cols: Column | str) -> DataFrame:
        """Count the ground-truth boxes in each group as `n_truth`."""
        return self.truth.groupBy(*group_cols).agg(count("*").alias("n_truth"))

    @cached_property
    def support(self) -> DataFrame:
        """`n_truth` per category, inlined or materialized for use as a lookup table."""
        return inline_or_materialize(self.count_truth("category"))

    @cached_property
    def runs(self) -> list[str]:
        """The names of the runs."""
        return (
            list_run_names(self.predictions)
            if self.census.runs is None
            else self.census.runs
        )

    def per_run(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per `run_name`."""
        runs = self.census.runs if self.only_run is None else [self.only_run]
        if runs is None:
            return cross_join_distinct(df, self.predictions, "run_name")
        return df.withColumn("run_name", explode(lit(runs).cast("array<string>")))


def list_run_names(predictions: DataFrame) -> list[str]:
    """Return the sorted distinct run names, for results that are stored in one folder per run."""
    return sorted(
        name for (name,) in predictions.select("run_name").distinct().collect()
    )


def count_outcomes(matches: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count true positives (`tp`) and false positives (`fp`) for each group of match results."""
    return matches.groupBy(*group_cols).agg(
        expr("count_if(tp) AS tp"), expr("count_if(NOT tp) AS fp")
    )
