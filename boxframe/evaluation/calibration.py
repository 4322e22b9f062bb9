"""Isotonic calibration: a non-decreasing step function per run from confidence to true positive probability."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)

from boxframe.frames import materialize
from boxframe.operators.joins import join_lookup
from boxframe.operators.ranking import SLICE_COLUMN, assign_range_slices

_SLICES_PER_MERGE = 64
_LOOKUP_BINS = 256


def count_outcomes_by_confidence(matches: DataFrame) -> DataFrame:
    """Count predictions (`n`) and true positives (`tp`) per run and distinct confidence."""
    return matches.groupBy("run_name", "pred_conf").agg(
        count("*").alias("n"), count_if("tp").alias("tp")
    )


def fit_calibration(outcomes: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression. Each returned step starts at `from_conf` with probability `calibrated`.

    Adjacent violators can be pooled in any order with the same result, so slices of the confidence range
    are pooled in parallel and the few remaining steps are merged in a tree reduction.
    `outcomes` is scanned several times.
    """
    steps, n_slices = assign_range_slices(
        outcomes.select("run_name", "pred_conf", "n", "tp"), ["run_name", "pred_conf"]
    )
    schema = steps.schema
    steps = steps.groupBy("run_name", SLICE_COLUMN).applyInPandas(
        _pool_adjacent_violators, schema
    )
    while n_slices > 1:
        n_slices = -(-n_slices // _SLICES_PER_MERGE)
        merged = steps.withColumn(
            SLICE_COLUMN, expr(f"int({SLICE_COLUMN} div {_SLICES_PER_MERGE})")
        )
        steps = merged.groupBy("run_name", SLICE_COLUMN).applyInPandas(
            _pool_adjacent_violators, schema
        )
    return steps.selectExpr(
        "run_name", "pred_conf AS from_conf", "tp / n AS calibrated"
    )


def apply_calibration(predictions: DataFrame, steps: DataFrame) -> DataFrame:
    """Add a `calibrated` column, looked up by run and `pred_conf`; null for runs with no fitted calibration."""
    window = Window.partitionBy("run_name").orderBy("from_conf")
    ranges = steps.select(
        "run_name",
        "calibrated",
        when(row_number().over(window) > 1, col("from_conf"))
        .otherwise(float("-inf"))
        .alias("low"),
        lead("from_conf", 1, float("inf")).over(window).alias("high"),
    )
    ranges = materialize(
        ranges.withColumn(
            "bin", explode(sequence(_confidence_bin("low"), _confidence_bin("high")))
        )
    )
    candidates = join_lookup(
        predictions.withColumn("bin", _confidence_bin("pred_conf")),
        ranges,
        ["run_name", "bin"],
    )
    in_range = candidates.where(
        "low IS NULL OR (pred_conf >= low AND pred_conf < high)"
    )
    return in_range.select(*predictions.columns, "calibrated")


def _confidence_bin(confidence_column: str) -> Column:
    return expr(f"floor(least(greatest({confidence_column}, 0), 1) * {_LOOKUP_BINS})")


def _pool_adjacent_violators(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("pred_conf")
    blocks: list[tuple[int, int, int]] = []
    for start, (n, tp) in enumerate(zip(steps["n"].tolist(), steps["tp"].tolist())):
        while blocks and blocks[-1][2] * n >= tp * blocks[-1][1]:
            start, prev_n, prev_tp = blocks.pop()
            n, tp = n + prev_n, tp + prev_tp
        blocks.append((start, n, tp))
    starts, sizes, tp_counts = map(list, zip(*blocks))
    return steps.iloc[starts].assign(n=sizes, tp=tp_counts)
