"""Tests for ordered scans and exact quantiles on skewed data, checked against plain Python."""

import random
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from boxframe.frames import materialize, create_local_dataframe
from boxframe.limits import SLICE_ROWS
from boxframe.operators.quantiles import describe_exactly
from boxframe.operators.ranking import (
    SLICE_COLUMN,
    OrderedScan,
    assign_range_slices,
    top_rows_per_group,
)
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows, settings

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 6 + ["é", "", None]),
        _rng.choice([0.5, 0.5, -1.0, _rng.random()]),
        n,
        _rng.randrange(9),
    )
    for n in range(400)
] + [("single", 7.0, 400, 1)]


@pytest.fixture(scope="module")
def table(spark):
    return materialize(
        create_local_dataframe(
            spark, ROWS, "team STRING, score DOUBLE, id BIGINT, amount BIGINT"
        )
    )


def get_sorted_groups() -> list[list[tuple]]:
    sorted_rows = sorted(ROWS, key=lambda row: (repr(row[0]), *row[1:]))
    return [list(rows) for _, rows in groupby(sorted_rows, lambda row: row[0])]


def test_running_sums_and_suffix_maximum(table, either_plan):
    expected = []
    for rows in get_sorted_groups():
        amounts = [row[3] for row in rows]
        for n, (row, total) in enumerate(zip(rows, accumulate(amounts))):
            expected.append((*row, n + 1, total, max(amounts[n:])))
    scan = OrderedScan.of(table, ["team"], ["score", "id"])
    scan = scan.sum_so_far(position=lit(1), total=col("amount")).max_from_here(
        peak=col("amount")
    )
    assert_same_rows(scan.rows, expected)


def test_quantiles_match_numpy(table, either_plan):
    quantiles = {"lowest": 0, "q1": 0.25, "median": 0.5, "q95": 0.95, "highest": 1}
    expected = []
    for rows in get_sorted_groups():
        scores = np.array([row[1] for row in rows])
        if rows[0][0] is not None:
            summary = [
                scores.mean(),
                scores.min(),
                scores.max(),
                *np.quantile(scores, list(quantiles.values())),
            ]
            expected.append((rows[0][0], len(rows), *map(float, summary)))
    assert_same_rows(describe_exactly(table, ["team"], "score", quantiles), expected)


def test_skewed_group_with_tied_scores_is_split_into_balanced_slices(spark):
    skewed_df = spark.range(64_000).selectExpr(
        "if(id % 3 = 0, 'other', 'hot') AS team", "0.5D AS score", "id"
    )
    with settings(spark, {SLICE_ROWS.setting: 2_000}):
        sliced_df, n_slices = assign_range_slices(skewed_df, skewed_df.columns)
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy(SLICE_COLUMN).count().collect()
    ]
    assert len(slice_sizes) == n_slices == 32
    assert max(slice_sizes) < 3 * 2_000


def test_join_on_slice_column_does_not_inline_binary_search(spark, low_limits):
    sliced_df, n_slices = assign_range_slices(spark.range(10_000), ["id"])
    joined_df = sliced_df.join(
        create_local_dataframe(spark, [(1,)], f"{SLICE_COLUMN} INT"), SLICE_COLUMN
    )
    assert n_slices == 128
    assert physical_plan(joined_df).count(">=") == 7


@pytest.mark.parametrize(
    "threshold", [1000, 2], ids=["thinned by Spark", "thinned in lanes"]
)
def test_top_rows_per_group(spark, table, threshold):
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": threshold}):
        actual = collect_sorted_rows(
            top_rows_per_group(table, 3, ["team"], ["score", "id"]), "id", "position"
        )
    assert actual == sorted(
        (row[2], n + 1)
        for rows in get_sorted_groups()
        for n, row in enumerate(rows[:3])
    )
