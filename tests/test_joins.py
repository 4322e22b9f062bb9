"""Tests that skew-aware joins and aggregations return the same results as plain joins."""

import pytest
from pyspark.sql.functions import spark_partition_id

from boxframe.frames import create_local_dataframe
from boxframe.operators.joins import sum_by_key, join_lookup, cross_join_distinct
from tests.support import physical_plan, collect_sorted_rows, settings

NO_AUTOMATIC_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def facts(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 7 WHEN id > 9 THEN id % 1000 END AS key"
    )


@pytest.fixture
def names(spark):
    return spark.range(600).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(facts, names, either_plan, how):
    assert collect_sorted_rows(
        join_lookup(facts, names, ["key"], how)
    ) == collect_sorted_rows(facts.join(names, "key", how))


def test_large_lookup_is_not_broadcast_and_hot_key_spans_partitions(
    spark, facts, names, low_limits
):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        joined = join_lookup(facts, names, ["key"])
        key_partitions = joined.select(
            "key", spark_partition_id().alias("task")
        ).collect()
        assert "Broadcast" not in physical_plan(joined)
    assert len({row.task for row in key_partitions if row.key == 7}) >= 4


def test_small_lookup_is_broadcast(spark, facts, names):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "BroadcastHashJoin" in physical_plan(join_lookup(facts, names, ["key"]))


def test_sum_by_key_keeps_null_keys_and_fills_missing_with_zero(spark):
    true_positives = create_local_dataframe(
        spark, [("a", 1), (None, 2), (None, 3)], "key STRING, tp BIGINT"
    )
    false_negatives = create_local_dataframe(
        spark, [(None, 4), ("b", 5)], "key STRING, fn BIGINT"
    )
    assert collect_sorted_rows(
        sum_by_key(["key"], true_positives, false_negatives)
    ) == [(None, 5, 4), ("a", 1, 0), ("b", 0, 5)]


def test_cross_join_distinct_repeats_rows_per_distinct_value(spark, either_plan):
    runs = create_local_dataframe(spark, [("x",), ("y",), ("x",)], "run STRING")
    assert collect_sorted_rows(cross_join_distinct(spark.range(2), runs, "run")) == [
        (0, "x"),
        (0, "y"),
        (1, "x"),
        (1, "y"),
    ]
    assert cross_join_distinct(spark.range(2), runs.limit(0), "run").isEmpty()
