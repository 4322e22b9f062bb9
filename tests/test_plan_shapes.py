"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from boxframe import frames
from boxframe.limits import HOT_KEY_ROWS
from boxframe.operators.annotations import filter_split
from boxframe.operators.joins import filter_by_values
from boxframe.plans.catalog import all_queries
from boxframe.sinks.tables import store
from boxframe.sources.folders import read_text_files
from boxframe.sources.tables import read_table
from tests.support import physical_plan, settings, write_files


@pytest.fixture
def plan_of(spark, data_root):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield lambda name: physical_plan(
            all_queries()[name](spark, str(data_root / "sf0.001"))
        )


@pytest.mark.parametrize(
    "name", ["match_input_order", "match_by_confidence", "pair_iou"]
)
def test_matching_shuffles_each_side_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 2
    assert "EqualTo(split,val)" in plan and "weather" not in plan
    assert not re.search("Python|Pandas|Arrow", plan)


def test_hot_key_images_are_joined_by_grid_cell(spark, plan_of):
    with settings(spark, {HOT_KEY_ROWS.setting: 30}):
        assert re.search(
            r"hashpartitioning\(image_id\S+ category\S+ level\S+ cell_x\S+ cell_y",
            plan_of("pair_iou"),
        )


@pytest.mark.parametrize(
    "name",
    ["attribute_cooccurrence", "category_metrics", "confidence_sweep", "compare_runs"],
)
def test_zero_filling_avoids_cross_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name, crowd_rows, n_scans, n_exchanges",
    [
        ("category_metrics", 1000, [2, 1], 7),
        ("category_metrics", 30, [3, 1], 16),
        ("compare_matchers", 1000, [1, 1], 3),
        ("compare_matchers", 30, [1, 1], 18),
    ],
)
def test_metric_queries_reuse_scans(
    spark, plan_of, name, crowd_rows, n_scans, n_exchanges
):
    with settings(spark, {HOT_KEY_ROWS.setting: crowd_rows}):
        plan = plan_of(name)
    assert [
        plan.count(f"/{table}.parquet") for table in ("annotations", "predictions")
    ] == n_scans
    assert plan.count("Exchange") <= n_exchanges


def test_shuffle_partition_count_scales_with_input(spark, data_root, monkeypatch):
    annotations_df = read_table(spark, str(data_root / "sf0.01"), "annotations")
    assert frames.spread_by(annotations_df, "image_id").rdd.getNumPartitions() == 8
    assert (
        frames.spread_by(
            frames.materialize(annotations_df.repartition(19)), "image_id"
        ).rdd.getNumPartitions()
        == 19
    )
    monkeypatch.setattr(
        frames,
        "_INPUT_BYTES_PER_PARTITION",
        (data_root / "sf0.01/annotations.parquet").stat().st_size // 30,
    )
    assert (
        frames.spread_by(
            filter_split(annotations_df, "val"), "image_id"
        ).rdd.getNumPartitions()
        == 30
    )


def test_small_path_list_is_pushed_down_as_in_filter(spark, data_root):
    paths_df = frames.create_local_dataframe(
        spark, [("a.jpg",), (None,), ("b.jpg",)], "name STRING"
    )
    images_df = filter_by_values(
        read_table(spark, str(data_root / "sf0.001"), "image_files"),
        "file_path",
        paths_df,
    )
    assert "In(file_path, [a.jpg,b.jpg])" in physical_plan(images_df)


def test_folder_contents_are_not_auto_broadcast(spark, tmp_path):
    files_df = read_text_files(spark, str(write_files(tmp_path, {"a.txt": "text"})))
    paths_df = spark.range(10**9).selectExpr("string(id) AS file_path")
    assert "Broadcast" not in physical_plan(paths_df.join(files_df, "file_path"))


def test_distribution_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("category_distribution")
    assert (
        "ReadSchema: struct<category:string,split:string>" in plan
        and "partial_count" in plan
    )


def test_nested_schema_is_pruned_to_referenced_fields(plan_of):
    assert (
        "ReadSchema: struct<doc_id:bigint,labels:array<struct<category:string>>>"
        in plan_of("top_classes")
    )


@pytest.mark.parametrize("name", ["locate_images", "file_coverage"])
def test_file_name_reconciliation_reads_no_file_contents(plan_of, name):
    assert not re.search("content|body", plan_of(name))


def test_split_filter_uses_partition_pruning(spark, data_root, tmp_path):
    stored_df = store(
        read_table(spark, str(data_root / "sf0.001"), "annotations"),
        str(tmp_path),
        ["split"],
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*= val", physical_plan(filter_split(stored_df, "val"))
    )
