"""Tests for matching predictions to ground truth on tables bucketed by image."""

import pytest

from boxframe.evaluation.base import Evaluation
from boxframe.evaluation.bucketed import EvaluationTables
from boxframe.evaluation.scores import input_order_scores
from boxframe.limits import HOT_KEY_ROWS
from boxframe.plans.road_dataset import read_tables
from tests.support import (
    read_files_recursively,
    physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
)
from tests.tiny_dataset import make_annotation, prediction, table

BOX = (0, 0, 10, 10)


def test_bucketed_matching_avoids_shuffle_and_returns_same_rows(
    spark, odd_rows, tmp_path
):
    predictions, annotations = read_tables(
        spark, str(odd_rows), "predictions", "annotations"
    )
    EvaluationTables(spark, f"{tmp_path}/it's here").replace_truth(
        annotations
    ).replace_runs(predictions)
    bucketed = EvaluationTables(
        spark.newSession(), f"{tmp_path}/it's here"
    ).evaluation()
    unbucketed = Evaluation.on_val(predictions, annotations)
    for match in (Evaluation.matches, Evaluation.matches_in_input_order):
        plan = physical_plan(match(bucketed))
        assert (
            "Exchange" not in plan
            and "SortMergeJoin" in plan
            and plan.count("Bucketed: true") == 2
        )
        assert collect_sorted_rows(match(bucketed)) == collect_sorted_rows(
            match(unbucketed)
        )
    assert collect_sorted_rows(input_order_scores(bucketed)) == collect_sorted_rows(
        input_order_scores(unbucketed)
    )


def test_replacing_run_preserves_ground_truth_and_other_runs(spark, tmp_path):
    tables = EvaluationTables(spark, str(tmp_path))
    predictions = table(
        spark,
        "predictions",
        [prediction(1, BOX, run="old"), prediction(2, BOX, run="tuned")],
    )
    with pytest.raises(ValueError, match="truth first"):
        tables.replace_runs(predictions)
    ground_truth = table(spark, "annotations", [make_annotation(1, BOX)])
    tables.replace_truth(ground_truth, n_buckets=3).replace_runs(predictions)
    original_files = {
        path: content
        for path, content in read_files_recursively(tmp_path).items()
        if path.endswith(".parquet")
    }

    tables.replace_runs(
        table(spark, "predictions", [prediction(3, (50, 50, 60, 60), run="tuned")])
    )
    matches = tables.evaluation().matches()
    assert collect_sorted_rows(matches, "run_name", "pred_id", "tp") == [
        ("old", 1, True),
        ("tuned", 3, False),
    ]
    assert (
        "Exchange" not in physical_plan(matches)
        and original_files.items() <= read_files_recursively(tmp_path).items()
    )
    with pytest.raises(ValueError, match="3 buckets"):
        tables.replace_truth(ground_truth, n_buckets=4)


def test_run_and_image_filters_prune_files(spark, tmp_path):
    image_names = [f"{n}.jpg" for n in range(200)]
    ground_truth = table(
        spark,
        "annotations",
        [make_annotation(n, BOX, name) for n, name in enumerate(image_names)],
    )
    tables = EvaluationTables(spark, str(tmp_path)).replace_truth(
        ground_truth, n_buckets=8
    )
    for first_id, run in ((0, "old"), (1000, "tuned")):
        rows = [
            prediction(n, BOX, image=name, run=run)
            for n, name in enumerate(image_names, first_id)
        ]
        tables.replace_runs(table(spark, "predictions", rows))

    run_evaluation = tables.evaluation(runs=["tuned"])
    assert run_evaluation.runs == ["tuned"] and count_scanned_rows(
        run_evaluation.matches()
    ) == 2 * len(image_names)
    assert collect_sorted_rows(
        input_order_scores(run_evaluation), "run_name", "tp", "fn"
    ) == [("tuned", len(image_names), 0)]
    image_matches = tables.evaluation(images=["7.jpg"]).matches()
    assert physical_plan(image_matches).count("SelectedBucketsCount: 1 out of 8") == 2
    assert "Exchange" not in physical_plan(image_matches) and count_scanned_rows(
        image_matches
    ) < len(image_names)
    assert collect_sorted_rows(image_matches, "pred_id", "annotation_id") == [
        (7, 7),
        (1007, 7),
    ]
    assert (
        tables.evaluation(images=[]).matches().isEmpty()
        and tables.evaluation(runs=[]).matches().isEmpty()
    )
    with pytest.raises(ValueError, match="not stored: new"):
        tables.evaluation(runs=["old", "new"])


def test_hot_key_rows_are_written_by_multiple_tasks(spark, tmp_path):
    with settings(spark, {HOT_KEY_ROWS.setting: 20}):
        ground_truth = table(
            spark,
            "annotations",
            [make_annotation(n, BOX, "capture.jpg") for n in range(200)],
        )
        EvaluationTables(spark, str(tmp_path)).replace_truth(ground_truth, n_buckets=4)
    assert len(list(tmp_path.glob("truth/*/rows/*.parquet"))) == 4
