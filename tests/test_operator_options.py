"""Tests for operator options and error paths not covered by the built-in queries."""

import pytest

from boxframe.evaluation.base import Evaluation
from boxframe.evaluation.scores import input_order_scores
from boxframe.operators.annotations import filter_split
from boxframe.operators.distributions import (
    attribute_distributions,
    cooccurrence,
    cooccurrence_matrix,
    distribution,
)
from tests.support import collect_sorted_rows
from tests.tiny_dataset import make_annotation, prediction, table

SQUARE_BOX = (0, 0, 10, 10)


@pytest.fixture(scope="module")
def annotations(spark):
    rows = [
        ("a.jpg", "car", "clear"),
        ("a.jpg", "car", None),
        ("b.jpg", "bus", "rainy"),
        ("c.jpg", None, "clear"),
    ]
    return table(
        spark,
        "annotations",
        [
            make_annotation(n, SQUARE_BOX, image_id, category, text=text)
            for n, (image_id, category, text) in enumerate(rows)
        ],
    )


def test_error_lists_all_missing_columns(annotations):
    for operation in (
        lambda: distribution(annotations, ["colour", "age"]),
        lambda: attribute_distributions(annotations, ["colour", "age"]),
        lambda: cooccurrence(annotations, [("category", "colour"), ("age", "scene")]),
    ):
        with pytest.raises(ValueError, match="age, colour"):
            operation()


def test_filter_split_rejects_unknown_split(annotations):
    with pytest.raises(ValueError, match="'test'"):
        filter_split(annotations, "test")


def test_distribution_keeps_nulls_when_enabled(annotations):
    weather_distribution = distribution(annotations, ["weather"], keep_nulls=True)
    assert collect_sorted_rows(weather_distribution, "weather", "n", "percentage") == [
        (None, 1, 25),
        ("clear", 2, 50),
        ("rainy", 1, 25),
    ]


def test_cooccurrence_matrix_normalises_by_total_class_count(annotations):
    matrix = cooccurrence_matrix(annotations, "category", "weather", "row_percentage")
    assert matrix.columns == ["category", "clear", "rainy"]
    assert collect_sorted_rows(matrix) == [("bus", 0, 100), ("car", 50, 0)]


@pytest.mark.parametrize(
    "count_skipped, of_skipped_image", [(False, (0, 1)), (True, (1, 0))]
)
def test_images_without_predictions_count_as_false_negatives_only_when_enabled(
    spark, annotations, count_skipped, of_skipped_image
):
    evaluation = Evaluation(
        table(spark, "predictions", [prediction(1, SQUARE_BOX)]), annotations
    )
    scores = input_order_scores(evaluation, count_skipped_images=count_skipped)
    assert collect_sorted_rows(scores, "category", "tp", "fn", "n_skipped") == [
        (None, 0, *of_skipped_image),
        ("bus", 0, *of_skipped_image),
        ("car", 1, 1, 0),
    ]
