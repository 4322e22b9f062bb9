"""Seeded sampling and shuffling keep rows intact, are uniform, and do not depend on input partitioning."""

import numpy as np
import pytest

from boxframe.operators.batching import assign_batches
from boxframe.operators.sampling import draw_images, sample_matching_rows, sample_rows
from boxframe.plans import exploration, training_data
from boxframe.schemas import CORNERS
from boxframe.sources.tables import read_table
from tests.odd_dataset import generate_edge_case_tables
from tests.support import collect_sorted_rows
from tests.tiny_dataset import make_annotation, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    night_cars = [
        make_annotation(
            50_000 + n, (0, 0, 9, 9), f"{n}.jpg", text="night", flags=(True, None)
        )
        for n in range(30)
    ]
    rows = generate_edge_case_tables(seed=2)["annotations"] + night_cars
    return str(
        write_tables(spark, tmp_path_factory.mktemp("sampling"), {"annotations": rows})
    )


@pytest.fixture(scope="module")
def annotations(spark, data_dir):
    return read_table(spark, data_dir, "annotations")


def test_sampled_boxes_are_subset_of_source_rows(spark, data_dir, annotations):
    sampled_rows = collect_sorted_rows(exploration.sample_boxes(spark, data_dir))
    source_df = annotations.selectExpr(
        "annotation_id", "concat(image_path, '/', image_id)", "category", *CORNERS
    )
    assert [row[0] for row in sampled_rows] == list(range(1, 21))
    assert (
        len({row[1:] for row in sampled_rows} & set(collect_sorted_rows(source_df)))
        == 20
    )


def test_sample_depends_on_seed_but_not_partitioning(annotations):
    sampled_rows = collect_sorted_rows(sample_rows(annotations, 20))
    assert sampled_rows == collect_sorted_rows(
        sample_rows(annotations.repartition(7), 20)
    )
    assert sampled_rows != collect_sorted_rows(sample_rows(annotations, 20, seed=1))


def test_sample_larger_than_input_returns_all_rows(annotations):
    assert sample_rows(annotations.limit(3), 20).count() == 3


def test_matching_rows_meet_every_condition(spark, data_dir, annotations):
    matching_ids = collect_sorted_rows(
        annotations.where("category = 'car' AND timeofday = 'night' AND occluded"),
        "annotation_id",
    )
    sampled_df = exploration.sample_matching_boxes(spark, data_dir)
    assert (
        len(set(collect_sorted_rows(sampled_df, "annotation_id")) & set(matching_ids))
        == 8
    )
    assert collect_sorted_rows(sampled_df, "sample_no", "n_matching") == [
        (n, len(matching_ids)) for n in range(1, 9)
    ]


def test_raises_when_too_few_rows_match(annotations):
    with pytest.raises(ValueError, match="only 0 match"):
        sample_matching_rows(annotations, {"category": None})


def test_sampled_images_include_all_their_annotations(spark, data_dir, annotations):
    rows = (
        annotations.sort("annotation_id")
        .select("image_id", "annotation_id", "category", *CORNERS)
        .collect()
    )
    sampled_images = exploration.sample_images(spark, data_dir).collect()
    assert sorted(image.sample_no for image in sampled_images) == list(range(1, 21))
    for image in sampled_images:
        assert image.boxes == [
            row[1:] for row in rows if row.image_id == image.image_id
        ]
        assert image.n_rows == len(image.boxes)
    flattened_rows = (
        exploration.sample_image_rows(spark, data_dir)
        .sort("sample_no", "annotation_id")
        .collect()
    )
    assert flattened_rows == [
        (*image[:2], *box) for image in sorted(sampled_images) for box in image.boxes
    ]


def test_image_sampling_is_not_biased_by_row_count(spark):
    df = spark.range(1000).selectExpr(
        "id AS image_id", "explode(sequence(1, if(id < 500, 30, 1)))"
    )
    sampled_ids = [
        image_id
        for (image_id,) in draw_images(df, 200).select("image_id").distinct().collect()
    ]
    assert (
        len(sampled_ids) == 200
        and 75 <= sum(image_id < 500 for image_id in sampled_ids) <= 125
    )


def test_shuffled_batches_are_a_global_permutation_of_each_split(
    spark, data_dir, annotations, either_plan
):
    batches_df = training_data.shuffled_batches(spark, data_dir)
    assert collect_sorted_rows(batches_df) == collect_sorted_rows(
        assign_batches(annotations.select("annotation_id", "split").repartition(5))
    )
    for _, split_pdf in (
        batches_df.toPandas().sort_values("annotation_id").groupby("split")
    ):
        positions = 16 * split_pdf.batch_no + split_pdf.slot
        n_rows = len(split_pdf)
        assert sorted(positions) == list(range(n_rows)) and split_pdf.slot.max() == 15
        assert abs(np.corrcoef(positions, range(n_rows))[0, 1]) < 5 / n_rows**0.5
