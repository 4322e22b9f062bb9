"""Exploratory dataset queries: distributions, profiles and samples for review."""

from pyspark.sql import DataFrame, SparkSession

from boxframe.functions.paths import image_file
from boxframe.jobs.analysis import HEAT_MAPS, analyse_dataset
from boxframe.jobs.coco import profile_coco
from boxframe.operators import distributions, documents, profiles, sampling
from boxframe.operators.annotations import filter_split
from boxframe.operators.shapes import cluster_shapes
from boxframe.plans.road_dataset import (
    OCCLUDED_CARS_AT_NIGHT,
    read_coco_documents,
    dataset_settings,
)
from boxframe.schemas import CONDITIONS, CORNERS, OBJECT_ATTRIBUTES
from boxframe.session import new_work_folder
from boxframe.sources.tables import read_table


def _read_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "annotations")


def dataset_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exploratory report's distributions from the raw label exports."""
    report = analyse_dataset(
        spark, dataset_settings(data_dir), new_work_folder(spark, "analysis")
    )
    return report["distributions"].drop("display")


def profile_coco_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise images, boxes, classes and box areas per split of the COCO documents."""
    return profile_coco(
        read_coco_documents(spark, data_dir), new_work_folder(spark, "coco-profile")
    )["summary"]


def image_attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the images in each split by weather, time of day and scene."""
    return distributions.attribute_distributions(
        _read_annotations(spark, data_dir), CONDITIONS, distinct="image_id"
    )


def box_attribute_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each split's rows by traffic light colour, occlusion and truncation."""
    return distributions.attribute_distributions(
        _read_annotations(spark, data_dir), OBJECT_ATTRIBUTES
    ).drop("display")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the objects in each split."""
    return distributions.distribution(_read_annotations(spark, data_dir), ["category"])


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classes by sample count and report their percentage of all rows."""
    return distributions.rank_values(_read_annotations(spark, data_dir), "category")


def attribute_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence heatmap cells for class vs. conditions and weather vs. time of day."""
    return distributions.cooccurrence(_read_annotations(spark, data_dir), HEAT_MAPS)


def occlusion_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the joint distribution of occlusion and truncation per split and class."""
    distribution_df = distributions.distribution(
        _read_annotations(spark, data_dir),
        ["occluded", "truncated"],
        ["split", "category"],
    )
    return distribution_df.drop("display")


def conditions_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the objects in each split and class by weather and time of day."""
    distribution_df = distributions.distribution(
        _read_annotations(spark, data_dir),
        ["weather", "timeofday"],
        ["split", "category"],
    )
    return distribution_df.drop("display")


def split_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift in classes and conditions between train and val."""
    return distributions.shift_between_splits(
        _read_annotations(spark, data_dir), ["category", *CONDITIONS]
    )


def class_pairs_in_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for class pairs that appear in the same image."""
    return distributions.class_cooccurrence(_read_annotations(spark, data_dir))


def approx_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct image counts for each class, per split and overall."""
    return distributions.estimate_image_counts(_read_annotations(spark, data_dir))


def top_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent classes in the nested label documents."""
    return documents.most_frequent_classes(
        read_table(spark, data_dir, "label_docs"), 10
    )


def unlabelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten unlabelled images and the total unlabelled count."""
    return profiles.first_unlabelled_images(_read_annotations(spark, data_dir), 10)


def extreme_area_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annotations with the smallest and largest box area in each class."""
    return profiles.extreme_area_rows(_read_annotations(spark, data_dir))


def profile_boxes_per_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of boxes per image for each split."""
    return profiles.crowding_histogram(
        profiles.boxes_per_image(_read_annotations(spark, data_dir))
    )


def profile_box_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box area quantiles per split and class."""
    return profiles.area_profile(_read_annotations(spark, data_dir))


def approx_box_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of width, height, area and aspect ratio per class in a single pass."""
    return profiles.estimate_size_quantiles(_read_annotations(spark, data_dir))


def profile_center_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a heatmap of box centres for each class on a grid of 40-pixel cells."""
    return profiles.center_heatmap(_read_annotations(spark, data_dir))


def profile_box_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the overlap between boxes in the same label document, per split and class."""
    deduplicated_df = documents.deduplicate_documents(
        read_table(spark, data_dir, "label_docs")
    )
    return profiles.overlap_profile(documents.flatten_documents(deduplicated_df))


def box_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the train split's box shapes into nine clusters to help choose the detector's input size."""
    return cluster_shapes(filter_split(_read_annotations(spark, data_dir), "train"), 9)


def sample_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 annotations with their image paths."""
    boxes_df = _read_annotations(spark, data_dir).select(
        "annotation_id", image_file().alias("image_file"), "category", *CORNERS
    )
    return sampling.sample_rows(boxes_df, 20)


def sample_matching_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample eight annotations of occluded cars at night."""
    sampled_df = sampling.sample_matching_rows(
        _read_annotations(spark, data_dir), OCCLUDED_CARS_AT_NIGHT, 8
    )
    return sampled_df.select(
        "sample_no",
        "n_matching",
        "annotation_id",
        "image_id",
        *OCCLUDED_CARS_AT_NIGHT,
        *CORNERS
    )


def sample_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 images, each with an array of all its annotations."""
    return sampling.nest_sampled_images(
        sampling.draw_images(_read_annotations(spark, data_dir), 20)
    )


def sample_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `sample_images` sample as one row per annotation, which scales to any number of rows per image."""
    sampled_df = sampling.draw_images(_read_annotations(spark, data_dir), 20)
    return sampled_df.select(
        "sample_no", "image_id", "annotation_id", "category", *CORNERS
    )
