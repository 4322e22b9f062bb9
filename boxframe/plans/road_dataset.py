"""Paths, settings and readers for the road dataset used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxframe.detector.networks import Detector, load_detector
from boxframe.evaluation.base import Evaluation
from boxframe.schemas import SPLITS
from boxframe.settings import DatasetSettings
from boxframe.sources.folders import read_text_files
from boxframe.sources.json_objects import split_large_objects
from boxframe.sources.tables import read_table, table_path
from boxframe.storage import Folder, qualify_path

PICTURE_ROOT = "data/roadset/images"
IMAGE_FOLDERS = {split: f"{PICTURE_ROOT}/key_images/{split}" for split in SPLITS}
OCCLUDED_CARS_AT_NIGHT = {"category": "car", "timeofday": "night", "occluded": True}

# Spark config key that selects the detector: a model name in the `detectors` table, or a model file path.
DETECTOR_SETTING = "spark.boxframe.detector"
DEFAULT_DETECTOR = "road_small"


def dataset_settings(data_dir: str) -> DatasetSettings:
    """Return dataset settings that read the raw label exports of both splits from the `label_json` table."""
    exports_path = table_path(data_dir, "label_json")
    return DatasetSettings(
        exports_path, exports_path, IMAGE_FOLDERS["train"], IMAGE_FOLDERS["val"]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of packed text files for parsing."""
    return read_text_files(spark, table_path(data_dir, name))


def read_coco_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `coco_files` table, splitting large documents so they can be parsed in parallel."""
    return split_large_objects(read_table(spark, data_dir, "coco_files"))


def build_evaluation(spark: SparkSession, data_dir: str) -> Evaluation:
    """Build an evaluation of all runs in `predictions` against the val annotations at an IoU threshold of 0.5."""
    return Evaluation.on_val(
        *read_tables(spark, data_dir, "predictions", "annotations")
    )


def get_configured_detector(spark: SparkSession, data_dir: str) -> Detector:
    """Load the detector selected by `DETECTOR_SETTING`."""
    name_or_path = spark.conf.get(DETECTOR_SETTING, DEFAULT_DETECTOR)
    if "/" in name_or_path:
        return load_detector(Folder(qualify_path(spark, name_or_path)).read())
    model = (
        read_table(spark, data_dir, "detectors")
        .where(col("model_name") == name_or_path)
        .first()
    )
    if model is None:
        raise ValueError(f"The table of detectors has no model {name_or_path!r}")
    return load_detector(model.content)
