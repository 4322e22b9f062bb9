"""Exploratory data analysis comparing the train and val splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from boxframe.jobs.ingest import ingest_labels
from boxframe.operators.distributions import (
    attribute_distributions,
    cooccurrence,
    distribution,
    rank_values,
)
from boxframe.operators.profiles import first_unlabelled_images
from boxframe.schemas import (
    CONDITIONS,
    FLAT_COLUMNS,
    OBJECT_ATTRIBUTES,
    require_columns,
)
from boxframe.settings import DatasetSettings
from boxframe.sinks.tables import store_report

# Column pairs for the report's co-occurrence heatmaps.
HEAT_MAPS = (
    ("category", "weather"),
    ("category", "timeofday"),
    ("category", "scene"),
    ("category", "traffic_light_color"),
    ("weather", "timeofday"),
)


def analyse_dataset(
    spark: SparkSession, settings: DatasetSettings, output: str, force: bool = False
) -> dict[str, DataFrame]:
    """Ingest the labels if needed and write the report tables to `<output>/report`.

    In `distributions`, image-level conditions are counted by distinct image and all other attributes by row.
    """
    annotations = ingest_labels(spark, settings, output, force).accepted
    require_columns(annotations, FLAT_COLUMNS, "the stored annotations")
    by_image = attribute_distributions(annotations, CONDITIONS, distinct="image_id")
    by_row = attribute_distributions(annotations, ["category", *OBJECT_ATTRIBUTES])
    annotations_with_ids = annotations.withColumn(
        "annotation_id", struct("file_path", "doc_no")
    )
    tables = {
        "distributions": by_image.unionByName(by_row).withColumnRenamed(
            "attribute", "section"
        ),
        "category_summary": rank_values(annotations),
        "cooccurrence": cooccurrence(annotations, HEAT_MAPS),
        "occlusion": distribution(
            annotations, ["occluded", "truncated"], within=["split", "category"]
        ),
        "unlabelled_images": first_unlabelled_images(annotations_with_ids),
    }
    return store_report(spark, f"{output}/report", tables)
