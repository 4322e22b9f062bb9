"""Tests for images rendered for review."""

import random
import re
from pathlib import Path

import numpy as np
import pytest
from boxframe.plans import pictures as queries
from boxframe.plans.road_dataset import IMAGE_FOLDERS
from boxframe.plans.training_data_sql import AUDIT_LABEL_FILES
from tests.support import run_sql
from tests.tiny_dataset import NOON, class_names, make_grey_jpeg, table

VAL_IMAGE_FOLDER = IMAGE_FOLDERS["val"]
# Deliberately truncated for the test.
TRUNCATED_JPEG = make_grey_jpeg(9, 9)[:-2]


def make_val_file_rows(contents: dict[str, bytes]) -> list[tuple]:
    return [
        (f"{VAL_IMAGE_FOLDER}/{name}", NOON, content)
        for name, content in contents.items()
    ]


def test_label_samples_render_one_box_per_valid_label_line(spark, odd_rows):
    valid_line_counts = dict(
        run_sql(
            f"SELECT image_id, count(x1) FROM ({AUDIT_LABEL_FILES}) GROUP BY ALL",
            odd_rows,
        )[1]
    )
    report = queries.render_label_samples(spark, str(odd_rows)).collect()
    assert len(report) == 10 and any(image.n_boxes for image in report)
    assert all(image.n_boxes == valid_line_counts[image.image_id] for image in report)


@pytest.mark.parametrize(
    "query, n_rows",
    [(queries.render_review_samples, 48), (queries.render_contact_sheets, 18)],
)
def test_sample_queries_render_most_entries_successfully(
    spark, data_root, query, n_rows
):
    statuses = [row.status for row in query(spark, str(data_root / "sf0.01")).collect()]
    assert len(statuses) == n_rows and statuses.count("ok") > n_rows / 2
