"""Tests for rendering annotated images with the bounding boxes from their label files."""

import numpy as np
from boxframe.plans.pictures import render_label_files
from boxframe.plans.training_data_sql import AUDIT_LABEL_FILES
from tests.support import collect_sorted_rows, run_sql
from tests.tiny_dataset import class_names, table


def test_render_report_line_counts_match_audit(spark, data_root):
    select_clause = (
        "SELECT image_id, count_if(status = 'ok'), count_if(status = 'bad_line')"
    )
    _, audit_counts = run_sql(
        f"{select_clause} FROM ({AUDIT_LABEL_FILES}) GROUP BY ALL",
        data_root / "sf0.001",
    )
    report = render_label_files(spark, str(data_root / "sf0.001"))
    rendered_counts = collect_sorted_rows(
        report.where("status = 'ok'"), "image_id", "n_boxes", "n_bad"
    )
    assert (
        report.count() == len(audit_counts)
        and len(rendered_counts) > 10
        and set(rendered_counts) <= set(audit_counts)
    )
