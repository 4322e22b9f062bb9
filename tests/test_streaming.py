"""Tests for streaming jobs across restarts, with late, duplicate and replayed input."""

import re
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from boxframe.limits import TRUTH_PARTITION_ROWS
from boxframe.sinks.tables import StoredTable
from boxframe.streaming import files, labels
from boxframe.streaming.feeds import replay_table, watch_files, watch_folder
from tests.support import (
    physical_plan,
    collect_sorted_rows,
    count_scanned_rows,
    settings,
    write_files,
)
from tests.tiny_dataset import (
    NOON,
    SCHEMAS,
    make_annotation,
    class_names,
    document,
    make_solid_png,
    table,
)

FIRST_BATCH = [document(1, "a", ["car", "car"], hours=20), document(2, "b", None)]
SECOND_BATCH = [
    FIRST_BATCH[0],
    document(3, "a", ["bus"], hours=-500),
    document(4, "b", []),
]


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Run a job on two micro-batches, simulating a crash between the first write and its checkpoint commit."""

    def run(table_name, batches, job) -> str:
        input_dir = tmp_path / "inbox"
        output_dir = tmp_path / "out"
        input_dir.mkdir()
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                table(spark, table_name, rows).toArrow(),
                input_dir / f"{batch_id}.parquet",
            )
            for commit_file in output_dir.glob("progress/commits/*0*"):
                commit_file.unlink()
            query = job(
                watch_folder(spark, str(input_dir), SCHEMAS[table_name]),
                str(output_dir),
            )
            assert [progress.batchId for progress in query.recentProgress] == list(
                range(batch_id + 1)
            )
        return str(output_dir)

    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    ):
        yield run


def test_each_document_is_flattened_exactly_once(spark, run_with_stops):
    output_dir = run_with_stops(
        "label_docs", [FIRST_BATCH, SECOND_BATCH], labels.keep_flat_labels
    )
    flat_df = labels.read_flat_labels(spark, output_dir)
    expected = [(1, 0, "car"), (1, 1, "car"), (2, None, None), (3, 0, "bus")]
    assert collect_sorted_rows(flat_df, "doc_id", "object_no", "category") == expected


@pytest.mark.parametrize("options, n_parts", [({}, 2), ({"compact_every": 1}, 1)])
def test_older_version_never_overwrites_newer_version(
    spark, run_with_stops, options, n_parts
):
    output_dir = run_with_stops(
        "label_docs",
        [FIRST_BATCH, SECOND_BATCH],
        partial(labels.keep_current_documents, **options),
    )
    assert len(StoredTable(spark, f"{output_dir}/table").locations()) == n_parts
    expected = collect_sorted_rows(
        table(spark, "label_docs", [FIRST_BATCH[0], SECOND_BATCH[2]])
    )
    assert (
        collect_sorted_rows(labels.read_current_documents(spark, output_dir))
        == expected
    )
    assert (
        collect_sorted_rows(StoredTable(spark, f"{output_dir}/table").read())
        == expected
    )


def test_late_documents_are_counted_once_by_utc_event_date(spark, run_with_stops):
    output_dir = run_with_stops(
        "label_docs", [FIRST_BATCH, SECOND_BATCH], labels.keep_daily_counts
    )
    assert collect_sorted_rows(labels.read_daily_counts(spark, output_dir)) == [
        (date(2024, 2, 9), "train", "bus", 1, 1),
        (date(2024, 3, 2), "train", "car", 2, 1),
    ]


def test_each_prediction_file_is_scored_exactly_once(spark, run_with_stops):
    ground_truth_df = table(
        spark,
        "annotations",
        [
            make_annotation(1, (0, 0, 128, 72)),
            make_annotation(2, (0, 0, 9, 9), "b.jpg"),
        ],
    )
    matching_line = "1 .05 .05 .1 .1 .9\n"
    batches = [
        [("a.txt", NOON, 2 * matching_line + "\n")],
        [("b.txt", NOON, ""), ("c.bak", NOON, matching_line)],
    ]

    def start_scoring(stream_df, output_dir):
        return files.start_prediction_scoring(
            stream_df, ground_truth_df, class_names(spark), output_dir, compact_every=1
        )

    output_dir = run_with_stops("prediction_files", batches, start_scoring)
    file_scores = collect_sorted_rows(files.read_file_scores(spark, output_dir))
    assert file_scores == [
        ("a.txt", "a.jpg", 1, 1, 0, 1),
        ("b.txt", "b.jpg", 0, 0, 1, 0),
    ]
    assert collect_sorted_rows(files.read_class_totals(spark, output_dir)) == [
        ("car", 1, 1, 1)
    ]
    assert len(StoredTable(spark, f"{output_dir}/files").locations()) == 1


def test_ground_truth_lookup_prunes_partitions(spark, tmp_path, low_limits):
    ground_truth_df = table(
        spark,
        "annotations",
        [make_annotation(i, (0, 0, 9, 9), f"{i // 2}.jpg") for i in range(60)],
    )
    stream_df = watch_folder(spark, str(tmp_path), SCHEMAS["prediction_files"])
    files.start_prediction_scoring(
        stream_df, ground_truth_df, class_names(spark), f"{tmp_path}/_out"
    )
    stored_table = StoredTable(spark, f"{tmp_path}/_out/truth")
    matched_df = files.read_truth_for_images(
        stored_table, ground_truth_df.where("annotation_id = 14")
    )
    assert (
        collect_sorted_rows(matched_df, "annotation_id") == [(14,), (15,)]
        and stored_table.read().select("part").distinct().count() > 5
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*part#\d+L = \d+", physical_plan(matched_df)
    )


def test_ground_truth_lookup_across_all_partitions_prunes_row_groups(spark, tmp_path):
    template_df = table(spark, "annotations", [make_annotation(0, (0, 0, 9, 9))]).drop(
        "annotation_id", "image_id", "bbox_x2"
    )
    exploded_df = template_df.selectExpr(
        "*", "explode(sequence(0L, 599999L)) AS annotation_id"
    )
    ground_truth_df = exploded_df.selectExpr(
        "*",
        "md5(string(annotation_id div 10)) AS image_id",
        "sqrt(annotation_id) AS bbox_x2",
    )
    with settings(spark, {TRUTH_PARTITION_ROWS.setting: 400_000}):
        stored_table = files.store_truth(ground_truth_df, str(tmp_path))
    matched_df = files.read_truth_for_images(
        stored_table, ground_truth_df.where("annotation_id % 75000 = 0")
    )
    assert (
        stored_table.read()
        .join(matched_df, "annotation_id", "left_semi")
        .select("part")
        .distinct()
        .count()
        == 2
    )
    assert matched_df.count() == 80 and count_scanned_rows(matched_df) < 60_000


def test_every_upload_is_catalogued_once_even_if_unreadable(spark, run_with_stops):
    batches = [[("x/a.jpg", NOON, make_solid_png(3, 2))], [("b.jpg", NOON, b"")]]
    output_dir = run_with_stops("image_files", batches, files.keep_picture_catalog)
    catalog_df = files.read_picture_catalog(spark, output_dir)
    assert collect_sorted_rows(catalog_df, "image_id", "image_format", "width") == [
        ("a.jpg", "png", 3),
        ("b.jpg", None, None),
    ]


def test_streams_raw_files_from_directory(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in box", {"x/a+b 100%.jpg": make_solid_png(3, 2)}
    )
    files.keep_picture_catalog(watch_files(spark, str(input_dir)), f"{tmp_path}/out")
    catalog_df = files.read_picture_catalog(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(catalog_df, "file_path", "width") == [
        ("x/a+b 100%.jpg", 3)
    ]


def test_archived_table_is_fully_replayed_in_multiple_batches(
    spark, odd_rows, tmp_path
):
    table_path = f"{odd_rows}/image_files.parquet"
    query = files.keep_picture_catalog(
        replay_table(spark, table_path, SCHEMAS["image_files"]), str(tmp_path)
    )
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == spark.read.parquet(table_path).count()
    )
