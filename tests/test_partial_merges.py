"""Incremental upserts rewrite only the shards that contain the updated images."""

import pytest

from boxframe.jobs import ingest
from boxframe.jobs.ingest import upsert_annotations
from boxframe.sinks.tables import StoredTable
from boxframe.storage import Folder
from tests.support import collect_sorted_rows
from tests.tiny_dataset import make_annotation, document, table


@pytest.fixture
def merge(spark, tmp_path):
    annotations_df = table(
        spark,
        "annotations",
        [make_annotation(n, (0, 0, 9, 9), f"{n % 40}.jpg") for n in range(80)],
    )
    return lambda *documents, **options: upsert_annotations(
        annotations_df,
        table(spark, "label_docs", list(documents)),
        str(tmp_path),
        **options,
    )


def test_single_image_upsert_reuses_files_of_other_shards(spark, merge, tmp_path):
    rows_before = collect_sorted_rows(
        merge(min_shards=8), "image_id", "category", "split"
    )
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    shard_versions = StoredTable(spark, str(tmp_path)).note("runs")

    rows_after = collect_sorted_rows(
        merge(document(1, "7.jpg", ["bus"])), "image_id", "category", "split"
    )
    assert rows_after == sorted(
        [row for row in rows_before if row[0] != "7.jpg"] + [("7.jpg", "bus", "train")]
    )
    (updated_shard,) = dict(
        StoredTable(spark, str(tmp_path)).note("runs").items() - shard_versions.items()
    )
    assert {
        path.parts[-3] for path in set(tmp_path.rglob("*.parquet")) - set(mtimes)
    } == {f"shard={updated_shard}"}
    assert len(shard_versions) == 8 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )


def test_failed_upsert_leaves_all_shards_unchanged(merge, monkeypatch):
    rows_before = collect_sorted_rows(merge(min_shards=8))
    updates = [document(n, f"{n}.jpg", []) for n in range(10)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "write", lambda *_: 1 / 0)
        merge(*updates)
    assert collect_sorted_rows(merge()) == rows_before
    assert merge(*updates).count() == 60


def test_repeated_small_upserts_keep_version_count_bounded(
    spark, merge, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_PARTS", 3)
    for n in range(6):
        merged_df = merge(document(n, f"{n}.jpg", ["bus"]), min_shards=16)
    assert len(StoredTable(spark, str(tmp_path)).locations()) <= 3
    assert dict(merged_df.groupBy("category").count().collect()) == {
        "bus": 6,
        "car": 68,
    }
