"""Tests for sinks: lossless round trips and atomicity when a write fails."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, xxhash64

from boxframe.frames import create_local_dataframe
from boxframe.sinks import files
from boxframe.sinks.csv_cache import CsvCache
from boxframe.sinks.files import read_written_extents, write_pieces
from boxframe.sinks.manifest import Manifest
from boxframe.sinks.tables import StoredTable
from boxframe.sources.folders import list_files
from boxframe.storage import Folder
from tests.support import read_files_recursively, collect_sorted_rows, write_files
from tests.tiny_dataset import make_annotation, table


def inject_failure(df):
    """Return `df` with a filter that raises on evaluation, simulating an interrupted job."""
    return df.where(assert_true(xxhash64(*df.columns) == 0, "stopped").isNull())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "new" / "table"))
    with pytest.raises(PySparkException, match="stopped"):
        stored_table.replace(inject_failure(spark.range(9)))
    assert not stored_table.exists()
    stored_table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        stored_table.append(inject_failure(spark.range(9)))
    assert collect_sorted_rows(
        stored_table.replace(stored_table.read().union(spark.range(1)))
    ) == [(0,), (0,), (1,)]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = table(spark, "annotations", [])
    assert (
        StoredTable(spark, str(tmp_path)).replace(empty_df, ["split"]).dtypes
        == empty_df.dtypes
    )


def test_special_run_names_round_trip_as_partition_values(spark, tmp_path):
    rows = list(enumerate(["007", "", "a/b=c", "50%", "été", "null", " x "]))
    stored_table = StoredTable(spark, str(tmp_path), "json")
    written_df = stored_table.replace_runs(
        create_local_dataframe(spark, rows, "n INT, run_name STRING"),
        [name for _, name in rows],
    )
    assert (
        collect_sorted_rows(written_df)
        == collect_sorted_rows(stored_table.read())
        == rows
    )


def test_large_file_is_written_in_order_and_read_back_in_extents(
    spark, tmp_path, low_limits
):
    fragments_df = spark.range(200).selectExpr(
        "'deep/long.txt' file_path", "id", "string(id) text", r"'\n' separator"
    )
    extents = (
        read_written_extents(
            write_pieces(fragments_df, str(tmp_path), ["id"]), str(tmp_path)
        )
        .sort("first_line")
        .collect()
    )
    expected_text = "\n".join(map(str, range(200)))
    assert read_files_recursively(tmp_path) == {"deep/long.txt": expected_text.encode()}
    assert (
        len(extents) > 10
        and "".join(extent.body for extent in extents) == expected_text
    )
    assert all(
        extent.body.split("\n")[0] == str(extent.first_line) for extent in extents
    )


def test_large_file_writer_receives_only_part_file_names(
    spark, tmp_path, low_limits, monkeypatch
):
    shuffled_rows = []
    monkeypatch.setattr(
        files,
        "spread_by",
        lambda df, key: shuffled_rows.extend(df.collect()) or df.repartition(key),
    )
    path_expr = "if(id < 3, 'short', 'long') file_path"
    write_pieces(
        spark.range(500).selectExpr(
            path_expr, "id", "string(id) text", "',' separator"
        ),
        str(tmp_path),
        ["id"],
    )
    assert {row.file_path for row in shuffled_rows if row.text is not None} == {
        "short"
    } and len(shuffled_rows) < 60
    assert read_files_recursively(tmp_path) == {
        "short": b"0,1,2",
        "long": ",".join(map(str, range(3, 500))).encode(),
    }


def test_partially_written_file_is_not_visible(spark, tmp_path):
    folder = Folder(f"file:{tmp_path}")
    with pytest.raises(KeyboardInterrupt), folder.create("a.txt") as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert not folder.exists("a.txt") and list_files(spark, str(tmp_path)).isEmpty()


def test_write_rejects_path_traversal(tmp_path):
    with pytest.raises(ValueError, match="leaves the folder"):
        Folder(f"file:{tmp_path}/out").write("../a.txt", b"")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge cases that CSV writers and readers tend to corrupt.
    texts = [" a ", "\t", 'say "x", y', '"', '""', "a\nb", "a\r\nb", "\r"]
    texts += ["\\", '\\"', "#", "é😀", "null", "na", "\x00", None]
    corners = (0.1 + 0.2, -1e-300, 1.7976931348623157e308, None)
    rows = [
        make_annotation(
            n, corners, text or "NA", text, ("train", "val")[n % 2], text, (None, True)
        )
        for n, text in enumerate(texts)
    ]
    cached_df = CsvCache(spark, str(tmp_path / "missing" / "parents")).load_or_write(
        table(spark, "annotations", rows)
    )
    assert collect_sorted_rows(cached_df) == rows
    assert {path.parent.name for path in tmp_path.rglob("*.csv")} == {
        "split=train",
        "split=val",
    }
    assert (
        next(tmp_path.rglob("*.csv"))
        .read_text(encoding="utf-8")
        .startswith("annotation_id,image_id,")
    )


def test_csv_cache_is_reused_unless_forced(spark, tmp_path):
    cache = CsvCache(spark, str(tmp_path))
    old_df, new_df = (
        table(spark, "annotations", [make_annotation(n, (0, 0, 1, 1), text="NA")])
        for n in (1, 2)
    )
    cache.load_or_write(old_df)
    assert collect_sorted_rows(
        cache.load_or_write(new_df), "annotation_id", "weather"
    ) == [(1, None)]
    assert collect_sorted_rows(
        cache.load_or_write(new_df, null_tokens=[""], force=True),
        "annotation_id",
        "weather",
    ) == [(2, "NA")]


def test_manifest_splits_paths_at_images_component(spark):
    category_ids_df = create_local_dataframe(
        spark, [("b", 1), ("a", 0)], "category STRING, category_idx INT"
    )
    manifest = Manifest.describe(
        "/my_images/set/images/big/train/",
        "/my_images/set/images/big/val",
        category_ids_df,
    )
    assert manifest == Manifest(
        "/my_images/set", "images/big/train", "images/big/val", ["a", "b"]
    )
    with pytest.raises(ValueError, match="no 'images' component"):
        Manifest.describe("my_images/train", "my_images/val", category_ids_df)
    with pytest.raises(ValueError, match="val split has no image folder"):
        Manifest.describe("images/train", None, category_ids_df)


def test_reads_handwritten_manifest(spark, tmp_path):
    pytest.importorskip("yaml")
    write_files(
        tmp_path,
        {
            "dataset.yaml": "path: /data\ntrain: t\nval: v\nnames: [bus, traffic light]\n"
        },
    )
    assert Manifest.read(spark, str(tmp_path)) == Manifest(
        "/data", "t", "v", ["bus", "traffic light"]
    )
