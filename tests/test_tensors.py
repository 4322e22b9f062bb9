"""Tests comparing stored training tensors with a reference data loader."""

import numpy as np
import pyarrow as pa
import pytest

from boxframe.functions.geometry import ImageSize
from boxframe.functions.picture_bytes import encode_png, is_complete
from boxframe.jobs.tensors import TrainingTensors, _mean
from boxframe.operators.rowwise import _as_list
from boxframe.plans.road_dataset import IMAGE_FOLDERS, read_tables
from boxframe.plans.training_data import load_pixel_batches
from boxframe.schemas import CORNERS, SPLITS
from boxframe.sources.pictures import decode_plainly
from tests.support import assert_same_rows, collect_sorted_rows
from tests.tiny_dataset import NOON, make_annotation, table

FRAME = ImageSize(12, 8)
_SHAPES = {"exact.jpg": (8, 12, 3), "small.jpg": (3, 5, 1), "large.jpg": (21, 50, 3)}
PIXELS = {
    name: np.random.default_rng(1).integers(256, size=shape, dtype=np.uint8)
    for name, shape in _SHAPES.items()
}
SAMPLES = [
    make_annotation(
        3 * i, (i, 0.1, 5, 7), list(PIXELS)[i // 2 % 3], ["car", "bus"][i % 2], "train"
    )
    for i in range(23)
]


def resize_nearest_neighbour(pixels: np.ndarray, width: int, height: int) -> np.ndarray:
    row_indices = [y * pixels.shape[0] // height for y in range(height)]
    column_indices = [x * pixels.shape[1] // width for x in range(width)]
    return np.stack(
        [
            pixels[row_indices][:, column_indices, channel % pixels.shape[2]]
            for channel in range(3)
        ]
    )


@pytest.fixture(scope="module")
def tensors(spark, tmp_path_factory) -> TrainingTensors:
    invalid_rows = [
        make_annotation(1, (0, 0, 1, 1), "exact.jpg", None, "train"),
        make_annotation(2, (0, None, 1, 1), "exact.jpg", "car", "train"),
        make_annotation(4, (0, 0, 1, 1), "empty.jpg", "car", "train"),
        make_annotation(5, (0, 0, 1, 1), "exact.jpg", "car", "val"),
    ]
    contents = {name: encode_png(pixels) for name, pixels in PIXELS.items()} | {
        "empty.jpg": b""
    }
    files = [
        (f"{IMAGE_FOLDERS['train']}/{name}", NOON, content)
        for name, content in contents.items()
    ]
    input_dfs = table(spark, "annotations", SAMPLES[::-1] + invalid_rows), table(
        spark, "image_files", files
    )
    return TrainingTensors(spark, str(tmp_path_factory.mktemp("tensors"))).replace(
        *input_dfs, FRAME
    )


def test_batches_match_reference_loader(tensors):
    batches = list(tensors.loader("train", batch_size=5))
    assert [batch.batch_no for batch in batches] == [0, 1, 2, 3, 4]
    for batch in batches:
        batch_rows = SAMPLES[5 * batch.batch_no :][:5]
        assert (
            batch.pixels.dtype == batch.boxes.dtype == np.float32
            and batch.labels.dtype == np.int64
        )
        assert batch.pixels == pytest.approx(
            np.stack(
                [
                    resize_nearest_neighbour(PIXELS[row[1]], *FRAME) / 255
                    for row in batch_rows
                ]
            )
        )
        assert np.array_equal(
            batch.boxes, np.float32([row[10:14] for row in batch_rows])
        )
        assert batch.labels.tolist() == [
            ["bus", "car"].index(row[6]) for row in batch_rows
        ]


def test_invalid_rows_are_quarantined_and_images_are_deduplicated(tensors):
    accepted_df, quarantined_df = tensors.samples()
    reasons = dict(collect_sorted_rows(quarantined_df, "annotation_id", "reason"))
    assert reasons == {
        1: "no_class_id",
        2: "no_box",
        4: "undecodable",
        5: "picture_missing",
    }
    assert accepted_df.select("shard", "offset").distinct().count() == len(PIXELS)
    assert list(tensors.loader("val")) == []
    with pytest.raises(ValueError, match="test"):
        tensors.loader("test")


def test_shuffled_epoch_is_sharded_across_ranks_without_overlap(tensors):
    def get_annotation_ids(batches) -> list[list[int]]:
        return [batch.annotation_ids.tolist() for batch in batches]

    loader = tensors.loader("train", batch_size=4, shuffle=True, seed=7)
    ids_by_batch = get_annotation_ids(loader)
    assert (
        sum(ids_by_batch, [])
        != sorted(sum(ids_by_batch, []))
        == [row[0] for row in SAMPLES]
    )
    assert [get_annotation_ids(loader.share(rank, 2)) for rank in (0, 1)] == [
        ids_by_batch[::2],
        ids_by_batch[1::2],
    ]


def test_transform_runs_per_sample_in_spark_tasks(tensors):
    def invert_and_crop(pixels: np.ndarray) -> np.ndarray:
        pixels ^= 255
        return pixels[:2, :3]

    def summarize_batches(batches):
        return (
            (
                batch.batch_no,
                list(batch.pixels.shape),
                batch.tensors[1].ravel().tolist(),
            )
            for batch in batches
        )

    loader = tensors.loader("train", transform=invert_and_crop)
    first, last = collect_sorted_rows(
        loader.map_batches(
            summarize_batches, "batch_no BIGINT, shape ARRAY<INT>, second ARRAY<INT>"
        )
    )
    assert first[1:] == (
        (16, 3, 2, 3),
        tuple(
            255
            - resize_nearest_neighbour(PIXELS["exact.jpg"], *FRAME)[:, :2, :3].ravel()
        ),
    )
    assert last[1] == (7, 3, 2, 3)


def test_load_pixel_batches_matches_reference_implementation(spark, data_root):
    annotations_df, images_df = read_tables(
        spark, str(data_root / "sf0.001"), "annotations", "image_files"
    )
    rows = sorted(annotations_df.collect())
    classes = sorted({row.category for row in rows if row.split == "train"} - {None})
    valid_files = (file for file in images_df.collect() if is_complete(file.content))
    intensities = {
        file.file_path: resize_nearest_neighbour(
            decode_plainly(file.content), 1280, 720
        ).mean(axis=0)
        / 255
        for file in valid_files
    }
    image_means = {path: image.mean() for path, image in intensities.items()}
    expected = {split: [] for split in SPLITS}
    for row in rows:
        path, corners = f"{row.image_path}/{row.image_id}", [
            row[corner] for corner in CORNERS
        ]
        if row.category in classes and None not in corners and path in intensities:
            x1, y1, x2, y2 = box = np.float32(corners).tolist()
            crop = intensities[path][[y1 <= y < y2 for y in range(720)]][
                :, [x1 <= x < x2 for x in range(1280)]
            ]
            sample_key = (
                row.annotation_id,
                row.split,
                *divmod(len(expected[row.split]), 16),
            )
            pixel_stats = image_means[path], crop.mean() if crop.size else None
            expected[row.split].append(
                (*sample_key, classes.index(row.category), box, *pixel_stats)
            )
    assert min(map(len, expected.values())) > 16
    assert_same_rows(
        load_pixel_batches(spark, str(data_root / "sf0.001")),
        sum(expected.values(), []),
    )


def test_greyscale_image_is_stored_as_one_channel_and_expanded_without_copying(tensors):
    channel_counts = {
        path.rpartition("/")[2]: n
        for path, n in collect_sorted_rows(
            tensors.samples().accepted, "file_path", "n_channels"
        )
    }
    assert channel_counts == {name: shape[2] for name, shape in _SHAPES.items()}
    greyscale = list(tensors.loader("train"))[0].tensors[2]
    assert np.array_equal(
        greyscale, resize_nearest_neighbour(PIXELS["small.jpg"], *FRAME)
    ) and np.shares_memory(greyscale[0], greyscale[2])


def test_mean_of_tall_white_image_does_not_overflow():
    assert _mean(np.full((3, 1000, 300), 255, np.uint8)) == 1


def test_nested_arrow_columns_convert_to_python_values():
    samples = [
        [{"shard": "a", "bbox": [0.5, 1]}],
        [],
        [{"shard": "b", "bbox": [2, None]}, {"shard": "c", "bbox": []}],
    ]
    column = pa.array([*samples, None, [None]])
    for start in range(len(column)):
        for end in range(start, len(column) + 1):
            assert repr(_as_list(column[start:end])) == repr(
                column[start:end].to_pylist()
            )
