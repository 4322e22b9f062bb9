"""Tests for training, tuning and inference on synthetic scenes where each class has a distinct grey level."""

import re
import struct
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Row

from boxframe.detector import inference, training
from boxframe.detector.epochs import Hyperparameters, _AdamTrainer
from boxframe.detector.examples import TrainingData
from boxframe.detector.inference import (
    detect_objects,
    read_detections_by_file,
    validate_on_folder,
)
from boxframe.detector.networks import OnnxDetector, with_flip_augmentation
from boxframe.detector.regions import RegionDetector, find_regions
from boxframe.detector.training import TrainingSettings, load_best_model, train
from boxframe.evaluation.curves import COCO_THRESHOLDS
from boxframe.functions.paths import label_folder
from boxframe.functions.picture_bytes import encode_png, is_complete
from boxframe.plans.pictures import (
    predict_images,
    render_detections,
    train_detector,
    tune_detector,
    validate_detector,
)
from boxframe.plans.road_dataset import DETECTOR_SETTING, IMAGE_FOLDERS, read_tables
from boxframe.schemas import CORNERS
from boxframe.sinks.tables import ValidatedTable, StoredTable
from boxframe.sources.pictures import decode_plainly, filter_by_folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    measure_peak_bytes,
    read_published_files,
    collect_sorted_rows,
    settings,
)
from tests.tiny_dataset import (
    NOON,
    class_names,
    make_solid_png,
    scene,
    table,
    write_tables,
)

FAST_TRAINING_SETTINGS = TrainingSettings(
    epochs=6, image_size=96, batch_size=4, patience=10, save_period=2, shards=2
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write 40 training and 10 validation scenes, plus two synthetic edge cases: an unreadable and an unlabelled image."""
    train_folder = IMAGE_FOLDERS["train"]
    images = {
        f"{train_folder}/bad.jpg": b"",
        f"{train_folder}/unlabelled.jpg": encode_png(scene(99)[0]),
    }
    labels = {f"{label_folder(train_folder)}/bad.txt": "1 .5 .5 .1 .1"}
    for i in range(50):
        pixels, objects = scene(i)
        folder = IMAGE_FOLDERS["train" if i < 40 else "val"]
        lines = [
            f"{class_id} {(x1 + x2) / 192} {(y1 + y2) / 108} {(x2 - x1) / 96} {(y2 - y1) / 54}"
            for class_id, x1, y1, x2, y2 in objects
        ]
        images[f"{folder}/{i}.png"] = encode_png(pixels)
        labels[f"{label_folder(folder)}/{i}.txt"] = "\n".join(
            [*lines, "", "77 .5 .5 .1 .1"]
        )
    files = {"image_files": images, "label_files": labels}
    tables = {
        name: [(path, NOON, content) for path, content in rows.items()]
        for name, rows in files.items()
    }
    return str(write_tables(spark, tmp_path_factory.mktemp("scenes"), tables))


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return TrainingData(
        *read_tables(spark, data_dir, "image_files", "label_files", "class_names"),
        IMAGE_FOLDERS,
    )


def test_find_regions_returns_connected_components_by_grey_level():
    pixels = np.full((20, 20, 1), 50, np.uint8)
    pixels[2:10, 2:12] = 90
    pixels[2:8, 5:9] = 50
    background, u_shape = find_regions(pixels, 20).tolist()
    assert background[:5] == [0, 0, 1, 1, 0]
    assert u_shape == pytest.approx([0.1, 0.1, 0.6, 0.5, 40, 56 / 80])


def test_training_converges_and_resumed_run_matches_uninterrupted_run(
    spark, data, tmp_path, monkeypatch
):
    history_df = train(data, f"{tmp_path}/unbroken", FAST_TRAINING_SETTINGS)
    assert history_df.count() == 7 and history_df.where("is_best").first().f1 > 0.9
    assert sorted(read_files_recursively(tmp_path / "unbroken" / "epochs")) == [
        "0.json",
        "2.json",
        "4.json",
        "6.json",
    ]
    pixels, objects = scene(1000)
    candidates = load_best_model(spark, f"{tmp_path}/unbroken")(pixels)
    assert sorted(candidates[candidates[:, 5] >= 0.25, :5].round().tolist()) == sorted(
        map(list, objects)
    )

    original_run_epoch = training.run_epoch
    epochs_run = []

    def interrupt_once_at_epoch_four(*args):
        epochs_run.append(args[-1][-1])
        if epochs_run == [0, 1, 2, 3, 4]:
            raise KeyboardInterrupt
        return original_run_epoch(*args)

    monkeypatch.setattr(training, "run_epoch", interrupt_once_at_epoch_four)
    with pytest.raises(KeyboardInterrupt):
        train(data, f"{tmp_path}/stopped", FAST_TRAINING_SETTINGS)
    assert collect_sorted_rows(
        train(data, f"{tmp_path}/stopped", FAST_TRAINING_SETTINGS)
    ) == collect_sorted_rows(history_df)
    assert epochs_run == [0, 1, 2, 3, 4, 3, 4, 5, 6]


def test_weights_do_not_depend_on_partitioning(spark, data, tmp_path):
    models = []
    for n_partitions in (1, 7):
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            train(
                data._replace(pictures=data.pictures.repartition(n_partitions)),
                f"{tmp_path}/{n_partitions}",
                replace(FAST_TRAINING_SETTINGS, epochs=2, shards=3),
            )
        models.append(
            read_files_recursively(tmp_path / str(n_partitions) / "epochs")["2.json"]
        )
    assert models[0] == models[1] and RegionDetector.from_json(models[0]).weights.any()


def test_training_records_rejections_and_restarts_when_inputs_or_settings_change(
    spark, data, tmp_path
):
    def train_and_summarise(inputs: TrainingData, **overrides) -> tuple:
        history_df = train(
            inputs,
            str(tmp_path),
            replace(FAST_TRAINING_SETTINGS, epochs=1, **overrides),
        )
        accepted_df, rejected_df = ValidatedTable(spark, f"{tmp_path}/examples").read()
        assert (
            accepted_df.count() + rejected_df.where("line_no IS NULL").count()
            == inputs.pictures.count()
        )
        return dict(
            rejected_df.groupBy("reason").count().collect()
        ), collect_sorted_rows(history_df)

    rejection_counts, history = train_and_summarise(data)
    assert rejection_counts == {
        "no_label_file": 1,
        "undecodable": 1,
        "bad_line": 50,
        "unknown_class": 50,
    }
    data_with_fewer_labels = data._replace(
        label_files=data.label_files.where("file_path NOT LIKE '%/1.txt'")
    )
    rejection_counts, new_history = train_and_summarise(data_with_fewer_labels)
    assert rejection_counts["no_label_file"] == 2 and new_history != history
    rejection_counts, _ = train_and_summarise(
        data_with_fewer_labels, unlabelled_is_background=True, min_pixels=1
    )
    assert (
        "no_label_file" not in rejection_counts
        and load_best_model(spark, str(tmp_path)).min_pixels == 1
    )


def test_multi_scale_trains_at_three_sizes_and_validates_at_one(spark, data, tmp_path):
    history_df = train(
        data, str(tmp_path), replace(FAST_TRAINING_SETTINGS, multi_scale=True)
    )
    examples_df = ValidatedTable(spark, f"{tmp_path}/examples").read().accepted
    expected_counts = [
        ("train", 48, 40),
        ("train", 96, 40),
        ("train", 144, 40),
        ("val", 96, 10),
    ]
    assert (
        collect_sorted_rows(examples_df.groupBy("split", "size").count())
        == expected_counts
        and history_df.where("is_best").first().f1 > 0.9
    )
    pixels, objects = scene(1000)
    candidates = replace(load_best_model(spark, str(tmp_path)), image_size=48)(pixels)
    assert sorted(candidates[candidates[:, 5] >= 0.25, 0]) == sorted(
        class_id for class_id, *_ in objects
    )


def test_training_stops_early_when_patience_is_exhausted(spark, data_dir):
    history = train_detector(spark, data_dir).sort("epoch").collect()
    (best,) = (row for row in history if row.is_best)
    assert best.f1 > 0.9 and history[-1].epoch == best.epoch + 10


def test_tuning_selects_best_trial(spark, data_dir):
    trials = tune_detector(spark, data_dir).toPandas()
    assert len(trials) == 300 and trials.learning_rate.between(1e-5, 0.1).all()
    assert trials[["mosaic", "mixup"]].stack().between(0, 1).all()
    (best,) = trials[trials.is_best].itertuples()
    assert best.f1 == trials.f1.max() > 0.9
    assert (
        best.val_loss
        == trials[trials.f1 == best.f1].val_loss.min()
        < trials.val_loss.max() / 10
    )


def test_inference_drops_low_confidence_and_overlapping_boxes_and_records_unreadable_files(
    spark, tmp_path
):
    def detector(pixels):
        candidates = [
            [1, 0, 0, 10, 10, 0.5],
            [1, 0, 0, 10, 9, 0.4],
            [9, 10, 0, 20, 5, 0.25],
            [0, 0, 0, 5, 5, 0.2],
        ]
        return candidates if pixels.any() else []

    image_bytes = {
        "x/a.png": make_solid_png(20, 10),
        "dark.png": make_solid_png(20, 10, 0),
        "empty.jpg": b"",
    }
    images_df = table(
        spark,
        "image_files",
        [(path, NOON, content) for path, content in image_bytes.items()],
    )
    detections_df = detect_objects(
        images_df, detector, class_names(spark), str(tmp_path)
    )
    assert collect_sorted_rows(detections_df, "image_id", "category") == [
        ("a.png", "Unknown"),
        ("a.png", "car"),
    ]
    expected_labels = b"1 0.25 0.5 0.5 1.0 0.5\n9 0.75 0.25 0.5 0.5 0.25\n"
    assert read_published_files(spark, tmp_path / "labels") == {
        "x/a.txt": expected_labels
    }
    assert collect_sorted_rows(StoredTable(spark, f"{tmp_path}/unreadable").read()) == [
        ("empty.jpg",)
    ]
    assert collect_sorted_rows(
        read_detections_by_file(spark, str(tmp_path)),
        "image_id",
        "status",
        "detection_no",
        "bbox_x2",
    ) == [
        ("a.png", "ok", 0, 10),
        ("a.png", "ok", 1, 20),
        ("dark.png", "no_detections", None, None),
        ("empty.jpg", "unreadable", None, None),
    ]
    detect_objects(
        images_df, detector, class_names(spark), str(tmp_path), min_confidence=0.9
    )
    assert read_published_files(spark, tmp_path / "labels") == {}


def test_validation_matches_hand_computed_average_precision(spark, tmp_path):
    def detector(pixels):
        if len(pixels) == 10:
            return [
                [1, 0, 0, 10, 7, 0.8],
                [1, 0, 0, 10, 6, 0.7],
                [1, 12, 0, 18, 5, 0.9],
                [2, 0, 0, 5, 5, 0.9],
            ]
        return [[0, 0, 0, 20, 20, 0.01]] if pixels.any() else []

    image_dir = IMAGE_FOLDERS["val"]
    label_dir = label_folder(IMAGE_FOLDERS["val"])
    # The last image and the last two label lines are deliberately invalid.
    image_bytes = {
        "a.png": make_solid_png(20, 10),
        "b.x.png": make_solid_png(40, 20),
        "bare.png": make_solid_png(4, 4, 0),
        "bad.png": b"",
    }
    label_texts = {
        "a": "1 .25 .5 .5 1",
        "bad": "1 .5 .5 1 1",
        "b.x": "0 .25 .5 .5 1\n1 .75 .5 .5 1\n7 .5 .5 1 1\ncar",
    }
    images_df = table(
        spark,
        "image_files",
        [
            (f"{image_dir}/{name}", NOON, content)
            for name, content in image_bytes.items()
        ],
    )
    label_files_df = table(
        spark,
        "label_files",
        [(f"{label_dir}/{name}.txt", NOON, text) for name, text in label_texts.items()],
    )
    metrics_df = validate_on_folder(
        images_df,
        label_files_df,
        detector,
        class_names(spark),
        image_dir,
        str(tmp_path),
    )
    # One of the two cars is matched at rank 2, giving precision 1/2 at 51 recall levels for 5 of the 10 IoU thresholds.
    ap = 0.5 * 51 / 101
    overall = ("all", None, 3, 3, (1 + ap) / 2, 0.5, (1 + ap / 2) / 2)
    assert_same_rows(
        metrics_df,
        [
            ("class", "bus", 1, 1, 1.0, 1.0, 1.0),
            ("class", "car", 2, 2, ap, 0.0, ap / 2),
            overall,
        ],
    )
    assert collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/problems").read(),
        "file_path",
        "reason",
        "line_no",
    ) == [
        (f"{image_dir}/b.x.png", "bad_line", 3),
        (f"{image_dir}/b.x.png", "unknown_class", 2),
        (f"{image_dir}/bad.png", "undecodable", None),
        (f"{image_dir}/bare.png", "label_missing", None),
    ]
    records = collect_sorted_rows(
        StoredTable(spark, f"{tmp_path}/detections", "json").read()
    )
    assert len(records) == 4 and ("a.png", 1, (12, 0, 6, 5), 0.9) in records


@pytest.fixture(scope="module")
def looped(spark, data_root) -> tuple[list[Row], list[Row]]:
    """Compute the supplied model's post-NMS predictions and the ground truth for the sample's val images by brute force."""
    tables = read_tables(
        spark,
        str(data_root / "sf0.01"),
        "image_files",
        "label_files",
        "class_names",
        "detectors",
    )
    images, label_texts, names_by_id, models = (
        {row[0]: row[-1] for row in df.collect()} for df in tables
    )
    session = pytest.importorskip("onnxruntime").InferenceSession(models["road_small"])
    predictions = []
    ground_truth = []
    for path, content in sorted(images.items()):
        folder, _, name = path.rpartition("/")
        if folder != IMAGE_FOLDERS["val"] or not is_complete(content):
            continue
        pixels, candidates = decode_plainly(content), []
        for i, (*box, conf, class_id) in enumerate(
            session.run(None, {"picture": pixels.repeat(3, axis=2)})[0].tolist()
        ):
            pred_fields = {
                "pred_id": (name, i),
                "run_name": "",
                "category_id": class_id,
                "pred_conf": conf,
            }
            candidates.append(
                Row(
                    image_id=name,
                    category=names_by_id.get(class_id, "Unknown"),
                    **dict(zip(CORNERS, box)),
                    **pred_fields,
                )
            )
        retained_ids = brute_force.non_max_suppression(candidates, 0.7)
        predictions += [row for row in candidates if row.pred_id in retained_ids]
        for i, line in enumerate(
            label_texts.get(
                f"{label_folder(folder)}/{name.rpartition('.')[0]}.txt", ""
            ).splitlines()
        ):
            if (
                re.fullmatch(r"\s*[+-]?\d+(\s+[-+.\deE]+){4}\s*", line)
                and int(line.split()[0]) in names_by_id
            ):
                centre, size = (
                    np.array(line.split()[1:], float).reshape(2, 2)
                    * pixels.shape[1::-1]
                )
                box = dict(zip(CORNERS, [*centre - size / 2, *centre + size / 2]))
                ground_truth.append(
                    Row(
                        image_id=name,
                        annotation_id=(name, i),
                        category=names_by_id[int(line.split()[0])],
                        **box,
                    )
                )
    return brute_force.sort_by_confidence(predictions), ground_truth


def test_supplied_model_detections_match_brute_force(spark, data_root, looped):
    expected = [
        (row.image_id, row.category, row.pred_conf)
        for row in looped[0]
        if row.pred_conf >= 0.25
    ]
    detections_df = filter_by_folder(
        predict_images(spark, str(data_root / "sf0.01")), IMAGE_FOLDERS["val"]
    ).where("status = 'ok'")
    rendered_df = render_detections(spark, str(data_root / "sf0.01"))
    assert len(expected) > 1000
    assert_same_rows(
        detections_df.select("image_id", "category", "pred_conf"), expected
    )
    assert_same_rows(
        rendered_df.selectExpr(
            "image_id", "inline(arrays_zip(categories, confidences))"
        ),
        expected,
    )


def test_supplied_model_average_precision_matches_brute_force(spark, data_root, looped):
    expected = []
    for category in {row.category for row in looped[1]}:
        predictions, ground_truth = (
            [row for row in rows if row.category == category] for rows in looped
        )
        tp_flags = [
            [
                box_id is not None
                for box_id in brute_force.match(predictions, ground_truth, t).values()
            ]
            for t in COCO_THRESHOLDS
        ]
        aps = [
            brute_force.average_precision(flags, len(ground_truth))
            for flags in tp_flags
        ]
        expected.append(
            (
                "class",
                category,
                len(ground_truth),
                len(predictions),
                aps[0],
                aps[5],
                sum(aps) / 10,
            )
        )
    assert_same_rows(
        validate_detector(spark, str(data_root / "sf0.01")).where("kind = 'class'"),
        expected,
    )


def test_configured_model_file_with_unknown_class_is_rejected(
    spark, data_dir, tmp_path
):
    (tmp_path / "model.json").write_text(
        RegionDetector.untrained([0, 1, 50], 96, 4).to_json()
    )
    with settings(spark, {DETECTOR_SETTING: tmp_path / "model.json"}), pytest.raises(
        ValueError, match=r"\[50\]"
    ):
        predict_images(spark, data_dir)


def test_flip_augmentation_maps_boxes_to_original_coordinates():
    def detect_brightest_column(pixels):
        x = pixels[0, :, 0].argmax()
        return [[0, x, 0, x + 1, 1, 0.9]]

    pixels = np.array([[[0], [9], [0], [0], [0]]])
    assert (
        with_flip_augmentation(detect_brightest_column)(pixels).tolist()
        == [[0, 1, 0, 2, 1, 0.9]] * 2
    )


def make_constant_onnx_model(output: np.ndarray) -> bytes:
    """Build an ONNX model that returns `output` for any input, encoding the protobuf fields directly."""

    def encode_varint_field(field_number: int, value: int) -> bytes:
        return bytes([field_number << 3, value])

    def encode_bytes_field(field_number: int, *parts: bytes) -> bytes:
        payload = b"".join(parts)
        return (
            struct.pack(
                "BBB",
                field_number << 3 | 2,
                len(payload) & 127 | 128,
                len(payload) >> 7,
            )
            + payload
        )

    def encode_float_tensor_info(field_number: int, name: bytes) -> bytes:
        return encode_bytes_field(
            field_number,
            encode_bytes_field(1, name),
            encode_bytes_field(2, encode_bytes_field(1, encode_varint_field(1, 1))),
        )

    dimensions = [encode_varint_field(1, size) for size in output.shape]
    constant = encode_bytes_field(
        5,
        *dimensions,
        encode_varint_field(2, 1),
        encode_bytes_field(8, b"fixed"),
        encode_bytes_field(9, output.astype("<f4").tobytes()),
    )
    node = encode_bytes_field(
        1,
        encode_bytes_field(1, b"fixed"),
        encode_bytes_field(2, b"boxes"),
        encode_bytes_field(4, b"Identity"),
    )
    graph = encode_bytes_field(
        7,
        node,
        encode_bytes_field(2, b"g"),
        constant,
        encode_float_tensor_info(11, b"images"),
        encode_float_tensor_info(12, b"boxes"),
    )
    return (
        encode_varint_field(1, 8)
        + graph
        + encode_bytes_field(8, encode_varint_field(2, 13))
    )


def test_onnx_output_is_decoded_to_image_coordinates(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    detector = OnnxDetector(
        make_constant_onnx_model(np.array([[[16], [8], [8], [4], [0.25], [0.75]]])),
        image_size=32,
    )
    assert detector(np.zeros((64, 128, 1), np.uint8)).tolist() == [
        [1, 48, 24, 80, 40, 0.75]
    ]
    images_df = table(spark, "image_files", [("a.png", NOON, make_solid_png(64, 32))])
    detections_df = detect_objects(
        images_df, detector, class_names(spark), str(tmp_path)
    )
    assert collect_sorted_rows(detections_df, "category", "bbox_x1", "bbox_y2") == [
        ("car", 24, 20)
    ]


def test_vectorised_trials_match_single_trials_without_per_trial_batch_copies():
    rng = np.random.default_rng(1)
    initial_weights = RegionDetector.untrained([0, 1, 2], 96, 4).weights
    regions = np.hstack(
        [rng.random((400, 4)) / 2 + [0, 0, 0.5, 0.5], rng.random((400, 2)) * [99, 1]]
    )
    batch = regions, rng.integers(4, size=400), np.arange(400) // 25
    hyperparameters = [Hyperparameters(*rates) for rates in rng.random((300, 3))]
    multi_trial_trainer = _AdamTrainer(
        np.stack([initial_weights] * 300), hyperparameters, np.random.default_rng(2)
    )
    assert measure_peak_bytes(
        lambda: [multi_trial_trainer.step(*batch) for _ in range(2)]
    ) < 300 * 400 * len(initial_weights)
    for trial in (0, 151, 299):
        single_trial_trainer = _AdamTrainer(
            initial_weights[None], [hyperparameters[trial]], np.random.default_rng(2)
        )
        for _ in range(2):
            single_trial_trainer.step(*batch)
        assert np.array_equal(
            single_trial_trainer.weights[0], multi_trial_trainer.weights[trial]
        )


def test_single_split_epoch_matches_corresponding_full_epoch_output(data, tmp_path):
    sharded_examples, initial_model, _ = training._prepare_training(
        data, str(tmp_path), FAST_TRAINING_SETTINGS, force=False
    )
    args = (
        sharded_examples,
        initial_model,
        initial_model.weights[None],
        [Hyperparameters(mosaic=0.5, mixup=0.5)],
        0,
        FAST_TRAINING_SETTINGS,
    )
    scores, weights = training._run_epoch(*args)
    train_only_scores, train_only_weights = training._run_epoch(*args, splits=["train"])
    val_only_scores, val_only_weights = training._run_epoch(*args, splits=["val"])
    assert (
        train_only_scores == []
        and np.array_equal(train_only_weights, weights)
        and weights.any()
    )
    assert val_only_scores == scores and not val_only_weights.any()


@pytest.mark.parametrize("n_candidates, most_passes", [(0, 0), (60, 1), (700, 20)])
def test_nms_matches_brute_force_within_pass_limit(
    monkeypatch, n_candidates, most_passes
):
    rng = np.random.default_rng(n_candidates)
    origins = rng.integers(30, size=(n_candidates, 2))
    sizes = rng.integers(-1, 20, size=(n_candidates, 2))
    class_ids = rng.integers(3, size=n_candidates)
    confidences = rng.integers(11, size=n_candidates) / 10
    candidates = np.column_stack([class_ids, origins, origins + sizes, confidences])
    expected_indices = []
    box_pixels = [
        set(product(range(x1, x2), range(y1, y2)))
        for x1, y1, x2, y2 in candidates[:, 1:5].astype(int)
    ]
    for i in sorted(np.flatnonzero(confidences >= 0.25), key=lambda i: -confidences[i]):
        same_class_boxes = (
            box_pixels[j] for j in expected_indices if class_ids[j] == class_ids[i]
        )
        if all(
            2 * len(box_pixels[i] & other) <= len(box_pixels[i] | other)
            for other in same_class_boxes
        ):
            expected_indices.append(i)
    original_fn, passes = inference._spares, []
    monkeypatch.setattr(
        inference, "_spares", lambda *args: passes.append(1) or original_fn(*args)
    )
    assert inference._non_max_suppression(candidates, 0.25, 0.5).tolist() == [
        [*candidates[i], i] for i in expected_indices
    ]
    assert len(passes) <= most_passes
