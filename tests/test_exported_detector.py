"""Tests for exporting the detector to ONNX and running batch inference with the exported model."""

import json
import os
import uuid
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from boxframe.detector import export
from boxframe.detector.export import MODEL_FILE, as_onnx, export_onnx
from boxframe.detector.inference import detect_objects
from boxframe.detector.networks import OnnxDetector, iter_candidates
from boxframe.detector.onnx_graph import GraphBuilder, serialize_model
from boxframe.detector.regions import RegionDetector
from boxframe.functions.picture_bytes import encode_png
from boxframe.plans.pictures import export_detector
from tests.support import measure_peak_bytes, collect_sorted_rows
from tests.tiny_dataset import CLASSES, NOON, class_names, scene, table

onnxruntime = pytest.importorskip("onnxruntime")

_UNTRAINED_DETECTOR = RegionDetector.untrained([0, 1, 2], image_size=64, min_pixels=4)
DETECTOR = replace(
    _UNTRAINED_DETECTOR,
    weights=np.random.default_rng(1)
    .normal(0, 0.3, _UNTRAINED_DETECTOR.weights.shape)
    .astype(np.float32),
)
ONNX_MODEL = as_onnx(DETECTOR, dict(enumerate(CLASSES)))


@pytest.fixture(scope="module")
def pictures(spark):
    """Return a DataFrame of 40 synthetic scenes in two sizes, plus an empty file."""
    files = [
        (f"{i}.png", NOON, encode_png(scene(i)[0][:, : 96 - 20 * (i % 10 == 0)]))
        for i in range(40)
    ]
    return table(spark, "image_files", [*files, ("empty.png", NOON, b"")])


@pytest.mark.parametrize(
    "height, width", [(54, 96), (1, 1), (3, 500), (333, 40), (720, 1280)]
)
def test_onnx_runtime_matches_native_detector_at_any_image_size(height, width):
    source = scene(height)[0] + np.uint8([0, 9, 20])
    session = onnxruntime.InferenceSession(ONNX_MODEL)
    pixels = source[np.arange(height) * 54 // height][:, np.arange(width) * 96 // width]
    (candidates,) = session.run(None, {"pictures": pixels[None]})
    assert np.roll(candidates[:, :6], 1, axis=1) == pytest.approx(
        DETECTOR(pixels), rel=1e-4, abs=1e-6
    )
    assert json.loads(session.get_modelmeta().custom_metadata_map["classes"]) == {
        "0": "bus",
        "1": "car",
        "2": "rider",
    }


def test_results_do_not_depend_on_batch_size_and_model_loads_once_per_worker(
    spark, pictures, tmp_path
):
    class LoggingDetector(OnnxDetector):
        def note(self, event: str) -> None:
            (self.log / f"{event} {uuid.uuid4()}").touch()

        def load(self) -> object:
            self.note(f"load {os.getpid()}")
            return super().load()

        def run(self, tensor: np.ndarray) -> np.ndarray:
            self.note(f"run {len(tensor)}")
            return super().run(tensor)

    def detect(n_tasks: int, batch_size: int) -> tuple[list[tuple], Counter, Counter]:
        detector = LoggingDetector(ONNX_MODEL)
        detector.log = tmp_path / f"log of {batch_size}"
        detector.log.mkdir()
        inputs = (
            pictures.repartition(n_tasks),
            detector,
            class_names(spark),
            f"{tmp_path}/{batch_size}",
        )
        detections = collect_sorted_rows(
            detect_objects(*inputs, min_confidence=0.1, batch_size=batch_size)
        )
        events = [path.name.split() for path in detector.log.iterdir()]
        return detections, *(
            Counter(int(value) for event, value, _ in events if event == event_type)
            for event_type in ("load", "run")
        )

    unbatched_rows, loads_by_pid, calls_by_batch_size = detect(n_tasks=41, batch_size=1)
    assert (
        calls_by_batch_size == {1: 40}
        and set(loads_by_pid.values()) == {1}
        and len(loads_by_pid) < 40
    )
    batched_rows, _, calls_by_batch_size = detect(n_tasks=1, batch_size=16)
    assert batched_rows == unbatched_rows and len(unbatched_rows) > 40
    assert calls_by_batch_size.total() <= 6 and max(calls_by_batch_size) > 10


def test_partial_batch_is_padded_to_fixed_batch_size():
    builder = GraphBuilder("brightest")
    max_grey_levels = builder.Reshape(
        builder.ReduceMax(builder.cast("pictures", np.float32), [1, 2, 3]), [4, 1, 1]
    )
    builder.Expand(max_grey_levels, [4, 1, 6], outputs=["candidates"])
    io_specs = [("pictures", np.uint8, [4, "height", "width", 3])], [
        ("candidates", np.float32, [4, 1, 6])
    ]
    decoded_images = [
        ({"tone": grey_level}, np.full((2, 2, 1), grey_level, np.uint8))
        for grey_level in range(1, 7)
    ]
    results = iter_candidates(
        decoded_images, OnnxDetector(serialize_model(builder.encode(*io_specs), {}))
    )
    assert [(file["tone"], rows.tolist()) for file, _, rows in results] == [
        (i, [[i] * 6]) for i in range(1, 7)
    ]
    with pytest.raises(ValueError, match="batch size"):
        list(iter_candidates(decoded_images, DETECTOR, batch_size=0))


def test_model_failing_parity_check_is_not_published(
    spark, pictures, tmp_path, monkeypatch
):
    comparison_df = export_onnx(DETECTOR, class_names(spark), pictures, str(tmp_path))
    assert Counter(row.agrees for row in comparison_df.collect()) == {True: 40, None: 1}
    monkeypatch.setattr(
        export, "as_onnx", lambda _, names: as_onnx(_UNTRAINED_DETECTOR, names)
    )
    with pytest.raises(ValueError, match="finds other objects"):
        export_onnx(DETECTOR, class_names(spark), pictures, str(tmp_path))
    assert (tmp_path / MODEL_FILE).read_bytes() == ONNX_MODEL


def test_trained_detector_passes_parity_check_on_all_sample_images(spark, data_root):
    decoded_rows = (
        export_detector(spark, str(data_root / "sf0.001"))
        .dropna(subset="width")
        .collect()
    )
    assert len(decoded_rows) > 20 and all(
        row.agrees and row.n_exported == row.n_candidates for row in decoded_rows
    )


@pytest.mark.parametrize("n_channels", [1, 3])
def test_batch_inference_matches_native_detector_on_noisy_images(n_channels):
    noisy_images = list(
        np.random.default_rng(2).integers(
            8, size=(5, 36, 64, n_channels), dtype=np.uint8
        )
    )
    for pixels, candidates in zip(
        noisy_images, OnnxDetector(ONNX_MODEL).detect_batch(noisy_images), strict=True
    ):
        assert candidates == pytest.approx(DETECTOR(pixels), rel=1e-4, abs=1e-6)


def test_subsequent_batches_reuse_input_buffer():
    detector = OnnxDetector(ONNX_MODEL)
    batch = [np.full((300, 400, 1), grey_level, np.uint8) for grey_level in range(16)]
    detector.detect_batch(batch)
    assert measure_peak_bytes(lambda: detector.detect_batch(batch)) < 2 * 300 * 400 * 3


def test_model_without_batch_axis_receives_rgb_images_without_copying():
    builder = GraphBuilder("brightest")
    builder.Expand(
        builder.ReduceMax(builder.cast("picture", np.float32), keepdims=0),
        [1, 6],
        outputs=["candidates"],
    )
    io_specs = [("picture", np.uint8, ["height", "width", 3])], [
        ("candidates", np.float32, [1, 6])
    ]
    detector = OnnxDetector(serialize_model(builder.encode(*io_specs), {}))
    rgb_image = np.full((300, 400, 3), 7, np.uint8)
    assert [
        detector(pixels).tolist()
        for pixels in (rgb_image, rgb_image[:, ::-1], rgb_image[..., :1])
    ] == [[[7] * 6]] * 3
    assert measure_peak_bytes(lambda: detector(rgb_image)) < rgb_image.nbytes / 10
