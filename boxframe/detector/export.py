"""Export a trained detector as a self-contained ONNX file, checking output parity on all images before publishing.

The model input is `pictures`: 8-bit RGB images of any size, shaped (batch, height, width, 3). The output is
`candidates`, with one row per region: corners in pixels, confidence, class id and batch index. Class names are stored
in the model metadata.
"""

import json
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame

from boxframe.detector.inference import resolve_class_names
from boxframe.detector.networks import DEFAULT_BATCH_SIZE, OnnxDetector, iter_candidates
from boxframe.detector.onnx_graph import GraphBuilder, serialize_model
from boxframe.detector.regions import (
    CONTRAST_KNOTS,
    CONTRAST_STEP,
    INTENSITY_TOLERANCE,
    RegionDetector,
)
from boxframe.sinks.tables import store
from boxframe.sources.pictures import Decoder, Picture, map_picture_stream
from boxframe.storage import Folder, qualify_path
from boxframe.workers import WorkerCache

MODEL_FILE = "detector.onnx"

# The model outputs float32. The tolerance is relative to the longer side for corners, and absolute for confidences.
_TOLERANCE = 1e-4


def export_onnx(
    detector: RegionDetector,
    class_names: DataFrame,
    pictures: DataFrame,
    output: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Overwrite `MODEL_FILE` in `output` and return the parity report stored in `<output>/comparison`.

    The report has one row per file in `pictures`, with the native and ONNX candidate counts, their maximum differences
    and an `agrees` flag. These are all null for undecodable files. On any mismatch, raise ValueError without writing
    the model.
    """
    spark = pictures.sparkSession
    model = as_onnx(detector, resolve_class_names(detector, class_names))
    onnx_detector = WorkerCache(spark, OnnxDetector(model))

    def compare_outputs(images: Iterator[Picture]) -> Iterator[tuple]:
        for file, pixels, actual in iter_candidates(
            images, onnx_detector.value, batch_size
        ):
            yield file["file_path"], *(
                [None] * 7
                if pixels is None
                else _compare_detections(pixels, detector(pixels), actual)
            )

    schema = """file_path STRING, width INT, height INT, n_candidates BIGINT, n_exported BIGINT,
        corner_difference DOUBLE, confidence_difference DOUBLE, agrees BOOLEAN"""
    results = map_picture_stream(
        pictures.select("file_path", "content"), compare_outputs, schema, decoder
    )
    comparison = store(results, f"{output}/comparison")
    if mismatch := comparison.where("NOT agrees").first():
        raise ValueError(
            f"The exported model finds other objects in {mismatch.file_path}; see {output}/comparison"
        )
    Folder(qualify_path(spark, output)).write(MODEL_FILE, model)
    return comparison


def _compare_detections(
    pixels: np.ndarray, expected: np.ndarray, actual: np.ndarray
) -> tuple:
    sizes = pixels.shape[1], pixels.shape[0], len(expected), len(actual)
    if expected.shape != actual.shape:
        return *sizes, None, None, False
    _, *corner_diffs, confidence_diff = (
        np.abs(expected - actual).max(axis=0, initial=0).tolist()
    )
    has_same_classes = bool(
        (expected[:, 0] == actual[:, 0])[expected[:, 5] > _TOLERANCE].all()
    )
    agrees = (
        has_same_classes
        and max(max(corner_diffs) / max(pixels.shape), confidence_diff) <= _TOLERANCE
    )
    return *sizes, max(corner_diffs), confidence_diff, agrees


def as_onnx(detector: RegionDetector, names: Mapping[int, str]) -> bytes:
    """Serialize the whole detector, from image resizing to classification, using standard ONNX operators."""
    g = GraphBuilder("detector")
    image_dims = g.cast(g.Shape("pictures", start=1, end=3), float)
    image_index, (*corners, contrast, fill) = _build_regions(
        g, _build_grayscale(g, image_dims, detector.image_size), detector.min_pixels
    )
    logits = g.MatMul(
        _build_features(g, *corners, contrast, fill), detector.weights.astype(float)
    )
    probs = g.cut(g.Softmax(logits, axis=1), 1, stop=-1)
    top_class = g.Reshape(g.ArgMax(probs, axis=1), [-1, 1])
    pixel_corners = g.Mul(
        g.Concat(*corners, axis=1), g.Gather(image_dims, [1, 0, 1, 0])
    )
    class_id = g.Gather(np.array(detector.class_ids, float), top_class)
    rows = g.Concat(
        pixel_corners,
        g.GatherElements(probs, top_class, axis=1),
        class_id,
        image_index,
        axis=1,
    )
    g.Identity(g.cast(rows, np.float32), outputs=["candidates"])
    signature = [("pictures", np.uint8, ["batch", "height", "width", 3])], [
        ("candidates", np.float32, ["n", 7])
    ]
    return serialize_model(
        g.encode(*signature),
        {"classes": json.dumps({n: names[n] for n in detector.class_ids})},
    )


def _build_grayscale(g: GraphBuilder, image_dims: str, image_size: int) -> str:
    """Add nodes that resize the images to `image_size` and convert them to grayscale.

    Runtimes gather whole rows much faster than single pixels, so the image is transposed before sampling columns.
    """
    stride = g.Div(g.ReduceMax(image_dims, keepdims=0), float(image_size))

    def sample_indices(length: str) -> str:
        n = g.Max(g.Round(g.Div(length, stride)), 1.0)
        positions = g.Mul(
            g.Range(0.0, n, 1.0), g.Div(g.Sub(length, 1.0), g.Max(g.Sub(n, 1.0), 1.0))
        )
        return g.cast(g.Round(positions), np.int64)

    ys, xs = (sample_indices(g.Gather(image_dims, axis)) for axis in (0, 1))
    transposed = g.Transpose(
        g.Reshape(g.Gather("pictures", ys, axis=1), [0, 0, -1]), perm=[0, 2, 1]
    )
    sampled = (
        g.Gather(transposed, g.Add(g.Mul(xs, 3), channel), axis=1)
        for channel in range(3)
    )
    red, green, blue = (
        g.cast(g.Transpose(channel, perm=[0, 2, 1]), np.float32) for channel in sampled
    )
    return g.Div(g.Add(g.Add(red, green), blue), np.float32(3))


def _build_regions(
    g: GraphBuilder, grayscale: str, min_pixels: int
) -> tuple[str, list[str]]:
    """Add nodes that compute each region's image index and `find_regions` descriptors for the whole batch."""

    def exceeds_tolerance(a: str, b: str) -> str:
        return g.Greater(g.Abs(g.Sub(a, b)), np.float32(INTENSITY_TOLERANCE))

    def flatten(values: str) -> str:
        return g.Reshape(values, [-1])

    n_rows, n_columns = (g.Gather(g.Shape(grayscale), axis) for axis in (1, 2))
    is_run_start = flatten(
        exceeds_tolerance(
            grayscale,
            g.Pad(g.cut(grayscale, 2, stop=-1), [0, 0, 1, 0, 0, 0], np.float32(np.inf)),
        )
    )
    run_starts = flatten(g.NonZero(is_run_start))
    run_numbers = g.CumSum(g.cast(is_run_start, np.int32), 0)
    runs = g.Range(0, g.Size(run_starts), 1)
    global_row = g.Div(run_starts, n_columns)
    row = g.Mod(global_row, n_rows)

    # Runs are linked where one of them starts, so only those pixels are compared with the ones above and below.
    above_starts = g.Sub(g.Compress(run_starts, g.Greater(row, 0)), n_columns)
    mid_run_pixels = g.Compress(
        above_starts, g.Not(g.GatherElements(is_run_start, above_starts))
    )
    upper_pixels = g.Concat(
        g.Compress(run_starts, g.Less(row, g.Sub(n_rows, 1))), mid_run_pixels, axis=0
    )
    endpoints = upper_pixels, g.Add(upper_pixels, n_columns)
    is_connected = g.Not(
        exceeds_tolerance(
            *(g.GatherElements(flatten(grayscale), end) for end in endpoints)
        )
    )
    linked_runs = (
        g.GatherElements(run_numbers, g.Compress(end, is_connected))
        for end in endpoints
    )
    region_ids = _build_connected_components(
        g, runs, *(g.Sub(g.cast(number, np.int64), 1) for number in linked_runs)
    )

    dims_and_coords = (
        n_rows,
        n_columns,
        g.Div(global_row, n_rows),
        row,
        g.Mod(run_starts, n_columns),
    )
    height, width, image_index, y, x = (
        g.cast(value, float) for value in dims_and_coords
    )
    length = g.cast(
        g.Sub(
            g.Concat(g.cut(run_starts, 0, start=1), flatten(g.Size(grayscale)), axis=0),
            run_starts,
        ),
        float,
    )
    zeros = g.Mul(length, 0.0)
    intensity = g.cast(g.GatherElements(flatten(grayscale), run_starts), float)
    x1 = g.ScatterElements(x, region_ids, x, reduction="min")
    x2, y2 = (
        g.ScatterElements(zeros, region_ids, end, reduction="max")
        for end in (g.Add(x, length), g.Add(y, 1.0))
    )
    n_pixels, intensity_sum = (
        g.ScatterElements(zeros, region_ids, v, reduction="add")
        for v in (length, g.Mul(length, intensity))
    )
    contrast = g.Sub(
        g.Div(intensity_sum, n_pixels),
        g.Gather(
            _build_ground_intensity(g, grayscale, height), g.cast(image_index, np.int64)
        ),
    )
    fill = g.Div(n_pixels, g.Mul(g.Sub(x2, x1), g.Sub(y2, y)))

    valid_roots = g.Transpose(
        g.NonZero(
            g.And(
                g.Equal(region_ids, runs), g.GreaterOrEqual(n_pixels, float(min_pixels))
            )
        )
    )
    corners = g.Div(x1, width), g.Div(y, height), g.Div(x2, width), g.Div(y2, height)
    return g.Gather(image_index, valid_roots), [
        g.Gather(column, valid_roots) for column in (*corners, contrast, fill)
    ]


def _build_connected_components(
    g: GraphBuilder, runs: str, upper_runs: str, lower_runs: str
) -> str:
    """Add a union-find loop that merges linked runs under the smaller root and compresses paths until convergence."""
    body = GraphBuilder("step")
    edge_roots = body.GatherElements("roots", upper_runs), body.GatherElements(
        "roots", lower_runs
    )
    roots = body.ScatterElements(
        "roots", body.Max(*edge_roots), body.Min(*edge_roots), reduction="min"
    )
    for _ in range(8):
        roots = body.GatherElements(roots, roots)
    has_changed = body.Greater(body.ReduceMax(body.Sub("roots", roots), keepdims=0), 0)
    inputs = [
        ("round", np.int64, []),
        ("goes_on", bool, []),
        ("roots", np.int64, ["runs"]),
    ]
    return g.Loop(
        "",
        True,
        runs,
        body=body.encode(
            inputs, [(has_changed, bool, []), (roots, np.int64, ["runs"])]
        ),
    )


def _build_ground_intensity(g: GraphBuilder, grayscale: str, height: str) -> str:
    """Add nodes that compute the median intensity of the bottom tenth of each image.

    Intensities are multiples of 1/3, so a histogram is used instead of a sort.
    """
    first_row = g.Reshape(g.cast(g.Floor(g.Div(height, -10.0)), np.int64), [1])
    bottom_pixels = g.Flatten(g.Slice(grayscale, first_row, [2**62], [1]))
    bin_indices = g.cast(
        g.Add(g.Mul(bottom_pixels, np.float32(3)), np.float32(0.5)), np.int64
    )
    zeros = g.Expand(0, g.Concat(g.Shape(bottom_pixels, end=1), [3 * 255 + 1], axis=0))
    cumulative_counts = g.CumSum(
        g.ScatterElements(
            zeros,
            bin_indices,
            g.Expand(1, g.Shape(bottom_pixels)),
            axis=1,
            reduction="add",
        ),
        1,
    )
    ranks = g.Reshape(g.Div(g.Sub(g.Shape(bottom_pixels, start=1), [1, 0]), 2), [2, 1])
    median_bins = g.ReduceSum(
        g.cast(g.LessOrEqual(g.Unsqueeze(cumulative_counts, [1]), ranks), np.float32),
        [2],
        keepdims=0,
    )
    return g.cast(
        g.ReduceMean(g.Div(median_bins, np.float32(3)), [1], keepdims=0), float
    )


def _build_features(
    g: GraphBuilder, x1: str, y1: str, x2: str, y2: str, contrast: str, fill: str
) -> str:
    """Add nodes that compute the same feature columns as `region_features`."""
    log_sizes = [
        g.Add(g.Log(g.Sub(end, start)), 3.0) for start, end in ((x1, x2), (y1, y2))
    ]
    squares = [g.Div(g.Mul(size, size), 2.0) for size in log_sizes]
    shape_features = (
        g.Expand(1.0, g.Shape(fill)),
        *log_sizes,
        *squares,
        g.Sub(g.Add(y1, y2), 1.0),
        g.Mul(g.Sub(1.0, fill), 4.0),
    )
    knot_distances = g.Abs(
        g.Sub(g.Clip(contrast, -128.0, 128.0), CONTRAST_KNOTS.astype(float))
    )
    bins = g.Max(g.Sub(1.0, g.Div(knot_distances, float(CONTRAST_STEP))), 0.0)
    return g.Concat(*shape_features, g.Mul(bins, 4.0), axis=1)
