"""Load user-supplied detectors from serialized models and run them on batches of images."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

from boxframe.detector.regions import DEFAULT_IMAGE_SIZE, RegionDetector
from boxframe.functions.drawing import color_copy
from boxframe.sources.pictures import Picture, Pixels

Detector = Callable[[Pixels], np.ndarray]
"""Returns one row per candidate: class id, x1, y1, x2 and y2 in pixels, and confidence. Must be picklable.

An optional `detect_batch` method takes several images at once and returns these rows for each.
"""

DEFAULT_BATCH_SIZE = 16

# Flush a batch early once it reaches this many pixels, so that large images don't exhaust a worker's memory.
_MAX_BATCH_PIXELS = 1 << 25


def load_detector(model: bytes, image_size: int = DEFAULT_IMAGE_SIZE) -> Detector:
    """Load a detector from a JSON model written by `train` or `tune`, or from an ONNX model."""
    return (
        RegionDetector.from_json(model)
        if model.startswith(b"{")
        else OnnxDetector(model, image_size)
    )


def iter_candidates(
    pictures: Iterable[Picture],
    detector: Detector,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Iterator[tuple[dict, Pixels | None, np.ndarray | None]]:
    """Yield each file with its pixels and candidates, both None if it is unreadable. Input order is not preserved."""
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    files, batch = [], []
    for file, pixels in pictures:
        if pixels is None:
            yield file, None, None
            continue
        files.append(file)
        batch.append(pixels)
        if (
            len(batch) == batch_size
            or sum(image[..., 0].size for image in batch) >= _MAX_BATCH_PIXELS
        ):
            yield from zip(files, batch, detect_batch(detector, batch))
            files, batch = [], []
    yield from zip(files, batch, detect_batch(detector, batch))


def detect_batch(detector: Detector, pictures: Sequence[Pixels]) -> list[np.ndarray]:
    """Return the candidates for each image, using a single call if the detector supports batching."""
    use_batching = pictures and hasattr(detector, "detect_batch")
    results = (
        detector.detect_batch(pictures) if use_batching else map(detector, pictures)
    )
    return [np.array(candidates, float).reshape(-1, 6) for candidates in results]


def with_flip_augmentation(detector: Detector) -> Detector:
    """Wrap a detector with horizontal-flip test-time augmentation. Downstream NMS merges the two views."""
    return _FlipAugmentedDetector(detector)


class _FlipAugmentedDetector:
    def __init__(self, detector: Detector):
        self._detector = detector
        self.class_ids = getattr(detector, "class_ids", ())

    def __call__(self, pixels: Pixels) -> np.ndarray:
        return self.detect_batch([pixels])[0]

    def detect_batch(self, pictures: Sequence[Pixels]) -> list[np.ndarray]:
        flipped_results = detect_batch(
            self._detector, [pixels[:, ::-1] for pixels in pictures]
        )
        for pixels, candidates in zip(pictures, flipped_results):
            candidates[:, [1, 3]] = pixels.shape[1] - candidates[:, [3, 1]]
        return [
            np.vstack(views)
            for views in zip(detect_batch(self._detector, pictures), flipped_results)
        ]


class OnnxDetector:
    """Detector backed by an ONNX model. Requires `onnxruntime`. The model's input selects one of three signatures.

    - uint8 RGB shaped (height, width, 3), at the original image size. Returns (n, 6): corners, confidence and class.
    - The same with a leading batch axis. Returns (batch, n, 6), or (n, 7) with the batch index last.
    - RGB normalized to [0, 1], shaped (batch, 3, image_size, image_size). Returns (batch, 4 + classes, n): each
      candidate's centre and size in input pixels, then a score per class.

    Fixed-size batches are padded with blank images. The model is loaded lazily on first use.
    """

    # Grey fill value for letterboxing an image to the square input.
    _PADDING = 114

    def __init__(self, model: bytes, image_size: int = DEFAULT_IMAGE_SIZE):
        self._model = bytes(model)
        self._size = image_size
        self._session = None
        self._stack = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_session": None, "_stack": None}

    def __call__(self, pixels: Pixels) -> np.ndarray:
        return self.detect_batch([pixels])[0]

    def detect_batch(self, pictures: Sequence[Pixels]) -> list[np.ndarray]:
        self._session = self._session or self.load()
        input_spec = self._session.get_inputs()[0]
        if input_spec.type != "tensor(uint8)":
            outputs = self._run_stacked(
                [self._as_square(pixels) for pixels in pictures], np.stack
            )
            return [
                self._from_square(output, pixels)
                for output, pixels in zip(outputs, pictures)
            ]
        if len(input_spec.shape) == 4:
            outputs = self._run_stacked(pictures, self._in_color)
        else:
            rgb_images = (
                (
                    np.ascontiguousarray(image)
                    if image.shape[2] == 3
                    else color_copy(image)
                )
                for image in pictures
            )
            outputs = [self.run(pixels) for pixels in rgb_images]
        return [
            np.concatenate([output[:, -1:], output[:, :-1]], axis=1)
            for output in outputs
        ]

    def load(self) -> object:
        """Create an inference session. It is single-threaded because Spark allocates one core per task."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(self._model, options)

    def run(self, tensor: np.ndarray) -> np.ndarray:
        return self._session.run(None, {self._session.get_inputs()[0].name: tensor})[0]

    def _in_color(self, pictures: Sequence[Pixels]) -> np.ndarray:
        """Stack same-sized images as RGB. The buffer is reused across batches because allocating new pages is slow."""
        shape = (len(pictures), *pictures[0].shape[:2], 3)
        if self._stack is None or len(self._stack) < math.prod(shape):
            self._stack = np.empty(math.prod(shape), np.uint8)
        batch = self._stack[: math.prod(shape)].reshape(shape)
        for pixels, dest in zip(pictures, batch):
            color_copy(pixels, dest)
        return batch

    def _run_stacked(
        self, inputs: Sequence[np.ndarray], collate_fn: Callable[[list], np.ndarray]
    ) -> list[np.ndarray]:
        """Return each input's output, batching by shape into as few calls as the model's batch dimension allows."""
        batch_dim = (self._session.get_inputs()[0].shape or [1])[0]
        indices_by_shape = defaultdict(list)
        outputs = [None] * len(inputs)
        for i, tensor in enumerate(inputs):
            indices_by_shape[tensor.shape].append(i)
        for indices in indices_by_shape.values():
            batch_size = batch_dim if isinstance(batch_dim, int) else len(indices)
            for batch_indices in (
                indices[start : start + batch_size]
                for start in range(0, len(indices), batch_size)
            ):
                padding = [
                    np.zeros_like(inputs[batch_indices[0]])
                    for _ in range(batch_size - len(batch_indices))
                ]
                output = self.run(
                    collate_fn([inputs[i] for i in batch_indices] + padding)
                )
                for position, i in enumerate(batch_indices):
                    outputs[i] = (
                        output[position]
                        if output.ndim == 3
                        else output[output[:, 6] == position, :6]
                    )
        return outputs

    def _as_square(self, pixels: Pixels) -> np.ndarray:
        step = max(pixels.shape[:2]) / self._size
        ys, xs = (
            np.arange(0, n, step).astype(int)[: self._size].clip(max=n - 1)
            for n in pixels.shape[:2]
        )
        letterboxed = np.full((self._size, self._size, 3), self._PADDING, np.float32)
        letterboxed[: len(ys), : len(xs)] = pixels[ys][:, xs]
        return letterboxed.transpose(2, 0, 1) / 255

    def _from_square(self, output: np.ndarray, pixels: Pixels) -> np.ndarray:
        centre, size, scores = np.split(output.T, [2, 4], axis=1)
        corners = (
            max(pixels.shape[:2])
            / self._size
            * np.hstack([centre - size / 2, centre + size / 2])
        )
        return np.column_stack([scores.argmax(axis=1), corners, scores.max(axis=1)])
