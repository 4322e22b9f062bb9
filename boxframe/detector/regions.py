"""The built-in detector, which classifies image regions of uniform intensity with a linear model.

It trains on CPUs in minutes and serves as a baseline. For production accuracy, pass a neural network to
`boxframe.detector.inference` instead.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

DEFAULT_IMAGE_SIZE = 416
# Regions with fewer pixels after resizing are discarded as noise. A model stores the value it was trained with.
DEFAULT_MIN_PIXELS = 4

# Adjacent pixels belong to the same region if their intensities differ by no more than this.
INTENSITY_TOLERANCE = 2

# A region's descriptors are its four normalized corner coordinates, its contrast (intensity minus that of the
# background at the bottom of the image), and the fraction of its bounding box that it fills.
N_DESCRIPTORS = 6

CONTRAST_STEP = 4
CONTRAST_KNOTS = np.arange(-128, 129, CONTRAST_STEP)


def find_regions(
    pixels: np.ndarray, image_size: int, min_pixels: int = DEFAULT_MIN_PIXELS
) -> np.ndarray:
    """Resize the image to `image_size` and return the descriptors of its connected regions of uniform intensity."""
    step = max(pixels.shape[:2]) / image_size
    ys, xs = (
        np.linspace(0, n - 1, max(round(n / step), 1)).round().astype(int)
        for n in pixels.shape[:2]
    )
    scaled = pixels.take(ys, axis=0)
    channels = [
        scaled[..., channel].take(xs, axis=1).astype(np.float32)
        for channel in range(pixels.shape[2])
    ]
    intensity = sum(channels[1:], channels[0]) / np.float32(len(channels))
    (height, width), flat = intensity.shape, intensity.ravel()

    # Run-length encode each row, then link vertically adjacent runs whose intensities match where either one starts.
    is_start = np.concatenate([[True], np.abs(np.diff(flat)) > INTENSITY_TOLERANCE])
    is_start[::width] = True
    starts = np.flatnonzero(is_start)
    upper = starts[starts < intensity.size - width]
    upper = np.concatenate(
        [upper[~is_start[upper + width]], starts[starts >= width] - width]
    )
    upper = upper[np.abs(flat[upper + width] - flat[upper]) <= INTENSITY_TOLERANCE]
    region_ids = _components(
        len(starts),
        *(
            np.searchsorted(starts, endpoints, "right") - 1
            for endpoints in (upper, upper + width)
        ),
    )

    order = np.argsort(region_ids, kind="stable")
    region_offsets = np.flatnonzero(np.diff(region_ids[order], prepend=-1))
    y, x = np.divmod(starts[order], width)
    run_lengths = np.diff(starts, append=intensity.size)[order]
    x1 = np.minimum.reduceat(x, region_offsets)
    y1 = np.minimum.reduceat(y, region_offsets)
    x2 = np.maximum.reduceat(x + run_lengths, region_offsets)
    y2 = np.maximum.reduceat(y + 1, region_offsets)
    n_pixels = np.add.reduceat(run_lengths, region_offsets)
    contrast = np.add.reduceat(
        run_lengths * intensity[y, x], region_offsets
    ) / n_pixels - np.median(intensity[-height // 10 :])
    fill_ratio = n_pixels / ((x2 - x1) * (y2 - y1))
    return np.column_stack(
        [x1 / width, y1 / height, x2 / width, y2 / height, contrast, fill_ratio]
    )[n_pixels >= min_pixels]


def _components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def region_features(regions: np.ndarray) -> np.ndarray:
    """Build the feature matrix: size, vertical position, fill ratio and soft-binned contrast."""
    x1, y1, x2, y2, contrast, fill_ratio = regions.T
    log_width = np.log(x2 - x1) + 3
    log_height = np.log(y2 - y1) + 3
    size_features = [log_width, log_height, log_width**2 / 2, log_height**2 / 2]
    shape_features = [
        np.ones_like(fill_ratio),
        *size_features,
        y1 + y2 - 1,
        4 * (1 - fill_ratio),
    ]
    bins = np.maximum(
        1 - np.abs(contrast.clip(-128, 128)[:, None] - CONTRAST_KNOTS) / CONTRAST_STEP,
        0,
    )
    return np.column_stack([*shape_features, 4 * bins]).astype(np.float32)


def class_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the softmax over the classes, with the background last. `weights` may be a stack of several models."""
    logits = features @ weights
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class RegionDetector:
    class_ids: list[int]
    weights: np.ndarray
    image_size: int = DEFAULT_IMAGE_SIZE
    min_pixels: int = DEFAULT_MIN_PIXELS

    @classmethod
    def untrained(
        cls, class_ids: list[int], image_size: int, min_pixels: int
    ) -> RegionDetector:
        n_features = region_features(np.empty((0, N_DESCRIPTORS))).shape[1]
        return cls(
            class_ids,
            np.zeros((n_features, len(class_ids) + 1), np.float32),
            image_size,
            min_pixels,
        )

    @classmethod
    def from_json(cls, text: str | bytes) -> RegionDetector:
        state = json.loads(text)
        return cls(**state | {"weights": np.array(state["weights"], np.float32)})

    def to_json(self) -> str:
        return json.dumps({**vars(self), "weights": self.weights.tolist()})

    def __call__(self, pixels: np.ndarray) -> np.ndarray:
        """Return one row per region: its most likely class, its corners in pixels and the probability of that class."""
        regions = find_regions(pixels, self.image_size, self.min_pixels)
        probs = class_probabilities(region_features(regions), self.weights)[:, :-1]
        corners = regions[:, :4] * np.tile(pixels.shape[1::-1], 2)
        return np.column_stack(
            [np.array(self.class_ids)[probs.argmax(axis=1)], corners, probs.max(axis=1)]
        )
