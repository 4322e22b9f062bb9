"""Small random tables of edge-case rows. All data, including the corrupt files, is synthetic test data."""

import json
from collections.abc import Callable
from datetime import timedelta
from random import Random

from boxframe.functions.paths import label_folder
from boxframe.plans.road_dataset import IMAGE_FOLDERS
from tests.tiny_dataset import (
    CLASSES,
    NOON,
    make_annotation,
    make_exported_document,
    exported_object,
    make_solid_png,
    make_grey_jpeg,
    prediction,
    make_random_box,
)

NAMES = [
    "capture.jpg",
    "a.jpg",
    "a.JPG",
    "b.jpg.jpg",
    "c, d (1).jpg",
    "_DSC1.jpg",
    "é:*.jpg",
    "plain",
    "NA",
]
BOX_FILE_NAMES = [name.replace(".jpg", ".txt") for name in NAMES] + [
    "plain.txt",
    "b.jpg.txt",
    "a.TXT",
]
TEXTS = [
    "clear",
    "Clear",
    " clear",
    "NA",
    "None",
    "",
    None,
    'ramp, "north"',
    "two\r\nlines",
    "Straße",
    "night",
]


class RandomDataGenerator(Random):
    """Generates random values for dataset fields. Names are skewed: a third share the same value."""

    def name(self) -> str:
        return self.choice(NAMES + NAMES[:1] * 3)

    def category(self) -> str | None:
        return self.choice(
            [
                *CLASSES,
                "car",
                "car",
                "car",
                "car",
                "Car",
                "vélo",
                "",
                "background",
                None,
            ]
        )

    def split(self) -> str:
        return self.choice(["train", "val", "val"])

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def flags(self) -> tuple:
        return tuple(self.maybe(self.random() < 0.5) for _ in range(2))

    def corners(self) -> tuple:
        return tuple(
            self.maybe(coordinate, 0.02) for coordinate in make_random_box(self)
        )

    def thinned(self, value):
        """Return a copy of a JSON value with fields randomly dropped or set to null."""
        if isinstance(value, dict):
            return {
                key: self.thinned(child)
                for key, child in value.items()
                if self.random() > 0.03
            }
        if isinstance(value, list):
            return [self.maybe(self.thinned(child), 0.03) for child in value]
        return self.maybe(value, 0.03)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    dice = RandomDataGenerator(seed)
    return {
        "annotations": _generate_annotations(dice),
        "predictions": _predictions(dice),
        "label_json": [
            (f"{n}.json", dice.split(), NOON, body)
            for n, body in enumerate(
                _generate_json_bodies(dice, _generate_label_export)
            )
        ],
        "label_docs": _generate_label_documents(dice),
        "coco_files": [
            (f"{n}.json", dice.split(), body)
            for n, body in enumerate(
                _generate_json_bodies(dice, _generate_coco_document)
            )
        ],
        "label_files": _generate_label_files(dice),
        "prediction_files": [
            (name, NOON, _generate_box_file(dice, with_confidence=True))
            for name in BOX_FILE_NAMES
        ],
        "image_files": _generate_pictures(dice),
    }


def _generate_annotations(dice: RandomDataGenerator) -> list[tuple]:
    return [
        make_annotation(
            n,
            dice.corners(),
            dice.name(),
            dice.category(),
            dice.split(),
            dice.choice(TEXTS),
            dice.flags(),
        )
        for n in dice.sample(range(-5_000, 30_000), 160)
    ] + [
        make_annotation(40_000, [None] * 4, "unlabelled.jpg", None),
        make_annotation(40_001, (0, 0, 2000, 50), "only val.jpg", "trailer"),
        make_annotation(40_002, (0, 0, 128, 72), "fresh.jpg", "bus"),
    ]


def _predictions(dice: RandomDataGenerator) -> list[tuple]:
    confidences = [0, 0.1, 0.25, 0.5, 0.5, 0.55, 0.7, 1]
    categories = [*CLASSES, "car", "car", "car", None]
    runs = ["first", "Second", "été 2%"]
    return [
        prediction(
            n,
            make_random_box(dice),
            dice.choice(confidences),
            dice.name(),
            *map(dice.choice, (categories, runs)),
        )
        for n in dice.sample(range(30_000), 200)
    ] + [prediction(40_000, (0, 0, 5, 5), 0.1, "unknown.jpg", run="weak")]


def _generate_label_documents(dice: RandomDataGenerator) -> list[tuple]:
    def generate_label() -> tuple:
        return (
            dice.category(),
            dice.maybe((dice.choice(TEXTS), *dice.flags())),
            dice.maybe(dice.corners()),
        )

    documents = []
    for n in range(50):
        name = dice.choice([dice.name(), f"new{n % 7}.jpg"]).replace("plain", "other")
        saved_at = NOON + timedelta(hours=dice.choice([-13, 0, 11, 12, 40]))
        labels = dice.maybe(
            [dice.maybe(generate_label()) for _ in range(dice.choice([0, 1, 4, 12]))],
            0.15,
        )
        documents.append(
            (
                n,
                name,
                dice.split(),
                saved_at,
                n,
                dice.maybe(tuple(dice.choices(TEXTS, k=3))),
                labels,
            )
        )
    return dice.sample(documents + documents[:15], 65)


def _generate_json_bodies(
    dice: RandomDataGenerator, generate_payload: Callable[[RandomDataGenerator], object]
) -> list[str]:
    valid_bodies = [
        json.dumps(dice.thinned(generate_payload(dice)), indent=dice.choice([None, 1]))
        for _ in range(12)
    ]
    return [
        *valid_bodies,
        valid_bodies[0][:-1],
        valid_bodies[1] + " x",
        "",
        "[]",
        "{}",
        "null",
        "<html>upload failed</html>",
    ]


def _generate_label_export(dice: RandomDataGenerator) -> list:
    def generate_objects(n: int) -> list:
        return [
            exported_object(dice.category(), make_random_box(dice)) for _ in range(n)
        ]

    return [
        make_exported_document(
            dice.name(),
            dice.choice([None, [], generate_objects(2), generate_objects(6)]),
        )
        for _ in range(5)
    ]


def _generate_coco_document(dice: RandomDataGenerator) -> dict:
    boxes = [list(make_random_box(dice))[: dice.choice([3, 4, 4, 4])] for _ in range(8)]
    return {
        "images": [
            {
                "id": dice.randrange(5),
                "file_name": dice.name(),
                "width": 64,
                "height": n % 2,
            }
            for n in range(5)
        ],
        "annotations": [
            {"image_id": dice.randrange(5), "category_id": dice.randrange(4), "bbox": b}
            for b in boxes
        ],
        "categories": [
            {"id": dice.randrange(4), "name": dice.category()} for _ in range(4)
        ],
    }


def _generate_box_file(dice: RandomDataGenerator, with_confidence: bool = False) -> str:
    lines = []
    for _ in range(dice.choice([0, 3, 8, 12])):
        x1, y1, x2, y2 = make_random_box(dice)
        normalized_box = [
            (x1 + x2) / 2560,
            (y1 + y2) / 1440,
            (x2 - x1) / 1280,
            (y2 - y1) / 720,
        ]
        tokens = [
            dice.choice(["0", "1", "1", "1", "+1", "2", "7", "-1", "1.9"]),
            *map(str, normalized_box),
        ]
        if with_confidence:
            tokens.append(dice.choice(["0.5", ".75", "1e-05", "1."]))
        line = dice.choice([" ", "\t", "  "]).join(tokens)
        lines.append(
            dice.choice(
                [line] * 12
                + [f" {line}\t", f"{line} 3", line.replace(".", ","), "", "1 nan 1 1 1"]
            )
        )
    line_ending = dice.choice(["\n", "\r\n"])
    return line_ending.join(lines) + dice.choice(["", line_ending] if lines else [""])


def _sample_paths(
    dice: RandomDataGenerator, folders: list[str], names: list[str]
) -> list[str]:
    return [
        f"{folder}/{name}"
        for folder in folders
        for name in names
        if dice.random() < 0.85
    ]


def _generate_label_files(dice: RandomDataGenerator) -> list[tuple]:
    train_dir, val_dir = map(label_folder, IMAGE_FOLDERS.values())
    files = [
        (path, NOON, _generate_box_file(dice))
        for path in _sample_paths(dice, [train_dir, val_dir], BOX_FILE_NAMES)
    ]
    return [*files, (f"{val_dir}/fresh.txt", NOON, "0 0.05 0.05 0.1 0.1\n")]


def _generate_pictures(dice: RandomDataGenerator) -> list[tuple]:
    jpeg = make_grey_jpeg(160, 120, preview=make_grey_jpeg(8, 8))
    contents = [
        jpeg,
        jpeg,
        make_grey_jpeg(1280, 720),
        make_solid_png(150, 100),
        jpeg[:-9],
        jpeg[:40],
        make_solid_png(9, 9)[:20],
        b"",
    ]
    folders = [
        *IMAGE_FOLDERS.values(),
        f"{IMAGE_FOLDERS['val']}/unsorted",
        "data/roadset/images_old",
    ]
    return [
        (path, NOON, dice.choice(contents))
        for path in _sample_paths(dice, folders, NAMES)
    ]
