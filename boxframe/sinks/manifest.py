"""The YAML training manifest, which lists the image folders and maps class ids to names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boxframe.frames import create_local_dataframe
from boxframe.functions.plain_yaml import dump_yaml, load_yaml
from boxframe.storage import Folder, qualify_path

MANIFEST_NAME = "dataset.yaml"

# Sanity limit: no detector has this many classes, so exceeding it means the category column holds the wrong data.
MAX_CLASSES = 1_000_000


@dataclass(frozen=True)
class Manifest:
    path: str
    train: str
    val: str
    names: list[str]
    test: str | None = None

    @classmethod
    def describe(
        cls, train_images: str | None, val_images: str | None, class_ids: DataFrame
    ) -> Manifest:
        """Build a manifest rooted at the parent of the first 'images' component in the train folder path."""
        for split, folder in (("train", train_images), ("val", val_images)):
            if not folder:
                raise ValueError(f"The {split} split has no image folder")
        train_parts, val_parts = (
            folder.rstrip("/").split("/") for folder in (train_images, val_images)
        )
        if "images" not in train_parts:
            raise ValueError(
                f"The train folder {train_images!r} has no 'images' component"
            )
        names = [
            row.category for row in class_ids.sort("category_idx").take(MAX_CLASSES + 1)
        ]
        if len(names) > MAX_CLASSES:
            raise ValueError(f"A manifest cannot list more than {MAX_CLASSES} classes")
        depth = train_parts.index("images")
        root = "/" if train_parts[:depth] == [""] else "/".join(train_parts[:depth])
        return cls(
            root, "/".join(train_parts[depth:]), "/".join(val_parts[depth:]), names
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        return Folder(qualify_path(spark, folder)).exists(MANIFEST_NAME)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        entries = load_yaml(
            Folder(qualify_path(spark, folder)).read(MANIFEST_NAME).decode()
        )
        names = entries["names"] or []
        if isinstance(names, dict):
            names = [names[class_id] for class_id in range(len(names))]
        return cls(
            entries["path"],
            entries["train"],
            entries["val"],
            names,
            entries.get("test"),
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        entries = {
            "path": self.path,
            "train": self.train,
            "val": self.val,
            "test": self.test,
        }
        text = dump_yaml({**entries, "names": dict(enumerate(self.names))})
        Folder(qualify_path(spark, folder)).write(MANIFEST_NAME, text.encode())

    def class_names(self, spark: SparkSession) -> DataFrame:
        """Return the class ids and names as a DataFrame."""
        return create_local_dataframe(
            spark, list(enumerate(self.names)), "category_id BIGINT, category STRING"
        )

    def as_row(self, spark: SparkSession) -> DataFrame:
        schema = "root_path STRING, train_dir STRING, val_dir STRING, test_dir STRING, names ARRAY<STRING>"
        return create_local_dataframe(
            spark, [(self.path, self.train, self.val, self.test, self.names)], schema
        )
