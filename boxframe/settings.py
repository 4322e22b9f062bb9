"""Configuration for a dataset's label and image paths."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from boxframe.functions.geometry import DEFAULT_IMAGE_DIMENSIONS, ImageSize
from boxframe.functions.plain_yaml import load_yaml

REQUIRED = ("train_label", "val_label", "train_images", "val_images")

# ${NAME:default} expands to the environment variable NAME, or to the default if NAME is unset.
_PLACEHOLDER = re.compile(r"\$\{(\w+):([^}]*)\}")


@dataclass(frozen=True)
class DatasetSettings:
    """Label and image paths for the train and val splits.

    A label path is a JSON file, a folder of JSON files, or a `.parquet` file table with a `split` column.
    A file or folder whose name ends in '.jsonl' or '.ndjson' contains one document per line.
    Image folders are relative to `root`, which is None when the images are stored in a `.parquet` file table.
    `root` and paths to JSON arrays may point inside an extracted archive's table as if it were a folder.
    """

    train_label: str
    val_label: str
    train_images: str
    val_images: str
    root: str | None = None
    frame: ImageSize = DEFAULT_IMAGE_DIMENSIONS

    def __post_init__(self) -> None:
        missing = [name for name in REQUIRED if not getattr(self, name)]
        if missing:
            raise ValueError(f"Missing required settings: {', '.join(missing)}")

    @property
    def image_folders(self) -> dict[str, str]:
        return {"train": self.train_images, "val": self.val_images}

    @classmethod
    def from_mapping(cls, config: Mapping[str, object]) -> DatasetSettings:
        """Build settings from the required paths and the optional `root`, `img_width` and `img_height` keys."""
        resolved = {
            key: _PLACEHOLDER.sub(
                lambda match: os.environ.get(*match.groups()), str(value)
            )
            for key, value in config.items()
            if value is not None
        }
        image_size = ImageSize(
            *(
                int(resolved.get(f"img_{dim}", size))
                for dim, size in DEFAULT_IMAGE_DIMENSIONS._asdict().items()
            )
        )
        return cls(
            *(resolved.get(name, "") for name in REQUIRED),
            resolved.get("root"),
            image_size,
        )

    @classmethod
    def from_file(cls, path: str) -> DatasetSettings:
        return cls.from_mapping(load_yaml(Path(path).read_text(encoding="utf-8")))
