"""Executors have the dependencies installed but not this package, so everything a task needs must ship with the job."""

import os
import subprocess
import sys
from pathlib import Path

import boxframe
from tests.support import write_files
from tests.tiny_dataset import make_solid_png

# Only the driver adds the package to sys.path. The Python workers start outside the package's directory.
APPLICATION_SCRIPT = """
import sys
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

sys.path.insert(0, sys.argv[1])
from boxframe.plans.catalog import all_queries
from boxframe.session import build_session
from boxframe.sources.picture_headers import scan_picture_headers

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "4", "spark.ui.showConsoleProgress": "false"})
assert spark.sparkContext.parallelize(["boxframe"], 1).map(find_spec).collect() == [None]
assert scan_picture_headers(spark, "pictures", "file_path LIKE 'x/%'").where("width = 3").count() == 7
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda name: all_queries()[name](spark, sys.argv[2]).collect(), sys.argv[3:]))
"""

QUERIES = "fetch_unlabelled_pictures load_pixel_batches merge_coco_files predict_images render_label_files".split()


def test_file_and_image_jobs_run_when_workers_cannot_import_package(
    data_root, tmp_path
):
    write_files(
        tmp_path / "pictures/x",
        dict.fromkeys(
            ["a.png", *(f"{n}/a.png" for n in range(6))], make_solid_png(3, 2)
        ),
    )
    args = [
        str(Path(boxframe.__file__).parents[1]),
        str(data_root / "sf0.01"),
        *QUERIES,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", APPLICATION_SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0, result.stderr[-3000:]
