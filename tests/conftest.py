import os
from pathlib import Path

import pytest

from boxframe import limits
from boxframe.session import build_session
from tests.odd_dataset import generate_edge_case_tables
from tests.support import settings
from tests.tiny_dataset import write_tables

# Thresholds low enough that a few dozen rows trigger the query plans designed for billions.
LOW_LIMITS = {
    limits.HOT_KEY_ROWS.setting: 6,
    limits.SLICE_ROWS.setting: 4,
    limits.BROADCAST_ROWS.setting: 2,
    limits.MAX_INLINE_KEYS.setting: 1,
    limits.EXTENT_BYTES.setting: 50,
    limits.LARGE_FILE_BYTES.setting: 200,
    limits.TRUTH_PARTITION_ROWS.setting: 5,
    limits.TABLE_PARTITION_ROWS.setting: 40,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_rows(spark, tmp_path_factory) -> Path:
    """Return a data directory containing the synthetic edge case tables from `odd_dataset`."""
    return write_tables(
        spark, tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def low_limits(spark):
    with settings(spark, LOW_LIMITS):
        yield


@pytest.fixture(params=["plain plan", "spread plan"])
def either_plan(request):
    """Run a test once with the default limits and once with `LOW_LIMITS`."""
    if request.param == "spread plan":
        request.getfixturevalue("low_limits")
