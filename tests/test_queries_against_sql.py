"""Every built-in query that has a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from boxframe.plans.catalog import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def check(spark, name, data_dir) -> int:
    columns, expected = run_sql(SQL_STATEMENTS[name], data_dir)
    result_df = QUERIES[name](spark, str(data_dir))
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    return len(expected)


@pytest.fixture(scope="module", params=["road dataset", "odd rows"])
def comparisons(request, spark, data_root, odd_rows):
    """Return a completed future per selected query. Comparisons run concurrently, since one leaves most cores idle."""
    data_dir = odd_rows if request.param == "odd rows" else data_root / "sf0.01"
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir)
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "category_summary",
        "collate_batches",
        "export_coco_annotations",
        "export_prediction_files",
        "match_in_buckets",
        "merge_coco_files",
        "merge_label_deliveries",
        "profile_box_overlap",
        "stale_label_files",
        "validate_runs",
    ],
)
def test_large_data_plan_matches_reference_sql(spark, odd_rows, low_limits, name):
    assert check(spark, name, odd_rows) > 0
