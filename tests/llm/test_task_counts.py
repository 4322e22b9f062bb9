"""Small intermediate DataFrames must not launch one task per shuffle partition, since each task adds driver overhead."""

from boxframe.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows, settings, count_tasks_by_stage

N_PARTITIONS = 20
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": N_PARTITIONS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_few_near_duplicate_search_stages_use_all_shuffle_partitions(spark):
    text, actual = generate_text(1, 200), []
    docs_df = documents(spark, [(n, f"{text} ending{n // 2}") for n in range(60)])
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        task_counts = count_tasks_by_stage(
            spark,
            lambda: actual.extend(
                collect_sorted_rows(find_near_duplicate_groups(docs_df), "component_id")
            ),
        )
    assert actual == [(0,)] * 60
    assert sum(n_tasks >= N_PARTITIONS for n_tasks in task_counts) <= 20
