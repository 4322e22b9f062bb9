"""Tests for connected components against a brute-force reference that iteratively merges sets."""

import random

from boxframe.frames import create_local_dataframe
from boxframe.operators.components import connected_components
from tests.brute_force import reference_connected_components
from tests.support import collect_sorted_rows, count_tasks_by_stage


def test_components_match_reference_for_long_chain_and_star(spark):
    nodes = random.Random(1).sample(range(1000), 400)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:]),
        (nodes[45], nodes[45]),
    ]
    expected = [
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    ]
    assert collect_sorted_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long"))
    ) == sorted(expected)


def test_unconverged_nodes_are_counted_once_per_iteration(spark):
    def count_stages(edges: list[tuple[int, int]]) -> int:
        return len(
            count_tasks_by_stage(
                spark,
                lambda: connected_components(
                    create_local_dataframe(spark, edges, "a long, b long")
                ),
            )
        )

    star_edges, chain_edges = [(1, 2), (1, 3)], [
        (1, 2),
        (2, 3),
    ]  # The chain becomes a star after one iteration.
    assert 0 < count_stages(chain_edges) - count_stages(star_edges) <= 4
