import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from boxframe.frames import create_local_dataframe
from boxframe.llm import queries, search
from boxframe.llm.search import (
    GROUP_QUERIES,
    SHARD_VECTORS,
    BlockIndex,
    quantize,
    top_k_search,
)
from tests.llm.corpus import with_extra_columns
from tests.support import collect_sorted_rows, settings

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        negated_scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -negated_score)
            for rank, (negated_score, i) in enumerate(sorted(negated_scores)[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("largest", [2, 10**4, 10**9])
def test_top_k_matches_reference_with_ties_and_edge_cases(spark, largest):
    rng = random.Random(largest)
    vectors = {
        i: [rng.randint(-largest, largest) for _ in range(4)] for i in range(-100, 300)
    }
    vectors |= {i: [1, 1, -1, 0] for i in range(300, 500)} | {
        500: [],
        510: [0, 0, 0, 0],
        520: [2],
        530: [1, 0, 0, 0, 9],
    }
    edge_case_rows = [
        (None, [9, 9]),
        (540, None),
        (550, [1, None]),
        (7, vectors[7]),
        (520, [1]),
    ]
    vectors_df = with_extra_columns(
        create_local_dataframe(
            spark, [*vectors.items(), *edge_case_rows], VECTOR_SCHEMA
        ),
        "shard",
        "score",
    )
    with settings(spark, {SHARD_VECTORS.setting: 250, GROUP_QUERIES.setting: 25}):
        actual = collect_sorted_rows(
            top_k_search(vectors_df, vectors_df.where("vec_id % 10 = 0"), 7)
        )
    assert actual == reference_top_k(vectors, [i for i in vectors if i % 10 == 0], 7)


def test_handles_fewer_than_k_vectors_and_empty_inputs(spark):
    vectors_df = create_local_dataframe(spark, [(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    assert collect_sorted_rows(
        top_k_search(vectors_df, vectors_df.limit(1), 5, skip_own_id=False)
    ) == [(1, 1, 1, 1), (1, 2, 2, -3)]
    assert (
        collect_sorted_rows(top_k_search(vectors_df.limit(0), vectors_df, 5))
        == collect_sorted_rows(top_k_search(vectors_df, vectors_df.limit(0), 5))
        == []
    )


def test_shard_upper_bound_accounts_for_zero_padded_vectors(spark):
    vectors_df = create_local_dataframe(
        spark,
        [(1, [-1]), (2, [-1]), (3, [-9]), (4, []), (5, []), (6, [])],
        VECTOR_SCHEMA,
    )
    with settings(spark, {SHARD_VECTORS.setting: 2}):
        assert collect_sorted_rows(
            top_k_search(
                vectors_df, create_local_dataframe(spark, [(0, [1])], VECTOR_SCHEMA), 1
            )
        ) == [(0, 1, 4, 0)]


def test_prunes_blocks_below_kth_score():
    rng = np.random.default_rng(1)
    clustered = np.repeat(rng.integers(-50, 50, (100, 16)), 64, axis=0) + rng.integers(
        -2, 3, (6400, 16)
    )
    index = BlockIndex(
        pa.table({"vec_id": np.arange(6400), "vector": clustered.tolist()})
    )
    _, scores = index.search(clustered[777], 10, None)
    assert scores.tolist() == sorted(clustered @ clustered[777], reverse=True)[:10]
    assert index.n_blocks_read <= 10


def test_prunes_shards_that_cannot_contain_top_k_results(spark, monkeypatch):
    rng = np.random.default_rng(1)
    original_search_shards = search._search_shards
    probe_counts = []
    clustered = np.repeat(rng.integers(-50, 50, (40, 16)), 64, axis=0) + rng.integers(
        -2, 3, (2560, 16)
    )
    vectors = dict(enumerate(clustered.tolist()))
    vectors_df = create_local_dataframe(spark, list(vectors.items()), VECTOR_SCHEMA)
    monkeypatch.setattr(
        search,
        "_search_shards",
        lambda *args: probe_counts.append(args[2].count())
        or original_search_shards(*args),
    )
    with settings(spark, {SHARD_VECTORS.setting: 64}):
        actual = collect_sorted_rows(
            top_k_search(vectors_df, vectors_df.where("vec_id % 40 = 0"), 10)
        )
    assert actual == reference_top_k(vectors, list(range(0, 2560, 40)), 10)
    assert probe_counts[0] == 64 and sum(probe_counts) < 2 * 64


def test_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        BlockIndex(pa.table({"vec_id": [1], "vector": [[2**40]]})).search(
            np.array([2**40]), 1, None
        )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0],),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        (None,),
        ([],),
    ]
    actual = (
        create_local_dataframe(spark, rows, "embedding array<float>")
        .select(quantize("embedding", 64))
        .collect()
    )
    assert [vector for (vector,) in actual] == [[32, -1, 0], None, None, None, None, []]


def test_nearest_vectors_query_matches_reference(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    expected = reference_top_k(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert collect_sorted_rows(queries.nearest_vectors(spark, sample_dir)) == expected
