"""Exact top-k search by integer inner product, with block-max pruning.

Vectors are stored in blocks of consecutive ids. A term is a signed dimension, and each block stores the maximum value
of every term. A query uses these maxima to compute a score upper bound per block, scans blocks in descending bound
order, and stops once the bound falls below its k-th score (Mallia, Suel and Tonellotto, "Faster Learned Sparse
Retrieval with Block-Max Pruning", 2024).

The same pruning is applied to shards before any data is replicated. A *shard* is a range of consecutive blocks searched
by one task. Each query first searches the shard with the highest upper bound, then only the shards whose bound is at
least the k-th score found there. Pruning is most effective when vectors with adjacent ids are similar.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    forall,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from boxframe.frames import materialize, spread_by
from boxframe.limits import Limit
from boxframe.llm.arrays import flat_lists, to_padded_matrix
from boxframe.operators.joins import join_lookup
from boxframe.operators.ranking import OrderedScan

# Approximate vectors per shard and queries per group. Each task searches one shard for one query group.
SHARD_VECTORS = Limit("spark.boxframe.shardVectors", 8192)
GROUP_QUERIES = Limit("spark.boxframe.groupQueries", 1024)

_NO_FLOOR = -(2**63)
_BLOCK = 32
_RUNS_PER_SHARD = 8


def quantize(embedding: str, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k_search(
    vectors: DataFrame, queries: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return up to `k` highest inner products per query, as query_id, rank (1-based), vec_id and score.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller vec_id.
    Rows with a null id, vector or component are dropped, duplicate ids keep the greatest vector, and shorter vectors
    are zero-padded. Raises OverflowError if a score might not fit in 64 bits. The result is empty if either input
    is empty.
    """
    shards = materialize(_with_shard(_prepare_vectors(vectors)))
    maxima = materialize(_term_maxima(shards))

    queries = _prepare_vectors(queries).withColumn("floor", lit(_NO_FLOOR))
    best_shard = max_by("shard", struct("bound", "shard")).alias("shard")
    initial_visits = materialize(
        _select_candidate_shards(queries, maxima, only_best=True)
        .groupBy("vec_id")
        .agg(best_shard)
    )
    initial_hits = materialize(
        _search_shards(shards, queries, initial_visits, k, skip_own_id)
    )

    kth_score = when(count("*") == k, F.min("score")).alias("kth_score")
    kth_scores = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(kth_score)
    min_score = coalesce("kth_score", "floor")
    thresholded_queries = materialize(
        queries.join(kth_scores, "vec_id", "left").withColumn("floor", min_score)
    )
    candidate_visits = _select_candidate_shards(
        thresholded_queries, maxima, only_best=False
    ).drop("bound")
    remaining_visits = materialize(
        candidate_visits.join(
            initial_visits.hint("merge"), initial_visits.columns, "left_anti"
        )
    )
    hits = initial_hits.union(
        _search_shards(shards, thresholded_queries, remaining_visits, k, skip_own_id)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _with_shard(vectors: DataFrame) -> DataFrame:
    """Assign shards by id range. Only the row counts of small id buckets are sorted, not the vectors."""
    shard_size = SHARD_VECTORS.of(vectors)
    bucketed = vectors.withColumn(
        "run", expr(f"vec_id div {max(shard_size // _RUNS_PER_SHARD, 1)}")
    )
    buckets = (
        OrderedScan.of(materialize(bucketed.groupBy("run").count()), [], ["run"])
        .sum_so_far(end=col("count"))
        .rows
    )
    return join_lookup(
        bucketed,
        materialize(buckets.selectExpr("run", f"(end - 1) div {shard_size} shard")),
        ["run"],
    ).drop("run")


def _term_maxima(shards: DataFrame) -> DataFrame:
    """Compute the `highest` and `lowest` value of each dimension per shard, zero-padding shorter vectors."""
    components = shards.selectExpr(
        "shard", "posexplode(concat(array(0L), vector)) AS (place, x)"
    )
    dim_stats = components.groupBy("shard", "place").agg(
        expr("struct(place, count(*) n, max(x) high, min(x) low) own")
    )
    shard_stats = dim_stats.groupBy("shard").agg(
        sort_array(collect_list("own")).alias("places")
    )
    # Position 0 is a sentinel prepended to every vector, so its count is the number of vectors in the shard.
    dimensions = "slice(places, 2, size(places))"
    padding = "if(each.n < places[0].n, 0, NULL)"
    return shard_stats.selectExpr(
        "shard",
        f"transform({dimensions}, each -> greatest(each.high, {padding})) AS highest",
        f"transform({dimensions}, each -> least(each.low, {padding})) AS lowest",
    )


def _select_candidate_shards(
    queries: DataFrame, maxima: DataFrame, only_best: bool
) -> DataFrame:
    """Pair each query's `vec_id` with the shards where `bound` >= `floor`, or the top shard per page if `only_best`."""
    n_pages = 1 + maxima.count() // SHARD_VECTORS.of(maxima)
    n_groups = 1 + queries.count() // GROUP_QUERIES.of(queries)
    paged_maxima = maxima.selectExpr(
        "*",
        f"shard % {n_pages} AS page",
        f"explode(sequence(0L, {n_groups - 1})) AS group",
    )
    group_expr = f"pmod(xxhash64(vec_id), {n_groups}) AS group"
    grouped_queries = queries.selectExpr(
        "vec_id",
        "vector",
        "floor",
        f"explode(sequence(0L, {n_pages - 1})) AS page",
        group_expr,
    )

    def route_queries(page: pa.Table, query_rows: pa.Table) -> pa.Table:
        highest = _to_padded_matrix(page, "highest")
        lowest = _to_padded_matrix(page, "lowest")
        visits = [np.zeros((3, 0), np.int64)]
        shards = page["shard"].to_numpy()
        max_abs = _max_abs_per_dimension(np.vstack([highest, lowest]))
        for query_id, query, min_score in _listed(query_rows):
            query, _ = _align_and_bound_query(query, max_abs)
            bounds = highest @ query.clip(min=0) + lowest @ query.clip(max=0)
            selected = (
                np.argsort(bounds, kind="stable")[-1:]
                if only_best
                else np.flatnonzero(bounds >= min_score)
            )
            visits.append(
                np.stack(
                    [
                        np.full(len(selected), query_id),
                        shards[selected],
                        bounds[selected],
                    ]
                )
            )
        return pa.table(list(np.hstack(visits)), ["vec_id", "shard", "bound"])

    return _cogroup(paged_maxima, grouped_queries, "page")(
        route_queries, "vec_id bigint, shard bigint, bound bigint"
    )


def _search_shards(
    shards: DataFrame, queries: DataFrame, visits: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Return the top `k` hits for each query-shard pair in `visits`. Hot shards are replicated per query group."""
    n_groups = ceil(count("*") / GROUP_QUERIES.of(visits)).alias("n_groups")
    group_counts = materialize(visits.groupBy("shard").agg(n_groups))
    replicas = join_lookup(shards, group_counts, ["shard"], "inner").selectExpr(
        "*", "explode(sequence(0, n_groups - 1)) group"
    )
    salted_visits = join_lookup(visits, group_counts, ["shard"], "inner").selectExpr(
        "*", "pmod(xxhash64(vec_id), n_groups) AS group"
    )

    def search_shard(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        index = BlockIndex(shard_rows)
        hits = [np.zeros((3, 0), np.int64)]
        for query_id, query, min_score in _listed(query_rows):
            ids, scores = index.search(
                query, k, query_id if skip_own_id else None, min_score
            )
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    routed_queries = salted_visits.join(
        queries.select("vec_id", "vector", "floor").hint("merge"), "vec_id"
    )
    return _cogroup(replicas, routed_queries, "shard")(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )


def _cogroup(
    stored: DataFrame, queries: DataFrame, key: str
) -> Callable[..., DataFrame]:
    """Cogroup both inputs on `key` and `group` and return `applyInArrow`. The inputs may share lineage."""
    keys = key, "group"
    left, right = (
        spread_by(df.toDF(*df.columns), *keys).groupBy(*keys)
        for df in (stored, queries)
    )
    return left.cogroup(right).applyInArrow


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    valid = typed.where("vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    return materialize(valid.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _to_padded_matrix(rows: pa.Table, column: str = "vector") -> np.ndarray:
    values, offsets = flat_lists(rows[column].combine_chunks())
    return to_padded_matrix(values, offsets, np.diff(offsets).max(initial=0))


def _listed(queries: pa.Table) -> Iterator[tuple[int, np.ndarray, int]]:
    return zip(
        queries["vec_id"].to_pylist(),
        _to_padded_matrix(queries),
        queries["floor"].to_pylist(),
    )


def _max_abs_per_dimension(matrix: np.ndarray) -> np.ndarray:
    return np.abs(matrix.astype(float)).max(axis=0, initial=0)


def _align_and_bound_query(
    query: np.ndarray, max_abs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the query padded or truncated to the length of `max_abs`, and an upper bound on its absolute score."""
    query = np.append(query, np.zeros(len(max_abs), np.int64))[: len(max_abs)]
    if (max_abs_score := max_abs @ np.abs(query.astype(float))) >= 2**63:
        raise OverflowError(
            "The inner products do not fit in 64 bits; use a smaller scale"
        )
    return query, max_abs_score


class BlockIndex:
    """Forward index and per-block term maxima for one shard."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        matrix = _to_padded_matrix(rows)
        n_blocks = -(-len(rows) // _BLOCK)
        self.n_blocks_read = 0
        self._largest = _max_abs_per_dimension(matrix)
        row_indices = np.arange(n_blocks * _BLOCK).reshape(n_blocks, _BLOCK)
        self._is_real = row_indices < len(rows)
        self._ids = rows["vec_id"].to_numpy().take(row_indices, mode="clip")
        forward_index = matrix.take(row_indices, axis=0, mode="clip")
        self._by_type = {
            np.int64: (
                forward_index,
                np.hstack([forward_index.max(axis=1), -forward_index.min(axis=1)]),
            )
        }

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None,
        min_score: int = _NO_FLOOR,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top `k` hits scoring at least `min_score`, reading blocks in growing batches."""
        query, max_abs_score = _align_and_bound_query(query, self._largest)
        forward_index, maxima = self._exact_for(max_abs_score)
        query = query.astype(forward_index.dtype)
        bounds = maxima @ np.maximum(np.append(query, -query), 0)
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds >= min_score)]
        batch_size = 2
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, forward_index.dtype)
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            self.n_blocks_read += len(blocks)
            new_ids = self._ids[blocks]
            new_scores = forward_index.take(blocks, axis=0) @ query
            is_candidate = self._is_real[blocks] & (
                excluded_id is None or new_ids != excluded_id
            )
            is_candidate &= new_scores >= (scores[-1] if len(ids) == k else min_score)
            ids = np.append(ids, new_ids[is_candidate])
            scores = np.append(scores, new_scores[is_candidate])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                pending = pending[bounds[pending] >= scores[-1]]
            batch_size *= 4
        return ids, scores.astype(np.int64)

    def _exact_for(self, max_abs_score: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in the fastest dtype that represents scores up to `max_abs_score` exactly."""
        dtype = (
            np.float32
            if max_abs_score < 2**24
            else np.float64 if max_abs_score < 2**52 else np.int64
        )
        if dtype not in self._by_type:
            self._by_type[dtype] = tuple(
                array.astype(dtype) for array in self._by_type[np.int64]
            )
        return self._by_type[dtype]
