import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boxframe.frames import create_local_dataframe
from boxframe.llm import queries
from boxframe.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    with_group_error,
)
from boxframe.llm.walsh_search import nearest_entries, walsh_hadamard
from tests.llm.corpus import with_extra_columns
from tests.support import collect_sorted_rows


def reference_nearest_centroid(subvector, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_quantization(vectors, n_parts=8, n_entries=16, n_rounds=6):
    """Return product quantization codebooks and each vector's code and squared error. Vectors must be sorted by ID."""
    subvector_dim = -(-max(map(len, vectors), default=1) // n_parts) or 1
    padded_vectors = [
        vector + [0] * (n_parts * subvector_dim - len(vector)) for vector in vectors
    ]
    codebooks, nearest_by_subspace = [], []
    for start in range(0, n_parts * subvector_dim, subvector_dim):
        subvectors = [
            vector[start : start + subvector_dim] for vector in padded_vectors
        ]
        centroids = subvectors[:n_entries]
        for _ in range(n_rounds):
            assignments = [
                reference_nearest_centroid(subvector, centroids)[1]
                for subvector in subvectors
            ]
            clusters = [
                [subvector for subvector, k in zip(subvectors, assignments) if k == n]
                for n in range(len(centroids))
            ]
            centroids = [
                [sum(c) // len(c) for c in zip(*cluster)] or centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        codebooks.append(centroids)
        nearest_by_subspace.append(
            [
                reference_nearest_centroid(subvector, centroids)
                for subvector in subvectors
            ]
        )
    return codebooks, [
        (bytes(n for _, n in matches), sum(distance for distance, _ in matches))
        for matches in zip(*nearest_by_subspace)
    ]


def make_vectors_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "vec_id bigint, vector array<bigint>"
    ).repartition(3)


@pytest.mark.parametrize("size", [1, 2, 8, 32])
def test_walsh_basis_is_orthogonal_and_sequency_ordered(size):
    basis = walsh_hadamard(np.eye(size, dtype=np.int64)).T
    assert (basis @ basis.T == size * np.eye(size)).all()
    assert (np.diff(basis, axis=1) != 0).sum(axis=1).tolist() == list(range(size))


@settings(max_examples=200, deadline=None)
@given(st.data(), st.integers(1, 9), st.sampled_from([1, 3, 1000, 2**30, 2**63 - 1]))
def test_nearest_entries_matches_brute_force_search(data, dim, max_value):
    matrix_strategy = st.lists(
        st.lists(st.integers(-max_value, max_value), min_size=dim, max_size=dim),
        min_size=1,
        max_size=8,
    )
    subvectors = data.draw(matrix_strategy)
    centroids = data.draw(matrix_strategy)
    result = nearest_entries(np.array(subvectors), np.array(centroids))
    assert list(zip(result.distances.tolist(), result.entries.tolist())) == [
        reference_nearest_centroid(v, centroids) for v in subvectors
    ]


def test_prunes_most_centroids_early_on_smooth_data():
    smooth_vectors = (
        np.random.default_rng(1).integers(-50, 51, (2000, 16)).cumsum(axis=1)
    )
    result = nearest_entries(smooth_vectors, smooth_vectors[:64])
    assert result.distances.dtype == np.int64 and result.n_terms < 0.2 * 2000 * 64 * 16


@pytest.mark.parametrize("largest", [2, 5000])
def test_codes_match_reference_with_ties_duplicates_and_ragged_vectors(spark, largest):
    rng = random.Random(largest)
    rows = [
        (
            n // 2,
            [rng.randint(-largest, largest) for _ in range(rng.choice([0, 7, 11, 11]))],
        )
        for n in range(90)
    ]
    rows += [rows[3], rows[3], (None, [1] * 11)]
    vectors_df = with_extra_columns(
        make_vectors_df(spark, [*rows, (-1, None), (-2, [1, None])]), "code", "coded"
    )
    rows.sort(key=lambda row: (row[0] is None, row))
    expected_codebooks, codes = reference_quantization(
        [vector for _, vector in rows], n_parts=4, n_entries=5, n_rounds=3
    )

    codebooks = fit_codebooks(vectors_df, n_parts=4, n_entries=5, n_rounds=3)
    decoded_rows = decode_vectors(
        encode_vectors(vectors_df, codebooks), codebooks
    ).collect()
    assert codebooks.entries.tolist() == expected_codebooks
    assert Counter((r.vec_id, r.code, r.error) for r in decoded_rows) == Counter(
        (n, *c) for (n, _), c in zip(rows, codes)
    )
    for row in decoded_rows:
        assert row.coded == "coded" and row["a.b"] == "a.b"
        assert (
            sum((a - b) ** 2 for a, b in zip(row.vector + [0] * 12, row.decoded))
            == row.error
        )


def test_large_components_are_exact_and_error_is_null_on_int64_overflow(spark):
    vectors = [
        [2**63 - 1, -(2**63)],
        [5, 5],
        [2**63 - 2, -(2**63) + 3],
        [2**40, 0],
        [7, 2],
    ]
    expected_codebooks, codes = reference_quantization(vectors, n_parts=1, n_entries=2)
    vectors_df = make_vectors_df(spark, enumerate(vectors))
    codebooks = fit_codebooks(vectors_df, n_parts=1, n_entries=2)
    assert codebooks.entries.tolist() == expected_codebooks
    expected = [
        (n, code, error if error < 2**63 else None)
        for n, (code, error) in enumerate(codes)
    ]
    assert (
        collect_sorted_rows(
            encode_vectors(vectors_df, codebooks), "vec_id", "code", "error"
        )
        == expected
    )


def test_group_error_treats_null_keys_as_one_group(spark, either_plan):
    rows = [
        (1, 5),
        (1, 6),
        (None, 1),
        (None, 2),
        (2, None),
        (2, 1),
        (3, 2**62),
        (3, 2**62),
    ]
    errors_df = with_extra_columns(
        create_local_dataframe(spark, rows, "label int, error bigint"),
        "group_key",
        "total",
        "lane",
    )
    totals_df = with_group_error(errors_df, "label", "total")
    assert Counter(collect_sorted_rows(totals_df, "label", "total")) == {
        (1, 11): 2,
        (None, 3): 2,
        (2, None): 2,
        (3, None): 2,
    }
    assert set(collect_sorted_rows(totals_df, "group_key", "lane")) == {
        ("group_key", "lane")
    }


def test_empty_input_produces_no_centroids_or_codes(spark):
    empty_df = make_vectors_df(spark, [])
    codebooks = fit_codebooks(empty_df)
    assert (
        codebooks.sha256 == sha256().hexdigest()
        and encode_vectors(empty_df, codebooks).count() == 0
    )


def test_compressed_vectors_query_matches_reference(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = [
        row | {"label": None} if row["vec_id"] % 7 == 0 else row
        for row in table.sort_by("vec_id").to_pylist()
    ]
    invalid_vectors = [None, [None] * 64, [math.nan] * 64, [0.5] * 63 + [-math.inf]]
    invalid_rows = [
        {"vec_id": -n, "embedding": vector, "label": 1}
        for n, vector in enumerate(invalid_vectors, 1)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + invalid_rows, table.schema),
        tmp_path / "embeddings.parquet",
    )

    codebooks, codes = reference_quantization(
        [[math.floor(4096 * x) for x in row["embedding"]] for row in rows]
    )
    digest = sha256(
        ",".join(
            str(x)
            for centroids in codebooks
            for centroid in centroids
            for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, codes):
        error_by_label[row["label"]] += error
    expected = [
        (r["vec_id"], code.hex(), error, error_by_label[r["label"]], digest)
        for r, (code, error) in zip(rows, codes)
    ]
    assert (
        collect_sorted_rows(queries.compressed_vectors(spark, str(tmp_path)))
        == expected
    )


def test_codebooks_round_trip_through_parquet(spark, tmp_path):
    codebooks = Codebooks(np.random.default_rng(1).integers(-(2**62), 2**62, (3, 5, 2)))
    codebooks.as_table(spark).repartition(2).write.parquet(f"{tmp_path}/codebooks")
    stored_df = spark.read.parquet(f"{tmp_path}/codebooks")
    assert np.array_equal(Codebooks.from_table(stored_df).entries, codebooks.entries)
    assert Codebooks.from_table(stored_df.limit(0)).as_table(spark).isEmpty()
    for invalid_df in (
        stored_df.where("part != 1"),
        stored_df.union(stored_df.limit(1)),
    ):
        with pytest.raises(ValueError, match="exactly once"):
            Codebooks.from_table(invalid_df)
