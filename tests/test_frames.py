import pytest

from boxframe.frames import materialize_compact


@pytest.mark.parametrize(
    ("n_rows", "fewest", "most"), [(0, 1, 1), (100, 1, 1), (400_000, 4, 20)]
)
def test_materialize_compact_preserves_rows_and_scales_partitions_with_data_size(
    spark, n_rows, fewest, most
):
    df = spark.range(n_rows, numPartitions=40).selectExpr("id", "xxhash64(id) AS noise")
    compacted_df = materialize_compact(df)
    checksum_exprs = ["count(*)", "sum(id)", "bit_xor(noise)"]
    assert fewest <= compacted_df.rdd.getNumPartitions() <= most
    assert (
        compacted_df.selectExpr(*checksum_exprs).first()
        == df.selectExpr(*checksum_exprs).first()
    )
