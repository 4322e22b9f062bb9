"""Bounded samples for fitting models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` distinct rows, sampled and sorted by content hash. `df` is scanned twice.

    A prefilter keeps only about 2 * `max_rows` rows across all tasks, so the data collected does not grow with `df`.
    """
    n_rows = df.count()
    row_hash = xxhash64(*df.columns)
    return (
        df.where(pmod(row_hash, lit(n_rows + 1)) <= 2 * max_rows)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
