"""Join and union helpers that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from boxframe.frames import collect_if_small
from boxframe.limits import BROADCAST_ROWS
from boxframe.schemas import quote_identifier, unique_column_name
from boxframe.session import shuffle_partitions

# Keys with at least this fraction of the rows are salted, so there are at most 200 hot keys.
HOT_KEY_SHARE = 0.005


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sum_by_key(keys: Sequence[str], *count_dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key across all inputs, using 0 where there are no values.

    This replaces a full outer join of counts with a single shuffle. Null is treated as a regular key.
    """
    unioned = union_all(*count_dfs)
    count_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join `df`, whose keys may be skewed, to a `lookup` table with few rows per key.

    Unless `table_rows` is given, `lookup` is counted first, so cache or materialize it if it is expensive. A small
    lookup is broadcast; otherwise the hot keys are salted. `how` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if lookup.isLocal() or (
        lookup.count() if table_rows is None else table_rows
    ) <= BROADCAST_ROWS.of(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return join_salted(df, lookup, on, how)


def filter_by_values(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Keep rows whose `column` is in the single-column `values`. Small value sets use predicate pushdown."""
    if (collected := collect_if_small(values)) is not None:
        return df.where(
            col(column).isin([value for (value,) in collected if value is not None])
        )
    return join_lookup(df, values.toDF(column), [column], "left_semi")


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with hot keys salted across all partitions, replicating their `lookup` rows for each salt."""
    key_hash = xxhash64(*on)
    (hot_keys,) = (
        df.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()
    )
    is_hot = key_hash.isin(hot_keys)
    salt_column, (row_salt, all_salts) = unique_column_name(df, "lane"), _salt_columns(
        df
    )
    salted = df.withColumn(salt_column, when(is_hot, row_salt).otherwise(0))
    replicated = lookup.withColumn(
        salt_column, explode(when(is_hot, all_salts).otherwise(array(lit(0))))
    )
    return salted.join(replicated, [*on, salt_column], how).drop(salt_column)


def cross_join_distinct(df: DataFrame, source: DataFrame, column: str) -> DataFrame:
    """Cross join `df` with the distinct values of `source[column]`, for reports that include zero counts."""
    values = source.select(column).distinct()
    if (collected := collect_if_small(values)) is not None:
        literals = lit([value for (value,) in collected]).cast(
            f"array<{dict(values.dtypes)[column]}>"
        )
        return df.withColumn(column, explode(literals))
    row_salt, all_salts = _salt_columns(df)
    replicated = values.withColumn("lane", explode(all_salts))
    return df.withColumn("lane", row_salt).join(replicated, "lane").drop("lane")


def _salt_columns(df: DataFrame) -> tuple[Column, Column]:
    """Return a per-row salt, hashed from the row's content so retries are deterministic, and the array of all salts."""
    n_salts = shuffle_partitions(df.sparkSession)
    hashable_columns = [
        quote_identifier(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    row_salt = pmod(xxhash64(*hashable_columns), lit(n_salts)).cast("int")
    return row_salt, sequence(lit(0), lit(n_salts - 1))
