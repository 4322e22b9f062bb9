"""Deduplicate passages across documents using a sparse suffix array.

Suffixes are sampled only at minimisers, about one word in twenty (see `suffixes`), and sorted by their leading words
(the seed). Only suffixes that share a seed with a neighbour have their context loaded, are sorted further, and have
their matches extended left and right. For hot seeds that are too frequent for one task, extensions are matched by
aggregation instead.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode_outer,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from boxframe.frames import materialize_compact
from boxframe.limits import Limit
from boxframe.llm.arrays import text_batches, make_text_udf, whole_groups
from boxframe.llm.suffixes import (
    REMOVAL_SCHEMA,
    DOCUMENT_KEY,
    SparseSuffixes,
    matching_neighbours,
)

# Maximum number of suffixes with the same seed that a task compares. Does not affect results.
SUFFIXES_PER_SEED = Limit("spark.boxframe.suffixesPerSeed", 500)

_MAX_DOC_ID = (1 << 63) - 1


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from `text` every passage of at least `min_words` words that also occurs under a smaller `doc_id`.

    Adds `removed_words` and `removed_spans` (0-based start and length, in code points of the original text). Words are
    split on ASCII whitespace and compared exactly, by hash. A passage is removed with its trailing whitespace. Null,
    empty and short texts are left unchanged, as are repeats within a document. Rows with the same id and text count as
    one document and get the same result. Null ids sort last, and ties on id are broken by a hash of the text. Empty
    input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    suffixes = SparseSuffixes(min_words)
    key_columns = [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)),
        xxhash64("text"),
    ]
    keyed_rows = docs.select(*key_columns, struct("*")).toDF(*DOCUMENT_KEY, "row")
    texts = docs.select(*key_columns, "text").toDF(*DOCUMENT_KEY, "text")
    matches = _find_matching_suffixes(texts, suffixes)
    match_details = (
        matches.select(*DOCUMENT_KEY, "crowded")
        .join(
            _find_repeated_windows(
                _with_positions(texts, matches, "ordinary"), suffixes
            ),
            DOCUMENT_KEY,
            "left",
        )
        .join(
            _find_first_extensions(
                _with_positions(texts, matches, "crowded"), suffixes
            ),
            DOCUMENT_KEY,
            "left",
        )
    )
    original_text = col("row")["text"]
    affected_text = when(
        expr("repeats IS NOT NULL OR size(crowded) > 0"), original_text
    )
    removal = make_text_udf(suffixes.cut, REMOVAL_SCHEMA)(
        affected_text,
        "repeats.first_window",
        "repeats.n_windows",
        "crowded",
        "originals",
    )
    result = col("row").withField("text", coalesce("cut.text", original_text))
    for name in ("removed_words", "removed_spans"):
        result = result.withField(name, col("cut")[name])
    # Wrap the UDF in a generator (`explode_outer`) so that a downstream filter does not evaluate it a second time.
    with_removals = keyed_rows.join(match_details, DOCUMENT_KEY, "left").select(
        "row", explode_outer(array(removal)).alias("cut")
    )
    return with_removals.select(result.alias("row")).select("row.*")


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Apply `remove_repeated_passages`, keeping only the input columns and dropping rows that lose all their words."""
    other_columns = struct("*").withField("text", lit("")).alias("rest")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns), min_words
    )
    remaining = deduplicated.where(
        (col("removed_words") == 0) | col("text").rlike(r"\S")
    )
    return remaining.select(
        col("rest").withField("text", col("text")).alias("row")
    ).select("row.*")


def _map_arrow_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    value_schema: str,
    recut: Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = text_batches,
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(transform, recut(batches))

    return df.mapInArrow(
        transform_batches, f"doc bigint, variant bigint, {value_schema}"
    )


def _find_matching_suffixes(texts: DataFrame, suffixes: SparseSuffixes) -> DataFrame:
    """Return each document's suffix positions with a repeated seed, split into `ordinary` and `crowded` (hot seeds)."""
    sort_keys = ["seed", *DOCUMENT_KEY, "position"]
    suffix_array = (
        _map_arrow_batches(texts, suffixes.retain, "position int, seed bigint")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    match_neighbours = partial(matching_neighbours, max_run=SUFFIXES_PER_SEED.of(texts))
    matches_by_doc = _map_arrow_batches(
        suffix_array,
        match_neighbours,
        "positions array<int>, crowded boolean",
        recut=iter,
    ).groupBy(*DOCUMENT_KEY)
    return materialize_compact(
        matches_by_doc.agg(
            expr(
                "array_distinct(flatten(collect_set(positions) FILTER (WHERE NOT crowded))) AS ordinary"
            ),
            expr(
                "array_distinct(flatten(collect_set(positions) FILTER (WHERE crowded))) AS crowded"
            ),
        )
    )


def _with_positions(
    texts: DataFrame, matches: DataFrame, positions_column: str
) -> DataFrame:
    return texts.join(
        matches.select(*DOCUMENT_KEY, col(positions_column).alias("positions")).where(
            "size(positions) > 0"
        ),
        DOCUMENT_KEY,
    )


def _find_repeated_windows(
    matched_texts: DataFrame, suffixes: SparseSuffixes
) -> DataFrame:
    with_context = _map_arrow_batches(
        matched_texts,
        suffixes.surroundings,
        "position int, seed bigint, before binary, after binary",
    )
    suffix_array = with_context.repartition("seed").sortWithinPartitions(
        "seed", "after"
    )
    runs = _map_arrow_batches(
        suffix_array,
        suffixes.extend,
        "first_window int, n_windows int",
        recut=partial(whole_groups, key="seed"),
    )
    return runs.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("first_window", "n_windows")).alias("repeats")
    )


def _find_first_extensions(
    matched_texts: DataFrame, suffixes: SparseSuffixes
) -> DataFrame:
    """Return, for each document, the extensions of hot-seed suffixes that occur in no earlier document."""
    extensions = _map_arrow_batches(
        matched_texts, suffixes.extensions, "extension bigint"
    )
    first_seen = extensions.groupBy("extension").agg(
        F.min(struct(*DOCUMENT_KEY)).alias("first")
    )
    return (
        first_seen.select("first.*", "extension")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("extension").alias("originals"))
    )
