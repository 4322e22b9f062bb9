"""Near-duplicate document clustering using an inverted-index join on MinHash signatures.

1. Exact deduplication: documents with identical shingle sets are represented by the one with the smallest id.
2. Prefix filtering: each document is indexed under every (position, value) of its signature. Any pair that reaches the
   collision threshold shares one of their rarest postings (the *prefix*), so documents with no shared prefix posting
   are pruned.
3. Blocking: the remaining *candidates* are partitioned into *cells* of bounded size, co-locating those that share
   prefix postings. Each cell merges its posting lists, counts collisions and verifies matches against the full shingle
   sets (see `minhash.TileJoin`).
4. Cross-cell matching: if a posting list still spans different components in different cells, those documents are
   compared too, so blocking loses no matches.

A task emits only the edges needed to connect its documents, so a group of n near-duplicates costs roughly O(n).
Before step 4, each document's *cell-exclusive* shingles (those found in no other cell) are counted. The count gives an
upper bound on its similarity, so pages that share a template but have too much unique text are never compared. Only a
document that passes this bound for a group yet matches none of its members has to be compared with the whole group.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    mode,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from boxframe.frames import materialize_compact, spread_by
from boxframe.limits import Limit
from boxframe.llm.arrays import run_bounds, text_batches, make_text_udf, whole_groups
from boxframe.llm.minhash import (
    N_PERMUTATIONS,
    SUMMARY_SCHEMA,
    SimilaritySettings,
    TileJoin,
    build_inverted_index,
    summarize,
)
from boxframe.operators.components import connected_components
from boxframe.operators.joins import join_lookup, union_all

# Target number of documents per cell; a long document counts as several. Does not affect results.
CELL_DOCUMENTS = Limit("spark.boxframe.cellDocuments", 400)
_SHINGLES_PER_DOCUMENT = 1000
# When a neighbourhood is split, one in this many documents is replicated to a second cell to connect the cells.
_VISITOR_RATIO = 8
# Documents that share a posting list of at most this length are likely near-duplicates, so they are co-located.
_FAMILY_DOCUMENTS = 16


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component, and `kept` is true for that id only.
    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. A text shorter than
    a shingle yields one shingle; a null text or one without words matches nothing. Rows with the same id are treated
    as one document, using the text with the largest hash. Rows with a null id and extra columns are ignored.
    Empty input returns no rows.
    """
    return _compute_groups(docs, similarity).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unmodified row per group from `find_near_duplicate_groups`, plus all rows with a null id."""
    kept_keys = (
        _compute_groups(docs, similarity).where("kept").select("doc_id", "variant")
    )
    keyed_rows = docs.select("doc_id", _variant_hash(), struct("*").alias("row"))
    deduplicated = keyed_rows.dropDuplicates(kept_keys.columns).join(
        kept_keys, kept_keys.columns, "left_semi"
    )
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))


def _variant_hash() -> Column:
    return xxhash64("text").alias("variant")


def _compute_groups(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    texts = (
        docs.select(col("doc_id").cast("bigint"), _variant_hash(), "text")
        .toDF("doc_id", "variant", "text")
        .dropna(subset="doc_id")
    )
    summary = make_text_udf(partial(summarize, similarity=similarity), SUMMARY_SCHEMA)(
        "text"
    )
    row_summaries = texts.select(
        "doc_id", struct("variant", summary.alias("set")).alias("row")
    )
    summaries = materialize_compact(
        row_summaries.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.variant", "row.set.*")
    )

    non_empty = summaries.where("n_shingles > 0")
    exact_duplicates = _find_identical_shingle_sets(non_empty)
    prefixes = _find_shared_prefixes(
        join_lookup(
            non_empty, exact_duplicates.select("doc_id"), ["doc_id"], "left_anti"
        ),
        similarity,
    )
    candidate_texts = join_lookup(
        texts, prefixes.select("doc_id", "variant"), ["doc_id", "variant"], "left_semi"
    )
    candidates = materialize_compact(
        _with_cells(prefixes).join(
            candidate_texts.drop("variant").dropDuplicates(["doc_id"]), "doc_id"
        )
    )

    cell_tiles = candidates.selectExpr(
        "explode(cells) AS tile",
        "doc_id AS side",
        "doc_id AS component",
        "prefix",
        "text",
    )
    cell_components = connected_components(_links(cell_tiles, similarity))
    cross_cell_edges = _links(
        _build_comparison_tiles(candidates, cell_components, similarity), similarity
    )
    components = connected_components(
        exact_duplicates.union(cell_components).union(cross_cell_edges)
    )
    return summaries.join(
        components.toDF("doc_id", "smallest"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "variant",
        "n_shingles",
        "coalesce(smallest, doc_id) AS component_id",
        "smallest IS NULL AS kept",
    )


def _find_identical_shingle_sets(summaries: DataFrame) -> DataFrame:
    """Map each document that duplicates an earlier shingle set to `first`, the smallest id with that set."""
    digest_groups = summaries.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    representatives = materialize_compact(digest_groups.where("size > 1").drop("size"))
    members = join_lookup(
        summaries.select("doc_id", "digest"), representatives, ["digest"], "inner"
    )
    return materialize_compact(
        members.where("doc_id != first").select("doc_id", "first")
    )


def _find_shared_prefixes(
    summaries: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the documents that pass the prefix filter, each with the shared postings of its `prefix`.

    `label` is the smallest id in those posting lists, and `family` is the smallest id in the short ones.
    """
    postings = summaries.select("doc_id", explode("signature").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("first"), count("*").alias("size")
    )
    # Singleton posting lists only need a count per document, so collapse them under a null key.
    by_first_doc = key_stats.groupBy("first", expr("if(size > 1, key, NULL) AS key"))
    key_counts = materialize_compact(by_first_doc.agg(F.sum("size").alias("size")))
    pruned_ids = key_counts.where(
        f"key IS NULL AND size >= {similarity.prefix_length}"
    ).select(col("first").alias("doc_id"))
    candidate_ids = materialize_compact(
        summaries.select("doc_id").join(pruned_ids, "doc_id", "left_anti")
    )

    doc_columns = ["doc_id", "variant", "n_shingles"]
    candidates = join_lookup(summaries, candidate_ids, ["doc_id"], "left_semi")
    shared_postings = join_lookup(
        candidates.select(*doc_columns, explode("signature").alias("key")),
        key_counts.dropna(),
        ["key"],
        "inner",
    )
    rarest_first = sort_array(collect_list(struct("size", "key", "first")))
    n_unshared = N_PERMUTATIONS - count("*").cast("int")
    prefix = F.slice(rarest_first, 1, similarity.prefix_length - n_unshared)
    prefixes = shared_postings.groupBy(*doc_columns).agg(prefix.alias("lists"))
    family = f"least(doc_id, array_min(filter(lists, list -> list.size <= {_FAMILY_DOCUMENTS}).first)) AS family"
    label = "array_min(lists.first) AS label"
    return materialize_compact(
        prefixes.selectExpr(*doc_columns, "lists.key AS prefix", label, family)
    )


def _with_cells(prefixes: DataFrame) -> DataFrame:
    """Assign each candidate a `weight`, a `neighbourhood` and `cells` (its primary cell plus an optional replica).

    The `neighbourhood` is the smallest label in the document's prefix posting lists. Large ones are split by `family`.
    """
    postings = prefixes.select("doc_id", "label", explode("prefix").alias("key"))
    label_ranges = postings.groupBy("key").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    multi_label_keys = materialize_compact(
        label_ranges.where("lowest < highest").drop("highest")
    )
    propagated_labels = join_lookup(postings, multi_label_keys, ["key"], "inner")
    labelled = prefixes.join(
        propagated_labels.groupBy("doc_id").agg(F.min("lowest").alias("lowest")),
        "doc_id",
        "left",
    )
    weight = f"greatest(1, n_shingles / {_SHINGLES_PER_DOCUMENT}) AS weight"
    neighbourhood = "least(label, lowest) AS neighbourhood"
    assigned = materialize_compact(
        labelled.selectExpr(
            "doc_id", "n_shingles", "prefix", "family", neighbourhood, weight
        )
    )

    primary_cell = _block_id(draw=1)
    replica_cell = _block_id(draw=2)
    is_replicated = pmod(xxhash64("doc_id"), lit(_VISITOR_RATIO)) == 0
    cells = array_distinct(
        array(primary_cell, when(is_replicated, replica_cell).otherwise(primary_cell))
    )
    return _with_block_counts(assigned).select(*assigned.columns, cells.alias("cells"))


def _with_block_counts(docs: DataFrame) -> DataFrame:
    """Add `n_blocks`, the number of cell-sized blocks needed for the given documents in each neighbourhood."""
    n_blocks = ceil(F.sum("weight") / CELL_DOCUMENTS.of(docs)).alias("n_blocks")
    block_counts = materialize_compact(
        docs.groupBy("neighbourhood").agg(n_blocks).where("n_blocks > 1")
    )
    return join_lookup(docs, block_counts, ["neighbourhood"]).fillna(1, "n_blocks")


def _block_id(draw: int) -> Column:
    return xxhash64("neighbourhood", pmod(xxhash64("family", lit(draw)), "n_blocks"))


def _build_comparison_tiles(
    candidates: DataFrame, components: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles for candidate pairs not resolved by a shared cell, a shared component or the similarity bound."""
    assigned = _with_cores(candidates, components)
    texts = candidates.select("doc_id", "text")
    unresolved = materialize_compact(
        assigned.join(
            _find_unresolved_postings(assigned).select("doc_id").distinct(), "doc_id"
        )
    )
    exclusive_counts = _count_cell_exclusive_shingles(
        join_lookup(texts, unresolved.select("doc_id", "cell"), ["doc_id"], "inner"),
        similarity,
    )
    # `n_spare` is the most cell-exclusive shingles a match can have if it shares all this document's non-exclusive ones.
    n_spare = expr(
        f"{100 - similarity.percent} * (n_shingles - n_own) div {similarity.percent} - n_own"
    )
    with_bounds = (
        unresolved.join(exclusive_counts, "doc_id", "left")
        .fillna(0, "n_own")
        .withColumn("n_spare", n_spare)
    )
    members = _with_comparison_units(
        materialize_compact(with_bounds.where("n_spare >= 0"))
    )
    tile_units = _find_candidate_unit_pairs(members).selectExpr(
        "xxhash64(units) AS tile", "explode(units) AS unit"
    )
    member_texts = members.join(texts, "doc_id")
    return member_texts.join(tile_units, "unit").selectExpr(
        "tile", "cell AS side", "component", "prefix", "text"
    )


def _with_cores(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Add each candidate's primary `cell`, `component` and `core` (the component if largest in the cell, else null)."""
    assigned = candidates.drop("text").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    assigned = assigned.withColumns(
        {"cell": col("cells")[0], "component": coalesce("component", "doc_id")}
    )
    largest = mode("component", deterministic=True).over(Window.partitionBy("cell"))
    return materialize_compact(
        assigned.withColumn("core", when(col("component") == largest, col("component")))
    )


def _find_unresolved_postings(members: DataFrame) -> DataFrame:
    """Return postings whose list spans different components and cells, with its most frequent core as `leading`."""
    postings = members.withColumn("key", explode("prefix")).drop("prefix", "cells")
    by_core = postings.groupBy("key", "core").agg(
        count("core").alias("n"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    key_stats = by_core.groupBy("key").agg(
        expr("max(struct(n, core)).core AS leading"),
        expr("min(low) < max(high) AND (count(*) > 1 OR max(n) = 0) AS is_open"),
    )
    return join_lookup(
        postings,
        materialize_compact(key_stats.where("is_open").drop("is_open")),
        ["key"],
        "inner",
    )


def _count_cell_exclusive_shingles(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Count each document's shingles that occur in no other cell as `n_own`, omitting documents with none.

    Document ids are collected per cell, which bounds the list size. The global aggregation only counts cells.
    """

    def index_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(text_batches(batches), "cell"):
            for start, end in pairwise(run_bounds(batch["cell"].to_numpy())):
                yield build_inverted_index(batch[start:end], similarity)

    sorted_texts = spread_by(texts, "cell").sortWithinPartitions("cell")
    cell_index = sorted_texts.mapInArrow(
        index_cells, "shingle bigint, holders array<bigint>"
    )
    shingle_stats = cell_index.groupBy("shingle").agg(
        any_value("holders").alias("holders"), count("*").alias("n_cells")
    )
    exclusive_postings = shingle_stats.where("n_cells = 1").select(
        explode("holders").alias("doc_id")
    )
    return exclusive_postings.groupBy("doc_id").agg(count("*").alias("n_own"))


def _with_comparison_units(members: DataFrame) -> DataFrame:
    """Add `unit`, which groups the documents that are sent to comparison tiles together.

    Each cell's core is one unit. The rest of a neighbourhood is packed into as few units as possible, since each
    of them may have to be compared with every cell.
    """
    cores = members.where("core IS NOT NULL").withColumn("unit", xxhash64("cell"))
    return cores.union(
        _with_block_counts(members.where("core IS NULL")).select(
            *members.columns, _block_id(draw=3)
        )
    )


def _find_candidate_unit_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs of `units` that share an unresolved posting list and pass each other's similarity bound.

    Pairs of cores from the same component are excluded. In any remaining pair, one unit is outside the list's leading
    core (`is_stray`), and the one with fewer cell-exclusive shingles has `n_own <= n_spare`. Both filters are applied
    before the join, so a posting list costs no more than the pairs it can produce.
    """
    unit_postings = materialize_compact(
        _find_unresolved_postings(members)
        .groupBy(
            "key", "core", "unit", expr("(core = leading) IS NOT TRUE AS is_stray")
        )
        .agg(F.min("n_own").alias("n_own"), F.max("n_spare").alias("n_spare"))
    )

    def self_join_on_key(left_filter: str, right_filter: str) -> DataFrame:
        unit_struct = "struct(core, unit, n_own, n_spare)"
        left = unit_postings.where(left_filter).selectExpr("key", f"{unit_struct} AS a")
        return join_lookup(
            left,
            unit_postings.where(right_filter).selectExpr("key", f"{unit_struct} AS b"),
            ["key"],
            "inner",
        )

    within_bound = "n_own <= n_spare"
    pairs = union_all(
        self_join_on_key("true", f"is_stray AND {within_bound}"),
        self_join_on_key(within_bound, "is_stray"),
    )
    candidate_pairs = pairs.where(
        "(a.core = b.core) IS NOT TRUE AND a.n_own <= b.n_spare AND b.n_own <= a.n_spare"
    )
    return candidate_pairs.selectExpr(
        "array_sort(array_distinct(array(a.unit, b.unit))) AS units"
    ).distinct()


def _links(rows: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return edges between components connected by verified matches. Each tile emits fewer edges than it has rows."""

    def join_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(text_batches(batches), "tile"):
            merged = TileJoin(batch, similarity).merged_components()
            edges = pa.record_batch(
                [batch["component"], merged], ["component", "merged"]
            )
            yield edges.filter(batch["component"].to_numpy() != merged)

    sorted_rows = spread_by(rows, "tile").sortWithinPartitions("tile")
    return sorted_rows.mapInArrow(join_tiles, "component bigint, merged bigint")
