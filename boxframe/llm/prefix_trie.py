"""Build a prefix trie over conversation turns and measure the tokens saved by prefix sharing.

Each node is a distinct prefix of turns, and its *members* are the conversations that start with it. A node is keyed by
the smallest `conv_id` among its members and its `depth`, which together also locate its last turn.

Texts are reduced to digests at scan time. A prefix is identified by the running sum of 128-bit hashes of (position,
turn). Unlike a hash chain, the sum can be computed in slices, so conversations can be arbitrarily long.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    lpad,
    max_by,
    md5,
    shiftright,
    sort_array,
    unhex,
    xxhash64,
)

from boxframe.frames import materialize_as_parquet
from boxframe.llm.text_columns import count_words, null_to_empty
from boxframe.llm.tree_contraction import subtree_totals
from boxframe.operators.joins import join_lookup, union_all
from boxframe.operators.ranking import OrderedScan, with_position
from boxframe.operators.rowwise import map_rows
from boxframe.schemas import require_columns

_TURN_ORDER = ["turn", "role", "digest"]

# Hashes are summed in four 32-bit lanes so that the 64-bit sums do not overflow for up to two billion turns.
_LANES = [f"lane_{n}" for n in range(4)]

# Ids that differ only in this many low bits are concatenated into one chunk before a node's chunks are combined.
_PIECE_BITS = 14


class PrefixTrie(NamedTuple):
    nodes: DataFrame
    """One row per node: `conv_id`, `depth`, `parent_conv_id` (null at the root), the last turn's `role` and `n_words`,
    `n_convs`, `n_children`, and two subtree totals that include the node itself: `n_leaves` and `saved_tokens`, the
    sum of (n_convs - 1) * n_words.
    """
    ends: DataFrame
    """One row per conversation (`member_id`), with the `conv_id` and `depth` of its terminal node."""


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie of the conversations in `turns` (conv_id, turn, role, text), with an empty root at depth 0.

    `conv_ids` may list additional conversations, which have no turns and end at the root. Turns are ordered by `turn`
    (nulls first), then by role and the MD5 of the text. Duplicate rows count as separate turns, and a null role or
    text is treated as empty. Rows with a null `conv_id` and extra columns are ignored. If there are no conversations,
    the trie has no nodes, not even a root.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    prefixes = _prefixes(turns)
    conv_rows = (
        prefixes
        if conv_ids is None
        else union_all(prefixes, conv_ids.select(col("conv_id").cast("bigint")))
    )
    root_columns = {
        "prefix": _prefix_key([lit(0).cast("bigint")] * len(_LANES)),
        "depth": lit(0),
        "n_words": lit(0),
    }
    all_prefixes = union_all(
        prefixes,
        conv_rows.select("conv_id").dropna().distinct().withColumns(root_columns),
    )

    nodes = _aggregate_trie_nodes(all_prefixes)
    forest = nodes.selectExpr(
        "struct(conv_id, depth) AS node",
        "if(depth > 0, struct(parent_conv_id AS conv_id, depth - 1 AS depth), NULL) AS parent",
        "n_children",
        "if(n_children = 0, 1, 0) AS n_leaves",
        "(n_convs - 1) * n_words AS saved_tokens",
    )
    totals = subtree_totals(forest, ["n_leaves", "saved_tokens"]).select(
        "node.*", "n_leaves", "saved_tokens"
    )
    terminal_prefixes = all_prefixes.groupBy(col("conv_id").alias("member_id")).agg(
        max_by("prefix", "depth").alias("prefix")
    )
    return PrefixTrie(
        nodes.drop("prefix").join(totals.hint("merge"), ["conv_id", "depth"]),
        join_lookup(
            terminal_prefixes,
            nodes.select("prefix", "conv_id", "depth"),
            ["prefix"],
            "inner",
        ).drop("prefix"),
    )


def with_turn_texts(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `text` of each node's last turn, which is null only at the root.

    `nodes` may be any subset of the trie built from `turns`; no rows are added or dropped. The full set of nodes then
    contains every conversation, with each shared prefix stored once.
    """
    require_columns(turns, ["conv_id", "turn", "role", "text"], "conversations")
    numbered = with_position(
        _hash_turns(turns, null_to_empty("text").alias("text")),
        ["conv_id"],
        _TURN_ORDER,
        "depth",
    )
    texts = numbered.select("conv_id", "depth", "text").hint("merge")
    return nodes.drop("text").join(texts, ["conv_id", "depth"], "left")


def _hash_turns(turns: DataFrame, extra_column: Column) -> DataFrame:
    role = null_to_empty("role").alias("role")
    digest = unhex(md5(null_to_empty("text"))).alias("digest")
    return turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"), "turn", role, digest, extra_column
    )


def _prefixes(turns: DataFrame) -> DataFrame:
    """Return each turn's `depth`, the key of the `prefix` ending at that turn, and the key of its `parent` prefix."""
    hashed_turns = _hash_turns(turns, count_words("text").alias("n_words"))
    numbered = OrderedScan.of(
        materialize_as_parquet(hashed_turns), ["conv_id"], _TURN_ORDER
    ).sum_so_far(depth=lit(1))
    lane_hashes = {
        lane: shiftright(xxhash64(lit(lane), "depth", "role", "digest"), 32)
        for lane in _LANES
    }
    by_depth = OrderedScan(
        numbered.sliced, numbered.n_slices, ["conv_id"], ["depth"], numbered.is_dealt
    )
    prefix = _prefix_key([col(lane) for lane in _LANES]).alias("prefix")
    parent = _prefix_key(
        [col(lane) - lane_hash for lane, lane_hash in lane_hashes.items()]
    ).alias("parent")
    return materialize_as_parquet(
        by_depth.sum_so_far(**lane_hashes).rows.select(
            "conv_id", "depth", prefix, parent, "role", "n_words"
        )
    )


def _prefix_key(lane_sums: list[Column]) -> Column:
    """Pack the low 32 bits of each lane sum into a 16-byte key."""
    return concat(
        *(
            unhex(lpad(F.hex(total.bitwiseAND(0xFFFFFFFF)), 8, "0"))
            for total in lane_sums
        )
    )


def _aggregate_trie_nodes(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefixes into one row per node, with its parent and child count.

    Only a parent with several members can have a different `conv_id` from its child, so only those are looked up.
    """
    member_aggs = F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    nodes = materialize_as_parquet(
        prefixes.groupBy("prefix", "parent", "depth", "role", "n_words").agg(
            *member_aggs
        )
    )
    child_counts = nodes.groupBy(col("parent").alias("prefix")).agg(
        count("*").alias("n_children")
    )
    nodes = materialize_as_parquet(
        nodes.join(child_counts.hint("merge"), "prefix", "left").fillna(
            0, ["n_children"]
        )
    )
    shared_parents = nodes.where("n_convs > 1 AND n_children > 0").selectExpr(
        "prefix AS parent", "conv_id AS shared_with"
    )
    parent_conv_id = (
        "if(depth > 0, coalesce(shared_with, conv_id), NULL) AS parent_conv_id"
    )
    columns = [
        "prefix",
        "conv_id",
        "depth",
        parent_conv_id,
        "role",
        "n_words",
        "n_convs",
        "n_children",
    ]
    return materialize_as_parquet(
        join_lookup(nodes, shared_parents, ["parent"]).selectExpr(*columns)
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the digest of the ids of the conversations that end at each node.

    The ids are hashed as comma-separated decimals in ascending order. They are first concatenated in parallel into
    chunks of bounded size. SHA-256 is sequential, so each node's chunks are then streamed through it in order, without
    ever holding the node's full id list in memory.
    """
    joined_ids = array_join(
        sort_array(collect_list("member_id")).cast("array<string>"), ","
    )
    chunk_id = shiftright("member_id", _PIECE_BITS).alias("piece")
    chunks = trie.ends.groupBy("conv_id", "depth", chunk_id).agg(
        joined_ids.cast("binary").alias("ids")
    )
    sorted_chunks = (
        chunks.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "piece")
        .drop("piece")
    )

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node_key, node_rows in groupby(rows, lambda row: row[:2]):
            hasher = sha256(next(node_rows)[2])
            for *_, chunk in node_rows:
                hasher.update(b"," + chunk)
            yield *node_key, hasher.hexdigest()

    digests = map_rows(
        sorted_chunks,
        compute_digests,
        "conv_id BIGINT, depth BIGINT, ends_sha256 STRING",
    )
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
        sha256().hexdigest(), ["ends_sha256"]
    )
