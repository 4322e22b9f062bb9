import random
from collections import Counter, defaultdict
from hashlib import md5

import pyarrow.parquet as pq
import pytest

from boxframe.frames import create_local_dataframe
from boxframe.llm import queries, tree_contraction
from boxframe.llm.prefix_trie import (
    build_prefix_trie,
    with_end_digests,
    with_turn_texts,
)
from tests.llm.corpus import generate_text, with_extra_columns
from tests.llm.plain_trie import reference_trie
from tests.support import collect_sorted_rows

NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
]
NODE_ID_TYPE = "struct<id: bigint, depth: bigint>"


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), "conv_id bigint, turn bigint, role string, text string"
    ).repartition(3)


def to_ordered_conversations(rows):
    def sort_key(row):
        return row[1] is not None, row[1], row[2], md5(row[3].encode()).digest()

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        ((c, n, role or "", text or "") for c, n, role, text in rows), key=sort_key
    ):
        conversations[conv_id].append((role, text))
    conversations.pop(None, None)
    return conversations


def test_subtree_totals_converge_in_few_rounds_for_varied_tree_shapes(
    spark, monkeypatch
):
    rng, parents = random.Random(1), [None]
    parents += range(600)  # Path graph
    parents += [300] * 500  # Star centered on the path's midpoint
    parents += [None, *(1101 + n - n % 2 for n in range(300))]  # Comb graph
    parents += [
        None,
        *(rng.randint(max(1402, n - 6), n) for n in range(1402, 1900)),
        None,
    ]  # Deep random tree, isolated node
    values = [rng.randint(-9, 9) for _ in parents]
    depths = []
    for parent in parents:
        depths.append(0 if parent is None else depths[parent] + 1)
    totals = list(values)
    sizes = [1] * len(parents)
    n_children = Counter(parents)
    for node, parent in reversed(list(enumerate(parents))):
        if parent is not None:
            totals[parent] += totals[node]
            sizes[parent] += sizes[node]

    node_ids = {n: (n, depth) for n, depth in enumerate(depths)}
    rows = [
        (node_ids[n], node_ids.get(parent), n_children[n], values[n] or None, 1)
        for n, parent in enumerate(parents)
    ]
    forest_df = create_local_dataframe(
        spark,
        rows,
        f"node {NODE_ID_TYPE}, parent {NODE_ID_TYPE}, n_children bigint, value int, size int",
    )
    rake_calls = []
    original_rake = tree_contraction._rake
    monkeypatch.setattr(
        tree_contraction,
        "_rake",
        lambda *args: rake_calls.append(1) or original_rake(*args),
    )
    totals_df = tree_contraction.subtree_totals(forest_df, ["value", "size"])
    assert collect_sorted_rows(totals_df, "node.id", "value", "size") == list(
        zip(range(len(parents)), totals, sizes)
    )
    assert len(rake_calls) <= 12


def test_trie_matches_reference_on_edge_cases(spark, either_plan):
    # All turns are synthetic.
    rng = random.Random(2)
    texts = [None, "", "hello there", "hello  there", "bye", "é 🙂\tok"]
    rows = [
        (
            conv_id,
            rng.choice([turn, turn, turn // 2, None]),
            rng.choice(["user", "user", "", None]),
            rng.choice(texts),
        )
        for conv_id in range(-20, 60)
        for turn in range(rng.randint(1, 4))
    ]
    rows += [
        (n * 5000 - 70_000, turn, "user", f"common {turn}")
        for n in range(40)
        if n != 14
        for turn in range(2)
    ]
    rows += [
        (conv_id, turn, "user", f"long {turn}")
        for conv_id in (70, 71)
        for turn in range(conv_id - 58)
    ]
    rows += [(conv_id, 0, "user", generate_text(1, 100_000)) for conv_id in (80, 81)]
    rows += [
        (90, 0, "ab", "c"),
        (91, 0, "a", "bc"),
        (92, 0, "u", "x"),
        (92, 1, "u", "y"),
        (93, 0, "u", "y"),
    ]
    rows += [(93, 1, "u", "x"), (None, 0, "user", "nobody's"), *rows[:12]]
    turns_df = with_extra_columns(
        make_turns_df(spark, rows), "depth", "prefix", "digest", "n_words"
    )
    trie = build_prefix_trie(
        turns_df,
        create_local_dataframe(spark, [(3,), (-999,), (-999,), (None,)], "conv_id int"),
    )

    conversations = to_ordered_conversations(rows) | {-999: []}
    assert collect_sorted_rows(with_end_digests(trie), *NODE_COLUMNS) == reference_trie(
        conversations
    )
    assert collect_sorted_rows(trie.ends, "member_id", "depth") == sorted(
        (n, len(turns)) for n, turns in conversations.items()
    )


def test_conversations_can_be_reconstructed_from_trie_nodes(spark):
    # Synthetic turns with nulls, ties and duplicates.
    rng = random.Random(5)
    texts = [None, "hello", "é 🙂"]
    rows = [
        (n, rng.choice([None, 1]), rng.choice(["u", None]), rng.choice(texts))
        for n in range(60)
        for _ in range(2)
    ]
    turns_df = with_extra_columns(make_turns_df(spark, rows), "depth", "digest")
    trie = build_prefix_trie(turns_df)
    node_rows = collect_sorted_rows(
        with_turn_texts(trie.nodes, turns_df),
        "conv_id",
        "depth",
        "parent_conv_id",
        "role",
        "text",
    )
    nodes = {row[:2]: row[2:] for row in node_rows}

    def reconstruct_turns(conv_id, depth):
        parent, role, text = nodes[conv_id, depth]
        return [*reconstruct_turns(parent, depth - 1), (role, text)] if depth else []

    reconstructed = {
        member_id: reconstruct_turns(*end_node)
        for member_id, *end_node in collect_sorted_rows(
            trie.ends, "member_id", "conv_id", "depth"
        )
    }
    assert (
        reconstructed == to_ordered_conversations(rows)
        and len(node_rows) == len(nodes) < len(rows) / 2
        and nodes[0, 0] == (None,) * 3
    )


@pytest.mark.parametrize("conv_ids", [[], [4, 2]])
def test_empty_turns_produce_at_most_a_root_node(spark, conv_ids):
    trie = build_prefix_trie(
        make_turns_df(spark, []),
        create_local_dataframe(spark, [(n,) for n in conv_ids], "conv_id bigint"),
    )
    assert collect_sorted_rows(with_end_digests(trie), *NODE_COLUMNS) == reference_trie(
        dict.fromkeys(conv_ids, [])
    )


def test_conversation_trie_query_matches_reference(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        queries.conversation_trie(spark, sample_dir), *NODE_COLUMNS
    ) == reference_trie(to_ordered_conversations(rows))
