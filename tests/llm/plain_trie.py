"""Dictionary-based reference implementation of the conversation prefix trie, for small inputs."""

import re
from collections import defaultdict
from hashlib import sha256


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one tuple per trie node.

    The fields are conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.
    """
    ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            node = tuple(turns[:depth])
            ids_by_node[node].append(conv_id)
            if node:
                children[node[:-1]].add(node)

    rows, n_leaves, saved_tokens = [], {}, {}
    for node in sorted(ids_by_node, key=len, reverse=True):
        ids, child_nodes = ids_by_node[node], children[node]
        n_words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        n_leaves[node] = sum(n_leaves[child] for child in child_nodes) or 1
        saved_tokens[node] = (
            sum(saved_tokens[child] for child in child_nodes) + (len(ids) - 1) * n_words
        )
        digest = sha256(
            ",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()
        ).hexdigest()
        parent_id = ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(child_nodes),
                n_leaves[node],
                saved_tokens[node],
                digest,
            )
        )
    return sorted(rows)
