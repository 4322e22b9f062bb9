"""Reference implementations of the queries in `queries` that can be expressed in plain DuckDB SQL."""

from boxframe.llm.quality_rules import SYMBOLS, QualityRules
from boxframe.llm.text_columns import WORD


def _nearest_centroids_sql(codebooks: str) -> str:
    return f"""(
    SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM components JOIN {codebooks} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _update_centroids_sql(codebooks: str) -> str:
    return f"""
    SELECT part, entry, place, coalesce(mean, centre) AS centre
    FROM {codebooks} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components JOIN {_nearest_centroids_sql(codebooks)} USING (vec_id, part) GROUP BY ALL) USING (part, entry, place)"""


_SIX_MOVES = ", ".join(
    f"codebooks_{n + 1} AS MATERIALIZED ({_update_centroids_sql(f'codebooks_{n}')})"
    for n in range(6)
)

COMPRESSED_VECTORS = f"""
WITH kept AS (FROM embeddings WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])),
components AS MATERIALIZED (
    SELECT vec_id, place * 8 // n AS part, place, floor(4096 * x::DOUBLE)::BIGINT AS x
    FROM (SELECT vec_id, len(embedding) n, unnest(embedding) x, generate_subscripts(embedding, 1) - 1 place FROM kept)),
codebooks_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS centre
    FROM components QUALIFY entry < 16),
{_SIX_MOVES},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM {_nearest_centroids_sql("codebooks_6")} GROUP BY vec_id)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre::TEXT, ',' ORDER BY part, entry, place)) FROM codebooks_6) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""

_RULES = QualityRules()
RULE_VERDICTS = f"""
WITH texts AS (SELECT doc_id, source, coalesce(text, '') AS whole, regexp_extract_all(whole, '{WORD}') AS words
    FROM documents),
windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY start)),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '{WORD}') AS normal,
        count(DISTINCT doc_id) OVER (PARTITION BY source, normal) AS n_documents
    FROM (
        SELECT * EXCLUDE (pieces), unnest(pieces) AS line, (generate_subscripts(pieces, 1) - 1)::INT AS line_no
        FROM (SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS n_in_host,
            string_split(whole, chr(10)) AS pieces FROM texts))
    WHERE len(normal) > 0),
of_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_twice, sum(len(normal)) FILTER (is_frequent) AS n_removed,
        list(line_no ORDER BY line_no) FILTER (is_frequent) AS removed
    FROM (SELECT *, n_documents > {_RULES.max_line_documents} OR n_documents >= {_RULES.min_line_documents}
        AND 100 * n_documents > {_RULES.max_line_percent} * n_in_host AS is_frequent FROM lines)
    GROUP BY doc_id),
judged AS (
    SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
        len(regexp_extract_all(whole, '{SYMBOLS}')) AS n_symbols, coalesce(n_twice, 0) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        n_words < {_RULES.min_words} OR 100 * n_repeat_words > {_RULES.max_repeat_percent} * n_words AS base_failed,
        NULL AS kept, coalesce(removed, []) AS removed_lines, coalesce(n_removed, 0)::BIGINT AS n_removed_words,
        100 * n_removed_words > {_RULES.max_removed_percent} * n_words
            OR n_removed_words > 0 AND n_words - n_removed_words < {_RULES.min_words_left} AS is_depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN of_lines USING (doc_id))
SELECT * REPLACE (NOT base_failed AND NOT is_depleted AS kept) FROM judged
"""

# Collect each conversation's turns into an ordered `turns` list.
ORDERED_TURNS = """
SELECT conv_id, list({role: role, text: text} ORDER BY turn NULLS FIRST, role, text) AS turns
FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations) GROUP BY conv_id
"""


def trie_nodes_sql(turns_sql: str) -> str:
    """Build SQL for the trie nodes of the conversations in `turns_sql`. A node's subtree has those with its prefix."""
    return f"""
WITH visits AS (
    SELECT conv_id, depth, turns[:depth] AS prefix, depth = len(turns) AS ends_here
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM ({turns_sql}))),
named AS MATERIALIZED (SELECT *, min(conv_id) OVER (PARTITION BY prefix) AS first FROM visits),
nodes AS (
    SELECT first AS conv_id, depth, count(*) AS n_convs, count(DISTINCT child) AS n_children, min(parent) AS parent,
        (n_convs - 1) * min(len(regexp_extract_all(coalesce(prefix[-1].text, ''), '{WORD}'))) AS saved,
        sha256(coalesce(string_agg(conv_id::TEXT, ',' ORDER BY conv_id) FILTER (ends_here), '')) AS ends_sha256
    FROM (
        SELECT *, lag(first) OVER along AS parent, lead(first) OVER along AS child
        FROM named WINDOW along AS (PARTITION BY conv_id ORDER BY depth))
    GROUP BY first, depth),
subtrees AS (
    SELECT above.first AS conv_id, above.depth, count_if(n_children = 0) AS n_leaves, sum(saved) AS saved_tokens
    FROM nodes JOIN named AS above ON above.conv_id = nodes.conv_id AND above.depth <= nodes.depth GROUP BY ALL)
SELECT conv_id, depth, parent AS parent_conv_id, n_convs, n_children, n_leaves::BIGINT AS n_leaves,
    saved_tokens::BIGINT AS saved_tokens, ends_sha256
FROM nodes JOIN subtrees USING (conv_id, depth)
"""


CONVERSATION_TRIE = trie_nodes_sql(ORDERED_TURNS)
