"""Check that corpus queries expressible in SQL return the same rows as their SQL equivalents."""

import pytest

from boxframe.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["compressed_vectors", "rule_verdicts", "conversation_trie"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    columns, expected = run_sql(getattr(queries_sql, name.upper()), sample_dir)
    assert_same_rows(
        getattr(queries, name)(spark, sample_dir).select(*columns), expected
    )
    assert len(expected) > 100
