import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxframe.llm import queries, token_counts
from boxframe.llm.token_counts import TokenCounter, with_token_count
from boxframe.llm.transducers import transduce
from boxframe.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_extra_columns,
)

VOCABULARY_FILE = vocabulary_path("word_bpe_49k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_FILE)
COUNTER = TokenCounter(VOCABULARY_FILE)


def reference_token_counts(texts: list[str | None]) -> list[int]:
    return [
        len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))
        for text in texts
    ]


class ModuloSumTransducer:
    """Transducer that tracks and emits the running sum modulo 5, so its state depends on all previous input."""

    padding = 0

    def step(self, states, symbols):
        return (states + symbols) % 5, (states + symbols) % 5


@pytest.mark.parametrize("length", [0, 1, 128, 129, 5000])
def test_chunked_transduction_matches_sequential_scan(length):
    symbols = np.random.default_rng(length).integers(5, size=length)
    output = transduce(ModuloSumTransducer(), symbols)
    expected = np.cumsum(symbols) % 5
    assert output.emitted.ravel()[:length].tolist() == expected.tolist()
    assert output.total_before(np.arange(length + 1)).tolist() == [
        0,
        *np.cumsum(expected),
    ]


def test_token_counts_match_reference_on_edge_cases(spark):
    docs_df = with_extra_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "n_tokens"
    )
    result_df = with_token_count(docs_df, VOCABULARY_FILE)
    assert result_df.columns == docs_df.columns
    assert collect_by_doc_id(result_df, "n_tokens") == dict(
        enumerate(reference_token_counts(EDGE_CASE_TEXTS))
    )


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=200) | st.text("'strevlmdA1 !\n", max_size=200), max_size=12
    )
)
def test_token_counts_match_reference_on_arbitrary_texts(texts):
    assert COUNTER.count(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_counts(texts)


def test_counts_long_texts_and_words_without_truncation(monkeypatch):
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 100)
    texts = [
        generate_text(1, 450_000),
        "x" + "a" * 50_001,
        "lol" * 9_000,
        generate_text(2, 5_000).replace(" ", ""),
    ]
    assert COUNTER.count(pa.array(texts)).to_pylist() == reference_token_counts(texts)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        TokenCounter(vocabulary_path("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(spark):
    assert with_token_count(documents(spark, []), VOCABULARY_FILE).collect() == []


def test_token_counts_query_reports_bytes_tokens_and_over_limit_flag(
    spark, sample_dir, sample_texts
):
    counts = dict(
        zip(sample_texts, reference_token_counts(list(sample_texts.values())))
    )
    expected = [
        (i, len(text.encode()), counts[i], counts[i] > 2048)
        for i, text in sample_texts.items()
    ]
    assert sorted(queries.token_counts(spark, sample_dir).collect()) == sorted(expected)
