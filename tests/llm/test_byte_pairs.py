import random
from hashlib import sha256

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from boxframe.frames import create_local_dataframe
from boxframe.llm import byte_pairs, queries
from boxframe.llm.vocabularies import BYTE_LEVEL_PATTERN, read_ranks, vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_extra_columns,
)

VOCABULARY_FILE = vocabulary_path("byte_bpe_50k.tiktoken")
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "test",
    pat_str=BYTE_LEVEL_PATTERN,
    mergeable_ranks=read_ranks(VOCABULARY_FILE),
    special_tokens={},
)
CODEC = byte_pairs.BpeTokenizer(VOCABULARY_FILE)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    docs = with_extra_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "ids", "decoded"
    )
    result = byte_pairs.decode(
        byte_pairs.encode(docs, VOCABULARY_FILE), VOCABULARY_FILE
    )
    assert result.columns == docs.columns
    expected = [
        (i, REFERENCE_TOKENIZER.encode_ordinary(text or ""), (text or "").encode())
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert sorted(result.select("doc_id", "ids", "decoded").collect()) == expected


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(max_size=80) | st.text("'strel1 \t\n!", max_size=80),
        min_size=1,
        max_size=30,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_texts(texts):
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    code_points = [
        0x88F,
        0xC5C,
        0x11DE0,
        0x323B0,
        *range(0, 0xD800, 23),
        *range(0xE000, 0x40000, 97),
    ]
    texts = [f"a{c}'s 1{c}'ll {c}... {c}" for c in map(chr, code_points)]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode_ordinary(text) for text in texts
    ]


def test_very_long_text_round_trips(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MAX_KNOWN_WORDS", 10)
    texts = ["short", generate_text(1, 200_000), "", "end"]
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == [
        REFERENCE_TOKENIZER.encode_ordinary(text) for text in texts
    ]
    assert CODEC.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_very_long_words():
    long_word = generate_text(1, 20_000).replace(" ", "")
    texts = [
        "x" + "a" * 500_001,
        " " + "-" * 9_999,
        "y" + "ÃÂ" * 999,
        "日本語" * 3000,
        " " * 5000 + "end",
        f"a {long_word} z",
    ]
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode_ordinary(text) for text in texts
    ]


def test_queries_are_batched_across_long_words(monkeypatch):
    rng = random.Random(1)
    original_query = CODEC._query
    calls = []
    texts = [
        "".join(map(chr, rng.sample(range(0x4E00, 0x9000), 45))) for _ in range(1000)
    ]
    monkeypatch.setattr(
        CODEC, "_query", lambda *args: calls.append(1) or original_query(*args)
    )
    assert CODEC.encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode_ordinary(text) for text in texts
    ]
    assert len(calls) <= 4


def test_unknown_ids_decode_to_null_and_null_arrays_to_empty_bytes(spark):
    ids_df = create_local_dataframe(
        spark,
        list(enumerate([None, [], [64, 99_999], [64, None], [64, 65]])),
        "doc_id long, ids array<int>",
    )
    assert collect_by_doc_id(
        byte_pairs.decode(ids_df.coalesce(1), VOCABULARY_FILE), "decoded"
    ) == {0: b"", 1: b"", 2: None, 3: None, 4: b"ab"}


def test_empty_input_returns_no_rows(spark):
    assert byte_pairs.round_trip(documents(spark, []), VOCABULARY_FILE).collect() == []


def test_query_returns_digests_of_token_ids_and_bytes(spark, sample_dir, sample_texts):
    def compute_digests(text: str) -> tuple:
        ids = REFERENCE_TOKENIZER.encode_ordinary(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
