import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boxframe.frames import create_local_dataframe
from boxframe.llm import queries
from boxframe.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_chunk,
    pack_best_fit,
)
from boxframe.llm.vocabularies import vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_extra_columns,
)

VOCABULARY_FILE = vocabulary_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(VOCABULARY_FILE)


def reference_chunks(
    doc_id: int | None, text: str | None, capacity: int
) -> list[tuple]:
    ids = np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0],
        "<u4",
    )
    bounds = sorted({0, *range(len(ids), 0, -capacity)})
    return [
        (doc_id, n, start, end - start, ids[start:end].tobytes())
        for n, (start, end) in enumerate(zip(bounds, bounds[1:]))
    ]


def reference_bin_fills(lengths: list[int], capacity: int) -> list[int]:
    bin_fills = []
    for length in sorted(lengths, reverse=True):
        if candidate_fills := [fill for fill in bin_fills if fill + length <= capacity]:
            bin_fills[bin_fills.index(max(candidate_fills))] += length
        else:
            bin_fills.append(length)
    return sorted(bin_fills)


def assert_best_fit(rows: list, capacity: int) -> None:
    bin_fills = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == bin_fills[row.sequence_id]
        bin_fills[row.sequence_id] += row.length
    assert sorted(bin_fills) == list(range(len(bin_fills)))
    assert sorted(bin_fills.values()) == reference_bin_fills(
        [row.length for row in rows], capacity
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_histogram_plan_matches_sequential_best_fit(lengths):
    bin_fills = Counter()
    for placement in best_fit_decreasing(Counter(lengths), 32):
        for n in range(placement.n_pieces):
            bin_fills[
                placement.first_sequence + n // placement.per_sequence
            ] += placement.length
    assert sorted(bin_fills.values()) == reference_bin_fills(lengths, 32)


def test_plan_size_does_not_grow_with_corpus():
    histogram = {length: 10**12 // length + length**3 for length in range(1, 2049)}
    assert len(best_fit_decreasing(histogram, 2048)) < 2048 * 11


def test_edge_case_and_long_texts_are_split_with_partial_chunk_first(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 40_000), " " * 120_000]),
        (None, "no id"),
        (3, "a"),
    ]
    chunks = tokenize_and_chunk(
        with_extra_columns(documents(spark, rows), "ids"), VOCABULARY_FILE, 100, 0
    ).collect()
    assert Counter(map(tuple, chunks)) == Counter(
        chunk for row in rows for chunk in reference_chunks(*row, 100)
    )


def test_packing_handles_skew_duplicate_rows_and_invalid_lengths(spark):
    lengths = [7] * 300 + list(range(1, 41)) * 5
    rows = [(n, 0, length) for n, length in enumerate([*lengths, None, 0, 41])] + [
        (1, 0, 7),
        (None, 0, 9),
    ]
    chunks = create_local_dataframe(spark, rows, "doc_id long, piece int, length long")
    packed = pack_best_fit(
        with_extra_columns(chunks, "size", "rank", "offset"), 40
    ).collect()
    assert len(packed) == len(rows) and {
        (row["size"], row["rank"], row["a.b"]) for row in packed
    } == {("size", "rank", "a.b")}
    assert {row.length for row in packed if row.sequence_id is None} == {None, 0, 41}
    assert_best_fit([row for row in packed if row.sequence_id is not None], 40)


def test_assembled_sequences_contain_all_chunks(spark):
    rows = [(n, generate_text(n, 3 * n)) for n in range(12)]
    sequences = assemble_sequences(
        pack_best_fit(
            tokenize_and_chunk(documents(spark, rows), VOCABULARY_FILE, 32, 0), 32
        )
    ).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sorted(actual) == sorted(
        (chunk[0], chunk[4]) for row in rows for chunk in reference_chunks(*row, 32)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_best_fit(
            tokenize_and_chunk(documents(spark, []), VOCABULARY_FILE, 8, 0), 8
        ).collect()
        == []
    )


def test_query_packs_all_documents(spark, sample_dir, sample_texts):
    rows = queries.packing_layout(spark, sample_dir).collect()
    expected_chunks = (
        chunk for row in sample_texts.items() for chunk in reference_chunks(*row, 2048)
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )
    assert_best_fit(rows, 2048)
