import random
import re

import pytest

from boxframe.llm import queries
from boxframe.llm.passages import (
    SUFFIXES_PER_SEED,
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    with_extra_columns,
)
from tests.support import physical_plan, collect_sorted_rows, settings


def reference_passage_dedup(
    texts: dict[int, str | None], min_words: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        word_space_pairs = re.findall(r"(\S+)(\s*)", text or "", re.ASCII)
        words = [word for word, _ in word_space_pairs]
        windows = [
            " ".join(words[n : n + min_words])
            for n in range(len(words) - min_words + 1)
        ]
        removed = {
            n + offset
            for n, window in enumerate(windows)
            if window in seen
            for offset in range(min_words)
        }
        seen.update(windows)
        remaining_text = "".join(
            word + space
            for n, (word, space) in enumerate(word_space_pairs)
            if n not in removed
        )
        results[doc_id] = (
            text and re.match(r"\s*", text, re.ASCII)[0] + remaining_text,
            len(removed),
        )
    return results


def assert_passages_deduplicated(
    rows: list, texts: dict[int, str | None], min_words: int
) -> None:
    assert {
        row.doc_id: (row.text, row.removed_words) for row in rows
    } == reference_passage_dedup(texts, min_words)
    for row in rows:
        text = texts[row.doc_id]
        for start, length in reversed(row.removed_spans):
            text = text[:start] + text[start + length :]
        assert text == row.text


def make_overlapping_corpus(min_words: int) -> dict[int, str | None]:
    """Generate overlapping excerpts about `min_words` long, periodic texts, duplicates, a long text and edge cases."""
    rng = random.Random(min_words)
    texts = list(EDGE_CASE_TEXTS)
    source = generate_words(rng, 6 * min_words)
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(source))
            words += (
                generate_words(rng, rng.randint(0, 20))
                + source[start : start + min_words + rng.randint(-3, 6)]
            )
        texts.append(
            "".join(rng.choice([" ", " ", "\n", "  "]) + word for word in words)
        )
    texts += [
        "la " * 300,
        "la " * 70 + "end",
        "tic tac " * 90,
        "tac tic " * 40,
        *[generate_text(2, 80)] * 20,
    ]
    texts += [" ".join(rng.choices("ab", k=300)) for _ in range(10)]
    texts += [generate_text(3, 250_000) + " " + " ".join(source)]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    "min_words, limits",
    [
        (50, {}),
        (
            50,
            {
                SUFFIXES_PER_SEED.setting: 8,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
            },
        ),
        (7, {}),
        (1, {}),
    ],
)
def test_removed_passages_match_sliding_window_reference(spark, min_words, limits):
    texts = make_overlapping_corpus(min_words)
    with settings(spark, limits):
        rows = remove_repeated_passages(
            documents(spark, texts.items()), min_words
        ).collect()
    assert_passages_deduplicated(rows, texts, min_words)


def test_handles_duplicate_rows_null_ids_and_fully_removed_texts(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, passage),
        (1, passage),
        (2, f" {passage}\n"),
        (3, f"own {passage}"),
        (None, f"{passage} last"),
        (4, None),
        (5, " "),
    ]
    docs = with_extra_columns(
        documents(spark, rows), "doc", "cut", "rest", "removed_words"
    )
    result = drop_repeated_passages(docs)
    assert (
        result.columns == docs.columns
        and physical_plan(result).count("ArrowEvalPython") == 1
    )
    expected = [
        (None, "last"),
        (1, passage),
        (1, passage),
        (3, "own "),
        (4, None),
        (5, " "),
    ]
    assert collect_sorted_rows(result, "doc_id", "text", "removed_words") == [
        (*row, "removed_words") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_deduplicates_passages_in_sample(spark, sample_dir, sample_texts):
    assert_passages_deduplicated(
        queries.repeated_passages(spark, sample_dir).collect(), sample_texts, 50
    )
