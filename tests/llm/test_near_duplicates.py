import random
from itertools import combinations

import pytest

from boxframe.limits import BROADCAST_ROWS
from boxframe.llm import near_duplicates, queries
from boxframe.llm.minhash import N_PERMUTATIONS, SimilaritySettings
from boxframe.llm.near_duplicates import (
    CELL_DOCUMENTS,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.brute_force import reference_connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_words,
    with_extra_columns,
)
from tests.support import collect_sorted_rows, settings


def reference_duplicate_groups(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    words_by_id = {
        i: (text or "").encode().lower().split() for i, text in texts.items()
    }
    shingles = {
        i: {
            b" ".join(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
        for i, words in words_by_id.items()
    }

    def is_near_duplicate(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < threshold_pct * max(len(a), len(b)):
            return False
        return 100 * (n_shared := len(a & b)) >= threshold_pct * (
            len(a) + len(b) - n_shared
        )

    component_ids = reference_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_near_duplicate(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (i, len(shingles[i]), component_ids[i], component_ids[i] == i) for i in shingles
    )


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Generate edit chains, near-threshold variants, boilerplate-heavy texts, exact duplicates and edge cases."""
    rng = random.Random(5)
    texts = list(EDGE_CASE_TEXTS)

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"new{rng.random()}" if n in positions else word
            for n, word in enumerate(words)
        ]

    chain_words = generate_words(rng, 90)
    base_words = generate_words(rng, 160)
    boilerplate = generate_words(rng, 60)
    for _ in range(40):
        texts.append(" ".join(chain_words := replace_random_words(chain_words, 1)))
    texts += [
        " ".join(replace_random_words(base_words, rng.randint(1, 4)))
        for _ in range(120)
    ]
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randint(3, 14)))
        for _ in range(80)
    ]
    long_text = generate_words(rng, 60_000)
    texts += [
        " ".join(long_text),
        " ".join(replace_random_words(long_text, 200)),
        " ".join(long_text[:45_000]),
    ]
    threshold_words = [f"w{n}" for n in range(104)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:89]),
        " ".join(threshold_words[16:]),
    ]
    texts += ["Same  Few\nwords", "same few words"] * 30 + ["É", "é"]
    return dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))


@pytest.mark.parametrize(
    "limits", [{}, {CELL_DOCUMENTS.setting: 6, BROADCAST_ROWS.setting: 50}]
)
def test_groups_match_all_pairs_reference(spark, limits):
    texts = make_near_duplicate_corpus()
    with settings(spark, limits):
        actual = find_near_duplicate_groups(
            documents(spark, texts.items()), SimilaritySettings(85)
        ).collect()
    assert sorted(actual) == reference_duplicate_groups(texts, 85)


def test_comparison_cost_scales_linearly_for_templated_pages(spark, monkeypatch):
    rng = random.Random(3)
    original_links = near_duplicates._links
    row_counts = []
    template = generate_words(rng, 200)
    # Pages with 85 unique words match only their near-duplicate, if any; those with 25 match only the template itself.
    pages = [
        template + [f"page{n}word{k}" for k in range((85, 25)[n % 2])]
        for n in range(800)
    ] + [template]
    pages += [[*page, "twin"] for page in pages[:800:4]]
    texts = dict(enumerate(map(" ".join, pages)))
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda df, by: row_counts.append(df.count()) or original_links(df, by),
    )
    with settings(spark, {CELL_DOCUMENTS.setting: 20}):
        actual = find_near_duplicate_groups(
            documents(spark, texts.items()), SimilaritySettings(85)
        ).collect()
    assert (
        sorted(actual) == reference_duplicate_groups(texts, 85)
        and sum(row.kept for row in actual) == 401
    )
    # An all-pairs comparison of the 50 cells would replicate every page 50 times.
    assert sum(row_counts) < 5 * len(pages)


def test_duplicate_id_resolves_to_text_with_largest_hash(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 90)
    docs = documents(spark, [(1, text_a), (2, text_b), (3, text_a), (3, text_b)])
    max_hash_id = (
        docs.where("doc_id < 3").selectExpr("max_by(doc_id, xxhash64(text))").first()[0]
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [(1, 1), (2, 2), (3, max_hash_id)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (4, text),
        (4, text),
        (9, text + " more"),
        (None, text),
        (5, None),
        (6, None),
        (7, ""),
        (8, "other"),
    ]
    docs = with_extra_columns(documents(spark, rows), "variant", "kept", "component_id")
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert collect_sorted_rows(deduped_docs, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (None, 4, 5, 6, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_min_collisions_increases_with_similarity_threshold():
    assert SimilaritySettings(100).min_collisions == N_PERMUTATIONS
    assert (
        N_PERMUTATIONS // 2
        < SimilaritySettings(80).min_collisions
        < SimilaritySettings(85).min_collisions
    )
    with pytest.raises(ValueError):
        SimilaritySettings(5)


def test_query_finds_duplicate_groups_in_sample(spark, sample_dir, sample_texts):
    assert sorted(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == reference_duplicate_groups(sample_texts, 85)
