import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from boxframe.frames import create_local_dataframe
from boxframe.llm import quality, queries
from boxframe.llm.quality import fit_quality_model, select_by_quality, with_quality
from boxframe.llm.words import mix64
from boxframe.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    generate_words,
    with_extra_columns,
)
from tests.support import collect_sorted_rows


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate synthetic text in which the word "spam" is more frequent at lower grades."""
    rng = random.Random(seed)
    return " ".join(
        "spam" if rng.random() < (0.5, 0.1, 0)[grade] else word
        for word in generate_words(rng, 150)
    )


@pytest.fixture(scope="module")
def examples(spark):
    edge_case_ratings = [
        (None, 1),
        (0, 0),
        (0, 2),
        (1, None),
        (2, 7),
        (999, 0),
        (300, 2),
    ]
    ratings_df = create_local_dataframe(
        spark,
        [(n, n % 3) for n in range(300)] + edge_case_ratings,
        "doc_id long, grade int",
    )
    rows = [(n, generate_graded_text(n, n % 3)) for n in range(300)]
    return documents(spark, [*rows, rows[5], (None, "no id"), (300, None)]), ratings_df


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, n_grades=3)


def reference_features(text: str | None) -> dict[int, float]:
    data = (text or "").encode()
    words = re.findall(rb"[^\s!-/:-@\[-`{-~]+", data.lower())
    char_classes = [
        max(
            [0]
            + [
                k
                for k, chars in enumerate(quality._CHAR_CLASSES, 1)
                if chr(byte) in chars
            ]
        )
        for byte in data
    ]
    trigram_counts = Counter(
        64 * a + 8 * b + c
        for a, b, c in zip(char_classes, char_classes[1:], char_classes[2:])
    )
    features = {
        trigram: math.sqrt(n / (len(data) + 100))
        for trigram, n in trigram_counts.items()
    }
    for feature, length in enumerate((1, 2, 5), start=512):
        ngrams = list(zip(*(words[offset:] for offset in range(length))))
        features[feature] = (len(ngrams) - len(set(ngrams))) / (len(ngrams) + 100)
    stems = np.array(
        [int.from_bytes(word[:5], "little") << 24 for word in words if len(word) > 5],
        np.uint64,
    )
    hashes = [*map(xxhash.xxh3_64_intdigest, words), *mix64(stems).tolist()]
    for bucket, n in Counter(value >> 42 for value in hashes).items():
        frequency = n / (len(words) + 100)
        features[515 + bucket] = 3 * frequency / math.sqrt(frequency + 0.03)
    return {feature: value for feature, value in features.items() if value}


def test_features_match_reference():
    texts = [*EDGE_CASE_TEXTS, generate_graded_text(1, 0), generate_text(2, 400) * 2]
    for text, row in zip(
        texts, quality._featurize(pa.array(texts)).as_lists().to_pylist(), strict=True
    ):
        assert dict(zip(*row.values())) == pytest.approx(
            reference_features(text), rel=1e-5
        )


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20, 3))
    grades = np.arange(20) % 4
    parameters = np.array([0.3, -0.8, 0.5, -1, 0.2, 0.9])

    def loss(theta: np.ndarray) -> float:
        tail_probs = [
            [
                1,
                *(
                    1 / (1 + math.exp(threshold - row @ theta[:3]))
                    for threshold in theta[3:]
                ),
                0,
            ]
            for row in features
        ]
        return -sum(
            math.log(probs[grade] - probs[grade + 1])
            for probs, grade in zip(tail_probs, grades)
        )

    rows = quality._SparseRows(
        np.tile(np.arange(3), 20), features.ravel(), 3 * np.arange(21)
    )
    numerical_gradients = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert np.append(
        *quality._loss_gradients(rows, grades, *np.split(parameters, 2))
    ) == pytest.approx(numerical_gradients, 1e-5)


def test_rejects_texts_without_words_and_keeps_scores_at_threshold(spark):
    neutral_model = quality.OrdinalModel(
        np.zeros(0, int), np.zeros(0), thresholds=np.zeros(1)
    )
    scored_df = with_quality(
        documents(spark, enumerate([None, "", " \n", "...", "word"])),
        neutral_model,
        1,
        0.5,
    )
    assert collect_sorted_rows(scored_df.drop("text")) == [
        (n, 0, 0, False) for n in range(4)
    ] + [(4, 0.5, 0.5, True)]


def test_predicts_grades_for_unseen_texts(model):
    tail_probs = model.tail_probabilities(
        pa.array([generate_graded_text(1000 + n, n % 3) for n in range(60)])
    )
    assert (
        np.all(np.diff(model.thresholds) > 0)
        and np.all(np.diff(tail_probs) <= 0)
        and np.all(tail_probs[:, 0] == 1)
    )
    assert np.round(tail_probs[:, 1:].sum(axis=1)).tolist() == [0, 1, 2] * 20


def test_model_is_independent_of_partitioning(examples, model):
    docs_df, ratings_df = examples
    refitted_model = fit_quality_model(
        with_extra_columns(docs_df, "grade").repartition(7),
        ratings_df.repartition(2),
        n_grades=3,
    )
    assert np.array_equal(refitted_model.weights, model.weights) and np.array_equal(
        refitted_model.thresholds, model.thresholds
    )


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000) + " spam" * 200_000]
    docs_df = with_extra_columns(documents(spark, enumerate(texts)), "keep")
    tail_probs = collect_by_doc_id(with_quality(docs_df, model, 2), "tail_probability")
    expected = [
        model.tail_probabilities(pa.array([text or ""]))[0, 2] for text in texts
    ]
    assert [tail_probs[n] for n in range(len(texts))] == pytest.approx(
        expected
    ) and expected[-1] < 0.01
    selected_df = select_by_quality(docs_df, model, 2)
    assert selected_df.columns == docs_df.columns
    assert collect_sorted_rows(selected_df, "doc_id", "keep") == [
        (n, "keep") for n, prob in enumerate(expected) if prob >= 0.5
    ]


def test_empty_training_set_keeps_all_documents(spark, examples):
    untrained_model = fit_quality_model(documents(spark, []), examples[1], n_grades=3)
    assert collect_sorted_rows(
        with_quality(documents(spark, [(1, "spam")]), untrained_model, 2),
        "expected_grade",
        "keep",
    ) == [(2.0, True)]
    assert with_quality(documents(spark, []), untrained_model, 2).collect() == []


def test_filters_held_out_sample_documents_by_grade(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = queries.read_texts(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "2 * quality + 1 - toxic AS grade"
    )
    fitted_model = fit_quality_model(
        docs_df, ratings_df.where("doc_id % 4 != 0"), n_grades=4
    )
    held_out_df = with_quality(
        docs_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id"), fitted_model, 3
    )
    keep_rates = dict(
        held_out_df.selectExpr("grade", "int(keep) AS keep")
        .groupBy("grade")
        .avg("keep")
        .collect()
    )
    assert (
        keep_rates[3] > 0.99
        and keep_rates[2] < 0.15
        and keep_rates[1] < 0.02
        and keep_rates[0] < 0.02
    )


def test_quality_grades_query_scores_every_document(spark, sample_dir, sample_texts):
    grades = collect_by_doc_id(
        queries.quality_grades(spark, sample_dir), "expected_grade"
    )
    assert (
        grades.keys() == sample_texts.keys()
        and 0 <= min(grades.values()) < 1.5 < max(grades.values()) <= 3
    )
