"""Text quality classifier: ordinal regression with a cumulative logit link on hashed text features.

A single weight vector scores each text, and ordered thresholds map the score to grades:
P(grade >= k) = sigmoid(score - threshold k). The features are hashed words and stems, plus style features:
character-class trigram (shape) frequencies and repeated n-gram fractions.
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    struct,
)

from boxframe.frames import materialize_compact
from boxframe.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    flat_lists,
    concat_ranges,
    to_list_array,
    bounds_to_segment_ids,
    run_bounds,
    make_text_udf,
)
from boxframe.llm.samples import bounded_sample
from boxframe.llm.words import (
    Words,
    ngram_hashes,
    mix64,
    build_translation_table,
    split_words,
)
from boxframe.workers import WorkerCache

_WORD_HASH_BITS = 22
_WORD_NORMALISATION = build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)
# Smoothing term added to the text length, so very short texts cannot produce features as strong as long ones.
_PRIOR_WORDS = 100
# Longer words are also counted by their prefix of this length, so rare forms of the same stem share a feature.
_STEM_BYTES = 5
# A word's feature value grows linearly up to roughly this term frequency, and as its square root above it.
_SATURATION = 0.03
_WORD_SCALE = 3

# Character classes whose trigrams form the shapes. Class 0 is everything else: lowercase letters and non-ASCII bytes.
_CHAR_CLASSES = [
    string.punctuation,
    ".,;:'\"()-",
    "!?",
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
]
_CHAR_CLASS_BY_BYTE = np.array(
    [
        max(k * (chr(byte) in chars) for k, chars in enumerate(_CHAR_CLASSES, 1))
        for byte in range(256)
    ],
    "u2",
)
_N_SHAPES = 8**3
_REPEAT_NGRAM_SIZES = (1, 2, 5)
_N_STYLE_FEATURES = _N_SHAPES + len(_REPEAT_NGRAM_SIZES)
N_FEATURES = _N_STYLE_FEATURES + (1 << _WORD_HASH_BITS)
_SPARSE_ROW_SCHEMA = "features array<int>, values array<float>"

_TRAINING_STEPS = 3000
_AVERAGED_STEPS = 300
_BATCH_SIZE = 64
_LEARNING_RATE = 4.0
_L1_PENALTY = 0.005
_NOISE_FLOOR = 2.0
_STYLE_RELEVANCE = 0.05
_MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted ordinal model: selected feature indices, their weights, and one threshold per grade above 0."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= k) for each text and each grade k >= 0. Texts with no words get the lowest grade."""
        rows = _featurize(texts)
        weights = np.zeros(N_FEATURES, np.float32)
        weights[self.features] = self.weights
        tail_probs = _sigmoid(
            rows.dot(weights)[:, None] - np.append(-np.inf, self.thresholds)
        )
        n_word_features = np.bincount(
            bounds_to_segment_ids(rows.bounds)[rows.features >= _N_STYLE_FEATURES],
            minlength=len(texts),
        )
        tail_probs[n_word_features == 0, 1:] = 0
        return tail_probs


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, n_grades: int, max_examples: int = 20_000
) -> OrdinalModel:
    """Fit the model on the `text` of documents whose `doc_id` has a `grade` from 0 to `n_grades` - 1 in `ratings`.

    Up to `max_examples` rated documents are sampled by hash, and their selected features are collected to the driver.
    Null ids and out-of-range grades are ignored. If a document has several ratings, the lowest is used. With no
    training examples there is no evidence of low quality, so every text that has words gets the top grade.
    """
    grades = (
        ratings.where(col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    texts = docs.select("doc_id", "text")
    sampled_grades = bounded_sample(
        grades.join(texts.select("doc_id"), "doc_id", "left_semi"), max_examples
    )
    sparse_row = make_text_udf(
        lambda batch: _featurize(batch).as_lists(), _SPARSE_ROW_SCHEMA
    )("text")
    featurized = texts.join(broadcast(sampled_grades), "doc_id").select(
        "doc_id", "grade", sparse_row.alias("row")
    )
    examples = materialize_compact(
        featurized.groupBy("doc_id", "grade").agg(F.max("row").alias("row"))
    )
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if not grade_counts:
        return OrdinalModel(
            np.zeros(0, np.int32), np.zeros(0), np.full(n_grades - 1, -np.inf)
        )
    model = _fit_examples(examples, grade_counts, n_grades)
    pa.default_memory_pool().release_unused()
    return model


def _fit_examples(
    examples: DataFrame, grade_counts: dict[int, int], n_grades: int
) -> OrdinalModel:
    selected_features, relevance = _select_features(examples, grade_counts)

    def filter_features(rows: pa.Array) -> pa.Array:
        return _SparseRows.of(rows).select(selected_features).as_lists()

    table = (
        examples.withColumn(
            "row", arrow_udf(filter_features, _SPARSE_ROW_SCHEMA)("row")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    rows = _SparseRows.of(table["row"].combine_chunks())
    targets = table["grade"].to_numpy().astype(np.int64)
    return OrdinalModel(selected_features, *_fit(rows, targets, n_grades, relevance))


def with_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `keep` columns without a shuffle.

    Texts are scored in full, and identical texts get identical scores. Texts that are null, empty or only whitespace
    and punctuation get grade 0. The `min_probability` threshold is inclusive. Empty input gives empty output.
    """
    cached_model = WorkerCache(docs.sparkSession, model)

    def score_texts(texts: pa.Array) -> pa.Array:
        tail_probs = cached_model.value.tail_probabilities(texts)
        return pa.StructArray.from_arrays(
            [tail_probs[:, 1:].sum(axis=1), tail_probs[:, min_grade]], ["grade", "tail"]
        )

    prediction = make_text_udf(score_texts, "grade double, tail double")("text")
    return docs.withColumns(
        {
            "expected_grade": prediction["grade"],
            "tail_probability": prediction["tail"],
            "keep": prediction["tail"] >= min_probability,
        }
    )


def select_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `with_quality` marks as `keep`, with the input columns unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        with_quality(wrapped, model, min_grade, min_probability)
        .where("keep")
        .select("row.*")
    )


class _SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, lists: pa.StructArray) -> "_SparseRows":
        (features, bounds), (values, _) = map(flat_lists, lists.flatten())
        return cls(features, values, bounds)

    def as_lists(self) -> pa.StructArray:
        lists = [
            to_list_array(self.features, self.bounds),
            to_list_array(self.values, self.bounds),
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])

    def select(self, features: np.ndarray) -> "_SparseRows":
        """Keep only `features`, which must be sorted, and reindex them from 0."""
        positions = np.flatnonzero(np.isin(self.features, features))
        new_indices = np.searchsorted(features, self.features.take(positions)).astype(
            np.int32
        )
        return _SparseRows(
            new_indices,
            self.values.take(positions),
            np.searchsorted(positions, self.bounds),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            bounds_to_segment_ids(self.bounds),
            weights.take(self.features) * self.values,
            len(self.bounds) - 1,
        )

    def take(self, row_indices: np.ndarray) -> "_SparseRows":
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        positions = concat_ranges(self.bounds[row_indices], lengths)
        return _SparseRows(
            self.features.take(positions),
            self.values.take(positions),
            lengths_to_bounds(lengths),
        )


def _featurize(texts: pa.Array) -> _SparseRows:
    words = split_words(texts, _WORD_NORMALISATION)
    text_ids = bounds_to_segment_ids(words.bounds)
    is_long = words.end_bytes - words.first_bytes > _STEM_BYTES
    hashes = np.append(words.hashes, _hash_stems(texts, words.first_bytes[is_long]))
    keys = np.sort(
        np.append(text_ids, text_ids[is_long]) << _WORD_HASH_BITS
        | (hashes >> 64 - _WORD_HASH_BITS).view(np.int64)
    )
    key_bounds = run_bounds(keys)
    word_row_ids, buckets = np.divmod(keys[key_bounds[:-1]], 1 << _WORD_HASH_BITS)
    term_freqs = np.diff(key_bounds) / (words.counts[word_row_ids] + _PRIOR_WORDS)
    word_values = _WORD_SCALE * term_freqs / np.sqrt(term_freqs + _SATURATION)

    style_matrix = np.column_stack(
        [
            np.sqrt(_shape_frequencies(texts)),
            *(_repeated_ngram_fraction(words, n) for n in _REPEAT_NGRAM_SIZES),
        ]
    )
    style_row_ids, style_features = np.nonzero(style_matrix)
    row_ids = np.append(style_row_ids, word_row_ids)
    order = np.argsort(row_ids, kind="stable")
    return _SparseRows(
        np.append(style_features, _N_STYLE_FEATURES + buckets).astype(np.int32)[order],
        np.append(style_matrix[style_row_ids, style_features], word_values).astype(
            np.float32
        )[order],
        lengths_to_bounds(np.bincount(row_ids, minlength=len(texts))),
    )


def _hash_stems(texts: pa.Array, start_offsets: np.ndarray) -> np.ndarray:
    data = np.pad(_WORD_NORMALISATION.take(flatten_bytes(texts)[0]), (0, 8))
    byte_windows = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    return mix64(byte_windows[start_offsets] << 64 - 8 * _STEM_BYTES)


def _shape_frequencies(texts: pa.Array) -> np.ndarray:
    data, bounds = flatten_bytes(texts)
    char_classes = _CHAR_CLASS_BY_BYTE.take(data)
    shapes = char_classes[:-2] << 6 | char_classes[1:-1] << 3 | char_classes[2:]
    counts = [
        np.bincount(shapes[start : max(start, end - 2)], minlength=_N_SHAPES)
        for start, end in zip(bounds, bounds[1:])
    ]
    return np.array(counts) / (np.diff(bounds)[:, None] + _PRIOR_WORDS)


def _repeated_ngram_fraction(words: Words, ngram_size: int) -> np.ndarray:
    """Return the smoothed fraction of each text's word n-grams that duplicate an earlier n-gram in that text."""
    n_ngrams = np.maximum(words.counts - ngram_size + 1, 0)
    hashes = ngram_hashes(words.hashes, ngram_size).take(
        concat_ranges(words.bounds[:-1], n_ngrams)
    )
    keys = np.sort(
        bounds_to_segment_ids(lengths_to_bounds(n_ngrams)) << 40
        | (hashes >> 24).view(np.int64)
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(n_ngrams)
    ) / (n_ngrams + _PRIOR_WORDS)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and relevance of all style features and of the word features associated with the grade.

    A word's relevance is its G statistic minus a noise floor, divided by its document frequency. A few rare words can
    determine a grade, and without this they would be outweighed by the many that occur in low-quality texts by chance.
    """
    n_examples = sum(grade_counts.values())
    terms = (
        f"count_if(grade = {grade}) * ln(greatest(count_if(grade = {grade}), 1) / count(*) * {n_examples / n}D)"
        for grade, n in sorted(grade_counts.items())
    )
    relevance = (
        2 * expr(" + ".join(terms)) - _NOISE_FLOOR * math.log(n_examples)
    ) / count("*")
    occurrences = examples.select(
        "grade", explode("row.features").alias("feature")
    ).where(col("feature") >= _N_STYLE_FEATURES)
    relevant_words = (
        occurrences.groupBy("feature")
        .agg(relevance.alias("relevance"))
        .where("relevance > 0")
    )
    features, scores = relevant_words.toArrow().sort_by("feature").columns
    return np.append(np.arange(_N_STYLE_FEATURES), features), np.append(
        np.full(_N_STYLE_FEATURES, _STYLE_RELEVANCE), scores
    )


def _fit(
    rows: _SparseRows, grades: np.ndarray, n_grades: int, relevance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ordered thresholds by maximising the L1-penalised likelihood with proximal AdaGrad."""
    base_step_size = _LEARNING_RATE * np.sqrt(relevance)
    cum_counts = np.cumsum(np.bincount(grades, minlength=n_grades) + 0.5)
    thresholds = np.log(cum_counts[:-1] / (cum_counts[-1] - cum_counts[:-1]))
    threshold_grad_sq_sum = np.ones(n_grades - 1)
    weights = np.zeros(len(relevance))
    weight_grad_sq_sum = np.ones(len(relevance))
    penalty = _L1_PENALTY * _BATCH_SIZE / len(grades)
    gaps = _MIN_THRESHOLD_GAP * np.arange(n_grades - 1)
    mean_weights = weights.copy()
    mean_thresholds = thresholds.copy()
    for batch in np.random.default_rng(0).integers(
        len(grades), size=(_TRAINING_STEPS, _BATCH_SIZE)
    ):
        weight_grad, threshold_grad = _loss_gradients(
            rows.take(batch), grades[batch], weights, thresholds
        )
        weight_grad_sq_sum += weight_grad**2
        step_size = base_step_size / np.sqrt(weight_grad_sq_sum)
        weights -= step_size * weight_grad
        weights -= np.clip(weights, -step_size * penalty, step_size * penalty)

        threshold_grad_sq_sum += threshold_grad**2
        thresholds -= threshold_grad / np.sqrt(threshold_grad_sq_sum)
        thresholds = np.maximum.accumulate(thresholds - gaps) + gaps

        mean_weights += (weights - mean_weights) / _AVERAGED_STEPS
        mean_thresholds += (thresholds - mean_thresholds) / _AVERAGED_STEPS
    return mean_weights, mean_thresholds


def _loss_gradients(
    rows: _SparseRows, grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and the thresholds."""
    scores = rows.dot(weights)
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_at_least = _sigmoid(scores - cutpoints[grades])
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    entry_grads = (
        np.repeat(p_at_least + p_above - 1, np.diff(rows.bounds)) * rows.values
    )
    likelihood = np.maximum(p_at_least - p_above, 1e-12)
    lower_grad = np.bincount(
        grades, p_at_least * (1 - p_at_least) / likelihood, len(thresholds) + 1
    )
    upper_grad = np.bincount(
        grades, p_above * (1 - p_above) / likelihood, len(thresholds) + 1
    )
    return (
        np.bincount(rows.features, entry_grads, len(weights)),
        lower_grad[1:] - upper_grad[:-1],
    )
