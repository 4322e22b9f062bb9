"""Secret scanning. A high-recall regex finds candidates, and a random forest filters out false positives."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from boxframe.frames import materialize, create_local_dataframe
from boxframe.llm.arrays import make_text_udf
from boxframe.llm.samples import bounded_sample
from boxframe.llm.secret_features import (
    SCREENING_PATTERN,
    Candidate,
    Lexicon,
    find_candidates,
)
from boxframe.session import new_work_folder
from boxframe.workers import WorkerCache

REDACTION = "[REDACTED]"

_SCAN_SCHEMA = "n_candidates long, secrets array<struct<start: long, length: long, probability: double>>, redacted string"


@dataclass(frozen=True)
class Forest:
    """Decision trees flattened into node arrays. Both child pointers of a leaf point to the leaf itself."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    positive_shares: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(rows), 1))
        previous = None
        while not np.array_equal(nodes, previous):
            goes_right = (
                np.take_along_axis(rows, self.features[nodes], axis=1)
                > self.thresholds[nodes]
            )
            nodes, previous = self.children[nodes, goes_right.view(np.int8)], nodes
        return self.positive_shares[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretFilter:
    lexicon: Lexicon
    forest: Forest

    def probabilities(self, candidates: list[Candidate]) -> np.ndarray:
        """Return the predicted probability that each candidate is a secret."""
        if not candidates:
            return np.zeros(0)
        return self.forest.probabilities(
            np.array([self.lexicon.describe(candidate) for candidate in candidates])
        )


def fit_secret_filter(
    findings: DataFrame,
    max_findings: int = 20_000,
    n_trees: int = 30,
    max_depth: int = 12,
    dictionary_size: int = 20_000,
) -> SecretFilter:
    """Train a secret classifier on findings with `value`, `before`, `after`, `path` and the label `is_secret`.

    Uses at most `max_findings` distinct findings, sampled by hash. Rows without a value or label are dropped, and other
    nulls become empty strings. The dictionary is built from the `dictionary_size` most frequent words in the findings.
    Raises ValueError unless both classes are present.
    """
    labelled = findings.select(*Candidate._fields, "is_secret").where(
        "value != '' AND is_secret IS NOT NULL"
    )
    sample = bounded_sample(materialize(labelled.fillna("")), max_findings).collect()
    candidates = [Candidate(*row[:-1]) for row in sample]
    labels = [bool(row[-1]) for row in sample]
    if len(set(labels)) < 2:
        raise ValueError("The findings must include both secrets and false alarms")
    lexicon = Lexicon.learn(candidates, labels, dictionary_size)
    rows = [
        (list(map(float, lexicon.describe(candidate))), float(label))
        for candidate, label in zip(candidates, labels)
    ]
    spark = findings.sparkSession
    return SecretFilter(
        lexicon, _extract_forest(spark, _fit_forest(spark, rows, n_trees, max_depth))
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `n_candidates`, `secrets` (0-based start and length in code points, probability) and `redacted_text`.

    Scans each text in full, without a shuffle. `path` names the column holding each document's file or source; null
    paths are treated as empty. Null and empty texts have no findings and are unchanged. `min_probability` is inclusive,
    and overlapping secrets are merged. Duplicate rows are scanned independently, and empty input gives empty output.
    """
    scan = _scan(docs, model, path, min_probability)
    redacted = coalesce(scan["redacted"], "text")
    return docs.withColumns(
        {
            "n_candidates": scan["n_candidates"],
            "secrets": scan["secrets"],
            "redacted_text": redacted,
        }
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Redact the secrets that `scan_secrets` finds in `text`, preserving all rows and columns."""
    return docs.withColumn(
        "text", coalesce(_scan(docs, model, path, min_probability)["redacted"], "text")
    )


def _scan(
    docs: DataFrame, model: SecretFilter, path: str | None, min_probability: float
) -> Column:
    cached_model = WorkerCache(docs.sparkSession, model)
    result_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        # Prefilter with Arrow's regex engine, which skips texts without candidates much faster than Python's.
        row_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, SCREENING_PATTERN)
        ).to_pylist()
        matches_by_row = {
            row: list(find_candidates(texts[row].as_py(), paths[row].as_py() or ""))
            for row in row_indices
        }
        probabilities = iter(
            cached_model.value.probabilities(
                [
                    candidate
                    for matches in matches_by_row.values()
                    for _, candidate in matches
                ]
            )
        )
        results = [(0, [], None)] * len(texts)
        for row, matches in matches_by_row.items():
            spans = [
                (start, len(candidate.value), next(probabilities))
                for start, candidate in matches
            ]
            secrets = _merge_spans(
                [span for span in spans if span[2] >= min_probability]
            )
            results[row] = (
                len(matches),
                secrets,
                _redact_text(texts[row].as_py(), secrets) if secrets else None,
            )
        return pa.array(results, result_type)

    return make_text_udf(scan_batch, _SCAN_SCHEMA)(
        "text", col(path).cast("string") if path else lit("")
    )


def _merge_spans(spans: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    merged = []
    for start, length, probability in spans:
        if merged and start < sum(merged[-1][:2]):
            prev_start, prev_length, prev_probability = merged.pop()
            start, length, probability = (
                prev_start,
                max(prev_length, start + length - prev_start),
                max(prev_probability, probability),
            )
        merged.append((start, length, probability))
    return merged


def _redact_text(text: str, secrets: list[tuple[int, int, float]]) -> str:
    segment_starts = [0, *(start + length for start, length, _ in secrets)]
    segment_ends = [*(start for start, _, _ in secrets), len(text)]
    return REDACTION.join(
        text[start:end] for start, end in zip(segment_starts, segment_ends)
    )


def _fit_forest(
    spark: SparkSession, rows: list[tuple], n_trees: int, max_depth: int
) -> RandomForestClassificationModel:
    # Bootstrap samples are drawn per partition; a single partition makes them reproducible across clusters.
    examples = create_local_dataframe(
        spark, rows, "features array<double>, label double"
    ).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        maxMemoryInMB=64,
        seed=0,
    )
    return classifier.fit(examples.withColumn("features", array_to_vector("features")))


def _extract_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Extract the trees from the MLlib model, so candidates can be scored in the task that finds them."""
    model_dir = new_work_folder(spark, "secret-forest")
    model.save(model_dir)
    node_data = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    nodes = node_data.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "if(leftChild < 0, 0, leftChild - id) AS to_left",
        "if(rightChild < 0, 0, rightChild - id) AS to_right",
        "impurityStats[1] / (impurityStats[0] + impurityStats[1]) AS share",
    ).toArrow()
    _, ids, features, thresholds, left_offsets, right_offsets, positive_rates = (
        column.to_numpy()
        for column in nodes.sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        ).columns
    )
    children = np.arange(len(ids))[:, None] + np.column_stack(
        [left_offsets, right_offsets]
    )
    return Forest(
        np.flatnonzero(ids == 0), features, thresholds, children, positive_rates
    )
