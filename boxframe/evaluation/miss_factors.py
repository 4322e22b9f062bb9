"""Per-run logistic regression of the factors that affect whether an object is detected."""

import json
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit

from boxframe.evaluation.base import Evaluation
from boxframe.frames import materialize, create_local_dataframe
from boxframe.functions.geometry import SMALL_AREA, Box
from boxframe.operators.joins import join_lookup
from boxframe.schemas import TRUTH_KEY

# Maps each coefficient name to the SQL expression for its feature.
FEATURES = {
    "intercept": "1D",
    "w_log_area": f"ln(greatest(area, 1) / {SMALL_AREA})",
    "w_occluded": "double(occluded <=> true)",
    "w_truncated": "double(truncated <=> true)",
    "w_night": "double(timeofday <=> 'night')",
}

_MAX_ITERATIONS = 100


class _NewtonState(NamedTuple):
    """Optimiser state for one run: the current weights, their loss and the next Newton step."""

    n_boxes: int
    n_found: int
    weights: np.ndarray
    loss: float
    step: np.ndarray

    @property
    def objective(self) -> float:
        return self.loss + self.weights @ self.weights / 2


def fit_miss_factors(evaluation: Evaluation, tolerance: float = 1e-8) -> DataFrame:
    """Fit the coefficients that minimise the total log loss plus an L2 penalty of half their squared norm.

    A run's training examples are the ground truth boxes in images where it has at least one prediction. Newton's
    method needs only a few iterations; each is a single aggregation over all runs that returns one row per run.
    """
    examples = materialize(_build_examples(evaluation))
    best_states = _evaluate_objective(examples, {})
    for _ in range(_MAX_ITERATIONS):
        if all(np.abs(state.step).max() <= tolerance for state in best_states.values()):
            break
        trials = _evaluate_objective(
            examples,
            {run: state.weights + state.step for run, state in best_states.items()},
        )
        for run, trial in trials.items():
            overshot = trial.objective > best_states[run].objective * (1 + 1e-9)
            best_states[run] = (
                best_states[run]._replace(step=best_states[run].step / 2)
                if overshot
                else trial
            )
    else:
        raise RuntimeError(
            f"The miss factor model did not converge in {_MAX_ITERATIONS} passes"
        )

    rows = [
        (run, s.n_boxes, s.n_found, *s.weights.tolist(), s.loss / s.n_boxes)
        for run, s in best_states.items()
    ]
    coefficient_ddl = ", ".join(f"{name} DOUBLE" for name in FEATURES)
    schema = f"run_name STRING, n_boxes BIGINT, n_found BIGINT, {coefficient_ddl}, log_loss DOUBLE"
    return create_local_dataframe(examples.sparkSession, rows, schema)


def _build_examples(evaluation: Evaluation) -> DataFrame:
    feature_exprs = [
        f"{feature} AS x{i}" for i, feature in enumerate(FEATURES.values())
    ]
    boxes = evaluation.truth.withColumn("area", Box.of().area).selectExpr(
        "image_id", "annotation_id", *feature_exprs
    )
    predicted_images = materialize(
        evaluation.predictions.select("run_name", "image_id").distinct()
    )
    true_positives = evaluation.matches().where("tp").select(*TRUTH_KEY, "tp")
    return (
        join_lookup(boxes, predicted_images, ["image_id"], "inner")
        .join(true_positives, TRUTH_KEY, "left")
        .withColumn("found", expr("int(tp IS NOT NULL)"))
        .drop("image_id", "annotation_id", "tp")
    )


def _evaluate_objective(
    examples: DataFrame, weights: dict[str, np.ndarray]
) -> dict[str, _NewtonState]:
    """Compute each run's loss and Newton step at its weights, which default to zero."""
    n_features = len(FEATURES)
    weights_by_run = from_json(
        lit(json.dumps({r: w.tolist() for r, w in weights.items()})),
        "MAP<STRING, ARRAY<DOUBLE>>",
    )
    log_odds = " + ".join(f"w[{i}] * x{i}" for i in range(n_features))
    gradient = ", ".join(f"sum((p - found) * x{i})" for i in range(n_features))
    hessian = ", ".join(
        f"sum(p * (1 - p) * x{min(i, j)} * x{max(i, j)})"
        for i in range(n_features)
        for j in range(n_features)
    )
    totals = (
        examples.withColumn("w", weights_by_run[col("run_name")])
        .selectExpr("*", f"coalesce({log_odds}, 0) AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .groupBy("run_name")
        .agg(
            expr("count(*) AS n_boxes"),
            expr("sum(found) AS n_found"),
            expr("sum(greatest(z, 0) + log1p(exp(-abs(z))) - found * z) AS loss"),
            expr(f"array({gradient}) AS gradient"),
            expr(f"array({hessian}) AS curvature"),
        )
    )
    states = {}
    for row in totals.collect():
        run_weights = weights.get(row.run_name, np.zeros(n_features))
        step = -np.linalg.solve(
            np.reshape(row.curvature, (n_features, n_features)) + np.eye(n_features),
            row.gradient + run_weights,
        )
        states[row.run_name] = _NewtonState(
            row.n_boxes, row.n_found, run_weights, row.loss, step
        )
    return states
