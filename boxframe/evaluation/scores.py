"""True positive, false positive and false negative counts, and the precision, recall and F1 derived from them.

False negatives are never enumerated: their count is a group's ground truth count minus its true positives.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    sort_array,
    when,
)

from boxframe.evaluation.base import Evaluation, count_outcomes
from boxframe.frames import materialize, create_local_dataframe
from boxframe.functions.geometry import Box
from boxframe.functions.numbers import precision_recall_f1, safe_divide
from boxframe.operators.distributions import unpivot_attributes
from boxframe.operators.joins import sum_by_key, union_all
from boxframe.operators.matching import match_by_confidence
from boxframe.operators.ranking import with_position
from boxframe.operators.suppression import DEFAULT_CONFIDENCE, confident
from boxframe.schemas import CONDITIONS, UNKNOWN_CLASS

MEASURES = ("precision", "recall", "f1")
BACKGROUND = "background"


def input_order_scores(
    evaluation: Evaluation,
    matches: DataFrame | None = None,
    count_skipped_images: bool = False,
) -> DataFrame:
    """Compute counts and scores per run and category (including null) using input-order matching.

    Every unmatched annotation row is a false negative, even that of an unlabelled image, but only in images where the
    run has predictions. Rows in other images count as `n_skipped`, or as false negatives with `count_skipped_images`.
    """
    matches = evaluation.matches_in_input_order() if matches is None else matches
    keys = ["run_name", "category"]
    outcomes = count_outcomes(matches, "image_id", *keys).withColumnRenamed(
        "run_name", "own_run"
    )
    annotation_counts = (
        evaluation.rows.where("image_id IS NOT NULL")
        .groupBy("image_id", "category")
        .count()
    )
    image_runs = sort_array(collect_set("own_run").over(Window.partitionBy("image_id")))
    per_image = union_all(outcomes, annotation_counts).withColumn(
        "visitors", when(isnull("own_run"), image_runs)
    )
    # Pre-aggregate by the set of runs with predictions in each image, so only a few totals are replicated per run.
    totals = evaluation.per_run(
        sum_by_key(["own_run", "visitors", "category"], per_image.drop("image_id"))
    )
    counts = totals.where("own_run IS NULL OR own_run = run_name").selectExpr(
        *keys,
        "tp",
        "fp",
        "count AS n_rows",
        "if(array_contains(visitors, run_name), count, 0) AS n_visited",
    )
    counts = sum_by_key(keys, counts)
    support_column = "n_rows" if count_skipped_images else "n_visited"
    counts = counts.selectExpr(
        *keys,
        "tp",
        "fp",
        f"{support_column} - tp AS fn",
        f"n_rows - {support_column} AS n_skipped",
    )
    return counts.select("*", *precision_recall_f1())


def class_report(
    evaluation: Evaluation, classes: DataFrame, matches: DataFrame | None = None
) -> DataFrame:
    """Compute scores and support per run for each `category` in `classes`, plus their averages, labelled by `kind`."""
    keys = ["run_name", "category"]
    matches = evaluation.matches() if matches is None else matches
    # The null category is never reported. It is a placeholder so that a run has averages even with no classes.
    placeholder = create_local_dataframe(
        classes.sparkSession, [(None,)], "category STRING"
    )
    requested_classes = classes.selectExpr("category", "1 AS listed")
    all_classes = sum_by_key(
        ["category"], evaluation.count_truth("category"), requested_classes, placeholder
    )
    per_class = (
        sum_by_key(
            keys, count_outcomes(matches, *keys), evaluation.per_run(all_classes)
        )
        .withColumns(
            {count: expr(f"listed * {count}") for count in ("tp", "fp", "n_truth")}
        )
        .withColumn("fn", expr("n_truth - tp"))
        .select("*", *precision_recall_f1())
    )

    # Each class contributes to its own row and to the three averages, so one aggregation computes them all.
    weight = expr("if(kind = 'weighted', n_truth, listed)")
    report = (
        per_class.withColumn(
            "kind", explode(lit(["class", "micro", "macro", "weighted"]))
        )
        .where("listed > 0 OR kind != 'class'")
        .groupBy(
            "run_name", "kind", expr("if(kind = 'class', category, NULL) AS category")
        )
        .agg(
            *(F.sum(count).alias(count) for count in ("tp", "fp", "fn", "n_truth")),
            *(
                safe_divide(F.sum(weight * col(m)), F.sum(weight)).alias(f"mean_{m}")
                for m in MEASURES
            ),
        )
        .select("*", *precision_recall_f1())
    )
    score_exprs = [f"if(kind = 'micro', {m}, mean_{m}) AS {m}" for m in MEASURES]
    return report.selectExpr(
        "run_name", "kind", "category", *score_exprs, "n_truth AS support"
    )


def scores_by_threshold(evaluation: Evaluation, step_pct: int = 5) -> DataFrame:
    """Compute counts and scores per run and category at each minimum confidence (`threshold_pct`).

    Lower-confidence predictions never change the outcome of higher-confidence ones, so matching runs only once.
    """
    thresholds = list(range(0, 101, step_pct))
    when_clauses = " ".join(
        f"WHEN pred_conf >= {pct / 100}D THEN {pct}" for pct in reversed(thresholds)
    )
    keys = ["run_name", "category", "threshold_pct"]
    outcomes = count_outcomes(
        evaluation.matches().withColumn(
            "threshold_pct", expr(f"CASE {when_clauses} END")
        ),
        *keys,
    )
    spine = evaluation.count_truth("category").withColumn(
        "threshold_pct", explode(lit(thresholds))
    )
    window = Window.partitionBy("run_name", "category").orderBy(desc("threshold_pct"))
    return (
        sum_by_key(keys, outcomes, evaluation.per_run(spine))
        .where("n_truth > 0")
        .withColumns({count: F.sum(count).over(window) for count in ("tp", "fp")})
        .selectExpr(*keys, "tp", "fp", "n_truth - tp AS fn")
        .select("*", *precision_recall_f1())
    )


def confusion_counts(
    evaluation: Evaluation, min_confidence: float = DEFAULT_CONFIDENCE
) -> DataFrame:
    """Compute confusion matrix counts per run using class-agnostic matching.

    An unmatched prediction has true class 'background'; an unmatched ground truth box is predicted as 'background'.
    """
    matches = match_by_confidence(
        confident(evaluation.predictions, min_confidence),
        evaluation.truth.withColumn("true_category", col("category")),
        evaluation.iou_threshold,
        by_class=False,
        keep_truth=["true_category"],
        census=evaluation.census,
    )
    keys = ["run_name", "true_category", "predicted_category"]

    # Count all ground truth as 'background' first, then move one count to the predicted class for each match.
    deltas = (
        matches.groupBy("run_name", "true_category", "category")
        .count()
        .selectExpr(
            "run_name",
            f"coalesce(true_category, '{BACKGROUND}') AS true_category",
            f"""stack(2, coalesce(category, '{UNKNOWN_CLASS}'), count,
                     '{BACKGROUND}', if(true_category IS NULL, 0, -count)) AS (predicted_category, n)""",
        )
    )
    initial_counts = evaluation.per_run(evaluation.count_truth("category")).selectExpr(
        "run_name",
        "category AS true_category",
        f"'{BACKGROUND}' AS predicted_category",
        "n_truth AS n",
    )
    return sum_by_key(keys, deltas, initial_counts).where("n > 0")


def count_outcomes_per_image(
    evaluation: Evaluation, matches: DataFrame | None = None
) -> DataFrame:
    """Count `tp`, `fp` and `fn` per run for each image with an annotation row or a prediction from that run."""
    keys = ["run_name", "image_id"]
    matches = evaluation.matches() if matches is None else matches
    counts = sum_by_key(
        keys, count_outcomes(matches, *keys), evaluation.per_run(_images(evaluation))
    )
    return counts.selectExpr(*keys, "tp", "fp", "n_truth - tp AS fn")


def rank_images_by_errors(image_counts: DataFrame) -> DataFrame:
    """Add `error_rank`, which ranks each run's images by false positives plus false negatives, descending."""
    counts = materialize(image_counts).withColumn("merit", expr("-(fp + fn)"))
    return with_position(
        counts, ["run_name"], ["merit", "image_id"], "error_rank"
    ).drop("merit")


def scores_by_condition(
    evaluation: Evaluation, attributes: Sequence[str] = CONDITIONS
) -> DataFrame:
    """Compute counts and scores per run and image attribute value. Values come from each image's first annotation."""
    images = _images(evaluation, attributes)
    outcomes = count_outcomes(evaluation.matches(), "run_name", "image_id").join(
        images, "image_id"
    )
    truth_counts = images.groupBy(*attributes).agg(
        F.count("*").alias("n_images"), F.sum("n_truth").alias("n_truth")
    )
    combination_counts = sum_by_key(
        ["run_name", *attributes],
        outcomes.drop("image_id", "n_truth"),
        evaluation.per_run(truth_counts),
    )
    keys = ["run_name", "attribute", "value"]
    return (
        sum_by_key(
            keys,
            unpivot_attributes(
                combination_counts,
                attributes,
                ["run_name", "n_images", "n_truth", "tp", "fp"],
            ),
        )
        .selectExpr(*keys, "n_images", "tp", "fp", "n_truth - tp AS fn")
        .select("*", *precision_recall_f1())
    )


def recall_by(
    evaluation: Evaluation, attributes: Sequence[str] = ("occluded", "truncated")
) -> DataFrame:
    """Compute recall per run, category, `size` class and combination of ground truth attributes."""
    sized_evaluation = replace(
        evaluation, rows=evaluation.rows.withColumn("size", Box.of().size_class)
    )
    keys = ["category", "size", *attributes]
    true_positives = (
        sized_evaluation.matches(keep_truth=["size", *attributes])
        .where("tp")
        .selectExpr("run_name", *keys, "1 AS n_found")
    )
    counts = sum_by_key(
        ["run_name", *keys],
        sized_evaluation.per_run(sized_evaluation.count_truth(*keys)),
        true_positives,
    )
    return counts.selectExpr("*", "n_found / n_truth AS recall")


def _images(evaluation: Evaluation, attributes: Sequence[str] = ()) -> DataFrame:
    is_truth = col("category").isNotNull() & Box.of().is_complete
    first_values = [min_by(name, "annotation_id").alias(name) for name in attributes]
    return evaluation.rows.groupBy("image_id").agg(
        count_if(is_truth).alias("n_truth"), *first_values
    )
