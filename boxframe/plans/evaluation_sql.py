"""DuckDB SQL reference implementations of the queries in `evaluation`."""

from boxframe.plans.common_sql import (
    AREA,
    IOU,
    LABEL_LINES,
    PREDICTION_LINES,
    METRICS,
    TRUTH,
    matched_by_confidence,
    matched_in_input_order,
)

_EVERY_RUN = "unnest((SELECT list(DISTINCT run_name) FROM predictions)) AS run_name"
_SIZE_BUCKET = f"CASE WHEN {AREA} < 1024 THEN 'small' WHEN {AREA} < 9216 THEN 'medium' ELSE 'large' END"

# CTEs: one row per ground-truth box and run with a match flag, and ground-truth counts per category.
_OUTCOMES = f"""
outcomes AS (
    SELECT t.*, m.annotation_id IS NOT NULL AS found
    FROM (SELECT *, {_EVERY_RUN} FROM truth) t LEFT JOIN matched m USING (run_name, annotation_id)),
support AS (SELECT category, count(*) AS n_truth FROM truth GROUP BY category)"""

_MATCHED = f"WITH RECURSIVE {TRUTH}, {matched_by_confidence()}, {_OUTCOMES}"


def _average_precision(matches_table: str, curves_table: str, key: str) -> str:
    """Build SQL returning `key`, `n_truth` and average precision (`ap`) for each row of `curves_table`."""
    return f"""
    SELECT {key}, n_truth, avg(best) AS ap
    FROM (
        SELECT {key}, n_truth, coalesce(max(cum_tp / length) FILTER (100 * cum_tp >= k * n_truth), 0) AS best
        FROM (SELECT *, unnest(range(101)) AS k FROM {curves_table})
        LEFT JOIN (
            SELECT {key}, sum(hit::INT) OVER curve AS cum_tp, count(*) OVER curve AS length FROM {matches_table}
            WINDOW curve AS (PARTITION BY {key} ORDER BY pred_conf DESC, pred_id)) USING ({key})
        GROUP BY {key}, n_truth, k)
    GROUP BY ALL"""


# Classification report CTEs for the runs in `runs`. Requires `tallies` with tp, fp and fn per run and class.
_REPORT = f"""
per_class AS (SELECT *, {METRICS}, tp + fn AS support FROM tallies),
pooled AS (
    SELECT run_name, coalesce(sum(tp), 0) AS tp, coalesce(sum(fp), 0) AS fp, coalesce(sum(fn), 0) AS fn
    FROM runs LEFT JOIN tallies USING (run_name) GROUP BY run_name),
report AS (
    SELECT run_name, 'class' AS kind, category, "precision", recall, f1, support::BIGINT AS support FROM per_class
    UNION ALL
    SELECT run_name, 'micro', NULL, {METRICS}, (tp + fn)::BIGINT FROM pooled
    UNION ALL
    SELECT run_name, kind, NULL, coalesce(sum(weight * "precision") / nullif(sum(weight), 0), 0),
        coalesce(sum(weight * recall) / nullif(sum(weight), 0), 0),
        coalesce(sum(weight * f1) / nullif(sum(weight), 0), 0), coalesce(sum(support), 0)::BIGINT
    FROM (
        SELECT *, unnest(['macro', 'weighted']) AS kind, unnest([1, support]) AS weight
        FROM runs LEFT JOIN per_class USING (run_name))
    GROUP BY run_name, kind)"""


def _input_order_counts(predictions_table: str, run_name_expr: str) -> str:
    return f"""
    SELECT run_name, category, count(*) FILTER (outcome = 'tp') AS tp, count(*) FILTER (outcome = 'fp') AS fp,
        count(*) FILTER (outcome = 'fn') AS fn, count(*) FILTER (outcome = 'skipped') AS n_skipped
    FROM (
        SELECT run_name, category, CASE WHEN annot_id IS NULL THEN 'fp' ELSE 'tp' END AS outcome FROM won
        UNION ALL
        SELECT run_name, category, CASE WHEN is_won THEN 'won' WHEN is_visited THEN 'fn' ELSE 'skipped' END
        FROM (SELECT *, {run_name_expr} FROM annotations WHERE split = 'val')
        LEFT JOIN (SELECT run_name, annot_id AS annotation_id, true AS is_won FROM won) USING (run_name, annotation_id)
        LEFT JOIN (
            SELECT DISTINCT run_name, image_id, true AS is_visited FROM {predictions_table}) USING (run_name, image_id))
    GROUP BY run_name, category"""


PAIR_IOU = f"""
WITH {TRUTH}
SELECT pred_id, annotation_id, run_name, image_id, category, {IOU} AS iou
FROM predictions p JOIN truth t USING (image_id, category) WHERE iou > 0
"""

MATCH_INPUT_ORDER = f"""
WITH {TRUTH}, {matched_in_input_order()}
SELECT pred_id, run_name, image_id, category, annot_id IS NOT NULL AS tp, annot_id FROM won
"""

MATCH_BY_CONFIDENCE = f"""
{_MATCHED}
SELECT pred_id, run_name, p.image_id, p.category, hit AS tp, annotation_id, CASE WHEN hit THEN {IOU} END AS iou
FROM matched p LEFT JOIN truth t USING (annotation_id)
"""

MATCH_IN_BUCKETS = MATCH_BY_CONFIDENCE

MATCH_WORST_IMAGES = f"""
WITH outcomes AS MATERIALIZED ({MATCH_BY_CONFIDENCE})
SELECT * FROM outcomes
WHERE image_id IN (SELECT image_id FROM outcomes GROUP BY image_id ORDER BY count_if(NOT tp) DESC, image_id LIMIT 10)
"""

SUPPRESS_OVERLAPPING_PREDICTIONS = f"""
WITH RECURSIVE ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_name, image_id, category_id ORDER BY pred_conf DESC, pred_id) AS turn
    FROM predictions WHERE pred_conf >= 0.25),
threats AS (
    SELECT run_name, image_id, category_id, p.turn, p.pred_id,
        list(t.pred_id ORDER BY t.turn) FILTER (t.turn < p.turn AND {IOU} > 0.7) AS rivals
    FROM ranked p JOIN ranked t USING (run_name, image_id, category_id) GROUP BY ALL),
turns AS (
    SELECT run_name, image_id, category_id, turn, pred_id, NULL::BIGINT AS culprit, [pred_id] AS kept
    FROM threats WHERE turn = 1
    UNION ALL
    SELECT n.run_name, n.image_id, n.category_id, n.turn, n.pred_id,
        list_filter(rivals, lambda rival: list_contains(kept, rival))[1] AS blamed,
        CASE WHEN blamed IS NULL THEN list_append(kept, n.pred_id) ELSE kept END
    FROM turns JOIN threats n ON n.run_name = turns.run_name AND n.image_id = turns.image_id
        AND n.category_id = turns.category_id AND n.turn = turns.turn + 1)
SELECT pred_id, run_name, image_id, category_id, pred_conf,
    (SELECT count(*) FROM turns WHERE culprit = ranked.pred_id) AS n_suppressed
FROM ranked WHERE pred_id IN (SELECT pred_id FROM turns WHERE culprit IS NULL)
"""

CATEGORY_METRICS = f"""
WITH {TRUTH}, {matched_in_input_order()}
SELECT *, {METRICS} FROM ({_input_order_counts("predictions", _EVERY_RUN)})
"""

CLASSIFICATION_REPORT = f"""
{_MATCHED},
runs AS (SELECT DISTINCT run_name FROM predictions),
tallies AS (
    SELECT run_name, category, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn
    FROM (SELECT category, {_EVERY_RUN} FROM class_names)
    LEFT JOIN (
        SELECT run_name, category, count(*) FILTER (hit) AS tp, count(*) FILTER (NOT hit) AS fp
        FROM matched GROUP BY ALL) USING (run_name, category)
    LEFT JOIN (
        SELECT run_name, category, count(*) AS fn FROM outcomes WHERE NOT found GROUP BY ALL
    ) USING (run_name, category)),
{_REPORT}
SELECT * FROM report
"""

CONFIDENCE_SWEEP = f"""
{_MATCHED}
SELECT *, {METRICS} FROM (
    SELECT run_name, category, threshold_pct, count(*) FILTER (pred_conf >= threshold_pct / 100 AND hit) AS tp,
        count(*) FILTER (pred_conf >= threshold_pct / 100 AND NOT hit) AS fp, n_truth - tp AS fn
    FROM (SELECT *, unnest(range(0, 101, 5))::INT AS threshold_pct FROM (SELECT *, {_EVERY_RUN} FROM support))
    LEFT JOIN matched USING (run_name, category)
    GROUP BY run_name, category, threshold_pct, n_truth)
"""

CONFUSION_MATRIX = f"""
WITH RECURSIVE {TRUTH}, confident AS (SELECT * FROM predictions WHERE pred_conf >= 0.25),
{matched_by_confidence("confident", by_class=False)}, {_OUTCOMES}
SELECT *, count(*) AS n FROM (
    SELECT run_name, coalesce(t.category, 'background') AS true_category,
        coalesce(p.category, 'Unknown') AS predicted_category
    FROM matched p LEFT JOIN truth t USING (annotation_id)
    UNION ALL SELECT run_name, category, 'background' FROM outcomes WHERE NOT found)
GROUP BY ALL
"""

_IMAGE_COUNTS = f"""image_counts AS (
    SELECT run_name, image_id, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn
    FROM (
        SELECT run_name, image_id, hit::INT AS tp, (NOT hit)::INT AS fp, 0 AS fn FROM matched
        UNION ALL SELECT run_name, image_id, 0, 0, 1 FROM outcomes WHERE NOT found
        UNION ALL SELECT {_EVERY_RUN}, image_id, 0, 0, 0 FROM annotations WHERE split = 'val')
    GROUP BY run_name, image_id)"""

IMAGE_EVAL_COUNTS = f"""
{_MATCHED}, {_IMAGE_COUNTS}
SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY fp + fn DESC, image_id) AS error_rank FROM image_counts
"""

METRICS_BY_CONDITION = f"""
{_MATCHED}, {_IMAGE_COUNTS},
conditions AS (
    SELECT image_id, unnest(['weather', 'timeofday', 'scene']) AS attribute,
        unnest([weather, timeofday, scene]) AS "value"
    FROM (SELECT DISTINCT ON (image_id) * FROM annotations WHERE split = 'val' ORDER BY annotation_id))
SELECT *, {METRICS} FROM (
    SELECT run_name, attribute, "value", count(*) AS n_images,
        sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn
    FROM image_counts JOIN conditions USING (image_id) GROUP BY ALL)
"""

RECALL_BY_SIZE_AND_VISIBILITY = f"""
{_MATCHED}
SELECT run_name, category, {_SIZE_BUCKET} AS size, occluded, truncated, count(*) AS n_truth,
    count(*) FILTER (found) AS n_found, count(*) FILTER (found) / count(*) AS recall
FROM outcomes GROUP BY ALL
"""

PRECISION_RECALL_CURVE = f"""
{_MATCHED}
SELECT *, max("precision") OVER (PARTITION BY run_name, category ORDER BY "position" DESC) AS envelope
FROM (
    SELECT pred_id, run_name, category, row_number() OVER curve AS "position", pred_conf,
        (sum(hit::INT) OVER curve)::BIGINT AS cum_tp, cum_tp / "position" AS "precision",
        coalesce(cum_tp / n_truth, 0) AS recall
    FROM matched LEFT JOIN support USING (category) WHERE category IS NOT NULL
    WINDOW curve AS (PARTITION BY run_name, category ORDER BY pred_conf DESC, pred_id))
"""

VALIDATE_RUNS = f"""
WITH RECURSIVE {TRUTH}, {matched_by_confidence(percents="range(50, 100, 5)")}, {_OUTCOMES},
curves AS (SELECT *, unnest(range(50, 100, 5)) AS pct FROM (SELECT *, {_EVERY_RUN} FROM support)),
per_class AS (
    SELECT run_name, 'class' AS kind, category, n_truth, max(ap) FILTER (pct = 50) AS ap50,
        max(ap) FILTER (pct = 75) AS ap75, avg(ap) AS ap50_95
    FROM ({_average_precision("matched", "curves", "run_name, category, pct")})
    GROUP BY run_name, category, n_truth)
SELECT * FROM per_class
UNION ALL
SELECT run_name, 'all', NULL, sum(n_truth)::BIGINT, avg(ap50), avg(ap75), avg(ap50_95) FROM per_class GROUP BY run_name
"""

AVERAGE_PRECISION_BY_SIZE = f"""
{_MATCHED},
curves AS (SELECT run_name, category, {_SIZE_BUCKET} AS size, count(*) AS n_truth FROM outcomes GROUP BY ALL),
sized AS (
    SELECT *, coalesce(true_size, {_SIZE_BUCKET}) AS size
    FROM matched LEFT JOIN (SELECT annotation_id, {_SIZE_BUCKET} AS true_size FROM truth) USING (annotation_id))
SELECT run_name, category, size, n_truth, coalesce(n_pred, 0) AS n_pred, ap
FROM ({_average_precision("sized", "curves", "run_name, category, size")})
LEFT JOIN (SELECT run_name, category, size, count(*) AS n_pred FROM sized GROUP BY ALL) USING (run_name, category, size)
"""

BEST_CONFIDENCE_THRESHOLD = f"""
{_MATCHED}
SELECT *, tp / n_kept AS "precision", tp / n_truth AS recall, 2 * tp / (n_kept + n_truth) AS f1
FROM (
    SELECT run_name, category, pred_conf AS threshold, count(*) OVER kept AS n_kept,
        (sum(hit::INT) OVER kept)::BIGINT AS tp, n_truth
    FROM matched JOIN support USING (category)
    WINDOW kept AS (PARTITION BY run_name, category ORDER BY pred_conf DESC))
QUALIFY row_number() OVER (PARTITION BY run_name, category ORDER BY f1 DESC, threshold DESC) = 1
"""

LARGEST_MISSED_BOXES = f"""
{_MATCHED},
largest AS (
    SELECT *, (row_number() OVER (PARTITION BY run_name, category ORDER BY area DESC, annotation_id))::INT AS "position"
    FROM outcomes WHERE NOT found QUALIFY "position" <= 20)
SELECT run_name, t.category, "position", annotation_id, image_id, area,
    coalesce(max({IOU}) FILTER (pred_id IS NOT NULL), 0) AS best_iou
FROM largest t LEFT JOIN predictions p USING (run_name, image_id) GROUP BY ALL
"""

FALSE_POSITIVE_CAUSES = f"""
{_MATCHED}
SELECT *, CASE WHEN same_iou >= 0.5 THEN 'duplicate' WHEN other_iou >= 0.5 THEN 'wrong_class'
    WHEN same_iou >= 0.1 THEN 'poor_location' WHEN other_iou >= 0.1 THEN 'class_and_location'
    ELSE 'background' END AS cause
FROM (
    SELECT pred_id, run_name, p.category, coalesce(max({IOU}) FILTER (t.category = p.category), 0) AS same_iou,
        coalesce(max({IOU}) FILTER (t.category IS NOT NULL AND t.category IS DISTINCT FROM p.category), 0) AS other_iou
    FROM matched p LEFT JOIN truth t USING (image_id) WHERE NOT hit GROUP BY ALL)
"""

COMPARE_RUNS = f"""
{_MATCHED}
SELECT a.run_name AS run_a, b.run_name AS run_b, a.category, count(*) FILTER (a.found AND b.found) AS n_both,
    count(*) FILTER (a.found AND NOT b.found) AS n_only_a, count(*) FILTER (b.found AND NOT a.found) AS n_only_b,
    count(*) FILTER (NOT a.found AND NOT b.found) AS n_neither
FROM outcomes a JOIN outcomes b USING (annotation_id) WHERE a.run_name < b.run_name GROUP BY ALL
"""

COMPARE_MATCHERS = f"""
{_MATCHED}, {matched_in_input_order()}
SELECT m.run_name, m.category, count(*) AS n_pred, count(annot_id) AS tp_input,
    count(annotation_id) AS tp_confidence, count(*) FILTER (annot_id IS DISTINCT FROM annotation_id) AS n_changed
FROM matched m JOIN won USING (pred_id) WHERE m.category IS NOT NULL GROUP BY ALL
"""

EVALUATE_PREDICTION_FILES = f"""
WITH {TRUTH}, {PREDICTION_LINES},
detections AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category), 'folder' AS run_name,
        row_number() OVER (ORDER BY file_name, line_no) AS pred_id
    FROM prediction_lines WHERE good AND file_name LIKE '%.txt'),
{matched_in_input_order("detections")}
SELECT category, tp, fp, fn, {METRICS} FROM ({_input_order_counts("detections", "'folder' AS run_name")})
"""

EVALUATE_LABEL_FOLDERS = rf"""
WITH RECURSIVE {LABEL_LINES}, {PREDICTION_LINES},
stems AS (
    SELECT DISTINCT regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', '') AS stem
    FROM image_files WHERE regexp_full_match(file_path, 'data/roadset/images/key_images/val/[^/]*')),
truth AS (
    SELECT * REPLACE (stem AS image_id), line_no AS annotation_id
    FROM label_lines JOIN stems ON file_path = 'data/roadset/labels/key_labels/val/' || stem || '.txt'
    WHERE category IS NOT NULL),
detections AS (
    SELECT * REPLACE (stem AS image_id), 'folder' AS run_name, line_no AS pred_id
    FROM prediction_lines JOIN stems ON file_name = stem || '.txt' WHERE category IS NOT NULL),
{matched_by_confidence("detections")},
runs AS (SELECT 'folder' AS run_name),
tallies AS (
    SELECT 'folder' AS run_name, category, count(*) FILTER (hit) AS tp, count(*) FILTER (NOT hit) AS fp, n - tp AS fn
    FROM (
        SELECT category, count(*) AS n FROM truth GROUP BY category, category_id ORDER BY n DESC, category_id LIMIT 10)
    LEFT JOIN matched USING (category) GROUP BY category, n),
{_REPORT}
SELECT * EXCLUDE (run_name) FROM report
"""
