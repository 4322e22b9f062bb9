"""Brute-force reference implementations of box matching and its metrics, used to verify the Spark results."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Row


def corners(row: Row) -> tuple:
    return row.bbox_x1, row.bbox_y1, row.bbox_x2, row.bbox_y2


def overlap(box_a: Row, box_b: Row) -> float:
    a, b = corners(box_a), corners(box_b)
    width, height = (
        min(a[axis + 2], b[axis + 2]) - max(a[axis], b[axis]) for axis in (0, 1)
    )
    if width <= 0 or height <= 0:
        return 0.0
    return (
        width
        * height
        / (sum((x2 - x1) * (y2 - y1) for x1, y1, x2, y2 in (a, b)) - width * height)
    )


def sort_by_confidence(predictions: Sequence[Row]) -> list[Row]:
    return sorted(predictions, key=lambda p: (-p.pred_conf, p.pred_id))


def choices(prediction: Row, truth: Sequence[Row], threshold: float) -> list[int]:
    """Return the IDs of the ground truth boxes that the prediction can match, in descending IoU order."""
    candidates = [
        t
        for t in truth
        if (t.image_id, t.category) == (prediction.image_id, prediction.category)
    ]
    ranked = sorted((-overlap(prediction, t), t.annotation_id) for t in candidates)
    return [box_id for neg_iou, box_id in ranked if -neg_iou >= threshold]


def match(
    predictions: Sequence[Row], truth: Sequence[Row], threshold: float = 0.5
) -> dict[int, int | None]:
    return _match_greedily(
        sort_by_confidence(predictions), truth, threshold, n_choices=None
    )


def match_in_order(
    predictions: Sequence[Row], truth: Sequence[Row]
) -> dict[int, int | None]:
    return _match_greedily(
        sorted(predictions, key=lambda p: p.pred_id), truth, 0.5, n_choices=1
    )


def _match_greedily(
    predictions: list[Row],
    truth: Sequence[Row],
    threshold: float,
    n_choices: int | None,
) -> dict:
    matched_boxes = set()
    matches = {}
    truth_by_image = defaultdict(list)
    for t in truth:
        truth_by_image[t.image_id].append(t)
    for p in predictions:
        candidate_ids = choices(p, truth_by_image[p.image_id], threshold)[:n_choices]
        unmatched_ids = [
            box_id
            for box_id in candidate_ids
            if (p.run_name, box_id) not in matched_boxes
        ]
        matches[p.pred_id] = unmatched_ids[0] if unmatched_ids else None
        matched_boxes.add((p.run_name, matches[p.pred_id]))
    return matches


def non_max_suppression(predictions: Sequence[Row], max_iou: float) -> dict[int, int]:
    """Map each retained prediction's ID to the number of predictions it suppressed."""
    retained: dict[Row, int] = {}
    for p in sort_by_confidence(predictions):
        key = (p.run_name, p.image_id, p.category_id)
        overlaps = [
            r
            for r in retained
            if (r.run_name, r.image_id, r.category_id) == key
            and overlap(r, p) > max_iou
        ]
        if overlaps:
            retained[overlaps[0]] += 1
        else:
            retained[p] = 0
    return {p.pred_id: n_suppressed for p, n_suppressed in retained.items()}


def average_precision(tp_flags: Sequence[bool], n_truth: int) -> float:
    points = [
        (sum(tp_flags[:n]), sum(tp_flags[:n]) / n) for n in range(1, len(tp_flags) + 1)
    ]
    return (
        sum(
            max((p for tp, p in points if 100 * tp >= k * n_truth), default=0)
            for k in range(101)
        )
        / 101
    )


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[a], components[a]))
    return {node: min(component) for node, component in components.items()}
