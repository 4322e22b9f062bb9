"""DuckDB SQL reference implementations of the queries in `exploration`."""

from boxframe.plans.common_sql import (
    BOXES,
    DOCUMENTS,
    EXPORTED_ROWS,
    HAS_BOX,
    IOU,
    flatten_documents_sql,
)
from boxframe.plans.ingestion_sql import COCO_RECORDS


def _attribute_counts_sql(table: str, count_expr: str, *attributes: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{name}' AS attribute, split, {name}::VARCHAR AS "value", {count_expr} AS n
        FROM {table} WHERE {name} IS NOT NULL GROUP BY split, {name}"""
        for name in attributes
    )


def _half_even_percentage_sql(count_expr: str, total_expr: str, decimals: int) -> str:
    return f"round_even({100 * 10**decimals} * {count_expr} / {total_expr}, 0) / {10**decimals}"


def _percentages_sql(counts_sql: str, partition_by: str, display: bool = False) -> str:
    total_expr = f"sum(n) OVER (PARTITION BY {partition_by})"
    display_expr = (
        f", printf('%d (%.2f%%)', n, {_half_even_percentage_sql('n', total_expr, 2)}) AS display"
        if display
        else ""
    )
    return f"SELECT *, 100 * n / {total_expr} AS percentage{display_expr} FROM ({counts_sql})"


def _class_percentages_sql(first_col: str, second_col: str) -> str:
    counts_sql = f"""
        SELECT split, category, {first_col}, {second_col}, count(*) AS n FROM annotations
        WHERE category IS NOT NULL AND {first_col} IS NOT NULL AND {second_col} IS NOT NULL GROUP BY ALL"""
    return _percentages_sql(counts_sql, "split, category")


_CONDITIONS = ("weather", "timeofday", "scene")
_OBJECT_ATTRIBUTES = ("traffic_light_color", "occluded", "truncated")

DATASET_ANALYSIS_REPORT = f"""
WITH {EXPORTED_ROWS},
counts AS (
    {_attribute_counts_sql("exported", "count(DISTINCT image_id)", *_CONDITIONS)}
    UNION ALL {_attribute_counts_sql("exported", "count(*)", "category", *_OBJECT_ATTRIBUTES)})
{_percentages_sql('SELECT attribute AS section, split, "value", n FROM counts', "section, split")}
"""

PROFILE_COCO_DATASET = f"""
WITH {COCO_RECORDS},
images AS (
    SELECT *, (SELECT count(*) FROM coco_boxes b WHERE b.file_path = i.file_path AND b.id = i.id) AS n
    FROM coco_images i)
SELECT split, n_images, n_empty_images, n_resolutions, n_boxes, coalesce(n_classes, 0) AS n_classes,
    mean_boxes, max_boxes, min_area, median_area, max_area
FROM (
    SELECT split, count(*) AS n_images, count(*) FILTER (n = 0) AS n_empty_images,
        count(DISTINCT img_width || 'x' || img_height) AS n_resolutions,
        sum(n)::BIGINT AS n_boxes, avg(n) AS mean_boxes, max(n) AS max_boxes
    FROM images GROUP BY split)
LEFT JOIN (
    SELECT split, count(DISTINCT name) AS n_classes, min(bbox[3] * bbox[4]) AS min_area,
        median(bbox[3] * bbox[4]) AS median_area, max(bbox[3] * bbox[4]) AS max_area
    FROM coco_boxes GROUP BY split) USING (split)
"""

IMAGE_ATTRIBUTE_DISTRIBUTION = _percentages_sql(
    _attribute_counts_sql("annotations", "count(DISTINCT image_id)", *_CONDITIONS),
    "attribute, split",
    display=True,
)

BOX_ATTRIBUTE_DISTRIBUTION = _percentages_sql(
    _attribute_counts_sql("annotations", "count(*)", *_OBJECT_ATTRIBUTES),
    "attribute, split",
)

CATEGORY_DISTRIBUTION = _percentages_sql(
    "SELECT split, category, count(*) AS n FROM annotations WHERE category IS NOT NULL GROUP BY ALL",
    "split",
    display=True,
)

CATEGORY_SUMMARY = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS "position", category,
    count(*) AS number_of_samples,
    {_half_even_percentage_sql("count(*)", "(SELECT count(*) FROM annotations)", 3)} AS percentage_of_samples
FROM annotations WHERE category IS NOT NULL GROUP BY category
"""

_VALUE_PAIRS = " UNION ALL ".join(
    f"SELECT '{first_col}' AS col1, '{second_col}' AS col2, {first_col} AS value1, {second_col} AS value2 FROM annotations"
    for first_col, second_col in [
        *(("category", name) for name in (*_CONDITIONS, "traffic_light_color")),
        _CONDITIONS[:2],
    ]
)
ATTRIBUTE_COOCCURRENCE = f"""
WITH pairs AS ({_VALUE_PAIRS}),
cells AS (SELECT *, count(*) AS together FROM pairs WHERE value1 IS NOT NULL AND value2 IS NOT NULL GROUP BY ALL)
SELECT col1, col2, value1, value2, coalesce(together, 0) AS n, 100 * n / row_total AS row_percentage,
    100 * n / sum(together) OVER (PARTITION BY col1, col2) AS overall_percentage
FROM (SELECT DISTINCT col1, col2, value1 FROM cells)
JOIN (SELECT DISTINCT col1, col2, value2 FROM cells) USING (col1, col2)
JOIN (SELECT col1, col2, value1, count(*) AS row_total FROM pairs GROUP BY ALL) USING (col1, col2, value1)
LEFT JOIN cells USING (col1, col2, value1, value2)
"""

OCCLUSION_TRUNCATION = _class_percentages_sql("occluded", "truncated")

CONDITIONS_BY_CATEGORY = _class_percentages_sql("weather", "timeofday")

SPLIT_SHIFT = f"""
WITH counts AS ({_attribute_counts_sql("annotations", "count(*)", "category", *_CONDITIONS)}),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY attribute, split) AS part FROM counts)
SELECT *, sum(abs(train_share - val_share)) OVER (PARTITION BY attribute) / 2 AS distance
FROM (
    SELECT attribute, "value", coalesce(max(part) FILTER (split = 'train'), 0) AS train_share,
        coalesce(max(part) FILTER (split = 'val'), 0) AS val_share
    FROM shares GROUP BY ALL)
"""

CLASS_PAIRS_IN_IMAGES = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY split, category) AS n,
        count(DISTINCT image_id) OVER (PARTITION BY split) AS n_images
    FROM (SELECT DISTINCT split, image_id, category FROM annotations WHERE category IS NOT NULL))
SELECT split, a.category AS category_a, b.category AS category_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * a.n_images / (a.n * b.n) AS lift
FROM seen a JOIN seen b USING (split, image_id) WHERE a.category < b.category
GROUP BY split, a.category, b.category, a.n, b.n, a.n_images
"""

TOP_CLASSES = f"""
WITH {DOCUMENTS}
SELECT (row_number() OVER (ORDER BY count(*) DESC, category))::INT AS "position", category, count(*) AS n
FROM ({flatten_documents_sql("documents")}) WHERE category IS NOT NULL GROUP BY category QUALIFY "position" <= 10
"""

UNLABELLED_IMAGES = """
SELECT (row_number() OVER (ORDER BY min(annotation_id)))::INT AS "position", image_id,
    min(annotation_id) AS first_annotation_id, count(*) OVER () AS n_unlabelled
FROM annotations WHERE category IS NULL GROUP BY image_id QUALIFY "position" <= 10
"""

EXTREME_AREA_BOXES = f"""
WITH {BOXES}
SELECT 'min' AS area_type, area AS bbox_area, * EXCLUDE (area) FROM boxes
QUALIFY row_number() OVER (PARTITION BY category ORDER BY area, annotation_id) = 1
UNION ALL
SELECT 'max', area, * EXCLUDE (area) FROM boxes
QUALIFY row_number() OVER (PARTITION BY category ORDER BY area DESC, annotation_id) = 1
"""

PROFILE_BOXES_PER_IMAGE = f"""
SELECT split, n_boxes, count(*) AS n_images,
    sum(count(*)) OVER (PARTITION BY split ORDER BY n_boxes) / sum(count(*)) OVER (PARTITION BY split)
        AS cumulative_share
FROM (SELECT split, count(category) FILTER ({HAS_BOX}) AS n_boxes FROM annotations GROUP BY split, image_id)
GROUP BY split, n_boxes
"""

PROFILE_BOX_AREA = f"""
WITH {BOXES}
SELECT split, category, count(*) AS n, avg(area) AS mean_area, min(area) AS min_area,
    quantile_cont(area, 0.25) AS p25, quantile_cont(area, 0.5) AS p50, quantile_cont(area, 0.75) AS p75,
    quantile_cont(area, 0.95) AS p95, max(area) AS max_area
FROM boxes GROUP BY ALL
"""

PROFILE_CENTER_HEATMAP = f"""
WITH {BOXES}
SELECT *, n / sum(n) OVER (PARTITION BY split, category) AS "share"
FROM (
    SELECT split, category, least(greatest(floor((bbox_x1 + bbox_x2) / 2 / 40), 0), 31)::INT AS cell_x,
        least(greatest(floor((bbox_y1 + bbox_y2) / 2 / 40), 0), 17)::INT AS cell_y, count(*) AS n
    FROM boxes GROUP BY ALL)
"""

PROFILE_BOX_OVERLAP = f"""
WITH {DOCUMENTS},
objects AS (SELECT * FROM ({flatten_documents_sql("documents")}) WHERE category IS NOT NULL AND {HAS_BOX})
SELECT split, category, least(floor(10 * overlap), 9)::INT AS bin, count(*) AS n, avg(overlap) AS mean_overlap
FROM (
    SELECT p.split, p.category, max(CASE WHEN p.object_no = t.object_no THEN 0 ELSE {IOU} END) AS overlap
    FROM objects p JOIN objects t USING (doc_id) GROUP BY doc_id, p.object_no, p.split, p.category)
GROUP BY ALL
"""
