"""DuckDB SQL reference implementations of the queries in `ingestion`."""

from boxframe.plans.common_sql import (
    DOCUMENTS,
    EXPORTED_ROWS,
    HAS_BOX,
    LABEL_LINES,
    LATEST_DOCUMENTS,
    PREDICTION_LINES,
    flatten_documents_sql,
)

INGEST_LABEL_JSON = f"""
WITH {EXPORTED_ROWS}
SELECT *, 'data/roadset/images/key_images/' || split AS image_path, 1280 AS img_width, 720 AS img_height
FROM exported
"""

FIRST_DOCUMENTS_FLAT = f"""
WITH {DOCUMENTS},
chosen AS (SELECT * FROM documents QUALIFY row_number() OVER (PARTITION BY split ORDER BY doc_id) <= 20)
{flatten_documents_sql("chosen")}
"""

MERGE_LABEL_DELIVERIES = f"""
WITH {LATEST_DOCUMENTS}
SELECT NULL::BIGINT AS annotation_id, * FROM ({flatten_documents_sql("latest")})
UNION ALL BY NAME
SELECT * EXCLUDE (image_path, img_width, img_height) FROM annotations
WHERE image_id NOT IN (SELECT name FROM label_docs)
"""

MERGE_NEWEST_DELIVERY = MERGE_LABEL_DELIVERIES

_NULL_NORMALIZED_COLUMNS = ", ".join(
    f"CASE WHEN {name} NOT IN ('NA', 'None', '') THEN {name} END AS {name}"
    for name in ("weather", "timeofday", "scene", "category", "traffic_light_color")
)
RELOAD_ANNOTATION_CACHE = (
    f"SELECT * REPLACE ({_NULL_NORMALIZED_COLUMNS}) FROM annotations"
)


def _unnest_coco_array_sql(array_name: str) -> str:
    return f"""(
    SELECT file_path, split, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS entry_no
    FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.{array_name}[*]') END AS items FROM coco_files))"""


# CTEs for the images, categories and valid annotations in the COCO documents.
COCO_RECORDS = f"""
coco_images AS (
    SELECT file_path, split, (item ->> 'id')::BIGINT AS id, item ->> 'file_name' AS image_id,
        (item ->> 'width')::INT AS img_width, (item ->> 'height')::INT AS img_height, entry_no AS listing_no
    FROM {_unnest_coco_array_sql("images")} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path, id ORDER BY entry_no) = 1),
coco_categories AS (
    SELECT file_path, (item ->> 'id')::BIGINT AS category_id, item ->> 'name' AS name
    FROM {_unnest_coco_array_sql("categories")}
    QUALIFY row_number() OVER (PARTITION BY file_path, category_id ORDER BY entry_no) = 1),
coco_boxes AS (
    SELECT * FROM (
        SELECT file_path, entry_no, (item ->> 'image_id')::BIGINT AS id,
            (item ->> 'category_id')::BIGINT AS category_id, (item ->> '$.bbox[*]')::DOUBLE[] AS bbox
        FROM {_unnest_coco_array_sql("annotations")})
    JOIN coco_images USING (file_path, id) LEFT JOIN coco_categories USING (file_path, category_id)
    WHERE len(bbox) = 4 AND list_count(bbox) = 4)"""

INGEST_COCO_FILES = f"""
WITH {COCO_RECORDS}
SELECT file_path, entry_no, split, image_id, img_width, img_height, coalesce(name, 'Unknown') AS category,
    bbox[1] AS bbox_x1, bbox[2] AS bbox_y1, bbox[1] + bbox[3] AS bbox_x2, bbox[2] + bbox[4] AS bbox_y2
FROM coco_boxes
"""

MERGE_COCO_FILES = f"""
WITH {COCO_RECORDS},
images AS (
    SELECT *, row_number() OVER (PARTITION BY split ORDER BY file_path, listing_no) AS coco_image_id FROM coco_images),
entries AS (
    SELECT file_path, id, row_number() OVER (PARTITION BY split ORDER BY file_path, entry_no) AS entry_id,
        class_names.*, bbox
    FROM coco_boxes JOIN class_names ON name = category)
SELECT split, coco_image_id, entry_id, image_id AS file_name, img_width AS width, img_height AS height,
    category_id, category, bbox[1] AS x, bbox[2] AS y, bbox[3] AS w, bbox[4] AS h
FROM images LEFT JOIN entries USING (file_path, id)
"""

EXPORT_COCO_ANNOTATIONS = f"""
SELECT annotation_id, split, image_id AS file_name, coco_image_id, category_id,
    bbox_x1 AS x, bbox_y1 AS y, bbox_x2 - bbox_x1 AS w, bbox_y2 - bbox_y1 AS h
FROM (SELECT *, min(annotation_id) OVER (PARTITION BY split, image_id) AS coco_image_id FROM annotations)
JOIN class_names USING (category) WHERE {HAS_BOX}
"""

PARSE_LABEL_FILES = f"""
WITH {LABEL_LINES}
SELECT file_path, line_no, string_split(file_path, '/')[-2] AS split, image_id, category_id,
    coalesce(category, 'Unknown') AS category, bbox_x1, bbox_y1, bbox_x2, bbox_y2
FROM label_lines WHERE good AND file_path LIKE '%.txt'
"""

INGEST_PREDICTION_FILES = f"""
WITH {PREDICTION_LINES}
SELECT file_name, line_no, image_id, category_id, coalesce(category, 'Unknown') AS category,
    cx AS norm_cx, cy AS norm_cy, w AS norm_w, h AS norm_h, bbox_x1, bbox_y1, bbox_x2, bbox_y2, pred_conf
FROM prediction_lines WHERE good AND file_name LIKE '%.txt'
"""

EXPORT_PREDICTION_FILES = r"""
SELECT run_name || '/labels/' || regexp_replace(image_id, '\.[^.]*$', '') || '.txt' AS file_path,
    (row_number() OVER (PARTITION BY file_path ORDER BY pred_id) - 1)::INT AS line_no, category_id,
    (bbox_x1 + bbox_x2) / 2 / 1280 AS cx, (bbox_y1 + bbox_y2) / 2 / 720 AS cy,
    (bbox_x2 - bbox_x1) / 1280 AS w, (bbox_y2 - bbox_y1) / 720 AS h, pred_conf
FROM predictions WHERE pred_conf >= 0.25
"""

EXPORT_PREDICTION_JSON = """
SELECT run_name, image_id, category_id, bbox_x1 AS x, bbox_y1 AS y,
    bbox_x2 - bbox_x1 AS w, bbox_y2 - bbox_y1 AS h, pred_conf AS score
FROM predictions
"""
