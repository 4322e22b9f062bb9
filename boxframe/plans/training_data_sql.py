"""DuckDB SQL equivalents of the queries in `training_data`."""

from boxframe.plans.common_sql import (
    EXPORTED_ROWS,
    HAS_BOX,
    IMAGES,
    LABEL_LINES,
    PICTURE_SIZES,
    class_ids,
)

_CLASS_IDS = class_ids("annotations")

CLASS_MAP = f"""
WITH {_CLASS_IDS}
SELECT category, category_idx,
    count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val
FROM annotations LEFT JOIN class_ids USING (category) WHERE category IS NOT NULL GROUP BY ALL
"""

BOX_GEOMETRY = f"""
WITH {_CLASS_IDS}
SELECT annotation_id, image_id, split, (bbox_x1 + bbox_x2) / 2 AS center_x, (bbox_y1 + bbox_y2) / 2 AS center_y,
    bbox_x2 - bbox_x1 AS width, bbox_y2 - bbox_y1 AS height,
    center_x / img_width AS center_x_norm, center_y / img_height AS center_y_norm,
    width / img_width AS width_norm, height / img_height AS height_norm, category_idx
FROM annotations LEFT JOIN class_ids USING (category)
"""

PREPARE_TRAINING_SET = f"""
WITH {EXPORTED_ROWS}, {class_ids("exported")},
placed AS (
    SELECT *, first_value(split) OVER (PARTITION BY image_id ORDER BY file_path, doc_no, object_no) AS first_split
    FROM exported)
SELECT 'data/roadset/labels/key_labels/' || first_split || '/' || replace(image_id, '.jpg', '.txt') AS label_path,
    (row_number() OVER (PARTITION BY image_id ORDER BY file_path, doc_no, object_no) - 1)::INT AS line_no,
    category_idx, (bbox_x1 + bbox_x2) / 2 / 1280 AS cx, (bbox_y1 + bbox_y2) / 2 / 720 AS cy,
    (bbox_x2 - bbox_x1) / 1280 AS w, (bbox_y2 - bbox_y1) / 720 AS h
FROM placed JOIN class_ids USING (category)
"""

RESUME_LABEL_EXPORT = f"""
WITH {_CLASS_IDS}, {IMAGES},
lines AS (SELECT image_id, count(*) AS n FROM annotations JOIN class_ids USING (category) WHERE {HAS_BOX} GROUP BY ALL)
SELECT image_id, label_path,
    CASE WHEN file_path IS NOT NULL THEN 'kept' WHEN n > 0 THEN 'written' ELSE 'no_lines' END AS "action",
    CASE WHEN "action" = 'written' THEN n ELSE 0 END AS n_lines
FROM images LEFT JOIN lines USING (image_id) LEFT JOIN label_files ON file_path = label_path
"""

WRITE_DATASET_MANIFEST = """
SELECT array_to_string(train[:depth - 1], '/') AS root_path, array_to_string(train[depth:], '/') AS train_dir,
    array_to_string(val[depth:], '/') AS val_dir, NULL::VARCHAR AS test_dir, "names"
FROM (
    SELECT string_split(min(image_path) FILTER (split = 'train'), '/') AS train,
        string_split(min(image_path) FILTER (split = 'val'), '/') AS val, list_position(train, 'images') AS depth,
        list_sort(list(DISTINCT category) FILTER (split = 'train' AND category IS NOT NULL)) AS "names"
    FROM annotations)
"""

TRAINING_SAMPLES = f"""
WITH {_CLASS_IDS}
SELECT annotation_id, split, image_path || '/' || image_id AS image_file,
    [bbox_x1, bbox_y1, bbox_x2, bbox_y2]::FLOAT[] AS bbox, category_idx::BIGINT AS "label"
FROM annotations JOIN class_ids USING (category) WHERE {HAS_BOX}
"""

SPLIT_SIZES = """
SELECT split, count(*) AS n_samples, count(DISTINCT image_id) AS n_images,
    ceil(n_samples / 16)::BIGINT AS n_batches, (n_samples - 16 * (n_batches - 1))::INT AS last_batch_size
FROM annotations GROUP BY split
"""

COLLATE_BATCHES = f"""
SELECT split, batch_no, list(annotation_id ORDER BY annotation_id) AS annotation_ids,
    list(image_file ORDER BY annotation_id) AS image_files, list(bbox ORDER BY annotation_id) AS bboxes,
    list("label" ORDER BY annotation_id) AS class_ids
FROM (
    SELECT *, (row_number() OVER (PARTITION BY split ORDER BY annotation_id) - 1) // 16 AS batch_no
    FROM ({TRAINING_SAMPLES}))
GROUP BY split, batch_no
"""

_VALIDATION_RULES = {
    "no_category": "category IS NULL",
    "unknown_class": "category NOT IN (SELECT category FROM class_names)",
    "no_box": f"NOT ({HAS_BOX})",
    "inverted": f"{HAS_BOX} AND (bbox_x2 < bbox_x1 OR bbox_y2 < bbox_y1)",
    "empty": f"{HAS_BOX} AND (bbox_x2 = bbox_x1 OR bbox_y2 = bbox_y1)",
    "out_of_frame": f"""{HAS_BOX} AND NOT (bbox_x1 BETWEEN 0 AND img_width AND bbox_x2 BETWEEN 0 AND img_width
        AND bbox_y1 BETWEEN 0 AND img_height AND bbox_y2 BETWEEN 0 AND img_height)""",
}
ANNOTATION_FAULTS = " UNION ALL ".join(
    f"""SELECT annotation_id, '{rule_name}' AS fault, image_id, split FROM annotations
    WHERE {predicate} AND (category IS NOT NULL OR coalesce(bbox_x1, bbox_y1, bbox_x2, bbox_y2) IS NOT NULL)"""
    for rule_name, predicate in _VALIDATION_RULES.items()
)

AUDIT_LABEL_FILES = f"""
WITH RECURSIVE {PICTURE_SIZES}, {IMAGES}, {LABEL_LINES},
checked AS (
    SELECT image_id, label_path, CASE
        WHEN picture_path NOT IN (SELECT file_path FROM sizes) THEN 'image_missing'
        WHEN label_path NOT IN (SELECT file_path FROM label_files) THEN 'label_missing'
        WHEN label_path NOT IN (SELECT file_path FROM label_lines) THEN 'empty' END AS fault
    FROM images)
SELECT checked.image_id, line_no, coalesce(fault, CASE WHEN good THEN 'ok' ELSE 'bad_line' END) AS status,
    CASE WHEN good THEN coalesce(category, 'Unknown') END AS category,
    trunc((cx - w / 2) * 1280)::BIGINT AS x1, trunc((cy - h / 2) * 720)::BIGINT AS y1,
    trunc((cx + w / 2) * 1280)::BIGINT AS x2, trunc((cy + h / 2) * 720)::BIGINT AS y2
FROM checked LEFT JOIN label_lines ON file_path = CASE WHEN fault IS NULL THEN label_path END
"""

STALE_LABEL_FILES = f"""
WITH {IMAGES}, {LABEL_LINES},
expected AS (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY annotation_id) AS n
    FROM annotations JOIN class_names USING (category) JOIN images USING (image_id) WHERE {HAS_BOX}),
found AS (
    SELECT file_path AS label_path, category_id, cx, cy, w, h,
        row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS n
    FROM label_lines WHERE good),
differing AS (
    SELECT label_path FROM expected JOIN found USING (label_path, n)
    WHERE expected.category_id != found.category_id
        OR abs((cx - w / 2) * 1280 - bbox_x1) > 1.5 OR abs((cx + w / 2) * 1280 - bbox_x2) > 1.5
        OR abs((cy - h / 2) * 720 - bbox_y1) > 1.5 OR abs((cy + h / 2) * 720 - bbox_y2) > 1.5)
SELECT *, n_expected != n_found OR n_differing > 0
    OR label_path IN (SELECT file_path FROM label_lines WHERE NOT good) AS stale
FROM (
    SELECT image_id, label_path,
        (SELECT count(*) FROM expected WHERE expected.label_path = images.label_path) AS n_expected,
        (SELECT count(*) FROM found WHERE found.label_path = images.label_path) AS n_found,
        (SELECT count(*) FROM differing WHERE differing.label_path = images.label_path) AS n_differing
    FROM images WHERE label_path IN (SELECT file_path FROM label_files))
"""

FILE_COVERAGE = """
SELECT image_id, count(*) FILTER (kind = 1) AS n_annotation_rows, count(*) FILTER (kind = 2) AS n_image_files,
    count(*) FILTER (kind = 3) AS n_label_files, count(*) FILTER (kind = 4) AS n_prediction_files
FROM (
    SELECT image_id, 1 AS kind FROM annotations
    UNION ALL SELECT string_split(file_path, '/')[-1], 2 FROM image_files
    UNION ALL SELECT replace(string_split(file_path, '/')[-1], '.txt', '.jpg'), 3
        FROM label_files WHERE file_path LIKE '%.txt'
    UNION ALL SELECT replace(file_name, '.txt', '.jpg'), 4 FROM prediction_files WHERE file_name LIKE '%.txt')
GROUP BY image_id
"""
