"""DuckDB SQL equivalents of the queries in `pictures` that do not require pixel decoding."""

from boxframe.plans.common_sql import HAS_BOX, PICTURE_SIZES

ADD_IMAGE_DIMENSIONS = f"""
WITH RECURSIVE {PICTURE_SIZES}
SELECT annotation_id, image_id, width, height, width != img_width OR height != img_height AS size_differs
FROM annotations LEFT JOIN sizes ON file_path = image_path || '/' || image_id
"""

LOCATE_IMAGES = """
SELECT image_id, min(file_path) AS file_path, count(file_path) AS n_copies
FROM (SELECT DISTINCT image_id FROM annotations)
LEFT JOIN (SELECT file_path FROM image_files WHERE starts_with(file_path, 'data/roadset/images/'))
    ON image_id = string_split(file_path, '/')[-1]
GROUP BY image_id
"""

FETCH_UNLABELLED_PICTURES = """
SELECT image_id, file_path, octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM (SELECT image_id FROM annotations WHERE category IS NULL GROUP BY image_id ORDER BY min(annotation_id) LIMIT 10)
JOIN image_files ON image_id = string_split(file_path, '/')[-1]
"""

_INTEGER_CORNERS = ", ".join(
    f"trunc(bbox_{corner})::BIGINT AS {corner}" for corner in ("x1", "y1", "x2", "y2")
)
OVERLAY_BOXES = f"""
SELECT 'truth' AS source, annotation_id AS row_id, NULL AS run_name, image_id, category, 'green' AS color,
    {_INTEGER_CORNERS}, NULL AS pred_conf
FROM annotations WHERE split = 'val' AND {HAS_BOX}
UNION ALL
SELECT 'prediction', pred_id, run_name, image_id, category, 'red', {_INTEGER_CORNERS}, pred_conf FROM predictions
"""
