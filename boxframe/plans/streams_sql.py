"""DuckDB SQL that reproduces the final output tables of the queries in `streams`."""

from boxframe.plans.common_sql import (
    DOCUMENTS,
    LATEST_DOCUMENTS,
    PICTURE_SIZES,
    PREDICTION_LINES,
    TRUTH,
    flatten_documents_sql,
    matched_by_confidence,
)

STREAM_FLATTEN_LABELS = f"WITH {DOCUMENTS} {flatten_documents_sql('documents')}"

STREAM_LATEST_LABELS = f"""
WITH {LATEST_DOCUMENTS}
SELECT name AS image_id, doc_id, split, labelled_at, len(labels)::INT AS n_objects FROM latest
"""

STREAM_DAILY_CATEGORY_COUNTS = f"""
WITH {DOCUMENTS}
SELECT make_timestamp(epoch_us(labelled_at))::DATE AS label_date, split, obj.category,
    count(*) AS n_objects, count(DISTINCT doc_id) AS n_docs
FROM (SELECT *, unnest(labels) AS obj FROM documents) WHERE obj.category IS NOT NULL GROUP BY ALL
"""

STREAM_EVALUATE_PREDICTIONS = f"""
WITH RECURSIVE {TRUTH}, {PREDICTION_LINES},
detections AS (SELECT *, file_name AS run_name, line_no AS pred_id FROM prediction_lines WHERE good),
{matched_by_confidence("detections")}
SELECT file_name, image_id, tp, n_good - tp AS fp, n_truth - tp AS fn, n_bad
FROM (
    SELECT *, (SELECT count(*) FROM matched m WHERE m.file_name = f.file_name AND hit) AS tp,
        (SELECT count(*) FROM matched m WHERE m.file_name = f.file_name) AS n_good,
        (SELECT count(*) FROM truth t WHERE t.image_id = f.image_id) AS n_truth,
        (SELECT count(*) FROM prediction_lines l WHERE l.file_name = f.file_name AND NOT good) AS n_bad
    FROM (
        SELECT file_name, replace(file_name, '.txt', '.jpg') AS image_id
        FROM prediction_files WHERE file_name LIKE '%.txt') f)
"""

STREAM_IMAGE_CATALOG = f"""
WITH RECURSIVE {PICTURE_SIZES}
SELECT file_path, string_split(file_path, '/')[-1] AS image_id, octet_length(content) AS n_bytes,
    image_format, width, height
FROM image_files LEFT JOIN sizes USING (file_path)
"""
