"""DuckDB SQL fragments shared by the `*_sql` modules. They favour readability over performance."""

HAS_BOX = "bbox_x1 IS NOT NULL AND bbox_y1 IS NOT NULL AND bbox_x2 IS NOT NULL AND bbox_y2 IS NOT NULL"
AREA = "((bbox_x2 - bbox_x1) * (bbox_y2 - bbox_y1))"
BOXES = f"boxes AS (SELECT *, {AREA} AS area FROM annotations WHERE category IS NOT NULL AND {HAS_BOX})"
TRUTH = f"{BOXES}, truth AS (SELECT * FROM boxes WHERE split = 'val')"

IMAGES = """images AS (
    SELECT image_id, image_path || '/' || image_id AS picture_path,
        replace(image_path, 'images', 'labels') || '/' || replace(image_id, '.jpg', '.txt') AS label_path
    FROM annotations QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY annotation_id) = 1)"""

DOCUMENTS = "documents AS (SELECT DISTINCT ON (doc_id) * FROM label_docs)"
LATEST_DOCUMENTS = """latest AS (
    SELECT * FROM label_docs
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY labelled_at DESC, doc_id DESC) = 1)"""

# Flattened rows of the raw label exports, excluding rejected records.
EXPORTED_ROWS = """
exports AS (
    SELECT file_path, split, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS docs
    FROM label_json),
exported_documents AS (
    SELECT * FROM (
        SELECT file_path, split, unnest(docs) AS doc, (generate_subscripts(docs, 1) - 1)::INT AS doc_no
        FROM exports)
    WHERE (doc ->> 'name') IS NOT NULL AND (doc ->> 'timestamp') IS NOT NULL
        AND (doc ->> 'attributes') IS NOT NULL),
exported_objects AS (
    SELECT *, unnest(json_extract(doc, '$.labels[*]')) AS obj,
        (generate_subscripts(json_extract(doc, '$.labels[*]'), 1) - 1)::INT AS object_no
    FROM exported_documents
    UNION ALL SELECT *, NULL, NULL FROM exported_documents WHERE (doc ->> 'labels') IS NULL),
exported AS (
    SELECT file_path, doc_no, object_no, doc ->> 'name' AS image_id,
        doc ->> '$.attributes.weather' AS weather, doc ->> '$.attributes.timeofday' AS timeofday,
        doc ->> '$.attributes.scene' AS scene, (doc ->> 'timestamp')::BIGINT AS timestamp_ms,
        obj ->> 'category' AS category, obj ->> '$.attributes.trafficLightColor' AS traffic_light_color,
        (obj ->> '$.attributes.occluded')::BOOLEAN AS occluded,
        (obj ->> '$.attributes.truncated')::BOOLEAN AS truncated,
        (obj ->> '$.box2d.x1')::DOUBLE AS bbox_x1, (obj ->> '$.box2d.y1')::DOUBLE AS bbox_y1,
        (obj ->> '$.box2d.x2')::DOUBLE AS bbox_x2, (obj ->> '$.box2d.y2')::DOUBLE AS bbox_y2, split
    FROM exported_objects
    WHERE object_no IS NULL OR (category IS NOT NULL AND (obj ->> 'attributes') IS NOT NULL
        AND bbox_x1 + bbox_y1 + bbox_x2 + bbox_y2 IS NOT NULL))"""

# Format and dimensions of each readable image, parsed from the header segments of its hex-encoded bytes.
PICTURE_SIZES = """
segments AS (
    SELECT file_path, hex(content)[5:] AS rest FROM image_files WHERE hex(content) LIKE 'FFD8%'
    UNION ALL
    SELECT file_path, rest[5 + 2 * ('0x' || rest[5:8])::INT:] FROM segments
    WHERE length(rest) >= 8 AND rest LIKE 'FF%' AND NOT regexp_matches(rest, '^FF(C[^48C]|DA|D9)')),
sizes AS (
    SELECT file_path, 'jpeg' AS image_format,
        ('0x' || rest[15:18])::INT AS width, ('0x' || rest[11:14])::INT AS height
    FROM segments WHERE regexp_matches(rest, '^FFC[^48C]') AND length(rest) >= 18
    UNION ALL
    SELECT file_path, 'png', ('0x' || hex(content)[33:40])::INT, ('0x' || hex(content)[41:48])::INT
    FROM image_files WHERE regexp_matches(hex(content), '^89504E470D0A1A0A.{8}49484452.{16}'))"""

_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SHARED_AREA = """(greatest(least(p.bbox_x2, t.bbox_x2) - greatest(p.bbox_x1, t.bbox_x1), 0)
    * greatest(least(p.bbox_y2, t.bbox_y2) - greatest(p.bbox_y1, t.bbox_y1), 0))"""

# IoU between the boxes in the tables aliased as `p` and `t`.
IOU = f"""(CASE WHEN {_SHARED_AREA} > 0 THEN {_SHARED_AREA}
    / ({AREA.replace("bbox", "p.bbox")} + {AREA.replace("bbox", "t.bbox")} - {_SHARED_AREA}) ELSE 0 END)"""

METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1"""


def class_ids(table: str) -> str:
    """Build the `class_ids` CTE, which assigns a zero-based index to each category in the train split of `table`."""
    return f"""class_ids AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_idx
    FROM {table} WHERE split = 'train' AND category IS NOT NULL GROUP BY category)"""


def flatten_documents_sql(documents: str) -> str:
    """Build a query that flattens typed label documents into rows."""
    return f"""
    SELECT doc_id, object_no, name AS image_id, attributes.weather, attributes.timeofday, attributes.scene,
        timestamp_ms, obj.category, obj.attributes.traffic_light_color, obj.attributes.occluded,
        obj.attributes.truncated, obj.box2d.x1 AS bbox_x1, obj.box2d.y1 AS bbox_y1,
        obj.box2d.x2 AS bbox_x2, obj.box2d.y2 AS bbox_y2, split
    FROM (
        SELECT *, unnest(labels) AS obj, (generate_subscripts(labels, 1) - 1)::INT AS object_no FROM {documents}
        UNION ALL SELECT *, NULL, NULL FROM {documents} WHERE labels IS NULL)"""


def _parse_lines_sql(
    cte_name: str, table: str, path_col: str, class_pattern: str, n_values: int
) -> str:
    return rf"""{cte_name} AS (
    SELECT parsed.*, category,
        cx * 1280 - w * 1280 / 2 AS bbox_x1, cy * 720 - h * 720 / 2 AS bbox_y1,
        cx * 1280 + w * 1280 / 2 AS bbox_x2, cy * 720 + h * 720 / 2 AS bbox_y2
    FROM (
        SELECT {path_col}, line_no, replace(string_split({path_col}, '/')[-1], '.txt', '.jpg') AS image_id,
            regexp_full_match(line, '[ \t]*{class_pattern}([ \t]+{_NUMBER}){{{n_values}}}[ \t]*(\r?\n)?') AS good,
            CASE WHEN good THEN regexp_extract_all(line, '\S+') END::DOUBLE[] AS v,
            trunc(v[1])::BIGINT AS category_id, v[2] AS cx, v[3] AS cy, v[4] AS w, v[5] AS h, v[6] AS pred_conf
        FROM (
            SELECT {path_col}, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no
            FROM (SELECT {path_col}, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS lines FROM {table}))
    ) parsed LEFT JOIN class_names USING (category_id))"""


# One row per line of each file. Values are parsed only for well-formed lines, flagged by `good`.
LABEL_LINES = _parse_lines_sql(
    "label_lines", "label_files", "file_path", r"[+-]?\d+", 4
)
PREDICTION_LINES = _parse_lines_sql(
    "prediction_lines", "prediction_files", "file_name", _NUMBER, 5
)


def matched_by_confidence(
    predictions: str = "predictions", percents: str = "[50]", by_class: bool = True
) -> str:
    """Build the `matched` CTE, which greedily matches predictions to `truth` boxes at each IoU threshold `pct`."""
    class_condition = "AND p.category = t.category" if by_class else ""
    return f"""
candidates AS (
    SELECT pct, run_name, p.image_id, pred_id,
        list(annotation_id ORDER BY {IOU} DESC, annotation_id) AS choices,
        row_number() OVER (PARTITION BY pct, run_name, p.image_id ORDER BY p.pred_conf DESC, pred_id) AS turn
    FROM (SELECT *, unnest({percents}) AS pct FROM {predictions}) p
    JOIN truth t ON p.image_id = t.image_id {class_condition}
    WHERE {IOU} >= pct / 100
    GROUP BY pct, run_name, p.image_id, pred_id, p.pred_conf),
turns AS (
    SELECT pct, run_name, image_id, pred_id, turn, choices[1] AS annotation_id, choices[1:1] AS taken
    FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.pct, c.run_name, c.image_id, c.pred_id, c.turn,
        list_filter(choices, lambda box: NOT list_contains(taken, box))[1] AS pick, list_append(taken, pick)
    FROM turns JOIN candidates c ON c.pct = turns.pct AND c.run_name = turns.run_name
        AND c.image_id = turns.image_id AND c.turn = turns.turn + 1),
matched AS (
    SELECT p.*, annotation_id, annotation_id IS NOT NULL AS hit
    FROM (SELECT *, unnest({percents}) AS pct FROM {predictions}) p
    LEFT JOIN turns USING (pct, run_name, image_id, pred_id))"""


def matched_in_input_order(predictions: str = "predictions") -> str:
    """Build the `won` CTE, which matches predictions to `truth` boxes in input order."""
    return f"""
picks AS (
    SELECT run_name, pred_id, annotation_id
    FROM {predictions} p JOIN truth t USING (image_id, category) WHERE {IOU} >= 0.5
    QUALIFY row_number() OVER (PARTITION BY pred_id ORDER BY {IOU} DESC, annotation_id) = 1),
won AS (
    SELECT p.*, annot_id FROM {predictions} p LEFT JOIN (
        SELECT min(pred_id) AS pred_id, annotation_id AS annot_id FROM picks GROUP BY run_name, annotation_id
    ) USING (pred_id))"""
