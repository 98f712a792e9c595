"""DuckDB reference SQL for the document queries."""

from stopline.plans.shared_sql import (
    DETECTED_TIME,
    FRAME_MILLIS,
    clean_plate_sql,
    format_ctime_sql,
)

TIMED_DOCS = f"(SELECT *, {FRAME_MILLIS} AS ms FROM violation_docs)"

TYPE_COUNTS = """count(*) AS total, count(*) FILTER (violation_type = 'Red Light Crossing') AS red_light,
       count(*) FILTER (violation_type = 'Wrong Direction') AS wrong_direction"""

VIOLATION_STATS = f"SELECT {TYPE_COUNTS}, count(DISTINCT camera_id) AS cameras_active FROM violation_docs"

RECENT_VIOLATIONS = """
SELECT violation_id, (row_number() OVER (ORDER BY detected_at DESC NULLS LAST, violation_id))::INTEGER AS feed_rank,
       camera_id, violation_type, frame_time, detected_at, snapshot_size, license_plate
FROM violation_docs QUALIFY feed_rank <= 50"""

RECENT_VIOLATION_CARDS = f"""
SELECT violation_id, feed_rank, right(violation_id, 8) AS short_id, detected_at,
       coalesce(nullif(camera_id, ''), '—') AS camera_text, coalesce(nullif(violation_type, ''), '—') AS type_text,
       CASE violation_type WHEN 'Red Light Crossing' THEN 'red-light' ELSE 'wrong-dir' END AS type_class,
       coalesce(nullif(license_plate, ''), 'Not detected') AS plate_text,
       coalesce(snapshot_size > 0, false) AS has_image,
       coalesce(printf('%.1f KB', round(nullif(snapshot_size, 0) * 10 / 1024) / 10), '—') AS size_text
FROM ({RECENT_VIOLATIONS})"""

PENALTY_NOTICES = f"""
SELECT violation_id, right(violation_id, 8) AS short_id, violation_type, camera_id,
       coalesce(nullif(license_plate, ''), 'Could not be detected') AS plate_text, detected_at,
       printf('%.3f', ms / 1000) AS time_text, printf('%.1f KB', snapshot_size / 1024) AS size_text,
       'data:image/png;base64,' || nullif(car_snapshot_base64, '') AS image_uri,
       CASE violation_type WHEN 'Red Light Crossing' THEN 1000 ELSE 2000 END AS fine,
       CASE fine WHEN 1000 THEN '₹1,000' ELSE '₹2,000' END AS fine_text,
       CASE fine WHEN 1000 THEN 'Mandatory stop violation' ELSE 'Wrong-way driving violation' END AS description
FROM {TIMED_DOCS}"""

ASSESS_FINES = """
SELECT CASE grouping(cam_group, camera_id) WHEN 0 THEN 'camera' WHEN 1 THEN 'group' ELSE 'all' END AS grain,
       cam_group, camera_id, count(*) FILTER (violation_type = 'Red Light Crossing') AS n_red_light,
       count(*) - n_red_light AS n_other, 1000 * n_red_light + 2000 * n_other AS total_fine
FROM violation_docs LEFT JOIN cameras ON id = camera_id GROUP BY ROLLUP (cam_group, camera_id)"""

LOOKUP_VIOLATIONS = "SELECT * FROM violation_docs WHERE violation_id IN (SELECT crop_id FROM ocr_candidates)"

EXPORT_SNAPSHOTS = """
SELECT violation_id, camera_id,
       'car_' || (row_number() OVER (PARTITION BY camera_id ORDER BY violation_id) - 1) || '.png' AS file_name,
       octet_length(from_base64(car_snapshot_base64)) AS n_bytes,
       sha256(from_base64(car_snapshot_base64)) AS content_sha256
FROM violation_docs
WHERE regexp_full_match(car_snapshot_base64,
                        '([A-Za-z0-9+/]{4})*[A-Za-z0-9+/]{2}([A-Za-z0-9+/]{2}|[A-Za-z0-9+/]=|==)')"""

NORMALIZE_TIMES = f"""
SELECT violation_id, epoch_ms(ms) AS event_time, ms AS epoch_ms,
       replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS iso_text,
       {format_ctime_sql("event_time")} AS clock_text, {DETECTED_TIME} AS detected_time
FROM {TIMED_DOCS}"""

VIOLATION_INCIDENTS = f"""
WITH marked AS (
    SELECT *, CASE WHEN coalesce(ms - lag(ms) OVER place > 1000, true) THEN violation_id END AS opens
    FROM {TIMED_DOCS} WHERE camera_id IS NOT NULL AND ms IS NOT NULL
    WINDOW place AS (PARTITION BY camera_id, violation_type ORDER BY ms, violation_id)),
labelled AS (
    SELECT *, last_value(opens IGNORE NULLS)
                  OVER (PARTITION BY camera_id, violation_type ORDER BY ms, violation_id) AS incident_id
    FROM marked),
voted AS (SELECT *, count(*) OVER (PARTITION BY incident_id, license_plate) AS votes FROM labelled)
SELECT incident_id, camera_id, violation_type, epoch_ms(min(ms)) AS first_time, epoch_ms(max(ms)) AS last_time,
       count(*) AS n_docs,
       first(license_plate ORDER BY votes DESC, license_plate) FILTER (license_plate <> '') AS license_plate
FROM voted GROUP BY 1, 2, 3"""

REPEAT_OFFENDERS = f"""
WITH seen AS (
    SELECT DISTINCT {clean_plate_sql("license_plate")} AS plate, camera_id, ms FROM {TIMED_DOCS}
    WHERE plate IS NOT NULL AND camera_id IS NOT NULL AND ms IS NOT NULL),
offences AS (
    SELECT *,
           count(*) OVER (PARTITION BY plate ORDER BY ms RANGE BETWEEN CURRENT ROW AND 604800000 FOLLOWING) AS in_week
    FROM seen s
    WHERE NOT EXISTS (FROM seen e
                      WHERE e.plate = s.plate AND e.camera_id = s.camera_id AND s.ms - e.ms BETWEEN 1 AND 1000))
SELECT plate, count(*) AS n_offences, count(DISTINCT camera_id) AS n_cameras, epoch_ms(min(ms)) AS first_time,
       epoch_ms(max(ms)) AS last_time, max(in_week) AS max_in_week
FROM offences GROUP BY plate HAVING count(*) >= 2"""

RECONCILE_STORES = f"""
WITH both_stores AS (
    SELECT camera_id, ms * 1000 AS us, true AS is_doc FROM {TIMED_DOCS}
    UNION ALL SELECT camera, epoch_us(violation_time), false FROM violations),
compared AS (
    SELECT *, NOT EXISTS (FROM both_stores o WHERE o.camera_id = r.camera_id AND o.is_doc <> r.is_doc
                          AND o.us BETWEEN r.us - 2000000 AND r.us + 2000000) AS alone
    FROM both_stores r WHERE camera_id IS NOT NULL AND us IS NOT NULL)
SELECT camera_id, make_timestamp(us)::DATE AS event_date, count(*) FILTER (is_doc) AS n_docs,
       count(*) FILTER (NOT is_doc) AS n_registry, count(*) FILTER (is_doc AND alone) AS docs_only,
       count(*) FILTER (NOT is_doc AND alone) AS registry_only
FROM compared GROUP BY 1, 2"""

DISTINCT_DETECTIONS = """
SELECT camera_id, frame_time, violation_type, license_plate, coalesce(length(snapshot), 0) AS snapshot_size,
       coalesce(snapshot, '') AS car_snapshot_base64
FROM (SELECT DISTINCT camera_id, frame_time, violation_type, license_plate, car_snapshot_base64 AS snapshot
      FROM violation_docs)"""

# Exact reference values for the approximate latency quantiles and distinct plate counts.
LATENCIES_PER_CAMERA = f"""
SELECT camera_id, list(us) AS delays FROM (SELECT *, epoch_us({DETECTED_TIME}) - 1000 * ms AS us FROM {TIMED_DOCS})
WHERE camera_id IS NOT NULL AND us IS NOT NULL GROUP BY camera_id ORDER BY camera_id"""

EXACT_DISTINCT_PLATES = f"""
SELECT CASE grouping(day, monday) WHEN 1 THEN 'day' WHEN 2 THEN 'week' ELSE 'all' END AS grain,
       coalesce(day, monday) AS period_start, count(*) AS n_docs, count(DISTINCT plate) AS n_plates
FROM (SELECT epoch_ms(ms)::DATE AS day, date_trunc('week', day)::DATE AS monday, {clean_plate_sql("license_plate")} AS plate
      FROM {TIMED_DOCS})
WHERE day IS NOT NULL AND plate IS NOT NULL GROUP BY GROUPING SETS (day, monday, ()) ORDER BY 1, 2"""
