"""DuckDB SQL equivalents of the registry queries."""

from stopline.plans.shared_sql import FRAME_MILLIS, format_ctime_sql

VIOLATION_DETAILS = """
SELECT v.camera, k.cam_location, c.id AS carid, c.color AS carcolor, c.first_sighted AS firstsighted,
       'car_images/' || nullif(c.car_image, '') AS carimage, c.license_number AS licensenumber,
       'license_images/' || nullif(c.license_image, '') AS licenseimage, c.num_rules_broken AS numrulesbroken,
       c.car_owner AS carowner, r.rule_name AS rulename, r.fine AS rulefine, v.violation_time, r.id AS ruleid, v.cleared
FROM violations v JOIN cameras k ON k.id = v.camera JOIN cars c ON c.id = v.car JOIN road_rules r ON r.id = v.rule_id"""

OPEN_VIOLATIONS = f"""
SELECT * EXCLUDE (cleared), {format_ctime_sql("violation_time")} AS time_text FROM ({VIOLATION_DETAILS}) WHERE NOT cleared"""

ARCHIVED_VIOLATIONS = (
    f"SELECT * EXCLUDE (cleared) FROM ({VIOLATION_DETAILS}) WHERE cleared"
)

_SEARCHES = {
    "camera": "camera = 'cam_01'",
    "color": "carcolor = 'White'",
    "license": "contains(licensenumber, 'ZQ')",
    "time": "epoch_us(violation_time) BETWEEN 1741564800000000 AND 1742774400000000",
}
SEARCH_VIOLATIONS = f"WITH details AS ({VIOLATION_DETAILS})\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS search_name, * FROM details WHERE {condition}"
    for name, condition in {
        **_SEARCHES,
        "combined": " AND ".join(_SEARCHES.values()),
    }.items()
)

CAMERA_DETAILS = """
SELECT id AS camera_id, cam_location, 'videos/' || feed AS feed_path,
       (SELECT count(*) FROM violations WHERE camera = id) AS n_violations
FROM cameras"""

CAMERA_DIRECTORY = """
SELECT coalesce(cam_group, g.group_name) AS group_name, id AS camera_id, cam_location, feed,
       g.group_name IS NOT NULL AS listed
FROM cameras FULL JOIN (SELECT DISTINCT group_name FROM camera_groups WHERE group_name IS NOT NULL) g
  ON g.group_name = cam_group"""

LICENSE_COMPLETION = """
SELECT typed, id AS car, license_number
FROM cars JOIN (VALUES (''), ('ZQ'), ('XV1')) t(typed) ON typed = '' OR starts_with(license_number, typed)"""

DISTINCT_CAR_COLORS = "SELECT color, count(*) AS n_cars FROM cars GROUP BY color"

MAX_CAR_ID = "SELECT coalesce(max(id), 1) AS max_id FROM cars"

ORPHAN_VIOLATIONS = """
SELECT *, camera IS NOT NULL AND camera NOT IN (SELECT id FROM cameras) AS missing_camera,
       car IS NOT NULL AND car NOT IN (SELECT id FROM cars) AS missing_car,
       rule_id IS NOT NULL AND rule_id NOT IN (SELECT id FROM road_rules) AS missing_rule
FROM violations WHERE missing_camera OR missing_car OR missing_rule"""

OUTSTANDING_FINES = f"""
SELECT coalesce(carowner, '') AS car_owner, count(DISTINCT carid) AS n_cars, count(*) AS n_open,
       sum(coalesce(rulefine, 0)) AS total_fine, min(violation_time) AS oldest_time,
       rank() OVER (ORDER BY round(sum(coalesce(rulefine, 0)), 2) DESC) AS debt_rank
FROM ({VIOLATION_DETAILS}) WHERE NOT cleared GROUP BY 1"""

_TICKET_ENTRIES = {
    "License Number": "coalesce(licensenumber, '')",
    "Rule Broken :": "rulename",
    "Fine :": "coalesce(rulefine::VARCHAR, 'None')",
}
_TICKET_BODY = " || ".join(
    f"'#  ' || rpad('{label}', 36, ' ') || E'#\\n#' || repeat(' ', 35 - length({value})) || {value} || E'   #\\n'"
    for label, value in _TICKET_ENTRIES.items()
)
TEXT_TICKETS = f"""
SELECT camera, carid AS car, ruleid AS rule_id, violation_time, 'tickets/' || carid || '.txt' AS file_name,
       repeat('#', 40) || chr(10) || {_TICKET_BODY} || repeat('#', 40) || chr(10) AS ticket_text
FROM ({VIOLATION_DETAILS}) WHERE NOT cleared"""

EXPORT_TEXT_TICKETS = f"""
SELECT car, file_name, ticket_text FROM ({TEXT_TICKETS})
QUALIFY row_number() OVER (PARTITION BY car ORDER BY violation_time DESC NULLS LAST, rule_id DESC) = 1"""


def _cast_field_sql(field: str, pattern: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match(form.{field}, ' *{pattern} *') THEN trim(form.{field})::{kind} END"


def _numeric_field_sql(field: str) -> str:
    return _cast_field_sql(field, r"-?[0-9]+(\.[0-9]+)?", "DOUBLE")


_SCREENED = f"""
typed AS (
    SELECT *, {_cast_field_sql("car_text", "[0-9]{1,18}", "BIGINT")} AS typed_car,
           {_cast_field_sql("rule_text", "[0-9]{1,18}", "BIGINT")} AS typed_rule,
           CASE edit_kind WHEN 'add_car' THEN car::VARCHAR WHEN 'add_camera' THEN camera
                WHEN 'add_rule' THEN form.rule_name
                ELSE typed_car || '/' || typed_rule || '/' || epoch_us(violation_time) END AS new_key
    FROM registry_edits WHERE edit_kind IN ('add_car', 'add_camera', 'add_rule', 'add_violation')),
taken(kind, old_key) AS (
    SELECT 'add_car', id::VARCHAR FROM cars UNION SELECT 'add_camera', id FROM cameras
    UNION SELECT 'add_rule', rule_name FROM road_rules
    UNION SELECT 'add_violation', car || '/' || rule_id || '/' || epoch_us(violation_time) FROM violations),
screened AS (
    SELECT typed.*, first(edit_id) OVER (PARTITION BY edit_kind, new_key ORDER BY submitted_at, edit_id) AS earliest,
           CASE WHEN new_key IS NULL THEN 'missing_key' WHEN old_key IS NOT NULL THEN 'exists'
                WHEN earliest <> edit_id THEN 'repeated' END AS reason
    FROM typed LEFT JOIN taken ON kind = edit_kind AND old_key = new_key),
accepted AS (SELECT * FROM screened WHERE reason IS NULL)"""

KEY_CONFLICTS = f"""
WITH {_SCREENED}
SELECT edit_id, edit_kind, reason, CASE WHEN reason = 'repeated' THEN earliest END AS winner_edit_id
FROM screened WHERE reason IS NOT NULL"""

ADD_CARS = f"""
WITH {_SCREENED}
SELECT * FROM cars UNION ALL
SELECT car, coalesce(form.color, ''), NULL, coalesce(string_split(form.license_image, '/')[-1], ''),
       coalesce(form.license_number, ''), coalesce(string_split(form.car_image, '/')[-1], ''), 0,
       coalesce(form.car_owner, '')
FROM accepted WHERE edit_kind = 'add_car'"""

ADD_CAMERAS = f"""
WITH {_SCREENED}
SELECT * FROM cameras UNION ALL
SELECT camera, form.cam_location, {_numeric_field_sql("x_text")}, {_numeric_field_sql("y_text")}, string_split(form.feed, '/')[-1],
       form.cam_group, NULL, NULL, NULL
FROM accepted WHERE edit_kind = 'add_camera'"""

ADD_RULES = f"""
WITH {_SCREENED}
SELECT * FROM road_rules UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM road_rules) + row_number() OVER (ORDER BY submitted_at, edit_id),
       form.rule_name, {_numeric_field_sql("fine_text")}
FROM accepted WHERE edit_kind = 'add_rule'"""

ADD_VIOLATIONS = f"""
WITH {_SCREENED}
SELECT * FROM violations UNION ALL
SELECT camera, typed_car, typed_rule, violation_time, false FROM accepted WHERE edit_kind = 'add_violation'"""


def _clear_violations_sql(violations: str) -> str:
    return f"""
    SELECT * REPLACE (CASE WHEN matched THEN true ELSE cleared END AS cleared)
    FROM (SELECT *, EXISTS (FROM registry_edits e WHERE edit_kind = 'clear_violation' AND e.car = v.car
                            AND e.rule_id = v.rule_id AND e.violation_time = v.violation_time) AS matched
          FROM {violations} v)"""


CLEAR_VIOLATIONS = _clear_violations_sql("violations")

CLEAR_ALL_VIOLATIONS = "SELECT * REPLACE (true AS cleared) FROM violations"


def _key_mapping_sql(parent: str, column: str) -> str:
    """Build SQL that maps each edited key to its final value by replaying the edits in order."""
    return f"""(
    WITH RECURSIVE steps AS (
        SELECT {column} AS source, CASE WHEN edit_kind = 'rekey_{parent}' THEN new_{column} END AS target,
               row_number() OVER (ORDER BY submitted_at, edit_id) AS turn
        FROM registry_edits
        WHERE source IS NOT NULL AND (edit_kind = 'delete_{parent}' OR target IS NOT NULL)),
    walk(old_key, new_key, turn) AS (
        SELECT DISTINCT source, source, 0::BIGINT FROM steps
        UNION ALL
        SELECT old_key, arg_min_null(target, steps.turn), min(steps.turn)
        FROM walk JOIN steps ON source = new_key AND steps.turn > walk.turn GROUP BY old_key)
    SELECT old_key, arg_max_null(new_key, turn) AS new_key FROM walk GROUP BY old_key)"""


def _remap_keys_sql(table: str, key: str, parent: str, column: str) -> str:
    return f"""(
    SELECT t.* REPLACE (coalesce(new_key, {key}) AS {key})
    FROM {table} t LEFT JOIN {_key_mapping_sql(parent, column)} ON old_key = {key}
    WHERE old_key IS NULL OR new_key IS NOT NULL)"""


def _cascade_changes_sql(violations: str) -> str:
    for parent, column in ("camera", "camera"), ("car", "car"), ("rule", "rule_id"):
        violations = _remap_keys_sql(violations, column, parent, column)
    return violations


CASCADE_CHANGES = f"SELECT * FROM {_cascade_changes_sql('violations')}"

APPLY_REGISTRY_EDITS = f"""
WITH next_cameras AS ({ADD_CAMERAS}), next_cars AS ({ADD_CARS}), next_rules AS ({ADD_RULES}),
     next_violations AS ({ADD_VIOLATIONS}), after_clearing AS ({_clear_violations_sql("next_violations")})
SELECT * EXCLUDE (matched),
       coalesce(camera IN (SELECT id FROM {_remap_keys_sql("next_cameras", "id", "camera", "camera")}), false) AS has_camera,
       coalesce(car IN (SELECT id FROM {_remap_keys_sql("next_cars", "id", "car", "car")}), false) AS has_car,
       coalesce(rule_id IN (SELECT id FROM {_remap_keys_sql("next_rules", "id", "rule", "rule_id")}), false) AS has_rule
FROM {_cascade_changes_sql("after_clearing")}"""

REFRESH_CAR_COUNTERS = """
SELECT id, coalesce(first_camera, first_sighted) AS first_sighted, coalesce(n, 0)::INTEGER AS num_rules_broken
FROM cars LEFT JOIN (
    SELECT car, count(*) AS n,
           first(camera ORDER BY violation_time, camera)
               FILTER (camera IS NOT NULL AND violation_time IS NOT NULL) AS first_camera
    FROM violations GROUP BY car) ON car = id"""

PURGE_REGISTRY = """
SELECT 'cars' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
       coalesce(max(id), 1) AS max_id_before, 1::BIGINT AS max_id_after FROM cars
UNION ALL SELECT 'violations', count(*), 0, NULL, NULL FROM violations
UNION ALL SELECT 'cameras', count(*), count(*), NULL, NULL FROM cameras
UNION ALL SELECT 'road_rules', count(*), count(*), NULL, NULL FROM road_rules"""

RECORD_DETECTIONS = f"""
SELECT violation_id, camera_id AS camera, car, 'car_' || car || '.png' AS car_image,
       (CASE detector WHEN 'direction' THEN 3 ELSE 1 END)::BIGINT AS rule_id,
       epoch_ms({FRAME_MILLIS}) AS violation_time, false AS cleared
FROM (SELECT *, ({MAX_CAR_ID}) + row_number() OVER (ORDER BY camera_id, violation_id) AS car
      FROM violation_docs JOIN cameras ON id = camera_id)"""
