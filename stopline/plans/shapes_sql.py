"""DuckDB SQL equivalents of the blob queries."""


def _detector_blobs_sql(detector: str) -> str:
    return f"""
    SELECT DISTINCT blobs.*, x + w / 2 AS centre_x, y + h / 2 AS centre_y, detector, dynamic_baseline
    FROM blobs JOIN cameras ON id = camera_id WHERE detector = '{detector}'"""


RED_LIGHT_VEHICLES = f"{_detector_blobs_sql('red_light')} AND area >= 500"
DIRECTION_VEHICLES = (
    f"{_detector_blobs_sql('direction')} AND area > 1536 AND area < 20000"
)

_IN_LANES = "centre_x > 100 AND centre_x < 450"
_IN_BAND = "centre_y > 145 AND centre_y < 150"
_STOP_BAND = f"SELECT * FROM ({RED_LIGHT_VEHICLES}) WHERE {_IN_LANES} AND {_IN_BAND}"
RED_LIGHT_HITS = f"{_STOP_BAND} AND light = 'Red'"

FILTER_VEHICLE_BLOBS = f"""
SELECT camera_id, seq, blob_idx, detector, area FROM ({RED_LIGHT_VEHICLES} UNION ALL {DIRECTION_VEHICLES})"""

RED_LIGHT_VIOLATIONS = f"""
SELECT camera_id, seq, blob_idx, ts, centre_x, centre_y,
       row_number() OVER (PARTITION BY camera_id ORDER BY seq, blob_idx) - 1 AS snapshot_no,
       'car_' || snapshot_no || '.png' AS file_name
FROM ({RED_LIGHT_HITS})"""

ZONE_OCCUPANCY = f"""
SELECT camera_id, seq, count(*) FILTER (area >= 500 AND {_IN_LANES} AND centre_y > 45 AND centre_y < 250) AS n_vehicles,
       n_vehicles > 0 AS occupied, n_vehicles = 0 OR coalesce(bool_or(dynamic_baseline), false) AS renews_baseline
FROM ({_detector_blobs_sql("red_light")}) GROUP BY 1, 2"""

_SIGNAL_STATES = """
numbered AS (
    SELECT *, count(*) FILTER (signal_action <> 'toggle')
                  OVER (PARTITION BY camera_id ORDER BY changed_at, change_id) AS n_sets
    FROM (SELECT DISTINCT * FROM signal_changes WHERE signal_action IN ('red', 'green', 'toggle'))),
states AS (
    SELECT camera_id, changed_at,
           count(*) FILTER (signal_action <> 'green')
               OVER (PARTITION BY camera_id, n_sets ORDER BY changed_at, change_id) % 2 = 1 AS red
    FROM numbered QUALIFY row_number() OVER (PARTITION BY camera_id, changed_at ORDER BY change_id DESC) = 1)"""

SIGNAL_STATE_ASOF = f"""
WITH {_SIGNAL_STATES}
SELECT f.camera_id, seq, ts, CASE WHEN red AND ts IS NOT NULL THEN 'Red' ELSE 'Green' END AS signal_light
FROM (SELECT camera_id, seq, min(ts) AS ts FROM blobs GROUP BY 1, 2) f
ASOF LEFT JOIN states s ON s.camera_id = f.camera_id AND ts >= changed_at"""

RED_PHASE_VIOLATIONS = f"""
WITH {_SIGNAL_STATES},
switches AS (FROM states QUALIFY red <> lag(red, 1, false) OVER (PARTITION BY camera_id ORDER BY changed_at)),
phases AS (
    SELECT camera_id, changed_at AS red_from,
           lead(changed_at) OVER (PARTITION BY camera_id ORDER BY changed_at) AS red_until
    FROM switches QUALIFY red)
SELECT p.camera_id, red_from, red_until, count(ts) AS n_hits,
       count(ts) FILTER (light IS DISTINCT FROM 'Red') AS n_disputed,
       epoch_us(min(ts)) - epoch_us(red_from) AS first_hit_us
FROM phases p LEFT JOIN ({_STOP_BAND}) b
  ON b.camera_id = p.camera_id AND ts >= red_from AND ts < coalesce(red_until, 'infinity')
GROUP BY 1, 2, 3"""


def _track_vehicles_sql(vehicles: str) -> str:
    """Build SQL that assigns blobs to tracks sequentially, identifying each track by its first blob.

    Tracking state is reset after any frame gap long enough to expire all tracks.
    """
    return f"""(
    WITH RECURSIVE ordered AS MATERIALIZED (
        SELECT *, row_number() OVER camera AS turn, coalesce(seq - lag(seq) OVER camera > 5, true) AS afresh
        FROM ({vehicles}) WINDOW camera AS (PARTITION BY camera_id ORDER BY seq, blob_idx)),
    walk(camera_id, turn, opener, tracks) AS (
        SELECT camera_id, turn, turn, [{{'opener': turn, 'seq': seq, 'x': cx, 'y': cy}}] FROM ordered WHERE afresh
        UNION ALL
        SELECT camera_id, turn, chosen,
               [t FOR t IN tracks IF t.opener <> chosen] || [{{'opener': chosen, 'seq': seq, 'x': cx, 'y': cy}}]
        FROM (SELECT b.*, tracks,
                     coalesce(list_min([t.opener FOR t IN tracks
                                        IF b.seq - t.seq <= 5 AND abs(b.x - t.x) <= b.w AND abs(b.y - t.y) <= b.h]),
                              b.turn) AS chosen
              FROM walk JOIN ordered b ON b.camera_id = walk.camera_id AND b.turn = walk.turn + 1 AND NOT afresh))
    SELECT ordered.*, dense_rank() OVER (PARTITION BY camera_id ORDER BY opener) AS track_id,
           lag(cy) OVER track AS p1, lag(cy, 2) OVER track AS p2, lag(centre_y) OVER track AS previous_y
    FROM ordered JOIN walk USING (camera_id, turn) WINDOW track AS (PARTITION BY camera_id, opener ORDER BY turn))"""


TRACK_POINTS = _track_vehicles_sql(DIRECTION_VEHICLES)
_UP = "p1 < 192 AND 192 <= p2"
_DOWN = "p1 > 288 AND 288 >= p2"

TRACK_VEHICLES = (
    f"SELECT camera_id, seq, blob_idx, track_id, cx, cy FROM {TRACK_POINTS}"
)

TRACKS = f"""
SELECT camera_id, track_id, min(seq) AS first_seq, arg_min(cx, turn) AS first_x, arg_min(cy, turn) AS first_y,
       max(seq) AS last_seq, arg_max(cx, turn) AS last_x, arg_max(cy, turn) AS last_y, count(*) AS n_points,
       max(newest) - max(seq) > 5 AS ended
FROM {TRACK_POINTS} JOIN (SELECT camera_id, max(seq) AS newest FROM blobs GROUP BY 1) USING (camera_id) GROUP BY 1, 2"""

EXPIRE_TRACKS = (
    f"SELECT * EXCLUDE (ended), last_seq + 6 AS ended_seq FROM ({TRACKS}) WHERE ended"
)

TRACK_HISTORY = f"""
SELECT camera_id, seq, blob_idx, track_id, (count(*) OVER earlier)::INTEGER AS n_earlier,
       coalesce(list({{'cx': cx, 'cy': cy}}) OVER earlier, []) AS history
FROM {TRACK_POINTS}
WINDOW earlier AS (PARTITION BY camera_id, track_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

LINE_CROSSINGS = f"""
SELECT camera_id, seq, blob_idx, track_id, CASE WHEN {_UP} THEN 'up' WHEN {_DOWN} THEN 'down' END AS direction, p1, p2
FROM {TRACK_POINTS} WHERE direction IS NOT NULL"""

WRONG_DIRECTION_VIOLATIONS = f"""
SELECT camera_id, seq, blob_idx, track_id, ts, x, y, w, h,
       row_number() OVER (PARTITION BY camera_id, track_id ORDER BY turn) = 1 AS first_for_track
FROM {TRACK_POINTS} WHERE {_DOWN}"""

DIRECTION_COUNTS = f"""
SELECT id AS camera_id, count(DISTINCT track_id) AS n_tracks, count(*) FILTER ({_UP}) AS n_up,
       count(*) FILTER ({_DOWN}) AS n_down, n_down / nullif(n_up + n_down, 0) AS wrong_way_share
FROM cameras LEFT JOIN {TRACK_POINTS} p ON p.camera_id = id WHERE cameras.detector = 'direction' GROUP BY id"""

TRACKED_RED_LIGHT_CROSSINGS = f"""
SELECT camera_id, track_id, min(seq) AS first_seq, count(*) FILTER (hit) AS n_band_hits,
       count(*) FILTER (jump) AS n_jumps, n_band_hits = 0 AS missed_by_band
FROM (SELECT *, {_IN_BAND} AS hit,
             centre_y <= 145 AND previous_y >= 150 OR previous_y <= 145 AND centre_y >= 150 AS jump
      FROM {_track_vehicles_sql(RED_LIGHT_VEHICLES)})
WHERE light = 'Red' AND {_IN_LANES} AND (hit OR jump) GROUP BY 1, 2"""

LABEL_VIOLATIONS = f"""
SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY seq, blob_idx) AS running_count
FROM (SELECT camera_id, seq, blob_idx, ts, x, y, w, h, 'Red Light Crossing' AS violation_type, 1::BIGINT AS rule_id
      FROM ({RED_LIGHT_HITS})
      UNION ALL
      SELECT camera_id, seq, blob_idx, ts, x, y, w, h, 'Wrong Direction', 3 FROM {TRACK_POINTS} WHERE {_DOWN})"""

FRAME_TALLIES = f"""
SELECT camera_id, count(DISTINCT seq) AS n_frames,
       (SELECT count(*) FROM ({RED_LIGHT_HITS}) h WHERE h.camera_id = b.camera_id) AS n_violations
FROM blobs b GROUP BY camera_id"""

# Exact input values for the area quantile and lane centre estimates.
AREAS_PER_CAMERA = """
SELECT camera_id, detector, list(area) AS areas
FROM (SELECT DISTINCT * FROM blobs) JOIN cameras ON id = camera_id
WHERE detector IN ('red_light', 'direction') GROUP BY ALL ORDER BY camera_id"""

VEHICLE_COLUMNS_PER_CAMERA = f"""
SELECT camera_id, list(cx) AS cx FROM ({RED_LIGHT_VEHICLES} UNION ALL {DIRECTION_VEHICLES})
GROUP BY camera_id HAVING count(DISTINCT cx) >= 4"""
