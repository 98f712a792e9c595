"""DuckDB SQL equivalents of the topic record queries that do not require image decoding."""

MESSAGES = """(
    SELECT *, message ->> 'camera_id' AS camera_id
    FROM (SELECT *, CASE WHEN try(json_type(content)) = 'OBJECT' THEN content END AS message
          FROM (SELECT DISTINCT *, try(decode(msg_value)) AS content FROM frame_messages)))"""

PARSE_FRAME_MESSAGES = f"""
SELECT msg_partition, msg_offset, camera_id,
       CASE WHEN json_type(message, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (message ->> 'timestamp')::DOUBLE END AS frame_time,
       coalesce(nullif(message ->> 'light', ''), 'Green') AS light,
       length(message ->> 'frame_data')::INTEGER AS data_length
FROM {MESSAGES}"""

ROUTE_FRAMES = f"""
SELECT msg_partition, msg_offset, camera_id,
       CASE WHEN detector IN ('red_light', 'direction') THEN detector ELSE 'rejected' END AS route,
       (CASE detector WHEN 'red_light' THEN 1 WHEN 'direction' THEN 3 END)::BIGINT AS rule_id,
       CASE detector WHEN 'red_light' THEN coalesce(diff_threshold, 30) END AS diff_threshold,
       CASE detector WHEN 'red_light' THEN coalesce(dynamic_baseline, false) END AS dynamic_baseline
FROM {MESSAGES} LEFT JOIN cameras ON id = camera_id WHERE camera_id IS NOT NULL"""

FRAME_COUNTS = f"""
SELECT camera_id, row_number() OVER (PARTITION BY camera_id ORDER BY msg_offset, msg_partition) AS frames_sent,
       msg_offset, arrived_at, frames_sent % 30 = 0 AS is_mark,
       frames_sent = count(*) OVER (PARTITION BY camera_id) AS is_last
FROM {MESSAGES} WHERE camera_id IS NOT NULL QUALIFY is_mark OR is_last"""
