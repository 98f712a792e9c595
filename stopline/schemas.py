"""Table schemas and key columns."""

TABLE_SCHEMAS = {
    "frame_messages": "msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, arrived_at timestamp",
    "frame_files": "camera_id string, frame_no bigint, captured_at timestamp, run_light string, file_bytes binary",
    "blobs": """camera_id string, seq bigint, blob_idx int, ts timestamp, light string,
        x int, y int, w int, h int, area double, cx int, cy int""",
    "signal_changes": "change_id bigint, camera_id string, changed_at timestamp, signal_action string",
    "violation_docs": """violation_id string, camera_id string, violation_type string, frame_time double,
        detected_at string, snapshot_size bigint, car_snapshot_base64 string, license_plate string""",
    "ocr_candidates": "crop_id string, attempt int, pos int, bbox array<int>, raw_text string, confidence double",
    "cameras": """id string, cam_location string, coordinate_x double, coordinate_y double, feed string,
        cam_group string, detector string, diff_threshold int, dynamic_baseline boolean""",
    "camera_groups": "group_name string",
    "road_rules": "id bigint, rule_name string, fine double",
    "cars": """id bigint, color string, first_sighted string, license_image string, license_number string,
        car_image string, num_rules_broken int, car_owner string""",
    "violations": "camera string, car bigint, rule_id bigint, violation_time timestamp, cleared boolean",
    "registry_edits": """edit_id bigint, submitted_at timestamp, edit_kind string, camera string, car bigint,
        rule_id bigint, violation_time timestamp, new_camera string, new_car bigint, new_rule_id bigint,
        form struct<color: string, license_number: string, license_image: string, car_image: string,
            car_owner: string, car_text: string, rule_text: string, rule_name: string, fine_text: string,
            cam_location: string, x_text: string, y_text: string, cam_group: string, feed: string>""",
}

REGISTRY_TABLES = ("cameras", "camera_groups", "road_rules", "cars", "violations")

# Deduplication keys: rows with the same key are duplicates.
RECORD_KEY = ["msg_partition", "msg_offset"]
FILE_KEY = ["camera_id", "frame_no"]
FRAME_KEY = ["camera_id", "seq"]
BLOB_KEY = ["camera_id", "seq", "blob_idx"]
READING_KEY = ["crop_id", "attempt", "pos"]

TRACK_KEY = ["camera_id", "track_id"]
VIOLATION_KEY = ["car", "rule_id", "violation_time"]
BOX_COLUMNS = ["x", "y", "w", "h"]

# Raw pixels in row-major order, as in Spark's image data source. Three-channel images are BGR.
IMAGE_STRUCT = "struct<height: int, width: int, nChannels: int, data: binary>"
SHAPE_SCHEMA = "blob_idx int, x int, y int, w int, h int, area double, cx int, cy int"
