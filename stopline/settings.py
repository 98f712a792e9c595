"""Detector names, their violation types and default settings."""

RED_LIGHT, DIRECTION = "red_light", "direction"
DETECTORS = (RED_LIGHT, DIRECTION)

RED, GREEN = "Red", "Green"

# Each detector's violation type in the document store and rule ID in the registry.
VIOLATION_TYPE = {RED_LIGHT: "Red Light Crossing", DIRECTION: "Wrong Direction"}
RULE_ID = {RED_LIGHT: 1, DIRECTION: 3}

# (width, height) of frames on the topic and of the downscaled image used for red-light detection.
FRAME_SIZE = (640, 480)
WORKING_SIZE = (500, 375)

RED_LIGHT_EVIDENCE_ZOOM = 4
MAX_TRACK_AGE = 5

# Per-camera settings. A column of the same name in the cameras table overrides the default.
CAMERA_DEFAULTS = {
    # Red-light detector, in downscaled image coordinates.
    "diff_threshold": 30,
    "dynamic_baseline": False,
    "red_light_min_area": 500,
    "stop_left": 100,
    "stop_right": 450,
    "stop_top": 145,
    "stop_bottom": 150,
    "approach_margin": 100,
    # Direction detector, in full-frame coordinates.
    "direction_min_area": 1536,
    "direction_max_area": 20000,
    "up_line": 192,
    "down_line": 288,
}
