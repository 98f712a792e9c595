"""Queries on camera frames, from raw topic records and recorded files to violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import footage
from stopline.operators import background, detection, frames, masks, messages
from stopline.schemas import BOX_COLUMNS, RECORD_KEY
from stopline.settings import DIRECTION, RED_LIGHT
from stopline.sources.storage import scratch_path
from stopline.sources.tables import read_cameras, read_pictures, read_table


def publish_camera_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded frames as keyed messages, then parse them and return their metadata and image stats."""
    published = footage.publish_frames(
        read_pictures(spark, data_dir, "frame_files"), scratch_path(spark, "topic")
    )
    received = messages.extract_message_images(
        messages.parse_frame_messages(published), "frame_no", "send_no"
    )
    return frames.compute_frame_stats(received).select(
        "camera_id",
        "frame_no",
        "send_no",
        "frame_time",
        "light",
        "width",
        "height",
        "mean_level",
    )


def parse_frame_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse topic records into deduplicated typed rows, using the default light state where it is missing."""
    fields = (
        *RECORD_KEY,
        "camera_id",
        "frame_time",
        "light",
        "length(frame_data) as data_length",
    )
    return _read_parsed_messages(spark, data_dir).selectExpr(*fields).distinct()


def route_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the detector, settings and rule for each frame, marking unroutable frames as rejected."""
    return messages.route_frames(
        _read_parsed_messages(spark, data_dir), read_cameras(spark, data_dir)
    )


def frame_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames sent by each camera, with a progress marker every 30 frames."""
    return messages.count_frames(
        messages.get_arrivals(_read_parsed_messages(spark, data_dir))
    )


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's image and return its dimensions, channel sums and pixel hash."""
    decoded = frames.decode_frames(
        _read_message_images(spark, data_dir).select(
            *RECORD_KEY, "camera_id", "picture"
        )
    )
    return decoded.drop("pixels").distinct()


def prepare_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each frame for red-light detection and return its brightness, contrast and stop line."""
    prepared = frames.prepare_frames(
        _read_message_images(spark, data_dir).select(*RECORD_KEY, "picture")
    )
    return prepared.drop("working").dropDuplicates(RECORD_KEY)


def motion_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each red-light frame's mask hash and the number of pixels that differ from the camera's baseline."""
    summary_columns = "camera_id", "changed_pixels", "mask_pixels", "mask_sha256"
    return _compute_motion_masks(spark, data_dir).select(*RECORD_KEY, *summary_columns)


def extract_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per blob in the motion masks, with its bounding box, area and centroid."""
    blobs = masks.extract_blobs(
        _compute_motion_masks(spark, data_dir).select(*RECORD_KEY, "camera_id", "mask")
    )
    return blobs.select(
        *RECORD_KEY, "blob_idx", "camera_id", *BOX_COLUMNS, "area", "cx", "cy"
    )


def subtract_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run background subtraction for the direction cameras and count foreground and shadow pixels per frame."""
    numbered_frames, _ = _read_frames_and_cameras(spark, data_dir, DIRECTION)
    segmented = background.subtract_background(numbered_frames)
    return segmented.select(
        *RECORD_KEY, "camera_id", "frame_idx", "foreground_pixels", "shadow_pixels"
    )


def detect_red_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cars on the stop line during a red light from the frame images."""
    detections = detection.detect_red_light(
        *_read_frames_and_cameras(spark, data_dir, RED_LIGHT)
    )
    return detections.select(*RECORD_KEY, "hit_no", "camera_id", *BOX_COLUMNS)


def detect_wrong_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect wrong-way vehicles from the frame images."""
    detections = detection.detect_wrong_direction(
        *_read_frames_and_cameras(spark, data_dir, DIRECTION)
    )
    return detections.select(*RECORD_KEY, "hit_no", "camera_id", *BOX_COLUMNS)


def detect_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors on the archived frames and return each detection's bounding box and evidence crop hash."""
    records = read_pictures(spark, data_dir, "frame_messages")
    cameras = read_cameras(spark, data_dir)
    return footage.export_hits(records, cameras, scratch_path(spark, "hits")).drop(
        "crop"
    )


def record_footage_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a car and a violation into the registry for each detection in the recorded footage."""
    changes, cars, violations = (
        read_table(spark, data_dir, name)
        for name in ("signal_changes", "cars", "violations")
    )
    files = read_pictures(spark, data_dir, "frame_files")
    cameras = read_cameras(spark, data_dir)
    return footage.record_footage(
        files, changes, cameras, cars, violations, scratch_path(spark, "registry")
    )


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_frame_messages(
        read_pictures(spark, data_dir, "frame_messages")
    )


def _read_message_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read message images, keeping duplicates: deduplicating the smaller results avoids shuffling the images."""
    return messages.extract_message_images(_read_parsed_messages(spark, data_dir))


def _read_frames_and_cameras(
    spark: SparkSession, data_dir: str, detector: str
) -> tuple[DataFrame, DataFrame]:
    cameras = read_cameras(spark, data_dir)
    return (
        messages.number_by_arrival(
            messages.extract_camera_images(
                _read_parsed_messages(spark, data_dir), cameras, detector
            )
        ),
        cameras,
    )


def _compute_motion_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    cameras = read_cameras(spark, data_dir)
    valid_frames = frames.filter_valid_frames(
        messages.extract_camera_images(
            _read_parsed_messages(spark, data_dir), cameras, RED_LIGHT
        )
    )
    return masks.compute_motion_masks(messages.number_by_arrival(valid_frames), cameras)
