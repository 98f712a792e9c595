"""Queries on the motion blobs reported by cameras: zones, signals, tracks and crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopline.operators import crossings, lanes, shapes, signals, tracking
from stopline.schemas import BLOB_KEY, BOX_COLUMNS
from stopline.settings import DIRECTION, RED_LIGHT
from stopline.sources.tables import read_cameras, read_table


def filter_vehicle_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter blobs by the vehicle area thresholds of their camera's detector."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    return shapes.filter_vehicle_blobs(blobs.select(*BLOB_KEY, "area"), cameras).select(
        *BLOB_KEY, "detector", "area"
    )


def red_light_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle centred in the stop band during a red light, with its snapshot number."""
    return shapes.red_light_violations(*_read_blobs_and_cameras(spark, data_dir))


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each frame has a vehicle in the approach zone and whether it refreshes the baseline."""
    return shapes.compute_zone_occupancy(*_read_blobs_and_cameras(spark, data_dir))


def blob_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blob area quantiles per camera, to check that the area thresholds suit its field of view."""
    return shapes.compute_blob_area_quantiles(*_read_blobs_and_cameras(spark, data_dir))


def learn_lane_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's four lane centres from vehicle positions."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    return lanes.learn_lane_centres(
        shapes.filter_vehicle_blobs(blobs.select(*BLOB_KEY, "area", "cx"), cameras)
    )


def signal_state_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the camera's operator-set signal state as of each frame's timestamp."""
    return signals.get_signal_state_asof(
        read_table(spark, data_dir, "blobs"), _read_red_phases(spark, data_dir)
    )


def red_phase_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop-band detections per camera for each red phase in the signal log."""
    return signals.count_red_phase_violations(
        _read_red_phases(spark, data_dir), *_read_blobs_and_cameras(spark, data_dir)
    )


def track_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a track id to each vehicle blob from the direction cameras."""
    points = tracking.track_vehicles(
        _select_vehicles(*_read_blobs_and_cameras(spark, data_dir), DIRECTION)
    )
    return points.select(*BLOB_KEY, "track_id", "cx", "cy")


def expire_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expired tracks with their first and last positions and frames."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    return tracking.expire_tracks(
        tracking.track_vehicles(_select_vehicles(blobs, cameras, DIRECTION)), blobs
    )


def track_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track point with the preceding positions in its track."""
    return tracking.build_track_history(
        tracking.track_vehicles(
            _select_vehicles(*_read_blobs_and_cameras(spark, data_dir), DIRECTION)
        )
    )


def line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where tracks cross the upper tripwire moving up or the lower tripwire moving down."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    points = tracking.track_vehicles(_select_vehicles(blobs, cameras, DIRECTION))
    return crossings.line_crossings(points, cameras).select(
        *BLOB_KEY, "track_id", "direction", "p1", "p2"
    )


def wrong_direction_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wrong-way vehicles with the bounding boxes for their evidence crops."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    points = tracking.track_vehicles(_select_vehicles(blobs, cameras, DIRECTION, "ts"))
    return crossings.wrong_direction_violations(points, cameras)


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legal and wrong-way crossings for each direction camera."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    return crossings.direction_counts(
        tracking.with_previous_positions(_select_vehicles(blobs, cameras, DIRECTION)),
        cameras,
    )


def tracked_red_light_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track that runs a red light, including fast cars that skip the stop band between frames."""
    blobs, cameras = _read_blobs_and_cameras(spark, data_dir)
    points = tracking.track_vehicles(
        _select_vehicles(blobs, cameras, RED_LIGHT, "light")
    )
    return crossings.tracked_red_light_crossings(points, cameras)


def label_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the violations from both detectors and add a running count per camera."""
    return crossings.label_violations(*_read_blobs_and_cameras(spark, data_dir))


def _read_blobs_and_cameras(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "blobs"), read_cameras(spark, data_dir)


def _read_red_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.compute_red_phases(read_table(spark, data_dir, "signal_changes"))


def _select_vehicles(
    blobs: DataFrame, cameras: DataFrame, detector: str, *carried: str
) -> DataFrame:
    """Select a detector's vehicle blobs with only the tracking columns and the ``carried`` passthrough columns."""
    projected = blobs.select(*BLOB_KEY, *BOX_COLUMNS, "area", "cx", "cy", *carried)
    return shapes.filter_vehicle_blobs(projected, cameras, detector).drop(
        "area", "detector"
    )
