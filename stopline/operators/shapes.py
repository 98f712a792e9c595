"""Detection rules for tables of moving objects (blobs), from either built-in or site-provided detectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.functions import rules
from stopline.functions.text import snapshot_name
from stopline.functions.times import floor_div
from stopline.operators.cameras import attach_camera_config, camera_config
from stopline.scaling.ordering import with_running_aggregate
from stopline.schemas import BLOB_KEY, FRAME_KEY
from stopline.settings import RED_LIGHT

# About 44 minutes of video. Limits how much of one camera's data a task has to sort or hold in memory.
FRAMES_PER_CHUNK = 65_536


def frame_chunk(frame_col: str = "seq") -> Column:
    """Return the index of the chunk that contains a frame, within its camera's timeline."""
    return floor_div(F.col(frame_col), FRAMES_PER_CHUNK)


def filter_vehicle_blobs(
    blobs: DataFrame, cameras: DataFrame, detector: str | None = None
) -> DataFrame:
    """Return the distinct blobs within their camera's vehicle size limits, with the camera's ``detector``."""
    if detector:
        vehicles = attach_camera_config(blobs, cameras, detector).filter(
            rules.is_vehicle(detector)
        )
    else:
        vehicles = attach_camera_config(blobs, cameras).filter(
            ~rules.is_too_small() & ~rules.is_too_large()
        )
    return vehicles.select(*blobs.columns, "detector").distinct()


def find_red_light_hits(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the distinct blobs that run a red light. A car that stays in the stop band yields one hit per frame."""
    hits = attach_camera_config(blobs, cameras, RED_LIGHT).filter(
        rules.runs_red_light()
    )
    return hits.select(*blobs.columns, "detector").distinct()


def filter_stop_band_blobs(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the distinct vehicle blobs centred in the stop band, regardless of signal state."""
    with_config = attach_camera_config(blobs, cameras, RED_LIGHT)
    return (
        with_config.filter(rules.is_vehicle(RED_LIGHT) & rules.in_stop_band())
        .select(blobs.columns)
        .distinct()
    )


def with_running_violation_count(hits: DataFrame) -> DataFrame:
    """Add ``running_count``: the cumulative hit count per camera, including the current row."""
    increment = F.lit(1).cast("bigint")
    return with_running_aggregate(
        hits,
        "running_count",
        F.sum,
        increment,
        by=["camera_id"],
        chunk=frame_chunk(),
        order=["seq", "blob_idx"],
    )


def red_light_violations(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return red-light hits with their bounding box centre, snapshot number and snapshot file name."""
    centre_x, centre_y = rules.box_centre()
    snapshot_no = F.col("running_count") - 1
    return with_running_violation_count(
        find_red_light_hits(blobs.drop("cx", "cy"), cameras)
    ).select(
        *BLOB_KEY,
        "ts",
        centre_x.alias("centre_x"),
        centre_y.alias("centre_y"),
        snapshot_no.alias("snapshot_no"),
        snapshot_name(snapshot_no).alias("file_name"),
    )


def compute_zone_occupancy(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count approach-zone vehicles per red-light camera frame with blobs, and flag frames that update the baseline."""
    in_zone_blob_idx = F.when(
        rules.is_vehicle(RED_LIGHT) & rules.in_approach_zone(), F.col("blob_idx")
    )
    by_frame = attach_camera_config(blobs, cameras, RED_LIGHT).groupBy(
        *FRAME_KEY, "dynamic_baseline"
    )
    return by_frame.agg(
        F.count_distinct(in_zone_blob_idx).alias("n_vehicles")
    ).selectExpr(
        *FRAME_KEY,
        "n_vehicles",
        "n_vehicles > 0 as occupied",
        "dynamic_baseline or n_vehicles = 0 as renews_baseline",
    )


def count_frames_and_hits(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count frames and red-light hits per camera, including unregistered cameras."""
    # Every row emits a null frame marker and a hit also emits its blob index, so one shuffle deduplicates both.
    frame_marker = F.lit(None).cast("int")
    is_hit = F.col("detector").isNotNull() & rules.runs_red_light()
    markers = F.explode(
        F.when(is_hit, F.array(frame_marker, "blob_idx")).otherwise(
            F.array(frame_marker)
        )
    ).alias("hit")
    deduped = (
        blobs.join(camera_config(cameras, RED_LIGHT), "camera_id", "left")
        .select(*FRAME_KEY, markers)
        .distinct()
    )
    return deduped.groupBy("camera_id").agg(
        F.count_if(F.col("hit").isNull()).alias("n_frames"),
        F.count("hit").alias("n_violations"),
    )


def compute_blob_area_quantiles(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count blobs outside each camera's area limits and compute approximate area quantiles (0.1% rank error)."""
    areas = attach_camera_config(blobs.select(*BLOB_KEY, "area").distinct(), cameras)
    summary = areas.groupBy("camera_id").agg(
        F.count("*").alias("n_blobs"),
        F.count_if(rules.is_too_small()).alias("n_too_small"),
        F.count_if(rules.is_too_large()).alias("n_too_large"),
        F.percentile_approx("area", [0.05, 0.5, 0.95], 1000).alias("q"),
    )
    return summary.selectExpr(
        "* except (q)", "q[0] as area_p05", "q[1] as area_p50", "q[2] as area_p95"
    )
