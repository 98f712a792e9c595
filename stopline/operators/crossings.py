"""Track-based violations: tripwire crossings, and cars that skip the stop band between frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.functions import rules
from stopline.operators.cameras import attach_camera_config, camera_config
from stopline.operators.shapes import (
    filter_vehicle_blobs,
    find_red_light_hits,
    with_running_violation_count,
)
from stopline.operators.tracking import with_previous_positions
from stopline.scaling.joins import join_lookup
from stopline.schemas import BLOB_KEY, BOX_COLUMNS, TRACK_KEY
from stopline.settings import DIRECTION, RED, RED_LIGHT


def line_crossings(points: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return track points whose two previous points crossed a tripwire, with the crossing ``direction``.

    A crossing is therefore reported one point late, and is missed if the track ends on it.
    """
    direction = (
        F.when(rules.crossed_up(), "up")
        .when(rules.crossed_down(), "down")
        .alias("direction")
    )
    with_config = attach_camera_config(points.drop("detector"), cameras, DIRECTION)
    return with_config.select(*points.columns, direction).filter(
        "direction is not null"
    )


def wrong_direction_hits(points: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return track points that report a downward crossing. A track that jitters across the line yields several."""
    return (
        line_crossings(points, cameras).filter("direction = 'down'").drop("direction")
    )


def wrong_direction_violations(
    points: DataFrame, cameras: DataFrame, once_per_track: bool = False
) -> DataFrame:
    """Return wrong-way hits with their evidence box; ``first_for_track`` flags each track's earliest hit."""
    hits = wrong_direction_hits(points, cameras).withColumn(
        "turn", F.struct("seq", "blob_idx")
    )
    first_hits = hits.groupBy(TRACK_KEY).agg(F.min("turn").alias("first_turn"))
    flagged = join_lookup(hits, first_hits, TRACK_KEY, "inner").selectExpr(
        *BLOB_KEY,
        "track_id",
        "ts",
        *BOX_COLUMNS,
        "turn = first_turn as first_for_track",
    )
    return flagged.filter("first_for_track") if once_per_track else flagged


def direction_counts(points: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count tracks, legal crossings and wrong-way crossings for every direction camera."""
    counts = (
        attach_camera_config(points.drop("detector"), cameras, DIRECTION)
        .groupBy("camera_id")
        .agg(
            F.count_if(F.col("p1").isNull()).alias("n_tracks"),
            F.count_if(rules.crossed_up()).alias("n_up"),
            F.count_if(rules.crossed_down()).alias("n_down"),
        )
    )
    all_counts = (
        camera_config(cameras, DIRECTION)
        .select("camera_id")
        .join(counts, "camera_id", "left")
        .fillna(0)
    )
    return all_counts.withColumn(
        "wrong_way_share", F.expr("try_divide(n_down, n_up + n_down)")
    )


def tracked_red_light_crossings(points: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return one row per track that ran a red light, whether seen in the stop band or only on both sides of it."""
    centre_ys = rules.box_centre()[1], F.col("previous_centre_y")
    skipped_band = (F.least(*centre_ys) <= F.col("stop_top")) & (
        F.greatest(*centre_ys) >= F.col("stop_bottom")
    )
    with_config = attach_camera_config(points.drop("detector"), cameras, RED_LIGHT)
    events = with_config.filter(
        (F.col("light") == RED) & rules.in_watched_lanes()
    ).withColumn("hit", rules.in_stop_band())
    return (
        events.filter(F.col("hit") | skipped_band)
        .groupBy(TRACK_KEY)
        .agg(
            F.min("seq").alias("first_seq"),
            F.count_if("hit").alias("n_band_hits"),
            F.count_if(~F.col("hit")).alias("n_jumps"),
        )
        .withColumn("missed_by_band", F.col("n_band_hits") == 0)
    )


def label_hits(hits: DataFrame) -> DataFrame:
    """Label hits with the violation type and rule of their ``detector``. Requires a ``running_count`` column."""
    detector = F.col("detector")
    labels = rules.violation_type(detector).alias("violation_type"), rules.rule_id(
        detector
    ).alias("rule_id")
    return hits.select(*BLOB_KEY, "ts", *BOX_COLUMNS, *labels, "running_count")


def label_violations(blobs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Find and label red-light and wrong-way violations in blobs, with a running count per camera."""
    points = with_previous_positions(
        filter_vehicle_blobs(blobs.drop("light"), cameras, DIRECTION)
    )
    columns = *BLOB_KEY, "ts", *BOX_COLUMNS, "detector"
    hits = (
        find_red_light_hits(blobs, cameras)
        .select(*columns)
        .union(wrong_direction_hits(points, cameras).select(*columns))
    )
    return label_hits(with_running_violation_count(hits))
