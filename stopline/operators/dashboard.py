"""Dashboard metrics and feed, computed from violation documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopline.functions.text import format_kilobytes, default_if_empty
from stopline.functions.times import (
    HOUR,
    SECOND,
    event_millis,
    event_time,
    parse_iso,
    time_bucket,
)
from stopline.scaling.ordering import number_rows
from stopline.settings import DIRECTION, RED_LIGHT, VIOLATION_TYPE

FEED_LENGTH = 50
LATENCY_GOAL = 2 * SECOND
_MISSING_PLACEHOLDER = "—"

# Maximum number of feed rows to rank in a single task.
_MAX_TOP_K = 100_000


def is_red_light() -> Column:
    """Return whether ``violation_type`` exactly matches the red-light type, or null if it is null."""
    return F.col("violation_type") == VIOLATION_TYPE[RED_LIGHT]


def short_id() -> Column:
    """Return the last 8 characters of ``violation_id``, used as a display id."""
    return F.right("violation_id", F.lit(8)).alias("short_id")


def with_camera_group(df: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``cam_group``, which is null for an unknown camera."""
    return df.join(
        cameras.selectExpr("id as camera_id", "cam_group"), "camera_id", "left"
    )


def count_by_type(docs: DataFrame, *keys: str | Column) -> DataFrame:
    """Count documents per key, in total and for each of the two known types. Supports streaming input."""
    return docs.groupBy(*keys).agg(
        F.count("*").alias("total"),
        F.count_if(is_red_light()).alias("red_light"),
        F.count_if(F.col("violation_type") == VIOLATION_TYPE[DIRECTION]).alias(
            "wrong_direction"
        ),
    )


def compute_summary_metrics(camera_counts: DataFrame) -> DataFrame:
    """Roll up per-camera ``count_by_type`` results into one row. A camera is active once it has had a violation."""
    sums = [
        f"coalesce(sum({name}), 0) as {name}"
        for name in ("total", "red_light", "wrong_direction")
    ]
    return camera_counts.selectExpr(*sums, "count(camera_id) as cameras_active")


def violation_stats(docs: DataFrame) -> DataFrame:
    """Return one row with total and per-type document counts and the number of active cameras."""
    return compute_summary_metrics(count_by_type(docs, "camera_id"))


def count_hourly_violations(docs: DataFrame, cameras: DataFrame) -> DataFrame:
    """Apply ``count_by_type`` per camera group and event-time hour. Supports streaming input."""
    hour = F.timestamp_micros(time_bucket(event_time(F.col("frame_time")), HOUR) * HOUR)
    with_hour = docs.withColumn("hour_start", hour).filter("hour_start is not null")
    return count_by_type(
        with_camera_group(with_hour, cameras), "hour_start", "cam_group"
    )


def get_recent_violations(docs: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return the latest documents by processing time, with ``feed_rank`` and no snapshots; ``limit=0`` returns all."""
    metadata = docs.drop("car_snapshot_base64")
    newest_first = [F.desc_nulls_last("detected_at"), F.asc("violation_id")]
    if 0 < limit <= _MAX_TOP_K:
        top_k = metadata.orderBy(newest_first).limit(limit)
        ranked = top_k.withColumn(
            "feed_rank", F.row_number().over(Window.orderBy(newest_first))
        )
    else:
        ranked = number_rows(metadata, "feed_rank", order=newest_first)
        ranked = ranked.filter(F.col("feed_rank") <= limit) if limit else ranked
    return ranked.select(
        "violation_id",
        F.col("feed_rank").cast("int"),
        *metadata.drop("violation_id").columns,
    )


def build_violation_cards(feed: DataFrame) -> DataFrame:
    """Format rows from ``get_recent_violations`` as display cards."""
    size = F.col("snapshot_size")
    return feed.select(
        "violation_id",
        "feed_rank",
        short_id(),
        "detected_at",
        default_if_empty(F.col("camera_id"), _MISSING_PLACEHOLDER).alias("camera_text"),
        default_if_empty(F.col("violation_type"), _MISSING_PLACEHOLDER).alias(
            "type_text"
        ),
        F.when(is_red_light(), "red-light").otherwise("wrong-dir").alias("type_class"),
        default_if_empty(F.col("license_plate"), "Not detected").alias("plate_text"),
        F.coalesce(size > 0, F.lit(False)).alias("has_image"),
        F.when(size != 0, format_kilobytes(size, F.round))
        .otherwise(_MISSING_PLACEHOLDER)
        .alias("size_text"),
    )


def compute_latency_quantiles(
    docs: DataFrame, goal_us: int = LATENCY_GOAL
) -> DataFrame:
    """Compute frame-to-document latency per camera, in microseconds. Quantiles have at most 0.1% rank error."""
    latency = (
        F.unix_micros(parse_iso(F.col("detected_at")))
        - event_millis(F.col("frame_time")) * 1000
    )
    latencies = docs.select("camera_id", latency.alias("latency")).dropna()
    summary = latencies.groupBy("camera_id").agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("latency") > goal_us).alias("n_slow"),
        F.max("latency").alias("max_us"),
        F.percentile_approx("latency", [0.5, 0.95, 0.99], 1000).alias("q"),
    )
    return summary.selectExpr(
        "* except (q)", "q[0] as p50_us", "q[1] as p95_us", "q[2] as p99_us"
    )
