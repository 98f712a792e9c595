"""Streaming jobs over detections or documents that maintain the document store, dashboard and watch list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopline.operators import watch_list
from stopline.operators.dashboard import (
    FEED_LENGTH,
    compute_summary_metrics,
    count_hourly_violations,
    get_recent_violations,
    count_by_type,
)
from stopline.operators.documents import DETECTION_FIELDS, to_violation_docs
from stopline.sources.doc_store import merge_documents
from stopline.sources.sinks import read_upserted, read_version, snapshot_upserts
from stopline.sources.storage import cached
from stopline.streaming.batches import start_foreach_batch, publish_each_batch

DASHBOARD_REFRESH = "5 seconds"

_TYPE_COUNTS_SCHEMA = "total bigint, red_light bigint, wrong_direction bigint"
_HOURLY_COUNTS_SCHEMA = f"hour_start timestamp, cam_group string, {_TYPE_COUNTS_SCHEMA}"
_HOUR_KEY = ["hour_start", "cam_group"]
_FEED_SCHEMA = """violation_id string, feed_rank int, camera_id string, violation_type string, frame_time double,
    detected_at string, snapshot_size bigint, license_plate string"""


def start_document_store(
    detections: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Store one document per detection, deduplicating replays no matter how late they arrive."""

    def merge_batch(docs: DataFrame, _: int) -> None:
        with cached(docs):
            merge_documents(docs, target)

    return start_foreach_batch(
        to_violation_docs(detections.select(DETECTION_FIELDS)),
        merge_batch,
        checkpoint,
        every,
    )


def start_live_stats(
    docs: DataFrame, target: str, checkpoint: str, every: str | None = DASHBOARD_REFRESH
) -> StreamingQuery:
    """Publish summary metrics after every batch. State is one row per camera."""
    counts = count_by_type(docs, "camera_id")
    return publish_each_batch(
        counts,
        target,
        checkpoint,
        every,
        "complete",
        lambda totals, _: compute_summary_metrics(totals),
    )


def read_live_stats(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest summary metrics, which are all zero before the first batch."""
    metrics = read_version(
        spark, target, f"{_TYPE_COUNTS_SCHEMA}, cameras_active bigint"
    )
    return metrics.selectExpr(
        *(f"coalesce(max({name}), 0) as {name}" for name in metrics.columns)
    )


def start_live_feed(
    docs: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = DASHBOARD_REFRESH,
    limit: int = FEED_LENGTH,
) -> StreamingQuery:
    """Publish the most recent documents after every batch. The previous feed is the only state."""

    def update_feed(batch: DataFrame, batch_id: int) -> DataFrame:
        previous = read_version(
            batch.sparkSession, target, _FEED_SCHEMA, batch_id - 1
        ).drop("feed_rank")
        return get_recent_violations(
            previous.union(batch.select(previous.columns)), limit
        )

    return publish_each_batch(
        docs.drop("car_snapshot_base64"), target, checkpoint, every, make=update_feed
    )


def read_live_feed(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest feed, which is empty before the first batch."""
    return read_version(spark, target, _FEED_SCHEMA)


def start_hourly_violations(
    docs: DataFrame,
    cameras: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the hourly counts that each batch changes.

    There is no watermark, so late documents are always counted. State grows by one small row
    per camera group and hour, regardless of traffic volume.
    """
    snapshot = partial(
        snapshot_upserts, docs.sparkSession, target, _HOURLY_COUNTS_SCHEMA, _HOUR_KEY
    )
    return publish_each_batch(
        count_hourly_violations(docs, cameras),
        target,
        checkpoint,
        every,
        mode="update",
        then=snapshot,
    )


def read_hourly_violations(spark: SparkSession, target: str) -> DataFrame:
    """Read the current violation counts per camera group and hour."""
    return read_upserted(spark, target, _HOURLY_COUNTS_SCHEMA, _HOUR_KEY)


def start_frequent_plates(
    docs: DataFrame,
    target: str,
    checkpoint: str,
    every: str | None = None,
    counters: int = watch_list.MAX_COUNTERS,
) -> StreamingQuery:
    """Publish a plate frequency summary after every batch. The previous summary is the only state."""

    def update_plate_summary(batch: DataFrame, batch_id: int) -> DataFrame:
        previous = read_version(
            batch.sparkSession, target, watch_list.SUMMARY_SCHEMA, batch_id - 1
        )
        return watch_list.update_summary(previous, batch, counters)

    return publish_each_batch(
        docs.select("license_plate"),
        target,
        checkpoint,
        every,
        make=update_plate_summary,
    )


def read_frequent_plates(
    spark: SparkSession, target: str, share: float = watch_list.MIN_SUPPORT
) -> DataFrame:
    """Read the current watch list of frequent plates."""
    return watch_list.find_frequent_plates(
        read_version(spark, target, watch_list.SUMMARY_SCHEMA), share
    )
