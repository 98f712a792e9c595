"""CLI commands that start streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopline.cli.inputs import (
    read_latest_cameras,
    resolve_recognizer_loader,
    read_registry_tables,
    default_rejects_path,
)
from stopline.imaging.codec import Decoder, Encoder
from stopline.sources.streams import (
    DEFAULT_BATCH_LIMIT,
    read_frame_stream,
    read_table_stream,
)
from stopline.streaming import blobs, documents, frames, topic
from stopline.streaming.documents import DASHBOARD_REFRESH
from stopline.streaming.registry import start_registry_edits

# Each detection micro-batch adds several small files to the store, and its consumers keep little state.
_STORE_FILES_PER_BATCH = 10_000


def detect_frames(
    spark: SparkSession,
    *,
    source: str,
    registry: list[str],
    store: str,
    checkpoint: str,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
    every: str | None = None,
    rejects: str | None = None,
    model: str | None = None,
    recognizer: str | None = None,
    busy_cameras: Sequence[str] = (),
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> StreamingQuery:
    """Write violation documents from the frame stream to the store, logging each batch to <checkpoint>/batch_log."""
    return frames.start_frame_violations(
        read_frame_stream(spark, source, batch_limit),
        read_latest_cameras(spark, registry),
        store=store,
        rejects=rejects or default_rejects_path(store),
        batch_log=f"{checkpoint}/batch_log",
        checkpoint=checkpoint,
        load_recognizer=resolve_recognizer_loader(spark, model, recognizer),
        every=every,
        busy_cameras=busy_cameras,
        decoder=decoder,
        encoder=encoder,
    )


def archive_frames(
    spark: SparkSession,
    *,
    source: str,
    archive: str,
    checkpoint: str,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Archive every record of the frame stream exactly once."""
    return topic.start_archive(
        read_frame_stream(spark, source, batch_limit), archive, checkpoint, every
    )


def quarantine_frames(
    spark: SparkSession,
    *,
    source: str,
    registry: list[str],
    target: str,
    checkpoint: str,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
    every: str | None = None,
    decoder: Decoder | None = None,
) -> StreamingQuery:
    """Split the frame stream into <target>/accepted and <target>/rejects."""
    messages_df = read_frame_stream(spark, source, batch_limit)
    cameras_df = read_latest_cameras(spark, registry)
    accepted_path = f"{target}/accepted"
    rejects_path = f"{target}/rejects"
    return topic.start_quarantine(
        messages_df, cameras_df, accepted_path, rejects_path, checkpoint, every, decoder
    )


def watch_feeds(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    checkpoint: str,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an activity log for each camera feed."""
    return topic.start_feed_watch(
        read_frame_stream(spark, source, batch_limit), target, checkpoint, every
    )


def forward_frames(
    spark: SparkSession,
    *,
    source: str,
    to: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Forward published frames to Kafka."""
    return topic.start_kafka_forwarding(
        read_frame_stream(spark, source), to, checkpoint, every
    )


def detect_shapes(
    spark: SparkSession,
    *,
    source: str,
    registry: list[str],
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Detect violations in a stream of blobs from an on-site object detector."""
    return blobs.start_blob_violations(
        *_read_blobs_and_cameras(spark, source, registry), target, checkpoint, every
    )


def track_shapes(
    spark: SparkSession,
    *,
    source: str,
    registry: list[str],
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of vehicle tracks from a blob stream."""
    return blobs.start_track_table(
        *_read_blobs_and_cameras(spark, source, registry), target, checkpoint, every
    )


def log_shapes(
    spark: SparkSession,
    *,
    source: str,
    registry: list[str],
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Log per-camera frame and red-light hit counts for each micro-batch of a blob stream."""
    return blobs.start_batch_summary(
        *_read_blobs_and_cameras(spark, source, registry), target, checkpoint, every
    )


def store_detections(
    spark: SparkSession,
    *,
    source: str,
    store: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Store one document per streamed detection, deduplicating replayed records."""
    return documents.start_document_store(
        read_table_stream(spark, source, "violation_docs"), store, checkpoint, every
    )


def stream_edits(
    spark: SparkSession,
    *,
    source: str,
    registry: list[str],
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply a stream of edits to the live registry in <target>, which is initialized from --registry."""
    edits_df = read_table_stream(spark, source, "registry_edits")
    tables = read_registry_tables(spark, registry)
    return start_registry_edits(
        edits_df, tables.cars, tables.violations, target, checkpoint, every
    )


def live_stats(
    spark: SparkSession,
    *,
    store: str,
    target: str,
    checkpoint: str,
    every: str | None = DASHBOARD_REFRESH,
) -> StreamingQuery:
    """Maintain the dashboard's summary metrics."""
    return documents.start_live_stats(
        _read_document_stream(spark, store), target, checkpoint, every
    )


def live_feed(
    spark: SparkSession,
    *,
    store: str,
    target: str,
    checkpoint: str,
    every: str | None = DASHBOARD_REFRESH,
) -> StreamingQuery:
    """Maintain the dashboard's feed of the latest violations."""
    return documents.start_live_feed(
        _read_document_stream(spark, store), target, checkpoint, every
    )


def count_hours(
    spark: SparkSession,
    *,
    store: str,
    registry: list[str],
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain hourly violation counts per camera group."""
    cameras_df = read_latest_cameras(spark, registry)
    return documents.start_hourly_violations(
        _read_document_stream(spark, store), cameras_df, target, checkpoint, every
    )


def watch_plates(
    spark: SparkSession,
    *,
    store: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a watchlist of the most frequent plates."""
    return documents.start_frequent_plates(
        _read_document_stream(spark, store), target, checkpoint, every
    )


def _read_blobs_and_cameras(
    spark: SparkSession, source: str, registry: list[str]
) -> tuple[DataFrame, DataFrame]:
    return read_table_stream(spark, source, "blobs"), read_latest_cameras(
        spark, registry
    )


def _read_document_stream(spark: SparkSession, store: str) -> DataFrame:
    return read_table_stream(spark, store, "violation_docs", _STORE_FILES_PER_BATCH)


COMMANDS = [
    detect_frames,
    archive_frames,
    quarantine_frames,
    watch_feeds,
    forward_frames,
    detect_shapes,
    track_shapes,
    log_shapes,
    store_detections,
    stream_edits,
    live_stats,
    live_feed,
    count_hours,
    watch_plates,
]
