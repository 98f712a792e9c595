"""The main streaming job: detect violations in the frame stream and store them as documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stopline.imaging.codec import Decoder, Encoder
from stopline.operators.detection import build_hit_documents
from stopline.operators.plate_reader import RecognizerLoader
from stopline.session import run_concurrently, task_limit
from stopline.settings import DIRECTION
from stopline.sources.archive import archive_rejects
from stopline.sources.doc_store import merge_documents, get_store_layout
from stopline.sources.sinks import (
    get_latest_version,
    read_appended,
    read_version,
    write_version,
)
from stopline.sources.storage import cached
from stopline.streaming import detectors
from stopline.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)

_BATCH_LOG_SCHEMA = "n_frames bigint, n_rejected bigint, n_redelivered bigint, n_violations bigint, version bigint"
_MASKS_PER_TASK = 32


def start_frame_violations(
    records: DataFrame,
    cameras: DataFrame,
    *,
    store: str,
    rejects: str,
    batch_log: str,
    checkpoint: str,
    load_recognizer: RecognizerLoader | None = None,
    every: str | None = None,
    busy_cameras: Sequence[str] = (),
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> StreamingQuery:
    """Store a document for every violation, quarantine invalid records, and log per-batch metrics.

    Batches should deliver each partition's records in offset order, as Kafka does. A record at or below its camera's
    last processed offset is quarantined as ``late``, unless it is a redelivery of a recent record. For a large
    backlog, prefer the backfill job, which produces the same documents.

    List in ``busy_cameras`` the direction cameras that one core cannot keep up with. This does not affect results, but
    adding or removing a camera resets its background model. ``detectors.find_busy_cameras`` suggests candidates.
    """
    tracks_path = f"{checkpoint}/live_tracks"
    # A run never emits the same hit twice, so only documents stored before it started need checking for duplicates.
    initial_layout = get_store_layout(records.sparkSession, store)

    def store_hits(parts: DataFrame, hits: DataFrame) -> int:
        if not hits.count():
            return 0
        cropped = detectors.crop_hits(parts, hits, decoder, encoder)
        with cached(build_hit_documents(cropped, load_recognizer, decoder)) as docs:
            merge_documents(docs, store, look_in=initial_layout)
            return docs.count()

    def detect_violations(parts: DataFrame, batch_id: int, needs_tracking: bool) -> int:
        spark = parts.sparkSession
        vehicles = detectors.find_vehicles(parts)
        if not needs_tracking:
            with cached(vehicles):
                return store_hits(parts, vehicles)
        previous_version = get_latest_version(spark, tracks_path, below=batch_id)
        tracks = read_version(
            spark, tracks_path, detectors.LIVE_TRACKS_SCHEMA, previous_version
        )
        with cached(detectors.track_vehicles(vehicles, tracks)) as hits_and_tracks:
            next_tracks = hits_and_tracks.select(tracks.columns).dropna().repartition(1)
            n_violations, _ = run_concurrently(
                spark,
                lambda: store_hits(parts, hits_and_tracks.filter("tracks is null")),
                lambda: write_version(next_tracks, tracks_path, batch_id),
            )
            return n_violations

    def process_batch(parts: DataFrame, batch_id: int) -> None:
        spark = parts.sparkSession
        with cached(parts):
            counts = _count_records(parts)
            with task_limit(
                spark, 1 + (counts.n_masks + counts.n_rejected) // _MASKS_PER_TASK
            ):
                n_violations, _ = run_concurrently(
                    spark,
                    lambda: counts.n_masks
                    and detect_violations(parts, batch_id, counts.tracking),
                    lambda: counts.n_rejected
                    and archive_rejects(detectors.parts_to_records(parts), rejects),
                )
        record_counts = {
            name: counts[name] for name in ("n_frames", "n_rejected", "n_redelivered")
        }
        _log_batch(
            spark, batch_log, batch_id, **record_counts, n_violations=n_violations
        )

    parts = detectors.split_into_parts(records, cameras, busy_cameras, decoder)
    return start_foreach_batch(
        detectors.mask_parts(parts, decoder), process_batch, checkpoint, every
    )


def read_batch_log(spark: SparkSession, batch_log: str) -> DataFrame:
    """Read the counts of processed frames, rejected records, redeliveries and violations per ``batch_id``."""
    return read_appended(spark, batch_log, _BATCH_LOG_SCHEMA).withColumnRenamed(
        "version", "batch_id"
    )


def _count_records(parts: DataFrame) -> Row:
    """Count a batch's records by outcome and its masks to process, and check whether it needs tracking."""
    return parts.selectExpr(
        "count_if(part = 0 and used) as n_frames",
        "count_if(part = 0 and reason is not null) as n_rejected",
        "count_if(part = 0 and reason is null and not used) as n_redelivered",
        "count(mask) as n_masks",
        f"bool_or(mask is not null and detector = '{DIRECTION}') as tracking",
    ).first()


def _log_batch(
    spark: SparkSession, batch_log: str, batch_id: int, **metrics: int
) -> None:
    columns = [
        F.lit(value).cast("bigint").alias(name) for name, value in metrics.items()
    ]
    write_version(spark.range(1, numPartitions=1).select(columns), batch_log, batch_id)
    log.info(
        "Batch %d: %d frames, %d violations",
        batch_id,
        metrics["n_frames"],
        metrics["n_violations"],
    )
