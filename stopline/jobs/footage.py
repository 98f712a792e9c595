"""Jobs that process recorded or archived frames. Formats other than PNG require a caller-supplied ``decoder``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.functions import rules
from stopline.imaging.codec import Decoder, Encoder
from stopline.jobs.registry import register_detections
from stopline.operators import detection, messages
from stopline.operators.cameras import camera_config, filter_by_detector
from stopline.operators.edits import allocate_car_ids
from stopline.operators.frames import ingest_frames
from stopline.operators.plate_reader import RecognizerLoader
from stopline.schemas import BOX_COLUMNS, FILE_KEY, RECORD_KEY
from stopline.session import run_concurrently
from stopline.sources.archive import archive_rejects
from stopline.sources.doc_store import merge_documents, get_store_layout
from stopline.sources.sinks import write_once, write_table, write_tables
from stopline.sources.storage import StageScope, materialize
from stopline.sources.streams import stamp_in_order
from stopline.sources.tables import table_path

log = logging.getLogger(__name__)

# A streaming query reads whole files, so file size bounds the micro-batch size.
_RECORDS_PER_FILE = 200


@StageScope.around
def publish_frames(
    files: DataFrame,
    target: str,
    partitions: int = 4,
    first_offset: int = 0,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Publish recorded frames as topic records in ``frame_messages``; other files go to ``skipped_files``.

    A stream reading ``<target>/frame_messages.parquet`` receives each camera's frames in order. To append to
    a topic that has already been consumed, set ``first_offset`` above the topic's last offset.
    """
    frames, skipped = ingest_frames(files, decoder=decoder, encoder=encoder)
    write_table(skipped, target, "skipped_files")
    records = messages.encode_frame_messages(frames, partitions, first_offset)
    topic_path = table_path(target, "frame_messages")
    return write_once(
        records,
        topic_path,
        stamp_in_order,
        volatile=["arrived_at"],
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )


@StageScope.around
def record_footage(
    files: DataFrame,
    signal_changes: DataFrame,
    cameras: DataFrame,
    cars: DataFrame,
    violations: DataFrame,
    target: str,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Detect violations in recorded frames using the logged signal changes, and insert them into the registry.

    Writes ``skipped_files`` and ``car_images``, then ``cars``, then ``violations``, so no row ever
    references unwritten data. Rerunning with the same target creates no duplicates.
    """
    frames, skipped = ingest_frames(
        filter_by_detector(files.drop("run_light"), cameras), decoder=decoder
    )
    timestamped_frames = frames.withColumnRenamed("captured_at", "ts")
    hits = detection.detect_violations(
        timestamped_frames, cameras, signal_changes, decoder, encoder
    )
    key = [*FILE_KEY, "hit_no"]
    detections = allocate_car_ids(
        materialize(hits.withColumnRenamed("ts", "violation_time")), cars, order=key
    )

    input_files = files.select(skipped.drop("reason").columns)
    unconfigured_files = input_files.join(
        camera_config(cameras), "camera_id", "left_anti"
    ).distinct()
    write_tables(
        target,
        skipped_files=skipped.unionByName(
            unconfigured_files.withColumn("reason", F.lit("no_detector"))
        ),
        car_images=detections.selectExpr(
            "camera_id", "car_image as file_name", "crop as content"
        ),
    )
    return register_detections(detections, cars, violations, target, key).drop("camera")


@StageScope.around
def export_hits(
    records: DataFrame,
    cameras: DataFrame,
    target: str,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run both detectors on archived records, and write ``hits`` with bounding boxes and encoded evidence crops.

    Records that cannot be used for detection go to ``unusable_records``, and hits with no frame timestamp go to
    ``untimed_hits``. Both tables include the rejection reason.
    """
    frames, rejected = messages.split_valid_and_rejected(
        messages.parse_frame_messages(records), cameras, decoder
    )
    detections = materialize(
        detection.detect_violations(frames, cameras, decoder=decoder, encoder=encoder)
    )
    violation_type = rules.violation_type(F.col("detector")).alias("violation_type")
    crop_columns = "crop_width", "crop_height", "crop_sha256", "crop"
    hits = detections.select(
        *RECORD_KEY,
        "hit_no",
        "camera_id",
        violation_type,
        "frame_time",
        *BOX_COLUMNS,
        *crop_columns,
    )
    untimed_hits = hits.filter("frame_time is null").withColumn(
        "reason", F.lit("no_time")
    )
    valid_hits = hits.filter("frame_time is not null")
    return write_tables(
        target, unusable_records=rejected, untimed_hits=untimed_hits, hits=valid_hits
    )["hits"]


@StageScope.around
def backfill(
    records: DataFrame,
    cameras: DataFrame,
    store: str,
    rejects: str,
    load_recognizer: RecognizerLoader | None = None,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> int:
    """Insert any missing documents that the live stream would have produced for the archived records.

    Returns the number of documents inserted. Invalid records go to ``rejects``.
    """
    spark = records.sparkSession
    layout = get_store_layout(spark, store)
    frames, rejected = messages.split_valid_and_rejected(
        messages.parse_frame_messages(records), cameras, decoder
    )

    def build_documents() -> DataFrame:
        hits = detection.detect_violations(
            frames, cameras, decoder=decoder, encoder=encoder
        )
        return materialize(
            detection.build_hit_documents(hits, load_recognizer, decoder)
        )

    docs, _ = run_concurrently(
        spark, build_documents, lambda: archive_rejects(rejected, rejects)
    )
    inserted_count = merge_documents(docs, store, layout)
    log.info("Added %d documents to %s", inserted_count, store)
    return inserted_count
