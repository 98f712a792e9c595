"""Run the red-light and direction detectors on numbered frames to produce hits, evidence and documents.

Rows whose image is not a full frame are ignored and have no effect on detection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopline.functions import rules
from stopline.functions.text import to_base64
from stopline.imaging.codec import Decoder, Encoder
from stopline.operators.background import foreground_blobs
from stopline.operators.baselines import red_light_blobs
from stopline.operators.cameras import filter_by_detector
from stopline.operators.crossings import wrong_direction_hits
from stopline.operators.documents import to_violation_docs
from stopline.operators.evidence import crop_evidence
from stopline.operators.plate_reader import RecognizerLoader, read_plates
from stopline.operators.shapes import (
    filter_vehicle_blobs,
    find_red_light_hits,
    filter_stop_band_blobs,
)
from stopline.operators.signals import compute_red_phases, with_red_phase
from stopline.operators.tracking import with_previous_positions
from stopline.schemas import BOX_COLUMNS, FRAME_KEY, RECORD_KEY
from stopline.session import run_concurrently
from stopline.settings import DIRECTION, RED_LIGHT
from stopline.sources.storage import materialize


def detect_red_light(
    frames: DataFrame,
    cameras: DataFrame,
    signal_changes: DataFrame | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Detect red-light hits using each frame's ``light``, or the signal at its ``ts`` if ``signal_changes`` is given."""
    blobs = red_light_blobs(frames, cameras, decoder=decoder)
    if signal_changes is None:
        return _number_and_enrich_hits(
            find_red_light_hits(blobs, cameras), frames, RED_LIGHT
        )
    stop_band_blobs = with_red_phase(
        filter_stop_band_blobs(blobs, cameras), compute_red_phases(signal_changes)
    )
    return _number_and_enrich_hits(
        stop_band_blobs.filter("red_from is not null"), frames, RED_LIGHT
    )


def detect_wrong_direction(
    frames: DataFrame, cameras: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Detect wrong-way hits at direction cameras. Only full frames, including empty ones, count towards track age."""
    blobs = materialize(
        foreground_blobs(
            filter_by_detector(frames, cameras, DIRECTION), decoder=decoder
        )
    )
    renumbered = blobs.withColumns(
        {"sent_seq": F.col("seq"), "seq": F.col("frame_idx")}
    )
    hits = wrong_direction_hits(
        with_previous_positions(filter_vehicle_blobs(renumbered, cameras, DIRECTION)),
        cameras,
    )
    return _number_and_enrich_hits(
        hits.withColumn("seq", F.col("sent_seq")), frames, DIRECTION
    )


def detect_violations(
    frames: DataFrame,
    cameras: DataFrame,
    signal_changes: DataFrame | None = None,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Run both detectors and return each hit with its evidence ``crop``, crop size and pixel digest."""
    red_light, wrong_direction = run_concurrently(
        frames.sparkSession,
        lambda: materialize(detect_red_light(frames, cameras, signal_changes, decoder)),
        lambda: materialize(detect_wrong_direction(frames, cameras, decoder)),
    )
    cropped = crop_evidence(
        frames, red_light.union(wrong_direction), decoder=decoder, encoder=encoder
    )
    return cropped.select(
        *red_light.columns, "crop_width", "crop_height", "crop_sha256", "crop"
    )


def build_hit_documents(
    hits: DataFrame,
    load_recognizer: RecognizerLoader | None = None,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Build documents for cropped hits from topic records. Hits with a null ``frame_time`` are dropped.

    The id depends on the hit's key, not its image or plate, so a backfill produces the same ids as the live stream.
    """
    id_columns = [*RECORD_KEY, "hit_no", "camera_id", "frame_time"]
    valid_hits = hits.filter("frame_time is not null").select(
        *id_columns, "detector", "crop"
    )
    without_plates = valid_hits.withColumn("read_plate", F.lit(None))
    plate_results = (
        read_plates(valid_hits, load_recognizer, decoder=decoder)
        if load_recognizer
        else without_plates
    )
    detections = plate_results.select(
        *id_columns,
        rules.violation_type(F.col("detector")).alias("violation_type"),
        to_base64(F.col("crop")).alias("car_snapshot_base64"),
        F.col("read_plate").cast("string").alias("license_plate"),
    )
    return to_violation_docs(detections, id_columns)


def number_hits(hits: DataFrame, frame_key: Sequence[str]) -> DataFrame:
    """Add ``hit_no``, the zero-based index of each hit within its frame, from left to right."""
    return hits.withColumn(
        "hit_no",
        F.row_number().over(Window.partitionBy(*frame_key).orderBy(*BOX_COLUMNS)) - 1,
    )


def _number_and_enrich_hits(
    hits: DataFrame, frames: DataFrame, detector: str
) -> DataFrame:
    """Return numbered hits with their detector, box and all frame columns except ``picture``."""
    output_columns = (
        *frames.drop("picture").columns,
        "hit_no",
        F.lit(detector).alias("detector"),
        *BOX_COLUMNS,
    )
    return number_hits(hits, FRAME_KEY).select(*output_columns)
