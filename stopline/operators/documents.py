"""Build violation documents from detections, look them up, and decode their fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.functions.text import from_base64, is_base64, null_if_empty, snapshot_name
from stopline.functions.times import format_ctime, event_time, format_iso, parse_iso
from stopline.scaling.ordering import number_rows

DETECTION_FIELDS = [
    "camera_id",
    "frame_time",
    "violation_type",
    "car_snapshot_base64",
    "license_plate",
]
_ID_DIGITS = 24


def to_violation_docs(
    detections: DataFrame,
    id_columns: Sequence[str] = DETECTION_FIELDS,
    now: Column | None = None,
) -> DataFrame:
    """Convert detections to documents, timestamped with ``now`` (the current time by default).

    The id is a hash of ``id_columns``, so a replayed detection gets the same id.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal values serialize identically.
    normalized = detections.withColumn("frame_time", F.col("frame_time") + 0.0)
    id_json = F.to_json(F.struct(*id_columns), {"ignoreNullFields": "true"})
    snapshot = F.coalesce("car_snapshot_base64", F.lit(""))
    return normalized.withColumns(
        {
            "violation_id": F.substring(F.sha2(id_json, 256), 1, _ID_DIGITS),
            "detected_at": format_iso(F.current_timestamp() if now is None else now),
            "snapshot_size": F.length(snapshot).cast("bigint"),
            "car_snapshot_base64": snapshot,
        }
    )


def lookup_violations(docs: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Return the full documents for ``ids``, either a short sequence or a single-column DataFrame of any size."""
    if isinstance(ids, DataFrame):
        return docs.join(
            ids.toDF("violation_id").distinct(), "violation_id", "left_semi"
        )
    return docs.filter(F.col("violation_id").isin(list(ids)))


def get_snapshots(docs: DataFrame) -> DataFrame:
    """Return the decoded ``content`` of every non-empty snapshot that is valid base64."""
    encoded = F.col("car_snapshot_base64")
    decodable = docs.filter((encoded != "") & is_base64(encoded))
    return decodable.select(
        "violation_id", "camera_id", F.unbase64(encoded).alias("content")
    )


def with_decoded_snapshots(docs: DataFrame) -> DataFrame:
    """Replace each snapshot with decoded ``picture`` bytes and a ``picture_status``: ok, no_image or bad_base64."""
    encoded = null_if_empty(F.col("car_snapshot_base64"))
    status = (
        F.when(encoded.isNull(), "no_image")
        .when(F.col("picture").isNull(), "bad_base64")
        .otherwise("ok")
    )
    decoded = docs.withColumn("picture", from_base64(encoded))
    return decoded.withColumn("picture_status", status).drop("car_snapshot_base64")


def find_undecodable_snapshots(docs: DataFrame) -> DataFrame:
    """Find documents whose snapshot is present but not valid base64."""
    return docs.filter(~is_base64(F.col("car_snapshot_base64"))).select(
        "violation_id", "camera_id"
    )


def with_snapshot_file_names(snapshots: DataFrame) -> DataFrame:
    """Add ``file_name``, numbering each camera's snapshots from 0 in order of their ids."""
    numbered = number_rows(
        snapshots, "number", by=["camera_id"], order=["violation_id"], start=0
    )
    return numbered.withColumn("file_name", snapshot_name(F.col("number"))).drop(
        "number"
    )


def to_typed_documents(docs: DataFrame) -> DataFrame:
    """Parse ``detected_at`` as a timestamp and add ``size_ok``: whether the stored size matches the snapshot length."""
    size_ok = F.col("snapshot_size").eqNullSafe(F.length("car_snapshot_base64"))
    return docs.withColumns(
        {"detected_at": parse_iso(F.col("detected_at")), "size_ok": size_ok}
    )


def normalize_times(docs: DataFrame) -> DataFrame:
    """Return event and processing times as timestamps, plus the event time in its display formats."""
    event_ts = F.col("event_time")
    return docs.withColumn("event_time", event_time(F.col("frame_time"))).select(
        "violation_id",
        event_ts,
        F.unix_millis(event_ts).alias("epoch_ms"),
        format_iso(event_ts).alias("iso_text"),
        format_ctime(event_ts).alias("clock_text"),
        parse_iso(F.col("detected_at")).alias("detected_time"),
    )
