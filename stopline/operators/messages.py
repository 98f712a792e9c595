"""Encode, parse, route, validate and count records of the frame topic."""

from __future__ import annotations

import secrets
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stopline.functions import rules
from stopline.functions.text import (
    from_base64,
    null_if_empty,
    default_if_empty,
    to_base64,
)
from stopline.functions.times import DAY, SECOND, floor_div
from stopline.imaging.codec import Decoder
from stopline.imaging.motion import is_full_frame
from stopline.operators.cameras import camera_config, filter_by_detector
from stopline.operators.frames import BAD_IMAGE, number_frames, materialize_frames
from stopline.operators.shapes import frame_chunk
from stopline.scaling.joins import broadcast_if_small
from stopline.scaling.ordering import sessionize, with_running_aggregate, up_to_here
from stopline.scaling.tasks import with_computed_column
from stopline.schemas import RECORD_KEY
from stopline.session import get_task_count
from stopline.settings import DETECTORS, GREEN, RED_LIGHT

ARRIVAL_ORDER = ["msg_offset", "msg_partition"]
FEED_SESSION_GAP = 5 * SECOND

_TEXT_FIELDS = "camera_id: string, frame_data: string, light: string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def default_light(light: Column) -> Column:
    """Default a null or empty light to green, leaving other values unchanged."""
    return default_if_empty(light, GREEN)


def message_value() -> Column:
    """Serialize a row's ``camera_id``, ``frame_time``, ``picture`` and ``light`` as a JSON message value."""
    timestamp = F.col("frame_time").alias("timestamp")
    frame_data = to_base64(F.col("picture")).alias("frame_data")
    message = F.struct("camera_id", timestamp, frame_data, "light")
    return F.to_json(message, {"ignoreNullFields": "false"}).cast("binary")


def encode_frame_messages(
    frames: DataFrame, num_partitions: int = 4, first_offset: int = 0
) -> DataFrame:
    """Encode numbered frames as topic records, with additional ``frame_no`` and ``send_no`` columns.

    A camera's records share a key and partition, and their offsets follow frame order. The result
    is sorted by partition and offset.
    """
    frame_counts = frames.groupBy("camera_id").agg(F.max("seq").alias("n"))
    assignments = frame_counts.withColumn(
        "msg_partition", F.pmod(F.hash("camera_id"), F.lit(num_partitions))
    )
    preceding_count = F.sum("n").over(
        up_to_here(Window.partitionBy("msg_partition").orderBy("camera_id"))
    ) - F.col("n")
    base_offsets = broadcast_if_small(
        assignments.withColumn("base", preceding_count + (first_offset - 1))
    )
    light = default_light(
        F.expr("upper(left(run_light, 1)) || lower(substring(run_light, 2))")
    )
    fields = {"frame_time": F.unix_micros("captured_at") / SECOND, "light": light}
    with_offsets = frames.join(base_offsets, "camera_id").withColumn(
        "msg_offset", F.col("base") + F.col("seq")
    )
    partitioned = with_offsets.repartitionByRange(
        get_task_count(frames.sparkSession), *RECORD_KEY
    )
    return (
        partitioned.sortWithinPartitions(RECORD_KEY)
        .withColumns(fields)
        .select(
            F.col("camera_id").cast("binary").alias("msg_key"),
            message_value().alias("msg_value"),
            *RECORD_KEY,
            F.current_timestamp().alias("arrived_at"),
            "frame_no",
            F.col("seq").alias("send_no"),
        )
    )


def parse_frame_messages(records: DataFrame) -> DataFrame:
    """Add ``well_formed`` and the fields ``camera_id``, ``frame_time``, ``frame_data`` and ``light``.

    If a value is not exactly one JSON object, ``light`` takes its default and the other fields are null.
    """
    # Parse the timestamp as a variant so that a string value does not invalidate the whole message. The rare JSON
    # that a variant cannot represent, such as an object with duplicate keys, is parsed again without the timestamp.
    primary = F.transform(
        _parse_single_json_object(f"{_TEXT_FIELDS}, timestamp: variant"),
        lambda msg: _fields(msg, msg["timestamp"]),
    )
    fallback = F.transform(
        _parse_single_json_object(_TEXT_FIELDS),
        lambda msg: _fields(msg, F.lit(None).cast("variant")),
    )
    # The generator blocks predicate pushdown, so each value is parsed once however many fields are filtered on.
    parsed = records.withColumn(
        "message", F.explode_outer(F.coalesce(primary, fallback))
    )
    return parsed.select(
        *records.columns,
        F.expr("message is not null as well_formed"),
        "message.camera_id",
        "message.frame_time",
        "message.frame_data",
        default_light(F.col("message.light")).alias("light"),
    )


def extract_message_images(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replace each parsed record's base64 ``frame_data`` with the decoded ``picture`` bytes, or null."""
    picture = from_base64(F.col("frame_data")).alias("picture")
    return parsed.select(
        *RECORD_KEY, "camera_id", "frame_time", "light", *passthrough_cols, picture
    )


def extract_camera_images(
    parsed: DataFrame, cameras: DataFrame, *detectors: str
) -> DataFrame:
    """Apply ``extract_message_images`` for cameras running one of ``detectors``, or any detector if none is given."""
    return extract_message_images(filter_by_detector(parsed, cameras, *detectors))


def number_by_arrival(frames: DataFrame) -> DataFrame:
    """Deduplicate records and add ``seq``, a 1-based sequence number per camera in offset order."""
    return number_frames(materialize_frames(frames), ARRIVAL_ORDER)


def route_frames(parsed: DataFrame, cameras: DataFrame) -> DataFrame:
    """Map each distinct record with a camera id to its detector, rule and settings, or route it to ``rejected``."""
    records = parsed.select(*RECORD_KEY, "camera_id").dropna().distinct()
    detector = F.col("detector")
    return records.join(camera_config(cameras), "camera_id", "left").select(
        *records.columns,
        F.coalesce(detector, F.lit("rejected")).alias("route"),
        F.when(detector.isNotNull(), rules.rule_id(detector)).alias("rule_id"),
        *(
            F.when(detector == RED_LIGHT, F.col(name)).alias(name)
            for name in ("diff_threshold", "dynamic_baseline")
        ),
    )


def validate_envelopes(parsed: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add the ``picture`` bytes and a rejection ``reason`` from the checks that do not decode the image."""
    has_detector = F.coalesce(F.col("detector").isin(*DETECTORS), F.lit(False)).alias(
        "set_up"
    )
    joined = parsed.join(
        cameras.select(F.col("id").alias("camera_id"), has_detector),
        "camera_id",
        "left",
    )
    reason = (
        F.when(~F.col("well_formed"), "bad_message")
        .when(F.col("set_up").isNull(), "unknown_camera")
        .when(~F.col("set_up"), "no_detector")
        .when(null_if_empty(F.col("frame_data")).isNull(), "no_image")
        .when(F.col("picture").isNull(), "bad_base64")
    )
    with_picture = joined.withColumn("picture", from_base64(F.col("frame_data")))
    return with_picture.withColumn("reason", reason).drop(
        "set_up", "well_formed", "frame_data"
    )


def quarantine_frames(
    parsed: DataFrame, cameras: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Add the ``picture`` bytes and a rejection ``reason``, which is null if the record is valid for detection."""
    validated = validate_envelopes(parsed, cameras)
    picture_to_check = F.when(F.col("reason").isNull(), F.col("picture"))
    checked = with_computed_column(
        validated,
        "decodes",
        BooleanType(),
        partial(is_full_frame, decoder=decoder),
        picture_to_check,
    )
    return checked.withColumn(
        "reason", F.coalesce("reason", F.when(~F.col("decodes"), BAD_IMAGE))
    ).drop("decodes")


def split_valid_and_rejected(
    parsed: DataFrame, cameras: DataFrame, decoder: Decoder | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records in one pass into valid frames, numbered as in ``number_by_arrival``, and rejected records."""
    is_rejected = F.col("reason").isNotNull()
    payload_cols = {
        "msg_value": F.when(is_rejected, F.col("msg_value")),
        "picture": F.when(~is_rejected, F.col("picture")),
    }
    materialized = materialize_frames(
        quarantine_frames(parsed, cameras, decoder).withColumns(payload_cols)
    )
    valid = materialized.filter(~is_rejected).select(
        "row_no", *RECORD_KEY, "camera_id", "frame_time", "light", "picture"
    )
    rejected = (
        materialized.filter(is_rejected)
        .drop("row_no", "picture")
        .dropDuplicates(RECORD_KEY)
    )
    return number_frames(valid, ARRIVAL_ORDER), rejected


def get_arrivals(parsed: DataFrame) -> DataFrame:
    """Return the arrival time of each distinct record with a camera id."""
    return (
        parsed.filter("camera_id is not null")
        .select(*RECORD_KEY, "camera_id", "arrived_at")
        .distinct()
    )


def count_frames(arrivals: DataFrame, interval: int = 30) -> DataFrame:
    """Return each camera's running count every ``interval`` records and at its last record, which holds the total."""
    one = F.lit(1).cast("bigint")
    chunk = frame_chunk("msg_offset")
    running_counts = with_running_aggregate(
        arrivals,
        "frames_sent",
        F.sum,
        one,
        by=["camera_id"],
        chunk=chunk,
        order=ARRIVAL_ORDER,
    )
    totals = arrivals.groupBy("camera_id").agg(
        F.count("*").alias("frames_sent"), F.lit(True).alias("last")
    )
    flagged = running_counts.join(
        totals, ["camera_id", "frames_sent"], "left"
    ).selectExpr(
        "camera_id",
        "frames_sent",
        "msg_offset",
        "arrived_at",
        f"frames_sent % {interval:d} = 0 as is_mark",
        "last is not null as is_last",
    )
    return flagged.filter("is_mark or is_last")


def aggregate_feed_spans(arrivals: DataFrame, gap: int = FEED_SESSION_GAP) -> DataFrame:
    """Aggregate arrivals into one span per camera and ``gap``-wide bucket. No span can cross a session boundary."""
    arrival_us = F.unix_micros("arrived_at")
    one = F.lit(1).cast("bigint")
    spans = arrivals.select(
        "camera_id",
        arrival_us.alias("first_us"),
        arrival_us.alias("last_us"),
        one.alias("n_frames"),
    )
    return merge_feed_spans(spans, gap)


def merge_feed_spans(spans: DataFrame, gap: int = FEED_SESSION_GAP) -> DataFrame:
    """Merge spans from multiple batches that share a camera and time bucket."""
    span_aggs = (
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.sum("n_frames").alias("n_frames"),
    )
    return (
        spans.groupBy("camera_id", floor_div(F.col("first_us"), gap).alias("cell"))
        .agg(*span_aggs)
        .drop("cell")
    )


def sessionize_feeds(spans: DataFrame, gap: int = FEED_SESSION_GAP) -> DataFrame:
    """Split each camera's feed into sessions at pauses longer than ``gap``, with the idle time before each session."""
    sessions = (
        sessionize(spans, by=["camera_id"], gap=gap, chunk=gap * 20_000)
        .groupBy("camera_id", "session_us")
        .agg(F.max("last_us").alias("last_us"), F.sum("n_frames").alias("n_frames"))
    )
    session_end = F.col("last_us")
    day = floor_div(F.col("session_us"), DAY)
    with_previous_end = with_running_aggregate(
        sessions,
        "heard_us",
        F.max,
        session_end,
        by=["camera_id"],
        chunk=day,
        order=["session_us"],
        inclusive=False,
    )
    return with_previous_end.selectExpr(
        "camera_id",
        "timestamp_micros(session_us) as first_at",
        "timestamp_micros(last_us) as last_at",
        "n_frames",
        "session_us - heard_us as silence_us",
    )


def _parse_single_json_object(fields: str) -> Column:
    """Parse ``msg_value`` into a single-element struct array, or null if it is not exactly one JSON object.

    ``from_json`` ignores trailing text, so the value is wrapped in an array and followed by a sentinel, both under
    a random key that the input cannot predict. The sentinel is the second element only if the value is complete.
    """
    sentinel = f"seal{secrets.token_hex(16)}"
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    wrapped_json = F.concat(
        F.lit(f'{{"{sentinel}": ['), text, F.lit(f', {{"{sentinel}": true}}]}}')
    )
    wrapper = F.from_json(
        wrapped_json,
        f"{sentinel} array<struct<{fields}, {sentinel}: boolean>>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        first = F.get(parsed[sentinel], 0)
        second = F.get(parsed[sentinel], 1)
        return F.when(
            parsed["broken"].isNull() & first.isNotNull() & second[sentinel],
            F.array(first),
        )

    return F.transform(F.array(wrapper), unwrap)[0]


def _fields(message: Column, timestamp: Column) -> Column:
    text_fields = (
        message[name].alias(name) for name in ("camera_id", "frame_data", "light")
    )
    return F.struct(
        *text_fields, F.to_json(timestamp).try_cast("double").alias("frame_time")
    )
