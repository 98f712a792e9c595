"""Run both detectors on a frame stream. Only the stateful steps are partitioned by camera.

1. ``split_into_parts`` validates records in parallel. Red-light frames get a downscaled working image. Direction frames
   stay encoded, unless their camera is listed as busy; then they are split into bands that separate tasks model.
2. ``mask_parts`` keeps a background model per camera and part in Spark's state store, and emits compact masks.
3. ``find_vehicles`` cleans the masks and extracts their regions, processing frames in parallel.
4. ``track_vehicles`` processes each camera's bounding boxes in order. A query can have only one operator with keyed
   state, so the few active tracks are carried between batches in a small table.
5. ``crop_hits`` crops the evidence images, again processing frames in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stopline.functions import rules
from stopline.imaging import codec, motion
from stopline.imaging.codec import Decoder, Encoder
from stopline.imaging.mixture import GaussianMixture
from stopline.imaging.regions import find_outer_regions
from stopline.operators.background import split_into_bands, foreground_regions
from stopline.operators.baselines import Baseline
from stopline.operators.cameras import (
    camera_config,
    camera_settings,
    filter_by_detector,
)
from stopline.operators.detection import number_hits
from stopline.operators.evidence import crop_evidence
from stopline.operators.frames import BAD_IMAGE
from stopline.operators.messages import (
    ARRIVAL_ORDER,
    message_value,
    parse_frame_messages,
    validate_envelopes,
)
from stopline.operators.tracking import POINT_FIELDS, Tracker
from stopline.scaling.joins import union_all
from stopline.scaling.tasks import repartition_across_cores, flat_map_rows
from stopline.schemas import BOX_COLUMNS, RECORD_KEY, SHAPE_SCHEMA
from stopline.session import get_task_count
from stopline.settings import DIRECTION, RED, RED_LIGHT
from stopline.sources.storage import cached

LATE = "late"
LIVE_TRACKS_SCHEMA = "camera_id string, tracks string"

# `facts` holds the frame's light state, time and camera settings, as JSON so that they pass through pandas unchanged.
_MASKED_PART_SCHEMA = """msg_key binary, msg_value binary, msg_partition int, msg_offset bigint, arrived_us bigint,
    camera_id string, detector string, facts string, reason string, part int, picture binary, used boolean,
    frame_idx bigint, mask binary"""
_PART_STATE_SCHEMA = "offsets map<int, bigint>, recent binary, background binary"

# The state keys depend on both values, so changing either requires a new checkpoint.
_BANDS, _SALTS = 8, 32
_MAX_RECENT_RECORDS = 4096
_ROWS_PER_CHUNK = 64


def find_busy_cameras(
    records: DataFrame, cameras: DataFrame, cores: int | None = None
) -> list[str]:
    """Return the direction cameras that would cause straggler tasks, based on a table of recorded traffic.

    Each sends more than half of one core's share of the direction frames, so there are fewer than ``2 * cores``.
    """
    cores = cores or records.sparkSession.sparkContext.defaultParallelism
    frame_counts = (
        parse_frame_messages(records)
        .groupBy("camera_id")
        .agg(F.count("*").alias("n_frames"))
    )
    with cached(filter_by_detector(frame_counts, cameras, DIRECTION)) as counts:
        total = counts.agg(F.sum("n_frames")).first()[0]
        return sorted(
            row.camera_id
            for row in counts.where(
                F.col("n_frames") * 2 * cores > F.lit(total)
            ).collect()
        )


def split_into_parts(
    records: DataFrame,
    cameras: DataFrame,
    busy_cameras: Sequence[str] = (),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Validate each record and split its frame into parts.

    Part 0 holds the ``picture``, or the raw bytes of a rejected record. Preprocessed parts hold ``pixels``.
    """

    def split_frame(
        picture: bytes | None, reason: str | None, detector: str | None, busy: bool
    ) -> Iterator[tuple]:
        frame = (
            motion.decode_full_frame(picture, decoder)
            if not reason and (busy or detector == RED_LIGHT)
            else None
        )
        if frame is None:
            is_valid = not reason and motion.is_full_frame(picture, decoder)
            yield (
                (None, 0, picture, None)
                if is_valid
                else (reason or BAD_IMAGE, 0, None, None)
            )
        elif detector == RED_LIGHT:
            yield None, 0, picture, codec.pack(motion.preprocess_frame(frame))
        else:
            for part, pixels in enumerate(split_into_bands(frame, _BANDS)):
                yield None, part, None if part else picture, pixels

    validated = validate_envelopes(
        parse_frame_messages(repartition_across_cores(records)), cameras
    )
    enriched = validated.join(camera_config(cameras), "camera_id", "left").select(
        *validated.drop("arrived_at", "light", "frame_time").columns,
        F.unix_micros("arrived_at").alias("arrived_us"),
        F.to_json(
            camera_settings("light", "frame_time"), {"ignoreNullFields": "false"}
        ).alias("facts"),
        "detector",
        F.xxhash64(*RECORD_KEY, "msg_value").alias("digest"),
        F.col("camera_id").isin(list(busy_cameras)).alias("busy"),
    )
    schema = "reason string, part int, picture binary, pixels binary"
    parts = flat_map_rows(
        enriched,
        split_frame,
        takes=["picture", "reason"],
        reads=["detector", "busy"],
        gives=schema,
    )
    return parts.withColumn(
        "msg_value", F.when(F.col("reason").isNotNull(), F.col("msg_value"))
    ).drop("busy")


def mask_parts(parts: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Flag processed parts as ``used``, and add a packed foreground ``mask`` to those that may contain a detection.

    Records at or below their camera's last processed offset are skipped. Their ``reason`` is set to ``late``,
    unless they duplicate one of the camera's recent records.
    """
    # Rejected records need no state, so their key only has to distribute them across tasks.
    reject_key = F.pmod(
        F.hash(*RECORD_KEY), F.lit(get_task_count(parts.sparkSession))
    ).cast("string")
    state_key = F.when(F.col("reason").isNull(), _salted_part_key()).otherwise(
        reject_key
    )
    grouped = parts.withColumn("owner", state_key).groupBy("owner")
    return grouped.applyInPandasWithState(
        lambda _, batches, state: _mask_part(batches, state, decoder),
        _MASKED_PART_SCHEMA,
        _PART_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def parts_to_records(masked: DataFrame) -> DataFrame:
    """Convert a batch of masked parts to one row per record, rebuilding late records' messages from their fields."""
    metadata = F.from_json("facts", "light string, frame_time double")
    records = masked.where("part = 0").withColumns(
        {name: metadata[name] for name in ("light", "frame_time")}
    )
    value = F.when(F.col("reason") == LATE, message_value()).otherwise(
        F.col("msg_value")
    )
    return records.withColumns(
        {"msg_value": value, "arrived_at": F.timestamp_micros("arrived_us")}
    )


def find_vehicles(masked: DataFrame) -> DataFrame:
    """Detect all vehicles in a batch's direction frames, and those running the light in its red-light frames."""

    def detect_in_frame(mask_bands: list[bytes], metadata_json: str) -> Iterator[tuple]:
        metadata = json.loads(metadata_json)
        if metadata["detector"] == RED_LIGHT:
            regions = find_outer_regions(codec.unpack(*mask_bands))
            predicate = rules.runs_red_light
        else:
            regions = foreground_regions(mask_bands)
            predicate = partial(rules.is_vehicle, DIRECTION)
        for index, region in enumerate(regions):
            if predicate({**metadata, **region._asdict()}.get):
                yield index, *region, metadata["down_line"]

    sorted_bands = F.sort_array(F.collect_list(F.struct("part", "mask")))["mask"].alias(
        "mask_bands"
    )
    by_frame = repartition_across_cores(masked.where("mask is not null"), *RECORD_KEY)
    frames = by_frame.groupBy(
        *RECORD_KEY, "camera_id", "detector", F.col("frame_idx").alias("seq"), "facts"
    )
    return flat_map_rows(
        frames.agg(sorted_bands),
        detect_in_frame,
        takes=["mask_bands", "facts"],
        gives=f"{SHAPE_SCHEMA}, down_line double",
    )


def track_vehicles(vehicles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return the violating vehicles, plus one ``tracks`` state row for each camera that has active tracks."""
    window = Window.partitionBy("camera_id").orderBy("seq", "blob_idx")
    is_last = F.lead(F.lit(False), default=True).over(window)
    rows = repartition_across_cores(
        union_all([tracks, vehicles]), "camera_id"
    ).withColumn("last", is_last)
    input_cols = ["camera_id", "detector", "down_line", *POINT_FIELDS]
    return flat_map_rows(
        rows,
        _CrossingDetector(),
        takes=["tracks", "last"],
        reads=input_cols,
        gives="tracks string",
    )


def crop_hits(
    masked: DataFrame, hits: DataFrame, decoder: Decoder | None, encoder: Encoder | None
) -> DataFrame:
    """Return each hit with its ``hit_no``, frame time and evidence ``crop``."""
    numbered = number_hits(
        hits.select(*RECORD_KEY, "camera_id", "detector", *BOX_COLUMNS), RECORD_KEY
    )
    frames = parts_to_records(masked).where("used")
    return crop_evidence(
        frames,
        numbered,
        RECORD_KEY,
        decoder=decoder,
        encoder=encoder,
        carried=["frame_time"],
    )


def _salted_part_key() -> Column:
    """Build the state key for a camera's part, salted to keep its bands from hashing to the same partition."""
    band = F.when(
        (F.col("detector") == DIRECTION) & F.col("pixels").isNotNull(), F.col("part")
    )
    base_key = F.concat_ws("/", "detector", F.coalesce(band, F.lit(-1)), "camera_id")
    salted_keys = F.transform(
        F.sequence(F.lit(1), F.lit(_SALTS)),
        lambda salt: F.concat_ws("/", salt, base_key),
    )
    target_bucket = (F.pmod(F.hash("camera_id"), F.lit(_BANDS)) + band) % _BANDS
    matching_keys = F.filter(
        salted_keys, lambda key: F.pmod(F.hash(key), F.lit(_BANDS)) == target_bucket
    )
    return F.coalesce(F.when(band.isNotNull(), F.get(matching_keys, 0)), base_key)


def _mask_part(
    batches: Iterator[pd.DataFrame], state: GroupState, decoder: Decoder | None
) -> Iterator[pd.DataFrame]:
    """Compute the masks for one state key, passing rejected records straight through.

    A camera's frames must be buffered and sorted first; the batch size limit bounds the buffer.
    """
    buffered = []
    for rows in batches:
        if rows.reason.iloc[0] is None:
            buffered.append(rows)
        else:
            yield _with_outcomes(
                rows, [(reason, False, 0, None) for reason in rows.reason]
            )
    if buffered:
        rows = pd.concat(buffered).sort_values([*ARRIVAL_ORDER, "digest"])
        camera = _CameraState(
            json.loads(rows.facts.iloc[0]),
            decoder,
            *(state.get if state.exists else ({}, b"", None)),
        )
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = rows.iloc[start : start + _ROWS_PER_CHUNK]
            yield _with_outcomes(
                chunk, [camera.take(part) for part in chunk.itertuples()]
            )
        state.update(camera.save())


def _with_outcomes(rows: pd.DataFrame, outcomes: list[tuple]) -> pd.DataFrame:
    columns = dict(
        zip(("reason", "used", "frame_idx", "mask"), map(list, zip(*outcomes)))
    )
    return rows.drop(columns=["owner", "digest", "pixels"]).assign(**columns)


class _CameraState:
    """A camera's processed offsets and recent digests, plus its baseline or the Gaussian mixture for one band."""

    def __init__(
        self,
        settings: dict,
        decoder: Decoder | None,
        offsets: dict,
        digests: bytes,
        model_state: bytes | None,
    ):
        self.decoder, self.offsets = decoder, offsets
        self.recent = dict.fromkeys(np.frombuffer(digests, np.int64).tolist())
        self.model = (
            Baseline(settings, model_state)
            if settings["detector"] == RED_LIGHT
            else GaussianMixture(model_state)
        )

    def take(self, part: tuple) -> tuple[str | None, bool, int, bytes | None]:
        """Process the next part and return ``(reason, used, frame_idx, mask)``.

        ``frame_idx`` is 0 unless tracking needs it.
        """
        if (
            part.msg_partition in self.offsets
            and part.msg_offset <= self.offsets[part.msg_partition]
        ):
            return None if part.digest in self.recent else LATE, False, 0, None
        self.offsets[part.msg_partition], self.recent[part.digest] = (
            part.msg_offset,
            None,
        )
        if isinstance(self.model, GaussianMixture):
            pixels = (
                codec.unpack(part.pixels)
                if part.pixels
                else motion.decode_full_frame(part.picture, self.decoder)
            )
            mask = self.model.learn(pixels)
            return (
                None,
                True,
                self.model.frames,
                codec.pack(mask) if part.pixels or mask.any() else None,
            )
        mask, vehicles = self.model.compare(part.pixels)
        return (
            None,
            True,
            0,
            (
                codec.pack(mask)
                if vehicles and json.loads(part.facts)["light"] == RED
                else None
            ),
        )

    def save(self) -> tuple[dict, bytes, bytes | None]:
        digests = np.array(list(self.recent)[-_MAX_RECENT_RECORDS:], np.int64).tobytes()
        return (
            self.offsets,
            digests,
            (
                self.model.packed
                if isinstance(self.model, Baseline)
                else self.model.save()
            ),
        )


class _CrossingDetector:
    """Emits violations and tracker state. Expects each camera's rows in order: active tracks, if any, then vehicles."""

    def __init__(self):
        self.camera, self.tracker = None, Tracker()

    def __call__(
        self,
        tracks_json: str | None,
        is_last: bool,
        camera: str,
        detector: str | None,
        down_line: float,
        *point: int,
    ) -> Iterator[tuple]:
        if camera != self.camera:
            self.camera, self.tracker = camera, Tracker(json.loads(tracks_json or "[]"))
        if detector == RED_LIGHT or (
            detector == DIRECTION and self._crosses(point, down_line)
        ):
            yield (None,)
        if is_last and self.tracker.live:
            yield (json.dumps(self.tracker.live),)

    def _crosses(self, point: Sequence[int], down_line: float) -> bool:
        [(_, p1, p2, _)] = self.tracker.follow([point])
        return p2 is not None and rules.crossed_down(
            {"p1": p1, "p2": p2, "down_line": down_line}.get
        )
