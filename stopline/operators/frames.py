"""Ingest, validate and decode camera frames.

A frame's ``picture`` stays encoded until a task needs its pixels. Pixels passed between operators
are losslessly packed; ``to_image_struct`` converts them to Spark's image struct.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from stopline.imaging import codec, motion, raster
from stopline.imaging.codec import Decoder, Encoder
from stopline.scaling.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    join_lookup,
    union_all,
)
from stopline.scaling.ordering import number_rows
from stopline.scaling.tasks import flat_map_rows, with_computed_column
from stopline.schemas import FILE_KEY, IMAGE_STRUCT
from stopline.settings import CAMERA_DEFAULTS, FRAME_SIZE
from stopline.sources.storage import materialize

BAD_IMAGE = "bad_image"
_STOP_ROW = (CAMERA_DEFAULTS["stop_top"] + CAMERA_DEFAULTS["stop_bottom"]) // 2


class IngestResult(NamedTuple):
    """Resized, numbered frames, and each skipped file's ``camera_id``, ``frame_no``, ``reason`` and optional ``path``."""

    frames: DataFrame
    skipped: DataFrame


def materialize_frames(frames: DataFrame) -> DataFrame:
    """Materialize frames without a shuffle, adding a unique ``row_no`` so later steps can read only the keys."""
    return materialize(frames.withColumn("row_no", F.monotonically_increasing_id()))


def number_frames(
    materialized: DataFrame, order: Sequence[str], candidates: DataFrame | None = None
) -> DataFrame:
    """Deduplicate materialized frames by camera and ``order``, and add ``seq``, a one-based sequence per camera.

    Frames are selected from ``candidates`` (all rows by default). Only keys are sorted; images are not shuffled
    unless there are too many keys to broadcast.
    """
    keys = (
        (materialized if candidates is None else candidates)
        .groupBy("camera_id", *order)
        .agg(F.min("row_no").alias("row_no"))
    )
    if materialized.count() > MAX_BROADCAST_ROWS:
        seq_numbers = number_rows(keys, "seq", by=["camera_id"], order=order).select(
            "row_no", "seq"
        )
        return materialize(materialized.join(seq_numbers, "row_no").drop("row_no"))
    seq = (
        F.row_number()
        .over(Window.partitionBy("camera_id").orderBy(*order))
        .cast("bigint")
        .alias("seq")
    )
    return materialized.join(
        broadcast_if_small(keys.select("row_no", seq)), "row_no"
    ).drop("row_no")


def ingest_frames(
    files: DataFrame,
    size: tuple[int, int] = FRAME_SIZE,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> IngestResult:
    """Resize recorded image files to ``size``, ignoring aspect ratio, and number them per camera.

    Invalid files are skipped as ``bad_image`` or ``no_number``. If a camera's images share a frame number, the first
    by ``path`` is kept; exact copies of it are deduplicated, and the others are skipped as ``number_taken``.
    """

    def resize(image_bytes: bytes | None) -> Iterator[tuple]:
        image = codec.decode(image_bytes, decoder)
        if image is None:
            yield (None,)
        elif codec.image_size(image) == size:
            yield (image_bytes,)
        else:
            yield (
                (encoder or codec.encode)(raster.resample(image, *size, raster.linear)),
            )

    path_columns = ["path"] if "path" in files.columns else []
    hashed = files.withColumn("digest", F.sha2("file_bytes", 256))
    reason = F.when(F.col("picture").isNull(), BAD_IMAGE).when(
        F.col("frame_no").isNull(), "no_number"
    )
    resized = flat_map_rows(
        hashed, resize, takes=["file_bytes"], gives="picture binary"
    )
    materialized = materialize_frames(resized.withColumn("reason", reason))

    valid_frames = materialized.filter("reason is null").withColumn(
        "number", F.struct(*FILE_KEY)
    )
    first_digests = valid_frames.groupBy("number").agg(
        F.min(F.struct(*path_columns, "digest"))["digest"].alias("first")
    )
    candidates = join_lookup(valid_frames, first_digests, "number", "inner")
    conflicts = candidates.filter("digest != first").withColumn(
        "reason", F.lit("number_taken")
    )
    skipped = union_all([materialized.filter("reason is not null"), conflicts]).select(
        *FILE_KEY, "reason", *path_columns, "digest"
    )
    frames = number_frames(
        materialized.drop("reason", "digest", *path_columns),
        ["frame_no"],
        candidates.filter("digest = first"),
    )
    return IngestResult(frames, skipped.distinct().drop("digest"))


def filter_valid_frames(frames: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Keep rows whose ``picture`` is a complete image of the expected frame size."""
    is_valid = partial(motion.is_full_frame, decoder=decoder)
    return (
        with_computed_column(
            frames, "is_full", BooleanType(), is_valid, F.col("picture")
        )
        .filter("is_full")
        .drop("is_full")
    )


def compute_frame_stats(frames: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace each decodable ``picture`` with its size and mean pixel intensity across all channels."""

    def compute_stats(image_bytes: bytes | None) -> Iterator[tuple]:
        if (image := codec.decode(image_bytes, decoder)) is not None:
            yield *codec.image_size(image), sum(raster.channel_sums(image)) / image.size

    return flat_map_rows(
        frames,
        compute_stats,
        takes=["picture"],
        gives="width int, height int, mean_level double",
    )


def decode_frames(frames: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace each decodable ``picture`` with its packed BGR ``pixels``, shape, channel sums and digest."""

    def decode(image_bytes: bytes | None) -> Iterator[tuple]:
        if (image := codec.decode(image_bytes, decoder)) is not None:
            pixels = raster.reversed_channels(image)
            yield *pixels.shape, *raster.channel_sums(pixels), codec.digest(
                pixels
            ), codec.pack(pixels)

    output_schema = """height int, width int, n_channels int, sum_blue bigint, sum_green bigint, sum_red bigint,
        pixel_sha256 string, pixels binary"""
    return flat_map_rows(frames, decode, takes=["picture"], gives=output_schema)


def prepare_frames(frames: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace each full frame's ``picture`` with the packed ``working`` image used for red-light detection.

    Also returns its brightness, contrast and pixel intensities along the stop line, for checking a camera's view.
    """

    def preprocess(image_bytes: bytes | None) -> Iterator[tuple]:
        if (frame := motion.decode_full_frame(image_bytes, decoder)) is not None:
            working = motion.preprocess_frame(frame)
            stop_row = working[_STOP_ROW].astype(np.int32)
            yield *codec.image_size(
                working
            ), working.mean(), working.std(), stop_row, codec.pack(working)

    output_schema = "width int, height int, mean_grey double, std_grey double, stop_row array<int>, working binary"
    return flat_map_rows(frames, preprocess, takes=["picture"], gives=output_schema)


def to_image_struct(df: DataFrame, column: str) -> DataFrame:
    """Unpack a column of packed pixels or masks into the struct used by Spark's image data source."""

    def unpack(packed: bytes) -> Iterator[tuple]:
        pixels = np.atleast_3d(codec.unpack(packed))
        yield ((*pixels.shape, pixels.tobytes()),)

    return flat_map_rows(
        df, unpack, takes=[column], gives=f"{column} {IMAGE_STRUCT}", batch_rows=8
    )
