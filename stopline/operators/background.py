"""Per-camera background subtraction, with each camera parallelized across tasks.

The mixture model must process frames in order, so a task streams through all of a camera's frames, which are shuffled
still encoded. Pixels are independent, however, so a camera with more than one task's share of the frames is split
into horizontal bands. Each band is modelled by its own task, and a second shuffle reassembles the small masks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopline.imaging import codec, motion
from stopline.imaging.codec import Decoder
from stopline.imaging.mixture import FOREGROUND, SHADOW, GaussianMixture
from stopline.imaging.regions import Region, find_outer_regions
from stopline.scaling.joins import broadcast_if_small, union_all
from stopline.scaling.tasks import repartition_across_cores, flat_map_rows
from stopline.schemas import FRAME_KEY, SHAPE_SCHEMA
from stopline.session import get_task_count
from stopline.sources.storage import materialize

EPOCH_FRAMES = 250_000
_MAX_BANDS = 240
# Decoded pixels are several times larger than the encoded image. Up to this many bands, send each the whole image.
_MAX_ENCODED_BANDS = 8


def split_into_bands(frame: np.ndarray, bands: int) -> list[bytes]:
    """Split a frame into packed horizontal bands, ordered from top to bottom."""
    return [codec.pack(band) for band in np.array_split(frame, bands)]


def foreground_regions(mask_bands: Iterable[bytes]) -> list[Region]:
    """Reassemble a mask from packed bands, remove shadows and noise, fill gaps, and return its regions."""
    *_, cleaned = motion.clean_mask(_concat_bands(mask_bands))
    return find_outer_regions(cleaned)


def subtract_background(
    frames: DataFrame, epoch_frames: int = EPOCH_FRAMES, decoder: Decoder | None = None
) -> DataFrame:
    """Replace the ``picture`` of sequenced frames with a packed ``mask``: 0 background, 127 shadow, 255 foreground.

    Only full frames produce a row, and ``frame_idx`` numbers them per camera.
    """

    def merge_bands(mask_bands: list[bytes]) -> Iterator[tuple]:
        mask = _concat_bands(mask_bands)
        yield np.count_nonzero(mask == FOREGROUND), np.count_nonzero(
            mask == SHADOW
        ), codec.pack(mask)

    schema = "foreground_pixels int, shadow_pixels int, mask binary"
    return flat_map_rows(
        _banded_masks(frames, epoch_frames, decoder),
        merge_bands,
        takes=["mask_bands"],
        gives=schema,
    )


def foreground_blobs(
    frames: DataFrame, epoch_frames: int = EPOCH_FRAMES, decoder: Decoder | None = None
) -> DataFrame:
    """Fuse ``subtract_background``, ``clean_masks`` and ``extract_blobs`` to avoid emitting intermediate masks."""

    def extract(mask_bands: list[bytes]) -> Iterator[tuple]:
        for index, region in enumerate(foreground_regions(mask_bands)):
            yield index, *region

    return flat_map_rows(
        _banded_masks(frames, epoch_frames, decoder),
        extract,
        takes=["mask_bands"],
        gives=SHAPE_SCHEMA,
    )


def _banded_masks(
    frames: DataFrame, epoch_frames: int, decoder: Decoder | None
) -> DataFrame:
    """Return each full frame with its ``frame_idx`` and its ``mask_bands``, ordered from top to bottom.

    Cameras with a larger share of the frames get more bands. Long footage is processed in epochs, with models
    checkpointed to shared storage in between, which bounds the work a task does or can lose on failure.
    """
    frame_counts = frames.groupBy("camera_id").agg(F.max("seq").alias("length"))
    # Assign cameras to tasks by cumulative frame count, so that each task gets about the same number of frames.
    per_task = F.sum("length").over(Window.partitionBy()) / get_task_count(
        frames.sparkSession
    )
    offset = F.sum("length").over(Window.orderBy("camera_id")) - F.col("length")
    bands = F.least(F.ceil(F.col("length") / per_task), F.lit(_MAX_BANDS))
    assignments = broadcast_if_small(
        frame_counts.withColumns({"bands": bands, "task": F.floor(offset / per_task)})
    )
    max_frames = assignments.agg(F.max("length")).first()[0]
    frame = F.struct(*frames.drop("picture").columns).alias("frame")
    assigned_frames = frames.join(assignments, "camera_id").select(
        *FRAME_KEY, frame, "picture", "bands", "task"
    )

    n_epochs = math.ceil((max_frames or 1) / epoch_frames)
    results = []
    models = []
    for epoch in range(1, n_epochs + 1):
        last_seq = epoch * epoch_frames
        epoch_df = assigned_frames.filter(
            F.col("seq").between(last_seq - epoch_frames + 1, last_seq)
        )
        if epoch < n_epochs:
            results.append(
                materialize(
                    _learn_bands(epoch_df, models, decoder, save_after=last_seq)
                )
            )
            models = [
                results[-1]
                .filter("model is not null")
                .select(*FRAME_KEY, "task", "band", "model")
            ]
        else:
            results.append(_learn_bands(epoch_df, models, decoder, save_after=None))

    mask_bands = F.sort_array(F.collect_list(F.struct("band", "levels")))[
        "levels"
    ].alias("mask_bands")
    masks = repartition_across_cores(
        union_all(results).filter("levels is not null"), *FRAME_KEY
    )
    return (
        masks.groupBy(*FRAME_KEY, "frame", "frame_idx")
        .agg(mask_bands)
        .select("frame.*", "frame_idx", "mask_bands")
    )


def _learn_bands(
    frames: DataFrame,
    models: list[DataFrame],
    decoder: Decoder | None,
    save_after: int | None,
) -> DataFrame:
    """Compute each band's mask as ``levels``, and checkpoint the band's ``model`` at frame ``save_after``."""

    def split_frame(picture: bytes | None, bands: int) -> Iterator[tuple]:
        if bands <= _MAX_ENCODED_BANDS:
            yield from ((band, picture, None, None) for band in range(bands))
        else:
            frame = motion.decode_full_frame(picture, decoder)
            for band, pixels in enumerate(
                [None] * bands if frame is None else split_into_bands(frame, bands)
            ):
                yield band, None, pixels, None

    schema = "band int, picture binary, pixels binary, model binary"
    bands = flat_map_rows(
        frames, split_frame, takes=["picture"], reads=["bands"], gives=schema
    )
    partition_id = (F.col("task") + F.col("band")).cast("int")
    partitioned = union_all([bands, *models]).repartitionById(
        get_task_count(frames.sparkSession), partition_id
    )
    return flat_map_rows(
        partitioned.sortWithinPartitions("camera_id", "band", "seq"),
        _BandLearner(decoder, save_after),
        takes=["picture", "pixels", "model", "bands"],
        reads=["camera_id", "band", "seq"],
        gives="frame_idx bigint, levels binary, model binary",
    )


class _BandLearner:
    """Fits a model per band from rows sorted by camera, band and frame. A checkpoint precedes its band's frames."""

    def __init__(self, decoder: Decoder | None, save_after: int | None):
        self.decoder = decoder
        self.save_after = save_after
        self.owner = None
        self.mixture = GaussianMixture()

    def __call__(
        self,
        picture: bytes | None,
        pixels: bytes | None,
        model: bytes | None,
        bands: int,
        camera: str,
        band: int,
        seq: int,
    ) -> Iterator[tuple]:
        if self.owner != (camera, band):
            self.owner, self.mixture = (camera, band), GaussianMixture(model)
        frame = motion.decode_full_frame(picture, self.decoder)
        mask = None
        if pixels or frame is not None:
            mask = codec.pack(
                self.mixture.learn(
                    codec.unpack(pixels)
                    if pixels
                    else np.array_split(frame, bands)[band]
                )
            )
        yield self.mixture.frames, mask, (
            self.mixture.save() if seq == self.save_after else None
        )


def _concat_bands(bands: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([codec.unpack(band) for band in bands])
