"""Motion masks and the blobs extracted from them. Masks are packed to about a kilobyte each."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.functions.times import floor_div
from stopline.imaging import codec, motion, raster
from stopline.imaging.codec import Decoder
from stopline.imaging.regions import find_outer_regions
from stopline.operators.cameras import attach_camera_config
from stopline.scaling.joins import union_all
from stopline.scaling.tasks import repartition_across_cores, flat_map_rows
from stopline.schemas import SHAPE_SCHEMA
from stopline.settings import RED_LIGHT

_CHUNK_FRAMES = 64
_MASK_SCHEMA = "mask_pixels int, mask_sha256 string, mask binary"


def compare_to_baselines(
    frames: DataFrame,
    compare: Callable[..., Iterable[tuple]],
    output_schema: str,
    extra_cols: Sequence[str] = (),
    decoder: Decoder | None = None,
) -> DataFrame:
    """Replace each numbered full frame's ``picture`` with the output of ``compare(grey, baseline, *extra_cols)``.

    Both images are greyscale. The baseline is the previous frame if ``dynamic_baseline`` is set, otherwise the
    camera's first frame. Frames are shuffled encoded and in chunks, each preceded by one copy of its initial baseline.
    """
    seq = F.col("seq")
    is_dynamic = F.col("dynamic_baseline")
    chunked = frames.withColumns(
        {"chunk": floor_div(seq - 1, _CHUNK_FRAMES), "own": F.lit(True)}
    )
    dynamic_baselines = frames.filter(
        is_dynamic & (seq % _CHUNK_FRAMES == 0)
    ).withColumn("chunk", floor_div(seq, _CHUNK_FRAMES))
    later_chunks = chunked.filter((seq % _CHUNK_FRAMES == 1) & (seq > 1)).select(
        "camera_id", "chunk"
    )
    static_baselines = later_chunks.join(
        frames.filter(~is_dynamic & (seq == 1)), "camera_id"
    )
    partitioned = repartition_across_cores(
        union_all([chunked, dynamic_baselines, static_baselines]), "camera_id", "chunk"
    )
    return flat_map_rows(
        partitioned.sortWithinPartitions("camera_id", "chunk", "seq"),
        _BaselineComparator(compare, decoder),
        takes=["picture", "chunk", "own"],
        reads=["camera_id", "dynamic_baseline", *extra_cols],
        gives=output_schema,
    )


def compute_motion_masks(
    frames: DataFrame, cameras: DataFrame, decoder: Decoder | None = None
) -> DataFrame:
    """Compute a motion ``mask`` against the baseline for each numbered full red-light frame except the first."""

    def compute_mask(
        grey: np.ndarray, baseline: np.ndarray, threshold: int
    ) -> Iterator[tuple]:
        changed, mask = motion.motion_mask(grey, baseline, threshold)
        yield np.count_nonzero(changed), *_serialize_mask(mask)

    config_cols = "diff_threshold", "dynamic_baseline"
    configured = attach_camera_config(frames, cameras, RED_LIGHT).select(
        *frames.columns, *config_cols
    )
    masks = compare_to_baselines(
        configured,
        compute_mask,
        f"changed_pixels int, {_MASK_SCHEMA}",
        ["diff_threshold"],
        decoder,
    )
    return masks.filter("seq > 1").drop(*config_cols)


def clean_masks(masks: DataFrame) -> DataFrame:
    """Remove shadows from each foreground ``mask``, then apply opening and closing to remove noise and fill gaps."""

    def clean(mask: bytes) -> Iterator[tuple]:
        foreground, opened, closed = motion.clean_mask(codec.unpack(mask))
        yield np.count_nonzero(foreground), np.count_nonzero(opened), *_serialize_mask(
            closed
        )

    return flat_map_rows(
        masks,
        clean,
        takes=["mask"],
        gives=f"raw_pixels int, opened_pixels int, {_MASK_SCHEMA}",
    )


def extract_blobs(masks: DataFrame) -> DataFrame:
    """Explode each ``mask`` into one row per outer region, with its bounding box, contour area and centroid."""

    def extract(mask: bytes) -> Iterator[tuple]:
        for index, region in enumerate(find_outer_regions(codec.unpack(mask) > 0)):
            yield index, *region

    return flat_map_rows(masks, extract, takes=["mask"], gives=SHAPE_SCHEMA)


class _BaselineComparator:
    """Stateful row function that tracks the current chunk's baseline and compares each frame to it."""

    def __init__(
        self, compare: Callable[..., Iterable[tuple]], decoder: Decoder | None
    ):
        self.compare = compare
        self.decoder = decoder
        self.chunk = None
        self.baseline = None

    def __call__(
        self,
        picture: bytes,
        chunk: int,
        own: bool | None,
        camera: str,
        is_dynamic: bool,
        *extra_args: object,
    ) -> Iterator[tuple]:
        grey = raster.grey(motion.decode_full_frame(picture, self.decoder))
        if self.chunk != (camera, chunk):
            self.chunk, self.baseline = (camera, chunk), grey
        if own:
            yield from self.compare(grey, self.baseline, *extra_args)
        if is_dynamic:
            self.baseline = grey


def _serialize_mask(mask: np.ndarray) -> tuple[int, str, bytes]:
    image = motion.mask_to_image(mask)
    return np.count_nonzero(image), codec.digest(image), codec.pack(image)
