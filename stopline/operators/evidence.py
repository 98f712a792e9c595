"""Crop evidence images from frames and enhance them for plate recognition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.imaging import codec, motion, raster
from stopline.imaging.codec import Decoder, Encoder
from stopline.scaling.joins import MAX_BROADCAST_ROWS
from stopline.scaling.tasks import repartition_across_cores, flat_map_rows
from stopline.schemas import BOX_COLUMNS, FRAME_KEY
from stopline.settings import RED_LIGHT, RED_LIGHT_EVIDENCE_ZOOM, WORKING_SIZE

_ENLARGE_BELOW_WIDTH, _ENLARGEMENT = 500, 2


def crop_boxes(
    image: np.ndarray,
    boxes: Sequence[Sequence[int]],
    detector: str,
    red_light_width: int = WORKING_SIZE[0],
) -> list[np.ndarray | None]:
    """Return one crop per box. Red-light boxes refer to the frame scaled to ``red_light_width`` and are enlarged."""
    if detector != RED_LIGHT or not boxes:
        return [motion.crop_and_zoom(image, box) for box in boxes]
    downscaled = motion.downscale(image, red_light_width)
    return [
        motion.crop_and_zoom(downscaled, box, RED_LIGHT_EVIDENCE_ZOOM) for box in boxes
    ]


def crop_evidence(
    frames: DataFrame,
    hits: DataFrame,
    on: Sequence[str] = FRAME_KEY,
    red_light_width: int = WORKING_SIZE[0],
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add each hit's encoded ``crop`` with its size, mean colour and digest. Hits need a box and a ``detector``.

    Each frame is decoded once for all its hits, and its ``carried`` columns are passed through. A hit is dropped if
    its box lies outside the image or the image is not a full frame.
    """

    def crop_frame(
        image_bytes: bytes | None, frame_hits: list[dict]
    ) -> Iterator[tuple]:
        if (frame := motion.decode_full_frame(image_bytes, decoder)) is None:
            return
        boxes = [[hit[column] for column in BOX_COLUMNS] for hit in frame_hits]
        for index, crop in enumerate(
            crop_boxes(frame, boxes, frame_hits[0]["detector"], red_light_width)
        ):
            if crop is not None:
                width, height = codec.image_size(crop)
                red, green, blue = (
                    total / (width * height) for total in raster.channel_sums(crop)
                )
                digest = codec.digest(raster.reversed_channels(crop))
                yield index, digest, (encoder or codec.encode)(
                    crop
                ), width, height, blue, green, red

    hits_by_frame = hits.groupBy(*on).agg(
        F.collect_list(F.struct(*hits.columns)).alias("hits")
    )
    if hits.count() <= MAX_BROADCAST_ROWS:
        hits_by_frame = F.broadcast(hits_by_frame)
    matched_frames = repartition_across_cores(
        frames.join(hits_by_frame, list(on)).select("picture", "hits", *carried)
    )
    output_schema = """index int, crop_sha256 string, crop binary, crop_width int, crop_height int,
        mean_blue double, mean_green double, mean_red double"""
    crops = flat_map_rows(
        matched_frames,
        crop_frame,
        takes=["picture"],
        reads=["hits"],
        gives=output_schema,
    )
    return crops.withColumn("hit", F.get("hits", "index")).select(
        "hit.*", *crops.drop("hits", "index").columns
    )


def upscale_crop(crop: np.ndarray) -> np.ndarray:
    """Upscale a crop for plate recognition, unless it is already wide enough."""
    height, width = crop.shape[:2]
    if width >= _ENLARGE_BELOW_WIDTH:
        return crop
    return raster.resample(
        crop, width * _ENLARGEMENT, height * _ENLARGEMENT, raster.cubic
    )


def enhance_plate_crops(crops: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Replace each decodable ``crop`` with an ``enhanced`` PNG: upscaled, greyscale, with increased local contrast."""

    def enhance(image_bytes: bytes | None) -> Iterator[tuple]:
        if (crop := codec.decode(image_bytes, decoder)) is not None:
            greyscale = raster.grey(upscale_crop(crop))
            enhanced = raster.equalise(greyscale)
            yield codec.encode(enhanced), *codec.image_size(
                greyscale
            ), greyscale.mean(), enhanced.mean(), enhanced.std()

    output_schema = "enhanced binary, width int, height int, grey_mean double, enhanced_mean double, enhanced_std double"
    return flat_map_rows(
        crops, enhance, takes=["crop"], gives=output_schema, batch_rows=256
    )
