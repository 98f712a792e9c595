"""Image processing steps for both detectors, shared by their batch and streaming implementations."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stopline.imaging import codec, raster
from stopline.settings import FRAME_SIZE, WORKING_SIZE

# Square kernel sizes for mask morphology. Dilating twice by 3 is equivalent to dilating once by 5.
_MOTION_DILATION, _OPENING, _CLOSING = 5, 3, 11
_FOREGROUND_THRESHOLD = 200


def decode_full_frame(
    data: bytes | None, decoder: codec.Decoder | None = None
) -> np.ndarray | None:
    """Decode an image, returning None unless it is complete and matches the topic's frame size."""
    image = (
        codec.decode(data, decoder)
        if codec.png_header_size(data) in (None, FRAME_SIZE)
        else None
    )
    return (
        image if image is not None and codec.image_size(image) == FRAME_SIZE else None
    )


def is_full_frame(data: bytes | None, decoder: codec.Decoder | None = None) -> bool:
    """Return whether ``decode_full_frame`` would return an image."""
    if decoder:
        return decode_full_frame(data, decoder) is not None
    return codec.png_header_size(data) == FRAME_SIZE == codec.validated_png_size(data)


def downscale(image: np.ndarray, width: int) -> np.ndarray:
    """Downscale an image to ``width``, preserving its aspect ratio."""
    old_height, old_width = image.shape[:2]
    if width == old_width:
        return image
    return raster.resample(
        image, width, max(1, old_height * width // old_width), raster.area
    )


def preprocess_frame(image: np.ndarray, width: int = WORKING_SIZE[0]) -> np.ndarray:
    """Downscale a frame, convert it to greyscale and blur it for red-light motion detection."""
    grey = raster.grey(downscale(image, width))
    return raster.resample(grey, width, len(grey), raster.gaussian)


def motion_mask(
    grey: np.ndarray, baseline: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask of pixels that changed by more than ``threshold``, before and after dilation."""
    changed = raster.difference(grey, baseline) > threshold
    return changed, (
        raster.dilate(changed, _MOTION_DILATION) if changed.any() else changed
    )


def clean_mask(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the foreground mask after each step: shadow removal, opening to remove noise, closing to fill gaps."""
    foreground = mask > _FOREGROUND_THRESHOLD
    eroded = raster.erode(foreground, _OPENING)
    if not eroded.any():
        return foreground, eroded, eroded
    opened = raster.dilate(eroded, _OPENING)
    return foreground, opened, raster.erode(raster.dilate(opened, _CLOSING), _CLOSING)


def mask_to_image(mask: np.ndarray) -> np.ndarray:
    """Convert a boolean mask to an image with 255 for True and 0 for False."""
    return mask.view(np.uint8) * np.uint8(255)


def crop_and_zoom(
    image: np.ndarray, box: Sequence[int], zoom: int = 1
) -> np.ndarray | None:
    """Crop to a box clipped to the image bounds and upscale by ``zoom``. Return None if the crop is empty."""
    x, y, w, h = box
    crop = image[max(y, 0) : max(y + h, 0), max(x, 0) : max(x + w, 0)]
    if not crop.size:
        return None
    return (
        crop
        if zoom == 1
        else raster.resample(
            crop, crop.shape[1] * zoom, len(crop) * zoom, raster.linear
        )
    )
