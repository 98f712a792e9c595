"""Locate a license plate in an image and segment it into character cells, at any scale."""

from __future__ import annotations

import numpy as np

from stopline.functions.text import MAX_PLATE_LENGTH, MIN_PLATE_LENGTH
from stopline.imaging import raster
from stopline.imaging.regions import Region, find_outer_regions

# Plate layout in font dots: a bright panel with a margin around dark, evenly spaced characters.
GLYPH_WIDTH = 5
GLYPH_HEIGHT = 7
PITCH = 6
MARGIN = 2
GLYPH_DOTS = GLYPH_WIDTH * GLYPH_HEIGHT
_PANEL_HEIGHT = GLYPH_HEIGHT + 2 * MARGIN
_PANEL_PADDING_WIDTH = 2 * MARGIN + GLYPH_WIDTH - PITCH

# Panel thresholds to try, as offsets below the brightest level in fractions of the image's intensity range.
_THRESHOLD_FRACTIONS = (0.25, 0.12, 0.4, 0.03)
_CLEARLY_A_PLATE, _POSSIBLY_A_PLATE = 0.65, 0.25

# Fraction of a dot's ink that spreads to each neighbouring row and column when an image is downscaled.
_BLUR_WEIGHT = 0.2


def extract_glyphs(image: np.ndarray) -> np.ndarray:
    """Return one zero-mean, unit-norm row of ink values per character, or no rows if no plate is found."""
    grey = raster.grey(image) if image.ndim == 3 else image
    darkest, brightest = np.searchsorted(
        np.bincount(grey.ravel()).cumsum(), [0.02 * grey.size, 0.98 * grey.size]
    )
    best_cells = np.empty((0, GLYPH_DOTS))
    best_score = _POSSIBLY_A_PLATE
    for fraction in _THRESHOLD_FRACTIONS:
        for region in find_outer_regions(
            grey > brightest - fraction * (brightest - darkest)
        ):
            if region.h >= GLYPH_HEIGHT and region.w > 1.5 * region.h:
                cells, score = _segment_cells(_crop_panel(grey, region))
                if score > best_score:
                    best_cells, best_score = cells, score
        if best_score > _CLEARLY_A_PLATE:
            break
    return normalise_cells(best_cells)


def normalise_cells(cells: np.ndarray) -> np.ndarray:
    """Normalise cells to zero mean and unit norm, so that their dot products are correlations."""
    centred = cells - cells.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(1e-6)


def blur_cells(cells: np.ndarray) -> np.ndarray:
    """Blur cells to simulate an image with less than one pixel per dot, such as red-light evidence."""

    def build_blur_matrix(size: int) -> np.ndarray:
        return (1 - 2 * _BLUR_WEIGHT) * np.eye(size) + _BLUR_WEIGHT * (
            np.eye(size, k=1) + np.eye(size, k=-1)
        )

    ink = (cells - cells.min(axis=1, keepdims=True)).reshape(
        -1, GLYPH_HEIGHT, GLYPH_WIDTH
    )
    return normalise_cells(
        (
            build_blur_matrix(GLYPH_HEIGHT) @ ink @ build_blur_matrix(GLYPH_WIDTH)
        ).reshape(cells.shape)
    )


def _crop_panel(grey: np.ndarray, region: Region) -> np.ndarray:
    """Crop a region, snapping each side to the strongest nearby brightness gradient."""
    rows = slice(region.y, region.y + region.h)
    columns = slice(region.x, region.x + region.w)
    radius = max(1, region.h // _PANEL_HEIGHT)
    return grey[
        _snap_to_edges(grey[:, columns].mean(axis=1), rows, radius),
        _snap_to_edges(grey[rows].mean(axis=0), columns, radius),
    ]


def _snap_to_edges(profile: np.ndarray, span: slice, radius: int) -> slice:
    gradient = np.diff(profile, prepend=profile[0], append=profile[-1])

    def find_edge(centre: int, sign: int) -> int:
        positions = np.arange(
            max(centre - radius, 0), min(centre + radius + 1, len(gradient))
        )
        weight = (sign * gradient[positions]).clip(0) ** 2
        return round(positions @ weight / weight.sum()) if weight.any() else centre

    return slice(find_edge(span.start, 1), find_edge(span.stop, -1))


def _segment_cells(panel: np.ndarray) -> tuple[np.ndarray | None, float]:
    """Return a panel's ink values per character and a segmentation score, which is 1 if the gaps have no ink."""
    height, width = panel.shape
    num_chars = round(
        (width * _PANEL_HEIGHT / max(height, 1) - _PANEL_PADDING_WIDTH) / PITCH
    )
    if not (height and MIN_PLATE_LENGTH <= num_chars <= MAX_PLATE_LENGTH):
        return None, 0.0
    dots = raster.resample(
        panel, num_chars * PITCH + _PANEL_PADDING_WIDTH, _PANEL_HEIGHT, raster.area
    ).astype(float)
    background = np.sort(dots, axis=None)[dots.size * 3 // 4]
    ink = (
        (background - dots[MARGIN:-MARGIN, MARGIN : MARGIN + num_chars * PITCH])
        .clip(0)
        .reshape(GLYPH_HEIGHT, num_chars, PITCH)
    )
    cells = ink[..., :GLYPH_WIDTH]
    gaps = ink[..., GLYPH_WIDTH:]
    return cells.transpose(1, 0, 2).reshape(num_chars, -1), 1 - (gaps.mean() + 0.5) / (
        cells.mean() + 0.5
    )
