"""Connected-component analysis of a mask using run-length encoding."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Region(NamedTuple):
    """A region's bounding box, with the area and centroid of the polygon through its outer border pixels."""

    x: int
    y: int
    w: int
    h: int
    area: float
    cx: int
    cy: int

    @property
    def box(self) -> tuple[int, int, int, int]:
        return self.x, self.y, self.w, self.h


def find_outer_regions(mask: np.ndarray) -> list[Region]:
    """Return the 8-connected regions of a boolean mask with their holes filled, sorted by y, x, w and h.

    A zero-area region, such as a line, uses the centre of its bounding box as its centroid.
    """
    stride = mask.shape[1] + 1
    start, end = _filled_runs(mask, stride)
    if not len(start):
        return []
    upper, lower = _adjacent_span_pairs(start, end, stride, diagonal=True)
    labels = np.unique(
        _connected_components(len(start), upper, lower), return_inverse=True
    )[1]
    row, first = np.divmod(start, stride)
    last = first + end - start - 1

    # Between two adjacent runs, the polygon is a trapezium whose sides slant by at most one pixel.
    top_left = np.maximum(first[upper], first[lower] - 1)
    top_right = np.minimum(last[upper], last[lower] + 1)
    base_left = np.maximum(first[lower], first[upper] - 1)
    base_right = np.minimum(last[lower], last[upper] + 1)
    top_width = top_right - top_left
    base_width = base_right - base_left
    moments_x6 = (
        3 * (top_width + base_width),
        top_right**2
        + top_right * base_right
        + base_right**2
        - top_left**2
        - top_left * base_left
        - base_left**2,
        3 * (top_width + base_width) * row[upper] + top_width + 2 * base_width,
    )
    area, moment_x, moment_y = (
        np.bincount(labels[upper], terms, labels.max() + 1).astype(int)
        for terms in moments_x6
    )

    order = np.argsort(labels, kind="stable")
    offsets = np.flatnonzero(np.diff(labels[order], prepend=-1))
    x = np.minimum.reduceat(first[order], offsets)
    y = row[order][offsets]
    right = np.maximum.reduceat(last[order], offsets)
    bottom = np.maximum.reduceat(row[order], offsets)
    cx = np.where(area > 0, moment_x // area.clip(1), (x + right) // 2)
    cy = np.where(area > 0, moment_y // area.clip(1), (y + bottom) // 2)
    columns = x, y, right - x + 1, bottom - y + 1, area / 6, cx, cy
    regions = map(Region, *(column.tolist() for column in columns))
    return sorted(regions, key=lambda region: (region.y, region.x, region.w, region.h))


def _filled_runs(mask: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Return runs as half-open spans of ``row * stride + column``, merging runs separated by a hole."""
    flat = np.zeros(1 + len(mask) * stride, bool)
    flat[1:].reshape(-1, stride)[:, :-1] = mask
    edges = np.flatnonzero(flat[1:] != flat[:-1])
    start, end = edges[::2], edges[1::2]
    gap_start = np.append(-stride - 1, end)
    gap_end = np.append(start, len(flat) + stride)
    is_exterior = (
        _connected_components(
            len(gap_start),
            *_adjacent_span_pairs(gap_start, gap_end, stride, diagonal=False),
        )
        == 0
    )
    return start[is_exterior[:-1]], end[is_exterior[1:]]


def _adjacent_span_pairs(
    start: np.ndarray, end: np.ndarray, stride: int, diagonal: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (upper, lower) indices of each pair of adjacent spans in consecutive rows."""
    first = np.searchsorted(end, start + stride - diagonal, "right")
    count = np.searchsorted(start, end + stride + diagonal, "left") - first
    lower = np.arange(count.sum()) + np.repeat(first + count - count.cumsum(), count)
    return np.repeat(np.arange(len(start)), count), lower


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its component, given edges between ``left`` and ``right``."""
    labels = np.arange(num_nodes)
    while (left != right).any():
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        for _ in range(num_nodes.bit_length()):
            labels = labels[labels]
        left, right = labels[left], labels[right]
    return labels
