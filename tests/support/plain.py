"""Naive reference implementations of the image processing steps and detectors, independent of the library."""

from __future__ import annotations

import base64
import json
import math
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from functools import cache

import numpy as np

_NEIGHBOUR_OFFSETS = [
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
]


def decode(data: bytes | None) -> np.ndarray | None:
    """Decode an RGB PNG that uses only the None and Up row filters. Return None for invalid or truncated data."""
    if not data or data[1:4] != b"PNG" or data[-8:-4] != b"IEND":
        return None
    (width, height), offset, compressed = struct.unpack(">II", data[16:24]), 8, b""
    while offset < len(data):
        length, chunk_type = struct.unpack(">I4s", data[offset : offset + 8])
        compressed += (
            data[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    try:
        rows = (
            np.frombuffer(zlib.decompress(compressed), np.uint8)
            .reshape(height, 1 + 3 * width)
            .copy()
        )
    except (zlib.error, ValueError):
        return None
    for y in range(1, height):
        if rows[y, 0] == 2:
            rows[y, 1:] += rows[y - 1, 1:]
    return rows[:, 1:].reshape(height, width, 3)


def frames_by_camera(records: Iterable[dict]) -> dict[str, list[dict]]:
    """Group deduplicated 640x480 frames by camera in offset order, adding ``key`` and ``pixels`` to their fields."""
    frames = defaultdict(list)
    for (offset, partition), record in sorted(
        {(r["msg_offset"], r["msg_partition"]): r for r in records}.items()
    ):
        try:
            fields = json.loads(record["msg_value"])
            pixels = decode(base64.b64decode(fields["frame_data"], validate=True))
        except (TypeError, ValueError, KeyError):
            continue
        if pixels is not None and pixels.shape == (480, 640, 3):
            frames[fields.get("camera_id")].append(
                {**fields, "key": (partition, offset), "pixels": pixels}
            )
    return frames


@cache
def area_weights(old: int, new: int) -> np.ndarray:
    edges = np.arange(new + 1)[:, None] * old / new
    pixel = np.arange(old)
    return (
        (np.minimum(edges[1:], pixel + 1) - np.maximum(edges[:-1], pixel)).clip(0)
        * new
        / old
    )


@cache
def linear_weights(old: int, new: int) -> np.ndarray:
    return _interpolation_weights(old, new, lambda d: max(0, 1 - d))


@cache
def cubic_weights(old: int, new: int) -> np.ndarray:
    def kernel(d: float) -> float:
        return (
            1.25 * d**3 - 2.25 * d**2 + 1
            if d <= 1
            else -0.75 * d**3 + 3.75 * d**2 - 6 * d + 3
        )

    return _interpolation_weights(old, new, kernel)


@cache
def blur_weights(size: int, _: int) -> np.ndarray:
    weights = np.zeros((size, size))
    for target in range(size):
        for offset in range(-10, 11):
            reflected = size - 1 - abs(size - 1 - abs(target + offset))
            weights[target, reflected] += math.exp(-(offset**2) / (2 * 3.5**2))
    return weights / weights.sum(axis=1, keepdims=True)


def resize(
    image: np.ndarray,
    width: int,
    height: int,
    weight_fn: Callable[[int, int], np.ndarray],
) -> np.ndarray:
    if image.ndim == 3:
        return np.dstack(
            [
                resize(image[..., channel], width, height, weight_fn)
                for channel in range(3)
            ]
        )
    return _round_pixels(
        weight_fn(len(image), height)
        @ image.astype(float)
        @ weight_fn(image.shape[1], width).T
    )


def grey(image: np.ndarray) -> np.ndarray:
    return (image.astype(int) @ [299, 587, 114] + 500) // 1000


def preprocess_picture(image: np.ndarray) -> np.ndarray:
    return resize(grey(resize(image, 500, 375, area_weights)), 500, 375, blur_weights)


def equalise(image: np.ndarray) -> np.ndarray:
    height, width = image.shape
    padded = np.pad(image, ((0, -height % 8), (0, -width % 8)), mode="reflect")
    lookup_tables = {}
    for row, strip in enumerate(np.vsplit(padded, 8)):
        for column, tile in enumerate(np.hsplit(strip, 8)):
            counts = np.bincount(tile.ravel(), minlength=256).clip(
                0, max(1, 2 * tile.size // 256)
            )
            lookup_tables[row, column] = (
                255 * np.cumsum(counts + (tile.size - counts.sum()) / 256) / tile.size
            )
    result = np.zeros(image.shape)
    for (y, x), intensity in np.ndenumerate(image):
        v = y / (padded.shape[0] / 8) - 0.5
        u = x / (padded.shape[1] / 8) - 0.5
        for row in (math.floor(v), math.floor(v) + 1):
            for column in (math.floor(u), math.floor(u) + 1):
                mapped = lookup_tables[min(max(row, 0), 7), min(max(column, 0), 7)][
                    intensity
                ]
                result[y, x] += (1 - abs(v - row)) * (1 - abs(u - column)) * mapped
    return _round_pixels(result)


def dilate(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    return np.any(_neighbours(mask, kernel_size, outside=False), axis=0)


def erode(mask: np.ndarray, kernel_size: int) -> np.ndarray:
    return np.all(_neighbours(mask, kernel_size, outside=True), axis=0)


def clean(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    opened = dilate(erode(mask > 200, 3), 3)
    return mask > 200, opened, erode(dilate(opened, 11), 11)


def find_regions(mask: np.ndarray) -> list[tuple]:
    """Trace the external contours and return ``(x, y, w, h, area, cx, cy)`` for each."""
    foreground = {(x, y) for y, x in np.argwhere(mask).tolist()}
    unvisited, contours = set(foreground), []
    while unvisited:
        start = min(unvisited, key=lambda point: point[::-1])
        frontier = {start}
        while frontier:
            unvisited -= frontier
            frontier = {
                (x + dx, y + dy) for x, y in frontier for dx, dy in _NEIGHBOUR_OFFSETS
            } & unvisited
        if not any(_encloses(contour, start) for contour in contours):
            contours.append(_trace_contour(foreground, start))
    return sorted(
        map(_measure_contour, contours),
        key=lambda region: (region[1], region[0], region[2], region[3]),
    )


def background_masks(frames: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each frame's foreground mask. Pixels with the same colour history share one ``PixelMixture``."""
    models, model_ids = [PixelMixture()], 0
    for frame in frames:
        histories, model_ids = np.unique(
            model_ids * 2**24 + frame.astype(int) @ [2**16, 2**8, 1],
            return_inverse=True,
        )
        models = [models[history >> 24].copy() for history in histories.tolist()]
        colours = [
            (history >> 16 & 255, history >> 8 & 255, history & 255)
            for history in histories.tolist()
        ]
        yield np.array(
            [model.see(colour) for model, colour in zip(models, colours)], np.uint8
        )[model_ids]


class PixelMixture:
    """Gaussian mixture model for one pixel, with ``(weight, variance, mean)`` components by descending weight."""

    def __init__(self, components: Iterable[tuple] = (), updates: int = 0):
        self.components = list(components)
        self.updates = updates

    def copy(self) -> PixelMixture:
        return PixelMixture(self.components, self.updates)

    def see(self, colour: tuple) -> int:
        mask_value = self._classify(colour)
        self._update(colour)
        self._update(colour)
        return mask_value

    def _classify(self, colour: tuple) -> int:
        mask_value, total = 255, 0
        for weight, variance, mean in self.components:
            if math.dist(colour, mean) ** 2 < 16 * variance:
                return 0
            scale = sum(c * m for c, m in zip(colour, mean)) / (
                sum(m * m for m in mean) or 1
            )
            if (
                0.5 <= scale <= 1
                and math.dist(colour, [scale * m for m in mean]) ** 2
                < 16 * variance * scale**2
            ):
                mask_value = 127
            if (total := total + weight) >= 0.9:
                break
        return mask_value

    def _update(self, colour: tuple) -> None:
        self.updates += 1
        rate, updated, matched = 1 / min(2 * self.updates, 500), [], False
        for weight, variance, mean in self.components:
            weight, squared_distance = (
                weight * (1 - rate) - rate * 0.05,
                math.dist(colour, mean) ** 2,
            )
            if not matched and squared_distance < 9 * variance:
                matched, weight = True, weight + rate
                mean = [m + rate / weight * (c - m) for c, m in zip(colour, mean)]
                variance = min(
                    75, max(4, variance + rate / weight * (squared_distance - variance))
                )
            if weight > 0:
                updated.append((weight, variance, mean))
        updated = updated if matched else [*updated[:4], (rate, 15, colour)]
        total = sum(weight for weight, *_ in updated)
        self.components = sorted(
            ((weight / total, *rest) for weight, *rest in updated),
            key=lambda comp: -comp[0],
        )


def assign_tracks(points: Iterable[tuple]) -> list[tuple[int, list[int]]]:
    """Return the track ID and the track's previous ``cy`` values for each ``(seq, x, y, w, h, cx, cy)``, in order."""
    tracks, assignments = [], []
    for seq, x, y, w, h, cx, cy in points:
        tails = enumerate(track[-1] for track in tracks)
        matches = [
            index
            for index, (last_seq, tx, ty) in tails
            if seq - last_seq <= 5 and abs(x - tx) <= w and abs(y - ty) <= h
        ]
        if not matches:
            tracks.append([])
        index = min(matches, default=len(tracks) - 1)
        assignments.append(
            (index + 1, [previous_cy for *_, previous_cy in tracks[index]])
        )
        tracks[index].append((seq, cx, cy))
    return assignments


def red_light_vehicles(
    frames: list[dict], camera: dict
) -> Iterator[tuple[dict, list[tuple]]]:
    """Yield each frame after the first with its vehicle regions."""
    baseline = preprocess_picture(frames[0]["pixels"])
    for frame in frames[1:]:
        preprocessed = preprocess_picture(frame["pixels"])
        diff_mask = abs(preprocessed - baseline) > (camera.get("diff_threshold") or 30)
        vehicles = [
            region
            for region in find_regions(dilate(dilate(diff_mask, 3), 3))
            if region[4] >= 500
        ]
        occupied = any(
            100 < x + w / 2 < 450 and 45 < y + h / 2 < 250
            for x, y, w, h, *_ in vehicles
        )
        if camera.get("dynamic_baseline") or not occupied:
            baseline = preprocessed
        yield frame, vehicles


def detect_hits(frames: list[dict], camera: dict) -> list[tuple[dict, int, tuple]]:
    """Run the camera's detector and return each detection's frame, index within the frame and bounding box."""
    detector = {"red_light": _red_light_boxes, "direction": _wrong_way_boxes}.get(
        camera.get("detector")
    )
    detections = detector(frames, camera) if detector and frames else []
    return [
        (frame, index, box)
        for frame, boxes in detections
        for index, box in enumerate(sorted(boxes))
    ]


def _red_light_boxes(
    frames: list[dict], camera: dict
) -> Iterator[tuple[dict, list[tuple]]]:
    for frame, vehicles in red_light_vehicles(frames, camera):
        if frame.get("light") == "Red":
            yield frame, [
                (x, y, w, h)
                for x, y, w, h, *_ in vehicles
                if 100 < x + w / 2 < 450
                if 145 < y + h / 2 < 150
            ]


def _wrong_way_boxes(frames: list[dict], _: dict) -> Iterator[tuple[dict, list[tuple]]]:
    points = [
        (seq, x, y, w, h, cx, cy)
        for seq, mask in enumerate(
            background_masks(frame["pixels"] for frame in frames)
        )
        for x, y, w, h, area, cx, cy in (
            [] if mask.all() else find_regions(clean(mask)[2])
        )
        if 1536 < area < 20000
    ]
    crossings = [
        point
        for point, (_, ys) in zip(points, assign_tracks(points))
        if len(ys) > 1 and ys[-1] > 288 >= ys[-2]
    ]
    for seq, frame in enumerate(frames):
        yield frame, [point[1:5] for point in crossings if point[0] == seq]


def _round_pixels(values: np.ndarray) -> np.ndarray:
    return np.floor(values + 0.5 + 1e-9).clip(0, 255).astype(int)


def _interpolation_weights(
    old: int, new: int, kernel: Callable[[float], float]
) -> np.ndarray:
    weights = np.zeros((new, old))
    for target in range(new):
        centre = (target + 0.5) * old / new - 0.5
        for source in range(math.floor(centre) - 1, math.floor(centre) + 3):
            weights[target, min(max(source, 0), old - 1)] += kernel(
                abs(source - centre)
            )
    return weights


def _neighbours(mask: np.ndarray, kernel_size: int, outside: bool) -> list[np.ndarray]:
    padded, (height, width) = (
        np.pad(mask, kernel_size // 2, constant_values=outside),
        mask.shape,
    )
    return [
        padded[dy : dy + height, dx : dx + width]
        for dy in range(kernel_size)
        for dx in range(kernel_size)
    ]


def _trace_contour(foreground: set[tuple], start: tuple) -> list[tuple[tuple, tuple]]:
    """Return the contour edges, in clockwise order, of the region whose top-left pixel is ``start``."""
    edges, (x, y), direction = [], start, 0
    while True:
        search_order = [(direction + turn) % 8 for turn in range(-2, 6)]
        candidates = [
            d
            for d in search_order
            if (x + _NEIGHBOUR_OFFSETS[d][0], y + _NEIGHBOUR_OFFSETS[d][1])
            in foreground
        ]
        if not candidates:
            return [(start, start)]
        direction = candidates[0]
        edge = (x, y), (
            x + _NEIGHBOUR_OFFSETS[direction][0],
            y + _NEIGHBOUR_OFFSETS[direction][1],
        )
        if edges and edge == edges[0]:
            return edges
        edges.append(edge)
        x, y = edge[1]


def _encloses(outline: list[tuple], point: tuple) -> bool:
    x, y = point
    return (
        sum(
            (y0 > y) != (y1 > y) and (x0 if y0 == y else x1) > x
            for (x0, y0), (x1, y1) in outline
        )
        % 2
        == 1
    )


def _measure_contour(outline: list[tuple]) -> tuple:
    xs, ys = zip(*(point for point, _ in outline))
    terms = [(x0 * y1 - x1 * y0, x0 + x1, y0 + y1) for (x0, y0), (x1, y1) in outline]
    twice_area = sum(cross for cross, _, _ in terms)
    centroid = (min(xs) + max(xs)) // 2, (min(ys) + max(ys)) // 2
    if twice_area:
        centroid = [
            math.floor(
                Fraction(sum(term[0] * term[axis] for term in terms), 3 * twice_area)
            )
            for axis in (1, 2)
        ]
    return (
        min(xs),
        min(ys),
        max(xs) - min(xs) + 1,
        max(ys) - min(ys) + 1,
        abs(twice_area) / 2,
        *centroid,
    )
