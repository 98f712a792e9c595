"""Builders for road scene images and frame messages. All data, including malformed samples, is synthetic."""

from __future__ import annotations

import base64
import json
import struct
import zlib
from collections.abc import Iterable, Sequence
from random import Random

import numpy as np

from tests.support.tables import at

ROAD = (70, 72, 76)
SHADE = (49, 50, 53)
PAINT = (230, 225, 90)

# Offset ranges that split the topic while a baseline frame is frozen, and between the track points of a line crossing.
BAND_BOUNDS = [(0, 110), (110, 335), (335, 500)]


def render_scene(
    *car_boxes: Sequence[int], size: tuple[int, int] = (640, 480)
) -> np.ndarray:
    """Render a road with a car in each ``(x, y, w, h)`` box and a shadow to the right of each car."""
    image = np.full((size[1], size[0], 3), ROAD, np.uint8)
    for x, y, w, h in car_boxes:
        image[y : y + h, x + w : x + w + 8] = SHADE
        image[y : y + h, x : x + w] = PAINT
    return image


def render_moving_car(x: int, y_positions: Iterable[int]) -> list[np.ndarray]:
    """Render one frame per y position, with the car vertically centred on it."""
    return [render_scene((x, cy - 35, 60, 70)) for cy in y_positions]


def noise(width: int, height: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, 3), dtype=np.uint8
    )


def encode_png(image: np.ndarray, filters: Sequence[int] = (0,)) -> bytes:
    """Encode an image as PNG, cycling through the given filter types row by row."""
    height, width, _ = image.shape
    row_filters = np.resize(filters, height)[:, None]
    rows = image.reshape(height, -1)
    if row_filters.any():
        padded = np.pad(rows.astype(int), ((1, 0), (3, 0)))
        neighbours = np.stack([padded[1:, :-3], padded[:-1, 3:], padded[:-1, :-3]])
        left, up, upper_left = neighbours
        paeth = np.choose(
            abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
        )
        rows = rows - np.choose(row_filters, [0, left, up, (left + up) // 2, paeth])
    return wrap_in_png(
        zlib.compress(
            np.hstack([row_filters.astype(np.uint8), rows.astype(np.uint8)]), 1
        ),
        width,
        height,
    )


def wrap_in_png(content: bytes, width: int, height: int, colour_type: int = 2) -> bytes:
    header = struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", content[:9]),
        (b"IDAT", content[9:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I4s", len(body), chunk_type)
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def invalid_pictures() -> list[bytes]:
    """Return a truncated PNG, a PNG with incomplete pixel data, a PNG of the wrong size and non-image bytes."""
    incomplete_png = wrap_in_png(zlib.compress(bytes(1000)), 640, 480)
    return [
        encode_png(render_scene())[:-20],
        incomplete_png,
        encode_png(render_scene(size=(320, 240))),
        b"not a picture",
    ]


def as_text(content: bytes) -> str:
    return base64.b64encode(content).decode()


def make_record(offset: int, value: bytes | dict | None, partition: int = 0) -> dict:
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return {
        "msg_value": payload,
        "msg_partition": partition,
        "msg_offset": offset,
        "arrived_at": at(offset),
    }


def message(
    camera_id: str,
    offset: int,
    image: np.ndarray | bytes,
    partition: int = 0,
    **overrides: object,
) -> dict:
    frame_data = as_text(image if isinstance(image, bytes) else encode_png(image))
    fields = {
        "camera_id": camera_id,
        "timestamp": at(offset).timestamp(),
        "frame_data": frame_data,
        "light": "Red",
    }
    return make_record(offset, {**fields, **overrides}, partition)


def make_camera_frames() -> dict[str, list[np.ndarray]]:
    """Build frames per camera, covering stop line crossings, a wrong-way car and a car driving the right way."""
    empty_road = [render_scene()]
    side_by_side = [
        render_scene((180, y, 60, 70), (400, y + 1, 60, 70))
        for y in (100, 151, 153, 155, 200)
    ]
    return {
        "still": empty_road * 2
        + side_by_side
        + empty_road
        + render_moving_car(300, [120, 187, 188, 190, 260]),
        "lively": empty_road + render_moving_car(250, [188, 200, 215, 231, 250]),
        "oneway": empty_road * 30 + render_moving_car(200, range(200, 400, 24)),
        "ramp": empty_road * 30 + render_moving_car(300, range(330, 130, -24)),
    }


def make_topic_records() -> list[dict]:
    """Build topic records in offset order, interleaving the camera frames with invalid and duplicate records."""
    records = []
    for partition, (camera_id, frames) in enumerate(make_camera_frames().items()):
        step = 400 // len(frames)
        records += [
            message(camera_id, step * index, frame, partition)
            for index, frame in enumerate(frames)
        ]
        pre_hit_offset = step * (len(frames) - 5) + 1
        records += [
            message(camera_id, pre_hit_offset + n, image, partition)
            for n, image in enumerate(invalid_pictures() * 2)
        ]
    stop_line_frame = render_moving_car(300, [188])[0]
    records += [
        message("still", 401, stop_line_frame, light="red"),
        message("still", 402, stop_line_frame, light=None),
        message("still", 403, stop_line_frame, timestamp="noon"),
        message("idle", 404, stop_line_frame),
        message("stranger", 405, stop_line_frame),
        make_record(406, b'{"camera_id": "still", "frame_d'),
        make_record(407, None),
    ]
    return sorted(
        records + records[::9],
        key=lambda record: (record["msg_offset"], record["msg_partition"]),
    )


def render_rear_view(plate: str, zoom: int = 1) -> np.ndarray:
    """Render the rear of a car with its plate, using a synthetic font of random 5 x 7 glyphs."""
    image = np.full((23, 6 * len(plate) + 15, 3), ROAD, np.uint8)
    image[6:17, 6:-6] = 240
    for index, character in enumerate(plate):
        image[8:15, 8 + 6 * index : 13 + 6 * index][
            noise(5, 7, seed=ord(character))[..., 0] < 120
        ] = 25
    return image.repeat(zoom, axis=0).repeat(zoom, axis=1)


def make_snapshot_documents() -> list[dict]:
    """Build documents keyed by the plate in their snapshot. Some have a wrong or null label, or no usable image."""
    rng, docs = Random(4), []
    for index in range(120):
        plate = "".join(rng.choices("ABCDEF0123", k=rng.randint(5, 10)))
        label = {0: plate[::-1], 1: None, 2: plate.lower()}.get(index % 8, plate)
        snapshot = encode_png(
            render_rear_view(plate, zoom=8 if index == 3 else 1) // (1 + index % 3)
        )
        docs.append(
            {
                "violation_id": plate,
                "license_plate": label,
                "car_snapshot_base64": as_text(snapshot),
            }
        )
    invalid_snapshots = [
        None,
        "",
        "@@@@",
        as_text(encode_png(render_rear_view("ABC"))[:-30]),
        as_text(encode_png(render_scene(size=(1, 1)))),
    ]
    return docs + [
        {
            "violation_id": f"no plate {index}",
            "license_plate": "ABC2",
            "car_snapshot_base64": snapshot,
        }
        for index, snapshot in enumerate(invalid_snapshots)
    ]
