"""Image encoding and decoding. Images are ``uint8`` arrays: (height, width, 3) RGB or (height, width) greyscale."""

from __future__ import annotations

import hashlib
import math
import struct
import zlib
from collections.abc import Callable
from contextlib import suppress

import numpy as np
import pyarrow as pa

# Hooks for custom image formats such as JPEG. A decoder returns None or raises if it cannot decode the input.
Decoder = Callable[[bytes], np.ndarray | None]
Encoder = Callable[[np.ndarray], bytes]

# Large enough for an 8K video frame. PNGs that declare more pixels are rejected before decompression.
MAX_PIXELS = 1 << 25

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_RGB8 = bytes([8, 2, 0, 0, 0])
_SUB, _UP, _AVERAGE, _PAETH = range(1, 5)

_PACKED_HEADER = struct.Struct(">cB3I")
_ZSTD = pa.Codec("zstd")


def decode(data: bytes | None, decoder: Decoder | None = None) -> np.ndarray | None:
    """Decode an RGB image with ``decoder``, falling back to 8-bit RGB PNG. Return None if neither succeeds."""
    if decoder and data and math.prod(png_header_size(data) or ()) <= MAX_PIXELS:
        with suppress(Exception):
            picture = np.ascontiguousarray(decoder(data))
            if picture.size and picture.shape[2:] == (3,) and picture.dtype == np.uint8:
                return picture
    if (scanlines := _read_png_scanlines(data)) is None:
        return None
    return (
        _unfilter_by_rows(scanlines)
        if scanlines[:, 0].max() < _AVERAGE
        else _unfilter_by_diagonals(scanlines)
    )


def validated_png_size(data: bytes | None) -> tuple[int, int] | None:
    """Return a PNG's (width, height) without reconstructing its pixels, or None if it fails validation."""
    return None if _read_png_scanlines(data) is None else png_header_size(data)


def png_header_size(data: bytes | None) -> tuple[int, int] | None:
    """Return the (width, height) declared in the PNG header, or None if there is no PNG header."""
    has_header = (
        data
        and data.startswith(_PNG_SIGNATURE)
        and data[12:16] == b"IHDR"
        and len(data) >= 24
    )
    return struct.unpack_from(">II", data, 16) if has_header else None


def image_size(picture: np.ndarray) -> tuple[int, int]:
    """Return an image's (width, height)."""
    return picture.shape[1], picture.shape[0]


def encode(picture: np.ndarray) -> bytes:
    """Encode an RGB or greyscale image as an 8-bit RGB PNG."""
    height, width = picture.shape[:2]
    rgb_rows = (picture.repeat(3, axis=1) if picture.ndim == 2 else picture).reshape(
        height, -1
    )
    scanlines = np.full((height, 1 + 3 * width), _UP, np.uint8)
    scanlines[0, 1:] = rgb_rows[0]
    np.subtract(rgb_rows[1:], rgb_rows[:-1], out=scanlines[1:, 1:])
    chunks = (
        b"IHDR" + struct.pack(">II", width, height) + _RGB8,
        b"IDAT" + zlib.compress(scanlines, 1),
        b"IEND",
    )
    return _PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def pack(array: np.ndarray) -> bytes:
    """Serialize a 2D or 3D array with zstd compression for a table or state store. Much faster than PNG."""
    header = _PACKED_HEADER.pack(
        array.dtype.char.encode(), array.ndim, *np.atleast_3d(array).shape
    )
    return header + _ZSTD.compress(
        np.ascontiguousarray(array).data.cast("B"), asbytes=True
    )


def unpack(data: bytes) -> np.ndarray:
    """Deserialize an array written by ``pack``."""
    dtype, ndim, *shape = _PACKED_HEADER.unpack_from(data)
    raw = _ZSTD.decompress(
        data[_PACKED_HEADER.size :], math.prod(shape) * np.dtype(dtype).itemsize
    )
    return np.frombuffer(raw, dtype).reshape(shape[:ndim])


def digest(array: np.ndarray) -> str:
    """Return the SHA-256 hex digest of an array's bytes in row-major order."""
    return hashlib.sha256(np.ascontiguousarray(array)).hexdigest()


def _read_png_scanlines(data: bytes | None) -> np.ndarray | None:
    """Return a PNG's filtered scanlines, each prefixed with its filter type, or None if truncated or corrupt."""
    width, height = png_header_size(data) or (0, 0)
    if not 0 < width * height <= MAX_PIXELS or data[24:29] != _RGB8:
        return None
    offset = len(_PNG_SIGNATURE)
    idat_chunks = []
    chunk_type = b""
    while chunk_type != b"IEND":
        crc_offset = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        if data[crc_offset : crc_offset + 4] != struct.pack(
            ">I", zlib.crc32(data[offset + 4 : crc_offset])
        ):
            return None
        chunk_type = data[offset + 4 : offset + 8]
        if chunk_type == b"IDAT":
            idat_chunks.append(data[offset + 8 : crc_offset])
        offset = crc_offset + 4
    expected_size = height * (1 + 3 * width)
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(b"".join(idat_chunks), expected_size + 1)
    except zlib.error:
        return None
    if not (decompressor.eof and len(raw) == expected_size):
        return None
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, -1)
    return scanlines if scanlines[:, 0].max() <= _PAETH else None


def _unfilter_by_rows(scanlines: np.ndarray) -> np.ndarray:
    """Reverse the PNG Sub and Up filters row by row."""
    differs_from_above = (scanlines[:, 0] != _UP) | (scanlines[:, 1:].max(axis=1) > 0)
    differs_from_above[0] = True
    changed_rows = scanlines[differs_from_above]
    pixels = changed_rows[:, 1:]
    prev_row = np.zeros_like(scanlines[0, 1:])
    for filter_type, row in zip(changed_rows[:, 0].tolist(), pixels):
        if filter_type == _UP:
            row += prev_row
        elif filter_type == _SUB:
            row[:] = row.reshape(-1, 3).cumsum(axis=0, dtype=np.uint8).ravel()
        prev_row = row
    return pixels[differs_from_above.cumsum() - 1].reshape(len(scanlines), -1, 3)


def _unfilter_by_diagonals(scanlines: np.ndarray) -> np.ndarray:
    """Reverse any PNG filter. Pixels depend only on left and upper neighbours, so each anti-diagonal is vectorized."""
    height = len(scanlines)
    width = scanlines.shape[1] // 3
    pixels = np.pad(
        scanlines[:, 1:].reshape(height, width, 3), ((1, 0), (1, 0), (0, 0))
    ).astype(np.int16)
    for diagonal in range(2, height + width + 1):
        y = np.arange(max(1, diagonal - width), min(height, diagonal - 1) + 1)
        x = diagonal - y
        left = pixels[y, x - 1]
        up = pixels[y - 1, x]
        up_left = pixels[y - 1, x - 1]
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        pixels[y, x] = (
            pixels[y, x]
            + np.choose(scanlines[y - 1, :1], [0, left, up, (left + up) // 2, paeth])
        ) & 255
    return pixels[1:, 1:].astype(np.uint8)
