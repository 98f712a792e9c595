"""Serialize numeric arrays to compact binary values, so a shuffle moves one row instead of thousands."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_HEADER_BYTES = 4


def pack(values: np.ndarray) -> bytes:
    """Compress an array, first splitting it into byte planes so that small numbers compress well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return values.nbytes.to_bytes(_HEADER_BYTES) + pa.compress(
        planes.tobytes(), _CODEC, asbytes=True
    )


def unpack(blobs: Iterable[pa.BinaryScalar], dtype: type) -> np.ndarray:
    """Decode and concatenate zero or more packed arrays."""
    return np.concatenate(
        [np.empty(0, dtype), *(_decode_pack(blob, dtype) for blob in blobs)]
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and pack unsigned 64-bit keys. Sorted keys produce small deltas."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(blobs: Iterable[pa.BinaryScalar]) -> np.ndarray:
    """Decode and concatenate zero or more delta-encoded key arrays."""
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *(np.cumsum(_decode_pack(blob, np.uint64)) for blob in blobs),
        ]
    )


def _decode_pack(blob: pa.BinaryScalar, dtype: type) -> np.ndarray:
    buffer = blob.as_buffer()
    planes = pa.decompress(
        buffer[_HEADER_BYTES:],
        int.from_bytes(buffer[:_HEADER_BYTES].to_pybytes()),
        _CODEC,
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.ravel()
        .view(dtype)
    )
