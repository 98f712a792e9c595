"""Vectorized tokenization and 64-bit word hashing for text batches, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


class Words(NamedTuple):
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:][:lengths[i]]``. Text ``t`` contains the words in ``[bounds[t], bounds[t + 1])``.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def keys(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _tokenize(texts, _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens."""
    return _tokenize(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " "),
        _ALPHANUMERIC,
    )


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's full contents, independent of its position and surrounding bytes."""
    view = sliding_uint64(data)
    hashes = mix64(view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_span_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, n_extra_blocks)
    offsets = 8 * (concat_ranges(n_extra_blocks) + 1)
    blocks = (
        view[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix64(mix64(blocks) + offsets.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64))


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(size)`` for each size."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def _tokenize(texts: pa.Array, is_word_byte: np.ndarray) -> Words:
    data, offsets = raw_bytes(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    edges = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
    starts = edges[::2].copy()
    return Words(
        data,
        starts,
        edges[1::2] - starts,
        np.searchsorted(starts, offsets + np.arange(len(offsets))),
    )
