"""Select the sparse set of suffixes that must be ranked to find all repeated windows in a text.

A window's *anchor* is the minimizer (Roberts et al. 2004) of its first quarter, so identical windows have their
anchors at the same offset. An anchor's *phrase* extends to the minimizer of the quarter window after it. Suffixes
are ranked phrase by phrase, using as many phrases as every window with that anchor is guaranteed to determine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stopline.llm.words import GOLDEN_RATIO_64, sliding_uint64, run_starts

_BLOCK_BYTES = 1 << 15


class Anchors(NamedTuple):
    """Each anchor's text index and its phrase's byte range [``starts``, ``ends``) in the concatenated texts.

    An anchor is shared by ``windows`` consecutive windows, the first of which starts ``leads`` bytes before it.
    Each of these windows determines the anchor's first ``2 ** doublings`` phrases.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doublings: np.ndarray
    leads: np.ndarray
    windows: np.ndarray


def anchor_range(window_size: int) -> int:
    """Return the number of candidate anchor positions at the start of a window."""
    return window_size // 4


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors for windows of ``window_size`` bytes in concatenated texts delimited by ``offsets``."""
    num_candidates = anchor_range(window_size)
    gram_size = min(num_candidates, 8)
    minimizers = _minimizers(data, num_candidates, gram_size)
    run_offsets = run_starts(minimizers)
    starts = minimizers[run_offsets].astype(np.int64)
    text_ids = np.searchsorted(offsets[1:-1], starts, "right")
    ends = minimizers[np.minimum(starts + 1, len(data) - 1)].astype(np.int64)

    # A phrase is determined if the bytes its end position depends on lie inside all of the anchor's windows.
    max_start = (
        np.minimum(starts + window_size - num_candidates + 1, offsets[text_ids + 1])
        - num_candidates
        - gram_size
    )
    doublings, last_phrase, jump = (
        np.full(len(starts), -1),
        np.arange(len(starts)),
        np.searchsorted(starts, ends),
    )
    while np.any(is_determined := starts[last_phrase] <= max_start):
        doublings, last_phrase, jump = (
            doublings + is_determined,
            last_phrase[jump],
            jump[jump],
        )

    first_window = np.maximum(run_offsets, offsets[text_ids])
    run_ends = np.append(run_offsets[1:], len(data))
    num_windows = np.maximum(
        np.minimum(run_ends, offsets[text_ids + 1] - window_size + 1) - first_window, 0
    )
    is_valid = (doublings >= 0) & (run_ends > first_window)
    return Anchors(
        *(
            column[is_valid]
            for column in (
                text_ids,
                starts,
                ends,
                doublings,
                starts - first_window,
                num_windows,
            )
        )
    )


def _minimizers(data: np.ndarray, num_candidates: int, gram_size: int) -> np.ndarray:
    """Return the position of the leftmost lowest-hash byte n-gram in each window of ``num_candidates`` positions."""
    grams = sliding_uint64(np.pad(data, (0, num_candidates)))
    positions = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _BLOCK_BYTES):
        end = min(start + _BLOCK_BYTES, len(data))
        min_hashes = (
            grams[start : end + num_candidates - 1]
            & np.uint64((1 << 8 * gram_size) - 1)
        ) * GOLDEN_RATIO_64
        min_hashes.view(np.uint32)[::2] = np.arange(
            start, end + num_candidates - 1, dtype=np.uint32
        )
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        positions[start:end] = min_hashes.view(np.uint32)[::2]
    return positions
