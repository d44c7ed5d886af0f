"""Segment texts by minimizer (anchor), so that identical windows always have the same anchor."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelterlake.llm.arrays import sliding_uint64, mix64, find_run_starts

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def get_anchor_size(length: int) -> int:
    """Return the anchor size for windows of ``length`` bytes.

    This is the largest power of two up to a third of ``length``, with a minimum of 8.
    """
    return max(8, 1 << (length // 3).bit_length() - 1)


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[dict]:
    """Yield columnar batches of segments covering every ``length``-byte window within each text.

    A window's anchor is its substring with the minimum hash, so it depends only on the window's
    bytes. A segment is a run of ``windows`` consecutive windows that share an anchor. It starts at
    byte ``first`` of text ``owner``, and its anchor starts ``lead`` bytes into it. In periodic
    text, ``copies`` consecutive identical segments are run-length encoded as one row.
    """
    anchor_size = get_anchor_size(length)
    for block_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        block = data[block_start : block_start + _WINDOWS_PER_BATCH + length - 1]
        hashes = _hash_ngrams(block, anchor_size)
        anchor_positions = _sliding_argmin(hashes, length - anchor_size + 1)

        local_offsets = (
            offsets[
                slice(
                    *np.searchsorted(offsets, (block_start, block_start + len(block)))
                )
            ]
            - block_start
        )
        boundaries = np.concatenate((local_offsets, local_offsets - length + 1))
        starts = np.union1d(
            find_run_starts(anchor_positions),
            boundaries[(boundaries > 0) & (boundaries < len(anchor_positions))],
        )
        window_counts = np.diff(starts, append=len(anchor_positions))
        text_indices = np.searchsorted(offsets, block_start + starts, "right") - 1
        in_bounds = block_start + starts + length <= offsets[text_indices + 1]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        text_indices = text_indices[in_bounds]

        run_starts = _find_changed_segments(
            block, length, starts, window_counts, hashes[anchor_positions[starts]]
        )
        run_anchor_positions = anchor_positions[starts[run_starts]]
        yield {
            "owner": text_indices[run_starts],
            "anchor": hashes[run_anchor_positions].view(np.int64),
            "first": (
                block_start + starts[run_starts] - offsets[text_indices[run_starts]]
            ).astype(np.int32),
            "windows": window_counts[run_starts].astype(np.int32),
            "lead": (run_anchor_positions - starts[run_starts]).astype(np.int32),
            "copies": np.diff(run_starts, append=len(starts)).astype(np.int32),
        }


def _hash_ngrams(block: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes by repeatedly doubling the hashed width."""
    hashes = mix64(sliding_uint64(block)[:-7] + np.uint64(1))
    hashed_bytes = 8
    while hashed_bytes < size:
        hashes = mix64(hashes[:-hashed_bytes]) + hashes[hashed_bytes:]
        hashed_bytes *= 2
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing upper bits only."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _find_changed_segments(
    block: np.ndarray,
    length: int,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchor_hashes: np.ndarray,
) -> np.ndarray:
    """Return the indices of segments that do not exactly repeat the immediately preceding one."""
    is_adjacent_same_size = (np.diff(starts) == window_counts[1:]) & (
        np.diff(window_counts) == 0
    )
    duplicates = 1 + np.flatnonzero(
        is_adjacent_same_size & (np.diff(anchor_hashes) == 0)
    )
    windows = sliding_window_view(block, length)
    for positions in (starts, starts + window_counts - 1):
        duplicates = duplicates[
            (windows[positions[duplicates]] == windows[positions[duplicates - 1]]).all(
                axis=1
            )
        ]
    return np.delete(np.arange(len(starts)), duplicates)
