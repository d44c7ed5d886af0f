"""NumPy and Arrow helpers for the work that tasks do on a batch of rows."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in portions of this size, which keeps temporary arrays in the CPU's cache.
CHUNK_BYTES = 1 << 19
# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of the given lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start``, all in one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row and every row that differs from the one before it in any column."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_starts(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one. The upper bits are mixed best."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position of a byte array, the next eight bytes as a number, padded with zeros."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunk_slices(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Cover all rows with slices that, leaving their last row aside, cost less than ``limit``."""
    starts = find_run_starts(counts_to_offsets(costs)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    )


def iter_text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of about ``limit`` bytes of whole texts."""
    return iter_chunk_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by numeric ``keys`` to about ``rows`` each, splitting no group."""
    held = []
    for batch in batches:
        for start in range(0, len(batch), rows):
            joined = pa.concat_batches([*held, batch.slice(start, rows)])
            last_group = find_run_starts(*(joined[key].to_numpy() for key in keys))[-1]
            if last_group:
                yield joined.slice(0, last_group)
            held = [joined.slice(last_group)]
    yield from held
