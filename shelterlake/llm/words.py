"""Vectorized tokenization and n-gram feature hashing for batches of texts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelterlake.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_run_starts,
    deduplicate_sorted,
    get_utf8_buffers,
)

_SPACE, _SYMBOL, _LETTER = 0, 1, 2
_BYTE_CLASS_LOOKUP = bytes(
    (
        _SPACE
        if code <= 0x20
        else _LETTER if code >= 0x80 or chr(code).isalnum() else _SYMBOL
    )
    for code in range(256)
)


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, stored as byte spans ``data[starts:ends]``.

    ``texts`` is the number of texts, and ``owners`` maps each token to the index of its text.
    """

    texts: int
    owners: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each token."""
        return _hash_spans(
            self.data, self.starts, np.minimum(self.ends - self.starts, size)
        )

    def passages(self, size: int) -> tuple["Tokens", np.ndarray]:
        """Split texts over ``size`` tokens evenly; return the passages and their text indices."""
        lengths = np.bincount(self.owners, minlength=self.texts)
        counts = np.where(lengths > size, -(-lengths // size), 0)
        token_idx = np.flatnonzero(counts[self.owners])
        text_idx = self.owners[token_idx]
        offsets = counts_to_offsets(counts)
        passage_idx = (
            offsets[text_idx]
            + (token_idx - counts_to_offsets(lengths)[text_idx])
            * counts[text_idx]
            // lengths[text_idx]
        )
        spans = self.data, self.starts[token_idx], self.ends[token_idx]
        return Tokens(
            offsets[-1], passage_idx, self.hashes[token_idx], *spans
        ), counts_to_parent_indices(counts)


@dataclass(frozen=True)
class IndicatorMatrix:
    """Binary CSR matrix. Row ``i`` has distinct indices ``features[offsets[i]:offsets[i + 1]]``."""

    features: np.ndarray
    offsets: np.ndarray

    def rows(self) -> list[np.ndarray]:
        return np.split(self.features, self.offsets[1:-1])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        counts = np.diff(self.offsets)
        return np.bincount(
            counts_to_parent_indices(counts), weights[self.features], len(counts)
        )


def words(texts: pa.Array) -> Tokens:
    """Tokenize texts into lowercase alphanumeric words."""
    return _tokenize(pc.utf8_lower(texts), least_kind=_LETTER)


def tokenize_words_and_symbols(texts: pa.Array) -> Tokens:
    """Tokenize texts into alphanumeric words and runs of punctuation, preserving case."""
    return _tokenize(texts, least_kind=_SYMBOL)


def build_ngram_indicators(
    tokens: Tokens,
    ngram_specs: Iterable[tuple[np.ndarray, Sequence[int]]],
    bits: int,
    repeat_thresholds: Sequence[int] = (),
) -> IndicatorMatrix:
    """Hash each text's n-grams into ``2**bits`` binary features.

    Each spec holds one value per token and the relative positions to combine: ``(0, 1)`` gives
    bigrams and ``(0, 2)`` skip-grams. N-grams never cross text boundaries. An n-gram sets an
    extra indicator for each of the ``repeat_thresholds`` that its count in the text reaches.
    """
    entries_by_spec = []
    row_bits = tokens.owners << bits
    for spec_idx, (values, positions) in enumerate(ngram_specs):
        num_ngrams = max(len(values) - positions[-1], 0)
        hashes = np.uint64(spec_idx + 1)
        for position in positions:
            hashes = mix64(values[position : position + num_ngrams] + hashes)
        features = (hashes >> np.uint64(64 - bits)).view(np.int64) | row_bits[
            :num_ngrams
        ]
        entries_by_spec.append(
            features[row_bits[:num_ngrams] == row_bits[positions[-1] :]]
        )
    entries = np.sort(np.concatenate(entries_by_spec))
    starts = find_run_starts(entries)
    entries, counts = entries[starts], np.diff(starts, append=len(entries))
    entries = deduplicate_sorted(
        np.concatenate(
            [entries, *(entries[counts >= n] ^ n for n in repeat_thresholds)]
        )
    )
    offsets = np.searchsorted(entries, np.arange(tokens.texts + 1) << bits)
    return IndicatorMatrix((entries & ((1 << bits) - 1)).astype(np.int32), offsets)


def _tokenize(texts: pa.Array, least_kind: int) -> Tokens:
    data, offsets = get_utf8_buffers(texts)
    byte_classes = _classify_bytes(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] >= least_kind)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    text_idx = counts_to_parent_indices(np.diff(np.searchsorted(starts, offsets)))
    hashes = _hash_spans(data, starts, ends - starts)
    return Tokens(len(texts), text_idx, hashes, data, starts, ends)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each UTF-8 byte as a space, symbol or letter.

    Outside ASCII, U+0080-00BF, U+2000-203F and U+3000-303F are symbols and the rest are letters.
    """
    byte_classes = np.frombuffer(
        bytearray(data).translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    latin_idx = np.flatnonzero(data[:-1] == 0xC2)
    punct_idx = np.flatnonzero((data[:-2] | 1) == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    byte_classes[
        np.concatenate(
            (latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2)
        )
    ] = _SYMBOL
    return byte_classes


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span, in 8-byte blocks."""
    windows = sliding_uint64(data)

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return windows[positions] << (64 - 8 * np.minimum(remaining_bytes, 8)).view(
            np.uint64
        )

    hashes = mix64(mix64(read_blocks(starts, lengths)))
    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_tail_blocks)
    offsets = 8 * concat_ranges(1, num_tail_blocks)
    tail_hashes = mix64(
        read_blocks(starts[span_idx] + offsets, lengths[span_idx] - offsets)
    )
    tail_hashes = mix64(tail_hashes + offsets.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(num_tail_blocks)[:-1]
    )
    return hashes
