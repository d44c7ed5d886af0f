"""A BM25 inverted index that finds all entries above a score threshold using block-max WAND.

Benchmark text is indexed and passages are the queries. An entry's weights are normalized by its
self-score, so a score is the fraction of the entry contained in the passage, with rare terms
weighted most. Blocks are ranges of entry ids (Dimopoulos, Nepomnyachiy and Suel, 2013), so the
block-max tests vectorize over a batch of passages. WAND cursors visit only the unpruned blocks.

The most common terms occur in nearly every block, so their posting lists would make each passage
scan the whole index. They are stored in a forward index instead. WAND assumes that a passage
contains them all, and looks them up only for the resulting candidate entries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelterlake.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    iter_chunk_slices,
    concat_ranges,
    find_run_starts,
)

K1, B = 1.2, 0.75
ENTRIES_PER_BLOCK = 8

_BOUNDS_AT_ONCE = 1 << 17
# Floating-point tolerance: upper bounds and scores sum the same values in different orders.
_SCORE_EPSILON = 1e-9
# Pairs of ids are packed as ``first << 32 | second`` to form a single sort key.
_LOW_32_MASK = (1 << 32) - 1
_CURSOR_SENTINEL = 1 << 62


class InvertedIndex(NamedTuple):
    """A block-max inverted index stored as flat arrays.

    ``terms`` holds sorted hashes, and ``directory`` maps their high bits to offsets into it.
    ``term_blocks`` holds offsets to each term's blocks, and ``block_starts`` to each block's
    postings. A posting is a packed (term, entry) pair. ``common_starts`` holds offsets to each
    entry's common terms, which have no postings and a total weight of at most ``reserve``.
    """

    size: int
    terms: np.ndarray
    directory: np.ndarray
    term_blocks: np.ndarray
    block_numbers: np.ndarray
    block_maxima: np.ndarray
    block_starts: np.ndarray
    postings: np.ndarray
    weights: np.ndarray
    reserve: float
    common_starts: np.ndarray
    common_terms: np.ndarray
    common_weights: np.ndarray


def build_index(
    token_entry_ids: np.ndarray, hashes: np.ndarray, reserve: float = 0.0
) -> InvertedIndex:
    """Build an index from each token's entry id and hash. Requires at least one token.

    The index supports any threshold above ``reserve``, which does not affect search results.
    """
    lengths = np.bincount(token_entry_ids)
    terms, postings, _, weights = _build_weighted_postings(token_entry_ids, hashes)
    term_ids = postings >> 32
    entry_ids = postings & _LOW_32_MASK

    doc_freqs = np.bincount(term_ids)[term_ids]
    freq_order = np.lexsort((-doc_freqs, entry_ids))
    cumulative_weights = _segmented_cumsum(
        weights[freq_order], find_run_starts(entry_ids[freq_order])
    )
    common_idx = freq_order[cumulative_weights <= reserve]
    rare_idx = np.delete(np.arange(len(postings)), common_idx)

    starts = find_run_starts(postings[rare_idx] // ENTRIES_PER_BLOCK)
    prefix_bits = len(terms).bit_length() + 2
    return InvertedIndex(
        size=len(lengths),
        terms=terms,
        directory=np.searchsorted(
            terms, np.arange(1 << prefix_bits, dtype=np.uint64) << 64 - prefix_bits
        ),
        term_blocks=counts_to_offsets(
            np.bincount(term_ids[rare_idx[starts]], minlength=len(terms))
        ),
        block_numbers=entry_ids[rare_idx[starts]] // ENTRIES_PER_BLOCK,
        block_maxima=np.maximum.reduceat(weights[rare_idx], starts),
        block_starts=np.append(starts, len(rare_idx)),
        postings=postings[rare_idx],
        weights=weights[rare_idx],
        reserve=reserve,
        common_starts=counts_to_offsets(
            np.bincount(entry_ids[common_idx], minlength=len(lengths))
        ),
        common_terms=term_ids[common_idx],
        common_weights=weights[common_idx],
    )


def compute_score_lower_bound(
    token_entry_ids: np.ndarray, hashes: np.ndarray, min_overlap: float
) -> float:
    """Return a lower bound on any entry's score when a query has ``min_overlap`` of its tokens.

    ``min_overlap`` is a fraction. In the worst case the query matches the lowest-weight tokens.
    It must match at least one, and no entry may be empty.
    """
    lengths = np.bincount(token_entry_ids)
    _, postings, term_freqs, weights = _build_weighted_postings(token_entry_ids, hashes)
    entry_ids = np.repeat(postings & _LOW_32_MASK, term_freqs)
    weights = np.repeat(weights / term_freqs, term_freqs)
    min_matches = (
        np.ceil(lengths * min_overlap - _SCORE_EPSILON)
        .astype(np.int64)
        .clip(1, lengths)
    )
    lowest_weight_idx = np.lexsort((weights, entry_ids))[
        concat_ranges(counts_to_offsets(lengths)[:-1], min_matches)
    ]
    return float(
        np.bincount(entry_ids[lowest_weight_idx], weights[lowest_weight_idx]).min()
    )


def lookup_term_ids(index: InvertedIndex, hashes: np.ndarray) -> np.ndarray:
    """Return the term id of each token hash, or -1 if it is not in the index."""
    max_term_id = len(index.terms) - 1
    slots = (hashes >> np.uint64(65 - len(index.directory).bit_length())).view(np.int64)
    positions = np.minimum(index.directory[slots], max_term_id)
    pending = np.flatnonzero(index.terms[positions] < hashes)
    while len(pending := pending[positions[pending] < max_term_id]):
        positions[pending] += 1
        pending = pending[index.terms[positions[pending]] < hashes[pending]]
    return np.where(index.terms[positions] == hashes, positions, -1)


def search(
    index: InvertedIndex, terms: np.ndarray, offsets: np.ndarray, threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield every ``(query, entry, score)`` with a score of at least ``threshold``.

    Query ``q`` consists of the distinct term ids ``terms[offsets[q]:offsets[q + 1]]``.
    """
    if threshold <= index.reserve:
        raise ValueError(f"This index serves thresholds above {index.reserve}")
    threshold -= _SCORE_EPSILON
    query_ids = counts_to_parent_indices(np.diff(offsets))
    wand_threshold = threshold - index.reserve
    query_term_keys = np.sort(np.append(query_ids << 32 | terms, _CURSOR_SENTINEL))
    for cursors in _iter_candidate_blocks(index, terms, offsets, wand_threshold):
        for pairs, scores in _block_max_wand(index, *cursors, wand_threshold):
            scores += _score_common_terms(index, pairs, query_term_keys)
            pairs = pairs[scores >= threshold]
            scores = scores[scores >= threshold]
            yield from zip(
                (pairs >> 32).tolist(), (pairs & _LOW_32_MASK).tolist(), scores.tolist()
            )


def _build_weighted_postings(
    token_entry_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sorted terms and postings, plus each posting's term frequency and normalized weight."""
    lengths = np.bincount(token_entry_ids)
    terms, token_term_ids = np.unique(hashes, return_inverse=True)
    postings, term_freqs = np.unique(
        token_term_ids << 32 | token_entry_ids, return_counts=True
    )
    term_ids = postings >> 32
    entry_ids = postings & _LOW_32_MASK

    doc_freqs = np.bincount(term_ids)[term_ids]
    idf = np.log1p((len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = K1 * (1 - B + B * lengths[entry_ids] / lengths.mean())
    weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm)
    return (
        terms,
        postings,
        term_freqs,
        weights / np.bincount(entry_ids, weights)[entry_ids],
    )


def _iter_candidate_blocks(
    index: InvertedIndex, terms: np.ndarray, offsets: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield batches of query ids and term blocks whose summed block maxima reach the threshold."""
    num_blocks = -(-index.size // ENTRIES_PER_BLOCK)
    first_blocks = index.term_blocks[terms]
    blocks_per_term = index.term_blocks[terms + 1] - first_blocks
    blocks_per_query = np.diff(counts_to_offsets(blocks_per_term)[offsets])
    batch, num_buffered = [], 0
    for query_slice in iter_chunk_slices(
        blocks_per_query + num_blocks, _BOUNDS_AT_ONCE
    ):
        term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
        blocks = concat_ranges(first_blocks[term_slice], blocks_per_term[term_slice])
        query_block_keys = np.repeat(
            np.arange(query_slice.stop - query_slice.start) * num_blocks,
            blocks_per_query[query_slice],
        )
        query_block_keys += index.block_numbers[blocks]
        candidates = np.flatnonzero(
            np.bincount(query_block_keys, index.block_maxima[blocks])[query_block_keys]
            >= threshold
        )
        batch.append(
            (
                query_slice.start + query_block_keys[candidates] // num_blocks,
                blocks[candidates],
            )
        )
        num_buffered += len(candidates)
        if num_buffered >= _BOUNDS_AT_ONCE or query_slice.stop == len(blocks_per_query):
            yield np.hstack(batch)
            batch, num_buffered = [], 0


def _block_max_wand(
    index: InvertedIndex, query_ids: np.ndarray, blocks: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run WAND vectorized over queries and blocks; yield packed (query, entry) pairs and scores.

    Each term has one cursor, whose upper bound is its block maximum. The pivot is the first entry
    at which the cumulative bounds reach the threshold. It is scored if all preceding cursors are
    aligned on it; otherwise they skip forward to it.
    """
    cursors = index.block_starts[blocks]
    while len(cursors):
        pairs = query_ids << 32 | index.postings[cursors] & _LOW_32_MASK
        order = np.argsort(pairs)
        pairs = pairs[order]
        blocks = blocks[order]
        cursors = cursors[order]
        starts = find_run_starts(pairs // ENTRIES_PER_BLOCK)
        sizes = np.diff(starts, append=len(cursors))

        upper_bounds = _segmented_cumsum(index.block_maxima[blocks], starts)
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= threshold, pairs, _CURSOR_SENTINEL), starts
        )
        is_aligned = pivots == pairs[starts]
        scores = np.add.reduceat(
            index.weights[cursors] * (pairs == np.repeat(pivots, sizes)), starts
        )
        is_match = is_aligned & (scores >= threshold)
        yield pivots[is_match], scores[is_match]

        targets = np.repeat(pivots + is_aligned, sizes)
        active = np.flatnonzero(targets != _CURSOR_SENTINEL)
        skips = np.maximum(targets[active] - pairs[active], 0)
        cursors = np.searchsorted(
            index.postings, index.postings[cursors[active]] + skips
        )
        in_block = cursors < index.block_starts[blocks[active] + 1]
        query_ids = pairs[active[in_block]] >> 32
        blocks = blocks[active[in_block]]
        cursors = cursors[in_block]


def _score_common_terms(
    index: InvertedIndex, pairs: np.ndarray, query_term_keys: np.ndarray
) -> np.ndarray:
    """Return the score that common terms contribute to each (query, entry) pair.

    ``query_term_keys`` holds sorted, packed (query, term) pairs.
    """
    starts = index.common_starts[pairs & _LOW_32_MASK]
    counts = index.common_starts[(pairs & _LOW_32_MASK) + 1] - starts
    pair_idx = counts_to_parent_indices(counts)
    common_idx = concat_ranges(starts, counts)
    lookup_keys = pairs[pair_idx] & ~_LOW_32_MASK | index.common_terms[common_idx]
    in_query = (
        query_term_keys[np.searchsorted(query_term_keys, lookup_keys)] == lookup_keys
    )
    return np.bincount(
        pair_idx, index.common_weights[common_idx] * in_query, len(pairs)
    )


def _segmented_cumsum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at each index in ``starts``."""
    totals = np.cumsum(values)
    return totals - np.repeat(
        (totals - values)[starts], np.diff(starts, append=len(values))
    )
